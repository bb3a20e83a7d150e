"""Hadoop file system helpers and staging storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# This Parquet codec halves high-entropy text such as IDs, which Spark's default does not compress.
HIGH_COMPRESSION_CODEC = "zstd"


class FileSystem:
    """Hadoop file system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def data_sizes(self, folder: str) -> list[int]:
        """Return the size in bytes of each file in a folder, skipping those hidden from Spark."""
        statuses = self._fs.listStatus(self._path(folder))
        return [
            status.getLen()
            for status in statuses
            if status.getPath().getName()[0] not in "._"
        ]

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as reported by Spark's file listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def supersede(self, path: str, staged_path: str, backup_path: str) -> None:
        """Move `staged_path` to `path`, backing up existing data and restoring it on failure."""
        if not self.exists(path):
            return self.move(staged_path, path)
        self.move(path, backup_path)
        try:
            self.move(staged_path, path)
        except BaseException:
            self.move(backup_path, path)
            raise

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new folder under `parent`, hidden from Spark's listings and deleted on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; that session is given a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class Stage:
    """Staging area that materializes intermediate results as Parquet.

    Materializing truncates the lineage, gives the optimizer accurate size statistics and protects
    against executor loss. `compression` defaults to the session's codec.
    """

    def __init__(self, folder: str, compression: str | None = None):
        self.folder = folder
        self.compression = compression

    @classmethod
    @contextmanager
    def temporary(
        cls, spark: SparkSession, compression: str | None = None
    ) -> Iterator[Self]:
        """Yield a staging area in the shared folder and delete it on exit."""
        parent = get_shared_folder(spark)
        with FileSystem(spark, parent).temporary_folder(parent) as folder:
            yield cls(folder, compression)

    def keep(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `rows` to the staging area and return a DataFrame that reads them back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(
            path, partitionBy=list(partition_by), compression=self.compression
        )
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def keep_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize `rows` like `keep` and collect aggregate metrics in the same pass."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.keep(rows.observe(observation, *metric_columns)), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so a lazy plan can reuse them without recomputing."""
    return Stage(new_temp_path(rows.sparkSession, "checkpoint")).keep(rows)
