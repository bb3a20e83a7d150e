"""A fixed-schema Parquet table that supports partition-level reads and overwrites."""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daybook.functions.columns import alias_columns
from daybook.operators.frames import empty_frame
from daybook.operators.joins import semi_join, anti_join
from daybook.operators.merge import ROW_LOCATION
from daybook.session import run_concurrently
from daybook.storage import HIGH_COMPRESSION_CODEC, FileSystem, Stage

# Target file size for compaction.
TARGET_FILE_BYTES = 256 * 2**20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROW_LOCATION_TYPE = "struct<file: string, row: bigint>"
# Each bitmap page is 4 KB and covers 32,768 rows of a file, so this caps the broadcast at 64 MB.
_MAX_BROADCAST_PAGES = 2**14


class Table:
    """A table backed by a directory of Parquet files. Concurrent writers are not supported.

    Overwrites use Spark's dynamic partition overwrite, which swaps directories only after every
    task has succeeded. A failed write therefore preserves the existing rows, and new rows can be
    derived from them. A table without `partition_by` uses a single constant partition to get the
    same guarantees.

    Partitions are identified by their relative path, such as `month=2024-06`.

    Args:
        partition_by: Maps each partition column to the expression that computes it. Values must
            be valid in a directory name without escaping, such as dates and months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.path = path
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = schema.toNullable()
        self._partitioned = bool(partition_by)
        layout = partition_by or {"part": F.lit("all")}
        self._layout = {name: expr.cast("string") for name, expr in layout.items()}
        self._in_files = [
            field for field in self.schema if field.name not in self._layout
        ]
        self._scanned = StructType(
            self._in_files + [StructField(c, StringType()) for c in layout]
        )
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return any("=" in name for name in self._files.names(self.path))

    def partitions(self) -> list[str]:
        """List the existing partitions."""
        directories = [self.path]
        for column in self._layout:
            directories = [
                f"{directory}/{name}"
                for directory in directories
                for name in self._files.names(directory)
                if name.startswith(f"{column}=")
            ]
        return [directory.removeprefix(f"{self.path}/") for directory in directories]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of `df` map to."""
        return df.agg(self.partition_set()).first()[0]

    def partition_set(self) -> Column:
        """Return the aggregate expression behind `partitions_of`, for use in an existing pass."""
        return F.collect_set(_partition_path(self._layout))

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions with partition columns. A missing table is empty."""
        df = self._open(partitions)
        return empty_frame(self.spark, self._scanned) if df is None else df

    def located(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `scan`, but add the `ROW_LOCATION` (file path and row index) that `edit` needs."""
        if (df := self._open(partitions)) is None:
            return self.scan(()).withColumn(
                ROW_LOCATION, F.lit(None).cast(_ROW_LOCATION_TYPE)
            )
        location = F.struct("_metadata.file_path", "_metadata.row_index").cast(
            _ROW_LOCATION_TYPE
        )
        return df.withColumn(ROW_LOCATION, location)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions, conformed to the table schema."""
        return self.scan(partitions).to(self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        self.arrange(df).write.parquet(
            self.path, "append", list(self._layout), HIGH_COMPRESSION_CODEC
        )

    def append_unseen(self, df: DataFrame, id_column: str) -> list[str]:
        """Append the rows with new ids, and return the partitions of all input rows.

        `df` must already be deduplicated. A duplicate of a stored row maps to the same partition
        as that row, so only the partitions of `df` are scanned.
        """
        partitions = self.partitions_of(df)
        existing_df = semi_join(self.read(partitions), df, id_column)
        self.append(anti_join(df, existing_df, id_column))
        return partitions

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table with `df`, or only the `partitions` its rows map to.

        Disabling `rebalance` avoids a shuffle, but every task writes a file to every partition.
        """
        if partitions is None:
            partitions = self.partitions() if self._partitioned else ["part=all"]
        observation = Observation()
        names = F.collect_set(
            _partition_path({name: F.col(name) for name in self._layout})
        )
        observed_df = self.arrange(df, rebalance).observe(
            observation, names.alias("names")
        )
        writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path, "overwrite", list(self._layout), HIGH_COMPRESSION_CODEC
        )

        # Dynamic overwrite skips partitions that receive no rows, so truncate them explicitly.
        for stale_partition in set(partitions) - set(observation.get["names"]):
            empty_df = empty_frame(self.spark, StructType(self._in_files))
            empty_df.write.parquet(f"{self.path}/{stale_partition}", "overwrite")

    def edit(self, edits: DataFrame, stage: Stage) -> "Edit":
        """Stage `edits`: a null `ROW_LOCATION` is an insert, any other deletes the row there."""
        directory = F.regexp_replace(F.col(ROW_LOCATION)["file"], r"/[^/]*\z", "")
        stored_partition = F.substring_index(directory, "/", -len(self._layout))
        partitions = F.collect_set(
            F.coalesce(stored_partition, _partition_path(self._layout))
        )
        page = F.xxhash64(
            F.col(ROW_LOCATION)["file"],
            F.bitmap_bucket_number(F.col(ROW_LOCATION)["row"] + 1),
        )
        edits, metrics = stage.keep_and_measure(
            edits,
            partitions=partitions,
            removals=F.count(ROW_LOCATION),
            pages=F.approx_count_distinct(page),
        )
        return Edit(self, edits, **metrics)

    def data_files(self) -> dict[str, list[int]]:
        """Return the data file sizes in bytes, keyed by partition."""
        return {
            name: self._files.data_sizes(f"{self.path}/{name}")
            for name in self.partitions()
        }

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each partition that has more files than its total size requires.

        Compaction also reduces the total size, so it repeats until the file count stops dropping.
        """

        def compact_partition(partition: str) -> None:
            file_count = math.inf
            while (
                len(sizes := self._files.data_sizes(f"{self.path}/{partition}"))
                < file_count
            ):
                file_count = len(sizes)
                target_count = math.ceil(sum(sizes) / file_bytes)
                if target_count < file_count:
                    compacted_df = self.read([partition]).coalesce(target_count)
                    self.replace(compacted_df, [partition], rebalance=False)

        run_concurrently(self.spark, compact_partition, self.partitions())

    def arrange(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Conform `df` to the storage schema, optionally rebalancing skewed partitions."""
        df = df.to(self.schema).withColumns(self._layout)
        return (
            df.hint("rebalance", *self._layout)
            if rebalance and self._partitioned
            else df
        )

    def _open(self, partitions: Collection[str] | None) -> DataFrame | None:
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{p}" for p in partitions]
        )
        existing_paths = [path for path in paths if self._files.exists(path)]
        reader = self.spark.read.schema(self._scanned).option("basePath", self.path)
        return reader.parquet(*existing_paths) if existing_paths else None


@dataclass(frozen=True)
class Edit:
    """Staged inserts and deletes for the affected `partitions` of a table."""

    table: Table
    edits: DataFrame
    partitions: list[str]
    removals: int
    pages: int

    def result(self) -> DataFrame:
        """Return the contents of the affected partitions with the edits applied.

        Deletes are encoded as one bitmap per file and applied with an anti join. Bitmaps that are
        small enough are broadcast to avoid a shuffle; otherwise stored rows are shuffled by file.
        Either way each file's rows stay together, so only inserts need rebalancing. Spark would
        estimate the bitmap size from all the edits, so `pages` determines whether to broadcast,
        unless broadcast joins are disabled for the session.
        """
        file = F.col(ROW_LOCATION)["file"]
        row = F.col(ROW_LOCATION)["row"] + 1
        page = F.bitmap_bucket_number(row)
        bit = F.bitmap_bit_position(row)
        bitmaps = (
            self.edits.dropna(subset=ROW_LOCATION)
            .groupBy(*alias_columns(_file=file, page=page))
            .agg(F.bitmap_construct_agg(bit).alias("bits"))
            .groupBy("_file")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("page", "bits"))).alias(
                    "_pages"
                )
            )
        )
        threshold = self.table.spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        if self.pages <= _MAX_BROADCAST_PAGES and not threshold.startswith("-"):
            bitmaps = F.broadcast(bitmaps)
        byte = F.substring(
            F.try_element_at("_pages", page), (bit / 8).cast("int") + 1, 1
        )
        is_deleted = (
            F.getbit(F.ascii(F.decode(byte, "ISO-8859-1")), (bit % 8).cast("int")) == 1
        )
        existing_df = self.table.located(self.partitions)
        retained_df = existing_df.join(
            bitmaps, (file == F.col("_file")) & is_deleted, "left_anti"
        )
        inserts_df = self.table.arrange(self.edits.filter(F.col(ROW_LOCATION).isNull()))
        return retained_df.to(self.table.schema).union(inserts_df.to(self.table.schema))

    def commit(self) -> None:
        """Apply all changes in one write. Insert-only edits do not rewrite existing files."""
        if self.removals:
            self.table.replace(self.result(), self.partitions, rebalance=False)
        elif self.partitions:
            self.table.append(self.edits)


def _partition_path(layout: Mapping[str, Column]) -> Column:
    values = [F.coalesce(expr, F.lit(_NULL_PARTITION)) for expr in layout.values()]
    return F.concat_ws(
        "/", *[F.concat(F.lit(f"{c}="), value) for c, value in zip(layout, values)]
    )


def publish(
    df: DataFrame, path: str, partition_by: Mapping[str, Column] | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()
