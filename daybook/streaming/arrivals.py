"""Load incoming files into the warehouse and refresh the dependent fact tables.

Fact tables are refreshed once, after all available data is loaded. Staleness is derived from the
warehouse itself, so if a job stops before the refresh, the next run completes it.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.sources.deliveries import validate_records
from daybook.sources.landing import Landing
from daybook.streaming import runner
from daybook.warehouse.facts import FACTS, Fact, refresh_facts
from daybook.warehouse.loading import load_latest, load_pending
from daybook.warehouse.store import Warehouse


@dataclass(frozen=True)
class RecordLoader:
    """Loads a stream of raw landed records. Each micro-batch must contain complete deliveries.

    Attributes:
        tables: Tables to load. Defaults to all, in which case unrouted files are also reported.
    """

    warehouse: Warehouse
    tables: Collection[str] | None = None
    facts: Sequence[Fact] = FACTS

    def __call__(self, records: DataFrame) -> None:
        load_latest(
            self.warehouse, validate_records(records, self.tables, self.warehouse.specs)
        )

    def catch_up(self, records: DataFrame, checkpoint_path: str) -> None:
        """Load all records received since the checkpoint, then refresh the fact tables."""
        runner.catch_up(records, self, checkpoint_path)
        refresh_facts(self.warehouse, self.facts)


@dataclass(frozen=True)
class FileLoader:
    """Polls a landing folder and loads new or modified files.

    Spark's file source tracks every file it has seen by name, so it would miss overwritten files
    and its state would keep growing. This loader uses the load report as its state instead,
    comparing paths and modification times against it on each trigger.

    Attributes:
        since: Earliest day to monitor. Defaults to everything in the folder.
        folders_per_listing: Maximum number of daily folders to list at once.
        deliveries_per_load: Maximum number of files to load at once.
    """

    warehouse: Warehouse
    landing: Landing
    facts: Sequence[Fact] = FACTS
    since: date | None = None
    folders_per_listing: int = 100
    deliveries_per_load: int = 1000

    def catch_up(self) -> None:
        """Load all pending files, then refresh the fact tables."""
        folder_names = [
            name for name in self.landing.names() if name >= str(self.since or "")
        ]
        for offset in range(0, len(folder_names), self.folders_per_listing):
            folder_batch = folder_names[offset : offset + self.folders_per_listing]
            load_pending(
                self.warehouse,
                self.landing,
                folder_batch,
                load_latest,
                self.deliveries_per_load,
            )
        refresh_facts(self.warehouse, self.facts)

    def follow(
        self, checkpoint_path: str, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that runs `catch_up` on each trigger, or once if no interval is given."""
        trigger_df = self.landing.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return runner.follow(
            trigger_df, lambda _: self.catch_up(), checkpoint_path, trigger_interval
        )
