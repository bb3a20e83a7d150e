"""Build, validate and publish the two fact tables of the star schema."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import any_of, alias_columns
from daybook.functions.times import floor_second
from daybook.operators.cleaning import rename_id_column
from daybook.operators.frames import union_all
from daybook.operators.joins import (
    BLOCK,
    BLOCKS,
    find_skewed_keys,
    salted_distinct,
    expand,
    join,
    lookup,
)
from daybook.operators.profiling import build_aggregate_map
from daybook.session import run_concurrently
from daybook.specs import LoadMode, TableSpec, parse_columns
from daybook.warehouse.store import Warehouse
from daybook.warehouse.table import Table, publish

logger = logging.getLogger(__name__)

# Indonesian status values, as used by the app and its dashboards.
ACCEPTED = "Diterima"
DECLINED = "Ditolak"
NOT_TAKEN = "Challenge Tidak Diambil"
NOT_YET_DONE = "Challenge Belum Dilakukan"

ATTEMPT_KEYS = ("challenge_id", "user_id")


def is_accepted() -> Column:
    """Match challenge logs the user accepted, or confirmations that were approved."""
    return F.col("status") == ACCEPTED


def line_amount() -> Column:
    return F.col("quantity") * F.col("price")


def transaction_fact(
    transactions: DataFrame,
    transaction_items: DataFrame,
    products: DataFrame,
    product_impact_categories: DataFrame,
) -> DataFrame:
    """Left join orders to line items, products and category links, returning distinct rows.

    The sum of `price_per_transaction_items` is not revenue: identical line items are deduplicated,
    amounts repeat per category link, and historical orders use the current price.

    Each input is deduplicated before the join. This prevents fan-out from duplicates and avoids
    another shuffle to deduplicate the wide result.
    """
    orders = transactions.select(
        "transactions_id", *alias_columns(users_id="user_id"), "voucher_id"
    )
    line_items = transaction_items.select(
        *alias_columns(transactions_id="transaction_id"), "product_id", "quantity"
    )
    prices = products.select(*alias_columns(product_id="products_id"), "price")
    links = product_impact_categories.select(
        "product_id", "product_impact_categories_id"
    )

    orders_with_items = expand(orders, line_items, "transactions_id", distinct=True)
    product_details = expand(prices, links, "product_id", distinct=True)
    fact_df = lookup(orders_with_items, product_details, "product_id")
    return fact_df.withColumn("price_per_transaction_items", line_amount())


def derive_attempt_states(
    challenge_logs: DataFrame, challenge_confirmations: DataFrame
) -> DataFrame:
    """Return the distinct states (`status`, `time`) of each user's attempt at a challenge.

    ================  ================  =================  =================
    Log status        Confirmation      Status             Time
    ================  ================  =================  =================
    declined          any or none       NOT_TAKEN          from log
    accepted          none, or null ID  NOT_YET_DONE       from log
    accepted          each with an ID   from confirmation  from confirmation
    any other         each one          from confirmation  from confirmation
    any other         none              null               null
    ================  ================  =================  =================

    No state needs values from both a log and a confirmation, so the inputs are unioned rather than
    joined. This avoids many-to-many fan-out for users with many of both. Each row only needs
    attempt-level aggregates, which a window computes by reusing the deduplication shuffle. Skewed
    attempts are instead pre-aggregated and salted across multiple tasks.
    """
    event_columns = [*ATTEMPT_KEYS, "status", floor_second("created_at").alias("time")]
    id_flag = F.col("challenge_confirmations_id").isNotNull().alias("has_id")
    events = union_all(
        [
            challenge_logs.select(*event_columns),
            challenge_confirmations.select(*event_columns, id_flag),
        ]
    )

    status, has_id = F.col("status"), F.col("has_id")
    is_log = has_id.isNull()
    declined, accepted = (
        is_log & status.eqNullSafe(value) for value in (DECLINED, ACCEPTED)
    )
    undecided = is_log & ~declined & ~accepted
    aggregates = dict(
        accepted=F.some(accepted), undecided=F.some(undecided), proven=F.every(has_id)
    )
    # Salt by the state's timestamp so duplicate states land in the same bucket.
    events = events.withColumn("time", F.when(~undecided, F.col("time")))
    events = salted_distinct(
        events,
        find_skewed_keys(events, ATTEMPT_KEYS, **aggregates),
        ATTEMPT_KEYS,
        "time",
    )
    has_keys = ~any_of(F.col(name).isNull() for name in ATTEMPT_KEYS)
    is_skewed = F.col(BLOCKS).isNotNull()
    salted_window = Window.partitionBy(*ATTEMPT_KEYS, BLOCK)
    attempt_flags = {
        name: F.when(
            has_keys, F.when(is_skewed, F.col(name)).otherwise(agg.over(salted_window))
        )
        for name, agg in aggregates.items()
    }
    is_confirmed = F.col("proven")
    emits_state = (
        declined
        | (accepted & ~is_confirmed.eqNullSafe(True))
        | (undecided & is_confirmed.isNull())
        | (~is_log & (F.col("undecided") | (F.col("accepted") & has_id)))
    )
    state = (
        F.when(declined, NOT_TAKEN).when(accepted, NOT_YET_DONE).when(~is_log, status)
    )
    states = events.withColumns(attempt_flags).filter(emits_state)
    return (
        states.select(*ATTEMPT_KEYS, state.alias("status"), "time", BLOCK)
        .distinct()
        .drop(BLOCK)
    )


def challenge_fact(
    challenge_logs: DataFrame,
    challenge_confirmations: DataFrame,
    challenges: DataFrame,
    challenge_impact_categories: DataFrame,
    impact_categories: DataFrame,
) -> DataFrame:
    """Return one row per attempt state and category actively linked to the challenge.

    Attempts at challenges with no such category are excluded.
    """
    categories = get_active_challenge_categories(
        challenge_impact_categories, impact_categories
    )
    titles = challenges.select(
        *alias_columns(challenge_id="challenges_id", challenge_name="title")
    )
    challenge_details = lookup(categories, titles.distinct(), "challenge_id")
    states = derive_attempt_states(
        challenge_logs, challenge_confirmations
    ).withColumnsRenamed(
        {"status": "challenge_confirmations_status", "time": "confirmation_upload_date"}
    )
    return join(states, challenge_details, "challenge_id")


def linked_categories(
    links: DataFrame, impact_categories: DataFrame, entity_key: str
) -> DataFrame:
    """Return the distinct existing categories for each `entity_key` in the `links` bridge table.

    The columns are `entity_key`, `impact_categories_id`, `category_name` and `impact_point`.
    """
    categories = rename_id_column(impact_categories, "impact_categories").select(
        "impact_categories_id", *alias_columns(category_name="name"), "impact_point"
    )
    link_keys = links.select(
        entity_key, *alias_columns(impact_categories_id="impact_category_id")
    )
    return join(link_keys.distinct(), categories.distinct(), "impact_categories_id")


def get_active_challenge_categories(
    links: DataFrame, impact_categories: DataFrame
) -> DataFrame:
    """Return `linked_categories` for active challenge links. Only these links honor soft deletes."""
    active_links = links.filter(F.col("deleted_at").isNull())
    return linked_categories(active_links, impact_categories, "challenge_id")


class IncompleteFactError(ValueError):
    """Raised when a fact is rejected because it has nulls in required columns."""


@dataclass(frozen=True)
class Fact:
    """A fact table definition: its fixed schema, input tables and transformation function.

    Published rows are hash-partitioned on the first column into `parts` buckets.
    """

    spec: TableSpec
    inputs: tuple[str, ...]
    compute: Callable[..., DataFrame]
    parts: int = 1

    def rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Compute all fact rows from source tables or warehouse tables."""
        input_dfs = {name: rename_id_column(tables[name], name) for name in self.inputs}
        return self.compute(**input_dfs).select(*self.spec.columns)

    def is_incomplete(self) -> Column:
        return any_of(F.col(name).isNull() for name in self.spec.required)

    def check(self, df: DataFrame) -> DataFrame:
        """Return the null count per required column and whether the whole fact is publishable."""
        null_count_exprs = {
            name: f"count_if({name} IS NULL)" for name in self.spec.required
        }
        counts = df.agg(
            F.count("*").alias("fact_rows"),
            F.count_if(self.is_incomplete()).alias("failing_rows"),
            build_aggregate_map(null_count_exprs).alias("nulls"),
        )
        return counts.select(
            "*", F.explode("nulls").alias("column_name", "null_rows")
        ).select(
            F.lit(self.spec.name).alias("fact_name"),
            "column_name",
            "fact_rows",
            "null_rows",
            "failing_rows",
            (F.col("failing_rows") == 0).alias("publishable"),
        )


TRANSACTION_FACT = Fact(
    TableSpec(
        "transaction_fact_table",
        parse_columns(
            "transactions_id, users_id, voucher_id, product_id, product_impact_categories_id,"
            " price double, quantity bigint, price_per_transaction_items double"
        ),
        LoadMode.REPLACE,
        required=("transactions_id", "users_id", "product_id"),
    ),
    ("transactions", "transaction_items", "products", "product_impact_categories"),
    transaction_fact,
    parts=16,
)

CHALLENGE_FACT = Fact(
    TableSpec(
        "challenge_fact_table",
        parse_columns(
            "challenge_id, user_id, impact_categories_id, challenge_confirmations_status,"
            " confirmation_upload_date ts, challenge_name, category_name, impact_point bigint"
        ),
        LoadMode.REPLACE,
        required=("challenge_id", "user_id", "impact_categories_id"),
    ),
    (
        "challenge_logs",
        "challenge_confirmations",
        "challenges",
        "challenge_impact_categories",
        "impact_categories",
    ),
    challenge_fact,
)

FACTS = (TRANSACTION_FACT, CHALLENGE_FACT)


class StoredFact:
    """A fact table stored in the warehouse under `facts/table=<name>`.

    Incomplete rows are quarantined in `table=<name>_set_aside`. Both are partitions of `store`, so
    they are written in a single pass and replaced in a single commit.
    """

    def __init__(self, warehouse: Warehouse, fact: Fact):
        self.warehouse = warehouse
        self.fact = fact
        name = fact.spec.name
        quarantine_name = f"{fact.spec.name}_set_aside"
        bucket = F.pmod(F.xxhash64(fact.spec.schema.names[0]), F.lit(fact.parts))
        partition_exprs = {
            "table": F.when(fact.is_incomplete(), quarantine_name).otherwise(name),
            "part": F.when(fact.is_incomplete(), 0).otherwise(bucket),
        }
        self.store = Table(
            warehouse.spark,
            f"{warehouse.root}/facts",
            fact.spec.schema,
            partition_exprs,
        )
        self._published = f"table={name}"
        self._set_aside = f"table={quarantine_name}"

    def exists(self) -> bool:
        return bool(self._partitions())

    def published(self) -> DataFrame:
        return self.store.read([self._published])

    def set_aside(self) -> DataFrame:
        return self.store.read([self._set_aside])

    def all_rows(self) -> DataFrame:
        return self.located().to(self.store.schema)

    def located(self) -> DataFrame:
        """Return all rows with the row locations needed to edit `store`."""
        return self.store.located([self._published, self._set_aside])

    def is_current(self) -> bool:
        """Return whether the fact and all its inputs are unchanged since `mark_current`."""
        return self.warehouse.files.exists(self._marker(self._inputs()))

    def mark_current(self, inputs: Mapping[str, DataFrame] | None = None) -> None:
        """Mark the fact as up to date with the `inputs` snapshots (default: the current tables)."""
        marker_path = self._marker(inputs or self._inputs())
        if not self.warehouse.files.exists(marker_path):
            self.warehouse.files.create(marker_path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the fact, quarantining rows with nulls in required columns.

        A failure leaves the previous table intact. Buckets are few and evenly sized, so each task
        writes to every bucket, which avoids shuffling the wide rows.
        """
        required_partitions = {
            f"{table}/part=0" for table in (self._published, self._set_aside)
        }
        self.store.replace(
            df, {*required_partitions, *self._partitions()}, rebalance=False
        )

    def replace_if_complete(self, df: DataFrame) -> DataFrame:
        """Publish `df` only if every row is complete, and return the validation report."""
        name = self.fact.spec.name
        report_df = publish(self.fact.check(df), f"{self.warehouse.root}/{name}_check")
        if failing_rows := report_df.first().failing_rows:
            logger.warning("%s refused: %d incomplete rows", name, failing_rows)
        else:
            self.replace(df)
        return report_df

    def rebuild(self, strict: bool = False) -> None:
        """Recompute the fact from the stored tables. If `strict`, raise on incomplete rows."""
        inputs = self._inputs()
        fact_df = self.fact.rows(inputs)
        if not strict:
            self.replace(fact_df)
        elif not self.replace_if_complete(fact_df).first().publishable:
            raise IncompleteFactError(
                f"{self.fact.spec.name} has nulls in {self.fact.spec.required}"
            )
        self.mark_current(inputs)

    def _partitions(self) -> list[str]:
        prefixes = (self._published, self._set_aside)
        return [
            name
            for name in self.store.partitions()
            if name.partition("/")[0] in prefixes
        ]

    def _inputs(self) -> dict[str, DataFrame]:
        return {name: self.warehouse.read(name) for name in self.fact.inputs}

    def _marker(self, inputs: Mapping[str, DataFrame]) -> str:
        """Return this state's marker path. Writes never reuse file names, so no state recurs."""
        tables = [*inputs.values(), self.located()]
        listing = "\n".join(sorted(file for df in tables for file in df.inputFiles()))
        digest = hashlib.sha256(listing.encode()).hexdigest()
        return f"{self.store.path}/_current/{self.fact.spec.name}-{digest}"


def rebuild_facts(
    warehouse: Warehouse, facts: Sequence[Fact] = FACTS, strict: bool = False
) -> None:
    """Rebuild the `facts` whose input tables are all declared in the warehouse."""
    run_concurrently(
        warehouse.spark, lambda fact: fact.rebuild(strict), _stored(warehouse, facts)
    )


def refresh_facts(warehouse: Warehouse, facts: Sequence[Fact] = FACTS) -> None:
    """Rebuild only missing or stale facts, including those left stale by an interrupted load."""

    def refresh(fact: StoredFact) -> None:
        if not (fact.exists() and fact.is_current()):
            fact.rebuild()

    run_concurrently(warehouse.spark, refresh, _stored(warehouse, facts))


def _stored(warehouse: Warehouse, facts: Sequence[Fact]) -> list[StoredFact]:
    return [
        StoredFact(warehouse, f) for f in facts if set(f.inputs) <= set(warehouse.specs)
    ]
