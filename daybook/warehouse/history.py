"""Reconstruct the change history that upserts overwrite from a table's landed rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.functions.text import null_if_any
from daybook.functions.times import day_of
from daybook.operators.cleaning import clean, deduplicate_by_id
from daybook.operators.frames import union_all
from daybook.operators.joins import lookup, semi_join
from daybook.operators.merge import get_latest_records
from daybook.operators.ordered import with_previous_row
from daybook.sources.deliveries import (
    ARRIVAL_ORDER,
    DELIVERY_KEYS,
    DELIVERY_ORDER,
    VERSION_COLUMNS,
)
from daybook.specs import TableSpec

_RECORD_CHUNK_BITS = 16


def build_change_feed(
    source_df: DataFrame, landed_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Classify each landed row as `insert`, `update` or `unchanged` against its previous version.

    The previous version is the ID's preceding row in arrival order, falling back to its row in
    `source_df`. Nulls and empty strings compare equal because CSV cannot distinguish them. A row is
    `stale` if its `updated_at` is earlier than that of its previous version.
    """
    key = spec.id_column
    value_types = {name: dtype for name, dtype in spec.columns.items() if name != key}
    landed_df = landed_df.dropna(subset=key).drop("folder_day")
    baseline_df = clean(
        semi_join(source_df, landed_df.select(*alias_columns(id=key)), "id"), spec.name
    ).withColumns(
        {
            name: null_if_any(name, "")
            for name, dtype in value_types.items()
            if dtype == "string"
        }
    )
    # Baseline rows have a null arrival time, so they sort first.
    chunk = F.struct(*DELIVERY_ORDER, F.shiftright("record_no", _RECORD_CHUNK_BITS))
    versions = with_previous_row(
        union_all([landed_df, baseline_df]), [key], ARRIVAL_ORDER, chunk
    )

    previous = F.col("previous")
    diff_exprs = [
        F.when(~F.col(name).eqNullSafe(previous[name]), name) for name in value_types
    ]
    changed_columns = F.when(
        previous.isNotNull(), null_if_any(F.concat_ws(",", *diff_exprs), "")
    )
    change_kind = (
        F.when(previous.isNull(), "insert")
        .when(changed_columns.isNull(), "unchanged")
        .otherwise("update")
    )
    is_stale = (F.col("updated_at") < previous["updated_at"]).eqNullSafe(True)
    return versions.dropna(subset="arrived_at").select(
        *DELIVERY_KEYS,
        "record_no",
        key,
        *alias_columns(
            change_kind=change_kind, changed_columns=changed_columns, stale=is_stale
        ),
    )


def build_value_history(
    source_df: DataFrame,
    snapshot_date: date,
    landed_df: DataFrame,
    spec: TableSpec,
    column: str,
) -> DataFrame:
    """Build an SCD Type 2 history of `column` per ID, with an exclusive `valid_to` date.

    `source_df` provides the value on `snapshot_date`. Each later folder day uses the last value to
    arrive for it, so late-arriving files are ordered by folder day. The current value has a null
    `valid_to`.
    """
    key = spec.id_column
    folder_date = F.col("folder_day").try_cast("date")
    updates = landed_df.select(
        key, folder_date.alias("valid_from"), column, *ARRIVAL_ORDER
    )
    updates = updates.filter(
        F.col(key).isNotNull() & (F.col("valid_from") > snapshot_date)
    )
    daily_df = get_latest_records(updates, [key, "valid_from"], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )
    baseline_df = deduplicate_by_id(source_df, column, id_as=key).withColumn(
        "valid_from", F.lit(snapshot_date)
    )

    window = Window.partitionBy(key).orderBy("valid_from")
    value = F.struct(column)
    versions = baseline_df.unionByName(daily_df)
    flagged_df = versions.withColumn(
        "same", value.eqNullSafe(F.lag(value).over(window))
    )
    return flagged_df.filter(~F.col("same")).select(
        key, "valid_from", F.lead("valid_from").over(window).alias("valid_to"), column
    )


def get_latest_entity_rows(
    source_df: DataFrame, landed_df: DataFrame, spec: TableSpec, *columns: str
) -> DataFrame:
    """Return each ID with `columns` from its latest landed row, falling back to `source_df`."""
    key = spec.id_column
    versions = [
        source_df.select(F.col("id").alias(key), *columns),
        landed_df.select(key, *columns, *VERSION_COLUMNS),
    ]
    return get_latest_records(
        union_all(versions).dropna(subset=key), [key], VERSION_COLUMNS
    ).drop(*VERSION_COLUMNS)


def with_historical_prices(
    line_items: DataFrame, history: DataFrame, past_prices: DataFrame
) -> DataFrame:
    """Add the `price` as of `order_date`, its `price_from`, and historical and current amounts.

    `history` is the price history from `build_value_history`. Orders that predate a product's first
    validity range use its latest entry in `past_prices` as of the end of the order date.

    To avoid a range join between line items and prices, sale dates and price change dates are
    unioned into one timeline. Each product's window then has at most a few rows per day.
    """
    order_date = F.col("order_date")
    dated_prices = past_prices.withColumns(
        {"order_date": day_of("set_at"), "tracked": F.lit(False)}
    )
    fallback_prices = get_latest_records(
        dated_prices, ["product_id", "order_date"], ["set_at"]
    )
    tracked_prices = history.withColumnsRenamed(
        {"products_id": "product_id", "valid_from": "order_date"}
    )
    price_struct = F.struct("tracked", order_date.alias("price_from"), "price")
    price_changes = union_all(
        [fallback_prices, tracked_prices.withColumn("tracked", F.lit(True))]
    )
    sale_dates = line_items.select("product_id", "order_date").dropna().distinct()

    running_window = Window.partitionBy("product_id").orderBy("order_date")
    as_of_prices = (
        union_all(
            [
                sale_dates,
                price_changes.select(
                    "product_id", "order_date", price_struct.alias("quote")
                ),
            ]
        )
        .withColumn("valid", F.max("quote").over(running_window))
        .filter(F.col("quote").isNull())
        .select("product_id", "order_date", "valid.price", "valid.price_from")
    )
    current_prices = tracked_prices.filter("valid_to IS NULL").select(
        "product_id", F.col("price").alias("today")
    )
    quantity = F.col("quantity")
    return (
        lookup(
            lookup(line_items, as_of_prices, ["product_id", "order_date"]),
            current_prices,
            "product_id",
        )
        .withColumn("amount", quantity * F.col("price"))
        .withColumn("current_amount", quantity * F.col("today"))
        .drop("today")
    )
