"""Update the stored overview values incrementally from a load's rows, without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quoteloom.models.overview import (
    MACRO,
    METRIC_KEY,
    PRICE,
    to_metric_schema,
    get_latest_closes,
    get_latest_values,
)
from quoteloom.operators.latest import latest_per_key, top_row_per_key
from quoteloom.operators.stack import union_by_name
from quoteloom.schemas import MACRO_KEY
from quoteloom.sources.macro_documents import OBSERVATION_ORDER
from quoteloom.sources.price_bars import BAR_ORDER
from quoteloom.storage.scratch import materialize
from quoteloom.storage.tables import StoredTable
from quoteloom.warehouse import Warehouse


def overview_values_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of the latest price and macro values, without labels."""
    schema = "metric_type string, metric_key string, fecha date, value double"
    return warehouse.table("live/overview_values", schema, METRIC_KEY)


def overview_values(prices: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the latest price and macro values from the full histories."""
    latest = {PRICE: get_latest_closes(prices), MACRO: get_latest_values(observations)}
    return union_by_name(
        to_metric_schema(df, metric_type) for metric_type, df in latest.items()
    ).drop("secondary_value")


def update_overview(
    table: StoredTable, bars: DataFrame, incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """Apply a load to the stored overview values and return the resulting `overview_changes`."""
    changes = materialize(
        overview_changes(table.read(), bars, incoming, stored), "overview-changes"
    )
    apply_changes(table, changes)
    return changes


def overview_changes(
    overview: DataFrame, bars: DataFrame, incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the metrics added, changed or removed by ``bars`` and ``incoming`` observations.

    The price history is not read, since a ticker's latest date can only move forward. A series'
    latest date can move back when its latest value is retracted, so the series in the load are
    recomputed together with their ``stored`` observations.
    """
    new_metrics = union_by_name(
        [_get_latest_price_metrics(bars), _get_latest_macro_metrics(incoming, stored)]
    )
    joined = _prefix_value_columns(new_metrics, "new").join(
        _prefix_value_columns(overview, "old"), list(METRIC_KEY), "left"
    )
    old_date = col("old_fecha")
    new_date = col("new_fecha")
    is_unchanged = old_date.eqNullSafe(new_date) & col("old_value").eqNullSafe(
        col("new_value")
    )
    is_backfill = (col("metric_type") == PRICE) & (new_date < old_date)
    change_type = (
        when(is_unchanged | is_backfill, None)
        .when(old_date.isNull(), "added")
        .when(new_date.isNull(), "removed")
        .otherwise("changed")
    )
    diff_columns = ["old_fecha", "old_value", "new_fecha", "new_value"]
    changes = joined.select(
        *METRIC_KEY, change_type.alias("change_type"), *diff_columns
    )
    return changes.where(col("change_type").isNotNull())


def apply_changes(table: StoredTable, changes: DataFrame) -> None:
    """Upsert or delete each changed metric. This operation is idempotent."""
    unchanged = table.read().join(changes, list(METRIC_KEY), "left_anti")
    updated = changes.where(col("new_fecha").isNotNull()).select(
        *METRIC_KEY, col("new_fecha").alias("fecha"), col("new_value").alias("value")
    )
    table.replace(unchanged.unionByName(updated))


def _get_latest_price_metrics(bars: DataFrame) -> DataFrame:
    return to_metric_schema(
        top_row_per_key(bars, ["ticker"], ["fecha", *BAR_ORDER]), PRICE
    )


def _get_latest_macro_metrics(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each incoming series' latest value, or a null date and value if none remains."""
    history = stored.join(
        incoming.select("series_id").distinct(), "series_id", "left_semi"
    )
    merged = top_row_per_key(
        union_by_name([history, incoming]), MACRO_KEY, OBSERVATION_ORDER
    )
    masked = merged.withColumn("fecha", when(col("valor").isNotNull(), col("fecha")))
    return to_metric_schema(
        latest_per_key(masked, ["series_id"], "fecha", ["valor"]), MACRO
    )


def _prefix_value_columns(metrics: DataFrame, prefix: str) -> DataFrame:
    prefixed_columns = [
        col(name).alias(f"{prefix}_{name}") for name in ("fecha", "value")
    ]
    return metrics.select(*METRIC_KEY, *prefixed_columns)
