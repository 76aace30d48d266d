"""The market overview: the latest value of every asset, indicator and venue in long format.

Each section is reduced to one row per key before labels are joined, so each history is scanned
once and only its latest rows are shuffled or joined. Labels may come from a dimension or directly
from a catalog.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    sequence,
)

from quoteloom.functions.dates import month_index, month_start
from quoteloom.models.dimensions import with_asset_metadata, with_indicator_metadata
from quoteloom.models.venues import get_latest_quotes, filter_valid_quotes
from quoteloom.operators.latest import latest_per_key, top_row_per_key
from quoteloom.operators.stack import union_by_name

PRICE = "price"
MACRO = "macro"
FX = "fx"
PRICE_UNIT = "USD"
FX_UNIT = "BOB"

METRIC_KEY = ("metric_type", "metric_key")
READING_COLUMNS = ("fecha", "value", "secondary_value")

# Source columns (key, value, secondary value) for each metric type.
_METRIC_SOURCES = {
    PRICE: ("ticker", "close", None),
    MACRO: ("series_id", "valor", None),
    FX: ("casa", "venta", "brecha_pct"),
}


def to_metric_schema(
    df: DataFrame, metric_type: str, *extra_cols: Column | str
) -> DataFrame:
    """Map price bars, observations or quotes to the overview's common schema."""
    key_col, value_col, secondary_col = _METRIC_SOURCES[metric_type]
    typed_null = lit(None).cast(df.schema[value_col].dataType)
    return df.select(
        lit(metric_type).alias("metric_type"),
        col(key_col).alias("metric_key"),
        "fecha",
        col(value_col).alias("value"),
        (col(secondary_col) if secondary_col else typed_null).alias("secondary_value"),
        *extra_cols,
    )


def get_latest_closes(prices: DataFrame) -> DataFrame:
    """Return the latest closing price for each ticker, regardless of age."""
    return latest_per_key(prices, ["ticker"], "fecha", ["close"])


def get_latest_values(observations: DataFrame) -> DataFrame:
    """Return the latest non-null value for each series. All-null series are omitted."""
    non_null_df = observations.where(col("valor").isNotNull())
    return latest_per_key(non_null_df, ["series_id"], "fecha", ["valor"])


def build_price_overview(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Build the overview rows for assets."""
    latest_df = with_asset_metadata(get_latest_closes(prices), assets)
    return _to_labelled_metrics(latest_df, PRICE, col("display_name"), lit(PRICE_UNIT))


def build_macro_overview(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Build the overview rows for indicators."""
    latest_df = with_indicator_metadata(get_latest_values(observations), indicators)
    return _to_labelled_metrics(latest_df, MACRO, col("display_name"), col("unit"))


def build_fx_overview(rates: DataFrame) -> DataFrame:
    """Build the overview rows for FX venues, with each quote's rate gap as the secondary value."""
    return _to_labelled_metrics(
        get_latest_quotes(rates), FX, col("metric_label"), lit(FX_UNIT)
    )


def overview_mart(
    prices: DataFrame,
    assets: DataFrame,
    observations: DataFrame,
    indicators: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Return one row per metric type and key, as of that metric's latest date."""
    return union_by_name(
        [
            build_price_overview(prices, assets),
            build_macro_overview(observations, indicators),
            build_fx_overview(rates),
        ]
    )


def build_month_end_snapshots(
    prices: DataFrame,
    observations: DataFrame,
    rates: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return month-end overview values for each month from ``start_date`` through ``end_date``.

    Each history is reduced to its latest reading per month, with readings before the period
    assigned to the first month. Readings are then forward-filled until the next one, which avoids
    rescanning the history for each snapshot.
    """
    if start_date > end_date:
        raise ValueError(f"The period from {start_date} to {end_date} is reversed.")
    first_month = month_index(lit(start_date))
    last_month = month_index(lit(end_date))

    def to_metrics_with_month(df: DataFrame, metric_type: str) -> DataFrame:
        month = greatest(month_index(col("fecha")), first_month).alias("month")
        return to_metric_schema(
            df.where(col("fecha") <= last_day(lit(end_date))), metric_type, month
        )

    group_cols = [*METRIC_KEY, "month"]
    non_null_df = observations.where(col("valor").isNotNull())
    daily_df = union_by_name(
        [
            to_metrics_with_month(prices, PRICE),
            to_metrics_with_month(non_null_df, MACRO),
        ]
    )
    month_end_df = union_by_name(
        [
            latest_per_key(daily_df, group_cols, "fecha", ["value"]),
            top_row_per_key(
                to_metrics_with_month(filter_valid_quotes(rates), FX),
                group_cols,
                READING_COLUMNS,
            ),
        ]
    )
    next_month = lead("month").over(Window.partitionBy(*METRIC_KEY).orderBy("month"))
    return (
        month_end_df.withColumn("until", coalesce(next_month - 1, last_month))
        .withColumn("month", explode(sequence("month", "until")))
        .select(
            last_day(month_start(col("month"))).alias("snapshot_date"),
            *METRIC_KEY,
            *READING_COLUMNS,
        )
    )


def _to_labelled_metrics(
    latest_df: DataFrame, metric_type: str, label: Column, unit: Column
) -> DataFrame:
    metrics_df = to_metric_schema(
        latest_df, metric_type, label.alias("metric_label"), unit.alias("unit")
    )
    return metrics_df.select(*METRIC_KEY, "metric_label", *READING_COLUMNS, "unit")
