"""Latest-value queries. Each takes the market overview and scans it once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from quoteloom.models.overview import FX, MACRO, PRICE
from quoteloom.models.venues import OFFICIAL_VENUE, PARALLEL_VENUE

# Client-facing names of the key and value columns, by metric type.
_CLIENT_FIELD_NAMES = {PRICE: ("ticker", "close"), MACRO: ("series_id", "valor")}


def client_fields(metric_type: str) -> list[Column]:
    """Return the overview columns for a metric type, aliased to their client-facing names."""
    key_name, value_name = _CLIENT_FIELD_NAMES[metric_type]
    return [
        col("metric_key").alias(key_name),
        col("metric_label").alias("display_name"),
        col("fecha"),
        col("value").alias(value_name),
        col("unit"),
    ]


def latest_prices(overview: DataFrame) -> DataFrame:
    """Return each asset's latest close, sorted by ticker in code point order."""
    return (
        overview.where(_is_metric_type(PRICE))
        .select(*client_fields(PRICE))
        .orderBy("ticker")
    )


def latest_indicators(overview: DataFrame) -> DataFrame:
    """Return each indicator's latest published value, sorted by series ID in code point order."""
    return (
        overview.where(_is_metric_type(MACRO))
        .select(*client_fields(MACRO))
        .orderBy("series_id")
    )


def latest_fx(overview: DataFrame) -> DataFrame:
    """Return exactly one row: the official and parallel ``(fecha, value)`` and the reported gap."""
    return overview.where(
        _is_metric_type(FX) & col("metric_key").isin(OFFICIAL_VENUE, PARALLEL_VENUE)
    ).agg(*_fx_fields())


def overview_document(overview: DataFrame) -> DataFrame:
    """Build the dashboard snapshot as one nested row of ``prices``, ``macro`` and ``fx``.

    All three sections share one scan, so they cannot come from different builds. The row holds one
    element per asset and indicator; beyond a few million, use `exports.overview_pages` instead.
    """

    def collect_metrics(metric_type: str) -> Column:
        item = when(_is_metric_type(metric_type), struct(*client_fields(metric_type)))
        return sort_array(collect_list(item))

    return overview.agg(
        collect_metrics(PRICE).alias("prices"),
        collect_metrics(MACRO).alias("macro"),
        struct(*_fx_fields()).alias("fx"),
    )


def _fx_fields() -> list[Column]:
    def get_venue_value(venue: str, value: Column) -> Column:
        return F.max(when(_is_metric_type(FX) & (col("metric_key") == venue), value))

    quote = struct("fecha", "value")
    return [
        get_venue_value(OFFICIAL_VENUE, quote).alias(OFFICIAL_VENUE),
        get_venue_value(PARALLEL_VENUE, quote).alias(PARALLEL_VENUE),
        # The quotes may be from different days, so use the source's gap instead of recomputing it.
        get_venue_value(PARALLEL_VENUE, col("secondary_value")).alias("brecha_pct"),
    ]


def _is_metric_type(metric_type: str) -> Column:
    return col("metric_type") == metric_type
