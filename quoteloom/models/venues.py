"""Quote selection and display labels for exchange venues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from quoteloom.functions.text import title_case
from quoteloom.operators.latest import top_row_per_key

OFFICIAL_VENUE = "oficial"
PARALLEL_VENUE = "binance"

# Display labels for known venues, and the suffix appended to any other venue's name.
VENUE_LABELS = {
    OFFICIAL_VENUE: "Dólar oficial (Bolivia)",
    PARALLEL_VENUE: "Dólar paralelo / Binance (Bolivia)",
}
OTHER_VENUE_SUFFIX = " (Bolivia)"

# A venue can have multiple quotes per day, so quotes are ranked by these columns, descending.
QUOTE_ORDER = ("fecha", "venta", "brecha_pct")


def filter_valid_quotes(rates: DataFrame) -> DataFrame:
    """Return quotes with a non-null venue, date and selling price."""
    is_valid = (
        col("casa").isNotNull() & col("fecha").isNotNull() & col("venta").isNotNull()
    )
    return rates.where(is_valid).select("casa", *QUOTE_ORDER)


def get_latest_quotes(rates: DataFrame) -> DataFrame:
    """Return the latest valid quote and label for each venue. Quote dates may differ by venue."""
    latest = top_row_per_key(filter_valid_quotes(rates), ["casa"], QUOTE_ORDER)
    return latest.select(
        "casa", venue_label(col("casa")).alias("metric_label"), *QUOTE_ORDER
    )


def venue_label(venue_col: Column) -> Column:
    """Return a venue's display label, with a fallback so new venues need no code change."""
    known_labels = [
        when(venue_col == venue, label) for venue, label in VENUE_LABELS.items()
    ]
    return coalesce(
        *known_labels, concat(title_case(venue_col), lit(OTHER_VENUE_SUFFIX))
    )
