"""Currency conversion and venue premiums using as-of exchange rates, with no look-ahead."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quoteloom.functions.numbers import is_positive
from quoteloom.models.venues import OFFICIAL_VENUE, PARALLEL_VENUE, filter_valid_quotes
from quoteloom.operators.asof import with_series_as_of
from quoteloom.operators.latest import top_row_per_key
from quoteloom.schemas import PRICE_KEY


def get_daily_quotes(rates: DataFrame) -> DataFrame:
    """Return the highest positive quote per venue and day, breaking ties by highest reported gap."""
    positive_quotes = filter_valid_quotes(rates).where(is_positive(col("venta")))
    return top_row_per_key(positive_quotes, ["casa", "fecha"], ["venta", "brecha_pct"])


def convert_closes_to_bolivianos(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each close at the official and parallel rates, and include the date of each quote."""
    venues = {OFFICIAL_VENUE: OFFICIAL_VENUE, PARALLEL_VENUE: PARALLEL_VENUE}
    converted_cols = []
    for venue in venues:
        converted_cols.append(col(venue)["fecha"].alias(f"{venue}_fecha"))
        converted_cols.append(
            (col("close") * col(venue)["venta"]).alias(f"close_{venue}")
        )
    prices_with_rates = with_series_as_of(
        prices, get_daily_quotes(rates), "casa", "fecha", venues
    )
    return prices_with_rates.select(*PRICE_KEY, "close", *converted_cols)


def compute_venue_premiums(rates: DataFrame) -> DataFrame:
    """Compute each unofficial venue's daily premium over the official rate.

    The gap reported by the venue is also included.
    """
    quotes = get_daily_quotes(rates)
    unofficial_quotes = quotes.where(col("casa") != OFFICIAL_VENUE)
    return with_series_as_of(
        unofficial_quotes, quotes, "casa", "fecha", {"official": OFFICIAL_VENUE}
    ).select(
        *quotes.columns,
        col("official.fecha").alias("oficial_fecha"),
        col("official.venta").alias("oficial_venta"),
        (100 * (col("venta") / col("official.venta") - 1)).alias("premium_pct"),
    )
