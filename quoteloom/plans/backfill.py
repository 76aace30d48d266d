"""Backfill planning for gaps in price histories."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    when,
)

from quoteloom.operators.stack import union_by_name
from quoteloom.quality.completeness import find_calendar_gaps

# Lookback periods supported by the price provider. The shortest is in days, the rest in months.
SHORTEST_PERIOD, SHORTEST_PERIOD_DAYS = "5d", 5
PROVIDER_PERIODS = {
    "1mo": 1,
    "3mo": 3,
    "6mo": 6,
    "1y": 12,
    "2y": 24,
    "5y": 60,
    "10y": 120,
}
FULL_HISTORY = "max"


def build_backfill_requests(
    prices: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Return the shortest lookback ``period`` that covers all gaps for each incomplete ticker.

    Periods are measured back from ``as_of``, and a history that ends well before that date has a
    trailing gap. A catalog ticker with no bars needs its full history and has a null
    ``first_missing``. The result can be passed directly to `fetch_prices`.
    """
    bars = prices.where(col("fecha") <= as_of)
    gaps = find_calendar_gaps(bars, until=as_of)
    gap_summary = gaps.groupBy("ticker").agg(
        date_add(F.min("after_fecha"), 1).alias("first_missing"),
        F.sum("missing_weekdays").alias("missing_weekdays"),
    )
    catalog_tickers = catalog.select("ticker").dropna().distinct()
    missing_tickers = catalog_tickers.join(
        bars.select("ticker").distinct(), "ticker", "left_anti"
    )
    covering_periods = [
        when(col("first_missing") > add_months(lit(as_of), -months), period)
        for period, months in PROVIDER_PERIODS.items()
    ]
    is_recent = datediff(lit(as_of), "first_missing") < SHORTEST_PERIOD_DAYS
    period = coalesce(
        when(is_recent, SHORTEST_PERIOD), *covering_periods, lit(FULL_HISTORY)
    )
    return union_by_name([gap_summary, missing_tickers]).withColumn("period", period)
