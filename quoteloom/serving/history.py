"""History queries. Filters are pushed down to the Parquet scan, and gaps are never filled."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    desc,
    lit,
    row_number,
    trunc,
)

from quoteloom.models.dimensions import with_asset_metadata
from quoteloom.operators.stack import union_by_name
from quoteloom.schemas import MACRO_KEY, MEASURES, PRICE_KEY

_PERIOD = re.compile(r"(?P<count>[1-9][0-9]*)(?P<unit>d|mo|y)")
_MONTHS_PER_UNIT = {"mo": 1, "y": 12}


class UnknownKeyError(LookupError):
    """Raised when a ticker or series has no stored rows."""


def price_history(
    prices: DataFrame, ticker: str, desde: date | None = None, hasta: date | None = None
) -> DataFrame:
    """Return a ticker's bars between two optional, inclusive dates, oldest first.

    A known ticker with no bars in the range returns no rows; an unknown one raises
    `UnknownKeyError`.
    """
    bars = prices.where(col("ticker") == ticker).select(*PRICE_KEY, *MEASURES)
    if bars.isEmpty():
        raise UnknownKeyError(f"No prices are stored for ticker {ticker!r}.")
    if desde is not None:
        bars = bars.where(col("fecha") >= desde)
    if hasta is not None:
        bars = bars.where(col("fecha") <= hasta)
    return bars.orderBy("fecha")


def macro_history(observations: DataFrame, series_id: str) -> DataFrame:
    """Return a series' history with its gaps, oldest first. Raise `UnknownKeyError` if unknown."""
    series = observations.where(col("series_id") == series_id).select(
        *MACRO_KEY, "valor"
    )
    if series.isEmpty():
        raise UnknownKeyError(f"No observations are stored for series {series_id!r}.")
    return series.orderBy("fecha")


def chart_series(prices: DataFrame, assets: DataFrame, num_charts: int) -> DataFrame:
    """Return closing prices and display names for the first ``num_charts`` sorted tickers."""
    tickers = (
        prices.select("ticker").distinct().orderBy("ticker").limit(num_charts).toArrow()
    )
    chart_assets = broadcast(
        with_asset_metadata(prices.sparkSession.createDataFrame(tickers), assets)
    )
    # Filter on literals so the predicate is pushed down and the scan skips other tickers' pages.
    closes = prices.where(col("ticker").isin(tickers["ticker"].to_pylist())).join(
        chart_assets, "ticker"
    )
    return closes.select("ticker", "display_name", "fecha", "close").orderBy(*PRICE_KEY)


def look_back(prices: DataFrame, period: str, as_of: date) -> DataFrame:
    """Return each ticker's bars in a trailing period that ends on ``as_of``.

    ``5d`` selects a ticker's last five bars, regardless of age. ``3mo`` and ``1y`` are calendar
    periods that start the day after ``as_of`` minus the period. ``ytd`` is year to date, and
    ``max`` has no lower bound.
    """
    end_date = lit(as_of)
    bars = prices.where(col("fecha") <= end_date).select(*PRICE_KEY, *MEASURES)
    if period == "max":
        return bars
    if period == "ytd":
        return bars.where(col("fecha") >= trunc(end_date, "year"))
    match = _PERIOD.fullmatch(period)
    if not match:
        raise ValueError(
            f"Unknown period {period!r}; use forms like 5d, 3mo, 1y, ytd or max."
        )
    count = int(match["count"])
    if match["unit"] == "d":
        recency_rank = row_number().over(
            Window.partitionBy("ticker").orderBy(desc("fecha"))
        )
        return (
            bars.withColumn("age", recency_rank).where(col("age") <= count).drop("age")
        )
    return bars.where(
        col("fecha") > add_months(end_date, -count * _MONTHS_PER_UNIT[match["unit"]])
    )


def get_lookback_windows(
    prices: DataFrame, periods: Sequence[str], as_of: date
) -> DataFrame:
    """Union several `look_back` windows, labeling each with a ``period`` column."""
    return union_by_name(
        look_back(prices, period, as_of).select(lit(period).alias("period"), "*")
        for period in periods
    )
