"""Price audits. Ingestion does not validate ranges, so implausible bars are detected here."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    median,
    try_divide,
    when,
)

from quoteloom.analytics.returns import returns
from quoteloom.functions.numbers import is_finite
from quoteloom.schemas import MEASURES, PRICE_COLUMNS, PRICE_KEY

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def find_duplicate_batch_keys(bars: DataFrame) -> DataFrame:
    """Return keys with multiple valid bars in one run, flagging those with conflicting values."""
    measure_conflicts = [F.min(measure) != F.max(measure) for measure in MEASURES]
    batch_key = ["run_id", *PRICE_KEY]
    return (
        bars.select(*batch_key, "bar_id", *MEASURES)
        .distinct()
        .groupBy(*batch_key)
        .agg(
            count("*").alias("n_bars"),
            greatest(*measure_conflicts).alias("conflicting"),
        )
        .where(col("n_bars") > 1)
    )


def find_bar_inconsistencies(prices: DataFrame) -> DataFrame:
    """Return one row per stored bar and failed OHLCV consistency check."""
    low, high = col("low"), col("high")
    all_finite = reduce(and_, [is_finite(col(name)) for name in PRICE_COLUMNS])
    failure_conditions = {
        "non_finite_price": ~all_finite,
        "high_below_low": all_finite & (high < low),
        "open_outside_range": all_finite & ~col("open").between(low, high),
        "close_outside_range": all_finite & ~col("close").between(low, high),
        "non_positive_price": all_finite & (least(*PRICE_COLUMNS) <= 0),
        "negative_volume": all_finite & (col("volume") < 0),
    }
    problems = array(
        *[when(condition, name) for name, condition in failure_conditions.items()]
    )
    return (
        prices.where(greatest(*failure_conditions.values()))
        .select(*PRICE_KEY, explode(problems).alias("problem"))
        .where(col("problem").isNotNull())
    )


def price_spikes(
    prices: DataFrame, threshold: float = 6.0, min_returns: int = 20
) -> DataFrame:
    """Return closes whose log return has an absolute robust z-score above ``threshold``.

    The score uses the median and median absolute deviation, so an outlier cannot mask itself by
    inflating the scale estimate. All steps share a single shuffle by ticker.
    """
    ticker_window = Window.partitionBy("ticker")
    return (
        returns(prices)
        .withColumns(
            {
                "n_returns": count("*").over(ticker_window),
                "distance": col("log_return")
                - median("log_return").over(ticker_window),
            }
        )
        .where(col("n_returns") >= min_returns)
        .withColumn(
            "spread", _MAD_TO_SIGMA * median(F.abs("distance")).over(ticker_window)
        )
        .withColumn("score", try_divide("distance", "spread"))
        .where(F.abs("score") > threshold)
        .select(*PRICE_KEY, "close", "log_return", "score")
    )
