"""Cross-sectional metrics: top movers, market breadth and return quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    row_number,
    trunc,
    when,
)

from quoteloom.analytics.returns import returns
from quoteloom.models.dimensions import with_asset_metadata
from quoteloom.operators.ordered import count_scan, prepare_ordered_rows, position

QUANTILE_LEVELS = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def get_top_movers(prices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's top gainers and losers, breaking ties by ticker.

    Spark applies the limit within each task first, so a full day of returns is never shuffled to a
    single task.
    """
    simple_return = col("simple_return")
    rank_window = Window.partitionBy("fecha", "direction").orderBy(
        F.abs(simple_return).desc(), "ticker"
    )
    return (
        returns(prices)
        .where(simple_return != 0)
        .withColumn("direction", when(simple_return > 0, "up").otherwise("down"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("fecha", "direction", "place", "ticker", "close", "simple_return")
    )


def breadth(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute market breadth per asset type and day.

    Includes advancer and decliner counts, the exact median return and the advance-decline line.
    The median is computed by ranking rows across slices, because the built-in median would hold
    all of a day's returns in one task's memory.
    """
    simple_return = col("simple_return")
    daily_returns = _get_returns_with_asset_type(prices, assets)
    ordered_returns = prepare_ordered_rows(
        daily_returns, ["asset_type", "fecha"], ["simple_return", "ticker"]
    )
    ranked = ordered_returns.scan(rank=position(), size=count_scan()).rows()
    is_median_row = F.abs(2 * col("rank") - col("size") - 1) <= 1
    daily_breadth = ranked.groupBy("asset_type", "fecha").agg(
        count_if(simple_return > 0).alias("advancers"),
        count_if(simple_return < 0).alias("decliners"),
        count_if(simple_return == 0).alias("unchanged"),
        avg(when(is_median_row, simple_return)).alias("median_return"),
    )
    net_advances = F.sum(col("advancers") - col("decliners"))
    cumulative_window = Window.partitionBy("asset_type").orderBy("fecha")
    return daily_breadth.withColumn(
        "advance_decline_line", net_advances.over(cumulative_window)
    )


def compute_return_quantiles(
    prices: DataFrame, assets: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate return quantiles at `QUANTILE_LEVELS` per asset type and month.

    The relative rank error is at most ``1 / accuracy``.
    """
    estimates = percentile_approx(
        "simple_return", list(QUANTILE_LEVELS.values()), accuracy
    )
    return (
        _get_returns_with_asset_type(prices, assets)
        .groupBy("asset_type", trunc("fecha", "month").alias("month_start"))
        .agg(count("*").alias("n_returns"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[i] for i, name in enumerate(QUANTILE_LEVELS)}
        )
        .drop("estimates")
    )


def _get_returns_with_asset_type(prices: DataFrame, assets: DataFrame) -> DataFrame:
    enriched = with_asset_metadata(returns(prices), assets)
    return enriched.select("asset_type", "fecha", "ticker", "simple_return")
