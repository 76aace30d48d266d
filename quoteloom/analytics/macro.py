"""Macro series analytics: as-of joins to prices, monthly panels and year-over-year changes.

Only finite values are used. Series are aligned by observation date, not ingestion time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lag,
    lead,
    max_by,
    sequence,
    try_divide,
    when,
)

from quoteloom.functions.dates import month_index, month_start
from quoteloom.functions.numbers import is_finite
from quoteloom.operators.asof import as_of_join, with_series_as_of
from quoteloom.schemas import MACRO_KEY, PRICE_KEY


def filter_finite_observations(observations: DataFrame) -> DataFrame:
    """Drop observations whose value is null, NaN or infinite."""
    return observations.where(is_finite(col("valor"))).select(*MACRO_KEY, "valor")


def join_closes_with_indicator(
    prices: DataFrame, observations: DataFrame, series_id: str
) -> DataFrame:
    """Join each close to an indicator's as-of value and its change from the prior observation."""
    previous_value = lag("valor").over(Window.partitionBy("series_id").orderBy("fecha"))
    history = filter_finite_observations(observations).withColumn(
        "valor_change", col("valor") - previous_value
    )
    return with_series_as_of(
        prices, history, "series_id", "fecha", {"macro": series_id}
    ).select(
        *PRICE_KEY,
        "close",
        col("macro.fecha").alias("macro_fecha"),
        "macro.valor",
        "macro.valor_change",
    )


def build_monthly_panel(observations: DataFrame) -> DataFrame:
    """Resample each series to monthly frequency, forward-filling its last value across gaps."""
    monthly = (
        filter_finite_observations(observations)
        .groupBy("series_id", month_index(col("fecha")).alias("reported"))
        .agg(
            count("*").alias("n_values"),
            avg("valor").alias("mean_valor"),
            F.max("fecha").alias("last_fecha"),
            max_by("valor", "fecha").alias("last_valor"),
        )
    )
    next_reported_month = lead("reported").over(
        Window.partitionBy("series_id").orderBy("reported")
    )
    is_reported_month = col("month") == col("reported")
    return (
        monthly.withColumn("until", coalesce(next_reported_month - 1, "reported"))
        .withColumn("month", explode(sequence("reported", "until")))
        .select(
            "series_id",
            month_start(col("month")).alias("month_start"),
            when(is_reported_month, col("n_values")).otherwise(0).alias("n_values"),
            when(is_reported_month, col("mean_valor")).alias("mean_valor"),
            "last_fecha",
            "last_valor",
        )
    )


def compute_year_over_year(
    observations: DataFrame, tolerance_days: int = 7
) -> DataFrame:
    """Compute the year-over-year change for each observation.

    The base is the latest value on the same date a year earlier, or up to ``tolerance_days`` before
    that date. The tolerance lets daily and weekly series match across weekends.
    """
    values = filter_finite_observations(observations)
    with_target_date = values.withColumn("target", add_months("fecha", -12))
    matched = as_of_join(
        with_target_date, values, "series_id", "target", "fecha", "base"
    )
    base = when(datediff("target", "base.fecha") <= tolerance_days, col("base"))
    change = col("valor") - base["valor"]
    return matched.select(
        *values.columns,
        base["fecha"].alias("base_fecha"),
        base["valor"].alias("base_valor"),
        change.alias("abs_change"),
        try_divide(100 * change, F.abs(base["valor"])).alias("pct_change"),
    )
