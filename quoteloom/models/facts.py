"""Fact tables with one row per staging row and a deterministic surrogate key."""

from pyspark.sql import DataFrame

from quoteloom.functions.text import surrogate_key
from quoteloom.schemas import MACRO_KEY, MEASURES, PRICE_KEY


def price_fact(prices: DataFrame) -> DataFrame:
    """Build the price fact table, with one row per ticker and trading day."""
    return prices.select(
        surrogate_key(*PRICE_KEY).alias("price_key"), *PRICE_KEY, *MEASURES
    )


def macro_fact(observations: DataFrame) -> DataFrame:
    """Build the macro fact table, with one row per series and date, including null values."""
    key = surrogate_key(*MACRO_KEY).alias("indicator_key")
    return observations.select(key, *MACRO_KEY, "valor")
