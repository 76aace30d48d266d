"""Silver layer: typed views of the raw tables. All rows are kept, including nulls and duplicates.

``number_type`` may be a decimal type for consumers that need fixed-point numbers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quoteloom.schemas import PRICE_COLUMNS


def stage_prices(prices: DataFrame, number_type: str = "double") -> DataFrame:
    """Cast the numeric columns of daily price bars and drop the audit columns."""
    numeric_cols = [col(name).cast(number_type) for name in PRICE_COLUMNS]
    return prices.select("ticker", "fecha", *numeric_cols, col("volume").cast("bigint"))


def stage_macro(observations: DataFrame, number_type: str = "double") -> DataFrame:
    """Cast ``valor`` and drop the audit columns. Nulls are real gaps in a series and are kept."""
    return observations.select("series_id", "fecha", col("valor").cast(number_type))


def stage_fx_rates(rates: DataFrame, number_type: str = "double") -> DataFrame:
    """Cast the numeric columns of exchange-rate quotes, keeping imputed rows."""
    numeric_cols = [
        col(name).cast(number_type) for name in ("compra", "venta", "brecha_pct")
    ]
    return rates.select("fecha", "casa", *numeric_cols, "imputado")
