"""Schemas of the warehouse's input tables.

Column names follow the Spanish vocabulary of the data's consumers: ``fecha`` is a date, ``valor``
a value, ``casa`` an exchange venue, ``compra`` and ``venta`` its buy and sell prices,
``brecha_pct`` its gap to the official rate, ``imputado`` marks an imputed quote, and ``desde`` and
``hasta`` are the start and end dates of a request.

Spark treats every column of a file as nullable, so ``nullable=False`` is enforced when a stored
table is written, not when it is read.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

PRICE_COLUMNS = ("open", "high", "low", "close")
MEASURES = (*PRICE_COLUMNS, "volume")
PRICE_KEY = ("ticker", "fecha")
MACRO_KEY = ("series_id", "fecha")

PRICE_FEED = (
    StructType()
    .add("bar_id", LongType(), nullable=False)
    .add("run_id", LongType(), nullable=False)
    .add("fetched_at", TimestampType(), nullable=False)
    .add("ticker", StringType())
    .add("ts", StringType())
    .add("open", DoubleType())
    .add("high", DoubleType())
    .add("low", DoubleType())
    .add("close", DoubleType())
    .add("volume", DoubleType())
)

PRICE_RUNS = (
    StructType()
    .add("run_id", LongType(), nullable=False)
    .add("started_at", TimestampType(), nullable=False)
    .add("period", StringType(), nullable=False)
    .add("tickers", ArrayType(StringType()), nullable=False)
)

PRICES = (
    StructType()
    .add("ticker", StringType(), nullable=False)
    .add("fecha", DateType(), nullable=False)
    .add("open", DoubleType(), nullable=False)
    .add("high", DoubleType(), nullable=False)
    .add("low", DoubleType(), nullable=False)
    .add("close", DoubleType(), nullable=False)
    .add("volume", LongType(), nullable=False)
    .add("ingested_at", TimestampType(), nullable=False)
)

MACRO_FEED = (
    StructType()
    .add("doc_id", LongType(), nullable=False)
    .add("run_id", LongType(), nullable=False)
    .add("fetched_at", TimestampType(), nullable=False)
    .add("series_id", StringType())
    .add("payload", StringType())
)

MACRO_OBSERVATIONS = (
    StructType()
    .add("series_id", StringType(), nullable=False)
    .add("fecha", DateType(), nullable=False)
    .add("valor", DoubleType())
    .add("ingested_at", TimestampType(), nullable=False)
)

EXCHANGE_RATES = (
    StructType()
    .add("fecha", DateType())
    .add("casa", StringType())
    .add("compra", DoubleType())
    .add("venta", DoubleType())
    .add("brecha_pct", DoubleType())
    .add("imputado", BooleanType())
)

ASSET_CATALOG = (
    StructType()
    .add("ticker", StringType())
    .add("asset_type", StringType())
    .add("display_name", StringType())
)

INDICATOR_CATALOG = (
    StructType()
    .add("series_id", StringType())
    .add("display_name", StringType())
    .add("unit", StringType())
)

PRICE_REQUESTS = (
    StructType()
    .add("request_id", LongType(), nullable=False)
    .add("requested_at", TimestampType(), nullable=False)
    .add("ticker", StringType(), nullable=False)
    .add("desde", DateType())
    .add("hasta", DateType())
)

MACRO_REQUESTS = (
    StructType()
    .add("request_id", LongType(), nullable=False)
    .add("requested_at", TimestampType(), nullable=False)
    .add("series_id", StringType(), nullable=False)
)

FETCH_RUNS = (
    StructType()
    .add("run_id", LongType(), nullable=False)
    .add("feed", StringType(), nullable=False)
    .add("started_at", TimestampType(), nullable=False)
    .add("period", StringType())
    .add("observation_start", DateType())
    .add("keys", ArrayType(StringType()), nullable=False)
)

PROVIDER_RESPONSES = (
    StructType()
    .add("run_id", LongType(), nullable=False)
    .add("key", StringType(), nullable=False)
    .add("attempt", IntegerType(), nullable=False)
    .add("http_status", IntegerType())
    .add("body", StringType())
)

SCHEMAS_BY_NAME = {
    "price_feed": PRICE_FEED,
    "price_runs": PRICE_RUNS,
    "prices": PRICES,
    "macro_feed": MACRO_FEED,
    "macro_observations": MACRO_OBSERVATIONS,
    "exchange_rates": EXCHANGE_RATES,
    "asset_catalog": ASSET_CATALOG,
    "indicator_catalog": INDICATOR_CATALOG,
    "price_requests": PRICE_REQUESTS,
    "macro_requests": MACRO_REQUESTS,
    "fetch_runs": FETCH_RUNS,
    "provider_responses": PROVIDER_RESPONSES,
}
