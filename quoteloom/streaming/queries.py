"""Queries that run the streaming jobs until all files in a data directory are processed.

Each query runs its job in a new scratch warehouse and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models.queries import stg_macro, stg_prices
from quoteloom.plans.trial import create_scratch_warehouse
from quoteloom.sources.folder import table_path
from quoteloom.streaming import monitors, overview, upserts
from quoteloom.warehouse import Warehouse


def stream_upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all valid bars into the price table and return the result."""
    warehouse = create_scratch_warehouse(spark, data_dir, "prices")
    upserts.start_price_upserts(
        warehouse, table_path(data_dir, "price_feed")
    ).awaitTermination()
    return warehouse.prices.read().drop("landing_id")


def stream_upsert_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all valid documents into the macro table and return the result."""
    warehouse = create_scratch_warehouse(spark, data_dir, "macro_observations")
    upserts.start_macro_upserts(
        warehouse, table_path(data_dir, "macro_feed")
    ).awaitTermination()
    return warehouse.macro_observations.read().drop("landing_id")


def stream_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live overview after streaming the price, macro and exchange-rate feeds."""
    warehouse = Warehouse.in_scratch(spark)
    overview.start_live_overview(
        warehouse,
        stg_prices(spark, data_dir),
        stg_macro(spark, data_dir),
        price_feed=table_path(data_dir, "price_feed"),
        macro_feed=table_path(data_dir, "macro_feed"),
        exchange_rates=table_path(data_dir, "exchange_rates"),
    ).awaitTermination()
    return overview.live_overview_table(warehouse).read()


def stream_price_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per incoming bar whose close differs from the stored close."""
    warehouse = Warehouse.in_scratch(spark)
    feed_path = table_path(data_dir, "price_feed")
    prices = stg_prices(spark, data_dir)
    monitors.start_revision_alerts(warehouse, feed_path, prices).awaitTermination()
    return monitors.revision_alerts_table(warehouse).read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, coverage and data quality metrics for the price feed."""
    warehouse = Warehouse.in_scratch(spark)
    monitors.start_feed_health(
        warehouse, table_path(data_dir, "price_feed")
    ).awaitTermination()
    return monitors.feed_health_table(warehouse).read()


def stream_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of price requests by outcome."""
    warehouse = Warehouse.in_scratch(spark)
    request_log_path = table_path(data_dir, "price_requests")
    prices = stg_prices(spark, data_dir)
    monitors.start_lookup_outcomes(
        warehouse, request_log_path, prices
    ).awaitTermination()
    return monitors.lookup_outcomes_table(warehouse).read()
