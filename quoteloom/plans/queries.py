"""Run the batch jobs against a data folder.

The folder is never modified. Each job runs in a new scratch warehouse and returns the resulting
data, making it an end-to-end dry run of the production job.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, octet_length, when

from quoteloom.models.overview import MACRO, PRICE
from quoteloom.models.queries import stg_macro, stg_prices
from quoteloom.operators.stack import union_by_name
from quoteloom.plans import build, incremental
from quoteloom.plans.backfill import build_backfill_requests
from quoteloom.plans.due_runs import fetch_and_load, land_responses
from quoteloom.plans.ingest import load_macro, load_prices
from quoteloom.plans.refresh import refresh
from quoteloom.plans.trial import create_scratch_warehouse
from quoteloom.quality.checks import ERROR, Relations, evaluate
from quoteloom.quality.profile import profile_columns
from quoteloom.quality.rules import BUILD_RULES, with_severity
from quoteloom.schemas import MEASURES
from quoteloom.serving.published import PublishedMarket
from quoteloom.session import run_concurrently
from quoteloom.sources.folder import read_table, table_path
from quoteloom.sources.macro_documents import parse_documents
from quoteloom.sources.providers import Providers, recorded_providers
from quoteloom.sources.runs import accepted_bars, accepted_observations
from quoteloom.storage.scratch import materialize
from quoteloom.warehouse import Warehouse


def fetch_provider_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land all due runs from the recorded providers and return a per-request report."""
    responses = land_responses(
        Warehouse.in_scratch(spark), *_read_runs_and_providers(spark, data_dir)
    )
    status = when(col("error").isNull(), "landed").otherwise("failed").alias("status")
    size_bytes = octet_length("body").alias("bytes")
    return responses.select(
        "feed", "run_id", "key", status, "attempts", size_bytes, "error"
    )


def fetch_and_load_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all due runs, load the valid ones, and return the union of both raw tables."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "prices", "macro_observations"
    )
    fetch_and_load(warehouse, *_read_runs_and_providers(spark, data_dir))
    combined = union_by_name(
        table.read().withColumns({"feed": lit(feed), "key": col(table.layout.keys[0])})
        for feed, table in {
            PRICE: warehouse.prices,
            MACRO: warehouse.macro_observations,
        }.items()
    )
    return combined.select("feed", "key", "fecha", *MEASURES, "valor", "ingested_at")


def ingest_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid run of the price feed and return the price table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "prices")
    load_prices(warehouse, table_path(data_dir, "price_feed"))
    return warehouse.prices.read().drop("landing_id")


def ingest_weekly_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid run of the macro feed and return the macro table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "macro_observations")
    load_macro(warehouse, table_path(data_dir, "macro_feed"))
    return warehouse.macro_observations.read().drop("landing_id")


def ingest_macro_since(
    spark: SparkSession, data_dir: str, since: date | None = date(2023, 1, 1)
) -> DataFrame:
    """Load observations dated on or after ``since`` into a new macro table and return it."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.bootstrap()
    load_macro(warehouse, table_path(data_dir, "macro_feed"), since)
    return warehouse.macro_observations.read().drop("landing_id")


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the star schema, and return each relation's layer and row count."""
    warehouse = Warehouse.in_scratch(spark)
    result = build.rebuild(warehouse, _read_build_sources(spark, data_dir))
    views_and_tables = result.relations | PublishedMarket(warehouse).tables()
    layers = {model.name: model.layer for model in build.MODELS}
    return _count_relation_rows(spark, views_and_tables, "layer", layers)


def checked_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild with every rule blocking, and return each relation's status and row count."""
    result = build.rebuild(
        Warehouse.in_scratch(spark),
        _read_build_sources(spark, data_dir),
        with_severity(ERROR, BUILD_RULES),
        publish_what_passes=True,
    )
    return _count_relation_rows(spark, result.relations, "status", result.statuses)


def read_published_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build, register its ten relations in a new session, and profile every column."""
    warehouse = Warehouse.in_scratch(spark)
    build.rebuild(warehouse, _read_build_sources(spark, data_dir))
    reader_session = spark.newSession()
    view_names = PublishedMarket(
        Warehouse(reader_session, warehouse.root)
    ).create_views()
    profile = profile_columns({name: reader_session.table(name) for name in view_names})
    # Copy the profile (only one row per column) back to the caller's session.
    return spark.createDataFrame(profile.toArrow())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of every build rule, without publishing or stopping on failures."""
    relations = build.define_relations(_read_build_sources(spark, data_dir))
    return evaluate(BUILD_RULES, relations).drop("severity")


def refresh_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds, rebuild, and return the published overview."""
    table_names = ("prices", "macro_observations", "asset_catalog", "indicator_catalog")
    return refresh(
        create_scratch_warehouse(spark, data_dir, *table_names),
        price_feed=table_path(data_dir, "price_feed"),
        macro_feed=table_path(data_dir, "macro_feed"),
        exchange_rates=read_table(spark, data_dir, "exchange_rates"),
    )


def overview_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the overview values, update them from both feeds, and return the changes."""
    table = incremental.overview_values_table(Warehouse.in_scratch(spark))
    stored = stg_macro(spark, data_dir)
    documents = parse_documents(read_table(spark, data_dir, "macro_feed"))
    bars, incoming, _ = run_concurrently(
        spark,
        lambda: accepted_bars(read_table(spark, data_dir, "price_feed")),
        lambda: accepted_observations(materialize(documents, "documents")),
        lambda: table.replace(
            incremental.overview_values(stg_prices(spark, data_dir), stored)
        ),
    )
    return incremental.update_overview(table, bars, incoming, stored)


def price_backfill_plan(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 4, 30)
) -> DataFrame:
    """Return the tickers to backfill, each with the shortest period that covers its gaps."""
    catalog = read_table(spark, data_dir, "asset_catalog")
    return build_backfill_requests(stg_prices(spark, data_dir), catalog, as_of)


def _read_runs_and_providers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Providers]:
    providers = recorded_providers(read_table(spark, data_dir, "provider_responses"))
    return read_table(spark, data_dir, "fetch_runs"), providers


def _read_build_sources(spark: SparkSession, data_dir: str) -> Relations:
    return {name: read_table(spark, data_dir, name) for name in build.SOURCES}


def _count_relation_rows(
    spark: SparkSession, relations: Relations, label_column: str, labels: dict[str, str]
) -> DataFrame:
    """Return the ``row_count`` of each labelled relation, or null if it was not built."""

    def count_rows(name: str) -> DataFrame:
        if name in relations:
            return relations[name].agg(count("*").alias("row_count"))
        return spark.range(1, numPartitions=1).select(
            lit(None).cast("bigint").alias("row_count")
        )

    return union_by_name(
        count_rows(name).select(
            lit(name).alias("relation"), lit(label).alias(label_column), "*"
        )
        for name, label in labels.items()
    )
