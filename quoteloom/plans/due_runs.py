"""End-to-end extract and load for scheduled runs: fetch, land, validate, then upsert.

A run requests many keys, and any failed key fails the whole run. Responses are landed unmodified,
so any failure can be diagnosed from the landing files.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from quoteloom.models.overview import MACRO, PRICE
from quoteloom.operators.latest import top_row_per_key
from quoteloom.operators.skew import salted_filter
from quoteloom.operators.stack import union_by_name
from quoteloom.plans.bronze import fetch_recency_order, deduplicate_observations
from quoteloom.schemas import PRICE_KEY
from quoteloom.session import run_concurrently
from quoteloom.sources.macro_documents import good_observations, parse_payloads
from quoteloom.sources.price_bars import INCOMPLETE, good_bars, rejection_reason
from quoteloom.sources.providers import Providers, with_bars
from quoteloom.sources.runs import FAILED, with_status
from quoteloom.storage import files
from quoteloom.storage.scratch import staged
from quoteloom.storage.tables import StoredTable
from quoteloom.storage.versions import VersionedFolder
from quoteloom.warehouse import Warehouse

log = logging.getLogger(__name__)


def fetched_runs_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of each run's latest status, with its first failed key and cause, if any."""
    schema = (
        "run_id bigint, feed string, started_at timestamp, status string, rows_submitted bigint, "
        "failed_key string, cause string"
    )
    week_partition = "unix_seconds(started_at) div (7 * 24 * 3600)"
    return warehouse.table("reports/fetched_runs", schema, ("run_id",), week_partition)


def land_responses(
    warehouse: Warehouse, runs: DataFrame, providers: Providers
) -> DataFrame:
    """Fetch each run's distinct keys, write the responses to landing files, and read them back."""
    requests = runs.withColumn("key", explode(array_distinct(array_compact("keys"))))
    landing = VersionedFolder(warehouse.spark, warehouse.path("responses"))
    draft = landing.draft()
    responses = files.write_new_table(providers(requests.drop("keys")), draft.path)
    landing.publish(draft)
    return responses


def fetch_and_load(
    warehouse: Warehouse, runs: DataFrame, providers: Providers
) -> DataFrame:
    """Fetch and load the runs that have not succeeded yet; return the `fetched_runs_table`.

    Duplicates are resolved by latest start time, then highest run id, including across calls. A run
    is marked complete only after both upserts, so an interrupted call is safe to retry.
    """
    spark = warehouse.spark
    run_log = fetched_runs_table(warehouse)
    pending = runs.join(
        run_log.read().where(col("status") != FAILED), "run_id", "left_anti"
    )
    responses = land_responses(warehouse, pending, providers)
    responses = responses.withColumnRenamed("started_at", "fetched_at")
    with (
        staged(
            with_bars(responses.where(col("feed") == PRICE)), "answers"
        ) as price_responses,
        staged(_parse_macro_responses(responses), "documents") as documents,
        staged(
            _compute_run_statuses(pending, responses, price_responses, documents),
            "verdicts",
        ) as run_statuses,
    ):
        failed_runs = run_statuses.where(col("status") == FAILED)
        bars = _get_latest_price_rows(
            salted_filter(price_responses, failed_runs, "run_id", "key", "left_anti")
        )
        valid_documents = salted_filter(
            documents, failed_runs, "run_id", "series_id", "left_anti"
        )
        observations = deduplicate_observations(good_observations(valid_documents))
        run_concurrently(
            spark,
            lambda: warehouse.prices.upsert(bars, fetch_recency_order()),
            lambda: warehouse.macro_observations.upsert(
                observations, fetch_recency_order()
            ),
        )
        run_log.upsert_staged(run_statuses)
        _log_totals(run_statuses)
    return run_log.read()


def _parse_macro_responses(responses: DataFrame) -> DataFrame:
    macro_responses = responses.where((col("feed") == MACRO) & col("error").isNull())
    macro_feed = macro_responses.withColumnsRenamed(
        {"key": "series_id", "body": "payload"}
    )
    return parse_payloads(macro_feed.withColumn("doc_id", col("run_id")))


def _explode_bars(responses: DataFrame) -> DataFrame:
    """Explode each response's bars into price feed rows, using the array index as ``bar_id``."""
    bar_columns = posexplode("bars").alias("bar_id", "bar")
    exploded = responses.select(
        "run_id", "fetched_at", col("key").alias("ticker"), bar_columns
    )
    return exploded.select("*", "bar.*").drop("bar")


def _get_latest_price_rows(responses: DataFrame) -> DataFrame:
    order_by = ("fetched_at", "run_id", "bar_id")
    latest_bars = top_row_per_key(
        good_bars(_explode_bars(responses)), PRICE_KEY, order_by
    )
    return latest_bars.withColumnsRenamed(
        {"fetched_at": "ingested_at", "run_id": "landing_id"}
    )


def _compute_run_statuses(
    runs: DataFrame,
    responses: DataFrame,
    price_responses: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    def select_results(
        df: DataFrame, key: str, cause: Column, row_count: Column
    ) -> DataFrame:
        error = struct(col(key).alias("failed_key"), cause.alias("cause"))
        error = when(cause.isNotNull(), error).alias("fault")
        return df.select("run_id", error, row_count.cast("long").alias("rows"))

    reason = rejection_reason()
    failure_reason = nullif(reason, lit(INCOMPLETE))
    validation_results = union_by_name(
        [
            select_results(
                union_by_name([responses, price_responses]), "key", col("error"), lit(0)
            ),
            select_results(
                _explode_bars(price_responses),
                "ticker",
                failure_reason,
                reason.isNull(),
            ),
            select_results(
                documents, "series_id", get("faults", 0)["reason"], size("entries")
            ),
        ]
    )
    aggregations = F.min("fault").alias("fault"), F.sum("rows").alias("rows")
    run_totals = validation_results.groupBy("run_id").agg(*aggregations)
    run_results = runs.join(run_totals, "run_id", "left").select("*", "fault.*")
    return with_status(run_results, col("cause").isNotNull(), zeroifnull("rows"))


def _log_totals(run_statuses: DataFrame) -> None:
    totals = run_statuses.groupBy("status", "cause").agg(
        count("*"), F.sum("rows_submitted")
    )
    for status, cause, run_count, row_count in totals.collect():
        if cause:
            log.warning("Runs failed with %s: %d", cause, run_count)
        else:
            log.info("Runs %s: %d, with %d rows", status, run_count, row_count)
