"""Streaming upserts from landing files into the raw tables.

A stream has no run boundaries, so invalid records are quarantined individually and the rest are
loaded. A late-arriving older fetch never overwrites a newer one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom import schemas
from quoteloom.plans.bronze import (
    fetch_recency_order,
    deduplicate_observations,
    deduplicate_prices,
)
from quoteloom.session import run_concurrently
from quoteloom.sources.macro_documents import (
    good_observations,
    parse_documents,
    rejected_records,
)
from quoteloom.sources.price_bars import good_bars, rejected_bars
from quoteloom.storage.scratch import staged
from quoteloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_landing_stream,
    start_job,
)
from quoteloom.warehouse import Warehouse


def start_price_upserts(
    warehouse: Warehouse, feed: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a job that upserts bars from ``feed`` into the price table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.rejected_bars.upsert(rejected_bars(batch_df)),
            lambda: warehouse.prices.upsert(
                deduplicate_prices(good_bars(batch_df)), fetch_recency_order()
            ),
        )

    warehouse.prices.create_if_absent()
    stream = read_landing_stream(warehouse.spark, feed, schemas.PRICE_FEED, pace)
    return start_job(warehouse, "price_upserts", stream, process_batch, pace)


def start_macro_upserts(
    warehouse: Warehouse, feed: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a job that upserts observations from the documents in ``feed`` into the macro table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(parse_documents(batch_df), "documents") as documents:
            observations = deduplicate_observations(good_observations(documents))
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.rejected_macro_records.upsert(
                    rejected_records(documents)
                ),
                lambda: warehouse.macro_observations.upsert(
                    observations, fetch_recency_order()
                ),
            )

    warehouse.macro_observations.create_if_absent()
    stream = read_landing_stream(warehouse.spark, feed, schemas.MACRO_FEED, pace)
    return start_job(warehouse, "macro_upserts", stream, process_batch, pace)
