"""Batch loads of the landed feeds.

A load first validates every run, records the run statuses, quarantines invalid records and stages
the rows of the valid runs. It then upserts those rows in a single write. An interrupted load leaves
the raw table unchanged and can be rerun to completion.
"""

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from quoteloom.plans.bronze import deduplicate_observations, deduplicate_prices
from quoteloom.session import run_concurrently
from quoteloom.sources import runs
from quoteloom.sources.macro_documents import (
    parse_documents,
    read_macro_feed,
    rejected_records,
)
from quoteloom.sources.price_bars import read_price_feed, rejected_bars
from quoteloom.sources.seeds import read_seed
from quoteloom.storage.scratch import staged
from quoteloom.storage.tables import StoredTable
from quoteloom.warehouse import Warehouse

log = logging.getLogger(__name__)


class FailedRunsError(RuntimeError):
    """Raised when any run fails in strict mode. Nothing is loaded."""


@dataclass(frozen=True)
class LoadSummary:
    """Totals for one load. Per-run counts are in the warehouse's run reports."""

    runs: int
    failed_runs: int
    rows_submitted: int
    skipped: int = 0


def load_prices(
    warehouse: Warehouse, feed: str | DataFrame, strict: bool = False
) -> LoadSummary:
    """Load price bars from a landing path or a DataFrame.

    An invalid bar fails its whole run. With ``strict``, it aborts the entire load.
    """
    feed_df = (
        feed if isinstance(feed, DataFrame) else read_price_feed(warehouse.spark, feed)
    )
    table = warehouse.prices
    report_table = warehouse.price_run_reports
    table.create_if_absent()
    with staged(rejected_bars(feed_df), "rejected") as rejected, ExitStack() as stack:
        batch, summary, _ = run_concurrently(
            warehouse.spark,
            lambda: _stage_batch(
                stack, deduplicate_prices(runs.accepted_bars(feed_df, rejected))
            ),
            lambda: _record_run_report(
                report_table, runs.price_run_report(feed_df, rejected), strict
            ),
            lambda: warehouse.rejected_bars.upsert_staged(rejected),
        )
        table.upsert_staged(batch)
    return summary


def load_macro(
    warehouse: Warehouse,
    feed: str | DataFrame,
    since: date | None = None,
    strict: bool = False,
) -> LoadSummary:
    """Load macro documents like `load_prices`, optionally skipping entries before ``since``.

    Documents are validated in full, so an invalid entry dated before ``since`` still fails its run.
    """
    feed_df = (
        feed if isinstance(feed, DataFrame) else read_macro_feed(warehouse.spark, feed)
    )
    table = warehouse.macro_observations
    report_table = warehouse.macro_run_reports
    table.create_if_absent()
    parsed = _filter_entries_since(parse_documents(feed_df), since)
    with staged(parsed, "documents") as documents, ExitStack() as stack:
        batch, summary, _ = run_concurrently(
            warehouse.spark,
            lambda: _stage_batch(
                stack, deduplicate_observations(runs.accepted_observations(documents))
            ),
            lambda: _record_run_report(
                report_table, runs.macro_run_report(documents), strict
            ),
            lambda: warehouse.rejected_macro_records.upsert(
                rejected_records(documents)
            ),
        )
        table.upsert_staged(batch)
    return summary


def load_seeds(warehouse: Warehouse, asset_csv: str, indicator_csv: str) -> None:
    """Overwrite both catalog tables from their seed CSV files."""
    seeds = [
        (asset_csv, warehouse.asset_catalog),
        (indicator_csv, warehouse.indicator_catalog),
    ]
    for path, table in seeds:
        table.replace(read_seed(warehouse.spark, path, table.layout.schema))


def _stage_batch(stack: ExitStack, batch: DataFrame) -> DataFrame:
    return stack.enter_context(staged(batch, "batch"))


def _filter_entries_since(documents: DataFrame, since: date | None) -> DataFrame:
    if since is None:
        return documents
    return documents.withColumn(
        "entries", F.filter("entries", lambda e: e["fecha"] >= since)
    )


def _record_run_report(
    report_table: StoredTable, report: DataFrame, strict: bool
) -> LoadSummary:
    """Store the run report and log its totals. With ``strict``, raise if any run failed."""
    report_table.replace(report)
    sum_columns = [
        name for name in ("rows_submitted", "skipped") if name in report.columns
    ]
    totals = report_table.read().agg(
        count("*").alias("runs"),
        count_if(col("status") == runs.FAILED).alias("failed_runs"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in sum_columns],
    )
    summary = LoadSummary(**totals.first().asDict())
    message = (
        f"{summary}; each run is reported in {report_table.versions.current().path}"
    )
    if strict and summary.failed_runs:
        raise FailedRunsError(f"Nothing was loaded, because runs failed: {message}")
    log.log(logging.WARNING if summary.failed_runs else logging.INFO, message)
    return summary
