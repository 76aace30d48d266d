"""Scheduled incremental load of the runs that have landed since the previous load.

A load first stages both upserts without publishing them and saves their row counts to a write-ahead
intent log. It then publishes the upserts and finally records its runs in the load log. The latest
fetch takes precedence regardless of load order, so an interrupted load is replayed and keeps the
counts it computed before publishing anything.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    xxhash64,
)

from quoteloom.models.overview import MACRO, PRICE
from quoteloom.operators.merge import MATCHED
from quoteloom.operators.skew import salted_filter
from quoteloom.operators.stack import union_by_name
from quoteloom.plans.bronze import (
    fetch_recency_order,
    deduplicate_observations,
    deduplicate_prices,
)
from quoteloom.session import run_concurrently
from quoteloom.sources import runs
from quoteloom.sources.macro_documents import (
    parse_documents,
    read_macro_feed,
    rejected_records,
)
from quoteloom.sources.price_bars import read_price_feed, rejected_bars
from quoteloom.storage import files
from quoteloom.storage.scratch import staged
from quoteloom.storage.tables import PendingUpsert, StoredTable
from quoteloom.warehouse import Warehouse

_LOAD_LOG_COLUMNS = (
    "feed string, run_id bigint, load_no int, status string, rows_submitted bigint, "
    "rows_inserted bigint, rows_replaced bigint"
)
_LOAD_LOG_KEY = ("feed", "run_id")


def loaded_runs_table(warehouse: Warehouse) -> StoredTable:
    """Return the load log: the status and row counts of every processed run, including failures."""
    return warehouse.table(
        "reports/loaded_runs", _LOAD_LOG_COLUMNS, _LOAD_LOG_KEY, "load_no div 32"
    )


def load_new_runs(warehouse: Warehouse, price_feed: str, macro_feed: str) -> DataFrame:
    """Load the unprocessed runs from both landing paths and return the full load log.

    Each run is loaded atomically, regardless of file age. A run must also land all at once: rows
    that arrive after it is logged are ignored. Nothing is written if there are no new runs.
    """
    spark = warehouse.spark
    load_log = loaded_runs_table(warehouse)
    intent_log = warehouse.table(
        "reports/load_in_progress", _LOAD_LOG_COLUMNS, _LOAD_LOG_KEY
    )
    feeds = [
        feed_cls(warehouse, path)
        for feed_cls, path in ((_PriceFeed, price_feed), (_MacroFeed, macro_feed))
        if files.exists(spark, path)
    ]

    def stage_batches(
        stack: ExitStack, feed_runs: list[DataFrame]
    ) -> list[_ValidatedBatch]:
        tasks = [
            partial(feed.stage, df, stack)
            for feed, df in zip(feeds, feed_runs, strict=True)
        ]
        return list(filter(None, run_concurrently(spark, *tasks)))

    def commit(batches: list[_ValidatedBatch]) -> None:
        run_concurrently(
            spark, *[write for batch in batches for write in batch.writes()]
        )
        load_log.upsert_staged(intent_log.read())

    last_started_load_no = _get_last_load_no(intent_log)
    if last_started_load_no > _get_last_load_no(load_log):
        with ExitStack() as stack:
            commit(stage_batches(stack, [feed.runs_in(intent_log) for feed in feeds]))
    with ExitStack() as stack:
        if batches := stage_batches(
            stack, [feed.runs_missing_from(load_log) for feed in feeds]
        ):
            stats = union_by_name(
                run_concurrently(spark, *[batch.effects for batch in batches])
            )
            intent_log.replace(
                stats.withColumn("load_no", lit(last_started_load_no + 1))
            )
            commit(batches)
    return load_log.read()


@dataclass(frozen=True)
class _ValidatedBatch:
    """A batch of one feed's runs: the valid runs' ``upsert`` and the rejected rows (``faults``)."""

    feed: str
    report: DataFrame
    upsert: PendingUpsert
    faults: DataFrame
    quarantine: StoredTable

    def effects(self) -> DataFrame:
        """Return the run report with the number of rows each run will insert and replace."""
        upsert_rows = self.upsert.winners()
        counts = upsert_rows.groupBy("run_id").agg(
            count_if(~col(MATCHED)).alias("rows_inserted"),
            count_if(MATCHED).alias("rows_replaced"),
        )
        run_statuses = self.report.select("run_id", "status", "rows_submitted")
        stats = run_statuses.join(counts, "run_id", "left").fillna(0)
        return stats.withColumn("feed", lit(self.feed))

    def writes(self) -> list[Callable[[], object]]:
        """Return this batch's upserts as independent, idempotent callables."""
        return [
            self.upsert.publish,
            partial(self.quarantine.upsert_staged, self.faults),
        ]


class _Feed(ABC):
    """A landed feed whose records are identified by the column named in ``landing_id``."""

    name: str
    landing_id: str
    read: Callable[[SparkSession, str], DataFrame]

    def __init__(self, warehouse: Warehouse, path: str):
        self.warehouse = warehouse
        self.landed = self.read(warehouse.spark, path)

    def runs_in(self, load_log: StoredTable) -> DataFrame:
        return self._landed_runs(load_log, "semi")

    def runs_missing_from(self, load_log: StoredTable) -> DataFrame:
        return self._landed_runs(load_log, "anti")

    def _landed_runs(self, load_log: StoredTable, join_type: str) -> DataFrame:
        """Semi- or anti-join the landed runs with the log and collect each run's ``files``."""
        logged_runs = load_log.read().where(col("feed") == self.name).select("run_id")
        run_files = self.landed.select("run_id", _file_id().alias("file")).distinct()
        selected_runs = run_files.join(logged_runs, "run_id", join_type)
        return selected_runs.groupBy("run_id").agg(collect_list("file").alias("files"))

    def stage(
        self, selected_runs: DataFrame, stack: ExitStack
    ) -> _ValidatedBatch | None:
        """Validate the selected runs, if any. Their rows stay staged until ``stack`` closes."""

        def stage_rows(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df, self.name))

        selected_runs = stage_rows(selected_runs)
        run_files = selected_runs.select("run_id", explode("files").alias("file"))
        scan_bounds = run_files.agg(
            F.min("run_id"), F.max("run_id"), collect_set("file")
        )
        min_run_id, max_run_id, file_ids = scan_bounds.first()
        if min_run_id is None:
            return None
        # Prune files from earlier loads; the range filter lets Parquet skip row groups in the rest.
        file_rows = self.landed.where(_file_id().isin(file_ids))
        candidates = file_rows.where(col("run_id").between(min_run_id, max_run_id))
        return self.judge(
            salted_filter(candidates, selected_runs, "run_id", self.landing_id),
            stage_rows,
        )

    @abstractmethod
    def judge(
        self, df: DataFrame, stage_rows: Callable[[DataFrame], DataFrame]
    ) -> _ValidatedBatch:
        """Validate whole runs, using ``stage_rows`` to materialize reused DataFrames."""


class _PriceFeed(_Feed):
    name, landing_id, read = PRICE, "bar_id", staticmethod(read_price_feed)

    def judge(
        self, df: DataFrame, stage_rows: Callable[[DataFrame], DataFrame]
    ) -> _ValidatedBatch:
        rejected = stage_rows(rejected_bars(df))
        prices = stage_rows(deduplicate_prices(runs.accepted_bars(df, rejected)))
        return _ValidatedBatch(
            self.name,
            runs.price_run_report(df, rejected),
            self.warehouse.prices.prepare_upsert(
                prices, fetch_recency_order(), ["run_id"]
            ),
            rejected,
            self.warehouse.rejected_bars,
        )


class _MacroFeed(_Feed):
    name, landing_id, read = MACRO, "doc_id", staticmethod(read_macro_feed)

    def judge(
        self, df: DataFrame, stage_rows: Callable[[DataFrame], DataFrame]
    ) -> _ValidatedBatch:
        documents = stage_rows(parse_documents(df))
        observations = stage_rows(
            deduplicate_observations(runs.accepted_observations(documents))
        )
        return _ValidatedBatch(
            self.name,
            runs.macro_run_report(documents),
            self.warehouse.macro_observations.prepare_upsert(
                observations, fetch_recency_order(), ["run_id"]
            ),
            rejected_records(documents),
            self.warehouse.rejected_macro_records,
        )


def _file_id() -> Column:
    """Hash a row's source file name to a compact id. Collisions only cause extra file reads."""
    return xxhash64("_metadata.file_name")


def _get_last_load_no(load_log: StoredTable) -> int:
    return (
        0 if load_log.is_empty() else load_log.read().agg(F.max("load_no")).first()[0]
    )
