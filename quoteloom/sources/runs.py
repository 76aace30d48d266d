"""Validate and report on fetch runs. A batch load accepts or rejects each run as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    shiftright,
    size,
    when,
)

from quoteloom.operators.skew import salted_filter
from quoteloom.operators.stack import union_by_name
from quoteloom.sources.macro_documents import good_observations, is_valid_document
from quoteloom.sources.price_bars import INCOMPLETE, good_bars, rejected_bars
from quoteloom.storage.scratch import materialize

FAILED = "failed"


def accepted_bars(feed: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Return the valid bars from runs with no invalid bars.

    Pass the feed's `rejected_bars` if they are already stored to avoid recomputing them.
    """
    rejected = rejected_bars(feed) if rejected is None else rejected
    return _exclude_failed_runs(good_bars(feed), rejected.where("fails_run"), "bar_id")


def accepted_observations(documents: DataFrame) -> DataFrame:
    """Return the observations from runs with no invalid documents.

    The parsed ``documents`` are read twice, so they should be materialized.
    """
    return good_observations(
        _exclude_failed_runs(documents, documents.where(~is_valid_document()), "doc_id")
    )


def price_run_report(
    feed: DataFrame, rejected: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Count each run's distinct bars by outcome and its submitted rows, including unchanged ones.

    ``rejected`` holds the feed's `rejected_bars`. Pass ``runs`` to also report runs that delivered
    no bars.
    """
    bars = union_by_name(
        [_distinct_bar_counts(feed), rejected.select("run_id", "reason")]
    )
    if runs is not None:
        bars = union_by_name([bars, runs.select("run_id")])
    run_counts = bars.groupBy("run_id").agg(
        coalesce(F.sum("bars"), lit(0)).alias("bars"),
        count_if(col("reason") == INCOMPLETE).alias("skipped"),
        count_if(col("reason") != INCOMPLETE).alias("invalid"),
    )
    return with_status(run_counts, col("invalid") > 0, col("bars") - col("skipped"))


def macro_run_report(documents: DataFrame) -> DataFrame:
    """Count each run's parsed documents by outcome and its submitted observations."""
    null_count = size(F.filter(col("entries.valor"), isnull))
    run_counts = documents.groupBy("run_id").agg(
        F.count("*").alias("documents"),
        count_if(~is_valid_document()).alias("bad_documents"),
        F.sum(size("entries")).alias("rows_submitted"),
        F.sum(null_count).alias("null_values"),
    )
    failed = col("bad_documents") > 0
    run_counts = run_counts.withColumn(
        "null_values", _zero_if(failed, col("null_values"))
    )
    return with_status(run_counts, failed, col("rows_submitted"))


def with_status(runs: DataFrame, failed: Column, valid_row_count: Column) -> DataFrame:
    """Add each run's ``rows_submitted`` (zero for failed runs) and ``status``."""
    status = (
        when(failed, FAILED)
        .when(col("rows_submitted") == 0, "empty")
        .otherwise("loaded")
    )
    run_counts = runs.withColumn("rows_submitted", _zero_if(failed, valid_row_count))
    return run_counts.withColumn("status", status)


def _distinct_bar_counts(feed: DataFrame) -> DataFrame:
    """Return partial counts in ``bars`` that sum to each run's exact distinct bar count.

    Ids are packed into bitmaps of 64 consecutive values, so tasks need not hold a row per bar.
    """
    bit_mask = expr("shiftleft(1L, int(bar_id & 63))")
    buckets = feed.groupBy("run_id", shiftright("bar_id", 6))
    return buckets.agg(bit_count(bit_or(bit_mask)).alias("bars")).select(
        "run_id", "bars"
    )


def _exclude_failed_runs(
    df: DataFrame, invalid_rows: DataFrame, id_col: str
) -> DataFrame:
    # Materializing gives the planner size statistics, so the feed shuffles only if many runs fail.
    failed_runs = materialize(invalid_rows.select("run_id").distinct(), "failed-runs")
    return salted_filter(df, failed_runs, "run_id", id_col, "left_anti")


def _zero_if(condition: Column, count: Column) -> Column:
    return when(condition, 0).otherwise(count)
