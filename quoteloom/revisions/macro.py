"""Macro observation revisions from parsed ``documents``. Invalid ones are skipped individually."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    get,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from quoteloom.functions.arrays import count_at_or_below
from quoteloom.operators.intervals import max_over_active_intervals
from quoteloom.operators.latest import top_row_per_key
from quoteloom.operators.versions import build_version_history
from quoteloom.schemas import MACRO_KEY
from quoteloom.sources.macro_documents import (
    OBSERVATION_ORDER,
    good_observations,
    is_valid_document,
)

_MAX_ENTRIES = 1 << 27


def build_observation_versions(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Build the version history of each observation, starting from its stored value."""
    entries = good_observations(documents)
    return build_version_history(
        stored, entries, MACRO_KEY, ["valor"], OBSERVATION_ORDER, "ingested_at"
    )


def summarize_revisions(versions: DataFrame) -> DataFrame:
    """Return revision count, first and last value and last change time per revised observation."""
    return (
        versions.groupBy(*MACRO_KEY)
        .agg(
            (count("*") - 1).alias("revisions"),
            min_by("valor", "version_no").alias("first_valor"),
            max_by("valor", "version_no").alias("last_valor"),
            max_by("valid_from", "version_no").alias("last_revised_at"),
        )
        .where(col("revisions") > 0)
    )


def get_point_in_time_values(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest published value as of each request's timestamp.

    Later revisions are excluded to avoid look-ahead bias in backtests. Stored rows are treated as
    known from the start. If a value is revised to null, the lookup falls back to an earlier date.
    """
    published = versions.where(col("valor").isNotNull()).select(
        "series_id",
        when(col("delivered"), col("valid_from")).alias("valid_from"),
        "valid_to",
        struct("fecha", "valor").alias("latest"),
    )
    as_of_values = max_over_active_intervals(
        requests,
        published,
        "series_id",
        "requested_at",
        "valid_from",
        "valid_to",
        "latest",
    )
    return as_of_values.select(
        "request_id", "series_id", "latest.fecha", "latest.valor"
    )


def find_withdrawn_observations(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stored rows missing from their series' latest document but within its date range.

    Upserts never delete, so these rows remain after the provider withdraws them.
    """
    document_dates = documents.where(
        is_valid_document() & (size("entries") > 0)
    ).select("series_id", "fetched_at", "doc_id", col("entries.fecha").alias("dates"))
    latest_docs = top_row_per_key(
        document_dates, ["series_id"], ["fetched_at", "doc_id"]
    ).withColumns({"dates": sort_array("dates"), "last_listed": array_max("dates")})
    insertion_index = count_at_or_below(col("dates"), col("fecha"), _MAX_ENTRIES)
    # True if the last document date <= fecha is not fecha itself; null if fecha precedes them all.
    is_missing = get("dates", insertion_index - 1) < col("fecha")
    return (
        stored.join(latest_docs, "series_id")
        .where((col("fecha") < col("last_listed")) & is_missing)
        .select(*MACRO_KEY, "valor", "doc_id")
    )
