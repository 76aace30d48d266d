"""Parse and validate raw macro series, delivered as one JSON document per series and fetch.

A document looks like ``{"observations": [{"date": "2024-03-01", "value": "2.71"}, ...]}``. It is
valid only if it has a series id and every entry is valid. A value that the provider marks as
missing is not an error: it is a real gap in the series and is kept as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_contains_key,
    md5,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)

from quoteloom import schemas
from quoteloom.functions.dates import parse_iso_date
from quoteloom.functions.numbers import is_finite, parse_decimal

# The provider's sentinel for a missing value.
MISSING_VALUE = "."

# Deduplication order: for each series and date, the entry that sorts last is the latest.
OBSERVATION_ORDER = ("fetched_at", "doc_id", "entry_no")

# Parse entries as maps to distinguish an absent field from an explicit null.
_PAYLOAD_SCHEMA = (
    "array<struct<observations: array<map<string, string>>, end_of_payload: string>>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_macro_feed(
    spark: SparkSession,
    location: str | None,
    source_format: str = "parquet",
    **options: str
) -> DataFrame:
    """Read raw documents from landed Parquet files or any other Spark data source."""
    reader = (
        spark.read.format(source_format).schema(schemas.MACRO_FEED).options(**options)
    )
    return reader.load(location)


def parse_documents(feed: DataFrame) -> DataFrame:
    """Deduplicate the raw documents and parse them with `parse_payloads`."""
    return parse_payloads(feed.distinct())


def parse_payloads(feed: DataFrame) -> DataFrame:
    """Replace each payload with typed ``entries`` and its validation errors in ``faults``.

    ``faults`` lists ``(entry_no, reason, raw_text)`` and is empty for a valid document.
    Document-level errors have ``entry_no`` 0. Each document is validated within its own row, so no
    shuffle is needed.
    """
    parsed = _with_raw_entries(feed).withColumn(
        "entries", transform("listed", _parse_entry)
    )
    # The generator blocks predicate pushdown, which would repeat the parsing in each later filter.
    result = inline(array(struct("entries", _validation_errors().alias("faults"))))
    return parsed.select("doc_id", "run_id", "fetched_at", "series_id", result)


def is_valid_document() -> Column:
    """Return whether a parsed document has no validation errors."""
    return size("faults") == 0


def good_observations(documents: DataFrame) -> DataFrame:
    """Explode valid parsed documents into one row per entry, numbered from 1."""
    metadata_cols = ["doc_id", "run_id", "fetched_at", "series_id"]
    entries = documents.where(is_valid_document()).select(
        *metadata_cols, posexplode("entries")
    )
    return entries.select(
        *metadata_cols, (col("pos") + 1).alias("entry_no"), "col.fecha", "col.valor"
    )


def rejected_records(documents: DataFrame) -> DataFrame:
    """Return one row per validation error in the parsed documents, with the offending text."""
    return documents.select(
        "doc_id", "run_id", "fetched_at", "series_id", inline("faults")
    )


def _with_raw_entries(feed: DataFrame) -> DataFrame:
    """Add raw observations as ``listed``; null unless the payload is one object containing them."""
    # Spark stops parsing after the first JSON value, so append a sentinel element to detect
    # trailing garbage. The sentinel holds the payload's own digest, so a payload cannot forge it.
    hashed = feed.withColumn("seal", md5("payload"))
    wrapped = concat(
        lit("["), "payload", lit(',{"end_of_payload":"'), "seal", lit('"}]')
    )
    is_complete = (size("values") == 2) & (
        get("values", 1)["end_of_payload"] == col("seal")
    )
    parsed = hashed.withColumn(
        "values", from_json(wrapped, _PAYLOAD_SCHEMA, _STRICT_JSON)
    )
    return parsed.withColumn(
        "listed", when(is_complete, get("values", 0)["observations"])
    )


def _parse_entry(entry: Column) -> Column:
    value = entry["value"]
    marked_missing = coalesce(value == MISSING_VALUE, map_contains_key(entry, "value"))
    return struct(
        parse_iso_date(entry["date"]).alias("fecha"),
        parse_decimal(value).alias("valor"),
        marked_missing.alias("marked_missing"),
    )


def _validation_errors() -> Column:
    def build_error(entry_no: Column, reason: Column, raw_text: Column) -> Column:
        return struct(
            entry_no.alias("entry_no"),
            reason.alias("reason"),
            raw_text.alias("raw_text"),
        )

    def build_document_errors(reason: str) -> Column:
        return array(build_error(lit(0), lit(reason), col("payload")))

    def validate_entry(entry: Column, index: Column) -> Column:
        is_bad_value = ~coalesce(is_finite(entry["valor"]), entry["marked_missing"])
        reason = when(entry["fecha"].isNull(), "bad_date").when(
            is_bad_value, "bad_value"
        )
        raw_text = to_json(get("listed", index))
        return when(reason.isNotNull(), build_error(index + 1, reason, raw_text))

    is_malformed = col("listed").isNull() | exists("listed", isnull)
    return (
        when(col("series_id").isNull(), build_document_errors("missing_series"))
        .when(is_malformed, build_document_errors("bad_payload"))
        .otherwise(array_compact(transform("entries", validate_entry)))
    )
