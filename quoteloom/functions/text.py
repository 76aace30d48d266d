"""Text expressions: surrogate keys, labels and JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_extract_all,
    substr,
    substring,
    to_json,
    transform,
    upper,
)

# Placeholder for null fields in a surrogate key. Uses dbt's sentinel so that keys match dbt's.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def surrogate_key(*columns: str) -> Column:
    """Build an MD5 surrogate key from the hyphen-joined columns. It is stable across revisions."""
    parts = [coalesce(col(name).cast("string"), lit(NULL_KEY_PART)) for name in columns]
    return md5(concat_ws("-", *parts))


def title_case(text: Column) -> Column:
    """Convert text to title case, treating any non-alphanumeric character as a word separator.

    Spark's ``initcap`` only splits on spaces, so it would not convert ``p2p_market`` to
    ``P2p_Market``.
    """

    def capitalize(token: Column) -> Column:
        return concat(upper(substring(token, 1, 1)), substr(token, lit(2)))

    tokens = regexp_extract_all(lower(text), lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    return array_join(transform(tokens, capitalize), "")


def to_json_string(value: Column) -> Column:
    """Serialize a struct or array to JSON with ISO dates and explicit nulls."""
    return to_json(value, {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
