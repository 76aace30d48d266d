"""Slowly changing dimension (SCD) Type 2 history: each key's versions and validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from quoteloom.operators.ordered import (
    lead_scan,
    prepare_ordered_rows,
    position,
    lag_scan,
)
from quoteloom.operators.stack import union_by_name


def build_version_history(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
    existing_time_col: str,
) -> DataFrame:
    """Return one row per version, with ``version_no``, ``valid_from`` and ``valid_to``.

    Each key's history starts with its ``existing`` row, if any, regardless of the timestamp in
    ``existing_time_col``. Its distinct ``updates`` follow, sorted by ``order_by``: a timestamp and
    then integer tie-breakers. A new version starts whenever ``value_cols`` differ from the previous
    row, using null-safe equality.
    """
    time_col, *tie_breakers = order_by
    initial_rows = existing.withColumns(
        {time_col: col(existing_time_col), **{name: lit(0) for name in tie_breakers}}
    )
    events = union_by_name(
        df.select(*keys, *value_cols, *order_by, lit(is_update).alias("delivered"))
        for df, is_update in [(initial_rows, False), (updates, True)]
    )
    state = struct(*value_cols)
    return (
        prepare_ordered_rows(events, keys, ["delivered", *order_by])
        .scan(state_before=lag_scan(state))
        .where(~state.eqNullSafe(col("state_before")))
        .scan(version_no=position(), valid_to=lead_scan(col(time_col)))
        .rows()
        .select(
            *keys,
            col("version_no").cast("int"),
            *value_cols,
            col(time_col).alias("valid_from"),
            "valid_to",
            "delivered",
        )
    )
