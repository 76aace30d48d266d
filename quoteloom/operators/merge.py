"""DataFrame merge logic for upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, lead, lit, row_number

MATCHED = "_matched"


def merge_by_key(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, replacing matched rows in full, including with nulls.

    Each side must have one row per key. The incoming row takes precedence by default. If
    ``order_by`` is given, the row that sorts highest is kept, so batches can be applied in any
    order.
    """
    incoming = incoming.select(*existing.columns)
    if order_by:
        return merge_stacked(existing.unionByName(incoming), keys, order_by).drop(
            MATCHED
        )
    return incoming.unionByName(existing.join(incoming, list(keys), "left_anti"))


def merge_stacked(
    unioned: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Merge like `merge_by_key`, given the union of both sides. `MATCHED` flags keys found in both.

    Input that is already partitioned by one of the keys is only sorted, not shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    rank = row_number().over(window)
    next_row_marker = lead(lit(True)).over(window)
    ranked = unioned.withColumns({"_rank": rank, MATCHED: next_row_marker.isNotNull()})
    return ranked.where(col("_rank") == 1).drop("_rank")
