"""Deduplication to one row per key. Both operators reduce rows map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, max_by, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest ``time_col`` for each key, with the ``value_cols`` from that row.

    ``time_col`` must be unique within a key. With numeric values this is a hash aggregation and
    needs no sort. Use `top_row_per_key` when ties must be broken.
    """
    return df.groupBy(*keys).agg(
        F.max(time_col).alias(time_col),
        *[max_by(col, time_col).alias(col) for col in value_cols]
    )


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top row for each key, ranked by ``order_by`` descending with nulls last.

    Spark plans the rank filter as a partial group limit, so a hot key sends at most one row from
    each input task through the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[desc_nulls_last(col) for col in order_by]
    )
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.where(F.col("_rank") == 1).drop("_rank")
