"""Exponential smoothing with window functions, without Python UDFs or history truncation."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    when,
)

# Upper bound on the weights within a block, well below the maximum value of a double.
_MAX_WEIGHT = 1e100


def with_exponential_mean(
    df: DataFrame, key: str, order_by: str, value: Column, decay: float, output_col: str
) -> DataFrame:
    """Add an exponential moving average of ``value``, seeded with each key's first value.

    The recurrence ``mean = decay * previous mean + (1 - decay) * value`` unrolls to a running sum
    of values weighted by ``decay ** -step``. These weights would overflow on a long history, so
    they reset in blocks of thousands of rows, and each block carries over the previous block's
    final mean.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1.")
    block_size = max(1, int(math.log(_MAX_WEIGHT) / -math.log(decay)))
    key_window = Window.partitionBy(key).orderBy(order_by)
    block_window = Window.partitionBy(key, "_block").orderBy(order_by)

    index = col("_index")
    step = index % block_size + 1
    decay_factor = F.pow(lit(decay), step)
    contribution = when(index == 0, value).otherwise((1 - decay) * value)
    previous_block_sums = collect_list(when(step == block_size, col("_own"))).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_mean = aggregate(
        "_ends", lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    return (
        df.withColumn("_index", row_number().over(key_window) - 1)
        .withColumn("_block", floor(index / block_size))
        .withColumn(
            "_own", decay_factor * F.sum(contribution / decay_factor).over(block_window)
        )
        .withColumn("_ends", previous_block_sums)
        .select(
            *df.columns, (col("_own") + decay_factor * carried_mean).alias(output_col)
        )
    )
