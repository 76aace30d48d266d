"""Repartitioning of skewed groups into evenly sized partitions."""

import math
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, floor, pmod, xxhash64

TASK_COLUMN = "_task"
MIN_TASK_ROWS, MAX_TASK_ROWS = 50_000, 1_000_000


def repartition_balanced(df: DataFrame, group: str, keys: Sequence[str]) -> DataFrame:
    """Repartition by a new `TASK_COLUMN`, placing each group in as few tasks as its size allows.

    Cumulative row counts give each group a contiguous range of offsets, and the full range is split
    evenly across tasks. Rows with the same group and ``keys`` share a partition. One count per
    group is collected to the driver, so ``group`` must have low cardinality.
    """
    spark = df.sparkSession
    sizes = (
        df.groupBy(col(group).alias("_group")).agg(count("*").alias("_size")).toArrow()
    )
    sizes = sizes.append_column("_end", pc.cumulative_sum(sizes["_size"]))
    total_rows = pc.sum(sizes["_size"]).as_py() or 1
    num_cores = spark.sparkContext.defaultParallelism
    max_tasks = num_cores * math.ceil(total_rows / (num_cores * MAX_TASK_ROWS))
    num_tasks = min(
        max_tasks, max(sizes.num_rows, math.ceil(total_rows / MIN_TASK_ROWS))
    )

    offset = col("_end") - 1 - pmod(xxhash64(*keys), col("_size"))
    task_id = (
        floor(offset / math.ceil(total_rows / num_tasks)).cast("int").alias(TASK_COLUMN)
    )
    group_ranges = broadcast(spark.createDataFrame(sizes))
    joined = df.join(group_ranges, col(group) == col("_group"), "left")
    return joined.select(*df.columns, task_id).repartitionById(num_tasks, TASK_COLUMN)
