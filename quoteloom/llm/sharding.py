"""Assign rows to shards using consistent hashing with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads", 2018.
A key maps to the next virtual node clockwise, skipping nodes whose shards are full.

The ring is divided into equal cells, with virtual nodes at cell boundaries. All keys in an *arc*
(the cells leading up to a virtual node) share a probe sequence. Overflow can therefore be resolved
from per-arc row counts alone, and the rows are shuffled only once, by cell, to be numbered.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    floor,
    from_json,
    inline,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from quoteloom.storage.scratch import materialize

CELL_BITS = 16
VIRTUAL_NODES = 128

_ARC_RUNS_SCHEMA = (
    "array<struct<arc: int, runs: array<struct<first: long, shard: int, slot: long>>>>"
)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    keys: Sequence[str] = ("doc_id",),
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack,
    counts differ by at most one. More slack means fewer rows move when rows or shards are added.

    ``keys`` should uniquely identify rows. Null keys hash like any other value; rows with duplicate
    keys get adjacent positions in nondeterministic order and overflow normally. Empty input gives
    empty output. Existing ``shard`` and ``slot`` columns are replaced, and all others are kept.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node, and no negative slack."
        )
    hashed = df.select(struct("*").alias("row"), xxhash64(*keys).alias("position"))
    hashed = hashed.withColumn("cell", _cell_id(col("position")))
    ring = _build_hash_ring(df.sparkSession, num_shards, virtual_nodes)
    cells = materialize(
        _assign_cells_to_arcs(hashed.groupBy("cell").count(), ring), "cells"
    )
    arc_loads = cells.groupBy("arc").agg(F.sum("count").alias("load"))
    arcs = (
        ring.join(arc_loads, "arc", "left").fillna(0, "load").orderBy("arc").collect()
    )
    capacities = _compute_shard_capacities(
        sum(arc.load for arc in arcs), num_shards, slack
    )
    assignment_plan = from_json(
        lit(json.dumps(_redistribute_overflow(arcs, capacities))), _ARC_RUNS_SCHEMA
    )
    arc_runs = df.sparkSession.range(1, numPartitions=1).select(inline(assignment_plan))

    cell_window = Window.partitionBy("cell").orderBy(
        "position", *(col("row")[key] for key in keys)
    )
    matching_run = element_at(
        F.filter("runs", lambda run: run["first"] <= col("place")), -1
    )
    numbered = (
        hashed.withColumn("place", row_number().over(cell_window) - 1)
        # Safe to broadcast: at most one row per cell or virtual node, regardless of input size.
        .join(broadcast(cells), "cell")
        .join(broadcast(arc_runs), "arc")
        .withColumn("place", col("place") + col("before"))
        .select("row", "place", matching_run.alias("run"))
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        col("run.shard").alias("shard"),
        (col("run.slot") + col("place") - col("run.first")).alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned by shard with each file sorted by slot."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def _cell_id(position: Column) -> Column:
    return shiftright(position, 64 - CELL_BITS)


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Build virtual nodes, numbered clockwise as ``arc``. Adding shards moves no existing node."""
    nodes = spark.range(num_shards, numPartitions=1).select(
        col("id").cast("int").alias("shard"),
        explode(sequence(lit(1), lit(virtual_nodes))).alias("replica"),
    )
    position = xxhash64("shard", "replica")
    arc = row_number().over(Window.orderBy(position, "shard", "replica")) - 1
    return nodes.select(
        "shard", "replica", _cell_id(position).alias("cell"), arc.alias("arc")
    )


def _assign_cells_to_arcs(cell_counts: DataFrame, ring: DataFrame) -> DataFrame:
    """Add each non-empty cell's ``arc`` and its row offset within that arc (``before``)."""
    cells_and_nodes = cell_counts.unionByName(
        ring.select("cell", "arc"), allowMissingColumns=True
    )
    anticlockwise_window = Window.orderBy(desc("cell"))
    cells = cells_and_nodes.withColumn(
        "arc", coalesce(F.min("arc").over(anticlockwise_window), lit(0))
    )
    arc_window = Window.partitionBy("arc").orderBy("cell")
    row_offset = F.sum("count").over(arc_window) - col("count")
    return cells.where(col("count").isNotNull()).withColumn("before", row_offset)


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _redistribute_overflow(arcs: list[Row], capacities: list[int]) -> list[dict]:
    """Split each arc's rows into runs, each with a target shard and a starting slot.

    All rows try their primary node before any overflow, which minimises displaced rows. A shard
    always processes its nodes in the same order, so largely the same rows overflow each time.
    """
    shard_loads = [0] * len(capacities)
    assigned_counts = [0] * len(arcs)
    runs_by_arc: list[list[dict]] = [[] for _ in arcs]
    pending = sorted(arcs, key=lambda arc: (arc.replica, arc.shard))
    probe_distance = 0
    while pending := [arc for arc in pending if assigned_counts[arc.arc] < arc.load]:
        for arc in pending:
            shard = arcs[(arc.arc + probe_distance) % len(arcs)].shard
            run_start = assigned_counts[arc.arc]
            slot = shard_loads[shard]
            if run_length := min(arc.load - run_start, capacities[shard] - slot):
                runs_by_arc[arc.arc].append(
                    {"first": run_start, "shard": shard, "slot": slot}
                )
                assigned_counts[arc.arc] += run_length
                shard_loads[shard] += run_length
        probe_distance += 1
    return [{"arc": arc, "runs": runs} for arc, runs in enumerate(runs_by_arc) if runs]
