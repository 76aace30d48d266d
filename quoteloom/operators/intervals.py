"""Point-in-time maximum over active intervals, computed without a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from quoteloom.operators.ordered import prepare_ordered_rows, running_max_scan
from quoteloom.operators.stack import union_by_name
from quoteloom.storage.scratch import materialize

# Shift timestamps to non-negative microseconds so they can be compared bitwise.
_EPOCH_OFFSET = 1 << 61
_MAX_TIMESTAMP = (1 << 62) - 1


def max_over_active_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    as_of: str,
    start: str,
    end: str,
    value: str,
) -> DataFrame:
    """Return each distinct point with the max ``value`` of its key's intervals active at ``as_of``.

    Intervals are half-open timestamp ranges ``[start, end)``, where a null endpoint is unbounded.
    The value is null if no interval contains the point.

    A range join would cost O(points * intervals) on a hot key. Instead, the time axis is
    recursively bisected into blocks, and each interval is split at the coarsest boundary it
    crosses. Both segments then touch a boundary of their block, so a running maximum toward that
    boundary covers every point in the block. Each point probes one block per block size in use, of
    which there are at most 62.
    """
    segments = materialize(
        _aggregate_interval_segments(intervals, key, start, end, value), "pieces"
    )
    levels = [row[0] for row in segments.select("_level").distinct().collect()] or [0]
    probes = (
        points.distinct()
        .withColumns(
            {"_level": explode(lit(levels)), "_point": struct(*points.columns)}
        )
        .select(key, "_level", "_point", *_block_and_offset(_to_shifted_micros(as_of)))
        .withColumns({"_asks": lit(True), "_tie": xxhash64("_point")})
    )
    events = union_by_name(
        [segments.withColumns({"_asks": lit(False), "_tie": lit(0)}), probes]
    )
    ordered = prepare_ordered_rows(
        events, [key, "_level", "_block"], ["_place_in_block", "_asks", "_tie"]
    )
    return (
        ordered.scan(_greatest=running_max_scan(col(value)))
        .rows()
        .where("_asks")
        .groupBy("_point")
        .agg(F.max("_greatest").alias(value))
        .select("_point.*", value)
    )


def _aggregate_interval_segments(
    intervals: DataFrame, key: str, start: str, end: str, value: str
) -> DataFrame:
    first_micros = coalesce(_to_shifted_micros(start), lit(0))
    last_micros = coalesce(_to_shifted_micros(end) - 1, lit(_MAX_TIMESTAMP))
    highest_differing_bit = length(F.bin(first_micros.bitwiseXOR(last_micros))) - 1
    endpoints = intervals.where(first_micros <= last_micros).select(
        key,
        value,
        highest_differing_bit.alias("_level"),
        explode(array(first_micros, last_micros)).alias("_instant"),
    )
    by_segment = endpoints.groupBy(key, "_level", *_block_and_offset(col("_instant")))
    return by_segment.agg(F.max(value).alias(value))


def _block_and_offset(micros: Column) -> list[Column]:
    """Return the block ID and the sort offset within that block.

    Even blocks hold interval starts and are scanned forward in time; odd blocks hold interval ends
    and are scanned backward.
    """
    block = call_function("shiftright", micros, col("_level"))
    offset = when(block.bitwiseAND(1) == 0, micros).otherwise(-micros)
    return [block.alias("_block"), offset.alias("_place_in_block")]


def _to_shifted_micros(timestamp_col: str) -> Column:
    return unix_micros(timestamp_col) + _EPOCH_OFFSET
