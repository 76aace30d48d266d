"""Expressions on sorted arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_at_or_below(array: Column, target: Column, longest: int) -> Column:
    """Count the elements less than or equal to ``target`` using binary search.

    ``array`` must be sorted and have at most ``longest`` elements. Returns 0 if ``array`` or
    ``target`` is null.
    """

    def search_step(count: Column, stride: Column) -> Column:
        return when(get(array, count + stride - 1) <= target, count + stride).otherwise(
            count
        )

    strides = [1 << bit for bit in reversed(range(longest.bit_length()))]
    return aggregate(lit(strides), lit(0), search_step)
