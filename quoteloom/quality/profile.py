"""Column profiling: null counts and cardinality for exploring unfamiliar relations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from quoteloom.operators.stack import union_by_name
from quoteloom.quality.checks import Relations


def profile_columns(relations: Relations) -> DataFrame:
    """Return exact row, null and distinct counts per column, scanning each relation once.

    NaN counts as one distinct value, and 0.0 equals -0.0. All counts are 0 for an empty relation.
    """

    def profile_relation(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("relation"),
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(column).isNull()).alias("null_count"),
                count_distinct(column).alias("distinct_count"),
            )
            for column in df.columns
        ]
        return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))

    return union_by_name(profile_relation(name, df) for name, df in relations.items())
