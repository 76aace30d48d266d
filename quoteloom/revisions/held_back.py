"""Find valid values that all-or-nothing loading skipped because their run failed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from quoteloom.operators.stack import union_by_name


def find_unapplied_values(
    valid: DataFrame,
    accepted: DataFrame,
    stored: DataFrame,
    key: str,
    order_by: Sequence[str],
    measures: Sequence[str],
    shown: str,
) -> DataFrame:
    """Return keys and dates whose latest valid record is missing or outdated in the loaded table.

    The loaded table is ``stored`` after upserting ``accepted``, the valid records from successful
    runs. The latest valid record is always loaded if accepted, so any mismatch is due to a failed
    run. A single aggregation finds both records and pre-aggregates hot keys before the shuffle.
    ``shown`` names the measure reported in ``held_value`` and ``loaded_value``.
    """
    values = struct(*measures).alias("values")
    record = struct(*order_by, "run_id", values)
    candidates = union_by_name(
        [
            valid.select(key, "fecha", record.alias("held")),
            accepted.select(key, "fecha", record.alias("accepted")),
            stored.select(key, "fecha", values.alias("stored")),
        ]
    )
    latest_aggs = [F.max(name).alias(name) for name in ("held", "accepted", "stored")]
    latest_values = col("held.values")
    loaded_values = coalesce("accepted.values", "stored")
    is_unapplied = latest_values.isNotNull() & ~latest_values.eqNullSafe(loaded_values)
    return (
        candidates.groupBy(key, "fecha")
        .agg(*latest_aggs)
        .where(is_unapplied)
        .select(
            col(key).alias("key"),
            "fecha",
            when(loaded_values.isNull(), "missing")
            .otherwise("outdated")
            .alias("problem"),
            "held.run_id",
            latest_values[shown].alias("held_value"),
            loaded_values[shown].alias("loaded_value"),
        )
    )
