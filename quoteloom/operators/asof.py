"""As-of joins that match each row to the latest daily history record on or before its date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    explode,
    first,
    last,
    lit,
    struct,
    when,
)

from quoteloom.operators.stack import union_by_name


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    as_of_col: str,
    date_col: str,
    output_col: str,
) -> DataFrame:
    """Add the key's latest ``history`` row on or before ``as_of_col`` as struct ``output_col``.

    ``history`` must have at most one row per key and ``date_col``. Both sides are unioned, sorted
    and forward-filled, which takes one shuffle and avoids join fan-out. Each key is sorted in a
    single task, so ``df`` should also have only a few rows per key and day.
    """
    history_struct = struct(*[column for column in history.columns if column != key])
    events = union_by_name(
        [
            history.select(
                key, col(date_col).alias("_date"), history_struct.alias(output_col)
            ),
            df.select("*", col(as_of_col).alias("_date"), lit(True).alias("_asks")),
        ]
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy("_date", asc_nulls_first("_asks"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = events.withColumn(
        output_col, last(output_col, ignorenulls=True).over(fill_window)
    )
    return filled.where("_asks").select(*df.columns, output_col)


def with_series_as_of(
    df: DataFrame, history: DataFrame, key: str, date_col: str, series: dict[str, str]
) -> DataFrame:
    """Add one struct column per series, holding its ``history`` row as of ``date_col``.

    ``series`` maps output column names to key values. Every row looks up the same few series, so
    joining on the series key would be heavily skewed. Instead, the as-of join runs once per
    distinct date. The resulting lookup table has one row per day regardless of the size of ``df``,
    so it is broadcast and ``df`` is never shuffled.
    """
    ids = sorted(set(series.values()))
    dates = df.select(date_col).distinct().withColumn(key, explode(lit(ids)))
    matched = as_of_join(
        dates, history.where(col(key).isin(ids)), key, date_col, date_col, "_match"
    )
    daily_lookup = matched.groupBy(date_col).agg(
        *[
            first(when(col(key) == series_id, col("_match")), ignorenulls=True).alias(
                name
            )
            for name, series_id in series.items()
        ]
    )
    return df.join(broadcast(daily_lookup), date_col, "left")
