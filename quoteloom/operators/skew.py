"""Salted equi-joins that distribute hot keys across many tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quoteloom.session import shuffle_width

ROWS_PER_SALT = 1_000
FILTER_SALTS = 16
# Maximum number of keys a filter broadcasts: a hash table of about 128 MB for 64-bit keys.
MAX_BROADCAST_KEYS = 2_000_000


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    fans_out: bool = False,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run ``skewed.join(other, key, how)`` as an inner or left join, salting the hot keys.

    Adaptive query execution cannot split a hot key when the other side is an aggregate, and it
    detects skew from input bytes, which do not reflect join fan-out. This join distributes a hot
    key's rows across salts and replicates its rows in ``other`` once per salt.

    With N shuffle partitions, only the N most frequent keys need salting: any other key has fewer
    rows than an evenly sized partition. This also bounds the only broadcast table. Finding the hot
    keys reads ``skewed`` a second time, so it must be deterministic.

    Set ``fans_out`` if ``other`` has many rows per key. The join then keeps all of its shuffle
    partitions; otherwise Spark would broadcast or coalesce a small ``skewed``, undoing the salting.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how!r}.")
    join_keys = [key] if isinstance(key, str) else list(key)
    num_partitions = shuffle_width(skewed.sparkSession)
    hot_keys = broadcast(
        skewed.groupBy(*join_keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), *join_keys)
        .limit(num_partitions)
    )
    num_salts = least(coalesce("_salts", lit(1)), lit(4 * num_partitions))
    salted = skewed.join(hot_keys, join_keys, "left").select(
        *skewed.columns, pmod(xxhash64(*skewed.columns), num_salts).alias("_salt")
    )
    replicated = other.join(hot_keys, join_keys, "left").select(
        *other.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    if fans_out:
        salted = salted.repartition(num_partitions, *join_keys, "_salt").hint("merge")
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def salted_filter(
    df: DataFrame, listed: DataFrame, key: str, salt_by: str, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose key is in ``listed``, or exclude them if ``how`` is ``left_anti``.

    A small key list is broadcast unsalted, which avoids a shuffle and therefore any skew. A large
    one is replicated per salt and sort-merge joined. The merge hint stops Spark from broadcasting
    it based on its size before replication. ``df`` is read once and ``listed`` twice.
    """
    keys = listed.select(key)
    if keys.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(keys), key, how).select(*df.columns)
    salts = explode(sequence(lit(0), lit(FILTER_SALTS - 1))).alias("_salt")
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(FILTER_SALTS)))
    replicated = keys.select(key, salts).hint("merge")
    return salted.join(replicated, [key, "_salt"], how).select(*df.columns)
