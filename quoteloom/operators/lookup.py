"""Enrichment from a manually maintained catalog that may have missing keys, duplicates or nulls."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce


def enrich_from_catalog(
    df: DataFrame, catalog: DataFrame, key: str, defaults: Mapping[str, Column]
) -> DataFrame:
    """Add the catalog columns named in ``defaults`` without dropping or duplicating rows.

    For duplicate catalog keys, each column takes its minimum non-null value. Missing values fall
    back to the default. The catalog grows with the data, so the join has no broadcast hint: Spark
    broadcasts it only while it is below the session's size threshold.
    """
    lookup = catalog.groupBy(key).agg(*[F.min(name).alias(name) for name in defaults])
    return df.join(lookup, key, "left").withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )
