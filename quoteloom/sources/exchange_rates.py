"""Read-only access to exchange rates in bolivianos per dollar. Another team owns the table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom import schemas

CATALOG_PREFIX = "table:"


def read_exchange_rates(spark: SparkSession, location: str) -> DataFrame:
    """Read the rates from a Parquet path, or from the catalog table ``table:<name>``."""
    if location.startswith(CATALOG_PREFIX):
        return _cast_to_schema(spark.table(location.removeprefix(CATALOG_PREFIX)))
    return spark.read.schema(schemas.EXCHANGE_RATES).parquet(location)


def read_exchange_rates_over_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_bounds: tuple[date, date],
    num_partitions: int = 8,
    **options: str,
) -> DataFrame:
    """Read the rates from the source database over parallel JDBC connections.

    ``partition_bounds`` only controls partitioning: out-of-range and null dates are still read.
    """
    reader = spark.read.format("jdbc").options(
        url=url,
        dbtable=table,
        partitionColumn="fecha",
        lowerBound=partition_bounds[0].isoformat(),
        upperBound=partition_bounds[1].isoformat(),
        numPartitions=num_partitions,
        fetchsize=10_000,
    )
    return _cast_to_schema(reader.options(**options).load())


def _cast_to_schema(rates: DataFrame) -> DataFrame:
    return rates.select(*[col(f.name).cast(f.dataType) for f in schemas.EXCHANGE_RATES])
