"""Read a data directory with one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas
from quoteloom.storage import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(schemas.SCHEMAS_BY_NAME[name]).parquet(
        table_path(data_dir, name)
    )
