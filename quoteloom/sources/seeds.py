"""Read the two manually maintained CSV seeds that name and classify assets and indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180, as exported by spreadsheets: quotes are doubled, and quoted fields may span lines.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a seed CSV, preserving its text and treating empty fields as null.

    A header that differs from ``schema``, or a line with too few or too many fields, is an error:
    hand-edited files should fail fast rather than load with misaligned columns.
    """
    # Set the line separator explicitly; Spark's auto-detection would rewrite it in quoted fields.
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    reader = spark.read.schema(schema).options(**CSV_DIALECT, lineSep=line_sep)
    return reader.csv(path, enforceSchema=False, mode="FAILFAST")
