"""Shared streaming helpers for reading landing files and processing micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quoteloom.storage import files
from quoteloom.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming job.

    By default, the job processes all available files and stops. Set ``every`` to a processing-time
    interval, such as ``"5 minutes"``, to keep it running. ``files_per_batch`` limits the batch
    size, splitting a backlog across several micro-batches.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()

# By default, Spark ignores new files over a week older than the newest, such as restored files.
_UNLIMITED_FILE_AGE = "365000d"


def read_landing_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: Pace
) -> DataFrame:
    """Read a Parquet landing directory or a single file as a stream, regardless of file age."""
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so match the file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.parquet(path)


def start_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
) -> StreamingQuery:
    """Start the named job, or resume it from its checkpoint in the warehouse."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.path("checkpoints", name))
        .trigger(**trigger)
        .start()
    )
