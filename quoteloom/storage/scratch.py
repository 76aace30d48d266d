"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quoteloom.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's ``spark.checkpoint.dir``, grouped by application."""
    app_dir = f"quoteloom-{spark.sparkContext.applicationId}"
    return files.join(
        _get_checkpoint_dir(spark), app_dir, f"{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared Parquet storage and return a DataFrame over those files.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size
    statistics, so the result is broadcast in a join only if it is small. The files are deleted when
    the application exits.
    """
    scratch_dir = scratch_folder(rows.sparkSession, label)
    materialized = files.write_new_table(rows, scratch_dir)
    fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return materialized


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on context exit so long-running jobs do not leak files."""
    scratch_dir = scratch_folder(rows.sparkSession, label)
    materialized = files.write_new_table(rows, scratch_dir)
    try:
        yield materialized
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quoteloom-"))
    return sc.getCheckpointDir()
