"""Spark helpers shared by the corpus operators, with bounded memory and disk usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.llm.ragged import slice_by_weight
from quoteloom.sources.folder import table_path
from quoteloom.storage.scratch import materialize

ARROW_BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 19

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def unicode_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_and_release_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Call `materialize` with shuffle cleanup enabled so Spark can delete upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def hint_shuffle_hash(metadata_df: DataFrame) -> DataFrame:
    """Mark a narrow document metadata table as the build side of a shuffle hash join with texts.

    This avoids sorting the texts or broadcasting a table that grows with the corpus.
    """
    return metadata_df.hint("shuffle_hash")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session sets its own limit.

    The default of 10,000 rows can exhaust a small executor's memory when documents are long.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(ARROW_BATCH_BYTES))


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in ``schema`` order."""
    limit_arrow_batches(df.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch using `map_partitions`."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Like `map_batches`, but split the batches with `iter_text_chunks` first."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches)), schema
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map each group to a list of columns with ``applyInArrow``. Group size must be bounded."""
    arrow_schema = parse_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(group.combine_chunks().to_batches()[0])), schema=arrow_schema
        )

    return groups.applyInArrow(process_group, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so arrays derived from ``text`` fit in the CPU cache."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + 64, chunk_bytes
        ):
            yield batch[row_slice]
