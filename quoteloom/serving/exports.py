"""Precomputed JSON responses, written as UTF-8 files for a static host or a cache to serve.

Dates are ISO strings and nulls are explicit. JSON has no NaN or infinity, so those become null.
Each export is written to a new version of its folder and replaces the previous one once complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from quoteloom.functions.numbers import finite_or_null
from quoteloom.functions.text import to_json_string
from quoteloom.models.overview import MACRO, PRICE
from quoteloom.operators.ordered import prepare_ordered_rows, position
from quoteloom.operators.stack import union_by_name
from quoteloom.schemas import PRICE_COLUMNS
from quoteloom.serving.snapshot import overview_document
from quoteloom.storage.versions import VersionedFolder


def build_history_responses(prices: DataFrame, observations: DataFrame) -> DataFrame:
    """Serialize each ticker's and series' history as a JSON array in ``body``, oldest first."""
    bars = _nullify_non_finite_columns(prices, *PRICE_COLUMNS)
    return union_by_name(
        [
            _serialize_histories(bars, PRICE, "ticker", [*PRICE_COLUMNS, "volume"]),
            _serialize_histories(
                _nullify_non_finite_columns(observations, "valor"),
                MACRO,
                "series_id",
                ["valor"],
            ),
        ]
    )


def overview_pages(overview: DataFrame, page_size: int) -> DataFrame:
    """Paginate each metric type into JSON arrays of ``page_size``, numbered from 1 in key order.

    Unlike the single overview document, no row or task has to hold all metrics.
    """
    metrics = _nullify_non_finite_columns(overview, "value", "secondary_value")
    numbered = (
        prepare_ordered_rows(metrics, ["metric_type"], ["metric_key"])
        .scan(number=position())
        .rows()
    )
    fields = [name for name in overview.columns if name != "metric_type"]
    page = ceil(col("number") / page_size).alias("page")
    return numbered.groupBy("metric_type", page).agg(*_count_and_body(fields))


def export_responses(responses: DataFrame, folder: str) -> str:
    """Write one JSON line per response, with ``body`` nested as JSON. Return the version's path."""
    envelope = to_json_string(
        struct(*[name for name in responses.columns if name != "body"])
    )
    line = concat(lit('{"body":'), "body", lit(","), substr(envelope, lit(2)))
    return _publish_json_lines(responses.select(line), folder)


def read_responses(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a folder's current export. If declared as a string, ``body`` is read as JSON text."""
    version_path = VersionedFolder(spark, folder).current().path
    if version_path is None:
        raise FileNotFoundError(f"Nothing has been exported to {folder}.")
    return spark.read.schema(schema).json(version_path, mode="FAILFAST")


def export_overview(overview: DataFrame, folder: str) -> str:
    """Write the dashboard snapshot as a single JSON document. Return the new version's path."""
    return export_document(overview_document(overview), folder)


def export_document(document: DataFrame, folder: str) -> str:
    """Write each nested row as one JSON document. Return the new version's path."""
    row_struct = _nullify_non_finite_nested(struct(*document.columns), document.schema)
    return _publish_json_lines(document.select(to_json_string(row_struct)), folder)


def _nullify_non_finite_nested(value: Column, data_type: DataType) -> Column:
    """Replace NaN and infinity with null, recursing into arrays and structs."""
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _nullify_non_finite_nested(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _nullify_non_finite_nested(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return finite_or_null(value) if isinstance(data_type, DoubleType) else value


def _serialize_histories(
    df: DataFrame, metric_type: str, key: str, value_columns: list[str]
) -> DataFrame:
    bodies = df.groupBy(key).agg(*_count_and_body([key, "fecha", *value_columns]))
    return bodies.select(
        lit(metric_type).alias("metric_type"),
        col(key).alias("metric_key"),
        "row_count",
        "body",
    )


def _count_and_body(fields: list[str]) -> list[Column]:
    sorted_records = sort_array(collect_list(struct(*fields)))
    return [count("*").alias("row_count"), to_json_string(sorted_records).alias("body")]


def _nullify_non_finite_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: finite_or_null(col(name)) for name in columns})


def _publish_json_lines(lines: DataFrame, folder: str) -> str:
    versions = VersionedFolder(lines.sparkSession, folder)
    draft = versions.draft()
    lines.write.text(draft.path)
    versions.publish(draft)
    return draft.path
