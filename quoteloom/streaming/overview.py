"""A live market overview built from the price, macro and exchange-rate streams.

The job stores only readings that could still appear in the overview. For a ticker or venue, that is
the latest reading. For a series, it is the current value for every date, because the overview falls
back to the previous date when a value is retracted. The three streams are unioned into one query,
so they share a checkpoint and the overview has a single writer.

The candidates and overview tables use the same bucketing, and each micro-batch rewrites only the
buckets that contain its keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from quoteloom import schemas
from quoteloom.models.overview import (
    FX,
    MACRO,
    METRIC_KEY,
    PRICE,
    READING_COLUMNS,
    to_metric_schema,
    get_latest_closes,
)
from quoteloom.models.venues import filter_valid_quotes
from quoteloom.operators.latest import latest_per_key, top_row_per_key
from quoteloom.operators.stack import union_by_name
from quoteloom.session import shuffle_width
from quoteloom.sources.macro_documents import good_observations, parse_payloads
from quoteloom.sources.price_bars import good_bars
from quoteloom.storage.tables import StoredTable
from quoteloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_landing_stream,
    start_job,
)
from quoteloom.warehouse import Warehouse

_OVERVIEW_COLUMNS = "metric_type string, metric_key string, fecha date, value double, secondary_value double"
# Series history is most of the state. Partition by metric type so price and FX batches skip it.
_BUCKETING_OPTIONS = {
    "partition": f"array_position(array('{PRICE}', '{MACRO}', '{FX}'), metric_type)",
    "bucket_by": "metric_key",
    "finer": 4,
}
# Initial readings and quotes have a null fetch, which ranks below any other fetch. Ties between
# quotes are broken by their values.
_READING_ORDER = ("fecha", "fetch", "value", "secondary_value")
_FETCH_TYPE = "struct<fetched_at: timestamp, landing_id: bigint, entry_no: int>"


def live_overview_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of overview values, without labels, as of the last micro-batch."""
    return warehouse.table(
        "live/market_overview", _OVERVIEW_COLUMNS, METRIC_KEY, **_BUCKETING_OPTIONS
    )


def start_live_overview(
    warehouse: Warehouse,
    prices: DataFrame,
    observations: DataFrame,
    price_feed: str,
    macro_feed: str,
    exchange_rates: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a job that updates `live_overview_table`, seeding it from the given history if new."""
    overview_table = live_overview_table(warehouse)
    candidates_table = _candidates_table(warehouse)
    if not overview_table.exists():
        candidates_table.replace(_initial_readings(prices, observations))
        overview_table.replace(_get_latest_readings(candidates_table.read()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_readings = top_row_per_key(
            batch_df, candidates_table.layout.keys, _READING_ORDER
        )
        if affected_partitions := candidates_table.upsert(
            latest_readings, newer_by=_READING_ORDER
        ):
            overview_table.replace(
                _get_latest_readings(candidates_table.read(affected_partitions)),
                affected_partitions,
            )

    stream = _landed_readings(
        read_landing_stream(warehouse.spark, price_feed, schemas.PRICE_FEED, pace),
        read_landing_stream(warehouse.spark, macro_feed, schemas.MACRO_FEED, pace),
        read_landing_stream(
            warehouse.spark, exchange_rates, schemas.EXCHANGE_RATES, pace
        ),
    )
    return start_job(warehouse, "market_overview", stream, process_batch, pace)


def _candidates_table(warehouse: Warehouse) -> StoredTable:
    columns = f"{_OVERVIEW_COLUMNS}, slot int, fetch {_FETCH_TYPE}"
    return warehouse.table(
        "live/overview_candidates", columns, (*METRIC_KEY, "slot"), **_BUCKETING_OPTIONS
    )


def _initial_readings(prices: DataFrame, observations: DataFrame) -> DataFrame:
    readings = union_by_name(
        [
            to_metric_schema(get_latest_closes(prices), PRICE),
            to_metric_schema(observations, MACRO),
        ]
    )
    return _with_slot(readings).withColumn("fetch", lit(None))


def _landed_readings(
    bars: DataFrame, documents: DataFrame, rates: DataFrame
) -> DataFrame:
    bar_fetch = struct("fetched_at", "bar_id", lit(0)).cast(_FETCH_TYPE).alias("fetch")
    entry_fetch = (
        struct("fetched_at", "doc_id", "entry_no").cast(_FETCH_TYPE).alias("fetch")
    )
    # A small file can hold a lot of JSON, so repartition to parallelize parsing across all cores.
    parsed = parse_payloads(
        documents.repartition(shuffle_width(documents.sparkSession))
    )
    readings = [
        to_metric_schema(good_bars(bars), PRICE, bar_fetch),
        to_metric_schema(good_observations(parsed), MACRO, entry_fetch),
        to_metric_schema(filter_valid_quotes(rates), FX),
    ]
    return _with_slot(union_by_name(readings))


def _with_slot(readings: DataFrame) -> DataFrame:
    """Add ``slot``, part of the deduplication key: the epoch day for macro series, otherwise 0."""
    is_macro = col("metric_type") == MACRO
    return readings.withColumn("slot", when(is_macro, unix_date("fecha")).otherwise(0))


def _get_latest_readings(candidates: DataFrame) -> DataFrame:
    date_col, *value_cols = READING_COLUMNS
    return latest_per_key(
        candidates.where(col("value").isNotNull()), METRIC_KEY, date_col, value_cols
    )
