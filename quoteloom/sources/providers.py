"""Provider wire formats: build history requests and parse price responses.

A price response is either a list of ``bars`` with the fields of the price feed, or a chart.
"""

import urllib.error
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    first,
    floor,
    format_string,
    from_json,
    get,
    lit,
    lpad,
    replace,
    struct,
    timestamp_add,
    timestamp_diff,
    to_json,
    transform,
    try_divide,
    try_make_timestamp,
    try_parse_json,
    try_variant_get,
    url_encode,
    when,
)

from quoteloom.functions.numbers import parse_decimal
from quoteloom.models.overview import MACRO, PRICE
from quoteloom.operators.stack import union_by_name
from quoteloom.schemas import MEASURES, PRICE_COLUMNS
from quoteloom.session import register_module_by_value, shuffle_width
from quoteloom.sources.downloads import Provider, download

register_module_by_value(__name__)

# Adds ``body``, ``attempts`` and ``error`` to requests (one row per ``key`` of a scheduled run).
Providers = Callable[[DataFrame], DataFrame]

_MAX_EPOCH_SECONDS = 10**11

# A chart holds parallel arrays: one of epoch seconds, one per measure, and the adjusted closes.
_CHART_SCHEMA = """
    chart struct<result: array<struct<
        meta: struct<exchangeTimezoneName: string>,
        timestamp: array<bigint>,
        indicators: struct<
            quote: array<struct<
                open: array<double>, high: array<double>, low: array<double>,
                close: array<double>, volume: array<double>>>,
            adjclose: array<struct<adjclose: array<double>>>>>>>
"""


def chart_resource(ticker: Column, period: Column) -> Column:
    """Build the URL for a ticker's daily bars, relative to the price provider's chart endpoint."""
    path = replace(url_encode(ticker), lit("+"), lit("%20"))
    return format_string("/%s?interval=1d&range=%s", path, url_encode(period))


def series_resource(series_id: Column, start_date: Column) -> Column:
    """Build the URL for a series, relative to the macro provider's observations endpoint."""
    query = format_string("?series_id=%s&file_type=json", url_encode(series_id))
    return concat_ws("&observation_start=", query, start_date.cast("string"))


def live_providers(price_provider: Provider, macro_provider: Provider) -> Providers:
    """Return a function that routes each request to the provider for its feed."""

    def fetch(requests: DataFrame) -> DataFrame:
        routes = {
            PRICE: (price_provider, chart_resource(col("key"), col("period"))),
            MACRO: (
                macro_provider,
                series_resource(col("key"), col("observation_start")),
            ),
        }
        return union_by_name(
            download(
                requests.where(col("feed") == feed).withColumn("resource", url),
                provider,
            )
            for feed, (provider, url) in routes.items()
        ).drop("resource")

    return fetch


def recorded_providers(responses: DataFrame) -> Providers:
    """Replay recorded responses by run, key and attempt, using the same retry logic as live calls.

    An attempt with no recorded response is treated as a timeout.
    """

    def replay_next(recording: list[dict | None] | None) -> str:
        response = recording.pop(0) if recording else None
        if not response or response["http_status"] is None:
            raise TimeoutError
        if response["http_status"] >= 400:
            raise urllib.error.HTTPError("", response["http_status"], "", None, None)
        return response["body"] or ""

    provider = Provider(
        replay_next, shuffle_width(responses.sparkSession), first_pause_seconds=0
    )
    attempts = [
        first(when(col("attempt") == attempt, struct("http_status", "body")), True)
        for attempt in range(1, provider.attempts + 1)
    ]
    recordings = responses.groupBy("run_id", "key").agg(
        F.array(*attempts).alias("resource")
    )

    def fetch(requests: DataFrame) -> DataFrame:
        return download(
            requests.join(recordings, ["run_id", "key"], "left"), provider
        ).drop("resource")

    return fetch


def with_bars(responses: DataFrame) -> DataFrame:
    """Replace each ``body`` with an array of raw ``bars``, setting ``error`` if parsing fails.

    Measures that are absent or are not JSON numbers become null, so the load skips those bars.
    """
    parsed = responses.withColumns(
        {
            "listed": try_variant_get(
                try_parse_json("body"), "$.bars", "array<variant>"
            ),
            "chart": get(from_json("body", _CHART_SCHEMA)["chart"]["result"], 0),
        }
    )
    tz = coalesce("chart.meta.exchangeTimezoneName", lit("UTC"))
    is_valid_tz = try_make_timestamp(*map(lit, (2000, 1, 1, 0, 0, 0)), tz).isNotNull()
    chart_error = when(col("chart").isNull(), "NoBars").when(
        ~is_valid_tz, "UnknownTimeZone"
    )
    error = coalesce("error", when(col("listed").isNull(), chart_error))
    bars = coalesce(
        transform("listed", _parse_bar_entry),
        when(chart_error.isNull(), _parse_chart_bars(tz)),
    )
    return parsed.withColumns({"error": error, "bars": bars}).drop(
        "body", "listed", "chart"
    )


def _parse_bar_entry(entry: Column) -> Column:
    def parse_measure(name: str) -> Column:
        json_text = to_json(try_variant_get(entry, f"$.{name}", "variant"))
        return parse_decimal(json_text).alias(name)

    return struct(
        try_variant_get(entry, "$.ts", "string").alias("ts"),
        *map(parse_measure, MEASURES),
    )


def _parse_chart_bars(tz: Column) -> Column:
    """Parse the ``chart`` column into an array of bars.

    Where an adjusted close is available, OHLC prices are scaled by its ratio to the close to adjust
    for splits and dividends.
    """
    indicators = col("chart.indicators")
    quote = get(indicators["quote"], 0)
    arrays = {
        "seconds": col("chart.timestamp"),
        "adjusted": get(indicators["adjclose"], 0)["adjclose"],
        **{name: quote[name] for name in MEASURES},
    }

    def build_bar(entry: Column) -> Column:
        adjustment = coalesce(try_divide(entry["adjusted"], entry["close"]), lit(1.0))
        return struct(
            _local_midnight(entry["seconds"], tz).alias("ts"),
            *[(entry[name] * adjustment).alias(name) for name in PRICE_COLUMNS],
            entry["volume"].alias("volume"),
        )

    non_null_arrays = [
        coalesce(array, F.array()).alias(name) for name, array in arrays.items()
    ]
    return transform(arrays_zip(*non_null_arrays), build_bar)


def _local_midnight(seconds: Column, tz: Column) -> Column:
    """The start of an instant's day at the exchange, like ``2024-05-02 00:00:00+09:00``."""
    valid_seconds = when(
        seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds
    )
    utc_ts = timestamp_add(
        "SECOND", valid_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    local_ts = convert_timezone(lit("UTC"), tz, utc_ts)
    utc_offset = timestamp_diff("MINUTE", utc_ts, local_ts)
    hh, mm = (
        lpad(n, 2, "0") for n in (floor(F.abs(utc_offset) / 60), F.abs(utc_offset) % 60)
    )
    sign = when(utc_offset < 0, "-").otherwise("+")
    return concat(
        local_ts.cast("date").cast("string"), lit(" 00:00:00"), sign, hh, lit(":"), mm
    )
