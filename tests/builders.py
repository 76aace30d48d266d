"""Builders for test rows and tables. Day 1 is 2024-01-01, and hour 0 is 2024-05-01 00:00 UTC."""

import json
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom import schemas

NAN = float("nan")
INF = float("inf")


def day(day_number):
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def hour(offset):
    return datetime(2024, 5, 1, tzinfo=UTC) + timedelta(hours=offset)


def price(ticker, day_number, close, volume=1, stamped=0):
    return (ticker, day(day_number), close, close, close, close, volume, hour(stamped))


def bar(bar_id, ticker, day_or_ts, close, run=1, fetched=1, volume=1.0):
    ts = f"{day(day_or_ts)} 00:00:00+09:00" if isinstance(day_or_ts, int) else day_or_ts
    return (bar_id, run, hour(fetched), ticker, ts, close, close, close, close, volume)


def observation(series_id, day_number, valor, stamped=0):
    return (series_id, day(day_number), valor, hour(stamped))


def document(doc_id, series_id, payload, run=1, fetched=1):
    """Build a macro feed row. ``payload`` is a list of (day, value) pairs or a raw payload."""
    if isinstance(payload, list):
        observations = [
            {"date": str(day(day_number)), "value": value}
            for day_number, value in payload
        ]
        payload = json.dumps({"observations": observations})
    return (doc_id, run, hour(fetched), series_id, payload)


def quote(casa, day_number, venta, gap=None):
    return (day_number and day(day_number), casa, venta, venta, gap, False)


def arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(schema.toNullable())
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, name_or_ddl, rows):
    """Create a DataFrame using the schema of a named table or a DDL string."""
    schema = schemas.SCHEMAS_BY_NAME.get(name_or_ddl) or StructType.fromDDL(name_or_ddl)
    return spark.createDataFrame(arrow_table(schema, rows), schema.toNullable())


def write_landing_file(data_dir, table_name, rows):
    """Write one Parquet file to a table's landing directory and return the directory path."""
    landing_dir = Path(data_dir) / f"{table_name}.parquet"
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(schemas.SCHEMAS_BY_NAME[table_name], rows),
        landing_dir / f"{uuid.uuid4()}.parquet",
    )
    return str(landing_dir)


def write_data_folder(data_dir, **tables):
    """Write all declared tables to ``data_dir``. Omitted tables are written with no rows."""
    for table_name in schemas.SCHEMAS_BY_NAME:
        write_landing_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
