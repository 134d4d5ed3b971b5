"""Helpers to build synthetic input rows and to read job results and stored output."""

import datetime as dt
import json
import os
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.schemas import BRONZE_FILE_SCHEMA, SILVER_SCHEMA
from marketlake.sources.datasets import TABLES

START = dt.datetime(2024, 3, 1, tzinfo=dt.UTC)


def time_at(hours: float = 0, minutes: float = 0, micros: int = 0) -> dt.datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + dt.timedelta(hours=hours, minutes=minutes, microseconds=micros)


def partition_of(timestamp: dt.datetime) -> dict:
    """Return the date and hour partition values for `timestamp`."""
    return {"ingest_date": f"{timestamp:%Y-%m-%d}", "ingest_hour": f"{timestamp:%H}"}


def item(coin: str | None, price: object = 1.0, **fields: object) -> dict:
    """Build one element of a provider's response array."""
    return {
        "id": coin,
        "symbol": (coin or "")[:3],
        "name": coin,
        "current_price": price,
        **fields,
    }


def make_quote(
    coin: str, timestamp: dt.datetime, price: float | None = 1.0, **fields: object
) -> dict:
    """Build a Silver row in USD, with partition values derived from `timestamp`."""
    poll_metadata = {
        "ingest_ts_utc": timestamp.isoformat(),
        **partition_of(timestamp),
        "vs_currency": "usd",
    }
    return {**poll_metadata, **item(coin, price), **fields}


def envelope(timestamp: dt.datetime, data: object, **fields: object) -> str:
    """Build the JSON content of a Bronze file."""
    poll_metadata = {
        "source": "test",
        "ingest_ts_utc": timestamp.isoformat(),
        "vs_currency": "usd",
    }
    return json.dumps({**poll_metadata, **fields, "data": data})


def make_bronze_file(
    timestamp: dt.datetime, data: object = None, **fields: object
) -> dict:
    """Build a Bronze file row, using `timestamp` as both the poll time and the landing time."""
    file_metadata = {
        "object_key": uuid.uuid4().hex,
        **partition_of(timestamp),
        "landed_at": timestamp,
    }
    return {**file_metadata, "content": envelope(timestamp, data), **fields}


def make_response(
    number: int, timestamp: dt.datetime, data: object = (), **fields: object
) -> dict:
    """Build a row for a successful API response."""
    request_fields = {
        "watchlist_id": 1,
        "vs_currency": "usd",
        "requested_ids": "alpha,beta",
    }
    response_fields = {
        "fetched_at": timestamp,
        "body": json.dumps(data),
        "http_status": 200,
    }
    return {"response_id": number, **request_fields, **response_fields, **fields}


def make_watchlist(
    number: int, requested_ids: str | None, currency: str | None = "usd"
) -> dict:
    """Build a watchlist row, which configures a poller."""
    return {
        "watchlist_id": number,
        "vs_currency": currency,
        "requested_ids": requested_ids,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from `rows`. Omitted fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from `rows`. Omitted fields are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_silver_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a Silver DataFrame from `make_quote` rows."""
    return make_df(spark, SILVER_SCHEMA, rows)


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a Bronze DataFrame from `make_bronze_file` rows."""
    return make_df(spark, BRONZE_FILE_SCHEMA, rows)


def write_data_dir(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write each table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_bronze_files(bronze_root: str, *files: dict) -> None:
    """Write `make_bronze_file` rows like a poller: one envelope per file, written atomically."""
    for file in files:
        date = file["ingest_date"]
        hour = file["ingest_hour"]
        partition_dir = Path(bronze_root, f"ingest_date={date}", f"ingest_hour={hour}")
        partition_dir.mkdir(parents=True, exist_ok=True)
        temp_path = partition_dir / ".upload"
        temp_path.write_text(file["content"], "utf-8")
        os.utime(temp_path, (file["landed_at"].timestamp(),) * 2)
        temp_path.replace(partition_dir / f"markets_{file['object_key']}.json")


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) as sorted tuples, or scalars if one is named, nulls first."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def data_files(root: str) -> set[str]:
    """Return relative paths of the non-hidden files under `root`. Rewritten files get new names."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*") if path.is_file())
    return {
        str(path) for path in paths if not any(part[0] in "._" for part in path.parts)
    }


def changed_folders(root: str, files_before: set[str]) -> list[str]:
    """Return the directories under `root` whose `data_files` differ from `files_before`."""
    return sorted({str(Path(path).parent) for path in data_files(root) ^ files_before})
