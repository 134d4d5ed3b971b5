"""Schemas for the lake's inputs and layers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_of(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `fields` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


DAY_PARTITION = ("ingest_date",)
HOUR_PARTITION = ("ingest_date", "ingest_hour")

# A poller's request parameters and the provider's response.
RESPONSE_PAYLOAD_SCHEMA = struct_of(
    watchlist_id=LONG,
    fetched_at=TIMESTAMP,
    body=STRING,
    http_status=LONG,
    vs_currency=STRING,
    requested_ids=STRING,
)
RESPONSE_SCHEMA = struct_of(struct_of(response_id=LONG), RESPONSE_PAYLOAD_SCHEMA)

BRONZE_FILE_SCHEMA = struct_of(
    object_key=STRING,
    ingest_date=STRING,
    ingest_hour=STRING,
    landed_at=TIMESTAMP,
    content=STRING,
)

RECEIPT_SCHEMA = struct_of(
    response_id=LONG,
    status=STRING,
    ingest_ts_utc=STRING,
    ingest_date=STRING,
    ingest_hour=STRING,
    object_key=STRING,
    coins_requested=INT,
    items_returned=LONG,
)
# Location of an envelope in Bronze. Line numbers are 1-based.
ENVELOPE_LOCATION_SCHEMA = struct_of(
    ingest_date=STRING, ingest_hour=STRING, file_name=STRING, line=INT
)
STORED_RECEIPT_SCHEMA = struct_of(
    RECEIPT_SCHEMA, watchlist_id=LONG, fetched_at=TIMESTAMP, file_name=STRING, line=INT
)

POLL_SCHEMA = struct_of(
    ingest_ts_utc=STRING,
    ingest_date=STRING,
    ingest_hour=STRING,
    source=STRING,
    endpoint=STRING,
    vs_currency=STRING,
)
QUOTE_SCHEMA = struct_of(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    market_cap_rank=INT,
    total_volume=DOUBLE,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    price_change_24h=DOUBLE,
    price_change_percentage_1h_in_currency=DOUBLE,
    price_change_percentage_24h_in_currency=DOUBLE,
    price_change_percentage_7d_in_currency=DOUBLE,
)
SILVER_SCHEMA = struct_of(POLL_SCHEMA, QUOTE_SCHEMA)

# The provider's percentage change columns, keyed by lookback period in hours.
REPORTED_CHANGE_COLUMNS = {
    1: "price_change_percentage_1h_in_currency",
    24: "price_change_percentage_24h_in_currency",
    168: "price_change_percentage_7d_in_currency",
}

METRICS_SCHEMA = struct_of(
    avg_price=DOUBLE,
    max_price=DOUBLE,
    min_price=DOUBLE,
    avg_total_volume=DOUBLE,
    avg_market_cap=DOUBLE,
    record_count=LONG,
)
DAILY_KEY_SCHEMA = struct_of(id=STRING, symbol=STRING, ingest_date=STRING)
HOURLY_KEY_SCHEMA = struct_of(DAILY_KEY_SCHEMA, ingest_hour=INT)
DAILY_SCHEMA = struct_of(DAILY_KEY_SCHEMA, METRICS_SCHEMA)
HOURLY_SCHEMA = struct_of(HOURLY_KEY_SCHEMA, METRICS_SCHEMA)

LISTING_SCHEMA = struct_of(
    listed_at=TIMESTAMP,
    vs_currency=STRING,
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    total_volume=DOUBLE,
)
SWEEP_SCHEMA = struct_of(
    ingest_ts_utc=STRING,
    ingest_date=STRING,
    ingest_hour=STRING,
    vs_currency=STRING,
    id=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
)
WATCHLIST_SCHEMA = struct_of(
    watchlist_id=LONG, vs_currency=STRING, requested_ids=STRING
)
TRIGGER_RUN_SCHEMA = struct_of(run_id=LONG, run_at=TIMESTAMP)


def envelope_schema(quote_fields: Iterable[StructField] = QUOTE_SCHEMA) -> StructType:
    """Build the read schema for a Bronze envelope with the given quote fields.

    Non-boolean quote fields are read as strings and cast later, because providers send some
    numbers as JSON strings.
    """
    read_types = {
        field.name: BOOLEAN if field.dataType == BOOLEAN else STRING
        for field in quote_fields
    }
    return struct_of(
        source=STRING,
        base_url=STRING,
        endpoint=STRING,
        ingest_ts_utc=STRING,
        vs_currency=STRING,
        requested_ids=STRING,
        http_status=LONG,
        item_count=LONG,
        data=ArrayType(struct_of(**read_types)),
    )


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: list[str]):
        super().__init__(f"input lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df`, or raise one error listing all missing columns. The check is case-sensitive."""
    existing_columns = set(df.columns)
    if missing := [name for name in columns if name not in existing_columns]:
        raise MissingColumnsError(missing)
    return df
