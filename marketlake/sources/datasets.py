"""Input tables, each stored in a data directory as a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.session import apply_default_config
from marketlake.sources.files import join_path
from marketlake.sources.table import file_stream

TABLES = {
    "api_responses": schemas.RESPONSE_SCHEMA,
    "bronze_files": schemas.BRONZE_FILE_SCHEMA,
    "silver_quotes": schemas.SILVER_SCHEMA,
    "market_listings": schemas.LISTING_SCHEMA,
    "market_sweeps": schemas.SWEEP_SCHEMA,
    "watchlists": schemas.WATCHLIST_SCHEMA,
    "trigger_runs": schemas.TRIGGER_RUN_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` with its declared schema."""
    return (
        apply_default_config(spark)
        .read.schema(TABLES[name])
        .parquet(join_path(data_dir, f"{name}.parquet"))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int = 10_000
) -> DataFrame:
    """Stream one of `TABLES`, with at most `max_files` files per micro-batch."""
    reader = file_stream(apply_default_config(spark), TABLES[name], max_files)
    # The file stream source rejects a single file path but accepts a glob that matches one file.
    return reader.parquet(join_path(data_dir, f"{{{name}.parquet}}"))
