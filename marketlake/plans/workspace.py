"""Scratch lakes for the named queries, seeded from the tables in a data directory."""

import uuid

from pyspark.sql import SparkSession

from marketlake.sources.bronze import append_contents
from marketlake.sources.datasets import read_table
from marketlake.sources.layout import Lake
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.silver import silver_table


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create a lake at a unique path in the shared directory."""
    return Lake(new_scratch_path(spark, "lake"))


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and seed its Bronze layer from `bronze_files`."""
    lake = create_empty_lake(spark)
    append_contents(read_table(spark, data_dir, "bronze_files"), lake.bronze)
    return lake


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and seed its Silver layer from `silver_quotes`."""
    lake = create_empty_lake(spark)
    silver_table(lake.silver).append(read_table(spark, data_dir, "silver_quotes"))
    return lake


def unique_database_name() -> str:
    """Return a unique database name so that queries never redefine each other's tables."""
    return f"marketlake_{uuid.uuid4().hex}"
