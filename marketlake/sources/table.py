"""Read and write partitioned Parquet tables."""

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from marketlake.session import sql_settings
from marketlake.sources import files
from marketlake.sources.files import Partition

_log = logging.getLogger(__name__)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def in_partitions(columns: Sequence[str], partitions: Collection[Partition]) -> Column:
    """Build a predicate matching `partitions`, each a tuple of non-null values of `columns`."""
    partition_key = F.concat_ws("/", *(F.col(name).cast("string") for name in columns))
    condition = partition_key.isin(
        ["/".join(map(str, values)) for values in partitions]
    )
    # The per-column filters are logically redundant, but can be pushed down to skip row groups.
    for name, values in zip(columns, zip(*partitions)):
        condition &= F.col(name).isin(sorted(set(values)))
    return condition


def by_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance for a partitioned write, coalescing small partitions and splitting large ones."""
    return df.hint("rebalance", *columns) if columns else df


def file_stream(
    spark: SparkSession, schema: StructType, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader with no file age limit and at most `max_files` per micro-batch."""
    # By default Spark silently skips files that are a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "10000000d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_folder(
    spark: SparkSession,
    root: str,
    file_format: str,
    schema: StructType,
    partition_by: Sequence[str],
    partitions: Sequence[Partition] | None,
    **options: object,
) -> DataFrame | None:
    """Read `root`, or list and read only `partitions`. Return None if there are no data files."""
    reader = spark.read.format(file_format).schema(schema).options(**options)
    if partitions is None:
        return reader.load(root) if files.has_files(spark, root) else None
    paths = {files.partition_path(root, partition_by, values) for values in partitions}
    existing_paths = sorted(path for path in paths if files.exists(spark, path))
    if not any(files.has_files(spark, path) for path in existing_paths):
        return None
    if files.is_stream_sink(spark, root):
        # Only a read of the root uses the sink's metadata log, which excludes failed tasks' files.
        columns = partition_by[: len(partitions[0])]
        return reader.load(root).filter(in_partitions(columns, partitions))
    return reader.option("basePath", root).load(existing_paths)


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by its path, schema and partition columns."""

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(
        self, spark: SparkSession, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read the table, or only `partitions`. A missing table or partition reads as empty."""
        df = read_folder(
            spark, self.path, "parquet", self.schema, self.partition_by, partitions
        )
        return (
            empty_dataframe(spark, self.schema)
            if df is None
            else df.select(*self.schema.names)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the table as a stream. The table must be append-only and may start out empty."""
        # Micro-batches always have the partition columns last, regardless of the initial listing.
        fields = sorted(self.schema, key=lambda field: field.name in self.partition_by)
        df = file_stream(spark, StructType(fields)).parquet(self.path)
        return df.select(*self.schema.names)

    def discover(self, spark: SparkSession, merge: bool = False) -> DataFrame:
        """Read all rows, inferring columns from one file, or as in `discover_schema` if `merge`."""
        settings = {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
        with sql_settings(spark, settings):
            return self._as_found(spark, merge)

    def discover_schema(self, spark: SparkSession) -> StructType:
        """Return the merged schema of all files, declared columns first. Reads every footer.

        Partition columns keep their declared type, so the hour `07` is not converted to 7.
        A missing directory raises an error; one without data files yields the declared columns.
        """
        return self._as_found(spark, merge=True).schema

    def is_complete(self, spark: SparkSession) -> bool:
        """Return whether the last `replace` completed, based on the `_SUCCESS` marker."""
        return files.exists(spark, files.join_path(self.path, "_SUCCESS"))

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._writer(by_partition(df, self.partition_by)).mode("append").save(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping partitions that have no rows in `df`."""
        writer = self._writer(by_partition(df, self.partition_by))
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(
            self.path
        )
        _log.info("replaced %s", self.path)

    def replace_partitions(self, df: DataFrame) -> list[Partition]:
        """Overwrite only the partitions present in `df` (dynamic overwrite) and return them."""
        observation = Observation()
        observed_df = by_partition(df, self.partition_by).observe(
            observation,
            F.sort_array(F.collect_set(F.struct(*self.partition_by))).alias(
                "partitions"
            ),
        )
        writer = self._writer(observed_df)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )
        partitions = [tuple(values) for values in observation.get["partitions"]]
        _log.info("replaced %d partitions of %s", len(partitions), self.path)
        return partitions

    def rewrite(self, df: DataFrame, partitions: Iterable[Partition]) -> None:
        """Overwrite `partitions` with `df`, truncating those that have no rows in `df`."""
        spark = df.sparkSession
        for values in set(partitions) - set(self.replace_partitions(df)):
            partition_dir = files.partition_path(self.path, self.partition_by, values)
            if files.exists(spark, partition_dir):
                empty_df = empty_dataframe(spark, self.schema).drop(*self.partition_by)
                empty_df.write.mode("overwrite").parquet(partition_dir)

    def _as_found(self, spark: SparkSession, merge: bool) -> DataFrame:
        if files.exists(spark, self.path) and not files.has_files(spark, self.path):
            return empty_dataframe(spark, self.schema)
        df = spark.read.parquet(self.path, mergeSchema=merge)
        stored_columns = df.columns
        declared_columns = [
            (
                F.col(field.name).try_cast(field.dataType).alias(field.name)
                if field.name in self.partition_by
                else field.name
            )
            for field in self.schema
            if field.name in stored_columns
        ]
        return df.select(
            *declared_columns,
            *(name for name in stored_columns if name not in self.schema.names),
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        files.reject_stream_sink(df.sparkSession, self.path)
        return (
            df.write.format("parquet")
            .partitionBy(*self.partition_by)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        )


def store(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(path, df.schema, partition_by)
    table.replace(df)
    return table.read(df.sparkSession)
