"""Register lake directories as external tables in the Spark catalog."""

import hashlib
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources import files
from marketlake.sources.files import Partition
from marketlake.sources.table import Table
from marketlake.sources.versioned import VersionedTable

_DEFINITION_PROPERTY = "marketlake.definition"
_REGISTRATIONS_DIR = "_catalog"


def qualified(*parts: str) -> str:
    """Join `parts` into a backtick-quoted SQL identifier."""
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts)


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create `database` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified(database)} {_location_clause(spark, path)}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    table: Table,
    hidden: Callable[[Partition], bool] | None = None,
) -> None:
    """Discover a table's schema and partitions and sync them to the catalog.

    Call this again after writes. A table is recreated if its location or schema has changed.
    Tables are external, so catalog operations never modify their files. Partitions matching the
    `hidden` predicate are dropped from the catalog or never added.
    """
    identifier = qualified(database, name)
    _reject_non_lake_table(spark, identifier)
    _record_registration(spark, database, table)
    schema = table.discover_schema(spark)
    partition_by = _tracked_partition_columns(spark, table)
    location = _location_clause(spark, table.path)
    definition = f"({schema.toDDL()}) USING parquet"
    if partition_by:
        definition += f" PARTITIONED BY ({', '.join(map(qualified, partition_by))})"
    fingerprint = _digest(location) + _digest(definition)

    if _get_definition(spark, identifier) != fingerprint:
        spark.sql(f"DROP TABLE IF EXISTS {identifier}")
        properties = f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{fingerprint}')"
        # On a streaming sink's path, Spark would ignore the declared types and read hour 07 as 7.
        is_sink = files.is_stream_sink(spark, table.path)
        initial_location = (
            _location_clause(spark, files.join_path(table.path, "_empty"))
            if is_sink
            else location
        )
        spark.sql(
            f"CREATE TABLE {identifier} {definition} {initial_location} {properties}"
        )
        if is_sink:
            spark.sql(f"ALTER TABLE {identifier} SET {location}")
    if partition_by and hidden:
        partitions = files.list_partitions(spark, table.path, partition_by)
        _sync_partitions(
            spark, identifier, partition_by, set(filterfalse(hidden, partitions))
        )
    elif partition_by:
        spark.sql(f"REPAIR TABLE {identifier} SYNC PARTITIONS")
    spark.catalog.refreshTable(identifier)


def find_databases_with_table(
    spark: SparkSession, name: str, table: Table | VersionedTable
) -> list[str]:
    """Return the databases in the session catalog where `name` points to this table's location."""
    registrations = files.list_partitions(
        spark, files.join_path(table.path, _REGISTRATIONS_DIR), ["database"]
    )
    location_digest = _digest(_location_clause(spark, table.path))
    return [
        database
        for (database,) in registrations
        if (_get_definition(spark, qualified(database, name)) or "").startswith(
            location_digest
        )
    ]


def refresh_partitions(
    spark: SparkSession,
    database: str,
    name: str,
    table: Table,
    written: Collection[Partition],
    fixed_schema: bool = False,
) -> None:
    """Add newly written partitions, and any new columns they contain, to a registered table.

    Other partitions are not listed or read. Does nothing if the table is not registered.
    Set `fixed_schema` if only declared columns were written, to skip reading Parquet footers.
    """
    identifier = qualified(database, name)
    if not spark.catalog.tableExists(identifier):
        return
    partition_paths = {
        tuple(p): files.partition_path(table.path, table.partition_by, p)
        for p in written
    }
    partition_paths = {
        values: path
        for values, path in partition_paths.items()
        if files.exists(spark, path)
    }
    if partition_paths and not files.is_stream_sink(spark, table.path):
        catalog_columns = spark.table(identifier).columns
        if not (fixed_schema and set(table.schema.names) <= set(catalog_columns)):
            new_columns_df = spark.read.parquet(
                *partition_paths.values(), mergeSchema=True
            ).drop(*catalog_columns)
            if new_columns_df.columns:
                spark.sql(
                    f"ALTER TABLE {identifier} ADD COLUMNS ({new_columns_df.schema.toDDL()})"
                )
        clauses = " ".join(
            _partition_clause(table.partition_by, values) for values in partition_paths
        )
        spark.sql(f"ALTER TABLE {identifier} ADD IF NOT EXISTS {clauses}")
    spark.catalog.refreshTable(identifier)


def register_version(
    spark: SparkSession, database: str, name: str, table: VersionedTable
) -> None:
    """Atomically point a view at the current version of a versioned table."""
    identifier = qualified(database, name)
    _reject_non_lake_table(spark, identifier)
    _record_registration(spark, database, table)
    select_body = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in table.schema
    )
    select_body += " LIMIT 0"
    if relative_paths := [
        path.removeprefix(f"{table.path}/") for path in table.folders(spark)
    ]:
        pattern = files.join_path(
            files.full_path(spark, table.path), "{%s}" % ",".join(relative_paths)
        )
        select_body = f"* FROM {qualified('parquet', pattern)}"
    properties = f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{_digest(_location_clause(spark, table.path))}')"
    spark.sql(
        f"CREATE OR REPLACE VIEW {identifier} {properties} AS SELECT {select_body}"
    )


def run_sql(
    spark: SparkSession, database: str, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Run a statement with `:name` parameters, resolving unqualified table names in `database`."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(qualified(database))
    try:
        return spark.sql(statement, parameters)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def sql_over(
    tables: Mapping[str, DataFrame], query: str, parameters: dict | None = None
) -> DataFrame:
    """Run a query with DataFrames bound as named CTEs, leaving the session's views unchanged."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    [spark] = {df.sparkSession for df in tables.values()}
    return spark.sql(f"WITH {ctes} ({escaped_query}\n)", parameters, **tables)


def _record_registration(
    spark: SparkSession, database: str, table: Table | VersionedTable
) -> None:
    """Record the database in the table's directory so writers know which one to refresh."""
    registrations_dir = files.join_path(table.path, _REGISTRATIONS_DIR)
    files.make_folder(
        spark, files.partition_path(registrations_dir, ["database"], (database,))
    )


def _get_definition(spark: SparkSession, identifier: str) -> str | None:
    """Return the definition fingerprint of a table or view.

    Returns an empty string if it does not belong to a lake, or None if it does not exist.
    """
    if not spark.catalog.tableExists(identifier):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect()).get(
        _DEFINITION_PROPERTY, ""
    )


def _reject_non_lake_table(spark: SparkSession, identifier: str) -> None:
    if _get_definition(spark, identifier) == "":
        raise ValueError(f"{identifier} exists and is not a table of a lake")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _partition_clause(columns: Sequence[str], values: Partition) -> str:
    string_values = (
        files.NULL_PARTITION if value in (None, "") else str(value) for value in values
    )
    pairs = (
        f"{qualified(column)} = {_sql_literal(text)}"
        for column, text in zip(columns, string_values)
    )
    return f"PARTITION ({', '.join(pairs)})"


def _sync_partitions(
    spark: SparkSession,
    identifier: str,
    columns: Sequence[str],
    target_partitions: set[Partition],
) -> None:
    to_clause = partial(_partition_clause, columns)
    partition_rows = spark.sql(f"SHOW PARTITIONS {identifier}").collect()
    existing_partitions = {files.partition_values(path) for (path,) in partition_rows}
    if to_drop := existing_partitions - target_partitions:
        spark.sql(f"ALTER TABLE {identifier} DROP {', '.join(map(to_clause, to_drop))}")
    if to_add := target_partitions - existing_partitions:
        spark.sql(f"ALTER TABLE {identifier} ADD {' '.join(map(to_clause, to_add))}")


def _tracked_partition_columns(spark: SparkSession, table: Table) -> Sequence[str]:
    if files.is_stream_sink(spark, table.path):
        # Spark reads a streaming sink's partitions from its metadata log, not the catalog.
        return ()
    has_files = files.has_files(spark, table.path)
    return (
        files.partition_columns(spark, table.path) if has_files else table.partition_by
    )


def _location_clause(spark: SparkSession, path: str) -> str:
    # The catalog would resolve a relative path against its warehouse directory.
    return f"LOCATION {_sql_literal(files.full_path(spark, path))}"


def _sql_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
