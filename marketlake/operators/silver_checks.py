"""Data quality checks for Silver: timestamp audits, validation rules and column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketlake.functions.columns import is_finite, is_positive_finite, evaluate_once
from marketlake.functions.time import HOUR, floor_time
from marketlake.operators.quote_time import filed_time, stated_time
from marketlake.schemas import HOUR_PARTITION


def audit_times(silver: DataFrame) -> DataFrame:
    """Count parsed, fallback, unresolvable and out-of-partition timestamps per partition."""
    hourly_counts = (
        silver.withColumn("stated", evaluate_once(stated_time()))
        .groupBy(*HOUR_PARTITION, floor_time("stated", HOUR).alias("stated_hour"))
        .agg(
            F.count("*").alias("rows"),
            F.min("stated").alias("first_time"),
            F.max("stated").alias("last_time"),
        )
        .withColumn("filed_hour", filed_time())
    )
    parsed_hour = F.col("stated_hour")
    partition_hour = F.col("filed_hour")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return hourly_counts.groupBy(*HOUR_PARTITION).agg(
        count_rows_where(parsed_hour.isNotNull()).alias("parsed_rows"),
        count_rows_where(parsed_hour.isNull() & partition_hour.isNotNull()).alias(
            "fallback_rows"
        ),
        count_rows_where(parsed_hour.isNull() & partition_hour.isNull()).alias(
            "timeless_rows"
        ),
        count_rows_where(parsed_hour != partition_hour).alias("misfiled_rows"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def value_rules() -> dict[str, Column]:
    """Return the quote validation rules as a mapping from rule name to failure condition."""
    price = F.col("current_price")
    high = F.col("high_24h")
    low = F.col("low_24h")
    return {
        "blank_id": F.trim("id") == "",
        "no_symbol": F.coalesce("symbol", F.lit("")) == "",
        "bad_price": price.isNull() | ~is_positive_finite("current_price"),
        "negative_amount": (F.col("market_cap") < 0) | (F.col("total_volume") < 0),
        "range_inverted": _is_less_than(high, low),
        "price_outside_range": _is_less_than(high, price) | _is_less_than(price, low),
    }


def find_invalid_rows(silver: DataFrame) -> DataFrame:
    """Return each invalid row once, listing the rules it violates in `failed_rules`."""
    failed_rules = [
        F.when(is_violated, name) for name, is_violated in value_rules().items()
    ]
    invalid_rows = silver.filter(F.coalesce(*failed_rules).isNotNull())
    return invalid_rows.withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rules))
    )


def count_rule_failures(silver: DataFrame) -> DataFrame:
    """Count checked and failed rows per date and rule."""
    rules = value_rules()
    daily_counts = silver.groupBy("ingest_date").agg(
        F.count("*").alias("checked_rows"),
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    return daily_counts.unpivot(
        ["ingest_date", "checked_rows"], list(rules), "rule_name", "failed_rows"
    ).select("ingest_date", "rule_name", "checked_rows", "failed_rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts, finite range and max string length per column.

    Each column is read once, and only its distinct values are shuffled.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_counts = _value_counts(df, numeric_columns, "double", "number")
    string_counts = _value_counts(
        df, df.drop(*numeric_columns).columns, "string", "text"
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    finite_value = F.when(is_finite("number"), F.col("number"))
    return (
        numeric_counts.unionByName(string_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_null, F.col("rows"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def _is_less_than(left: Column, right: Column) -> Column:
    # Spark orders NaN above every number, but that should not count as a rule violation.
    return (left < right) & ~F.isnan(right)


def _value_counts(
    df: DataFrame, columns: list[str], data_type: str, value_col: str
) -> DataFrame:
    """Count `rows` per distinct value in each of `columns`, with the value in `value_col`."""
    values = F.array(*(F.col(name).cast(data_type) for name in columns)).cast(
        f"array<{data_type}>"
    )
    counts = (
        df.select(F.posexplode(values).alias("position", value_col))
        .groupBy("position", value_col)
        .agg(F.count("*").alias("rows"))
    )
    # Add a zero-count null row per column so an empty table's columns still appear in the profile.
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("rows")
    )
    column_name = F.get(F.lit(columns).cast("array<string>"), "position").alias(
        "column_name"
    )
    return counts.unionByName(placeholders, allowMissingColumns=True).select(
        column_name, value_col, "rows"
    )
