"""Order statistics for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import prepare_join_side

_PERCENTILE_ACCURACY = 10_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per group by `order_by`, numbered from 1 in `rank_col`.

    Up to the window group limit threshold, Spark keeps only `limit` rows per group in each task
    before the shuffle. Above it, salting with the input partition ID applies the same limit.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        salted = df.withColumn("_salt", F.spark_partition_id())
        df = _top_by_row_number(
            salted, [*keys, "_salt"], order_by, limit, rank_col
        ).drop("_salt", rank_col)
    return _top_by_row_number(df, keys, order_by, limit, rank_col)


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median`, `least`, `greatest` and `size` of `value_col` per non-null key.

    Approximate percentiles bound each group's median. Values outside the bounds are aggregated to
    one row per side before the shuffle, so only the few inside are sorted. Reads `df` twice.
    """
    margin = 5 / _PERCENTILE_ACCURACY
    median_bounds = df.groupBy(*keys).agg(
        F.percentile_approx(
            value_col, [0.5 - margin, 0.5 + margin], _PERCENTILE_ACCURACY
        ).alias("bracket")
    )
    bucket = (
        F.when(F.col(value_col) < F.col("bracket")[0], float("-inf"))
        .when(F.col(value_col) > F.col("bracket")[1], float("inf"))
        .otherwise(F.col(value_col))
    )
    histogram = (
        df.join(prepare_join_side(median_bounds), list(keys))
        .groupBy(*keys, bucket.alias("step"))
        .agg(
            F.count("*").alias("rows"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
    )
    group_window = Window.partitionBy(*keys)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("rows").over(group_window.orderBy("step")),
            "size": F.sum("rows").over(group_window),
        }
    )
    lower_median = F.min(F.when(F.col("reached") * 2 >= F.col("size"), F.col("high")))
    upper_median = F.min(F.when(F.col("reached") * 2 > F.col("size"), F.col("low")))
    return cumulative_counts.groupBy(*keys).agg(
        ((lower_median + upper_median) / 2).alias("median"),
        F.min("low").alias("least"),
        F.max("high").alias("greatest"),
        F.max("size").alias("size"),
    )


def _top_by_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)
