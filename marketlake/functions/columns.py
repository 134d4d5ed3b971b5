"""Small general-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")


def evaluate_once(expression: Column) -> Column:
    """Evaluate `expression` once per row, regardless of how often it is referenced downstream.

    Predicate pushdown inlines a projected expression into every filter, which doubles the cost of
    parsing. Spark does not inline generators. Use at most one per `select` or `withColumn`.
    """
    return F.explode(F.array(expression))


def is_finite(col_name: str) -> Column:
    """Check that a value is neither infinite nor NaN. Returns null for null input."""
    return F.abs(F.col(col_name).cast("double")) < _INFINITY


def is_positive_finite(col_name: str) -> Column:
    """Check that a value is positive and finite. Supports Parquet predicate pushdown."""
    return (F.col(col_name) > 0) & (F.col(col_name) < _INFINITY)


def if_positive_finite(col_name: str) -> Column:
    """Return the value if it is positive and finite, otherwise null."""
    return F.when(is_positive_finite(col_name), F.col(col_name))


def requested_coins(requested_ids: Column | str) -> Column:
    """Split comma-separated coin ids into distinct non-empty values, without trimming."""
    return F.array_distinct(F.array_remove(F.split(requested_ids, ","), ""))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values for an even length."""
    count = F.size(values)
    return (
        F.get(values, F.shiftright(count - 1, 1))
        + F.get(values, F.shiftright(count, 1))
    ) / 2


def has_multiple_values(col_name: str) -> Column:
    """Check whether a group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(col_name) < F.max(col_name)


def pearson(left: str, right: str) -> Column:
    """Compute a group's Pearson correlation of two non-null columns; null if either is constant."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )
