"""Helpers for running NumPy kernels over text in Spark tasks, in size-limited batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marketlake.llm.arrays import lengths_to_offsets, run_offsets, run_start_mask
from marketlake.session import sql_settings
from marketlake.sources.scratch import materialize
from marketlake.sources.shipping import ship_library

# Kernels use tens of bytes of memory per byte of text, and run fastest when that fits in CPU cache.
BATCH_BYTES = 2**19
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_TASKS = 2**17


def quoted_column(df: DataFrame, name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in `names`, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        quoted_column(df, name) for name in df.columns if name.lower() not in excluded
    ]


def sanitized_text(df: DataFrame, name: str) -> Column:
    """Sanitize a text column for kernels: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(quoted_column(df, name).cast("string")), F.lit("")
    )


def iter_batch_slices(values: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Batch strings or lists into slices of about `limit` bytes or elements. No value is split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    batch_offsets = run_offsets(run_start_mask(starts // limit)).tolist()
    return map(slice, batch_offsets, batch_offsets[1:])


def make_kernel_udf(
    df: DataFrame,
    kernel: Callable[..., Mapping[str, object]],
    fields: str,
    limit: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Wrap `kernel` in an Arrow UDF that returns a struct with the DDL schema `fields`.

    The kernel receives slices of the input columns as Arrow arrays, sized by the first column,
    and returns an array for each field.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(*arrays: pa.Array) -> pa.Array:
        chunks = []
        for batch_slice in iter_batch_slices(arrays[0], limit):
            outputs = kernel(*(array[batch_slice] for array in arrays))
            children = [
                pa.array(outputs[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(children, fields=arrow_fields))
        # Otherwise Arrow's allocator retains the kernel's freed memory in every Python worker.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply_kernel, schema)


def with_kernel_columns(
    df: DataFrame,
    kernel: Callable[..., Mapping[str, object]],
    input_cols: Sequence[Column],
    fields: str,
    keep: DataFrame | None = None,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Add the kernel's output `fields` to `df`, retaining only the columns of `keep` if given."""
    result = make_kernel_udf(df, kernel, fields, limit)(*input_cols)
    passthrough_cols = columns_except(
        df if keep is None else keep, StructType.fromDDL(fields).names
    )
    # Unlike a projection, a generator is not inlined into later filters, so the kernel runs once.
    return df.select(*passthrough_cols, F.inline(F.array(result)))


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `kernel` to batches of about `limit` bytes of `text`; output row counts may vary."""
    ship_library(df.sparkSession)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], limit):
                yield kernel(batch[batch_slice])

    return df.mapInArrow(apply_kernel, schema)


def estimate_partitions(df: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count from the size of `text`, plus 64 bytes of overhead per row."""
    total_bytes = df.agg(F.sum(F.octet_length("text").cast("long") + 64)).first()[0]
    return math.ceil((total_bytes or 1) / partition_bytes)


def partition_by_group(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by an integer column in [0, `num_groups`), with a task per group up to `_MAX_TASKS`."""
    return df.repartitionById(min(num_groups, _MAX_TASKS), F.col(group_col)).groupBy(
        group_col
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and let Spark clean up its upstream shuffle files before the next step."""
    with sql_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        # Spark reads this setting when a DataFrame is created, so create a new one.
        return materialize(df.select("*"))
