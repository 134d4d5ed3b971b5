"""Flatten Bronze envelopes into Silver rows without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from marketlake.functions.documents import with_json_object
from marketlake.schemas import (
    HOUR_PARTITION,
    POLL_SCHEMA,
    QUOTE_SCHEMA,
    envelope_schema,
)

# Matches decimals, NaN and Infinity. Spark's parser renders an overflow as a quoted "Infinity".
_NUMBER_PATTERN = (
    r'^\s*(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|"?-?Infinity"?)\s*$'
)


def with_envelope(
    files: DataFrame, quote_fields: Sequence[str], further: Sequence[StructField] = ()
) -> DataFrame:
    """Parse each file's `content` into an `envelope` column using the envelope schema.

    The envelope is null unless the content is exactly one JSON object. Its `data` field is null
    unless it is an array, and non-object elements are null.
    """
    fields = [*(QUOTE_SCHEMA[name] for name in quote_fields), *further]
    return with_json_object(files, "envelope", "content", envelope_schema(fields))


def envelope_coin_ids() -> Column:
    """Return the non-null coin ids in `envelope`, with duplicates; null if `data` is not an array."""
    return F.array_compact("envelope.data.id")


def flatten_quotes(
    files: DataFrame,
    quote_fields: Sequence[str] = tuple(QUOTE_SCHEMA.names),
    keep: Sequence[str] = (),
    further: Sequence[StructField] = (),
) -> DataFrame:
    """Return one Silver row per quote with an id, plus `further` fields and the file's `keep` columns.

    The date and hour come from the folder, regardless of the envelope's timestamp. Values that are
    missing or cannot be cast become null. Empty, truncated and non-array files produce no rows.
    Pass fewer `quote_fields` to skip casting unused fields.
    """
    poll_columns = [
        name if name in HOUR_PARTITION else f"envelope.{name}"
        for name in POLL_SCHEMA.names
    ]
    fields = [*(QUOTE_SCHEMA[name] for name in quote_fields), *further]
    return (
        with_envelope(files, quote_fields, further)
        .select(*poll_columns, *keep, F.explode("envelope.data").alias("quote"))
        .filter(F.col("quote.id").isNotNull())
        .selectExpr(*POLL_SCHEMA.names, *map(typed_field, fields), *keep)
    )


def typed_field(field: StructField) -> str:
    """Build a SQL expression that casts a raw field of the `quote` column to its declared type."""
    name = "`{}`".format(field.name.replace("`", "``"))
    sql_type = field.dataType.simpleString()
    cast_expr = f"try_cast(quote.{name} AS {sql_type})"
    if isinstance(field.dataType, NumericType):
        # Cast via double so that a rank like 3.7 is truncated instead of failing the cast.
        fallback_cast = (
            f"""try_cast(try_cast(btrim(quote.{name}, '"') AS double) AS {sql_type})"""
        )
        cast_expr = f"if(quote.{name} RLIKE r'{_NUMBER_PATTERN}', coalesce({cast_expr}, {fallback_cast}), NULL)"
    return f"{cast_expr} AS {name}"
