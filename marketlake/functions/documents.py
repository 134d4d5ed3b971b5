"""Strict parsing of JSON text.

Spark's JSON readers stop after the first value and ignore trailing content. To detect it, the text
is wrapped as `[<text>, <sentinel>]`: it is exactly one JSON value if the sentinel is parsed as the
second element. Each plan generates a random sentinel so that it cannot collide with the input.
"""

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from marketlake.functions.columns import evaluate_once
from marketlake.schemas import STRING, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
# In valid JSON, an opening bracket or brace right after a quote is always inside a string.
_BRACKET_OPENING_A_STRING = r'"(?:[\[{]|\\u00[57][bB])'


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: StructType
) -> DataFrame:
    """Parse `json_col` with `schema` into `output_col`; null unless it is exactly one JSON object.

    A field may be an array of flat objects. A type mismatch nulls only the affected value.
    `from_json` would discard the entire enclosing array, so the few records it rejects are
    reparsed one nesting level at a time. The parser is the same, so other values are unaffected.
    """
    string_schema = struct_of(**dict.fromkeys(schema.names, STRING))
    rejected = F.when(F.col("_typed").isNull(), F.col(json_col))
    # Mask leading brackets in strings: read as STRING, the array [1] and the string "[1]" match.
    masked = F.regexp_replace(rejected, _BRACKET_OPENING_A_STRING, '"_')
    reparsed = F.array(
        _parse_strict_object(rejected, string_schema),
        F.from_json(masked, string_schema),
    )
    raw_fields = F.col("_retried")[0]
    masked_fields = F.col("_retried")[1]

    def cast_field(field: StructField) -> Column:
        value = raw_fields[field.name]
        masked_value = masked_fields[field.name]
        dtype = field.dataType
        if not isinstance(dtype, ArrayType):
            return value.try_cast(dtype).alias(field.name)
        elements = F.zip_with(
            F.from_json(value, ArrayType(STRING)),
            F.from_json(masked_value, ArrayType(STRING)),
            lambda x, masked_x: F.when(
                masked_x.startswith("{"), F.from_json(x, dtype.elementType)
            ),
        )
        return F.when(masked_value.startswith("["), elements).alias(field.name)

    fallback = F.when(raw_fields.isNotNull(), F.struct(*map(cast_field, schema)))
    return (
        df.withColumn(
            "_typed", evaluate_once(_parse_strict_object(F.col(json_col), schema))
        )
        .withColumn("_retried", evaluate_once(reparsed))
        .withColumn(output_col, evaluate_once(F.coalesce("_typed", fallback)))
        .drop("_typed", "_retried")
    )


def is_json(text: Column | str) -> Column:
    """Check whether `text` is exactly one valid JSON value. Never returns null."""
    wrapped, sentinel = _wrap_with_sentinel(text)
    return F.get(
        F.from_json(wrapped, ArrayType(STRING), _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def with_variant(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse `json_col` as a variant into `output_col`; null unless it is exactly one JSON value.

    Duplicate keys are allowed only in a session configured by `session.apply_default_config`.
    """
    wrapped, sentinel = _wrap_with_sentinel(json_col)
    is_valid = F.try_variant_get(output_col, "$[1]", "string") == sentinel
    parsed = df.withColumn(output_col, evaluate_once(F.try_parse_json(wrapped)))
    return parsed.withColumn(
        output_col, F.when(is_valid, F.try_variant_get(output_col, "$[0]", "variant"))
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, object, array or null."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    json_type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    type_map = F.create_map(
        *(F.lit(name) for pair in json_type_names.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def _wrap_with_sentinel(text: Column | str) -> tuple[Column, str]:
    sentinel = uuid.uuid4().hex
    return F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')), sentinel


def _parse_strict_object(text: Column, schema: StructType) -> Column:
    """Parse `text`, returning null unless it is exactly one JSON object that matches `schema`."""
    sentinel = uuid.uuid4().hex
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit(f",{json.dumps({'_end': sentinel})}]}}")
    )
    wrapper_schema = struct_of(
        values=ArrayType(struct_of(schema, _end=STRING)), rejected=STRING
    )

    def unwrap(parsed: Column) -> Column:
        first, second = (F.get(parsed["values"], index) for index in (0, 1))
        is_valid = parsed["rejected"].isNull() & (second["_end"] == sentinel)
        return F.when(is_valid, first.dropFields("_end"))

    return F.transform(
        F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]
