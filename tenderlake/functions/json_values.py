"""Strictly typed access to JSON values stored as Spark variants.

Spark's JSON functions coerce types: ``"18"`` becomes a number and ``18`` becomes a string. These
helpers only read a value as its own JSON type and return null on a mismatch. SQL null represents a
missing value; JSON null is treated as a regular value.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tenderlake.functions import json_text

# Spark's parser stops after the first value and ignores trailing content. To detect that, the text
# is parsed as the first element of an array and accepted only if this marker is the second.
_END_MARKER = "end of text 5d1c8e0b74a2"
# The minimum input size that can hit a parser limit, and the maximum size of a variant.
_LEAST_LIMIT_BYTES = 1000
_VARIANT_BYTES = 128 << 20

# The first two letters of a variant's type name identify its JSON type.
_NUMBER_PREFIXES = ("BI", "DE", "DO")
_JSON_TYPES = {
    "OB": "object",
    "AR": "array",
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
}
_JSON_TYPES |= dict.fromkeys(_NUMBER_PREFIXES, "number")


def _allow_repeated_names(spark: SparkSession) -> None:
    # JSON allows duplicate keys (the last value wins), but Spark rejects them by default.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_with_end_marker(text: Column | str, spark: SparkSession) -> Column:
    _allow_repeated_names(spark)
    text = col(text) if isinstance(text, str) else text

    def parse_as_array(*fragments: Column) -> Column:
        return try_parse_json(concat(lit("["), *fragments, lit("]")))

    marker = f',"{_END_MARKER}"'
    may_exceed_limits = octet_length(text).between(_LEAST_LIMIT_BYTES, _VARIANT_BYTES)
    fallback = when(
        may_exceed_limits, parse_as_array(json_text.normalize_for_parser(text, marker))
    )
    return coalesce(parse_as_array(text, lit(marker)), fallback)


def _unwrap_marked_value(pair: Column | str) -> Column:
    has_end_marker = try_variant_get(pair, "$[1]", "string") == _END_MARKER
    return when(has_end_marker, try_variant_get(pair, "$[0]", "variant"))


def parse_strict(text: Column | str) -> Column:
    """Parse ``text`` into a variant, returning null unless it is exactly one valid JSON value.

    Valid JSON that exceeds a parser limit is first rewritten by ``json_text.normalize_for_parser``.
    Use ``with_json`` for a whole DataFrame, as it parses each row only once.
    """
    return json_text.bind_once(
        _parse_with_end_marker(text, SparkSession.active()), _unwrap_marked_value
    )


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    The optimizer inlines a projected expression into every downstream filter that references it,
    but it does not inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def with_json(df: DataFrame, text: Column | str, name: str) -> DataFrame:
    """Add column ``name`` containing ``text`` parsed with the same rules as ``parse_strict``."""
    marked_df = df.withColumn(name, _parse_with_end_marker(text, df.sparkSession))
    return with_column_once(marked_df, name, _unwrap_marked_value(name))


def with_valid_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Like ``with_json``, for already validated JSON that needs no end marker or string copy."""
    _allow_repeated_names(df.sparkSession)
    parsed = coalesce(try_parse_json(text), parse_strict(text))
    return with_column_once(df, name, parsed)


def get_path(value: Column | str, *segments: str | int) -> Column:
    """Return the nested value at a path of case-sensitive object keys and array indices."""
    path = "$"
    for segment in segments:
        if isinstance(segment, int):
            path += f"[{segment}]"
        elif '"' not in segment:
            path += f'["{segment}"]'
        else:
            parent = try_variant_get(value, path, "map<string,variant>")
            value = try_element_at(parent, lit(segment))
            path = "$"
    return try_variant_get(value, path, "variant")


def member_at(value: Column | str, dotted_path: str) -> Column:
    return get_path(value, *dotted_path.split("."))


def is_object(value: Column | str) -> Column:
    return isnotnull(try_variant_get(value, "$", "struct<>"))


def is_array(value: Column | str) -> Column:
    return isnotnull(try_variant_get(value, "$", "array<struct<>>"))


def is_missing(value: Column | str) -> Column:
    """Check whether the value is SQL null or JSON null."""
    return isnull(value) | is_variant_null(value)


def _type_prefix(value: Column | str) -> Column:
    return substring(schema_of_variant(value), 1, 2)


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: object, array, string, number, boolean or null."""
    map_entries = ", ".join(
        f"'{prefix}', '{name}'" for prefix, name in _JSON_TYPES.items()
    )
    return try_element_at(expr(f"map({map_entries})"), _type_prefix(value))


def as_text(value: Column | str) -> Column:
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def as_boolean(value: Column | str) -> Column:
    return when(
        schema_of_variant(value) == "BOOLEAN", try_variant_get(value, "$", "boolean")
    )


def as_number(value: Column | str) -> Column:
    is_number = _type_prefix(value).isin(*_NUMBER_PREFIXES)
    return when(is_number, try_variant_get(value, "$", "double"))


def as_integer(value: Column | str, sql_type: str = "bigint") -> Column:
    """Read an integral number that fits ``sql_type``: 18 and 18.0 are accepted, 18.5 is not."""
    int_value = try_variant_get(value, "$", sql_type)
    return when(as_number(value) == int_value.cast("double"), int_value)


def as_array(value: Column | str) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def as_map(value: Column | str) -> Column:
    return try_variant_get(value, "$", "map<string,variant>")


def _variant_schema_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"struct<{','.join(f'`{f.name}`:{_variant_schema_ddl(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_variant_schema_ddl(data_type.elementType)}>"
    return "variant"


def unpack_variant(value: Column | str, data_type: DataType) -> Column:
    """Unpack the structs and arrays of ``data_type`` in one pass, keeping leaves as variants."""
    return try_variant_get(value, "$", _variant_schema_ddl(data_type))


def cast_unpacked(unpacked: Column, data_type: DataType) -> Column:
    """Cast the result of ``unpack_variant`` to ``data_type``. Mismatched leaves become null."""
    match data_type:
        case StructType():
            fields = [
                cast_unpacked(unpacked[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return when(isnotnull(unpacked), struct(*fields))
        case ArrayType():
            return transform(
                unpacked, lambda element: cast_unpacked(element, data_type.elementType)
            )
        case StringType():
            return as_text(unpacked)
        case BooleanType():
            return as_boolean(unpacked)
        case DoubleType():
            return as_number(unpacked)
        case IntegerType() | LongType():
            return as_integer(unpacked, data_type.simpleString())
    raise TypeError(f"no JSON type corresponds to {data_type.simpleString()}")


def get_nested_field(
    value: Column | str, dotted_path: str, data_type: DataType
) -> Column:
    """Return the typed value at a dotted path, or null on a missing path or type mismatch."""
    field_value = member_at(value, dotted_path)
    if isinstance(data_type, StructType | ArrayType):
        field_value = unpack_variant(field_value, data_type)
    return cast_unpacked(field_value, data_type)


def conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Check whether the value conforms to ``data_type``. Missing and null values always do."""
    match data_type:
        case StringType():
            prefixes = ["ST"]
        case DoubleType():
            prefixes = _NUMBER_PREFIXES
        case StructType():
            return is_missing(value) | is_object(value)
        case ArrayType():
            return is_missing(value) | is_array(value)
        case _:
            return is_missing(value) | isnotnull(cast_unpacked(value, data_type))
    return coalesce(_type_prefix(value).isin("VO", *prefixes), lit(True))


def has_type_mismatch(value: Column, schema: StructType) -> Column:
    """Check whether any field of an object, including nested structs, violates ``schema``."""

    def any_field_mismatch(struct_col: Column) -> Column:
        mismatches = [
            ~conforms_to_type(struct_col[field.name], field.dataType)
            for field in schema
        ]
        for field in schema:
            if isinstance(field.dataType, StructType):
                mismatches.append(
                    has_type_mismatch(struct_col[field.name], field.dataType)
                )
        return reduce(or_, mismatches)

    fields_ddl = ",".join(f"`{name}`:variant" for name in schema.names)
    return exists(
        array(try_variant_get(value, "$", f"struct<{fields_ddl}>")), any_field_mismatch
    )


def _empty_variant_map() -> Column:
    return expr("CAST(map() AS map<string,variant>)")


def as_map_or_empty(value: Column | str) -> Column:
    """Return a JSON object as a map, or an empty map for any other value."""
    return coalesce(as_map(value), _empty_variant_map())
