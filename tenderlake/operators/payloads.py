"""Explode JSON payloads into one row per record, with a reject reason for invalid input.

An *element extractor* locates the records in a payload. It maps the parsed payload to an array of
elements, or to null if the payload does not have the expected structure.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from tenderlake import schemas
from tenderlake.functions import json_text
from tenderlake.functions import json_values as J

ElementExtractor = Callable[[Column], Column]

# Payloads below this size cannot exceed the variant size limit.
_OVERFLOW_RISK_BYTES = 8 << 20


def _has_data(body: Column) -> Column:
    return isnotnull(try_variant_get(body, "$", "struct<data:variant>")["data"])


def _data_array(body: Column) -> Column:
    return try_variant_get(body, "$.data", "array<variant>")


def _data_elements(body: Column) -> Column:
    empty_if_missing = when(
        J.is_missing(J.get_path(body, "data")), expr("CAST(array() AS array<variant>)")
    )
    return coalesce(_data_array(body), empty_if_missing)


def envelope(body: Column) -> Column:
    """Extract the ``data`` array of an object. A missing or null ``data`` yields an empty array."""
    return when(J.is_object(body), _data_elements(body))


def bare_array(body: Column) -> Column:
    """Extract the elements of a top-level JSON array."""
    return J.as_array(body)


def any_shape(body: Column) -> Column:
    """Extract the elements of an envelope, a top-level array, or a single record."""
    return coalesce(
        _data_array(body),
        when(_has_data(body), _data_elements(body))
        .when(J.is_object(body), array(body))
        .otherwise(J.as_array(body)),
    )


def fetch_failure_reason(payloads: DataFrame) -> Column:
    """Return no_answer, http_error or no_content if there is nothing to parse, otherwise null."""
    is_empty = coalesce(octet_length("payload"), lit(0)) == 0
    if "http_status" not in payloads.columns:
        return when(is_empty, "no_content")
    status = col("http_status")
    return (
        when(status.isNull(), "no_answer")
        .when(status >= 400, "http_error")
        .when((status != 200) | is_empty, "no_content")
    )


@cache
def _array_text() -> Column:
    """Return the payload if it starts with ``[``, otherwise the raw JSON of its ``data`` member."""
    payload = col("payload")
    is_bare_array = payload.rlike(r"\A[ \t\r\n]*+\[")
    return when(is_bare_array, payload).otherwise(
        json_text.extract_member(payload, "data")
    )


@cache
def _element_texts() -> Column:
    """Return the raw JSON of each element of a parsed payload, scanning a typical envelope once."""
    payload, body = col("payload"), col("body")
    is_single_record = J.is_object(body) & ~_has_data(body)
    return coalesce(
        when(J.is_object(body), json_text.extract_member_elements(payload, "data")),
        when(is_single_record, array(payload)).otherwise(
            json_text.split_array_elements(_array_text())
        ),
        array(),
    )


@cache
def _parse_per_element() -> Column:
    """Parse ``elements`` individually and ``body`` without them; null if any part is invalid.

    A valid element that is itself too large to parse becomes null and does not affect the others.
    """

    def parse_array(array_text: Column) -> Column:
        def parse_and_validate(text: Column) -> Column:
            def with_validity(value: Column) -> Column:
                is_valid = value.isNotNull() | json_text.is_valid(text)
                return struct(value.alias("value"), is_valid.alias("is_valid"))

            return json_text.bind_once(J.parse_strict(text), with_validity)

        def split_body_and_elements(parts: Column) -> Column:
            is_valid = json_text.is_array_text(array_text) & array_min(
                parts["is_valid"]
            )
            values = parts["value"]
            elements = F.slice(values, 2, size(values)).alias("elements")
            return when(is_valid, struct(values[0].alias("body"), elements))

        body_text = replace(col("payload"), array_text, lit("[]"))
        texts = concat(array(body_text), json_text.split_array_elements(array_text))
        return json_text.bind_once(
            transform(texts, parse_and_validate), split_body_and_elements
        )

    return json_text.bind_once(_array_text(), parse_array)


def parse_payloads(payloads: DataFrame, extractor: ElementExtractor) -> DataFrame:
    """Parse the ``payload`` column, checking ``http_status`` if present.

    Adds ``body`` (the parsed payload), ``elements`` and ``reason``. Either ``elements`` is an
    array, or ``reason`` is the first that applies of no_answer, http_error, no_content, bad_json
    and bad_shape. A payload that exceeds the variant size limit is parsed element by element, and
    its ``body`` has an empty array in place of the elements.
    """
    fetch_error = fetch_failure_reason(payloads)
    payload = col("payload")
    parsed = J.with_json(payloads, when(fetch_error.isNull(), payload), "body")
    may_overflow = fetch_error.isNull() & (octet_length(payload) > _OVERFLOW_RISK_BYTES)
    fallback = when(isnull("body") & may_overflow, _parse_per_element())
    parsed = parsed.withColumn("_pieces", fallback)
    parsed = parsed.withColumn("body", coalesce("body", "_pieces.body"))
    elements = extractor(col("body"))
    fallback_elements = when(isnotnull(elements), col("_pieces.elements"))
    elements = when(isnull("_pieces"), elements).otherwise(fallback_elements)
    extracted = J.with_column_once(parsed, "elements", elements)
    parse_error = when(isnull("body"), "bad_json").when(isnull("elements"), "bad_shape")
    return extracted.drop("_pieces").withColumn(
        "reason", coalesce(fetch_error, parse_error)
    )


def count_records(elements: Column | str) -> Column:
    """Count the JSON objects in an array of elements; 0 for a null array."""
    return coalesce(array_size(F.filter(elements, J.is_object)), lit(0)).cast("long")


def explode_payloads(
    payloads: DataFrame, extractor: ElementExtractor, keep_text: bool = False
) -> DataFrame:
    """Return one row per element, plus one rejected row per unreadable payload.

    Replaces ``payload`` with ``pos`` (the zero-based index among all elements) and either
    ``record``, a JSON object, or ``reason`` and ``content``, the rejected text. An invalid element
    does not affect the others. With ``keep_text``, ``record_json`` holds each record's raw JSON.
    """
    base_columns = [
        *(name for name in payloads.columns if name != "payload"),
        "reason",
        "content",
    ]
    is_rejected = isnotnull("reason")
    payload = col("payload")
    parsed = parse_payloads(payloads, extractor).withColumn(
        "content", when(is_rejected, payload)
    )
    if keep_text:
        pairs = arrays_zip(
            col("elements").alias("record"), _element_texts().alias("text")
        )
        text = when(
            J.is_object("pair.record"), coalesce("pair.text", to_json("pair.record"))
        )
        exploded = parsed.select(
            *base_columns, posexplode_outer(pairs).alias("pos", "pair")
        ).select(*base_columns, "pos", "pair.record", text.alias("record_json"))
    else:
        exploded = parsed.select(
            *base_columns, posexplode_outer("elements").alias("pos", "record")
        )
    rows = exploded.where(is_rejected | isnotnull("pos"))
    return mark_rejected(rows, ~J.is_object("record"), "not_an_object")


def unwrap_envelope(pages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Apply ``explode_payloads`` to the responses of a paginated API."""
    return explode_payloads(pages, envelope, keep_text)


def normalize_payloads(payloads: DataFrame, keep_text: bool = False) -> DataFrame:
    """Apply ``explode_payloads`` to any mix of envelopes, arrays and single records."""
    return explode_payloads(payloads, any_shape, keep_text)


def mark_rejected(rows: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark the records that match ``condition`` as rejected, keeping any existing reason."""
    should_reject = isnull("reason") & condition
    return rows.withColumns(
        {
            "reason": when(should_reject, reason).otherwise(col("reason")),
            "content": when(should_reject, to_json("record")).otherwise(col("content")),
        }
    )


def select_accepted(rows: DataFrame) -> DataFrame:
    return rows.where(isnull("reason")).drop("reason", "content")


def with_reject_source(rows: DataFrame, source: str, id_column: str) -> DataFrame:
    """Add the source table name and source row id to rejected rows."""
    is_rejected = isnotnull("reason")
    return rows.withColumns(
        {
            "source": when(is_rejected, source),
            "source_id": when(is_rejected, col(id_column)),
        }
    )


def select_rejected(rows: DataFrame, source: str, id_column: str) -> DataFrame:
    """Return the rejected rows in the ``schemas.REJECTS`` schema."""
    rejects = with_reject_source(rows.where(isnotnull("reason")), source, id_column)
    return rejects.select(*schemas.REJECTS.names)


def with_typed_fields(
    rows: DataFrame, schema: StructType, record_column: str = "record"
) -> DataFrame:
    """Add a typed column for each field of ``schema``; null if missing or of another JSON type."""
    parts = col("_parts")
    fields = {
        field.name: J.cast_unpacked(parts[field.name], field.dataType)
        for field in schema
    }
    unpacked = J.with_column_once(
        rows, "_parts", J.unpack_variant(record_column, schema)
    )
    return unpacked.withColumns(fields).drop("_parts")


def decode_json(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Add the fields of ``schema``, parsed from a column of JSON objects.

    Text that is not a JSON object is preserved in ``corrupt_text``, and its fields are null.
    """
    parsed = J.with_json(df, column, "_value")
    flagged = parsed.withColumn(
        "corrupt_text", when(~J.is_object("_value"), col(column))
    )
    return with_typed_fields(flagged, schema, "_value").drop("_value")
