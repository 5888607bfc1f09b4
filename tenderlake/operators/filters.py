"""Searches, document filters and limits. Filters on typed fields are pushed down to Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, isnull, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
)

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.functions.dates import to_iso_date, date_prefix_between
from tenderlake.operators.ordering import rows_between

Scalar = str | bool | int | float | None


def _published_between(start: str, end: str, column: str) -> Column:
    return date_prefix_between(col(column), to_iso_date(start), to_iso_date(end))


def _equals_if_given(column: str, value: Scalar) -> Column:
    return lit(True) if value is None else col(column) == value


def filter_publication_range(
    df: DataFrame, start: str, end: str, column: str = schemas.PUBLISHED
) -> DataFrame:
    """Keep rows published between ``start`` and ``end``, both inclusive ``YYYYMMDD`` dates."""
    return df.where(_published_between(start, end, column))


def filter_modality(
    df: DataFrame, code: int, column: str = schemas.MODALITY
) -> DataFrame:
    return df.where(col(column) == code)


def filter_dispute_mode(
    df: DataFrame, code: int | None, column: str = schemas.DISPUTE_MODE
) -> DataFrame:
    """Filter by dispute mode. ``None`` disables the filter; 0 is a valid code."""
    return df.where(_equals_if_given(column, code))


def filter_state(
    df: DataFrame, state: str | None, column: str = schemas.STATE
) -> DataFrame:
    return df.where(_equals_if_given(column, state))


def filter_municipality(
    df: DataFrame, code: str | None, column: str = schemas.MUNICIPALITY
) -> DataFrame:
    return df.where(_equals_if_given(column, code))


def filter_country(
    df: DataFrame, country: str | None, column: str = "country"
) -> DataFrame:
    return df.where(_equals_if_given(column, country))


@dataclass(frozen=True)
class NoticeSearch:
    """The parameters of a notice search. Dates are ``YYYYMMDD``; ``None`` disables a filter."""

    start: str
    end: str
    modality: int
    dispute_mode: int | None = None
    state: str | None = None
    municipality: str | None = None

    def __post_init__(self):
        if to_iso_date(self.start) > to_iso_date(self.end):
            raise ValueError(
                f"the search ends on {self.end}, before its start on {self.start}"
            )
        for path, value in self._wanted().items():
            _validate_value_type(
                path, schemas.get_types_by_path(schemas.NOTICE)[path], value
            )

    def _wanted(self) -> dict[str, Scalar]:
        optional_filters = {
            schemas.DISPUTE_MODE: self.dispute_mode,
            schemas.STATE: self.state,
            schemas.MUNICIPALITY: self.municipality,
        }
        active_filters = {
            path: value for path, value in optional_filters.items() if value is not None
        }
        return {schemas.MODALITY: self.modality, **active_filters}

    def condition(self) -> Column:
        """Build the search predicate, evaluated against a notice's own fields."""
        condition = _published_between(self.start, self.end, schemas.PUBLISHED)
        for path, value in self._wanted().items():
            condition &= col(path) == value
        return condition


def search_notices(notices: DataFrame, search: NoticeSearch) -> DataFrame:
    """Return the stored notices that the service would list for ``search``."""
    return (
        notices.transform(filter_publication_range, search.start, search.end)
        .transform(filter_modality, search.modality)
        .transform(filter_dispute_mode, search.dispute_mode)
        .transform(filter_state, search.state)
        .transform(filter_municipality, search.municipality)
    )


def publication_order(*tie_breakers: str) -> list[str]:
    """Return the sort columns for ``paging`` search results: publication time string, then key."""
    return [schemas.PUBLISHED, schemas.KEY, *tie_breakers]


def _validate_value_type(path: str, data_type: DataType, value: object) -> None:
    """Raise ``TypeError`` if ``value`` is incompatible with ``data_type``.

    Spark would otherwise cast implicitly and treat the number 180 as equal to the string '0180'.
    """
    match value:
        case None:
            is_compatible = True
        case bool():
            is_compatible = isinstance(data_type, BooleanType)
        case str():
            is_compatible = isinstance(data_type, StringType)
        case int() | float():
            is_integer = float(value).is_integer()
            is_compatible = isinstance(data_type, DoubleType) or (
                isinstance(data_type, IntegralType) and is_integer
            )
        case _:
            is_compatible = False
    if not is_compatible:
        raise TypeError(
            f"{value!r} does not fit {path}, which is of type {data_type.simpleString()}"
        )


def json_equals(value: Column, expected: Scalar) -> Column:
    """Check that a JSON value equals ``expected`` in type and value.

    ``None`` also matches a missing value.
    """
    match expected:
        case None:
            return J.is_missing(value)
        case bool():
            return J.as_boolean(value).eqNullSafe(expected)
        case str():
            return J.as_text(value).eqNullSafe(expected)
        case int() if abs(expected) < 2**63:
            return J.as_integer(value).eqNullSafe(expected)
        case int() | float():
            return J.as_number(value).eqNullSafe(float(expected))
    raise TypeError(
        f"a filter value must be text, a number, a boolean or None, not {expected!r}"
    )


def with_members(documents: DataFrame, extra: str = schemas.EXTRA) -> DataFrame:
    """Add the ``MEMBERS`` column by parsing the JSON column ``extra``, unless it already exists."""
    if schemas.MEMBERS in documents.columns:
        return documents
    json_column = extra if extra in documents.columns else lit(None).cast("string")
    return J.with_json(documents, json_column, schemas.MEMBERS)


def members_match(filters: Mapping[str, Scalar]) -> Column:
    """Build a predicate that ``MEMBERS`` has all the given values at their dotted paths."""
    condition = lit(True)
    for path, expected in filters.items():
        condition &= json_equals(J.member_at(schemas.MEMBERS, path), expected)
    return condition


def find_documents(
    documents: DataFrame,
    filters: Mapping[str, Scalar] | None = None,
    extra: str = schemas.EXTRA,
) -> DataFrame:
    """Return the documents that match all equality ``filters``, keyed by dotted path.

    With no filters, all documents are returned. A path outside the schema is looked up in the
    variant column ``MEMBERS``. If that column is absent, the JSON column ``extra`` is parsed for
    the rows that pass the typed filters. Raises TypeError if a value has the wrong type for a
    typed field.
    """
    types_by_path = schemas.get_types_by_path(documents.schema)
    untyped_filters = {}
    for path, expected in (filters or {}).items():
        if path in types_by_path:
            _validate_value_type(path, types_by_path[path], expected)
            documents = documents.where(
                isnull(path) if expected is None else col(path) == expected
            )
        else:
            untyped_filters[path] = expected
    if not untyped_filters:
        return documents
    matched = with_members(documents, extra).where(members_match(untyped_filters))
    return (
        matched
        if schemas.MEMBERS in documents.columns
        else matched.drop(schemas.MEMBERS)
    )


def filter_documents(documents: DataFrame, *conditions: Column | str) -> DataFrame:
    """Return the documents that meet all conditions, each a Column or an SQL expression."""
    for condition in conditions:
        documents = documents.where(condition)
    return documents


def not_in_or_null(column: str, *values: Scalar) -> Column:
    """Build a ``NOT IN`` predicate with document-store semantics: unlike in SQL, nulls match."""
    return isnull(column) | ~col(column).isin(*values)


def count_elements(
    array: Column, expected: Scalar, dotted_path: str | None = None
) -> Column:
    """Count the elements of a JSON array that equal ``expected``, optionally at ``dotted_path``.

    The count is 0 if the value is not an array.
    """

    def matches(element: Column) -> Column:
        return json_equals(
            J.member_at(element, dotted_path) if dotted_path else element, expected
        )

    return coalesce(array_size(F.filter(J.as_array(array), matches)), lit(0))


def limit_documents(
    documents: DataFrame,
    limit: int = 0,
    order_by: Sequence[Column | str] = (schemas.DOC_ID,),
) -> DataFrame:
    """Return the first ``limit`` documents, in insertion order by default; 0 means no limit."""
    if limit < 0:
        raise ValueError(f"the limit must not be negative, got {limit}")
    if limit == 0:
        return documents
    return rows_between(documents, order_by, 1, limit, "_position").drop("_position")


def read_documents(
    collection: DataFrame, filters: Mapping[str, Scalar] | None = None, limit: int = 0
) -> DataFrame:
    """Return the first ``limit`` documents that match the dotted-path ``filters``; 0 means all."""
    return limit_documents(find_documents(collection, filters), limit)
