"""Flatten notices and university directory entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tenderlake import schemas
from tenderlake.functions.dates import date_prefix
from tenderlake.functions.text import join_list


def refined_columns() -> dict[str, Column]:
    """Return the ten refined column expressions for a notice. Text is copied unchanged."""
    return {
        name: date_prefix(path) if path == schemas.PUBLISHED else col(path)
        for name, path in schemas.REFINED_SOURCES.items()
    }


def refine_notices(notices: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by the refined columns of each notice."""
    return notices.select(
        *leading_columns,
        *[value.alias(name) for name, value in refined_columns().items()],
    )


def flatten_notices(
    notices: DataFrame, *leading_columns: str, last: tuple[str, ...] = ()
) -> DataFrame:
    """Select all notice fields, flattening structs into columns named after their leaf fields."""
    return notices.select(
        *leading_columns, *schemas.get_leaf_paths(schemas.NOTICE), *last
    )


def flatten_universities(universities: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by five string columns for each directory entry."""
    return universities.withColumnRenamed("state-province", "state_province").select(
        *leading_columns,
        "name",
        "country",
        "state_province",
        join_list("web_pages").alias("web_pages"),
        join_list("domains").alias("domains"),
    )
