"""Analytical queries over the university directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlake.plans import universities
from tenderlake.sources.landed import read_table


def index_university_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from internet domain to institution."""
    return universities.domain_index(read_table(spark, data_dir, "universities"))


def count_universities_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count universities and domains per country and state."""
    return universities.region_counts(read_table(spark, data_dir, "universities"))


def link_universities_to_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notice count and total value for each Brazilian university as a buying agency."""
    return universities.universities_as_buyers(
        read_table(spark, data_dir, "universities"),
        read_table(spark, data_dir, "stored_notices"),
        "Brazil",
    )


def group_related_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group institutions into connected components linked by shared domains."""
    return universities.group_by_shared_domains(
        read_table(spark, data_dir, "universities")
    )
