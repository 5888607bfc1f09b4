"""Data quality checks for the extraction and the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators import keyed
from tenderlake.plans import extraction, quality
from tenderlake.sources.landed import read_table_repartitioned, read_table
from tenderlake.sources.table import Table


def validate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed response can be loaded, with the reason if it cannot."""
    report = Table.scratch(spark, "page-verdicts")
    extraction.check_pages(
        read_table_repartitioned(spark, data_dir, "notice_pages"), report
    )
    return report.read()


def find_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing page ranges of each paginated search."""
    return extraction.missing_pages(
        read_table_repartitioned(spark, data_dir, "notice_pages")
    )


def build_retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that never received a valid response, ready to retry."""
    return extraction.requests_to_retry(
        read_table_repartitioned(spark, data_dir, "notice_pages")
    )


def audit_extraction_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, records that shifted pages, and completeness per paginated search."""
    return extraction.audit_runs(
        read_table_repartitioned(spark, data_dir, "notice_pages")
    )


def profile_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types observed in the landed records."""
    return quality.profile_paths(
        read_table_repartitioned(spark, data_dir, "notice_pages")
    )


def validate_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid documents separately and return the rule violations."""
    target = Table.scratch(spark, "checked")
    quality.check_notices(
        read_table_repartitioned(spark, data_dir, "stored_notices"), target
    )
    return quality.read_violations(target)


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when untyped document fields appeared, disappeared or changed type."""
    return quality.schema_drift(
        read_table_repartitioned(spark, data_dir, "stored_notices")
    )


def refined_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness metrics for each refined column."""
    return quality.field_completeness(
        read_table_repartitioned(spark, data_dir, "stored_notices")
    )


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business keys that are stored more than once."""
    return keyed.find_duplicate_keys(read_table(spark, data_dir, "stored_notices"))


def count_inserted_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents inserted by each batch and how many of them were duplicates."""
    return keyed.count_inserted(read_table(spark, data_dir, "stored_notices"))


def find_republished_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that the same agency published under multiple keys."""
    return quality.republished_notices(
        read_table_repartitioned(spark, data_dir, "stored_notices")
    )


def flag_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notices whose value is an outlier for their modality, likely a data entry error."""
    return quality.value_outliers(read_table(spark, data_dir, "stored_notices"))
