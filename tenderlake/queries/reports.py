"""Dashboards, histories and exports of the stored notices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tenderlake.functions import json_values as J
from tenderlake.operators.refine import flatten_notices
from tenderlake.plans import dashboards, history, publishing
from tenderlake.schemas import DOC_ID
from tenderlake.session import new_scratch_path
from tenderlake.sources.landed import read_table_repartitioned, read_table
from tenderlake.sources.table import Table


def _read_stored_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_notices")


def totals_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard table of notice counts, agency counts and value per state and month."""
    dashboard_table = Table.scratch(spark, "state-month-totals")
    dashboard_table.replace(
        dashboards.state_month_totals(_read_stored_notices(spark, data_dir))
    )
    return dashboard_table.read()


def rollup_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals at the municipality, state and national levels."""
    return dashboards.place_rollup(_read_stored_notices(spark, data_dir))


def modality_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by modality and status, including all subtotals and the grand total."""
    return dashboards.modality_status_totals(_read_stored_notices(spark, data_dir))


def top_agencies_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agencies by total value in each state."""
    return dashboards.top_agencies(_read_stored_notices(spark, data_dir))


def newest_notices_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest notices for each municipality."""
    return dashboards.newest_per_municipality(_read_stored_notices(spark, data_dir))


def daily_publication_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled daily time series for 2025 per state."""
    return dashboards.daily_trend(_read_stored_notices(spark, data_dir), 2025)


def totals_by_source_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate notice totals by source system."""
    return dashboards.source_system_totals(_read_stored_notices(spark, data_dir))


def measure_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from publication to ingestion, per publication month."""
    return dashboards.load_delay(_read_stored_notices(spark, data_dir))


def notice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notice's status and value history with validity periods (SCD Type 2)."""
    return history.notice_versions(_read_stored_notices(spark, data_dir))


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the refined view as of 2025-07-01."""
    return history.snapshot(_read_stored_notices(spark, data_dir), datetime(2025, 7, 1))


def export_collection_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection as JSON Lines and read it back with one of its untyped fields."""
    output_dir = new_scratch_path(spark, "export")
    publishing.export_documents(
        read_table_repartitioned(spark, data_dir, "stored_notices"), output_dir
    )
    exported_df = publishing.read_export(spark, output_dir, "processo")
    with_text_df = exported_df.withColumn("processo", J.as_text("processo"))
    return flatten_notices(with_text_df, DOC_ID, last=("processo",))


def paginate_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current notices as ordered page envelopes and return the page index."""
    output_dir = new_scratch_path(spark, "envelopes")
    publishing.write_pages(
        read_table_repartitioned(spark, data_dir, "stored_notices"), output_dir
    )
    return publishing.read_page_index(spark, output_dir)


def split_agency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize agencies and notices into two related tables and return the agencies."""
    target = Table.scratch(spark, "relational")
    publishing.write_relational(
        read_table_repartitioned(spark, data_dir, "stored_notices"), target
    )
    return target.latest().read(publishing.AGENCIES)
