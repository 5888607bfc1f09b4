"""Queries that load data into new tables and return what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.operators.refine import flatten_notices
from tenderlake.plans import collection, extraction, loads, universities, uploads
from tenderlake.schemas import KEY, REFINED
from tenderlake.session import new_scratch_path
from tenderlake.sources.files import read_notice_pages, write_response_files
from tenderlake.sources.landed import read_table_repartitioned, read_table
from tenderlake.sources.relational import read_catalog_table, create_scratch_database
from tenderlake.sources.table import Table


def ingest_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: load landed notices matching the default search into the refined table."""
    target = Table.scratch(spark, "refined")
    loads.load_refined(
        read_table_repartitioned(spark, data_dir, "notice_pages"),
        target,
        loads.DEFAULT_SEARCH,
    )
    return target.read(loads.REFINED_TABLE_SCHEMA).select(
        "page_id", "pos", *REFINED.names
    )


def ingest_refined_first_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the first page of the default search."""
    target = Table.scratch(spark, "refined")
    loads.load_refined_page(
        read_table_repartitioned(spark, data_dir, "notice_pages"), target
    )
    written_df = target.read(
        schemas.build_struct(
            {"row_no": schemas.LONG} | schemas.get_field_types(REFINED)
        )
    )
    return written_df.select(col("row_no").cast("int").alias("row_no"), *REFINED.names)


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed record as raw JSON and read an untyped field back from it."""
    target = Table.scratch(spark, "raw")
    loads.load_raw(read_table_repartitioned(spark, data_dir, "notice_pages"), target)
    return J.with_json(
        target.read(loads.RAW_TABLE_SCHEMA), "record_json", "record"
    ).select(
        "page_id",
        "pos",
        "document_id",
        KEY,
        J.get_nested_field("record", "processo", schemas.STRING).alias("processo"),
        size(J.as_map("record")).alias("n_members"),
        "record_json",
    )


def insert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every landed record as a new document and return the resulting collection."""
    collection_table = Table.scratch(
        spark, "collection", read_table(spark, data_dir, "stored_notices")
    )
    collection.insert_notices(
        collection_table, read_table_repartitioned(spark, data_dir, "notice_pages")
    )
    return flatten_notices(collection_table.read(), *collection.IDENTITY_COLUMNS)


def refine_stored_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the refined layer from the whole raw collection."""
    target = Table.scratch(spark, "refined")
    loads.rebuild_refined(
        read_table_repartitioned(spark, data_dir, "stored_notices"), target
    )
    return target.read()


def read_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each successful response to a file, then summarize the responses from those files."""
    landing_dir = new_scratch_path(spark, "page-files")
    report_table = Table.scratch(spark, "page-file-report")
    successful_df = read_table_repartitioned(spark, data_dir, "notice_pages").where(
        col("http_status") == 200
    )
    write_response_files(successful_df, landing_dir, "page_id")
    extraction.summarize_responses(
        read_notice_pages(spark, landing_dir, as_files=True), report_table
    )
    return report_table.read().select("page_id", "n_bytes", "n_records", "first_key")


def upload_mixed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every upload into its target collection and report each upload's outcome."""
    uploads_table = Table.scratch(spark, "uploads")
    uploads.store_uploads(
        read_table_repartitioned(spark, data_dir, "upload_payloads"), uploads_table
    )
    return uploads.upload_outcomes(uploads_table)


def find_uploaded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the uploads, then query one collection by a nested path without a schema."""
    uploads_table = Table.scratch(spark, "uploads")
    uploads.store_uploads(
        read_table_repartitioned(spark, data_dir, "upload_payloads"), uploads_table
    )
    matches_df = uploads.find_uploaded(
        uploads_table, "compras", "avisos_bruto", {schemas.STATE: "PE"}
    )
    field_types = {KEY: schemas.STRING, schemas.VALUE: schemas.DOUBLE}
    fields = (
        J.get_nested_field(schemas.MEMBERS, name, dtype).alias(name)
        for name, dtype in field_types.items()
    )
    return matches_df.select("upload_id", "pos", *fields)


def unify_raw_and_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine raw and already flattened uploads into one refined table."""
    target = Table.scratch(spark, "unified")
    uploads.unify_uploads(
        read_table_repartitioned(spark, data_dir, "upload_payloads"), target
    )
    return target.read(uploads.UNIFIED_SCHEMA).drop("document_id")


def ingest_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed university lists of all countries into a relational table."""
    database = create_scratch_database(spark)
    quarantine_table = Table.scratch(spark, "quarantine")
    responses_df = read_table_repartitioned(spark, data_dir, "university_responses")
    universities.load_universities(
        responses_df, database, "universities", quarantine_table
    )
    loaded_df = read_catalog_table(spark, database, "universities")
    return loaded_df.select("response_id", "pos", "id", *schemas.UNIVERSITIES.names)


def append_university_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the directory into a new relational table twice; the second load appends duplicates."""
    database = create_scratch_database(spark)
    for _ in range(2):
        universities_df = read_table(spark, data_dir, "universities")
        universities.append_universities(universities_df, database, "universities")
    return read_catalog_table(spark, database, "universities")
