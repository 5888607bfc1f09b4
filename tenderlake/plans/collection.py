"""The notice collection: bucketing by business key, id assignment, inserts and queries.

A stored document consists of identity columns, the typed notice fields, and all remaining members
as raw JSON in ``extra_json``. A parsed variant is stored alongside that text for filtering.
``doc_id`` defines the insertion order, which keyed changes rely on, and is never reused: if two
jobs assign ids from the same table version, only one can commit.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tenderlake import schemas
from tenderlake.functions import json_text
from tenderlake.functions import json_values as J
from tenderlake.operators.filters import (
    Scalar,
    find_documents,
    limit_documents,
    with_members,
)
from tenderlake.operators.ordering import with_global_row_number
from tenderlake.operators.payloads import (
    select_accepted,
    normalize_payloads,
    select_rejected,
    with_typed_fields,
)
from tenderlake.operators.saved_filters import evaluate_filters
from tenderlake.plans.loads import SOURCE
from tenderlake.schemas import DOC_ID, EXTRA, KEY, MEMBERS, NOTICE
from tenderlake.session import checkpoint, run_concurrently
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.table import REJECTS, Table

ARRIVAL_ORDER = ["fetched_at", "page_id", "pos"]
IDENTITY_COLUMNS = [DOC_ID, "batch_id", "ingested_at"]
CONTENT_COLUMNS = [*NOTICE.names, EXTRA]
RECEIPTS = "receipts"


def open_keyed_table(collection: Table, create: bool = False) -> KeyedTable:
    """Open the collection's current snapshot. With ``create``, a missing one is opened as empty."""
    schema = schemas.STORED_NOTICES if create else None
    return KeyedTable(
        collection, KEY, schema, DOC_ID, [DOC_ID, "batch_id"], with_members
    )


@cache
def _extra_json() -> Column:
    return json_text.extract_unknown_members(col("record_json"), NOTICE)


def with_content(rows: DataFrame) -> DataFrame:
    """Add ``CONTENT_COLUMNS``: typed fields from ``record``, other members from ``record_json``."""
    return with_typed_fields(rows, NOTICE).withColumn(EXTRA, _extra_json())


def assign_document_ids(
    notices: DataFrame, store: KeyedTable, *extra_columns: str
) -> DataFrame:
    """Assign ids in arrival order, as one new batch starting above the id high-water mark."""
    return with_global_row_number(notices, ARRIVAL_ORDER, "_number").select(
        (col("_number") + store.marks[DOC_ID]).alias(DOC_ID),
        lit(store.marks["batch_id"] + 1).cast("long").alias("batch_id"),
        col("fetched_at").alias("ingested_at"),
        *CONTENT_COLUMNS,
        *extra_columns,
    )


def insert_notices(
    collection: Table, pages: DataFrame, source: str = SOURCE
) -> dict[str, int]:
    """Append every landed record as a document, without deduplication.

    Creates the collection if it is missing and does not rewrite existing data. Returns the counts.
    """
    rows = _parse_page_records(pages)
    store = open_keyed_table(collection, create=True)
    with store.table.appending() as pending_version:
        store.add(pending_version, assign_document_ids(select_accepted(rows), store))
        pending_version.write(select_rejected(rows, source, "page_id"), REJECTS)
    return pending_version.counts


def insert_idempotent(
    collection: Table, pages: DataFrame, label: str, source: str = SOURCE
) -> DataFrame:
    """Insert like ``insert_notices`` and return receipts: ``page_id``, ``pos``, ``doc_id`` and key.

    ``label`` is the batch's idempotency key, and the receipts are committed with the documents.
    A client that gets no response can safely retry: nothing is inserted twice, and the same ids
    are returned.
    """
    if not label:
        raise ValueError("a delivery needs a label, by which it is known again")
    if committed_version := collection.find(label):
        return committed_version.read(RECEIPTS)
    rows = _parse_page_records(pages)
    store = open_keyed_table(collection, create=True)
    # Recheck against the snapshot. Any later commit of this batch makes the commit below fail.
    if committed_version := store.table.find(label):
        return committed_version.read(RECEIPTS)
    documents = assign_document_ids(select_accepted(rows), store, "page_id", "pos")
    with store.table.appending(label) as pending_version:
        run_concurrently(
            collection.spark,
            lambda: store.add(pending_version, documents.drop("page_id", "pos")),
            lambda: pending_version.write(
                documents.select("page_id", "pos", DOC_ID, KEY), RECEIPTS
            ),
            lambda: pending_version.write(
                select_rejected(rows, source, "page_id"), REJECTS
            ),
        )
    return pending_version.read(RECEIPTS)


def _parse_page_records(pages: DataFrame) -> DataFrame:
    decoded = with_content(normalize_payloads(pages, keep_text=True))
    return checkpoint(
        decoded.select(*ARRIVAL_ORDER, *CONTENT_COLUMNS, "reason", "content")
    )


def find(
    collection: Table,
    equals: Mapping[str, Scalar] | None = None,
    limit: int = 0,
    promoted: Mapping[str, schemas.DataType] | None = None,
    after: int | None = None,
) -> DataFrame:
    """Return the first ``limit`` documents (0 for all) with the given values at their dotted paths.

    A filter on the business key prunes the scan to one bucket. An untyped path is read from the
    stored variant, where Spark decodes only that path; only adopted data has to be parsed.
    ``promoted`` lists untyped paths to return as additional columns of the given types.

    For keyset pagination, pass the previous page's last ``doc_id`` as ``after``. That filter is
    pushed down to the scan, and inserts or deletes between pages never cause other documents to be
    skipped or repeated.
    """
    promoted, path_types = promoted or {}, schemas.get_types_by_path(
        schemas.STORED_NOTICES
    )
    needs_members = any(path not in path_types for path in [*(equals or {}), *promoted])
    matches = find_documents(
        open_keyed_table(collection).read(hidden=needs_members), equals
    )
    if after is not None:
        matches = matches.where(col(DOC_ID) > after)
    columns = {
        path: J.get_nested_field(MEMBERS, path, data_type)
        for path, data_type in promoted.items()
    }
    return limit_documents(matches.withColumns(columns).drop(MEMBERS), limit)


def find_by_saved_filters(collection: Table, filters: DataFrame) -> DataFrame:
    """Run ``evaluate_filters`` for a table of saved filters in one scan of the stored variants."""
    return evaluate_filters(open_keyed_table(collection).read(hidden=True), filters)
