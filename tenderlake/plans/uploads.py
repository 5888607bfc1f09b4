"""Ingest bulk uploads (envelopes, lists and single records) into their target collections.

All collections share one table, partitioned by collection and upload id range. Uploads are
therefore stored in one pass and one commit, without a shuffle, for any number of collections.
Reads are pruned to one collection's files, and changes rewrite only the affected id ranges.
Each document is stored both as raw JSON and as a variant, so searches do not need to parse it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.operators.filters import (
    Scalar,
    members_match,
    limit_documents,
    with_members,
)
from tenderlake.operators.payloads import normalize_payloads, with_typed_fields
from tenderlake.operators.refine import refined_columns
from tenderlake.plans.collection import insert_notices
from tenderlake.schemas import MEMBERS
from tenderlake.session import limit
from tenderlake.sources.sinks import DOCUMENT_ID, write_records
from tenderlake.sources.table import Table

SOURCE = "upload_payloads"
RECEIPTS = "receipts"
TARGET_COLUMNS = ["db_name", "collection_name"]
PARTITION_COLUMNS = ["collection", "id_range"]
ARRIVAL_ORDER = ["received_at", "upload_id", "pos", DOCUMENT_ID]

_LINEAGE_FIELDS = {
    DOCUMENT_ID: schemas.STRING,
    "upload_id": schemas.LONG,
    "pos": schemas.INT,
}
_TARGET_FIELDS = dict.fromkeys(TARGET_COLUMNS, schemas.STRING)
_RECEIPT_SCHEMA = schemas.build_struct({"upload_id": schemas.LONG} | _TARGET_FIELDS)
_STORED_FIELDS = _TARGET_FIELDS | {
    "received_at": schemas.TIMESTAMP_NTZ,
    "notice_key": schemas.STRING,
    "record_json": schemas.STRING,
    "collection": schemas.STRING,
    "id_range": schemas.LONG,
}
DOCUMENTS_SCHEMA = schemas.build_struct(_LINEAGE_FIELDS | _STORED_FIELDS)
UNIFIED_SCHEMA = schemas.build_struct(
    _LINEAGE_FIELDS
    | {"shape": schemas.STRING}
    | schemas.get_field_types(schemas.REFINED)
)


def folder_name(db_name: Column, collection_name: Column) -> Column:
    """Build a filesystem-safe partition name. A hash suffix separates names differing in case."""
    sanitized = regexp_replace(
        concat_ws("-", db_name, collection_name), r"[^A-Za-z0-9_-]", "_"
    )
    digest = F.hex(xxhash64(db_name, collection_name))
    return concat_ws("-", substring(sanitized, 1, 64), digest)


def store_uploads(uploads: DataFrame, table: Table, label: str = "") -> dict[str, int]:
    """Append each record verbatim to its upload's target collection and return the counts."""
    id_range = floor(col("upload_id") / limit(uploads.sparkSession, "uploadIdsPerPart"))
    folder = folder_name(*map(col, TARGET_COLUMNS))
    with_partition_columns = uploads.withColumns(
        {"collection": folder, "id_range": id_range}
    )
    key = J.get_nested_field("record", schemas.KEY, schemas.STRING)
    records = normalize_payloads(with_partition_columns, keep_text=True)
    records = records.withColumns({"notice_key": key, MEMBERS: col("record")})
    with table.appending(label) as txn:
        write_records(
            txn,
            records,
            [*_STORED_FIELDS, MEMBERS],
            SOURCE,
            "upload_id",
            partition_by=PARTITION_COLUMNS,
        )
        txn.write(uploads.select(*_RECEIPT_SCHEMA.names), RECEIPTS)
    return txn.counts


def _matches_collection(db_name: str, collection_name: str) -> Column:
    return (col("db_name") == db_name) & (col("collection_name") == collection_name)


def insert_uploads(
    collection: Table, uploads: DataFrame, db_name: str, collection_name: str
) -> dict[str, int]:
    """Insert one collection's uploads as notices, which can then be updated and deleted by key."""
    collection_uploads = uploads.where(_matches_collection(db_name, collection_name))
    pages = collection_uploads.withColumnsRenamed(
        {"upload_id": "page_id", "received_at": "fetched_at"}
    )
    return insert_notices(collection, pages, SOURCE)


def _filter_collection(
    documents: DataFrame, db_name: str, collection_name: str
) -> DataFrame:
    folder = folder_name(lit(db_name), lit(collection_name))
    pruned = documents.where(col("collection") == folder)
    return pruned.where(_matches_collection(db_name, collection_name)).drop(
        *PARTITION_COLUMNS, "notice_key"
    )


def read_uploaded(table: Table, db_name: str, collection_name: str) -> DataFrame:
    """Read the documents of one collection."""
    return _filter_collection(table.read(DOCUMENTS_SCHEMA), db_name, collection_name)


def read_with_members(
    table: Table, partitions: Sequence[str] | None = None
) -> DataFrame:
    """Read all documents, or those in ``partitions``, with the ``MEMBERS`` variant column."""
    splits = table.shares(DOCUMENTS_SCHEMA, partitions, hidden=True)
    return reduce(
        DataFrame.unionByName,
        (with_members(split.rows, "record_json") for split in splits),
    )


def find_uploaded(
    table: Table,
    db_name: str,
    collection_name: str,
    equals: Mapping[str, Scalar] | None = None,
    limit: int = 0,
) -> DataFrame:
    """Return a collection's first ``limit`` documents (all if 0) that match ``equals``.

    The keys of ``equals`` are dotted paths, always resolved within the document even if a column
    has the same name. The result includes ``MEMBERS``, from which further paths can be read.
    """
    documents = _filter_collection(read_with_members(table), db_name, collection_name)
    return limit_documents(
        documents.where(members_match(equals or {})), limit, ARRIVAL_ORDER
    )


def inserted_ids(table: Table) -> DataFrame:
    """Return the document id assigned to each stored element of each upload."""
    return table.read(DOCUMENTS_SCHEMA).select("upload_id", "pos", DOCUMENT_ID)


def upload_outcomes(table: Table) -> DataFrame:
    """Derive each upload's outcome from the stored rows. Deletions reduce ``n_inserted``."""
    is_element = isnotnull("pos")
    insert_counts = (
        inserted_ids(table).groupBy("upload_id").agg(count(lit(1)).alias("n_inserted"))
    )
    rejects_by_upload = table.rejects().groupBy(col("source_id").alias("upload_id"))
    reject_stats = rejects_by_upload.agg(
        count_if(is_element).alias("n_rejected"),
        bool_or(~is_element).alias("is_invalid"),
    )
    outcome = (
        when(col("is_invalid"), "invalid")
        .when(col("n_inserted") > 0, "inserted")
        .when(col("n_rejected") > 0, "rejected")
        .otherwise("empty")
    )
    return (
        table.read_log(RECEIPTS, _RECEIPT_SCHEMA)
        .join(insert_counts, "upload_id", "left")
        .join(reject_stats, "upload_id", "left")
        .fillna(0, ["n_inserted", "n_rejected"])
        .select(
            "upload_id",
            *TARGET_COLUMNS,
            outcome.alias("outcome"),
            "n_inserted",
            "n_rejected",
        )
    )


def collection_totals(table: Table) -> DataFrame:
    """Count uploads and documents per target collection, including those with no documents."""
    return (
        upload_outcomes(table)
        .groupBy(*TARGET_COLUMNS)
        .agg(
            count(lit(1)).alias("n_uploads"),
            count_if(col("outcome") == "invalid").alias("n_invalid"),
            F.sum("n_inserted").alias("n_documents"),
        )
    )


def unify_uploads(uploads: DataFrame, target: Table) -> dict[str, int]:
    """Append both raw and already flattened records to one refined table and return the counts.

    A record with an ``id`` member, even a null one, is treated as already flattened.
    """
    combined_schema = schemas.build_struct(
        schemas.get_field_types(schemas.NOTICE)
        | schemas.get_field_types(schemas.REFINED)
    )
    records = with_typed_fields(
        normalize_payloads(uploads), combined_schema
    ).withColumn(
        "shape", when(isnotnull(J.get_path("record", "id")), "refined").otherwise("raw")
    )
    is_refined = col("shape") == "refined"
    unified = records.withColumns(
        {
            name: when(is_refined, col(name)).otherwise(raw_expr)
            for name, raw_expr in refined_columns().items()
        }
    )
    with target.appending() as txn:
        write_records(
            txn, unified, ["shape", *schemas.REFINED.names], SOURCE, "upload_id"
        )
    return txn.counts
