"""Update, delete and merge queries. Most write a new version of the stored data and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, size, when, zeroifnull

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.operators.changes import match_deletions, match_patches
from tenderlake.operators.refine import flatten_notices, flatten_universities
from tenderlake.plans import (
    changes,
    date_search,
    following,
    journal,
    merges,
    nightly,
    quality,
    universities,
    upload_changes,
    uploads,
)
from tenderlake.plans.collection import (
    open_keyed_table,
    insert_notices,
    insert_idempotent,
)
from tenderlake.plans.loads import DEFAULT_SEARCH
from tenderlake.schemas import CNPJ, DOC_ID, EXTRA, KEY, LINK, STATUS, VALUE
from tenderlake.sources.landed import read_table_repartitioned, read_table
from tenderlake.sources.table import Table


def _read_stored_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_notices")


def _create_collection(spark: SparkSession, data_dir: str) -> Table:
    return Table.scratch(
        spark, "collection", initial=_read_stored_notices(spark, data_dir)
    )


def create_bucketed_collection(spark: SparkSession, data_dir: str) -> Table:
    """Create a scratch collection from the stored notices, with at least one bucket per core."""
    collection = _create_collection(spark, data_dir)
    open_keyed_table(collection).fold(min_buckets=spark.sparkContext.defaultParallelism)
    return collection


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_repartitioned(spark, data_dir, "notice_pages")


def _read_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notice_patches")


def _read_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notice_deletions")


def update_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log of partial updates and return the collection."""
    collection = _create_collection(spark, data_dir)
    changes.apply_updates(collection, _read_patches(spark, data_dir))
    return flatten_notices(collection.read(), DOC_ID)


def update_untyped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates to three paths outside the schema and return each document's untyped fields."""
    collection = _create_collection(spark, data_dir)
    paths = ["processo", "amparoLegal.nome", "revisao.nota"]
    changes.apply_updates_to_paths(collection, _read_patches(spark, data_dir), paths)
    fields = {
        "processo": J.get_nested_field("extra", "processo", schemas.STRING),
        "amparo_nome": J.get_nested_field("extra", "amparoLegal.nome", schemas.STRING),
        "amparo_codigo": J.get_nested_field(
            "extra", "amparoLegal.codigo", schemas.LONG
        ),
        "revisao_nota": J.get_nested_field("extra", "revisao.nota", schemas.STRING),
        "n_members": size(J.as_map_or_empty("extra")),
    }
    return quality.promote_fields(collection.read(), fields, DOC_ID)


def update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document that each update request matches, if any. Nothing is written."""
    matched = match_patches(
        _read_stored_notices(spark, data_dir), _read_patches(spark, data_dir)
    )
    return matched.select(*changes.PATCH_LOG.columns)


def delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deletion log and return the remaining documents."""
    collection = _create_collection(spark, data_dir)
    changes.apply_deletions(collection, _read_deletions(spark, data_dir))
    return collection.read().select(DOC_ID, "batch_id", KEY, CNPJ, STATUS, VALUE)


def delete_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document that each deletion request matches, if any. Nothing is written."""
    matched = match_deletions(
        _read_stored_notices(spark, data_dir), _read_deletions(spark, data_dir)
    )
    return matched.select(*changes.DELETION_LOG.columns)


def replay_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates and deletions together in request order and return the remaining documents."""
    collection = _create_collection(spark, data_dir)
    changes.apply_change_log(
        collection, _read_patches(spark, data_dir), _read_deletions(spark, data_dir)
    )
    return changes.with_patch_counts(collection).select(
        DOC_ID, KEY, STATUS, VALUE, LINK, "n_patches"
    )


def journal_collection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change from the pages and both logs, with status and value before and after."""
    collection = create_bucketed_collection(spark, data_dir)
    events = (
        _read_pages(spark, data_dir),
        _read_patches(spark, data_dir),
        _read_deletions(spark, data_dir),
    )
    journal.apply_events(collection, *events, min_increments=3)
    before_after_columns = [
        col(f"{image}.{field}").alias(f"{name}_{image}")
        for name, field in (("status", STATUS), ("valor", VALUE))
        for image in ("before", "after")
    ]
    journal_entries = journal.read_journal(collection)
    return journal_entries.select(
        "action", "source_id", "pos", DOC_ID, KEY, *before_after_columns
    )


def change_uploaded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the uploads, then apply update and delete requests to their target collections."""
    table = Table.scratch(spark, "uploads")
    uploads.store_uploads(
        read_table_repartitioned(spark, data_dir, "upload_payloads"), table
    )
    upload_changes.apply_changes(
        table, read_table(spark, data_dir, "collection_changes")
    )
    documents = J.with_json(
        upload_changes.with_update_counts(table), "record_json", "record"
    )
    return documents.select(
        *uploads.TARGET_COLUMNS,
        "upload_id",
        "pos",
        J.get_nested_field("record", STATUS, schemas.STRING).alias("status"),
        J.get_nested_field("record", schemas.AGENCY_NAME, schemas.STRING).alias(
            "entidade"
        ),
        "n_updates",
        "record_json",
    )


def upsert_raw_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed pages into the raw collection and return the result."""
    collection = _create_collection(spark, data_dir)
    merges.merge_raw(collection, _read_pages(spark, data_dir))
    stored_id = when(col("action") != "inserted", col(DOC_ID))
    merged = merges.with_actions(collection).withColumn("stored_doc_id", stored_id)
    return flatten_notices(merged, "stored_doc_id", "action")


def fold_collection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletions and a merge to a bucketed collection, then compact both into its buckets."""
    collection = create_bucketed_collection(spark, data_dir)
    changes.apply_deletions(collection, _read_deletions(spark, data_dir))
    merges.merge_raw(collection, _read_pages(spark, data_dir))
    keyed_table = open_keyed_table(collection)
    keyed_table.fold(min_buckets=spark.sparkContext.defaultParallelism)
    return flatten_notices(keyed_table.read())


def insert_with_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the landed records in two batches, replay the first, and return each record's id."""
    collection = _create_collection(spark, data_dir)
    pages = _read_pages(spark, data_dir)
    is_early = expr("fetched_at < TIMESTAMP_NTZ '2026-02-15'")
    insert_idempotent(collection, pages.where(is_early), "early")
    late_receipts = insert_idempotent(collection, pages.where(~is_early), "late")
    return insert_idempotent(collection, pages.where(is_early), "early").union(
        late_receipts
    )


def _delete_and_merge(collection: Table, data_dir: str) -> None:
    changes.apply_deletions(collection, _read_deletions(collection.spark, data_dir))
    merges.merge_raw(collection, _read_pages(collection.spark, data_dir))


def diff_collection_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net action and changed fields per document after deletions and a merge."""
    collection = create_bucketed_collection(spark, data_dir)
    start_version = collection.latest().number
    _delete_and_merge(collection, data_dir)
    leaf_paths = schemas.get_leaf_paths(schemas.NOTICE)
    diff = following.changes_since(collection, start_version).per_document(leaf_paths)
    return diff.select(
        DOC_ID, KEY, "action", array_join("changed", ",").alias("changed")
    )


def refine_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the refined table, then sync it incrementally by key after deletions and a merge."""
    collection = create_bucketed_collection(spark, data_dir)
    refined = Table.scratch(spark, "refined")
    following.follow_refined(collection, refined)
    _delete_and_merge(collection, data_dir)
    following.follow_refined(collection, refined)
    return refined.read()


def search_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages of the default search from a table synced after deletions and a merge."""
    collection = create_bucketed_collection(spark, data_dir)
    search_table = Table.scratch(spark, "dated-notices")
    date_search.sync_from_collection(collection, search_table)
    _delete_and_merge(collection, data_dir)
    date_search.sync_from_collection(collection, search_table)
    return date_search.paginate_matches(search_table, DEFAULT_SEARCH).select(
        "row_no",
        "pagina",
        col("source_id").alias(DOC_ID),
        KEY,
        schemas.PUBLISHED,
        STATUS,
        VALUE,
    )


def resume_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first two weeks of deletions, then the full log, and return the outcomes."""
    collection = create_bucketed_collection(spark, data_dir)
    deletions = _read_deletions(spark, data_dir)
    changes.apply_deletions(
        collection, deletions.where("requested_at < TIMESTAMP_NTZ '2026-02-15'")
    )
    changes.apply_deletions(collection, deletions)
    return collection.read_log(changes.DELETION_LOG.part)


def upsert_refined_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refined table from the current notices, then upsert the landed pages into it."""
    table = Table.scratch(spark, "refined")
    table.replace(merges.latest_refined(_read_stored_notices(spark, data_dir)))
    merges.merge_refined(table, _read_pages(spark, data_dir))
    return merges.with_actions(table)


def upsert_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed responses into the flat university table and return the result."""
    entries = flatten_universities(read_table(spark, data_dir, "universities"))
    table = Table.scratch(spark, "universities", initial=entries)
    universities.merge_universities(
        table, read_table_repartitioned(spark, data_dir, "university_responses")
    )
    return merges.with_actions(table)


def compact_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the collection to one row per key and return the result."""
    collection = _create_collection(spark, data_dir)
    merges.compact(collection)
    documents = merges.with_removed_counts(collection)
    return flatten_notices(documents, DOC_ID, last=(EXTRA, "n_removed"))


def compact_after_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the landed records into a compacted collection, then compact only their keys."""
    collection = _create_collection(spark, data_dir)
    merges.compact(collection)
    insert_notices(collection, _read_pages(spark, data_dir))
    merges.compact(collection)
    return flatten_notices(
        merges.with_removed_counts(collection), DOC_ID, last=("n_removed",)
    )


def reconcile_pages_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify notices as new, changed, unchanged or absent from the landed pages (dry run)."""
    return merges.reconcile(
        _read_stored_notices(spark, data_dir), _read_pages(spark, data_dir)
    )


def refresh_totals_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-state totals before a merge and after an incremental refresh of its keys."""
    notices = _read_stored_notices(spark, data_dir)
    totals = Table.scratch(spark, "state-totals")
    merges.save_state_totals(notices, totals)
    before = merges.state_totals(totals.read()).toDF("uf", "n_before", "total_before")
    merges.refresh_state_totals(
        totals, notices, _read_pages(spark, data_dir), merge="landed-pages"
    )
    after = merges.state_totals(totals.read()).toDF("uf", "n_after", "total_after")
    metric_columns = ["n_before", "n_after", "total_before", "total_after"]
    by_state = before.unionByName(after, allowMissingColumns=True).groupBy("uf")
    return by_state.agg(
        *[zeroifnull(F.max(name)).alias(name) for name in metric_columns]
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refined table after one nightly run over the pages, updates and deletions."""
    refined = Table.scratch(spark, "refined")
    nightly.run_nightly(
        "night",
        _create_collection(spark, data_dir),
        refined,
        _read_pages(spark, data_dir),
        _read_patches(spark, data_dir),
        _read_deletions(spark, data_dir),
    )
    return refined.read().select("id", "status", "valor", "linkOrigem")


def refresh_over_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refined table after two nightly runs. The second writes only changed keys."""
    collection = _create_collection(spark, data_dir)
    refined = Table.scratch(spark, "refined")
    for run_id, comparison in (("first", "<"), ("second", ">=")):
        cutoff_condition = f"{comparison} TIMESTAMP_NTZ '2026-02-15'"
        nightly.run_nightly(
            run_id,
            collection,
            refined,
            _read_pages(spark, data_dir).where(f"fetched_at {cutoff_condition}"),
            _read_patches(spark, data_dir).where(f"requested_at {cutoff_condition}"),
            _read_deletions(spark, data_dir).where(f"requested_at {cutoff_condition}"),
        )
    return refined.read().select("id", "status", "valor", "linkOrigem")
