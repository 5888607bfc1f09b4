"""Apply update and deletion logs to a stored collection.

A run reads the buckets of the requested keys without shuffling them. It writes only the updated
documents and a small row per changed key, regardless of collection size. These are committed
atomically with the outcome of every request, and only if there was no concurrent write. A failed
run therefore leaves the collection unchanged, and a restart skips requests that already have an
outcome.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from tenderlake.operators.changes import (
    NOTICE_KEY,
    max_copies_per_key,
    match_deletions,
    match_changes_in_order,
    match_patches,
)
from tenderlake.operators.patches import (
    MERGED_PATCH_COLUMNS,
    apply_patches,
    merge_patches,
    explode_patch_members,
)
from tenderlake.operators.payloads import select_rejected
from tenderlake.plans.collection import open_keyed_table
from tenderlake.schemas import DOC_ID, KEY, NOTICE
from tenderlake.session import checkpoint, run_concurrently
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.outcomes import OutcomeLog
from tenderlake.sources.table import REJECTS, ROWS, PendingVersion, Table

PATCH_LOG = OutcomeLog("patch_outcomes", ["request_id", NOTICE_KEY, "outcome", DOC_ID])
DELETION_LOG = OutcomeLog(
    "deletion_outcomes", ["request_id", NOTICE_KEY, "removed", DOC_ID]
)


def rejected_members(members: DataFrame) -> DataFrame:
    return select_rejected(members, "notice_patches", "request_id")


def log_patches(pending_version: PendingVersion, matched: DataFrame) -> dict[str, int]:
    outcomes = {
        name: col("outcome") == name for name in ("found", "not_found", "invalid")
    }
    return PATCH_LOG.write(pending_version, matched, outcomes)


def log_deletions(
    pending_version: PendingVersion, matched: DataFrame
) -> dict[str, int]:
    outcomes = {"removed": col("removed"), "not_removed": ~col("removed")}
    return DELETION_LOG.write(pending_version, matched, outcomes)


def _last_affected_per_key(affected: DataFrame) -> DataFrame:
    """Return the highest affected ``doc_id`` and the number of affected copies per key.

    Requests apply to a key's earliest copies, so the highest id identifies all that changed.
    """
    return affected.groupBy(KEY).agg(
        F.max(DOC_ID).alias(DOC_ID), count(lit(1)).alias("n")
    )


def _removed_documents(deleted: DataFrame) -> DataFrame:
    return deleted.where("removed").select(
        col(NOTICE_KEY).alias(KEY), DOC_ID, "removed"
    )


def write_changes(
    store: KeyedTable,
    pending_version: PendingVersion,
    members: DataFrame,
    deleted: DataFrame | None = None,
    inserted: DataFrame | None = None,
) -> None:
    """Write the changes from matched updates and deletions to ``pending_version``.

    ``members`` is the output of ``explode_patch_members`` for the matched updates. ``inserted``
    holds new documents, which the same requests may also update or delete.
    """
    matched_members = members.where(isnotnull(DOC_ID)).withColumnRenamed(
        NOTICE_KEY, KEY
    )
    merged_patches = merge_patches(matched_members, [KEY, DOC_ID], NOTICE)
    if deleted is None:
        changes = store.keyed(
            merged_patches.withColumn("removed", lit(None).cast("boolean"))
        )
    else:
        changes = store.keyed(
            merged_patches.join(_removed_documents(deleted), [KEY, DOC_ID], "full")
        )
    existing_changes = changes.table.where(col(DOC_ID) <= store.marks[DOC_ID])

    # At most one patched copy remains per key. Match its id with between(): an equality would add
    # a second join key, and the join would no longer line up with the bucketing.
    updates = existing_changes.where(isnull("removed")).select(
        KEY, col(DOC_ID).alias("_id"), *MERGED_PATCH_COLUMNS
    )
    is_target = col(DOC_ID).between(col("_id"), col("_id"))
    updated = apply_patches(
        store.join(changes.narrowed(updates), is_target).drop("_id"), NOTICE
    )
    if inserted is not None:
        changes_by_id = changes.narrowed(changes.table.drop(KEY), [DOC_ID])
        joined = changes_by_id.join(inserted, "left", unique=True)
        inserted = apply_patches(
            joined.where(isnull("removed")).drop("removed"), NOTICE
        )
    store.change(
        pending_version, _last_affected_per_key(existing_changes), inserted, updated
    )


def _read_candidate_documents(
    store: KeyedTable, patches: DataFrame | None, deletions: DataFrame | None
) -> DataFrame:
    copy_limits = max_copies_per_key(patches, deletions)
    store.fold_if_due(copy_limits.select(NOTICE_KEY))
    return store.earliest(copy_limits)


def apply_updates(collection: Table, patches: DataFrame) -> dict[str, int]:
    """Apply each partial update to the earliest copy of its key and return the counts."""
    store = open_keyed_table(collection)
    new_patches = PATCH_LOG.pending(store.table, patches)
    if new_patches is None:
        return {}
    matched = checkpoint(
        match_patches(_read_candidate_documents(store, new_patches, None), new_patches)
    )
    members = explode_patch_members(matched, NOTICE, KEY)
    with store.table.appending(keep_empty=True) as pending_version:
        *_, outcome_counts = run_concurrently(
            collection.spark,
            lambda: write_changes(store, pending_version, members),
            lambda: pending_version.write(rejected_members(members), REJECTS),
            lambda: log_patches(pending_version, matched),
        )
    return store.counts(pending_version) | outcome_counts


def apply_updates_to_paths(
    collection: Table, patches: DataFrame, paths: Collection[str]
) -> int:
    """Apply only the members listed in ``paths``. Requests remain pending for ``apply_updates``."""
    store = open_keyed_table(collection)
    members = explode_patch_members(
        match_patches(_read_candidate_documents(store, patches, None), patches),
        NOTICE,
        KEY,
    )
    with store.table.appending() as pending_version:
        write_changes(store, pending_version, members.where(col("path").isin(*paths)))
    return store.counts(pending_version)[ROWS]


def apply_deletions(collection: Table, deletions: DataFrame) -> dict[str, int]:
    """Delete the earliest remaining copy of each request's key and return the counts."""
    store = open_keyed_table(collection)
    new_deletions = DELETION_LOG.pending(store.table, deletions)
    if new_deletions is None:
        return {}
    matched = checkpoint(
        match_deletions(
            _read_candidate_documents(store, None, new_deletions), new_deletions
        )
    )
    with store.table.appending(keep_empty=True) as pending_version:
        _, outcome_counts = run_concurrently(
            collection.spark,
            lambda: store.change(
                pending_version, _last_affected_per_key(_removed_documents(matched))
            ),
            lambda: log_deletions(pending_version, matched),
        )
    return store.counts(pending_version) | outcome_counts


def apply_change_log(
    collection: Table, patches: DataFrame, deletions: DataFrame
) -> dict[str, int]:
    """Apply updates and deletions together, in request order, and return the counts."""
    store = open_keyed_table(collection)
    new_patches = PATCH_LOG.pending(store.table, patches)
    new_deletions = DELETION_LOG.pending(store.table, deletions)
    if new_patches is None and new_deletions is None:
        return {}
    patches = patches.limit(0) if new_patches is None else new_patches
    deletions = deletions.limit(0) if new_deletions is None else new_deletions
    patched, deleted = match_changes_in_order(
        _read_candidate_documents(store, patches, deletions), patches, deletions
    )
    members = explode_patch_members(patched, NOTICE, KEY)
    with store.table.appending(keep_empty=True) as pending_version:
        *_, outcome_counts = run_concurrently(
            collection.spark,
            lambda: write_changes(store, pending_version, members, deleted),
            lambda: pending_version.write(rejected_members(members), REJECTS),
            lambda: log_patches(pending_version, patched)
            | log_deletions(pending_version, deleted),
        )
    return store.counts(pending_version) | outcome_counts


def with_patch_counts(collection: Table) -> DataFrame:
    """Return the documents with ``n_patches``, the number of update requests matched to each."""
    collection = collection.pinned()
    matched = collection.read_log(PATCH_LOG.part).where(isnotnull(DOC_ID))
    counts = matched.groupBy(DOC_ID).agg(count(lit(1)).alias("n_patches"))
    return collection.read().join(counts, DOC_ID, "left").fillna(0, ["n_patches"])
