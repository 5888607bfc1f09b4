"""Capture changes to the collection since a version and incrementally sync derived tables.

Every insert, update, delete and merge writes its added documents and tombstones for the keys that
it removes. Joining those keys to the buckets of the earlier version recovers the previous state of
the documents. This gives the net change of any number of jobs in one pass, at a cost proportional
to the size of their changes.

A derived table commits its sync position (the last processed collection version) atomically with
its rows, so each change is applied exactly once even if a run fails or is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    struct,
    when,
)

from tenderlake import schemas
from tenderlake.plans.collection import open_keyed_table
from tenderlake.plans.merges import ACTIONS, latest_refined
from tenderlake.schemas import DOC_ID, EXTRA, KEY
from tenderlake.session import checkpoint, run_concurrently
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.table import ROWS, PendingVersion, Table

SYNC_POSITION = "followed"
ALL_PATHS = *schemas.get_leaf_paths(schemas.NOTICE), EXTRA
_ACTIONS = "inserted", "updated", "deleted"


@dataclass(frozen=True)
class ChangeSet:
    """The documents removed and added between two versions. Updated documents appear in both."""

    removed: DataFrame
    added: DataFrame

    def keys(self) -> DataFrame:
        return (
            self.removed.select(KEY).union(self.added.select(KEY)).dropna().distinct()
        )

    def per_document(self, paths: Sequence[str] = ALL_PATHS) -> DataFrame:
        """Return ``doc_id``, key, ``action``, ``changed`` paths, and the before and after images.

        Omits documents that are unchanged in all ``paths`` or that were inserted and then deleted.
        """
        before_df = self.removed.select(DOC_ID, struct("*").alias("before"))
        after_df = self.added.select(DOC_ID, struct("*").alias("after"))
        path_diffs = (when(~equal_null(f"before.{p}", f"after.{p}"), p) for p in paths)
        changed_paths = when(
            _change_type() == "updated", array_compact(array(*path_diffs))
        )
        diff_df = before_df.join(after_df, DOC_ID, "full").select(
            DOC_ID,
            coalesce(f"after.{KEY}", f"before.{KEY}").alias(KEY),
            _change_type().alias("action"),
            changed_paths.alias("changed"),
            "before",
            "after",
        )
        return diff_df.where(isnull("changed") | (array_size("changed") > 0))


def changes_since(collection: Table, version: int) -> ChangeSet:
    """Return the net changes since ``version``, where 0 is the state before the first write.

    Reads only the later versions and the buckets of their keys. If the collection was rewritten in
    the meantime, for example by compaction, all documents are reported as removed and re-added.
    """
    current_table = collection.pinned()
    if not 0 <= version < current_table.next_number():
        raise ValueError(f"{collection.path} has no version {version}")
    previous_table = open_keyed_table(current_table.as_of(version), create=True)
    if _was_rewritten(current_table, version):
        return ChangeSet(previous_table.read(), current_table.read())
    added_df = current_table.read(schemas.STORED_NOTICES, after=version)
    removed_df = added_df.limit(0)
    if tombstones := current_table.retired(after=version):
        max_deleted_ids = previous_table.keyed(
            tombstones.table.groupBy(KEY).agg(F.max(DOC_ID).alias("_last"))
        )
        removed_df = previous_table.join(
            max_deleted_ids, col(DOC_ID) <= col("_last")
        ).drop("_last")
    if current_table.keyless_retired(after=version):
        removed_df = removed_df.unionByName(previous_table.read().where(isnull(KEY)))
    return ChangeSet(removed_df, added_df)


class IncrementalSync:
    """Sync state of a derived table and its source collection, pinned to their current versions."""

    def __init__(self, collection: Table, table: Table):
        self.source = open_keyed_table(collection)
        self.table = table.pinned()
        self._reached = self.table.marks().get(SYNC_POSITION)

    @property
    def is_current(self) -> bool:
        return self._reached == _current_position(self.source.table)

    def unseen(self) -> ChangeSet | None:
        """Return the changes not yet applied to the table, or ``None`` if it needs a full refresh.

        A full refresh is needed on first use, or if the collection is different or was rewritten.
        """
        collection = self.source.table
        synced_version = self._reached and self._reached["number"]
        if synced_version is None or synced_version >= collection.next_number():
            return None
        is_same_collection = (
            _current_position(collection.as_of(synced_version)) == self._reached
        )
        if not is_same_collection or _was_rewritten(collection, synced_version):
            return None
        return changes_since(collection, synced_version)

    def record(self, pending_version: PendingVersion) -> None:
        """Record the collection's current version as the sync position of ``pending_version``."""
        pending_version.marks[SYNC_POSITION] = _current_position(self.source.table)


def follow_refined(
    collection: Table, refined: Table, label: str = ""
) -> dict[str, int]:
    """Sync the refined table with the latest document for each key and return the counts.

    Only changed keys are recomputed, and only rows that differ are written. A key is deleted once
    its last document is removed. If nothing has changed, writes nothing and returns an empty dict.
    """
    sync = IncrementalSync(collection, refined)
    columns = schemas.REFINED.names
    if sync.is_current:
        return {}
    source = sync.source
    target = KeyedTable(sync.table, "id", schemas.REFINED)
    if (changes := sync.unseen()) is None:
        with target.table.replacing(label) as pending_version:
            target.lay_out(
                pending_version, latest_refined(source.read()), source.marks[ROWS]
            )
            sync.record(pending_version)
        return pending_version.counts

    changed_keys = source.keyed(changes.keys())
    target.fold_if_due(changed_keys.table)
    before_df = target.summaries(
        changed_keys.table, struct(*columns)
    ).withColumnRenamed("first", "before")
    after_df = latest_refined(source.join(changed_keys)).select(
        "id", struct(*columns).alias("after")
    )
    diff_df = before_df.join(after_df, "id", "full").where(
        ~equal_null("before", "after")
    )
    diff_df = checkpoint(
        diff_df.select("id", "n", "after", _change_type().alias("action"))
    )
    stale_df = diff_df.where(isnotnull("n"))
    upserts_df = diff_df.where(isnotnull("after")).select("after.*")
    action_conditions = {action: col("action") == action for action in _ACTIONS}
    with target.table.appending(label, keep_empty=True) as pending_version:
        n_rows, action_counts = run_concurrently(
            collection.spark,
            lambda: target.change(pending_version, stale_df, upserts_df),
            lambda: pending_version.write(
                diff_df.select("id", "action"), ACTIONS, count_by=action_conditions
            ),
        )
        sync.record(pending_version)
    return {ROWS: n_rows} | action_counts


def _change_type() -> Column:
    inserted, updated, deleted = _ACTIONS
    return (
        when(isnull("before"), inserted)
        .when(isnull("after"), deleted)
        .otherwise(updated)
    )


def _current_position(collection: Table) -> dict:
    """Return the latest version's number and random name, which identifies the collection."""
    latest = collection.latest()
    return {"number": latest.number if latest else 0, "name": latest and latest.name}


def _was_rewritten(collection: Table, since_version: int) -> bool:
    latest = collection.latest()
    return latest is not None and latest.base > since_version
