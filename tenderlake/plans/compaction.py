"""Deduplicate by business key, at a cost proportional to the writes since the last compaction.

Inserts do not check for duplicates, so uniqueness is restored afterwards. Each compaction records
its version, and only keys written by later versions can have new duplicates. Those keys are looked
up in their buckets, and each duplicated key is tombstoned and rewritten as a single row.

A full rewrite happens only on the first run, after another job has rewritten the table, or when the
accumulated changes reach the size of the collection and have to be merged into it anyway.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct

from tenderlake.plans.collection import CONTENT_COLUMNS, IDENTITY_COLUMNS
from tenderlake.schemas import DOC_ID, KEY, STORED_NOTICES
from tenderlake.session import run_concurrently
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.table import ROWS, PendingVersion

KEYLESS = "keyless"
_COMPACTED = "compacted"


def compact_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the earliest copy's identity and the latest copy's content."""
    content_columns = [name for name in CONTENT_COLUMNS if name != KEY]
    return (
        documents.where(isnotnull(KEY))
        .groupBy(KEY)
        .agg(
            F.min(struct(*IDENTITY_COLUMNS)).alias("first"),
            max_by(struct(*content_columns), DOC_ID).alias("last"),
        )
        .select("first.*", KEY, "last.*")
    )


class CompactionPlan:
    """The subset of a collection that a job must rewrite to leave one row per key.

    ``documents`` holds all copies of every duplicated key and of the ``changed_keys``, which the
    job will replace, update or delete. ``keyless`` holds the documents with a null key.
    """

    def __init__(self, store: KeyedTable, changed_keys: DataFrame | None = None):
        self._store = store
        last_compacted = store.table.marks().get(_COMPACTED)
        self.is_whole = (
            last_compacted is None
            or store.table.latest().base > last_compacted
            or store.is_due_to_fold
        )
        if self.is_whole:
            uncompacted = documents = store.read()
        else:
            uncompacted = store.table.read(STORED_NOTICES, after=last_compacted)
            tombstones = store.keyed(
                self._outdated(uncompacted.select(KEY), changed_keys)
            )
            documents = store.join(tombstones.narrowed(tombstones.table.select(KEY)))
            self._retired = tombstones.table
        self.documents = documents.where(isnotnull(KEY)).select(
            *IDENTITY_COLUMNS, *CONTENT_COLUMNS
        )
        self.keyless = uncompacted.where(isnull(KEY)).select(
            *IDENTITY_COLUMNS, *CONTENT_COLUMNS
        )

    def drafting(self, label: str = "") -> AbstractContextManager[PendingVersion]:
        table = self._store.table
        return (
            table.replacing(label)
            if self.is_whole
            else table.appending(label, keep_empty=True)
        )

    def write(
        self, pending_version: PendingVersion, rows: DataFrame, max_new_keys: int = 0
    ) -> None:
        """Replace ``documents`` with ``rows``, and move ``keyless`` to a separate part.

        ``rows`` must be unique by key and contain at most ``max_new_keys`` keys not yet stored.
        """
        store = self._store

        def write_rows() -> None:
            if self.is_whole:
                store.lay_out(pending_version, rows, store.marks[ROWS] + max_new_keys)
            else:
                store.change(pending_version, self._retired, rows)

        run_concurrently(
            rows.sparkSession,
            write_rows,
            lambda: pending_version.write(self.keyless, KEYLESS),
        )
        if pending_version.counts[KEYLESS] and not self.is_whole:
            store.retire_keyless(pending_version, pending_version.counts[KEYLESS])
        pending_version.marks[_COMPACTED] = pending_version.number

    def _outdated(
        self, written_keys: DataFrame, changed_keys: DataFrame | None
    ) -> DataFrame:
        """Return ``summaries`` for the ``written_keys`` with duplicates and the ``changed_keys``."""
        keys = (
            written_keys if changed_keys is None else written_keys.union(changed_keys)
        )
        summaries = self._store.summaries(keys.dropna().distinct(), col(DOC_ID))
        duplicates = summaries.where("n > 1")
        if changed_keys is None:
            return duplicates
        return duplicates.union(
            summaries.where("n = 1").join(changed_keys, KEY, "left_semi")
        )
