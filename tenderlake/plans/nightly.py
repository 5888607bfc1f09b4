"""The nightly run: merge new pages, apply updates and deletions, and publish the refined table.

The three inputs are first reduced to one row per key. The first run then rewrites the whole
collection to deduplicate it. Later runs are incremental: they read only the buckets of the affected
keys and write only those notices, to both the collection and the refined table. Each stage commits
under a label derived from the run id, and is skipped when the same run is restarted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tenderlake.operators.changes import NOTICE_KEY
from tenderlake.operators.patches import (
    apply_patches,
    merge_patches,
    parse_patches,
    explode_patch_members,
)
from tenderlake.operators.payloads import select_rejected
from tenderlake.plans.collection import assign_document_ids, open_keyed_table
from tenderlake.plans.compaction import CompactionPlan, compact_documents
from tenderlake.plans.following import follow_refined
from tenderlake.plans.merges import latest_landed_notices
from tenderlake.schemas import KEY, NOTICE
from tenderlake.session import checkpoint
from tenderlake.sources.table import REJECTS, ROWS, Table


def _run_stage(
    table: Table, label: str, stage_fn: Callable[[str], object]
) -> dict[str, int]:
    """Run a stage unless its label is committed. Returns its counts, with table total ``rows``."""
    if table.find(label) is None:
        stage_fn(label)
    version = table.find(label) or table.latest()
    counts = version.counts
    return (
        counts | {ROWS: version.marks.get(ROWS, counts[ROWS])}
        if ROWS in counts
        else counts
    )


def _apply_nightly_changes(
    stored: DataFrame, landed: DataFrame, patches: DataFrame, deleted_keys: DataFrame
) -> DataFrame:
    """Apply upserts, deletions and patches to ``stored``. ``landed`` must have document ids."""
    # Landed notices have the highest document ids, so compaction upserts them. The joins reuse its
    # partitioning by key.
    merged = (
        compact_documents(stored.unionByName(landed))
        .join(deleted_keys, KEY, "left_anti")
        .join(patches, KEY, "left")
    )
    return apply_patches(merged, NOTICE).select(*stored.columns)


def run_nightly(
    run_id: str,
    raw: Table,
    refined: Table,
    pages: DataFrame,
    patches: DataFrame,
    deletions: DataFrame,
) -> dict[str, dict[str, int]]:
    """Start or resume the nightly run ``run_id``, and return the row counts of each stage.

    Afterwards ``raw`` and ``refined`` have one row per notice. A deletion takes precedence even if
    the notice also appears in the same run's pages.
    """

    def stage_pages(label: str) -> None:
        landed, rejects = latest_landed_notices(pages)
        with raw.appending(label) as pending:
            pending.write(landed, "landed")
            pending.write(rejects, REJECTS)

    def stage_requests(label: str) -> None:
        members = checkpoint(
            explode_patch_members(parse_patches(patches.distinct()), NOTICE, KEY)
        )
        merged_patches = merge_patches(
            members.where(isnotnull(NOTICE_KEY)), [NOTICE_KEY], NOTICE
        )
        deleted_keys = deletions.select(col(NOTICE_KEY).alias(KEY)).dropna().distinct()
        with raw.appending(label) as pending:
            pending.write(merged_patches.withColumnRenamed(NOTICE_KEY, KEY), "patched")
            pending.write(deleted_keys, "deleted")
            pending.write(
                select_rejected(members, "notice_patches", "request_id"), REJECTS
            )

    def apply_staged_changes(label: str) -> None:
        pages_version = raw.find(f"{run_id}-pages")
        requests_version = raw.find(f"{run_id}-requests")
        landed = pages_version.read("landed")
        merged_patches = requests_version.read("patched")
        deleted_keys = requests_version.read("deleted")
        keyed_table = open_keyed_table(raw, create=True)
        compaction = CompactionPlan(
            keyed_table,
            landed.select(KEY).union(merged_patches.select(KEY)).union(deleted_keys),
        )
        rows = _apply_nightly_changes(
            compaction.documents,
            assign_document_ids(landed, keyed_table),
            merged_patches,
            deleted_keys,
        )
        with compaction.drafting(label) as pending:
            compaction.write(pending, rows, pages_version.counts["landed"])

    stages = (
        ("pages", raw, stage_pages),
        ("requests", raw, stage_requests),
        ("raw", raw, apply_staged_changes),
        ("refined", refined, partial(follow_refined, raw, refined)),
    )
    return {
        name: _run_stage(table, f"{run_id}-{name}", stage_fn)
        for name, table, stage_fn in stages
    }
