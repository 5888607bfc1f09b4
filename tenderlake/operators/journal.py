"""Resolve an ordered log of inserts, updates and deletes without sequential replay.

The copies of a key form a FIFO queue: an insert appends to the tail, a delete removes the head, and
an update modifies the head. A delete on an empty queue is a no-op. The number of no-op deletes is
the running maximum of cumulative deletes minus cumulative copies, so running sums identify the copy
that each request targets. A document's values before an event are then found by forward filling.

Both steps use ``with_window_columns``, which splits large groups across partitions, so a single
key or document may have any number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from tenderlake.operators.changes import NOTICE_KEY
from tenderlake.operators.ordering import with_window_columns
from tenderlake.operators.patches import parse_patches, get_patch_value
from tenderlake.schemas import DOC_ID, KEY, NOTICE

# Events with the same timestamp are applied in this order.
ACTIONS = INSERT, UPDATE, DELETE = "insert", "update", "delete"

_ORDER = ["event_time", "_step", "source_id", "pos"]


def _leaf_name(path: str) -> str:
    return path.rpartition(".")[2]


def watched_values(watched_paths: Sequence[str]) -> Column:
    """Build the struct of watched fields that ``trace_events`` requires on stored documents."""
    wrapped_values = (
        struct(col(path).alias("value")).alias(_leaf_name(path))
        for path in watched_paths
    )
    return struct(*wrapped_values).alias("_sets")


def trace_events(
    stored: DataFrame,
    inserted: DataFrame,
    patches: DataFrame,
    deletions: DataFrame,
    watched_paths: Sequence[str],
) -> DataFrame:
    """Return one change event per inserted document and per distinct request.

    ``stored`` has the key, ``doc_id`` and ``watched_values`` of the copies requests may target.
    ``inserted`` has full documents with ``fetched_at``, ``page_id`` and ``pos``.

    The result has ``event_time``, ``action``, ``source_id``, ``pos``, the key, ``new_data`` and the
    inserted or matched ``doc_id``, if any. ``before`` and ``after`` are structs of the typed leaf
    fields in ``watched_paths``; ``before`` is null for an insert and ``after`` for a delete.
    """
    action = col("action")
    is_copy = isnotnull(DOC_ID).cast("long")
    is_deletion = action.eqNullSafe(DELETE).cast("long")
    running_counts = with_window_columns(
        _union_events(stored, inserted, patches, deletions, watched_paths),
        [KEY],
        _ORDER,
        running={"_copies": is_copy, "_deletions": is_deletion},
        peak={"_lost": is_deletion - is_copy},
    )
    head_index = col("_deletions") - is_deletion - col("_lost") + 1
    has_target = isnotnull(KEY) & col("_counts") & (head_index <= col("_copies"))
    copy_index = when(is_copy == 1, col("_copies")).when(has_target, head_index)

    writes = {
        f"_was_{leaf}": col("_sets")[leaf] for leaf in map(_leaf_name, watched_paths)
    }
    traced = with_window_columns(
        running_counts.withColumn("_copy", copy_index).drop(
            "_copies", "_deletions", "_lost", "_counts"
        ),
        [KEY, "_copy"],
        _ORDER,
        latest=writes | {"_reached": col(DOC_ID)},
    )
    before = [
        col(prev_col)["value"].alias(_leaf_name(path))
        for path, prev_col in zip(watched_paths, writes)
    ]
    after = [
        coalesce(writes[prev_col], prev_col)["value"].alias(_leaf_name(p))
        for p, prev_col in zip(watched_paths, writes)
    ]
    doc_id = coalesce(DOC_ID, "_reached")
    return traced.where(action.isNotNull()).select(
        "event_time",
        "action",
        "source_id",
        "pos",
        doc_id.alias(DOC_ID),
        KEY,
        when(isnotnull("_reached"), struct(*before)).alias("before"),
        when(doc_id.isNotNull() & (action != DELETE), struct(*after)).alias("after"),
        "new_data",
    )


def events_to_requests(events: DataFrame, action: str) -> DataFrame:
    """Return the traced updates or deletes with the request log's column names, plus ``doc_id``."""
    return events.where(col("action") == action).select(
        col("source_id").alias("request_id"),
        col("event_time").alias("requested_at"),
        col(KEY).alias(NOTICE_KEY),
        "new_data",
        DOC_ID,
    )


def _union_events(
    stored: DataFrame,
    inserted: DataFrame,
    patches: DataFrame,
    deletions: DataFrame,
    watched_paths: Sequence[str],
) -> DataFrame:
    """Union all inputs into one event log. Stored copies have no event time, so they sort first."""

    def event_columns(
        action: str, time_col: str, source_id_col: str, pos: Column, key_col: str
    ) -> list[Column]:
        return [
            col(time_col).alias("event_time"),
            lit(action).alias("action"),
            lit(ACTIONS.index(action)).alias("_step"),
            col(source_id_col).alias("source_id"),
            pos.alias("pos"),
            col(key_col).alias(KEY),
        ]

    def request_columns(action: str, is_valid: Column) -> list[Column]:
        common_columns = event_columns(
            action, "requested_at", "request_id", lit(0), NOTICE_KEY
        )
        return [*common_columns, is_valid.alias("_counts")]

    patch_values = struct(
        *(
            get_patch_value(col("patch"), p, NOTICE).alias(_leaf_name(p))
            for p in watched_paths
        )
    )
    insert_columns = event_columns(INSERT, "fetched_at", "page_id", col("pos"), KEY)
    events = inserted.select(*insert_columns, DOC_ID, watched_values(watched_paths))
    for source_df in (
        stored.select(KEY, DOC_ID, col(DOC_ID).alias("source_id"), "_sets"),
        parse_patches(patches.distinct()).select(
            *request_columns(UPDATE, isnotnull("patch")),
            "new_data",
            patch_values.alias("_sets"),
        ),
        deletions.distinct().select(*request_columns(DELETE, lit(True))),
    ):
        events = events.unionByName(source_df, allowMissingColumns=True)
    return events
