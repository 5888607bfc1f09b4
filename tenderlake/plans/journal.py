"""Apply inserts, updates and deletes to the collection and publish every change to a journal.

Landed pages and both request logs are processed as a single sequence ordered by event time and
split into increments. Each increment atomically commits its documents, journal entries, rejects and
the outcome of each page and request, and writes only the documents that it changes. Increment
boundaries affect only the batch ID and ingestion time of new documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, percentile_approx

from tenderlake import schemas
from tenderlake.functions.dates import ntz_to_micros
from tenderlake.operators.changes import (
    NOTICE_KEY,
    max_copies_per_key,
    with_patch_outcome,
)
from tenderlake.operators.journal import (
    ACTIONS,
    DELETE,
    UPDATE,
    events_to_requests,
    trace_events,
    watched_values,
)
from tenderlake.operators.patches import parse_patches, explode_patch_members
from tenderlake.operators.payloads import (
    select_accepted,
    select_rejected,
    unwrap_envelope,
)
from tenderlake.plans import changes
from tenderlake.plans.collection import (
    ARRIVAL_ORDER,
    CONTENT_COLUMNS,
    assign_document_ids,
    open_keyed_table,
    with_content,
)
from tenderlake.plans.loads import SOURCE
from tenderlake.schemas import DOC_ID, KEY, NOTICE, STATUS, VALUE
from tenderlake.session import checkpoint, run_concurrently
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.outcomes import OutcomeLog
from tenderlake.sources.table import REJECTS, Table

JOURNAL = "journal"
WATCHED = STATUS, VALUE
PAGE_LOG = OutcomeLog("inserted_pages", ["page_id"], id="page_id", time="fetched_at")

_LOGS = PAGE_LOG, changes.PATCH_LOG, changes.DELETION_LOG


def apply_events(
    collection: Table,
    pages: DataFrame,
    patches: DataFrame,
    deletions: DataFrame,
    per_increment: int = 10_000_000,
    min_increments: int = 1,
    watched: Sequence[str] = WATCHED,
) -> list[dict[str, int]]:
    """Apply unprocessed pages and requests to the collection and return each increment's counts.

    Every record of a page is inserted. A request targets the earliest copy of its key that exists
    at its event time. An increment holds about ``per_increment`` pages and requests, and events
    with the same timestamp are never split. Late-arriving events are applied first in the next run.

    The journal records the ``watched`` typed fields before and after each change. A restart resumes
    after the last committed increment, and a run that overlaps another raises ``WriteConflict``.
    """
    if per_increment < 1:
        raise ValueError(f"an increment needs at least one event, got {per_increment}")
    if not watched or not set(watched) <= set(schemas.get_leaf_paths(NOTICE)) - {KEY}:
        raise ValueError(
            f"only typed fields beside the key can be watched, not {watched}"
        )
    keyed_table = open_keyed_table(collection, create=True)
    input_dfs = (pages, patches, deletions)
    pending_dfs = [
        log.pending(keyed_table.table, df) for log, df in zip(_LOGS, input_dfs)
    ]
    pending_dfs = [
        df.limit(0) if pending_df is None else pending_df
        for df, pending_df in zip(input_dfs, pending_dfs)
    ]

    counts = []
    for start, end in pairwise(
        _increment_boundaries(pending_dfs, per_increment, min_increments)
    ):
        increment_dfs = [
            df.where(
                (col(log.time) > _micros_to_timestamp(start))
                & (col(log.time) <= _micros_to_timestamp(end))
            )
            for log, df in zip(_LOGS, pending_dfs)
        ]
        counts.append(_apply_increment(keyed_table, *increment_dfs, watched))
    return counts


def read_journal(
    collection: Table, after_version: int = 0, watched: Sequence[str] = WATCHED
) -> DataFrame:
    """Read the changes committed after ``after_version``, each with its version as ``increment``.

    A consumer that tracks the highest version it has seen reads only new data. ``watched``
    determines the result schema when there are no journal entries.
    """
    types_by_path = schemas.get_types_by_path(NOTICE)
    watched_schema = schemas.build_struct(
        {path.rpartition(".")[2]: types_by_path[path] for path in watched}
    )
    column_types = {
        "event_time": schemas.TIMESTAMP_NTZ,
        "action": schemas.STRING,
        "source_id": schemas.LONG,
        "pos": schemas.INT,
        DOC_ID: schemas.LONG,
        KEY: schemas.STRING,
        "before": watched_schema,
        "after": watched_schema,
        "new_data": schemas.STRING,
        "increment": schemas.INT,
    }
    return collection.read_log(
        JOURNAL, schemas.build_struct(column_types), collection.versions(after_version)
    )


def _micros_to_timestamp(epoch_micros: int) -> Column:
    return expr(
        f"timestampadd(MICROSECOND, {epoch_micros}L, TIMESTAMP_NTZ '1970-01-01')"
    )


def _increment_boundaries(
    pending_dfs: list[DataFrame], per_increment: int, min_increments: int
) -> list[int]:
    """Return the exclusive start time and each increment's inclusive end, in epoch microseconds."""
    timestamp_dfs = (
        df.select(ntz_to_micros(log.time).alias("at"))
        for log, df in zip(_LOGS, pending_dfs)
    )
    event_times_df = reduce(DataFrame.union, timestamp_dfs)
    [(n_events, min_time, max_time)] = event_times_df.agg(
        count("at"), F.min("at"), F.max("at")
    ).collect()
    if not n_events:
        return []
    n_increments = max(min_increments, math.ceil(n_events / per_increment))
    quantiles = [i / n_increments for i in range(1, n_increments)]
    split_points = (
        event_times_df.agg(percentile_approx("at", quantiles)).collect()[0][0]
        if quantiles
        else []
    )
    return sorted({min_time - 1, *split_points, max_time})


def _apply_increment(
    keyed_table: KeyedTable,
    pages: DataFrame,
    patches: DataFrame,
    deletions: DataFrame,
    watched: Sequence[str],
) -> dict[str, int]:
    requested_keys_df = max_copies_per_key(patches, deletions)
    keyed_table.fold_if_due(requested_keys_df.select(NOTICE_KEY))
    stored_df, (records_df, inserts_df) = run_concurrently(
        pages.sparkSession,
        lambda: _read_candidate_documents(keyed_table, requested_keys_df, watched),
        lambda: _prepare_inserts(keyed_table, pages),
    )
    events_df = checkpoint(
        trace_events(stored_df, inserts_df, patches, deletions, watched)
    )
    patch_outcomes_df = with_patch_outcome(
        parse_patches(events_to_requests(events_df, UPDATE))
    )
    deletion_outcomes_df = events_to_requests(events_df, DELETE).withColumn(
        "removed", isnotnull(DOC_ID)
    )
    patch_members_df = checkpoint(explode_patch_members(patch_outcomes_df, NOTICE, KEY))
    rejects_df = select_rejected(records_df, SOURCE, "page_id").union(
        changes.rejected_members(patch_members_df)
    )
    action_conditions = {action: col("action") == action for action in ACTIONS}

    with keyed_table.table.appending(keep_empty=True) as pending_version:
        journal_df = events_df.where(isnotnull(DOC_ID)).withColumn(
            "increment", lit(pending_version.number)
        )
        *_, action_counts, outcome_counts = run_concurrently(
            pages.sparkSession,
            lambda: changes.write_changes(
                keyed_table,
                pending_version,
                patch_members_df,
                deletion_outcomes_df,
                inserts_df.drop(*ARRIVAL_ORDER),
            ),
            lambda: pending_version.write(rejects_df, REJECTS),
            lambda: PAGE_LOG.write(
                pending_version, pages.select(PAGE_LOG.id, PAGE_LOG.time)
            ),
            lambda: pending_version.write(
                journal_df, JOURNAL, count_by=action_conditions
            ),
            lambda: changes.log_patches(pending_version, patch_outcomes_df)
            | changes.log_deletions(pending_version, deletion_outcomes_df),
        )
    return keyed_table.counts(pending_version) | action_counts | outcome_counts


def _read_candidate_documents(
    keyed_table: KeyedTable, requested_keys_df: DataFrame, watched: Sequence[str]
) -> DataFrame:
    stored_df = keyed_table.earliest(requested_keys_df, watched_values(watched))
    if keyed_table.buckets:
        return stored_df
    return keyed_table.keyed(requested_keys_df.select(col(NOTICE_KEY).alias(KEY))).join(
        stored_df, "left_semi"
    )


def _prepare_inserts(
    keyed_table: KeyedTable, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all parsed records, and the valid ones as documents with one batch ID and load time."""
    parsed_df = with_content(unwrap_envelope(pages, keep_text=True))
    records_df = checkpoint(
        parsed_df.select(*ARRIVAL_ORDER, *CONTENT_COLUMNS, "reason", "content")
    )
    now = lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat()).cast(
        schemas.TIMESTAMP_NTZ
    )
    documents_df = assign_document_ids(
        select_accepted(records_df), keyed_table, *ARRIVAL_ORDER
    )
    return records_df, documents_df.withColumn("ingested_at", now)
