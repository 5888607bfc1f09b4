"""Upsert landed pages into stored notices by business key, so that reprocessing adds no duplicates.

The latest landed record for each key replaces the stored record in full. Incoming keys are routed
to their buckets, so stored rows are neither shuffled nor rewritten: a merge appends the latest
records and marks the rows they replace as deleted. The action taken for each record is committed
alongside them, in ``actions``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.functions.money import (
    decimal_component,
    overflow_component,
    combine_sums,
)
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.keyed import latest_notices, latest_per_key, require_unique
from tenderlake.operators.payloads import (
    select_accepted,
    mark_rejected,
    select_rejected,
    unwrap_envelope,
)
from tenderlake.operators.refine import refine_notices
from tenderlake.plans.collection import (
    ARRIVAL_ORDER,
    CONTENT_COLUMNS,
    IDENTITY_COLUMNS,
    assign_document_ids,
    open_keyed_table,
    with_content,
)
from tenderlake.plans.compaction import CompactionPlan, compact_documents
from tenderlake.plans.loads import SOURCE, parse_page_notices
from tenderlake.schemas import DOC_ID, KEY, STATE, VALUE
from tenderlake.session import checkpoint, run_concurrently
from tenderlake.sources.buckets import BUCKET
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.table import REJECTS, ROWS, PendingVersion, Table

ACTIONS = "actions"
REMOVED = "removed"
_COMPARED_COLUMNS = [
    schemas.DESCRIPTION,
    VALUE,
    schemas.STATUS,
    schemas.LINK,
    schemas.AGENCY_NAME,
]


def write_merge(
    pending: PendingVersion,
    write_rows: Callable[[], int],
    actions: DataFrame,
    rejects: DataFrame,
    *action_names: str,
) -> dict[str, int]:
    """Write a merge's rows, actions and rejects, and return their counts.

    ``write_rows`` must return the table's row count after the write. Rows without one of the given
    actions are counted as ``kept``.
    """
    n_rows, action_counts, _ = run_concurrently(
        actions.sparkSession,
        write_rows,
        lambda: pending.write(
            actions,
            ACTIONS,
            count_by={name: col("action") == name for name in action_names},
        ),
        lambda: pending.write(rejects, REJECTS),
    )
    totals = {
        ROWS: n_rows,
        REJECTS: pending.counts[REJECTS],
        "kept": n_rows - sum(action_counts.values()),
    }
    return totals | action_counts


def with_actions(table: Table) -> DataFrame:
    """Return the rows of a table just after a merge, with the ``action`` taken on each."""
    table = table.pinned()
    actions = table.latest().read(ACTIONS).drop(DOC_ID)
    action_lookup = LookupTable(
        actions, [name for name in actions.columns if name != "action"]
    )
    joined_splits = (
        split.join(action_lookup, "left").rows.drop(BUCKET) for split in table.shares()
    )
    return reduce(DataFrame.unionByName, joined_splits).fillna({"action": "kept"})


def deduplicate_with_rejects(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    source: str,
    record: str = "record",
) -> tuple[DataFrame, DataFrame]:
    """Return the latest record per key and the rejects, in a single pass over exploded payloads.

    ``order_by`` lists the arrival time, payload id and ``pos`` columns. Records with a null key are
    rejected. Deduplicated records retain only the ``keys``, ``order_by`` and ``record`` columns.
    """
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    validated = mark_rejected(rows, has_null_key, "no_key").select(
        *keys, *order_by, record, "reason", "content"
    )
    # Give each rejected row its own group so that deduplication does not drop it.
    grouped = validated.withColumn(
        "_refused", when(isnotnull("reason"), struct(*order_by))
    )
    deduplicated = checkpoint(
        latest_per_key(grouped, [*keys, "_refused"], order_by).drop("_refused")
    )
    return select_accepted(deduplicated), select_rejected(
        deduplicated, source, order_by[1]
    )


def _latest_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    key = J.get_nested_field("record", KEY, schemas.STRING)
    rows = unwrap_envelope(pages, keep_text=True).withColumn(KEY, key)
    return deduplicate_with_rejects(rows, [KEY], ARRIVAL_ORDER, SOURCE, "record_json")


def _decode_records(raw_records: DataFrame) -> DataFrame:
    records = J.with_valid_json(raw_records, "record_json", "record")
    return with_content(records).select(*ARRIVAL_ORDER, *CONTENT_COLUMNS)


def latest_landed_notices(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest landed record per key (notice fields and ``extra_json``) and rejects."""
    latest, rejects = _latest_records(pages)
    return _decode_records(latest), rejects


def latest_landed_fields(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the latest landed record per key, for comparison-only jobs."""
    keyed = select_accepted(parse_page_notices(pages)).where(isnotnull(KEY))
    return latest_per_key(
        keyed.select(KEY, *ARRIVAL_ORDER, *columns), [KEY], ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def merge_raw(collection: Table, pages: DataFrame) -> dict[str, int]:
    """Upsert pages into the raw collection, preserving unknown fields. Returns the row counts.

    An updated record inherits the identity columns of the first stored document with its key. A new
    key gets a new id.
    """
    landed, rejects = _latest_records(pages)
    keyed_table = open_keyed_table(collection, create=True)
    keyed_table.fold_if_due(landed.select(KEY))
    replaced = keyed_table.summaries(landed.select(KEY), struct(*IDENTITY_COLUMNS))
    upserts = checkpoint(
        _decode_records(landed).join(replaced.select(KEY, "first"), KEY, "left")
    )
    updated = upserts.where(isnotnull("first")).select("first.*", *CONTENT_COLUMNS)
    inserted = assign_document_ids(upserts.where(isnull("first")), keyed_table)
    actions = updated.select(KEY, DOC_ID, lit("updated").alias("action")).union(
        inserted.select(KEY, DOC_ID, lit("inserted"))
    )
    with keyed_table.table.appending(keep_empty=True) as pending:
        write_rows = partial(
            keyed_table.change, pending, replaced, updated.unionByName(inserted)
        )
        return write_merge(pending, write_rows, actions, rejects, "inserted", "updated")


def latest_refined(stored: DataFrame, *kept: str) -> DataFrame:
    """Return the latest version of each notice with a non-null key, in refined form."""
    refined = refine_notices(stored.where(isnotnull(KEY)), DOC_ID)
    return latest_per_key(refined, ["id"], [DOC_ID]).select(
        *kept, *schemas.REFINED.names
    )


def merge_refined(table: Table, pages: DataFrame) -> dict[str, int]:
    """Upsert pages into a refined table with one row per ``id``. Returns the row counts."""
    columns = schemas.REFINED.names
    landed, rejects = latest_landed_notices(pages)
    refined = checkpoint(refine_notices(landed))
    keyed_table = KeyedTable(table, "id", schemas.REFINED)
    keyed_table.fold_if_due(refined.select("id"))
    action = (
        when(isnull("first"), "inserted")
        .when(col("first") == struct(*columns), "unchanged")
        .otherwise("updated")
    )
    joined = refined.join(
        keyed_table.summaries(refined.select("id"), struct(*columns)), "id", "left"
    )
    classified = checkpoint(joined.select(*columns, "n", action.alias("action")))
    replaced = classified.where(col("action") == "updated")
    upserts = classified.where(col("action") != "unchanged").select(*columns)
    actions = classified.select("id", "action")
    with keyed_table.table.appending(keep_empty=True) as pending:
        write_rows = partial(keyed_table.change, pending, replaced, upserts)
        return write_merge(
            pending, write_rows, actions, rejects, "inserted", "updated", "unchanged"
        )


def reconcile(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Diff landed and stored notices by key, returning the match state and any changed fields."""
    compared = struct(*_COMPARED_COLUMNS)
    joined = latest_landed_fields(pages, compared.alias("landed")).join(
        latest_notices(stored, compared.alias("stored")), KEY, "full"
    )
    leaf_names = {path: path.rpartition(".")[2] for path in _COMPARED_COLUMNS}
    changed_paths = [
        when(~equal_null(f"landed.{leaf}", f"stored.{leaf}"), path)
        for path, leaf in leaf_names.items()
    ]
    changed = when(col("landed") != col("stored"), concat_ws(",", *changed_paths))
    state = (
        when(isnull("stored"), "only_landed")
        .when(isnull("landed"), "only_stored")
        .when(isnull("changed"), "same")
        .otherwise("different")
    )
    return joined.withColumn("changed", changed).select(
        KEY, state.alias("state"), "changed"
    )


def compact(collection: Table) -> dict[str, int]:
    """Deduplicate the collection by key, and move rows with a null key to the ``keyless`` part.

    After the first run, only keys that have gained duplicates are rewritten. The ``removed`` part
    records how many duplicates were dropped for each remaining document. Key uniqueness is
    validated before the commit. Returns the row counts.
    """
    keyed_table = open_keyed_table(collection)
    compaction = CompactionPlan(keyed_table)
    by_key = compaction.documents.groupBy(KEY)
    removed_counts = by_key.agg(
        F.min(DOC_ID).alias(DOC_ID), (count(lit(1)) - 1).alias("n_removed")
    )
    with compaction.drafting() as pending:
        compaction.write(pending, compact_documents(compaction.documents))
        pending.write(removed_counts.where("n_removed > 0"), REMOVED)
        require_unique(pending.read(), [KEY])
    return keyed_table.counts(pending)


def with_removed_counts(collection: Table) -> DataFrame:
    """Return the documents of a collection just after compaction, with ``n_removed``.

    The counts are routed to the buckets of their keys to avoid shuffling the documents.
    """
    collection = collection.pinned()
    removed_lookup = LookupTable(collection.latest().read(REMOVED).drop(DOC_ID), [KEY])
    joined_splits = (
        split.join(removed_lookup, "left").rows.drop(BUCKET)
        for split in collection.shares()
    )
    documents = reduce(DataFrame.unionByName, joined_splits).fillna(0, ["n_removed"])
    return documents.select(*IDENTITY_COLUMNS, *CONTENT_COLUMNS, "n_removed")


def _state_deltas(notices: DataFrame, sign: int) -> DataFrame:
    """Return each notice's signed delta to its state's totals. Opposite signs cancel exactly."""
    value = col(VALUE) * sign
    return notices.select(
        "uf",
        lit(sign).cast("long").alias("n_notices"),
        decimal_component(value).alias("exact_sum"),
        overflow_component(value).alias("oversized_sum"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("n_notices", "exact_sum", "oversized_sum")
    ]
    return deltas.groupBy("uf").agg(*sums).where(col("n_notices") > 0)


def save_state_totals(stored: DataFrame, totals: Table) -> int:
    """Recompute the per-state totals of the current notices and overwrite ``totals``."""
    current = latest_notices(stored, col(STATE).alias("uf"), VALUE)
    return totals.replace(_sum_deltas(_state_deltas(current, 1)))


def refresh_state_totals(
    totals: Table, stored: DataFrame, pages: DataFrame, merge: str
) -> None:
    """Incrementally update the saved totals for a merge of ``pages``, using only the landed keys.

    ``stored`` is the collection snapshot from before that merge. ``merge`` is the commit label that
    makes the refresh idempotent, so a restart does not double count.
    """
    totals = totals.pinned()
    if totals.find(merge) is not None:
        return
    fields = [col(STATE).alias("uf"), VALUE]
    landed = checkpoint(latest_landed_fields(pages, *fields))
    projected = stored.select(KEY, DOC_ID, *fields)
    replaced = latest_notices(
        LookupTable(landed.select(KEY), [KEY]).join(projected, "left_semi")
    )
    deltas = _state_deltas(landed, 1).unionByName(_state_deltas(replaced, -1))
    totals.replace(_sum_deltas(totals.read().unionByName(deltas)), merge)


def state_totals(saved_totals: DataFrame) -> DataFrame:
    """Return the saved totals as ``uf``, ``n_notices`` and ``total_valor``."""
    total = combine_sums("exact_sum", "oversized_sum")
    return saved_totals.select("uf", "n_notices", total.alias("total_valor"))
