"""Apply change logs of updates and deletions in bulk, by business key.

A request affects at most one document: the earliest remaining one with its key. Requests are
matched to documents using only the key and id columns. The full rows are then joined on their
unique id, so a key with many duplicates or many requests does not skew the join.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from tenderlake.operators.joins import LookupTable
from tenderlake.operators.ordering import with_window_columns
from tenderlake.operators.patches import (
    REQUEST_ORDER,
    apply_patches,
    merge_patches,
    parse_patches,
    explode_patch_members,
)
from tenderlake.schemas import DOC_ID, KEY, NOTICE
from tenderlake.session import checkpoint

NOTICE_KEY = "notice_key"


def _filter_requested_documents(
    documents: DataFrame, requests: DataFrame, key: str, *columns: str
) -> DataFrame:
    requested_keys = LookupTable(requests.select(NOTICE_KEY).distinct(), [NOTICE_KEY])
    return requested_keys.join(
        documents.select(col(key).alias(NOTICE_KEY), *columns), "left_semi"
    )


def _rank_duplicates(documents: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    requested_docs = _filter_requested_documents(documents, requests, key, DOC_ID)
    return with_window_columns(
        requested_docs, [NOTICE_KEY], [DOC_ID], running={"_copy": lit(1)}
    )


def max_copies_per_key(
    patches: DataFrame | None, deletions: DataFrame | None
) -> DataFrame:
    """Return each requested key with the maximum number of its earliest documents affected."""
    logs = [
        requests.select(NOTICE_KEY, lit(deletes_per_request).alias("takes"))
        for deletes_per_request, requests in enumerate([patches, deletions])
        if requests is not None
    ]
    max_copies = F.sum("takes") + 1 - F.min("takes")
    return (
        reduce(DataFrame.union, logs)
        .dropna()
        .groupBy(NOTICE_KEY)
        .agg(max_copies.alias("n"))
    )


def with_patch_outcome(matched: DataFrame) -> DataFrame:
    """Add ``outcome`` to parsed patches already joined to their key's earliest ``doc_id``."""
    is_valid = isnotnull("patch")
    outcome = (
        when(~is_valid, "invalid").when(isnull(DOC_ID), "not_found").otherwise("found")
    )
    return matched.withColumns(
        {"outcome": outcome, DOC_ID: when(is_valid, col(DOC_ID))}
    )


def match_patches(
    documents: DataFrame, patches: DataFrame, key: str = KEY
) -> DataFrame:
    """Parse each distinct patch request and add its ``outcome`` and target ``doc_id``.

    The outcome is ``invalid``, ``not_found`` or ``found``. A matched no-op counts as ``found``.
    """
    requested_docs = _filter_requested_documents(documents, patches, key, DOC_ID)
    earliest_docs = LookupTable(
        requested_docs.groupBy(NOTICE_KEY).agg(F.min(DOC_ID).alias(DOC_ID)),
        [NOTICE_KEY],
    )
    return with_patch_outcome(
        parse_patches(earliest_docs.join(patches.distinct(), "left"))
    )


def match_deletions(
    documents: DataFrame, deletions: DataFrame, key: str = KEY
) -> DataFrame:
    """Add ``removed`` and ``doc_id`` to each distinct deletion request.

    The nth request for a key matches the nth document with that key.
    """
    ranked_requests = with_window_columns(
        deletions.distinct(), [NOTICE_KEY], REQUEST_ORDER, running={"_copy": lit(1)}
    )
    matched = ranked_requests.join(
        _rank_duplicates(documents, deletions, key), [NOTICE_KEY, "_copy"], "left"
    )
    return matched.select(
        *deletions.columns, isnotnull(DOC_ID).alias("removed"), DOC_ID
    )


def match_changes_in_order(
    documents: DataFrame, patches: DataFrame, deletions: DataFrame, key: str = KEY
) -> tuple[DataFrame, DataFrame]:
    """Like ``match_patches`` and ``match_deletions``, with the logs interleaved by request time.

    Patches come first on equal timestamps. A request targets the first document left by earlier
    deletions of its key, so a running count of deletions avoids replaying the log sequentially.
    """
    is_deletion = col("_is_deletion")
    requests = (
        patches.withColumn("_is_deletion", lit(False))
        .unionByName(
            deletions.withColumn("_is_deletion", lit(True)), allowMissingColumns=True
        )
        .distinct()
    )
    with_delete_count = with_window_columns(
        requests,
        [NOTICE_KEY],
        ["requested_at", "_is_deletion", "request_id"],
        running={"_deleted": is_deletion.cast("long")},
    )
    ranked_requests = with_delete_count.withColumn(
        "_copy", col("_deleted") + (~is_deletion).cast("long")
    )
    keys = patches.select(NOTICE_KEY).union(deletions.select(NOTICE_KEY))
    ranked_docs = LookupTable(
        _rank_duplicates(documents, keys, key), [NOTICE_KEY, "_copy"]
    )
    matched = checkpoint(ranked_docs.join(ranked_requests, "left"))
    return (
        with_patch_outcome(
            parse_patches(matched.where(~is_deletion).select(*patches.columns, DOC_ID))
        ),
        matched.where(is_deletion).select(
            *deletions.columns, isnotnull(DOC_ID).alias("removed"), DOC_ID
        ),
    )


def change_outcomes(
    documents: DataFrame, requests: DataFrame, key: str = KEY
) -> DataFrame:
    """Return each distinct request with a ``matched`` flag, true if any document has its key."""
    existing_keys = _filter_requested_documents(documents, requests, key).distinct()
    key_lookup = LookupTable(
        existing_keys.withColumn("matched", lit(True)), [NOTICE_KEY]
    )
    return key_lookup.join(requests.distinct(), "left").fillna({"matched": False})


def patch_documents(
    documents: DataFrame, members: DataFrame, schema: StructType
) -> DataFrame:
    """Apply the output of ``explode_patch_members`` to the matched documents."""
    changes = merge_patches(members.where(isnotnull(DOC_ID)), [DOC_ID], schema)
    return apply_patches(
        LookupTable(changes, [DOC_ID]).join(documents, "left", unique=True), schema
    )


def update_by_key(
    documents: DataFrame,
    patches: DataFrame,
    key: str = KEY,
    schema: StructType = NOTICE,
    paths: Collection[str] | None = None,
) -> DataFrame:
    """Apply a log of patches to the documents, optionally limited to the members in ``paths``.

    ``schema`` defines the fields that patches may set. Unmatched keys are ignored, not upserted.
    """
    members = explode_patch_members(match_patches(documents, patches, key), schema, key)
    if paths is not None:
        members = members.where(col("path").isin(*paths))
    return patch_documents(documents, members, schema)


def delete_by_key(
    documents: DataFrame, deletions: DataFrame, key: str = KEY
) -> DataFrame:
    """Apply a log of deletions. Each removes at most one document; later duplicates are kept."""
    deleted_ids = (
        match_deletions(documents, deletions, key).where("removed").select(DOC_ID)
    )
    return LookupTable(deleted_ids, [DOC_ID]).join(documents, "left_anti", unique=True)
