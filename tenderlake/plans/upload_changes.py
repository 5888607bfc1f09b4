"""Update and delete uploaded documents by business key in each request's target collection.

Requests are applied in timestamp and id order. Each matches the earliest remaining document with
its key. Matching reads only the key columns of the target collections, and only partitions that
contain a changed document are rewritten. They are committed atomically with the request outcomes,
so a failed run changes nothing and a restart never applies a request twice.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
)

from tenderlake import schemas
from tenderlake.functions import json_text
from tenderlake.functions import json_values as J
from tenderlake.operators.changes import NOTICE_KEY
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.ordering import with_window_columns
from tenderlake.operators.patches import REQUEST_ORDER
from tenderlake.operators.payloads import select_rejected
from tenderlake.plans.uploads import (
    ARRIVAL_ORDER,
    DOCUMENTS_SCHEMA,
    PARTITION_COLUMNS,
    TARGET_COLUMNS,
    folder_name,
    read_with_members,
)
from tenderlake.schemas import KEY, MEMBERS
from tenderlake.session import checkpoint
from tenderlake.sources.outcomes import OutcomeLog
from tenderlake.sources.sinks import DOCUMENT_ID
from tenderlake.sources.table import REJECTS, Table

SOURCE = "collection_changes"
UPDATE, DELETE = "update", "delete"

_DOCUMENT_KEY = [*TARGET_COLUMNS, NOTICE_KEY]
_OUTCOME_SCHEMA = schemas.build_struct(
    {"request_id": schemas.LONG}
    | dict.fromkeys(["action", "outcome", DOCUMENT_ID], schemas.STRING)
)
OUTCOME_LOG = OutcomeLog("change_outcomes", _OUTCOME_SCHEMA.names)


def apply_changes(table: Table, requests: DataFrame) -> dict[str, int]:
    """Apply requests with the ``schemas.COLLECTION_CHANGES`` schema and return the counts.

    An update sets each dotted path in ``new_data``, shorter paths first, and preserves all other
    JSON members verbatim. The key is immutable. Invalid requests and skipped members are written
    as rejects.
    """
    table = table.pinned()
    pending = OUTCOME_LOG.pending(table, requests)
    if pending is None:
        return {}
    validated = checkpoint(_validate_requests(pending.distinct()))
    match_results = checkpoint(
        _match_requests(table, validated.where(isnull("reason")))
    )
    matched = match_results.where(isnotnull(DOCUMENT_ID))
    update_members = _members(match_results.where(col("action") == UPDATE))
    invalid = validated.where(isnotnull("reason"))

    partition_path = concat_ws(
        "/", *(concat(lit(f"{name}="), name) for name in PARTITION_COLUMNS)
    )
    affected_partitions = [
        path for path, in matched.select(partition_path).distinct().collect()
    ]
    with (
        table.rewriting(affected_partitions)
        if affected_partitions
        else table.appending()
    ) as txn:
        if affected_partitions:
            documents = read_with_members(table, affected_partitions)
            txn.write(
                _apply_matched_changes(documents, matched, update_members),
                partition_by=PARTITION_COLUMNS,
            )
        rejects = update_members.unionByName(invalid, allowMissingColumns=True)
        txn.write(select_rejected(rejects, SOURCE, "request_id"), REJECTS)
        outcome = (
            when(isnotnull("reason"), "invalid")
            .when(isnull(DOCUMENT_ID), "not_found")
            .otherwise("found")
        )
        all_requests = match_results.unionByName(invalid, allowMissingColumns=True)
        count_conditions = {
            name: col("outcome") == name for name in ("found", "not_found", "invalid")
        }
        outcome_counts = OUTCOME_LOG.write(
            txn, all_requests.withColumn("outcome", outcome), count_conditions
        )
    return txn.counts | outcome_counts


def update_document(
    table: Table,
    db_name: str,
    collection_name: str,
    key: str,
    new_data: Mapping[str, object],
) -> bool:
    """Update the earliest document with ``key`` and return whether one was found."""
    return _apply_single_request(
        table, db_name, collection_name, key, UPDATE, json.dumps(new_data)
    )


def delete_document(table: Table, db_name: str, collection_name: str, key: str) -> bool:
    """Delete the earliest document with ``key`` and return whether one was found."""
    return _apply_single_request(table, db_name, collection_name, key, DELETE, None)


def with_update_counts(table: Table) -> DataFrame:
    """Return the documents of all collections with ``n_updates``, their matched update count."""
    outcomes = table.read_log(OUTCOME_LOG.part, _OUTCOME_SCHEMA)
    updates = outcomes.where((col("action") == UPDATE) & isnotnull(DOCUMENT_ID))
    update_counts = LookupTable(
        updates.groupBy(DOCUMENT_ID).agg(count("*").alias("n_updates")), [DOCUMENT_ID]
    )
    return update_counts.join(table.read(DOCUMENTS_SCHEMA), "left", unique=True).fillna(
        0, ["n_updates"]
    )


def _apply_single_request(table: Table, *values: str | None) -> bool:
    """Apply one request. Its id is null, so it is never skipped as already applied."""
    value_field_pairs = zip((None, None, *values), schemas.COLLECTION_CHANGES)
    columns = [
        lit(value).cast(field.dataType).alias(field.name)
        for value, field in value_field_pairs
    ]
    return apply_changes(table, table.spark.range(1).select(*columns))["found"] == 1


def _validate_requests(requests: DataFrame) -> DataFrame:
    """Add the reject columns ``reason`` and ``content``, which are null for valid requests."""
    action = col("action")
    reason = when(
        action.isNull() | ~action.isin(UPDATE, DELETE), "unknown_action"
    ).when((action == UPDATE) & ~J.is_object("_patch"), "not_an_object")
    content = when(isnotnull("reason"), to_json(struct("action", "new_data")))
    parsed = J.with_json(requests, "new_data", "_patch")
    return (
        parsed.withColumn("reason", reason)
        .withColumn("content", content)
        .drop("_patch")
    )


def _match_requests(table: Table, requests: DataFrame) -> DataFrame:
    """Join each request to the id and partition of its matching document, if any.

    A request preceded by n deletions of its key matches the (n + 1)-th document with that key.
    """
    collection_by_partition = {
        path: path.partition("/")[0].partition("=")[2]
        for _, paths in table.live_rows()
        for path in paths
    }
    target_collections = requests.select(
        folder_name(*map(col, TARGET_COLUMNS)).alias("name")
    ).distinct()
    target_collections = {
        name
        for name, in target_collections.where(
            col("name").isin(*collection_by_partition.values())
        ).collect()
    }
    partitions = [
        path
        for path, collection in collection_by_partition.items()
        if collection in target_collections
    ]
    documents = table.read(DOCUMENTS_SCHEMA, partitions=partitions).select(
        *_DOCUMENT_KEY, *ARRIVAL_ORDER, *PARTITION_COLUMNS
    )

    candidates = LookupTable(
        requests.select(*_DOCUMENT_KEY).distinct(), _DOCUMENT_KEY
    ).join(documents, "left_semi")
    ranked_documents = with_window_columns(
        candidates, _DOCUMENT_KEY, ARRIVAL_ORDER, running={"_copy": lit(1)}
    )
    is_deletion = (col("action") == DELETE).cast("long")
    with_delete_counts = with_window_columns(
        requests, _DOCUMENT_KEY, REQUEST_ORDER, running={"_deleted": is_deletion}
    )
    with_target_rank = with_delete_counts.withColumn(
        "_copy", col("_deleted") + 1 - is_deletion
    )
    document_lookup = LookupTable(
        ranked_documents.select(
            *_DOCUMENT_KEY, "_copy", DOCUMENT_ID, *PARTITION_COLUMNS
        ),
        [*_DOCUMENT_KEY, "_copy"],
    )
    return document_lookup.join(with_target_rank, "left").drop("_deleted", "_copy")


def _members(updates: DataFrame) -> DataFrame:
    """Explode updates into one row per JSON member, with a ``reason`` for skipped members."""
    exploded_members = posexplode(json_text.member_texts(col("new_data"))).alias(
        "pos", "member"
    )
    path = col("member.name")
    value = col("member.text")
    targets_key = substring_index(path, ".", 1) == KEY
    return updates.select(DOCUMENT_ID, *REQUEST_ORDER, exploded_members).select(
        DOCUMENT_ID,
        *REQUEST_ORDER,
        "pos",
        path.alias("path"),
        value.alias("value"),
        when(targets_key, "key_is_fixed").alias("reason"),
        when(targets_key, to_json(create_map(path, value))).alias("content"),
    )


def _apply_matched_changes(
    documents: DataFrame, matched: DataFrame, update_members: DataFrame
) -> DataFrame:
    """Apply matched updates and deletions, collapsing updates to the last write per path."""
    write = struct(
        *REQUEST_ORDER, length("path").alias("length"), "pos", "path", "value"
    )
    latest_writes = (
        update_members.where(isnull("reason") & isnotnull(DOCUMENT_ID))
        .groupBy(DOCUMENT_ID, "path")
        .agg(F.max(write).alias("write"))
        .groupBy(DOCUMENT_ID)
        .agg(sort_array(collect_list("write")).alias("_writes"))
    )
    deleted = matched.where(col("action") == DELETE).select(
        DOCUMENT_ID, lit(True).alias("_gone")
    )
    changes = LookupTable(
        latest_writes.join(deleted, DOCUMENT_ID, "full"), [DOCUMENT_ID]
    )
    record_json = col("record_json")
    parsed = when(isnull("_writes"), col(MEMBERS)).otherwise(
        J.parse_strict("record_json")
    )
    return (
        changes.join(documents, "left", unique=True)
        .where(isnull("_gone"))
        .withColumn(
            "record_json",
            coalesce(json_text.set_members(record_json, col("_writes")), record_json),
        )
        .select(*DOCUMENTS_SCHEMA.names, parsed.alias(MEMBERS))
    )
