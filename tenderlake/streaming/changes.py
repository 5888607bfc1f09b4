"""Apply CDC streams of updates and deletions to a refined table with one row per notice.

Each patched field stores the timestamp and id of the request that set it, so a late-arriving
request cannot overwrite a newer one. A deleted notice leaves a tombstone, so no patch can restore
it. The table is bucketed by id, and each batch reads only the buckets that contain its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.operators.changes import NOTICE_KEY, change_outcomes
from tenderlake.operators.patches import (
    REQUEST_ORDER,
    parse_patches,
    explode_patch_members,
)
from tenderlake.schemas import KEY, NOTICE, REFINED
from tenderlake.session import checkpoint
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.table import REJECTS, Table
from tenderlake.streaming.merging import MergeOnReadTable
from tenderlake.streaming.runner import StreamConfig, start

PATCHABLE_COLUMNS = ["status", "valor", "linkOrigem"]

_REQUEST_ORDER_FIELDS = {
    "requested_at": schemas.TIMESTAMP_NTZ,
    "request_id": schemas.LONG,
}
_LAST_UPDATE_FIELDS = {
    f"{name}_set": schemas.build_struct(
        _REQUEST_ORDER_FIELDS | {"value": REFINED[name].dataType}
    )
    for name in PATCHABLE_COLUMNS
}
# ``is_whole`` distinguishes a full notice row from a delta row that holds only changes.
_SCHEMA = schemas.build_struct(
    schemas.get_field_types(REFINED)
    | _LAST_UPDATE_FIELDS
    | {"is_whole": schemas.BOOLEAN, "is_deleted": schemas.BOOLEAN}
)


def _align_to_schema(rows: DataFrame) -> DataFrame:
    missing_columns = {
        f.name: lit(None).cast(f.dataType)
        for f in _SCHEMA
        if f.name not in rows.columns
    }
    return rows.withColumns(missing_columns).select(*_SCHEMA.names)


def _latest_change_aggs() -> list[Column]:
    return [
        *[F.max(name).alias(name) for name in _LAST_UPDATE_FIELDS],
        bool_or("is_deleted").alias("is_deleted"),
    ]


def _merge_changes(rows: DataFrame) -> DataFrame:
    fields = REFINED.names[1:]
    base_row = first(when(col("is_whole"), struct(*fields)), ignorenulls=True)
    merged_df = rows.groupBy("id").agg(base_row.alias("whole"), *_latest_change_aggs())
    values = {name: col(f"whole.{name}") for name in fields}
    for name in PATCHABLE_COLUMNS:
        last_update = col(f"{name}_set")
        values[name] = when(last_update.isNull(), values[name]).otherwise(
            last_update["value"]
        )
    live_values = {
        name: when(~col("is_deleted"), value) for name, value in values.items()
    }
    return merged_df.withColumns(live_values | {"is_whole": lit(True)}).select(
        *_SCHEMA.names
    )


def _open_merge_on_read_table(table: Table) -> MergeOnReadTable:
    return MergeOnReadTable(table, _SCHEMA, _merge_changes, key="id")


def create_cdc_table(refined_df: DataFrame, table: Table) -> int:
    """Initialize the table from refined rows with unique ids. Call before starting its stream."""
    return KeyedTable(table, "id", _SCHEMA).replace(
        _align_to_schema(
            refined_df.withColumns({"is_whole": lit(True), "is_deleted": lit(False)})
        )
    )


def read_cdc_table(table: Table) -> DataFrame:
    """Return the refined rows with all committed changes applied."""
    return (
        _open_merge_on_read_table(table)
        .read()
        .where(~col("is_deleted"))
        .select(*REFINED.names)
    )


def _apply_batch(requests_df: DataFrame, table: Table, label: str) -> None:
    keyed_table = KeyedTable(table, "id")
    existing_df = keyed_table.holding(requests_df.select(NOTICE_KEY))
    requests_df = checkpoint(change_outcomes(existing_df, requests_df, key="id"))
    matched_df = requests_df.where("matched")
    members_df = explode_patch_members(
        parse_patches(matched_df.where(~col("is_deleted"))), NOTICE, KEY
    )

    def build_field_update(name: str) -> Column:
        value = J.cast_unpacked(col("value"), REFINED[name].dataType).alias("value")
        is_applicable = isnull("reason") & (
            col("path") == schemas.REFINED_SOURCES[name]
        )
        return when(is_applicable, struct(*REQUEST_ORDER, value)).alias(f"{name}_set")

    changes_df = (
        members_df.select(
            NOTICE_KEY, "is_deleted", *map(build_field_update, PATCHABLE_COLUMNS)
        )
        .unionByName(
            matched_df.where("is_deleted").select(NOTICE_KEY, "is_deleted"),
            allowMissingColumns=True,
        )
        .groupBy(col(NOTICE_KEY).alias("id"))
        .agg(*_latest_change_aggs(), lit(False).alias("is_whole"))
    )
    unmatched_df = requests_df.where(~col("matched")).withColumns(
        {
            "reason": lit("unknown_key"),
            "content": to_json(struct(NOTICE_KEY, "new_data")),
        }
    )
    rejects_df = (
        members_df.where(isnotnull("reason"))
        .unionByName(unmatched_df, allowMissingColumns=True)
        .withColumn(
            "source",
            when(col("is_deleted"), "notice_deletions").otherwise("notice_patches"),
        )
        .withColumnRenamed("request_id", "source_id")
    )
    with table.appending(label) as pending:
        keyed_table.add(pending, _align_to_schema(changes_df))
        pending.write(rejects_df.select(*schemas.REJECTS.names), REJECTS)
    _open_merge_on_read_table(table).rewrite_if_due()


def start_applying(
    patches: DataFrame, deletions: DataFrame, table: Table, progress: StreamConfig
) -> StreamingQuery:
    """Apply both streams to the table, writing malformed requests and unknown keys to its rejects."""
    requests_df = patches.withColumn("is_deleted", lit(False)).unionByName(
        deletions.withColumn("is_deleted", lit(True)), allowMissingColumns=True
    )
    return start(
        requests_df,
        table,
        progress,
        lambda batch_df, label: _apply_batch(batch_df, table, label),
    )
