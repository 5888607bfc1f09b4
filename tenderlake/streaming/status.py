"""Track each notice's status changes from a stream of records that may arrive out of order.

A late record can fall between any two earlier ones, so all records must be kept in state. They are
grouped by *segment*, a fixed range of document ids, which bounds the size of each state entry no
matter how often a notice is stored. Each batch updates only the segments it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    element_at,
    get,
    lit,
    max_by,
    min_by,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tenderlake import schemas
from tenderlake.operators.keyed import latest_per_key
from tenderlake.operators.ordering import with_window_columns
from tenderlake.schemas import DOC_ID, KEY, STATUS
from tenderlake.sources.table import Table
from tenderlake.streaming.merging import MergeOnReadTable
from tenderlake.streaming.runner import StreamConfig, start

_SEGMENT_BITS = 14
_SEGMENT_SCHEMA = schemas.build_struct(
    {
        KEY: schemas.STRING,
        "segment": schemas.LONG,
        "n_copies": schemas.INT,
        "first_status": schemas.STRING,
        "first_stored_at": schemas.TIMESTAMP_NTZ,
        "last_status": schemas.STRING,
        "n_changes": schemas.INT,
        "last_changed_at": schemas.TIMESTAMP_NTZ,
    }
)


def _summarize_segments(stored: DataFrame) -> DataFrame:
    def differs_from_previous(record: Column, index: Column) -> Column:
        return record[STATUS] != get("copies", index - 1)[STATUS]

    return (
        stored.dropna(subset=[KEY, STATUS])
        .groupBy(KEY, shiftright(DOC_ID, _SEGMENT_BITS).alias("segment"))
        .agg(
            sort_array(collect_set(struct(DOC_ID, STATUS, "ingested_at"))).alias(
                "copies"
            )
        )
        .withColumn("changes", F.filter("copies", differs_from_previous))
        .select(
            KEY,
            "segment",
            array_size("copies"),
            element_at("copies", 1)[STATUS],
            element_at("copies", 1)["ingested_at"],
            element_at("copies", -1)[STATUS],
            array_size("changes"),
            try_element_at("changes", lit(-1))["ingested_at"],
        )
        .toDF(*_SEGMENT_SCHEMA.names)
    )


def _open_segments_table(table: Table) -> MergeOnReadTable:
    # A segment only gains records, so the summary with the highest ``n_copies`` is the latest.
    return MergeOnReadTable(
        table,
        _SEGMENT_SCHEMA,
        lambda df: latest_per_key(df, [KEY, "segment"], ["n_copies"]),
    )


def start_tracking(
    stored: DataFrame, table: Table, progress: StreamConfig
) -> StreamingQuery:
    """Keep the segment summaries in ``table`` up to date for ``get_status_changes``."""

    def upsert_segments(batch_df: DataFrame, label: str) -> None:
        table.append(batch_df, label)
        _open_segments_table(table).rewrite_if_due()

    return start(
        _summarize_segments(stored), table, progress, upsert_segments, "update"
    )


def get_status_changes(table: Table) -> DataFrame:
    """Return the first and last status, change count and last change time of each changed notice."""
    segments_df = with_window_columns(
        _open_segments_table(table).read(),
        [KEY],
        ["segment"],
        previous={"before": col("last_status")},
    )
    changed_at_boundary = coalesce(col("before") != col("first_status"), lit(False))
    changed_at = coalesce(
        "last_changed_at", when(changed_at_boundary, col("first_stored_at"))
    )
    changed_segment = when(changed_at.isNotNull(), col("segment"))
    return (
        segments_df.groupBy(KEY)
        .agg(
            min_by("first_status", "segment").alias("first_status"),
            max_by("last_status", "segment").alias("last_status"),
            F.sum(col("n_changes") + changed_at_boundary.cast("int")).alias(
                "n_changes"
            ),
            max_by(changed_at, changed_segment).alias("last_changed_at"),
        )
        .where(col("n_changes") > 0)
    )
