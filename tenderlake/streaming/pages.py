"""Streaming jobs for landed pages and uploads. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.operators.filters import NoticeSearch
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.keyed import latest_per_key
from tenderlake.operators.payloads import (
    select_accepted,
    count_records,
    envelope,
    parse_payloads,
    unwrap_envelope,
)
from tenderlake.operators.refine import refine_notices
from tenderlake.plans.collection import ARRIVAL_ORDER, open_keyed_table
from tenderlake.plans.date_search import append_landed, compact_month_partitions
from tenderlake.plans.loads import load_refined
from tenderlake.plans.merges import latest_landed_notices
from tenderlake.plans.uploads import store_uploads
from tenderlake.schemas import KEY
from tenderlake.session import checkpoint
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.table import REJECTS, Table
from tenderlake.streaming.merging import MergeOnReadTable
from tenderlake.streaming.runner import StreamConfig, start

ANNOUNCEMENTS = schemas.build_struct({KEY: schemas.STRING, "page_id": schemas.LONG})
FETCH_HEALTH = schemas.build_struct(
    {"hour_start": schemas.TIMESTAMP_NTZ}
    | dict.fromkeys(
        ["n_attempts", "n_timeouts", "n_http_errors", "n_unreadable", "n_records"],
        schemas.LONG,
    )
)
_MAX_APPENDS_PER_MONTH = 100
_LATEST_NOTICES_SCHEMA = schemas.build_struct(
    schemas.get_field_types(schemas.REFINED)
    | {"fetched_at": schemas.TIMESTAMP_NTZ, "page_id": schemas.LONG, "pos": schemas.INT}
)


def start_refining(
    pages: DataFrame,
    target: Table,
    progress: StreamConfig,
    search: NoticeSearch | None = None,
) -> StreamingQuery:
    """Append the notices of each page to the refined table as it lands."""
    return start(
        pages,
        target,
        progress,
        lambda batch_df, label: load_refined(batch_df, target, search, label),
    )


def start_dating(
    pages: DataFrame, target: Table, progress: StreamConfig
) -> StreamingQuery:
    """Append each page's notices to the table by publication month, which stays in few files."""

    def append_batch(batch_df: DataFrame, label: str) -> None:
        append_landed(batch_df, target, label)
        compact_month_partitions(target, _MAX_APPENDS_PER_MONTH)

    return start(pages, target, progress, append_batch)


def start_routing(
    uploads: DataFrame, store: Table, progress: StreamConfig
) -> StreamingQuery:
    """Append the records of each upload to its target collection."""
    return start(
        uploads,
        store,
        progress,
        lambda batch_df, label: store_uploads(batch_df, store, label),
    )


def open_latest_notices_table(target: Table) -> MergeOnReadTable:
    """Open the output table of ``start_upserting``, which holds the latest fetch of each notice."""
    return MergeOnReadTable(
        target,
        _LATEST_NOTICES_SCHEMA,
        lambda df: latest_per_key(df, ["id"], ARRIVAL_ORDER),
    )


def start_upserting(
    pages: DataFrame, target: Table, progress: StreamConfig
) -> StreamingQuery:
    """Upsert one refined row per notice. An older page never overwrites a newer one."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        landed_df, rejects_df = latest_landed_notices(batch_df)
        with target.appending(label) as pending:
            pending.write(
                refine_notices(landed_df, *ARRIVAL_ORDER).select(
                    *_LATEST_NOTICES_SCHEMA.names
                )
            )
            pending.write(rejects_df, REJECTS)
        open_latest_notices_table(target).rewrite_if_due()

    return start(pages, target, progress, upsert_batch)


def start_announcing(
    pages: DataFrame, stored: Table, target: Table, progress: StreamConfig
) -> StreamingQuery:
    """Append each key missing from ``stored`` exactly once, with the id of a page containing it.

    Keys are deduplicated against ``target`` itself, so there is no streaming state to expire. From
    both tables, each batch reads only the key column of the buckets that contain its keys.
    """

    def append_new_keys(batch_df: DataFrame, label: str) -> None:
        key = J.get_nested_field("record", KEY, schemas.STRING).alias(KEY)
        page_keys_df = (
            select_accepted(unwrap_envelope(batch_df)).select(key, "page_id").dropna()
        )
        batch_lookup = LookupTable(
            page_keys_df.groupBy(KEY).agg(F.min("page_id").alias("page_id")), [KEY]
        )
        announcements_table = KeyedTable(target, KEY, ANNOUNCEMENTS)
        batch_keys_df = batch_lookup.table.select(KEY)
        stored_keys_df, announced_keys_df = (
            table.holding(batch_keys_df).select(KEY)
            for table in (open_keyed_table(stored), announcements_table)
        )
        existing_keys_df = batch_lookup.join(
            stored_keys_df.union(announced_keys_df), "left_semi"
        ).distinct()
        with target.appending(label) as pending:
            announcements_table.add(
                pending,
                checkpoint(batch_lookup.table.join(existing_keys_df, KEY, "left_anti")),
            )
        KeyedTable(target, KEY, ANNOUNCEMENTS).fold_if_due()

    return start(pages, target, progress, append_new_keys)


def aggregate_hourly_health(pages: DataFrame) -> DataFrame:
    """Count attempts, failures and records per clock hour, for streaming or batch input."""
    status = col("http_status")
    return (
        parse_payloads(pages, envelope)
        .groupBy(window("fetched_at", "1 hour"))
        .agg(
            count(lit(1)).alias("n_attempts"),
            count_if(status.isNull()).alias("n_timeouts"),
            count_if(status >= 400).alias("n_http_errors"),
            count_if((status == 200) & ~J.is_object("body")).alias("n_unreadable"),
            F.sum(count_records("elements")).alias("n_records"),
        )
        .withColumn("hour_start", col("window.start"))
        .select(*FETCH_HEALTH.names)
    )


def start_monitoring(
    pages: DataFrame, target: Table, progress: StreamConfig
) -> StreamingQuery:
    """Keep ``target`` up to date with the output of ``aggregate_hourly_health``.

    The streaming state is one row per hour, under 9,000 rows a year.
    """
    return start(
        aggregate_hourly_health(pages), target, progress, target.replace, "complete"
    )
