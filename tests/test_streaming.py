"""Test each stream with out-of-order input, a crash just after a batch commit, and a restart."""

import random
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tenderlake import schemas
from tenderlake.plans import date_search, loads, merges, uploads
from tenderlake.plans.collection import open_keyed_table
from tenderlake.schemas import KEY, STATUS
from tenderlake.sources.landed import read_table
from tenderlake.sources.table import Table
from tenderlake.streaming import changes, pages, status
from tenderlake.streaming.merging import MergeOnReadTable
from tenderlake.streaming.runner import StreamConfig, read_input_stream
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    page,
    collect_rows,
    read_table_rows,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path, table):
    """Run ``start_query(*streams, *args, table, config)`` to completion, with one crash and restart."""

    def run_with_restart(start_query, input_names, *args):
        for name in input_names:
            rows = read_table_rows(awkward_dir, name)
            random.Random(2).shuffle(rows)
            (tmp_path / name).mkdir()
            for n in range(3):
                pq.write_table(
                    make_arrow_table(name, rows[n::3]), tmp_path / name / f"{n}.parquet"
                )

        def run_once():
            streams = [
                read_input_stream(spark, str(tmp_path / name), name, 1)
                for name in input_names
            ]
            start_query(
                *streams, *args, table, StreamConfig(str(tmp_path / "progress"))
            ).awaitTermination()

        original_publish = table.publish

        def crash_after_second_batch(draft):
            original_publish(draft)
            if draft.label.endswith("-1"):
                raise OSError("made-up crash")

        with mock.patch.object(table, "publish", crash_after_second_batch):
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                run_once()
        run_once()
        assert sum(bool(version.label) for version in table.versions()) == 3

    return run_with_restart


@pytest.fixture
def at_once(spark, tmp_path):
    return Table(spark, str(tmp_path / "at-once"))


def test_streaming_refined_load_matches_batch_load(
    spark, awkward_dir, run, table, at_once
):
    run(pages.start_refining, ["notice_pages"])
    loads.load_refined(read_table(spark, awkward_dir, "notice_pages"), at_once)
    assert_same_rows(
        collect_rows(table.read().drop("document_id")),
        collect_rows(at_once.read().drop("document_id")),
    )
    assert_same_rows(collect_rows(table.rejects()), collect_rows(at_once.rejects()))


def test_streaming_upload_routing_matches_batch_upload(
    spark, awkward_dir, run, table, at_once
):
    run(pages.start_routing, ["upload_payloads"])
    uploads.store_uploads(read_table(spark, awkward_dir, "upload_payloads"), at_once)
    assert_same_rows(
        collect_rows(table.read().drop("document_id")),
        collect_rows(at_once.read().drop("document_id")),
    )
    assert_same_rows(
        collect_rows(uploads.collection_totals(table)),
        collect_rows(uploads.collection_totals(at_once)),
    )


def test_streaming_upsert_matches_batch_merge(spark, awkward_dir, run, table, at_once):
    run(pages.start_upserting, ["notice_pages"])
    merges.merge_refined(at_once, read_table(spark, awkward_dir, "notice_pages"))
    streamed_df = (
        pages.open_latest_notices_table(table).read().select(*schemas.REFINED.names)
    )
    assert_same_rows(collect_rows(streamed_df), collect_rows(at_once.read()))
    assert_same_rows(collect_rows(table.rejects()), collect_rows(at_once.rejects()))


def test_streamed_pages_match_batch_load_and_support_date_search(
    spark, awkward_dir, run, table
):
    run(pages.start_dating, ["notice_pages"])
    batch_table = Table.scratch(spark, "dated")
    date_search.append_landed(
        read_table(spark, awkward_dir, "notice_pages"), batch_table
    )
    assert_same_rows(collect_rows(table.read()), collect_rows(batch_table.read()))
    assert date_search.find_matches(table, loads.DEFAULT_SEARCH).count() > 0


def test_each_new_key_is_emitted_exactly_once(spark, crowded, awkward_dir, run, table):
    stored_table = Table.scratch(spark, "collection")
    open_keyed_table(stored_table, create=True).replace(
        read_table(spark, awkward_dir, "stored_notices")
    )
    run(pages.start_announcing, ["notice_pages"], stored_table)
    records = brute_force.extract_page_records(
        read_table_rows(awkward_dir, "notice_pages")
    )
    seen = {
        (record[KEY], page["page_id"])
        for page, _, record in records
        if isinstance(record.get(KEY), str)
    }
    new_keys = {key for key, _ in seen} - {
        row[KEY] for row in read_table_rows(awkward_dir, "stored_notices")
    }
    emitted = [tuple(row) for row in table.read().collect()]
    assert sorted(key for key, _ in emitted) == sorted(new_keys)
    assert set(emitted) <= seen


def test_late_attempts_are_counted_in_their_event_time_hour(
    spark, awkward_dir, run, table
):
    run(pages.start_monitoring, ["notice_pages"])
    assert_same_rows(
        collect_rows(table.read()),
        collect_rows(
            pages.aggregate_hourly_health(
                read_table(spark, awkward_dir, "notice_pages")
            )
        ),
    )
    attempts_by_hour = Counter(
        row["fetched_at"].replace(minute=0)
        for row in read_table_rows(awkward_dir, "notice_pages")
    )
    assert {
        row.hour_start: row.n_attempts for row in table.read().collect()
    } == attempts_by_hour


def test_patches_apply_in_event_order_and_deletes_are_permanent(
    spark, crowded, awkward_dir, run, table
):
    changes.create_cdc_table(
        merges.latest_refined(read_table(spark, awkward_dir, "stored_notices")), table
    )
    run(changes.start_applying, ["notice_patches", "notice_deletions"])
    latest_records = brute_force.get_latest_records(
        read_table_rows(awkward_dir, "stored_notices")
    )
    patches, deletions = (
        read_table_rows(awkward_dir, log)
        for log in ("notice_patches", "notice_deletions")
    )
    deleted_keys = {row["notice_key"] for row in deletions}
    expected = [
        {
            name: row[schemas.REFINED_SOURCES[name]]
            for name in ["id", *changes.PATCHABLE_COLUMNS]
        }
        for row in brute_force.replay_requests(latest_records, patches, [])
        if row[KEY] not in deleted_keys
    ]
    assert_same_rows(
        collect_rows(
            changes.read_cdc_table(table).select("id", *changes.PATCHABLE_COLUMNS)
        ),
        expected,
    )
    known_keys = {row[KEY] for row in latest_records}
    unmatched_df = table.rejects().where(
        "reason = 'unknown_key' AND source = 'notice_patches'"
    )
    assert {row.source_id for row in unmatched_df.collect()} == {
        patch["request_id"]
        for patch in patches
        if patch["notice_key"] not in known_keys
    }


def test_status_changes_are_corrected_for_late_records(
    crowded, awkward_dir, run, table
):
    run(status.start_tracking, ["stored_notices"])
    rows_by_key = {}
    for row in sorted(
        read_table_rows(awkward_dir, "stored_notices"), key=lambda row: row["doc_id"]
    ):
        if row[KEY] is not None and row[STATUS] is not None:
            rows_by_key.setdefault(row[KEY], []).append(row)
    expected = [
        {
            KEY: key,
            "first_status": rows[0][STATUS],
            "last_status": rows[-1][STATUS],
            "n_changes": len(changed),
            "last_changed_at": changed[-1]["ingested_at"],
        }
        for key, rows in rows_by_key.items()
        if (
            changed := [
                curr
                for prev, curr in zip(rows, rows[1:])
                if prev[STATUS] != curr[STATUS]
            ]
        )
    ]
    assert_same_rows(collect_rows(status.get_status_changes(table)), expected)


def test_processing_time_trigger_picks_up_new_files(spark, table, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream_df = read_input_stream(spark, str(tmp_path / "inbox"), "notice_pages")
    query = pages.start_refining(
        stream_df, table, StreamConfig(str(tmp_path / "progress"), "1 second")
    )
    try:
        for n in (1, 2):
            pq.write_table(
                make_arrow_table("notice_pages", [page(n, [{}])]),
                tmp_path / "next.parquet",
            )
            (tmp_path / "next.parquet").rename(tmp_path / "inbox" / f"{n}.parquet")
            query.processAllAvailable()
            assert table.read().count() == n
    finally:
        query.stop()


def test_compaction_is_deferred_until_small_batches_accumulate(spark, table):
    merge_on_read = MergeOnReadTable(
        table, spark.range(0).schema, lambda df: df.distinct()
    )
    table.replace(spark.range(100))
    for start_id, n_live_versions in [(90, 2), (100, 3), (110, 1)]:
        table.append(spark.range(start_id, start_id + 20))
        merge_on_read.rewrite_if_due()
        assert len(table.live_versions()) == n_live_versions
        assert merge_on_read.read().count() == start_id + 20
