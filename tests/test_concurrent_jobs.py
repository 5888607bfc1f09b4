"""Optimistic concurrency: a job commits only if the version it read is still the latest."""

from unittest import mock

import pytest

from tenderlake.plans import changes, collection, journal, loads, merges
from tenderlake.schemas import KEY
from tenderlake.sources.table import Table, WriteConflict, retry_on_conflict
from tests.support import make_document, make_input_df, page, make_request


def inject_concurrent_commit(concurrent_job):
    """Return a patch that runs ``concurrent_job`` once, between a job's read and its write."""
    original_drafting = Table._drafting
    pending_jobs = [concurrent_job]

    def draft_after_concurrent_commit(*args, **kwargs):
        if pending_jobs:
            pending_jobs.pop()()
        return original_drafting(*args, **kwargs)

    return mock.patch.object(Table, "_drafting", draft_after_concurrent_commit)


def make_pages_df(spark, key):
    return make_input_df(spark, "notice_pages", [page(1, [{KEY: key}])])


def collect_ids_and_keys(table):
    return sorted((row.doc_id, row[KEY]) for row in table.read().collect())


@pytest.fixture
def notices(spark, table):
    df = make_input_df(
        spark, "stored_notices", [make_document(1, "a"), make_document(2, "a")]
    )
    collection.open_keyed_table(table, create=True).replace(df)
    return table


def apply_pages(table, pages):
    empty_logs = (
        make_input_df(table.spark, name, [])
        for name in ("notice_patches", "notice_deletions")
    )
    return journal.apply_events(table, pages, *empty_logs)


@pytest.mark.parametrize(
    "job", [merges.merge_raw, collection.insert_notices, apply_pages]
)
def test_concurrent_writers_assign_unique_ids(spark, notices, job):
    def insert():
        collection.insert_notices(Table(spark, notices.path), make_pages_df(spark, "c"))

    job_spy = mock.Mock(side_effect=lambda: job(notices, make_pages_df(spark, "b")))
    with inject_concurrent_commit(insert):
        retry_on_conflict(job_spy, retries=1)
    assert job_spy.call_count == 2
    assert collect_ids_and_keys(notices) == [(1, "a"), (2, "a"), (3, "c"), (4, "b")]


@pytest.mark.parametrize("other_id, removed", [(2, [(1, 2), (2, 1)]), (1, [(1, 1)])])
def test_concurrent_deletions_process_each_document_and_request_at_most_once(
    spark, notices, other_id, removed
):
    def delete(request_id):
        deletions_df = make_input_df(
            spark, "notice_deletions", [make_request(request_id, "a")]
        )
        return changes.apply_deletions(Table(spark, notices.path), deletions_df)

    with inject_concurrent_commit(lambda: delete(other_id)), pytest.raises(
        WriteConflict
    ):
        delete(1)
    assert collect_ids_and_keys(notices) == [(2, "a")]
    delete(1)
    outcomes_df = notices.read_log(changes.DELETION_LOG.part).select(
        "request_id", "doc_id"
    )
    assert sorted(map(tuple, outcomes_df.collect())) == removed


def test_concurrent_backfills_load_each_page_once(spark, table):
    def backfill():
        return loads.backfill_refined(
            make_pages_df(spark, "a"), Table(spark, table.path), 10
        )

    with inject_concurrent_commit(backfill):
        assert retry_on_conflict(backfill, retries=1) == []
    assert table.read().count() == 1


def test_pinned_table_sees_only_its_own_later_writes(spark, table):
    table.append(spark.range(1))
    pinned = table.pinned()
    pinned.append(spark.range(2))
    table.append(spark.range(4))
    assert (pinned.read().count(), table.read().count()) == (3, 7)
    with pytest.raises(WriteConflict):
        retry_on_conflict(lambda: pinned.replace(pinned.read()), retries=2)
    assert table.read().count() == 7


def test_adding_ids_from_stale_version_raises_write_conflict(spark, notices):
    stale_table = collection.open_keyed_table(notices)
    collection.insert_notices(notices, make_pages_df(spark, "c"))
    with pytest.raises(WriteConflict), notices.appending() as draft:
        stale_table.add(
            draft,
            make_input_df(
                spark,
                "stored_notices",
                [make_document(stale_table.marks["doc_id"] + 1, "b")],
            ),
        )


def test_concurrent_idempotent_inserts_write_once_and_return_same_ids(spark, notices):
    def insert_batch():
        return collection.insert_idempotent(
            Table(spark, notices.path), make_pages_df(spark, "b"), "monday"
        )

    with inject_concurrent_commit(insert_batch):
        assert retry_on_conflict(insert_batch, retries=1).collect() == [(1, 0, 3, "b")]
    assert collect_ids_and_keys(notices) == [(1, "a"), (2, "a"), (3, "b")]


def test_insert_stays_idempotent_after_its_documents_are_deleted(spark, notices):
    receipts = collection.insert_idempotent(
        notices, make_pages_df(spark, "b"), "monday"
    ).collect()
    collection.open_keyed_table(notices).replace(notices.read().limit(0))
    assert (
        collection.insert_idempotent(
            notices, make_pages_df(spark, "b"), "monday"
        ).collect()
        == receipts
    )
    assert (
        collection.insert_idempotent(
            notices, make_pages_df(spark, "b").limit(0), "empty"
        ).collect()
        == []
    )
    assert collect_ids_and_keys(notices) == []
    with pytest.raises(ValueError, match="label"):
        collection.insert_idempotent(notices, make_pages_df(spark, "b"), "")
