"""Derived tables synced incrementally from the collection's changes match a full rebuild."""

import re
from unittest import mock

import pytest

from tenderlake import cli
from tenderlake.operators.filters import NoticeSearch, search_notices
from tenderlake.plans import changes, collection, date_search, following, merges
from tenderlake.schemas import KEY, MODALITY, PUBLISHED, STATUS
from tenderlake.sources.table import Table
from tests.support import (
    make_document,
    count_files_read,
    make_input_df,
    page,
    get_formatted_plan,
    make_request,
)

FULL_YEAR_SEARCH = NoticeSearch("20250101", "20251231", modality=6)
KEY_AND_DATE_BY_DOC_ID = {
    1: ("moved", "2025-01-10"),
    2: ("twice", "2025-02-10"),
    3: ("twice", "2025-02-11"),
    4: ("gone", "2025-03-10"),
    5: ("still", "2025-04-10"),
    6: (None, "2025-04-11"),
    7: ("undated", None),
    8: ("same", "2025-05-10"),
}
STORED = [
    make_document(n, key, **{PUBLISHED: day, MODALITY: 6})
    for n, (key, day) in KEY_AND_DATE_BY_DOC_ID.items()
]
LANDED = [{KEY: key, PUBLISHED: "2025-07-10", MODALITY: 6} for key in ("new", "brief")]
PATCHES = [
    make_request(1, "moved", {PUBLISHED: "2025-06-10", "nota": 1}),
    make_request(2, "undated", {PUBLISHED: "2025-06-11"}),
    make_request(3, "same", {MODALITY: 6}),
    make_request(4, "new", {STATUS: "Suspensa"}),
]
DELETIONS = [make_request(n, key) for n, key in enumerate(["twice", "gone", "brief"])]


def make_bucketed_table(spark, rows):
    notices = Table.scratch(
        spark, "notices", make_input_df(spark, "stored_notices", rows)
    )
    collection.open_keyed_table(notices).fold(min_buckets=16)
    return notices


@pytest.fixture(scope="module")
def behind(spark):
    """Return the collection plus month-partitioned and refined tables two versions behind it."""
    notices = make_bucketed_table(spark, STORED)
    dated = Table.scratch(spark, "dated")
    refined = Table.scratch(spark, "refined")
    # This landed record shares its source_id with a document that is deleted below.
    colliding_record = {KEY: "gone", PUBLISHED: "2025-03-10", MODALITY: 6}
    date_search.append_landed(
        make_input_df(spark, "notice_pages", [page(4, [colliding_record])]), dated
    )
    date_search.sync_from_collection(notices, dated)
    following.follow_refined(notices, refined)
    collection.insert_notices(
        notices, make_input_df(spark, "notice_pages", [page(1, LANDED)])
    )
    change_logs = make_input_df(spark, "notice_patches", PATCHES), make_input_df(
        spark, "notice_deletions", DELETIONS
    )
    changes.apply_change_log(notices, *change_logs)
    return notices, dated, refined


def assert_same_search_results(notices, dated):
    matches_df = date_search.find_matches(dated, FULL_YEAR_SEARCH)
    assert matches_df.where("source = 'landed'").count() == 1
    stored_df = matches_df.where("source = 'stored'").drop("source", "pos")
    expected_df = search_notices(notices.read(), FULL_YEAR_SEARCH).select(
        "doc_id", *stored_df.columns[1:]
    )
    assert sorted(stored_df.collect()) == sorted(expected_df.collect())


def test_multiple_commits_yield_one_net_change_per_document(behind):
    net_changes = following.changes_since(behind[0], 1).per_document().collect()
    assert sorted(row[:4] for row in net_changes) == [
        (1, "moved", "updated", [PUBLISHED, "extra_json"]),
        (2, "twice", "deleted", None),
        (4, "gone", "deleted", None),
        (7, "undated", "updated", [PUBLISHED]),
        (9, "new", "inserted", None),
    ]
    assert [row.after[STATUS] for row in net_changes if row.doc_id == 9] == ["Suspensa"]
    assert following.changes_since(behind[0], 3).per_document().collect() == []
    with pytest.raises(ValueError, match="no version 4"):
        following.changes_since(behind[0], 4)


def test_date_search_syncs_and_reads_tombstones_only_for_searched_months(behind):
    notices, dated, _ = behind
    assert date_search.sync_from_collection(notices, dated) == {
        "rows": 4,
        "withdrawn": 5,
    }
    assert date_search.sync_from_collection(notices, dated) == {}
    assert_same_search_results(notices, dated)

    february_df = date_search.find_matches(
        dated, NoticeSearch("20250201", "20250228", modality=6)
    )
    partitions = {
        re.search(r"part=(\w+)/\w+=([^/]+)", f).groups()
        for f in february_df.inputFiles()
    }
    assert partitions == {("rows", "2025-02"), ("withdrawn", "2025-02")}
    april_df = date_search.find_matches(
        dated, NoticeSearch("20250401", "20250430", modality=6)
    )
    assert "Join" not in get_formatted_plan(april_df)
    assert [
        row.source_id
        for row in date_search.search_page(dated, FULL_YEAR_SEARCH, size=1).collect()
    ] == [3]

    date_search.compact_month_partitions(dated, max_appends=1)
    assert "Join" not in get_formatted_plan(
        date_search.find_matches(dated, FULL_YEAR_SEARCH)
    )
    assert_same_search_results(notices, dated)
    with pytest.raises(ValueError, match="following"):
        date_search.append_stored(notices.read(), dated)


def test_refined_sync_applies_changes_exactly_once_after_failed_run(behind):
    notices, _, refined = behind
    with mock.patch.object(Table, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        following.follow_refined(notices, refined)
    counts = following.follow_refined(notices, refined)
    assert counts == {"rows": 6, "inserted": 1, "updated": 2, "deleted": 1}
    assert refined.latest().counts["rows"] == 3
    assert following.follow_refined(notices, refined) == {}
    expected_df = merges.latest_refined(notices.read())
    assert sorted(refined.read().collect()) == sorted(expected_df.collect())


def test_single_deletion_reads_one_bucket_and_rewrite_adds_no_changes(spark):
    notices = make_bucketed_table(spark, STORED)
    changes.apply_deletions(
        notices, make_input_df(spark, "notice_deletions", [make_request(1, "gone")])
    )
    assert count_files_read(following.changes_since(notices, 1).removed) == 1
    collection.open_keyed_table(notices).fold()
    net_changes_df = following.changes_since(notices, 1).per_document()
    assert [row[:3] for row in net_changes_df.collect()] == [(4, "gone", "deleted")]


@pytest.mark.parametrize("job", ["follow-dates", "follow-refined"])
def test_different_or_overwritten_source_triggers_full_refresh(spark, table, job):
    other_source = make_bucketed_table(spark, STORED[:1])
    for notices, n_rows in (
        (make_bucketed_table(spark, STORED[3:5]), 2),
        (other_source, 1),
    ):
        cli.main([job, notices.path, table.path])
        assert table.read().count() == n_rows
    with pytest.raises(FileNotFoundError):
        cli.main([job, f"{other_source.path}-mistyped", table.path])
    other_source.replace(other_source.read().limit(0))
    cli.main([job, other_source.path, table.path])
    assert table.read().count() == 0
