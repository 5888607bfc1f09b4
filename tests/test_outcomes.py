"""Tests for distinguishing pending from applied requests without a full outcome log scan."""

import random
from unittest import mock

import pytest

from tenderlake.sources.outcomes import OutcomeLog
from tenderlake.sources.table import Table
from tests.support import make_input_df, make_request

OUTCOME_LOG = OutcomeLog("outcomes", ["request_id"])


def requests(spark, minutes_by_id):
    """Build a request log from an ID-to-minute mapping, with every row duplicated."""
    rows = [
        make_request(request_id, "a", minute=minute)
        for request_id, minute in minutes_by_id.items()
    ]
    return make_input_df(spark, "notice_deletions", rows * 2)


def write(table, minutes_by_id):
    with table.appending(keep_empty=True) as draft:
        OUTCOME_LOG.write(draft, requests(table.spark, minutes_by_id).distinct())


def pending(table, minutes_by_id):
    """Return the pending request IDs and the outcome log version numbers read to find them."""
    with mock.patch.object(table, "read_log", wraps=table.read_log) as read_log_spy:
        pending_df = OUTCOME_LOG.pending(table, requests(table.spark, minutes_by_id))
    versions_read = sorted(
        v.number
        for call in read_log_spy.call_args_list
        for v in call.kwargs["versions"]
    )
    return (
        None if pending_df is None else {row.request_id for row in pending_df.collect()}
    ), versions_read


def build_identity_mapping(ids):
    return {request_id: request_id for request_id in ids}


@pytest.fixture(scope="module")
def logged(spark):
    """Return a table with five logged runs of even IDs, starting at 0, 10, 20, 30 and 40."""
    table = Table.scratch(spark, "outcomes")
    for start_id in range(0, 50, 10):
        write(table, build_identity_mapping(range(start_id, start_id + 10, 2)))
    return table


@pytest.mark.parametrize(
    "ids, expected, opened",
    [
        ([50, 51], {50, 51}, []),
        ([12, 13, 60], {13, 60}, [2]),
        ([18, 20], None, [2, 3]),
        ([19], {19}, []),
        ([], None, []),
        (range(0, 50, 2), None, []),
        (range(30, 56, 2), {50, 52, 54}, []),
        ([*range(30, 50, 2), 31], {31}, [4, 5]),
    ],
)
def test_pending_reads_only_versions_overlapping_requests(
    logged, ids, expected, opened
):
    assert pending(logged, build_identity_mapping(ids)) == (expected, opened)


def test_pending_skips_metadata_of_older_versions(spark, logged):
    reopened_table = Table(spark, logged.path)
    assert pending(reopened_table, build_identity_mapping([42, 43])) == ({43}, [5])
    assert min(reopened_table._known) == 4


def test_requests_match_on_id_only_and_null_ids_are_always_pending(logged):
    assert pending(
        logged, build_identity_mapping(range(40, 50, 2)) | {12: 99, None: 1}
    )[0] == {None}


def test_restart_with_out_of_order_ids_reads_no_outcomes(table):
    rng = random.Random(1)
    minutes_by_id = dict(zip(rng.sample(range(100), 30), range(30)))
    for run in range(2):
        write(
            table,
            {i: minute for i, minute in minutes_by_id.items() if minute // 10 == run},
        )
        write(table, {})
    assert pending(table, minutes_by_id) == (
        {i for i, minute in minutes_by_id.items() if minute >= 20},
        [],
    )
    for _ in range(4):
        sample = {i: minutes_by_id[i] for i in rng.sample(sorted(minutes_by_id), 20)}
        assert pending(table, sample)[0] == {
            i for i, minute in sample.items() if minute >= 20
        }
