"""Tests for interleaved inserts, updates and deletes. Malformed requests and pages are synthetic."""

from unittest import mock

import pytest

from tenderlake import schemas
from tenderlake.plans import changes, collection, journal
from tenderlake.schemas import KEY, STATUS
from tenderlake.sources.landed import read_table
from tenderlake.sources.outcomes import OutcomeLog
from tenderlake.sources.table import Table
from tests import brute_force
from tests.brute_force import normalize_documents
from tests.support import (
    assert_same_rows,
    make_document,
    make_input_df,
    page,
    capture_physical_plans,
    make_request,
    collect_rows,
    read_table_rows,
)

INPUT_TABLES = ["notice_pages", "notice_patches", "notice_deletions"]
TRACKED_FIELDS = [STATUS, schemas.AGENCY_NAME, schemas.DISPUTE_MODE]


def extract_watched_fields(notice):
    if notice is None:
        return None
    flattened = notice | (notice["orgaoEntidade"] or {})
    return {
        leaf: flattened.get(leaf)
        for leaf in (path.rpartition(".")[2] for path in TRACKED_FIELDS)
    }


def normalize_without_load_metadata(documents):
    return normalize_documents(
        [{**row, "batch_id": None, "ingested_at": None} for row in documents]
    )


@pytest.mark.parametrize("n_increments", [1, 2])
def test_journal_and_documents_match_sequential_replay_regardless_of_increment_boundaries(
    spark, awkward_dir, tmp_path, n_increments
):
    table = Table(
        spark, str(tmp_path), read_table(spark, awkward_dir, "stored_notices")
    )
    events = [read_table(spark, awkward_dir, name) for name in INPUT_TABLES]
    counts = journal.apply_events(
        table, *events, min_increments=n_increments, watched=TRACKED_FIELDS
    )
    expected_changes, expected_documents = brute_force.replay_events(
        *(
            read_table_rows(awkward_dir, name)
            for name in ["stored_notices", *INPUT_TABLES]
        )
    )
    assert len(counts) == n_increments and counts[-1]["rows"] == len(expected_documents)
    assert normalize_without_load_metadata(
        collect_rows(table.read())
    ) == normalize_without_load_metadata(expected_documents)
    expected_entries = [
        change
        | {side: extract_watched_fields(change[side]) for side in ("before", "after")}
        | {"doc_id": (change["before"] or change["after"])["doc_id"]}
        for change in expected_changes
    ]
    assert_same_rows(
        collect_rows(journal.read_journal(table).select(*expected_entries[0])),
        expected_entries,
    )


def test_restart_resumes_after_last_committed_increment(spark, table):
    stored = [
        make_document(1, "a", **{STATUS: "stored"}),
        *(make_document(n, f"k{n}") for n in range(2, 50)),
    ]
    collection.open_keyed_table(table, create=True).replace(
        make_input_df(spark, "stored_notices", stored)
    )
    input_rows = [
        [
            page(1, [{KEY: "a", STATUS: "landed"}, 7, {}], minute=3),
            page(2, [], 3, payload="{"),
        ],
        [
            make_request(2, "a", {STATUS: "lost"}, minute=2),
            make_request(1, "a", {STATUS: "new"}, minute=3),
            make_request(3, "a", "[]", minute=9),
        ],
        [make_request(n, "a", minute=1 if n > 5 else 9) for n in range(7, 0, -1)],
    ]
    events = [
        make_input_df(spark, name, rows) for name, rows in zip(INPUT_TABLES, input_rows)
    ]
    original_publish = Table.publish

    def fail_second_increment(self, draft):
        if draft.number == 3:
            raise OSError("made-up failure")
        original_publish(self, draft)

    with mock.patch.object(Table, "publish", fail_second_increment), pytest.raises(
        OSError
    ):
        journal.apply_events(table, *events, per_increment=6)
    [remaining] = collection.find(table, {KEY: "a"}).collect()
    assert (remaining.doc_id, remaining[STATUS]) == (50, "new")
    assert (table.latest().counts["rows"], table.latest().counts["retired"]) == (2, 1)
    load_metadata_df = (
        table.read().where("doc_id >= 50").select("batch_id", "ingested_at")
    )
    assert load_metadata_df.distinct().count() == 1

    with mock.patch.object(OutcomeLog, "read", side_effect=AssertionError):
        [counts] = journal.apply_events(table, *events)
        assert journal.apply_events(table, *events) == []
        assert changes.apply_deletions(table, events[2]) == {}
    assert [counts[name] for name in ("removed", "not_removed", "invalid", "rows")] == [
        1,
        4,
        1,
        49,
    ]
    journal_df = journal.read_journal(table).select(
        "increment",
        "action",
        "source_id",
        "doc_id",
        f"before.{STATUS}",
        f"after.{STATUS}",
    )
    assert sorted(map(tuple, journal_df.collect())) == [
        (2, "delete", 6, 1, "stored", None),
        (2, "insert", 1, 50, None, "landed"),
        (2, "insert", 1, 51, None, None),
        (2, "update", 1, 50, "landed", "new"),
        (3, "delete", 1, 50, "new", None),
    ]
    assert [journal.read_journal(table, after).count() for after in (2, 3)] == [1, 0]
    assert journal.read_journal(table, 3).dtypes == journal.read_journal(table).dtypes
    assert sorted(
        (r.source, r.source_id, r.reason) for r in table.rejects().collect()
    ) == [
        ("notice_pages", 1, "not_an_object"),
        ("notice_pages", 2, "bad_json"),
        ("notice_patches", 3, "not_an_object"),
    ]


@pytest.mark.parametrize(
    "wrong", [{"per_increment": 0}, {"watched": [KEY]}, {"watched": ["srp"]}]
)
def test_rejects_invalid_parameters(spark, table, wrong):
    with pytest.raises(ValueError):
        journal.apply_events(
            table, *(make_input_df(spark, name, []) for name in INPUT_TABLES), **wrong
        )


def test_patch_fields_are_parsed_once(spark, table):
    input_rows = [
        [page(1, [{KEY: "a"}])],
        [make_request(1, "a", {STATUS: "new", KEY: "b"})],
        [],
    ]
    events = [
        make_input_df(spark, name, rows) for name, rows in zip(INPUT_TABLES, input_rows)
    ]
    plans = capture_physical_plans(lambda: journal.apply_events(table, *events))
    assert sum("_member#" in plan for plan in plans) == 1
    assert [row[STATUS] for row in table.read().collect()] == ["new"]
    assert [row.reason for row in table.rejects().collect()] == ["key_is_fixed"]
