"""Compactions and nightly runs after the first write only affected keys and match a full rewrite."""

import random
from unittest import mock

import pytest

from tenderlake.plans import changes, collection, following, merges, nightly
from tenderlake.plans.compaction import KEYLESS, CompactionPlan
from tenderlake.schemas import KEY, STATUS
from tenderlake.session import configured
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.table import Table, WriteConflict
from tests.brute_force import normalize_documents
from tests.support import (
    LARGE_SCALE_CONF,
    make_document,
    count_files_read,
    make_input_df,
    page,
    capture_physical_plans,
    make_request,
    collect_rows,
    get_operators_above_scan,
)

STORED = [make_document(n, f"k{n // 2}", **{STATUS: f"s{n}"}) for n in range(2, 202)]


def make_bucketed_table(spark):
    """Create a table of 100 deduplicated notices in 10 buckets."""
    notices = Table.scratch(
        spark, "notices", make_input_df(spark, "stored_notices", STORED)
    )
    with configured(spark, {"spark.tenderlake.rowsPerTask": "20"}):
        assert merges.compact(notices) == {"rows": 100, "removed": 100, "keyless": 0}
    return notices


@pytest.fixture
def notices(spark):
    return make_bucketed_table(spark)


def make_pages_df(spark, keys):
    records = [{KEY: key, STATUS: f"landed {n}"} for n, key in enumerate(keys)]
    return make_input_df(spark, "notice_pages", [page(1, records)])


def make_nightly_inputs(spark, incoming_keys=(), patched_keys=(), deleted_keys=()):
    patches = [
        make_request(n, key, {STATUS: "patched", "nota": n})
        for n, key in enumerate(patched_keys)
    ]
    return (
        make_pages_df(spark, incoming_keys),
        make_input_df(spark, "notice_patches", patches),
        make_input_df(
            spark,
            "notice_deletions",
            [make_request(n, key) for n, key in enumerate(deleted_keys)],
        ),
    )


def test_compaction_writes_only_duplicate_keys_and_quarantines_null_keys(
    spark, notices
):
    with configured(spark, LARGE_SCALE_CONF):
        collection.insert_notices(
            notices, make_pages_df(spark, ["new", None, "x", "x", *["k7"] * 50])
        )
        assert merges.compact(notices) == {"rows": 102, "removed": 2, "keyless": 1}
    assert notices.latest().counts["rows"] == notices.latest().counts["retired"] == 2
    actual = (
        merges.with_removed_counts(notices)
        .select(KEY, "doc_id", STATUS, "n_removed")
        .collect()
    )
    unchanged = [(f"k{n}", 2 * n, f"s{2 * n + 1}", 0) for n in range(1, 101) if n != 7]
    changed = [
        ("k7", 14, "landed 53", 50),
        ("new", 202, "landed 0", 0),
        ("x", 204, "landed 3", 1),
    ]
    assert sorted(actual) == sorted(unchanged + changed)
    assert [row.doc_id for row in notices.read_log(KEYLESS).collect()] == [203]

    removed = following.changes_since(notices, 2).removed.collect()
    assert sorted(row.doc_id for row in removed) == [14, *range(203, 256)]
    collection.insert_notices(notices, make_pages_df(spark, [None]))
    assert [row.doc_id for row in collection.find(notices, {KEY: None}).collect()] == [
        256
    ]
    assert (
        collection.open_keyed_table(notices).marks["rows"]
        == collection.open_keyed_table(notices).fold()
        == 103
    )


def test_single_duplicate_reads_one_bucket_and_rewrite_forces_full_compaction(
    spark, notices
):
    collection.insert_notices(notices, make_pages_df(spark, ["k3", "new"]))
    documents_df = CompactionPlan(collection.open_keyed_table(notices)).documents
    assert count_files_read(documents_df) == documents_df.count() == 2
    collection.open_keyed_table(notices).fold()
    assert CompactionPlan(collection.open_keyed_table(notices)).is_whole
    assert merges.compact(notices) == {"rows": 101, "removed": 1, "keyless": 0}


def test_insert_during_compaction_is_not_marked_as_compacted(spark, notices):
    def insert(*_):
        collection.insert_notices(
            Table(spark, notices.path), make_pages_df(spark, ["k3"])
        )

    with mock.patch.object(merges, "require_unique", insert), pytest.raises(
        WriteConflict
    ):
        merges.compact(notices)
    assert merges.compact(notices) == {"rows": 100, "removed": 1, "keyless": 0}


def test_incremental_nightly_run_writes_only_affected_keys_and_matches_full_rewrite(
    spark, notices, table
):
    rng = random.Random(5)
    keys = [None, *(f"k{n}" for n in range(90, 110))]
    inputs = make_nightly_inputs(spark, *(rng.choices(keys, k=n) for n in (10, 10, 5)))
    rewritten = make_bucketed_table(spark)
    following.follow_refined(notices, table)
    for raw_table in (notices, rewritten):
        collection.insert_notices(raw_table, make_pages_df(spark, ["k1", None, "k95"]))

    with mock.patch.object(table, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        nightly.run_nightly("tuesday", notices, table, *inputs)
    stages = nightly.run_nightly("tuesday", notices, table, *inputs)
    assert nightly.run_nightly("tuesday", notices, table, *inputs) == stages
    assert all(0 < target.latest().counts["rows"] <= 21 for target in (notices, table))

    with mock.patch.object(KeyedTable, "is_due_to_fold", True):
        nightly.run_nightly(
            "tuesday", rewritten, Table.scratch(spark, "refined"), *inputs
        )
    expected = collect_rows(rewritten.read())
    assert rewritten.latest().counts["rows"] == len(expected)
    assert normalize_documents(collect_rows(notices.read())) == normalize_documents(
        expected
    )
    assert stages["raw"]["rows"] == stages["refined"]["rows"] == len(expected)
    refined_df = merges.latest_refined(rewritten.read())
    assert sorted(table.read().collect()) == sorted(refined_df.collect())


def test_nightly_run_parses_patch_fields_once(spark, notices, table):
    inputs = make_nightly_inputs(spark, ["new"], ["k3"], ["k4"])
    plans = capture_physical_plans(
        lambda: nightly.run_nightly("monday", notices, table, *inputs)
    )
    assert sum("_member#" in plan for plan in plans) == 1
    assert [row.id for row in table.read().where("status = 'patched'").collect()] == [
        "k3"
    ]


def test_documents_are_not_shuffled_when_counts_are_too_large_to_broadcast(
    spark, notices
):
    with configured(spark, LARGE_SCALE_CONF):
        documents_df = merges.with_removed_counts(notices)
        [plan] = capture_physical_plans(lambda: documents_df.collect())
        [operators] = get_operators_above_scan(plan, "part=rows")
        assert "Exchange" not in operators
        assert [row.n_removed for row in documents_df.collect()] == [1] * 100


def test_small_table_is_split_into_multiple_buckets_for_parallelism(spark, table):
    df = spark.range(100_000).selectExpr("CAST(id AS string) AS key")
    assert KeyedTable(table, "key", df.schema).replace(df) == 100_000
    assert table.latest().buckets.count == 4
