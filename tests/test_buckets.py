"""Tests that changes to a bucketed collection avoid shuffling stored rows and write only deltas."""

import pytest

from tenderlake.plans import changes, collection, merges
from tenderlake.schemas import DESCRIPTION, KEY, STATUS
from tenderlake.session import configured
from tenderlake.sources import storage
from tenderlake.sources.table import Table
from tests import brute_force
from tests.brute_force import normalize_documents
from tests.support import (
    make_document,
    count_files_read,
    make_input_df,
    page,
    get_formatted_plan,
    capture_physical_plans,
    make_request,
    collect_rows,
    get_operators_above_scan,
)

# The broadcast threshold fits a few keys, but not those of a full change log.
LARGE_TABLE_CONF = {
    "spark.tenderlake.rowsPerTask": "50",
    "spark.tenderlake.broadcastBytes": "4000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
STORED_ROWS_PATTERN = r"/table/version=[^/]*/part=rows"
# Skewed data: one hot key accounts for a third of the rows.
DOCUMENTS = [
    make_document(
        n, f"k{n // 2}" if n < 400 else "hot", **{DESCRIPTION: str(7 ** (900 + n))}
    )
    for n in range(1, 601)
]
KEYS = ["hot", "hot", "unknown", *(f"k{n}" for n in range(0, 200, 2))]
PATCHES = [
    make_request(n, key, {STATUS: "new", "nota": n}, minute=2)
    for n, key in enumerate(KEYS)
]
DELETIONS = [make_request(n, key, minute=1) for n, key in enumerate(KEYS)]


@pytest.fixture
def large(spark, table):
    with configured(spark, LARGE_TABLE_CONF):
        collection.open_keyed_table(table, create=True).replace(
            make_input_df(spark, "stored_notices", DOCUMENTS)
        )
        assert table.latest().buckets.count == 12
        assert len(table.latest().parts["rows"]["crowded"]) == 1
        yield table


def assert_no_table_shuffle(job):
    scans = [
        ops
        for plan in capture_physical_plans(job)
        for ops in get_operators_above_scan(plan, STORED_ROWS_PATTERN)
    ]
    hash_join_scans = [ops for ops in scans if "ShuffledHashJoin" in ops]
    assert (
        hash_join_scans
        and [" ".join(ops) for ops in hash_join_scans if "Exchange" in ops] == []
    )
    # The skewed bucket is read in splits, each aggregated or limited before any exchange.
    for ops in scans:
        _, exchange, below_exchange = " ".join(ops).rpartition("Exchange")
        assert (
            not exchange or "Aggregate" in below_exchange or "Limit" in below_exchange
        )


def test_deletions_and_updates_across_all_buckets_avoid_table_shuffle(spark, large):
    initial_size = storage.size_in_bytes(spark, large.latest().path)
    deletions_df = make_input_df(spark, "notice_deletions", DELETIONS)
    assert_no_table_shuffle(lambda: changes.apply_deletions(large, deletions_df))
    assert large.latest().counts == {"retired": 101, "deletion_outcomes": 103}
    assert storage.size_in_bytes(spark, large.latest().path) < initial_size / 20

    assert_no_table_shuffle(
        lambda: changes.apply_updates(
            large, make_input_df(spark, "notice_patches", PATCHES)
        )
    )
    assert large.latest().counts["rows"] == 100
    expected = normalize_documents(
        brute_force.replay_requests(
            collect_rows(large.version(1).read()), PATCHES, DELETIONS
        )
    )
    assert_no_table_shuffle(lambda: large.read().collect())
    assert (
        normalize_documents(collect_rows(Table(spark, large.path).read())) == expected
    )

    assert_no_table_shuffle(collection.open_keyed_table(large).fold)
    assert large.retired() is None and count_files_read(large.read()) <= 13
    assert normalize_documents(collect_rows(large.read())) == expected


def test_merge_writes_one_tombstone_for_all_duplicates_of_hot_key(spark, large):
    pages_df = make_input_df(
        spark, "notice_pages", [page(1, [{KEY: key, STATUS: "new"} for key in KEYS])]
    )
    for _ in range(2):
        assert_no_table_shuffle(lambda: merges.merge_raw(large, pages_df))
        assert (
            large.latest().counts["rows"] == 102
            and large.latest().counts["retired"] <= 102
        )
    merged = merges.with_actions(large).collect()
    assert len(merged) == collection.open_keyed_table(large).marks["rows"] == 200 + 102
    assert {row.doc_id for row in merged if row[KEY] in ("hot", "k2", "unknown")} == {
        400,
        4,
        601,
    }
    assert {(row.action, row[STATUS]) for row in merged} == {
        ("kept", None),
        ("updated", "new"),
    }


def test_lookup_of_few_keys_prunes_buckets(spark, large):
    keys_df = spark.createDataFrame([("k3",), ("k4",)], "key string")
    matched_df = collection.open_keyed_table(large).holding(keys_df)
    assert 0 < count_files_read(matched_df) <= 2 and matched_df.count() == 4


def test_initial_data_is_bucketed_only_when_change_is_too_large_to_broadcast(
    spark, tmp_path
):
    table = Table(
        spark,
        str(tmp_path / "table"),
        make_input_df(spark, "stored_notices", DOCUMENTS),
    )
    with configured(spark, LARGE_TABLE_CONF):
        changes.apply_deletions(
            table, make_input_df(spark, "notice_deletions", DELETIONS[:2])
        )
        assert table.reads_initial() and table.read().count() == 598
        changes.apply_deletions(
            table, make_input_df(spark, "notice_deletions", DELETIONS)
        )
        assert collection.open_keyed_table(table).buckets.count == 12
        assert Table(spark, table.path).read().count() == 498


def test_unbucketed_appends_are_affected_only_by_later_deletions(spark, large):
    changes.apply_deletions(
        large, make_input_df(spark, "notice_deletions", [make_request(1, "k5")])
    )
    large.append(
        make_input_df(
            spark, "stored_notices", [make_document(0, "k5"), make_document(900, "k5")]
        )
    )
    duplicates = collection.find(large, {KEY: "k5"}).collect()
    assert sorted(row.doc_id for row in duplicates) == [0, 11, 900]
    deletions_df = make_input_df(
        spark, "notice_deletions", [make_request(n, "k5") for n in (2, 3)]
    )
    assert changes.apply_deletions(large, deletions_df)["rows"] == 599
    assert [row.doc_id for row in collection.find(large, {KEY: "k5"}).collect()] == [
        900
    ]
    assert collection.open_keyed_table(large).marks["doc_id"] == 900


def test_keyset_pagination_is_stable_when_earlier_rows_are_deleted(spark, large):
    first_page_ids = [
        row.doc_id for row in collection.find(large, {KEY: "hot"}, 3).collect()
    ]
    changes.apply_deletions(
        large, make_input_df(spark, "notice_deletions", DELETIONS[:2])
    )
    next_page_df = collection.find(large, {KEY: "hot"}, 3, after=max(first_page_ids))
    assert first_page_ids + [row.doc_id for row in next_page_df.collect()] == list(
        range(400, 406)
    )
    assert "GreaterThan(doc_id,402)" in get_formatted_plan(next_page_df)


def test_saved_filters_read_variant_column_instead_of_json_string(spark, table):
    rows = [
        make_document(n, "a", extra_json=f'{{"lote": {{"n": {n % 2}}}}}')
        for n in range(4)
    ]
    collection.open_keyed_table(table, create=True).replace(
        make_input_df(spark, "stored_notices", rows)
    )
    filters_df = make_input_df(
        spark, "saved_filters", [{"filter_id": 7, "filter_json": '{"lote.n": 1}'}]
    )
    matched_df = collection.find_by_saved_filters(table, filters_df)
    assert sorted(matched_df.collect()) == [(7, 1, "a"), (7, 3, "a")]
    assert "_members" in get_formatted_plan(
        matched_df
    ) and "extra_json" not in get_formatted_plan(matched_df)


def test_no_temporary_tables_remain_in_catalog(spark, large):
    large.read().count()
    assert [
        t.name for t in spark.catalog.listTables() if t.name.startswith("tenderlake_")
    ] == []
