"""Tests for collection inserts, ID assignment, and bucket pruning in reads and changes."""

import json
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tenderlake.operators.filters import read_documents
from tenderlake.plans import changes, collection, merges, uploads
from tenderlake.schemas import KEY, STATUS, STRING
from tenderlake.session import configured
from tenderlake.sources.landed import read_table
from tenderlake.sources.table import Table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_document,
    count_files_read,
    make_input_df,
    page,
    get_formatted_plan,
    make_request,
    collect_rows,
)


def test_inserted_documents_can_be_found_updated_and_deleted(spark, table):
    record = {KEY: "a", "orgaoEntidade": {"cnpj": "01"}, "lote": {"numero": 3}}
    pages_df = make_input_df(spark, "notice_pages", [page(1, [record, 7, {}])])
    for _ in range(2):
        assert collection.insert_notices(table, pages_df) == {"rows": 2, "rejects": 1}
    matched_df = read_documents(
        table.read(), {"orgaoEntidade.cnpj": "01", "lote.numero": 3}
    )
    assert sorted((row.doc_id, row.batch_id) for row in matched_df.collect()) == [
        (1, 1),
        (3, 2),
    ]

    changes.apply_deletions(
        table, make_input_df(spark, "notice_deletions", [make_request(1, "a")])
    )
    patch = {"orgaoEntidade.razaoSocial": "Novo nome", "lote.nota": None}
    changes.apply_updates(
        table, make_input_df(spark, "notice_patches", [make_request(1, "a", patch)])
    )
    [remaining] = read_documents(table.read(), {KEY: "a"}).collect()
    assert (remaining.doc_id, tuple(remaining.orgaoEntidade)) == (
        3,
        ("01", "Novo nome"),
    )
    assert json.loads(remaining.extra_json) == {"lote": {"numero": 3, "nota": None}}


def test_uploads_for_target_collection_are_inserted_in_arrival_order(spark, table):
    upload_specs = [
        ("c", 2, {KEY: "a"}),
        ("c", 1, [{KEY: "b"}, 7]),
        ("C", 0, {KEY: "elsewhere"}),
    ]
    rows = [
        {
            "upload_id": n,
            "received_at": timestamp_at(minute),
            "db_name": "d",
            "collection_name": name,
            "payload": json.dumps(payload),
        }
        for n, (name, minute, payload) in enumerate(upload_specs)
    ]
    uploads.insert_uploads(
        table, make_input_df(spark, "upload_payloads", rows), "d", "c"
    )
    assert {row.doc_id: row[KEY] for row in table.read().collect()} == {1: "b", 2: "a"}
    assert [tuple(row)[:3] for row in table.rejects().collect()] == [
        ("upload_payloads", 1, 1)
    ]
    assert (
        changes.apply_deletions(
            table, make_input_df(spark, "notice_deletions", [make_request(1, "b")])
        )["rows"]
        == 1
    )


def get_input_dirs(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


@pytest.fixture
def bucketed(spark, table):
    """Yield a table with 60 documents in 6 buckets."""
    with configured(spark, {"spark.tenderlake.rowsPerTask": "10"}):
        rows = [make_document(n, f"k{n}") for n in range(1, 61)]
        collection.open_keyed_table(table, create=True).replace(
            make_input_df(spark, "stored_notices", rows)
        )
        yield table


def test_key_lookup_scans_one_bucket_and_returns_all_duplicates(
    spark, crowded, awkward_dir, table
):
    stored_df = read_table(spark, awkward_dir, "stored_notices")
    assert (
        collection.open_keyed_table(table, create=True).replace(stored_df)
        == stored_df.count()
    )
    for key in ["00900100000180-1-000000000/2024", "", "a", "unknown"]:
        for matched_df in (
            collection.find(table, {KEY: key}),
            table.read().where(col(KEY) == key),
        ):
            assert_same_rows(
                collect_rows(matched_df), collect_rows(stored_df.where(col(KEY) == key))
            )
        assert count_files_read(collection.find(table, {KEY: key})) <= 1
    assert count_files_read(table.read()) > 20


@pytest.mark.parametrize("job, n_left", [("update", 60), ("delete", 59), ("merge", 60)])
def test_single_key_change_writes_at_most_one_document(spark, bucketed, job, n_left):
    def run_job(key):
        if job == "merge":
            pages_df = make_input_df(
                spark, "notice_pages", [page(1, [{KEY: key, STATUS: "new"}])]
            )
            return merges.merge_raw(bucketed, pages_df)
        if job == "update":
            patches_df = make_input_df(
                spark, "notice_patches", [make_request(1, key, {STATUS: "new"})]
            )
            return changes.apply_updates(bucketed, patches_df)
        return changes.apply_deletions(
            bucketed, make_input_df(spark, "notice_deletions", [make_request(1, key)])
        )

    rows_before = collect_rows(bucketed.read())
    files_before = set(bucketed.read().inputFiles())
    with mock.patch.object(bucketed, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_job("k7")
    assert_same_rows(collect_rows(Table(spark, bucketed.path).read()), rows_before)

    assert run_job("k7")["rows"] == n_left
    result_df = bucketed.read()
    assert len(files_before) == 6 and files_before <= set(result_df.inputFiles())
    write_counts = bucketed.latest().counts
    assert (write_counts.get("rows", 0), write_counts["retired"]) == (
        job != "delete",
        1,
    )
    updated_rows = [
        row | {STATUS: "new"}
        for row in rows_before
        if row[KEY] == "k7" and job != "delete"
    ]
    expected = [row for row in rows_before if row[KEY] != "k7"] + updated_rows
    assert_same_rows(
        collect_rows(result_df.drop("extra_json")),
        [
            {name: v for name, v in row.items() if name != "extra_json"}
            for row in expected
        ],
    )


def test_unmatched_deletion_writes_no_rows(spark, bucketed):
    dirs_before = get_input_dirs(bucketed.read())
    counts = changes.apply_deletions(
        bucketed, make_input_df(spark, "notice_deletions", [make_request(1, "x")])
    )
    assert (counts["rows"], counts["not_removed"]) == (60, 1)
    assert get_input_dirs(bucketed.read()) == dirs_before


def test_empty_merge_keeps_all_rows(spark, bucketed):
    assert (
        merges.merge_raw(bucketed, make_input_df(spark, "notice_pages", []))["kept"]
        == 60
    )
    assert [row.action for row in merges.with_actions(bucketed).collect()] == [
        "kept"
    ] * 60


def test_next_change_rebuckets_table_after_growth(spark, bucketed):
    records = [{KEY: f"new{n}"} for n in range(200)]
    collection.insert_notices(
        bucketed, make_input_df(spark, "notice_pages", [page(1, records)])
    )
    assert collection.open_keyed_table(bucketed).buckets.count == 6
    changes.apply_deletions(
        bucketed, make_input_df(spark, "notice_deletions", [make_request(1, "new5")])
    )
    assert (
        collection.open_keyed_table(bucketed).buckets.count,
        bucketed.read().count(),
    ) == (26, 259)


def test_deleted_document_ids_are_not_reused(spark, tmp_path):
    initial_df = make_input_df(
        spark, "stored_notices", [make_document(1, "a"), make_document(2, "b")]
    )
    table = Table(spark, str(tmp_path), initial=initial_df)
    changes.apply_updates(
        table,
        make_input_df(spark, "notice_patches", [make_request(1, "b", {STATUS: "x"})]),
    )
    for n, key in enumerate("bc"):
        changes.apply_deletions(
            table, make_input_df(spark, "notice_deletions", [make_request(n, key)])
        )
        collection.insert_notices(
            table, make_input_df(spark, "notice_pages", [page(1, [{KEY: "c"}])])
        )
    rows = changes.with_patch_counts(table).collect()
    assert sorted((row.doc_id, row.batch_id, row.n_patches) for row in rows) == [
        (1, 1, 0),
        (4, 3, 0),
    ]


LONG_NUMBER = "1234567890123456789012345678901234567890123"


@pytest.mark.parametrize("job", [collection.insert_notices, merges.merge_raw])
def test_numbers_exceeding_spark_types_are_stored_and_patched_verbatim(
    spark, table, job
):
    json_fields = (
        f'"n":{LONG_NUMBER},"far":1e400,"unidadeOrgao":{{"n":0.{LONG_NUMBER}}}'
    )
    payload = f'{{"data":[{{"{KEY}":"a",{json_fields}}}]}}'
    job(table, make_input_df(spark, "notice_pages", [page(1, [], payload=payload)]))
    assert table.read().first().extra_json == f"{{{json_fields}}}"
    patch = make_request(1, "a", f'{{"x":1, "lote.n": -{LONG_NUMBER}, "x":[1E-400]}}')
    changes.apply_updates(table, make_input_df(spark, "notice_patches", [patch]))
    assert (
        table.read().first().extra_json
        == f'{{{json_fields},"lote":{{"n":-{LONG_NUMBER}}},"x":[1E-400]}}'
    )


def test_untyped_path_filters_use_stored_variant_column(spark, awkward_dir, table):
    stored_df = read_table(spark, awkward_dir, "stored_notices")
    collection.open_keyed_table(table, create=True).replace(stored_df)
    changes.apply_updates(table, read_table(spark, awkward_dir, "notice_patches"))
    for filters in (
        {"srp": True, "amparoLegal.codigo": 18},
        {"amparoLegal.codigo": "18"},
        {"processo": None, "unidadeOrgao.ufSigla": "PE"},
    ):
        matched_df = collection.find(table, filters)
        plan = get_formatted_plan(matched_df)
        assert "parseJson" not in plan and "_members:struct<0:variant" in plan
        assert "parseJson" in get_formatted_plan(
            parsed_df := read_documents(table.read(), filters)
        )
        assert_same_rows(rows := collect_rows(matched_df), collect_rows(parsed_df))
        assert rows


def test_search_covers_initial_and_updated_documents(spark, tmp_path):
    rows = [
        make_document(n, f"k{n}", extra_json='{"lote":{"numero":3}}')
        for n in range(1, 4)
    ]
    table = Table(
        spark, str(tmp_path), initial=make_input_df(spark, "stored_notices", rows)
    )
    patches = [
        make_request(1, "k1", {"lote.numero": 4}),
        make_request(2, "k2", {"nota": "x"}),
    ]
    changes.apply_updates(table, make_input_df(spark, "notice_patches", patches))
    matched_df = collection.find(
        table, {"lote.numero": 3}, limit=5, promoted={"nota": STRING}
    )
    assert [(row.doc_id, row.nota) for row in matched_df.collect()] == [
        (2, "x"),
        (3, None),
    ]
    with pytest.raises(ValueError, match="adopted"):
        Table(spark, table.path).read()
    collection.open_keyed_table(table).fold()
    assert collection.find(Table(spark, table.path), {"lote.numero": 4}).count() == 1
