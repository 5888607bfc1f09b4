"""Tests for updates, deletions and merges: full results, reports, failure recovery and reruns.

The malformed requests and payloads are synthetic.
"""

import json
from unittest import mock

import pytest

from tenderlake import schemas
from tenderlake.operators.changes import change_outcomes, delete_by_key, update_by_key
from tenderlake.operators.keyed import upsert_by_key
from tenderlake.operators.refine import flatten_universities, refine_notices
from tenderlake.plans import changes, merges, nightly, publishing, quality, universities
from tenderlake.plans.compaction import KEYLESS
from tenderlake.queries import changes as queries
from tenderlake.schemas import KEY, STATUS
from tenderlake.session import configured
from tenderlake.sources.landed import read_table
from tenderlake.sources.table import Table
from tests import brute_force
from tests.brute_force import normalize_documents
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_document,
    make_input_df,
    page,
    make_request,
    collect_rows,
    read_table_rows,
)

CHANGE_LOG_TABLES = ["notice_patches", "notice_deletions"]


@pytest.fixture
def collection(spark, tmp_path):
    def make_collection(rows):
        initial_df = (
            make_input_df(spark, "stored_notices", rows)
            if isinstance(rows, list)
            else rows
        )
        return Table(spark, str(tmp_path / "collection"), initial_df)

    return make_collection


def test_updates_match_sequential_replay_in_every_column(spark, data_dir, collection):
    table = collection(read_table(spark, data_dir, "stored_notices"))
    patches_df = read_table(spark, data_dir, "notice_patches")
    changes.apply_updates(table, patches_df)
    expected = brute_force.replay_requests(
        read_table_rows(data_dir, "stored_notices"),
        read_table_rows(data_dir, "notice_patches"),
        [],
    )
    assert normalize_documents(collect_rows(table.read())) == normalize_documents(
        expected
    )
    assert normalize_documents(
        collect_rows(update_by_key(table.read(), patches_df))
    ) == normalize_documents(expected)


def test_change_log_matches_sequential_replay_in_every_column(
    spark, data_dir, collection
):
    table = collection(read_table(spark, data_dir, "stored_notices"))
    changes.apply_change_log(
        table, *[read_table(spark, data_dir, name) for name in CHANGE_LOG_TABLES]
    )
    expected = brute_force.replay_requests(
        *[
            read_table_rows(data_dir, name)
            for name in ["stored_notices", *CHANGE_LOG_TABLES]
        ]
    )
    assert normalize_documents(collect_rows(table.read())) == normalize_documents(
        expected
    )


def test_medium_and_small_change_set_code_paths_give_same_results(
    spark, awkward_dir, tmp_path
):
    stored_df, pages_df, *change_logs = (
        read_table(spark, awkward_dir, name)
        for name in ["stored_notices", "notice_pages", *CHANGE_LOG_TABLES]
    )

    def run_jobs(name):
        replay_table, nightly_table = (
            Table(spark, f"{tmp_path}/{name}{n}", stored_df) for n in (1, 2)
        )
        changes.apply_change_log(replay_table, *change_logs)
        nightly.run_nightly(
            "n",
            nightly_table,
            Table(spark, f"{tmp_path}/{name}"),
            pages_df,
            *change_logs,
        )
        return [
            normalize_documents(collect_rows(table.read()))
            for table in (replay_table, nightly_table)
        ]

    with configured(
        spark, LARGE_SCALE_CONF | {"spark.tenderlake.broadcastBytes": "9000"}
    ):
        medium_results = run_jobs("medium")
    assert medium_results == run_jobs("small")


def test_update_notices_returns_flattened_rows(spark, awkward_dir):
    expected = brute_force.replay_requests(
        read_table_rows(awkward_dir, "stored_notices"),
        read_table_rows(awkward_dir, "notice_patches"),
        [],
    )
    result_df = queries.update_notices(spark, awkward_dir)
    flattened = [
        row | (row["orgaoEntidade"] or {}) | (row["unidadeOrgao"] or {})
        for row in expected
    ]
    assert_same_rows(
        collect_rows(result_df),
        [{name: row.get(name) for name in result_df.columns} for row in flattened],
    )


def test_untyped_updates_create_parent_fields_and_preserve_siblings(spark, data_dir):
    paths = ["processo", "amparoLegal.nome", "revisao.nota"]
    stored_rows = read_table_rows(data_dir, "stored_notices")
    patches = read_table_rows(data_dir, "notice_patches")

    def dict_or_empty(value):
        return value if isinstance(value, dict) else {}

    expected = []
    for row in brute_force.replay_requests(stored_rows, patches, [], paths):
        extra_fields = dict_or_empty(brute_force.try_parse_json(row["extra_json"]))
        legal_basis = dict_or_empty(extra_fields.get("amparoLegal"))
        expected.append(
            {
                "doc_id": row["doc_id"],
                "processo": brute_force.text_or_none(extra_fields.get("processo")),
                "amparo_nome": brute_force.text_or_none(legal_basis.get("nome")),
                "amparo_codigo": brute_force.coerce_to_type(
                    legal_basis.get("codigo"), schemas.LONG
                ),
                "revisao_nota": brute_force.text_or_none(
                    dict_or_empty(extra_fields.get("revisao")).get("nota")
                ),
                "n_members": len(extra_fields),
            }
        )
    assert_same_rows(
        collect_rows(queries.update_untyped_fields(spark, data_dir)), expected
    )


def test_updates_report_outcomes_and_quarantine_invalid_changes(spark, collection):
    table = collection([make_document(1, "a"), make_document(2, "a")])
    patches = [
        make_request(1, "a", {STATUS: 7, KEY: "b", "objetoCompra": "new"}),
        make_request(2, "a", "{broken"),
        make_request(3, "unknown", {}),
        make_request(4, "a", {}),
    ]
    counts = changes.apply_updates(
        table, make_input_df(spark, "notice_patches", patches * 2)
    )
    assert counts == {
        "rows": 2,
        "rejects": 3,
        "patch_outcomes": 4,
        "found": 2,
        "not_found": 1,
        "invalid": 1,
    }
    assert sorted(
        (r.source_id, r.reason, r.content) for r in table.rejects().collect()
    ) == [
        (1, "key_is_fixed", '{"numeroControlePNCP":"b"}'),
        (1, "mistyped", '{"situacaoCompraNome":7}'),
        (2, "not_an_object", "{broken"),
    ]
    assert sorted((r.doc_id, r.objetoCompra) for r in table.read().collect()) == [
        (1, "new"),
        (2, None),
    ]


def test_deletions_are_applied_exactly_once_across_reruns(spark, collection):
    table = collection([make_document(n, "a") for n in range(4)])
    first_batch = [make_request(1, "a"), make_request(1, "a"), make_request(2, None)]
    assert (
        changes.apply_deletions(
            table, make_input_df(spark, "notice_deletions", first_batch)
        )["removed"]
        == 1
    )
    assert (
        changes.apply_deletions(
            table, make_input_df(spark, "notice_deletions", first_batch)
        )
        == {}
    )
    next_batch_df = make_input_df(
        spark, "notice_deletions", [*first_batch, make_request(3, "a")]
    )
    assert (
        changes.apply_change_log(
            table, make_input_df(spark, "notice_patches", []), next_batch_df
        )["removed"]
        == 1
    )
    assert sorted(row.doc_id for row in table.read().collect()) == [2, 3]
    assert table.read().dtypes == table.initial.dtypes


@pytest.mark.parametrize("job", ["update", "delete", "replay", "merge", "compact"])
def test_failed_publish_leaves_collection_unchanged(spark, collection, job):
    table = collection([])
    table.replace(
        make_input_df(
            spark, "stored_notices", [make_document(1, "a"), make_document(2, "a")]
        )
    )
    patches_df, deletions_df = (
        make_input_df(spark, name, [make_request(1, "a", {STATUS: "x"})])
        for name in CHANGE_LOG_TABLES
    )
    jobs = {
        "update": lambda: changes.apply_updates(table, patches_df),
        "delete": lambda: changes.apply_deletions(table, deletions_df),
        "replay": lambda: changes.apply_change_log(table, patches_df, deletions_df),
        "merge": lambda: merges.merge_raw(
            table, make_input_df(spark, "notice_pages", [page(1, [{KEY: "a"}])])
        ),
        "compact": lambda: merges.compact(table),
    }
    rows_before = collect_rows(table.read())
    with mock.patch.object(table, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        jobs[job]()
    assert_same_rows(collect_rows(table.read()), rows_before)
    jobs[job]()
    assert collect_rows(table.read()) != rows_before


def test_keyed_operators_support_refined_table_with_renamed_key(spark):
    refined_df = refine_notices(
        make_input_df(
            spark, "stored_notices", [make_document(1, "a"), make_document(2, "b")]
        ),
        "doc_id",
    )
    requests_df = make_input_df(
        spark,
        "notice_patches",
        [make_request(1, "a", {"status": "x", "other": 1}), make_request(2, "c")],
    )
    updated_df = update_by_key(
        refined_df, requests_df, key="id", schema=schemas.REFINED
    )
    assert {row.id: row.status for row in updated_df.collect()} == {"a": "x", "b": None}
    assert [
        row.id for row in delete_by_key(refined_df, requests_df, key="id").collect()
    ] == ["b"]
    assert {
        r.notice_key: r.matched
        for r in change_outcomes(refined_df, requests_df, "id").collect()
    } == {"a": True, "c": False}


def test_upsert_is_idempotent(spark):
    stored_df = spark.createDataFrame(
        [("a", 0), ("a", 0), ("b", 0), ("b", 0), (None, 0)], "k string, v int"
    )
    incoming_df = spark.createDataFrame(
        [("a", 1, 1), ("a", None, 2), ("c", 3, 3), (None, 4, 4)],
        "k string, v int, t int",
    )
    first_run_df = upsert_by_key(stored_df, incoming_df, ["k"], ["t"])
    assert sorted(map(tuple, first_run_df.collect()), key=str) == [
        ("a", None, "updated"),
        ("b", 0, "kept"),
        ("b", 0, "kept"),
        ("c", 3, "inserted"),
        (None, 0, "kept"),
    ]
    second_run_df = upsert_by_key(first_run_df, incoming_df, ["k"], ["t"])
    assert_same_rows(
        collect_rows(second_run_df.drop("action")),
        collect_rows(first_run_df.drop("action")),
    )


def test_raw_merge_preserves_unknown_fields_and_assigns_new_ids(
    spark, crowded, collection
):
    table = collection(
        [
            make_document(5, "a", extra_json='{"old":1}'),
            make_document(9, "a"),
            make_document(7, None),
        ]
    )
    latest_record = {
        KEY: "a",
        "x": [1],
        "unidadeOrgao": {"ufSigla": "PE", "nomeUnidade": "U"},
    }
    rows = [
        page(1, [latest_record, {KEY: "z"}, {KEY: 4}], minute=2),
        page(2, [{KEY: "a"}, {KEY: "y"}], minute=1),
    ]
    pages_df = make_input_df(spark, "notice_pages", rows)
    assert merges.merge_raw(table, pages_df) == {
        "rows": 4,
        "rejects": 1,
        "inserted": 2,
        "updated": 1,
        "kept": 1,
    }
    merged = normalize_documents(collect_rows(table.read()))
    assert {doc_id: row[KEY] for doc_id, row in merged.items()} == {
        5: "a",
        7: None,
        10: "y",
        11: "z",
    }
    assert merged[5]["extra_json"] == {"x": [1], "unidadeOrgao": {"nomeUnidade": "U"}}
    assert [(r.reason, json.loads(r.content)) for r in table.rejects().collect()] == [
        ("no_key", {KEY: 4})
    ]
    assert table.read().columns == schemas.STORED_NOTICES.names
    assert merges.merge_raw(table, pages_df)["inserted"] == 0
    assert normalize_documents(collect_rows(table.read())) == merged


def test_refined_merge_rerun_reports_all_rows_unchanged(spark, awkward_dir, table):
    pages_df = read_table(spark, awkward_dir, "notice_pages")
    first_counts = merges.merge_refined(table, pages_df)
    second_counts = merges.merge_refined(table, pages_df)
    assert (
        first_counts["inserted"]
        == second_counts["unchanged"]
        == second_counts["rows"]
        > 0
    )


def test_university_merge_is_idempotent(spark, awkward_dir, collection):
    table = collection(
        flatten_universities(read_table(spark, awkward_dir, "universities"))
    )
    results = []
    for _ in range(2):
        universities.merge_universities(
            table, read_table(spark, awkward_dir, "university_responses")
        )
        results.append(collect_rows(table.read()))
    assert_same_rows(*results)


def test_state_totals_refresh_handles_moved_notices_and_is_idempotent(spark, table):
    def make_notice(state, value):
        return {"unidadeOrgao": {"ufSigla": state}, "valorTotalEstimado": value}

    rows = [
        make_document(1, "a", **make_notice("PE", 1e17)),
        make_document(2, "b", **make_notice("PE", 0.01)),
    ]
    stored_df = make_input_df(spark, "stored_notices", rows)
    pages_df = make_input_df(
        spark, "notice_pages", [page(1, [{KEY: "a"} | make_notice("SP", None)])]
    )
    merges.save_state_totals(stored_df, table)
    for _ in range(2):
        merges.refresh_state_totals(table, stored_df, pages_df, "monday")
    totals = merges.state_totals(table.read()).collect()
    assert sorted(map(tuple, totals)) == [("PE", 1, 0.01), ("SP", 1, 0.0)]


def test_compaction_quarantines_null_keys_and_is_idempotent(spark, collection):
    table = collection(
        [
            make_document(1, "a"),
            make_document(2, "a", objetoCompra="new"),
            make_document(3, None),
        ]
    )
    assert merges.compact(table) == {"rows": 1, "removed": 1, "keyless": 1}
    assert [row.n_removed for row in merges.with_removed_counts(table).collect()] == [1]
    compacted_rows = collect_rows(table.read())
    merges.compact(table)
    assert collect_rows(merges.with_removed_counts(table)) == [
        compacted_rows[0] | {"n_removed": 0}
    ]
    assert table.read().columns == schemas.STORED_NOTICES.names
    assert [row.doc_id for row in table.read_log(KEYLESS).collect()] == [3]


def test_quality_check_splits_documents_into_valid_and_quarantined(
    spark, awkward_dir, table
):
    stored_df = read_table(spark, awkward_dir, "stored_notices")
    counts = quality.check_notices(stored_df, table)
    combined_df = table.read().unionByName(
        table.read_log(quality.QUARANTINED).drop("broken_rules")
    )
    assert normalize_documents(collect_rows(combined_df)) == normalize_documents(
        collect_rows(stored_df)
    )
    assert counts.pop("rows") + counts.pop("quarantined") == stored_df.count()
    assert counts == dict(
        quality.read_violations(table).groupBy("rule").count().collect()
    )


def test_relational_tables_are_not_published_with_dangling_reference(spark, table):
    stored_df = make_input_df(
        spark, "stored_notices", [make_document(1, "a", orgaoEntidade={"cnpj": "1"})]
    )
    empty_agencies_df = publishing.agency_table(stored_df).limit(0)
    with mock.patch.object(
        publishing, "agency_table", return_value=empty_agencies_df
    ), pytest.raises(ValueError):
        publishing.write_relational(stored_df, table)
    assert table.versions() == []
    assert publishing.write_relational(stored_df, table) == {"agencies": 1, "rows": 1}


def test_nightly_run_resumes_from_first_incomplete_stage(spark, collection, table):
    raw_table = collection(
        [
            make_document(1, "a"),
            make_document(2, "a"),
            make_document(3, "b"),
            make_document(4, None),
        ]
    )
    inputs = [
        make_input_df(
            spark,
            "notice_pages",
            [page(1, [{KEY: "c"}, {KEY: "b"}]), page(2, [], payload="{")],
        ),
        make_input_df(
            spark,
            "notice_patches",
            [make_request(1, "c", {STATUS: "new"}), make_request(2, "a", "[]")],
        ),
        make_input_df(spark, "notice_deletions", [make_request(1, "b")]),
    ]
    with mock.patch.object(table, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        nightly.run_nightly("monday", raw_table, table, *inputs)
    committed_versions = [version.name for version in raw_table.versions()]
    assert nightly.run_nightly("monday", raw_table, table, *inputs) == {
        "pages": {"landed": 2, "rejects": 1},
        "requests": {"patched": 1, "deleted": 1, "rejects": 1},
        "raw": {"rows": 2, "keyless": 1},
        "refined": {"rows": 2},
    }
    assert [version.name for version in raw_table.versions()] == committed_versions
    published_rows = collect_rows(table.read())
    assert {row["id"]: row["status"] for row in published_rows} == {
        "a": None,
        "c": "new",
    }
    nightly.run_nightly("monday-again", raw_table, table, *inputs)
    assert_same_rows(collect_rows(table.read()), published_rows)
