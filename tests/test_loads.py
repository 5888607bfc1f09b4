"""Tests for loads and uploads. Malformed payloads are synthetic."""

import json
import os
import shutil
from unittest import mock

import pytest
from pyspark.sql.functions import col, concat, length, lit, repeat, when

from tenderlake import schemas
from tenderlake.operators.filters import NoticeSearch
from tenderlake.plans import (
    extraction,
    loads,
    merges,
    publishing,
    universities,
    uploads,
)
from tenderlake.queries import loads as queries
from tenderlake.schemas import KEY
from tenderlake.sources.files import read_notice_pages, write_response_files
from tenderlake.sources.landed import read_table
from tenderlake.sources.relational import read_catalog_table
from tenderlake.sources.table import Table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_document,
    make_input_df,
    page,
    collect_rows,
    read_table_rows,
)

NOTICE = {
    KEY: "00000000000042-1-000000007/2025",
    "orgaoEntidade": {"cnpj": "00000000000042", "razaoSocial": "Município de Exemplo"},
    "unidadeOrgao": {"municipioNome": "São Exemplo", "ufSigla": "PE"},
    "valorTotalEstimado": 1250.5,
    "dataPublicacaoPncp": "2025-12-31T23:30:00-03:00",
    "codigoModalidadeContratacao": 6,
    "codigoModoDisputa": 0,
}


def test_rejects_are_quarantined_with_reason_and_raw_text(spark, table):
    pages = [
        page(1, [NOTICE, 7, None, NOTICE | {"valorTotalEstimado": "1250,00"}]),
        page(2, [NOTICE], http_status=None),
        page(3, [], http_status=503, payload="busy"),
        page(4, [], payload=""),
        page(5, [], payload='{"data":[{'),
        page(6, [], payload='{"data":"x"}'),
        page(7, [], payload='{"data":null}'),
    ]
    counts = loads.load_refined(
        make_input_df(spark, "notice_pages", pages), table, loads.DEFAULT_SEARCH
    )
    assert counts == {"rows": 2, "rejects": 7}
    assert sorted(
        (r.pos, r.valor, r.data_publicacao) for r in table.read().collect()
    ) == [
        (0, 1250.5, "2025-12-31"),
        (3, None, "2025-12-31"),
    ]
    assert [
        tuple(row)[1:] for row in table.rejects().orderBy("source_id", "pos").collect()
    ] == [
        (1, 1, "not_an_object", "7"),
        (1, 2, "not_an_object", "null"),
        (2, None, "no_answer", pages[1]["payload"]),
        (3, None, "http_error", "busy"),
        (4, None, "no_content", ""),
        (5, None, "bad_json", '{"data":[{'),
        (6, None, "bad_shape", '{"data":"x"}'),
    ]


def test_repeated_load_appends_rows_with_new_ids(spark, table):
    pages_df = make_input_df(spark, "notice_pages", [page(1, [NOTICE, NOTICE])])
    for _ in range(2):
        loads.load_refined(pages_df, table)
    assert table.read().select("document_id").distinct().count() == 4


@pytest.mark.parametrize(("dispute_mode", "found"), [(None, 1), (0, 1), (1, 0)])
def test_dispute_mode_zero_is_valid_filter_and_empty_batch_skips_write(
    spark, table, dispute_mode, found
):
    search = NoticeSearch("20251231", "20251231", 6, dispute_mode)
    assert (
        loads.load_refined(
            make_input_df(spark, "notice_pages", [page(1, [NOTICE])]), table, search
        )["rows"]
        == found
    )
    assert bool(os.listdir(table.path)) == bool(found)


def test_paginated_load_has_no_gaps_or_overlaps(spark, table):
    pages_df = make_input_df(
        spark, "notice_pages", [page(n, [NOTICE] * 4) for n in range(2)]
    )
    assert [
        loads.load_refined_page(pages_df, table, page=n, size=3) for n in (1, 2, 3, 4)
    ] == [3, 3, 2, 0]
    assert table.read().select("page_id", "pos").distinct().count() == 8


def test_ingest_raw_preserves_complete_records(spark, data_dir):
    expected = {
        (response["page_id"], pos): record
        for response in read_table_rows(data_dir, "notice_pages")
        if response["http_status"] == 200
        for pos, record in enumerate(
            brute_force.parse_payload_elements(response["payload"]) or []
        )
        if isinstance(record, dict)
    }
    loaded_rows = queries.ingest_raw(spark, data_dir).collect()
    assert (
        len(loaded_rows)
        == len({row.document_id for row in loaded_rows})
        == len(expected)
    )
    for row in loaded_rows:
        record = expected[row.page_id, row.pos]
        assert json.loads(row.record_json) == record
        assert row[KEY] == brute_force.text_or_none(record.get(KEY))
        assert row.processo == brute_force.text_or_none(record.get("processo"))
        assert row.n_members == len(record)
    rerun_rows = queries.ingest_raw(spark, data_dir).collect()
    assert {row[:3] for row in rerun_rows} == {row[:3] for row in loaded_rows}


@pytest.mark.parametrize("stop_at", [1, 3])
def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, table, stop_at
):
    pages_df = read_table(spark, awkward_dir, "notice_pages")
    original_publish = table.publish

    def publish_or_interrupt(draft):
        if draft.number == stop_at:
            raise InterruptedError
        original_publish(draft)

    with mock.patch.object(table, "publish", publish_or_interrupt), pytest.raises(
        InterruptedError
    ):
        loads.backfill_refined(pages_df.where("page_id > 100"), table, 40)
    committed_versions = [version.name for version in table.versions()]
    resumed_table = Table(spark, table.path)
    loads.backfill_refined(pages_df, resumed_table, 70)
    assert loads.backfill_refined(pages_df, resumed_table, 70) == []

    full_load_table = Table(spark, f"{table.path}-at-once")
    loads.load_refined(pages_df, full_load_table)
    assert [version.name for version in resumed_table.versions()][
        : stop_at - 1
    ] == committed_versions
    assert_same_rows(
        collect_rows(resumed_table.read().drop("document_id")),
        collect_rows(full_load_table.read().drop("document_id")),
    )
    assert_same_rows(
        collect_rows(resumed_table.rejects()), collect_rows(full_load_table.rejects())
    )


def test_rebuild_overwrites_refined_table(spark, table):
    stored_df = make_input_df(
        spark,
        "stored_notices",
        [make_document(1, "a"), make_document(2, "a"), make_document(3, None)],
    )
    assert [loads.rebuild_refined(stored_df, table) for _ in range(2)] == [3, 3]
    assert table.read().count() == 3


def test_uploads_are_routed_to_target_collections(spark, awkward_dir, table):
    uploads.store_uploads(read_table(spark, awkward_dir, "upload_payloads"), table)
    expected = {}
    for upload in read_table_rows(awkward_dir, "upload_payloads"):
        records = expected.setdefault(
            (upload["db_name"], upload["collection_name"]), {}
        )
        for pos, record in enumerate(
            brute_force.parse_payload_elements(upload["payload"]) or []
        ):
            if isinstance(record, dict):
                records[upload["upload_id"], pos] = record
    for target, records in expected.items():
        stored_rows = uploads.read_uploaded(table, *target).collect()
        assert {
            (row.upload_id, row.pos): json.loads(row.record_json) for row in stored_rows
        } == records
    ids_df = uploads.inserted_ids(table).select("document_id").distinct()
    assert ids_df.count() == sum(map(len, expected.values()))


def test_envelope_array_and_object_uploads_store_same_record(spark, table):
    payloads = [{"data": [NOTICE]}, [NOTICE], NOTICE]
    rows = [
        {
            "upload_id": n,
            "received_at": timestamp_at(0),
            "db_name": "d",
            "collection_name": "c",
            "payload": json.dumps(payload),
        }
        for n, payload in enumerate(payloads)
    ]
    uploads.store_uploads(make_input_df(spark, "upload_payloads", rows), table)
    assert [json.loads(row.record_json) for row in table.read().collect()] == [
        NOTICE
    ] * 3


def test_response_files_preserve_payload_bytes(spark, table, tmp_path):
    payloads = {-1: "{\r\n }\n", 2: "ação\x00 ", 3: "", 4: None}
    landing_dir = tmp_path / "landed pages"
    responses_df = make_input_df(
        spark,
        "notice_pages",
        [page(n, [], payload=text) for n, text in payloads.items()],
    )
    assert write_response_files(responses_df, str(landing_dir), "page_id") == 2
    assert {f.name: f.read_bytes().decode() for f in landing_dir.iterdir()} == {
        "-1.json": payloads[-1],
        "2.json": payloads[2],
    }
    with pytest.raises(FileExistsError):
        write_response_files(responses_df, str(landing_dir), "page_id")
    extraction.summarize_responses(
        read_notice_pages(spark, str(landing_dir), as_files=True), table
    )
    assert {row.page_id: row.unreadable_text for row in table.read().collect()} == {
        -1: None,
        2: payloads[2],
    }


def test_copied_response_files_preserve_merge_precedence(spark, table, tmp_path):
    pages = [
        page(n, [{KEY: "a", "objetoCompra": str(n)}], minute=0.0001 * (3 - n))
        for n in (1, 2, 3)
    ]
    write_response_files(
        make_input_df(spark, "notice_pages", pages),
        str(tmp_path / "a"),
        "page_id",
        "fetched_at",
    )
    shutil.copytree(tmp_path / "a", tmp_path / "b", copy_function=shutil.copyfile)
    copied_df = read_notice_pages(spark, str(tmp_path / "b"), as_files=True)
    assert {row.page_id: row.fetched_at for row in copied_df.collect()} == {
        response["page_id"]: response["fetched_at"] for response in pages
    }
    merges.merge_raw(table, copied_df)
    assert [row.objetoCompra for row in table.read().collect()] == ["1"]


def test_load_raw_preserves_original_json_text(spark, table):
    records = [
        '{"b":1,"objetoCompra":"first","objetoCompra":"last"}',
        '{ "n": 1234567890123456789012345678901234567890123, "x": [1e400, "],\\"{"] }',
    ]
    nested_record = '{"deep":' + "[" * 50 + "]" * 50 + "}"
    payloads = [
        f'{{"data":[{{}}],"d\\u0061ta":\n[{records[0]} , "{{}}",\n{records[1]}],"x":{{"data":1}}}}',
        f"[{records[1]},{nested_record}]",
        records[0],
        f'{{"data":[{nested_record}]}}',
    ]
    pages = [page(n, [], payload=text) for n, text in enumerate(payloads)]
    assert loads.load_raw(make_input_df(spark, "notice_pages", pages), table) == {
        "rows": 6,
        "rejects": 1,
    }
    stored_rows = sorted(
        table.read().select("page_id", "pos", "record_json", "objetoCompra").collect()
    )
    assert [row.record_json for row in stored_rows] == [
        *records,
        records[1],
        nested_record,
        records[0],
        nested_record,
    ]
    assert stored_rows[0].objetoCompra == "last"


def test_payload_exceeding_variant_size_limit_is_fully_parsed(spark, table):
    record = concat(
        lit('{"objetoCompra":"'), repeat(lit("x"), col("id") + (1 << 20)), lit('"},')
    )
    suffix = when(col("id") == 0, '7],"totalPaginas":1}').otherwise("{broken}]}")
    payload = concat(lit('{"data":['), repeat(record, 130 - col("id") * 120), suffix)
    pages_df = spark.range(2).select(
        col("id").alias("page_id"), payload.alias("payload")
    )
    counts_df = (
        loads.parse_page_notices(pages_df)
        .groupBy("page_id", "reason", length("objetoCompra"))
        .count()
    )
    assert {tuple(row) for row in counts_df.collect()} == {
        (0, None, 1 << 20, 130),
        (0, "not_an_object", None, 1),
        (1, "bad_json", None, 1),
    }


def test_load_raw_preserves_text_of_deeply_nested_and_adjacent_records(spark, table):
    flat_record = '{ "n": 1234567890123456789012345678901234567890123 }'
    nested_records = [
        '{"a": [1e400, "]\\"{", ' * n + "{}" + "] }" * n for n in (15, 16, 17, 400)
    ]
    records = [flat_record, *nested_records, flat_record]
    array = f"[{' , '.join(records)}]"
    payloads = [
        array,
        f'{{"data":{array}}}',
        f'{{"x":{nested_records[-1]},"data":{array},"y":{nested_records[-1]}}}',
    ]
    pages = [page(n, [], payload=text) for n, text in enumerate(payloads)]
    assert loads.load_raw(make_input_df(spark, "notice_pages", pages), table) == {
        "rows": 18,
        "rejects": 0,
    }
    stored_rows = sorted(table.read().select("page_id", "pos", "record_json").collect())
    assert [row.record_json for row in stored_rows] == records * 3


def test_payload_exceeding_variant_size_limit_supports_deeply_nested_records(spark):
    record = concat(lit('{"objetoCompra":"'), repeat(lit("x"), 1 << 20), lit('"},'))
    nested_template = '{"objetoCompra":"deep","a":' + "[" * 50 + "%s" + "]" * 50 + "}]}"
    suffix = when(col("id") == 0, nested_template % "").otherwise(
        nested_template % "\x01\x02"
    )
    payload = concat(lit('{"data":['), repeat(record, 130 - col("id") * 120), suffix)
    pages_df = spark.range(2).select(
        col("id").alias("page_id"), payload.alias("payload")
    )
    counts_df = (
        loads.parse_page_notices(pages_df)
        .groupBy("page_id", "reason", length("objetoCompra"))
        .count()
    )
    assert {tuple(row) for row in counts_df.collect()} == {
        (0, None, 1 << 20, 130),
        (0, None, 4, 1),
        (1, "bad_json", None, 1),
    }


def test_rejected_pages_retain_payload_and_reason(spark, table):
    pages = [page(1, [NOTICE]), page(2, []), page(3, [], payload="<html>")]
    extraction.check_pages(make_input_df(spark, "notice_pages", pages), table)
    assert [tuple(r) for r in table.rejects().collect()] == [
        ("notice_pages", 3, None, "bad_json", "<html>")
    ]


def test_export_writes_complete_documents_as_json_lines(spark, awkward_dir, tmp_path):
    publishing.export_documents(
        read_table(spark, awkward_dir, "stored_notices"), str(tmp_path / "out")
    )
    lines = [
        line
        for f in (tmp_path / "out").glob("part-*")
        for line in f.read_bytes().splitlines()
    ]
    expected = {}
    for row in read_table_rows(awkward_dir, "stored_notices"):
        extra_fields = brute_force.try_parse_json(row["extra_json"])
        typed_fields = {name: row[name] for name in ["doc_id", *schemas.NOTICE.names]}
        expected[row["doc_id"]] = (
            extra_fields if isinstance(extra_fields, dict) else {}
        ) | typed_fields
    assert {d["doc_id"]: d for d in map(json.loads, lines)} == expected
    assert len(lines) == len(expected)


def test_write_pages_outputs_latest_notices_in_order(
    spark, crowded, awkward_dir, tmp_path
):
    publishing.write_pages(
        read_table(spark, awkward_dir, "stored_notices"), str(tmp_path / "out"), size=7
    )
    envelopes = [
        json.loads(line)
        for f in (tmp_path / "out").glob("part-*")
        for line in f.read_bytes().splitlines()
    ]
    envelopes.sort(key=lambda envelope: envelope["numeroPagina"])
    latest_rows = brute_force.get_latest_records(
        read_table_rows(awkward_dir, "stored_notices")
    )
    latest_rows.sort(
        key=lambda row: (
            row[schemas.PUBLISHED] is None,
            row[schemas.PUBLISHED] or "",
            row[KEY],
        )
    )
    notices = [
        {name: row[name] for name in schemas.NOTICE.names} for row in latest_rows
    ]
    assert [e["data"] for e in envelopes] == [
        notices[n : n + 7] for n in range(0, len(notices), 7)
    ]
    assert {(e["totalRegistros"], e["totalPaginas"]) for e in envelopes} == {
        (len(notices), len(envelopes))
    }


def flatten_university(record: dict, state_field: str) -> dict:
    text_fields = {"name": "name", "country": "country", "state_province": state_field}
    return {
        name: brute_force.text_or_none(record.get(member))
        for name, member in text_fields.items()
    } | {
        name: brute_force.join_strings(record.get(name))
        for name in ("web_pages", "domains")
    }


def test_ingest_universities_loads_one_row_per_record(spark, data_dir):
    expected = [
        {"response_id": response["response_id"], "pos": pos}
        | flatten_university(record, "state-province")
        for response in read_table_rows(data_dir, "university_responses")
        if response["http_status"] == 200
        and isinstance(body := brute_force.try_parse_json(response["payload"]), list)
        for pos, record in enumerate(body)
        if isinstance(record, dict)
    ]
    loaded_df = queries.ingest_universities(spark, data_dir)
    assert_same_rows(collect_rows(loaded_df.drop("id")), expected)
    assert loaded_df.select("id").dropna().distinct().count() == len(expected)


def test_appending_universities_twice_duplicates_every_row(spark, data_dir):
    expected = [
        flatten_university(row, "state_province")
        for row in read_table_rows(data_dir, "universities")
    ] * 2
    loaded_df = queries.append_university_table(spark, data_dir)
    assert_same_rows(collect_rows(loaded_df.drop("id")), expected)
    assert loaded_df.select("id").dropna().distinct().count() == len(expected)


def test_empty_load_creates_relational_table(spark, awkward_dir, table):
    responses_df = read_table(spark, awkward_dir, "university_responses")
    assert (
        universities.load_universities(
            responses_df, "by_country", "entries", table, "Atlantis"
        )
        == 0
    )
    assert read_catalog_table(spark, "by_country", "entries").count() == 0
    assert table.rejects().count() > 0
    n_loaded = universities.load_universities(
        responses_df, "by_country", "entries", table, "Chile"
    )
    loaded_df = read_catalog_table(spark, "by_country", "entries")
    assert [tuple(row) for row in loaded_df.groupBy("country").count().collect()] == [
        ("Chile", n_loaded)
    ]


def test_load_raw_accepts_records_exceeding_parser_limits(spark, table):
    oversized_members = [
        f'"n":{"7" * 1001}',
        f'"{"n" * 50_001}":1',
        f'"deep":{"[" * 1001}{"]" * 1001}',
    ]
    records = [
        [f'{{"{KEY}":"a"}}', f'{{{member},"{KEY}":"b"}}', "{}"]
        for member in oversized_members
    ]
    payloads = [f'{{"data":[{",".join(texts)}]}}' for texts in records]
    payloads += [text.replace("{}", "{,}") for text in payloads]
    pages_df = make_input_df(
        spark, "notice_pages", [page(n, [], payload=p) for n, p in enumerate(payloads)]
    )
    assert loads.load_raw(pages_df, table) == {"rows": 9, "rejects": 3}
    stored_rows = sorted(
        table.read().select("page_id", "pos", KEY, "record_json").collect()
    )
    assert [row.record_json for row in stored_rows] == [
        text for texts in records for text in texts
    ]
    assert [row[KEY] for row in stored_rows] == ["a", "b", None] * 3
    assert {row.reason for row in table.rejects().collect()} == {"bad_json"}


def test_oversized_malformed_element_is_rejected(spark):
    large_prefix = concat(
        lit('{"data":[{},{"objetoCompra":"'), repeat(lit("x"), 9 << 20)
    )
    pages_df = spark.range(1).select(
        "id", concat(large_prefix, lit('",broken}]}')).alias("payload")
    )
    assert loads.parse_page_notices(pages_df).select("reason").collect() == [
        ("bad_json",)
    ]
