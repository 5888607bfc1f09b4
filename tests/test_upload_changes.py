"""Test updates and deletes in uploaded collections against a sequential replay of the requests."""

import json
import random
from unittest import mock

import pytest

from tenderlake.plans import upload_changes, uploads
from tenderlake.queries.changes import change_uploaded_documents
from tenderlake.schemas import KEY
from tenderlake.session import configured
from tests import brute_force
from tests.support import (
    timestamp_at,
    make_input_df,
    get_formatted_plan,
    make_request,
    read_table_rows,
    write_tables,
)


def replay_changes(upload_rows, requests):
    """Replay requests in order and map (upload_id, pos) to (remaining document, update count)."""
    documents = [
        {
            "place": (upload["upload_id"], pos),
            "upload": upload,
            "record": record,
            "n": 0,
        }
        for upload in sorted(
            upload_rows, key=lambda row: (row["received_at"], row["upload_id"])
        )
        for pos, record in enumerate(
            brute_force.parse_payload_elements(upload["payload"]) or []
        )
        if isinstance(record, dict)
    ]
    unique_requests = {req["request_id"]: req for req in requests}.values()
    for req in sorted(
        unique_requests, key=lambda req: (req["requested_at"], req["request_id"])
    ):
        matches = [
            document
            for document in documents
            if req["notice_key"] is not None
            and document["record"].get(KEY) == req["notice_key"]
            if all(
                document["upload"][name] == req[name] for name in uploads.TARGET_COLUMNS
            )
        ]
        patch = brute_force.try_parse_json(req["new_data"])
        if matches and req["action"] == "delete":
            documents.remove(matches[0])
        elif matches and req["action"] == "update" and isinstance(patch, dict):
            matches[0]["n"] += 1
            for path in sorted((p for p in patch if p.split(".")[0] != KEY), key=len):
                *parents, leaf = path.split(".")
                node = matches[0]["record"]
                for name in parents:
                    if not isinstance(node.get(name), dict):
                        node[name] = {}
                    node = node[name]
                node[leaf] = patch[path]
    return {
        document["place"]: (document["record"], document["n"]) for document in documents
    }


def make_upload(upload_id, collection_name, payload, minute=0):
    payload_json = payload if isinstance(payload, str) else json.dumps(payload)
    target = {"db_name": "d", "collection_name": collection_name}
    return {
        "upload_id": upload_id,
        "received_at": timestamp_at(minute),
        "payload": payload_json,
    } | target


def change(request_id, collection_name, key, action, new_data=None, minute=0):
    change_fields = {
        "db_name": "d",
        "collection_name": collection_name,
        "action": action,
    }
    return make_request(request_id, key, new_data, minute) | change_fields


def generate_test_tables():
    rng = random.Random(3)
    names = ["c", "C", "é c"]
    keys = ["a", "b", "b ", "5", None]
    values = [None, 1, "x", [], [{"q": 1}], {}, {"p": {"q": True}}]
    paths = [
        "p",
        "p.q",
        "p.q.r",
        "P",
        "q.",
        "",
        'é"',
        KEY,
        f"{KEY}.x",
        "situacaoCompraNome",
    ]

    def generate_record():
        return rng.choice(
            [{KEY: rng.choice([*keys, 5]), "p": rng.choice(values)}] * 5 + [7]
        )

    def generate_patch():
        patch = {
            path: rng.choice(values) for path in rng.sample(paths, rng.randrange(5))
        }
        return rng.choice([patch] * 6 + [None, "[]", '{"p":'])

    upload_rows = [
        make_upload(
            n * 400_000,
            rng.choice(names),
            [generate_record() for _ in range(6)],
            rng.randrange(5),
        )
        for n in range(-3, 27)
    ]
    actions = ["update"] * 6 + ["delete", "delete", "DELETE", None]
    requests = [
        change(
            n,
            rng.choice([*names, "x"]),
            rng.choice(keys),
            rng.choice(actions),
            generate_patch(),
            n % 7,
        )
        for n in range(400)
    ]
    return {
        "upload_payloads": upload_rows,
        "collection_changes": requests + requests[:20],
    }


@pytest.mark.parametrize("tables", ["sample", "made_up", "empty"])
def test_result_matches_sequential_replay(spark, request, tmp_path, tables):
    if tables == "made_up":
        request.getfixturevalue("crowded")
        data_dir = write_tables(tmp_path, generate_test_tables())
    else:
        data_dir = request.getfixturevalue(f"{tables}_dir")
    actual = change_uploaded_documents(spark, data_dir).collect()
    expected = replay_changes(
        read_table_rows(data_dir, "upload_payloads"),
        read_table_rows(data_dir, "collection_changes"),
    )
    assert len(actual) == len(expected)
    assert {
        (r.upload_id, r.pos): (json.loads(r.record_json), r.n_updates) for r in actual
    } == expected


def test_rewrites_only_affected_partition(spark, table):
    record = f'{{"{KEY}":"a","n":1e400}}'
    upload_rows = [
        make_upload(1, "c", record),
        make_upload(11, "c", record),
        make_upload(2, "C", record),
    ]
    with configured(spark, {"spark.tenderlake.uploadIdsPerPart": "10"}):
        uploads.store_uploads(
            make_input_df(spark, "upload_payloads", upload_rows), table
        )
    files_before = set(table.read().inputFiles())
    ids_before = sorted(uploads.inserted_ids(table).collect())

    assert upload_changes.update_document(table, "d", "c", "a", {"lote.nota": None})
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert sorted(uploads.inserted_ids(table).collect()) == ids_before
    updated_record = f'{{"{KEY}":"a","n":1e400,"lote":{{"nota":null}}}}'
    assert {r.upload_id: r.record_json for r in table.read().collect()} == {
        1: updated_record,
        11: record,
        2: record,
    }

    assert [upload_changes.delete_document(table, "d", "C", "a") for _ in range(2)] == [
        True,
        False,
    ]
    assert sorted(row.upload_id for row in table.read().collect()) == [1, 11]


def test_apply_changes_is_atomic_and_idempotent(spark, table):
    uploads.store_uploads(
        make_input_df(
            spark, "upload_payloads", [make_upload(1, "c", [{KEY: "a"}] * 3)]
        ),
        table,
    )
    request_rows = [
        change(1, "c", "a", "delete"),
        change(2, "c", "a", "update", {KEY: "b"}),
        change(3, "c", "a", "update", "[]"),
        change(4, "c", "a", "drop"),
        change(5, "x", "a", "delete"),
    ]
    requests_df = make_input_df(spark, "collection_changes", request_rows)
    with mock.patch.object(table, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        upload_changes.apply_changes(table, requests_df)
    assert table.read().count() == 3
    counts = upload_changes.apply_changes(table, requests_df)
    assert [counts[name] for name in ("found", "not_found", "invalid")] == [2, 1, 2]
    assert upload_changes.apply_changes(table, requests_df) == {}
    assert sorted(row.pos for row in table.read().collect()) == [1, 2]
    assert {row.source_id: row.reason for row in table.rejects().collect()} == {
        2: "key_is_fixed",
        3: "not_an_object",
        4: "unknown_action",
    }


def test_search_reads_stored_variant_and_reflects_updates(spark, table):
    records = [{KEY: key, "pos": 7, "lote": {"numero": 3}} for key in "abc"]
    upload = {
        "upload_id": 1,
        "received_at": timestamp_at(0),
        "db_name": "d",
        "collection_name": "c",
    }
    upload["payload"] = json.dumps(records)
    uploads.store_uploads(make_input_df(spark, "upload_payloads", [upload]), table)
    assert upload_changes.update_document(table, "d", "c", "a", {"lote.numero": "3"})

    def find_positions(filters, limit=0):
        positions_df = uploads.find_uploaded(table, "d", "c", filters, limit).select(
            "pos"
        )
        assert "parseJson" not in get_formatted_plan(positions_df)
        return sorted(row.pos for row in positions_df.collect())

    assert (
        find_positions({"lote.numero": 3}),
        find_positions({"lote.numero": "3"}),
    ) == ([1, 2], [0])
    assert (
        find_positions({"pos": 7}, limit=2),
        find_positions({"pos": 0}),
        find_positions(None),
    ) == ([0, 1], [], [0, 1, 2])
