import json

import pytest

from tenderlake import cli, schemas
from tenderlake.sources.landed import read_collection
from tests import test_fetching


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    """Return a CLI runner that expands ``{name}`` to an input table path and ``{out}`` to a temp dir."""
    paths = {name: f"{awkward_dir}/{name}.parquet" for name in schemas.TABLES}

    def run_command(command: str, *extra_args: str):
        cli.main(
            [arg.format(out=tmp_path, **paths) for arg in command.split()]
            + list(extra_args)
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def test_load_commands(run):
    state_row_count = run("load-refined {notice_pages} {out}/refined --state PE")[
        "rows"
    ]
    assert (
        run("load-refined {notice_pages} {out}/refined")["rows"] > state_row_count > 5
    )
    assert run("load-page {notice_pages} {out}/page --state PE") == {
        "rows": min(state_row_count, 50)
    }
    assert run("load-page {notice_pages} {out}/page --page 2 --size 2") == {"rows": 2}
    assert run("load-raw {notice_pages} {out}/raw")["rows"] > state_row_count
    assert len(run("backfill {notice_pages} {out}/all --increment 100")) == 2
    assert run("upload {upload_payloads} {out}/uploads")["receipts"] == 100
    assert (
        run("load-universities {university_responses} cli entries {out}/refused")[
            "rows"
        ]
        > 0
    )


def test_adopt_modify_search_and_export_collection(spark, run, tmp_path):
    assert (
        run("update {notice_patches} {out}/notices --adopt {stored_notices}")["rows"]
        == 1200
    )
    delete_counts = run("delete {notice_deletions} {out}/notices")
    assert delete_counts["rows"] == 1200 - delete_counts["removed"]
    assert run("replay {notice_patches} {notice_deletions} {out}/notices") == {}
    assert run("insert {notice_pages} {out}/fresh")["rows"] > 0
    assert run("merge {notice_pages} {out}/notices")["inserted"] > 0
    n_notices = run("compact {out}/notices")["rows"]
    assert run("export {out}/notices {out}/export") == {"rows": n_notices}
    assert run("find {out}/notices {out}/found --limit 3 --where", '{"srp": true}') == {
        "rows": 3
    }
    stage_counts = run(
        "refresh n1 {notice_pages} {notice_patches} {notice_deletions} {out}/notices {out}/refined"
    )
    assert (
        read_collection(spark, f"{tmp_path}/refined").count()
        == stage_counts["raw"]["rows"]
    )


def test_fetch_then_load(run, monkeypatch):
    monkeypatch.setattr(cli, "_service", lambda args: test_fetching.make_fake_service())
    assert run("fetch-pages https://service.invalid 1 {out}/pages --last-page 2") == {
        "rows": 2
    }
    assert run("fetch-missing https://service.invalid {out}/pages") == {"rows": 3}
    assert run("load-raw {out}/pages {out}/raw") == {"rows": 0, "rejects": 0}
    assert run(
        "fetch-universities https://service.invalid Brazil Chile {out}/lists"
    ) == {"rows": 2}


def test_missing_source_path_raises(run):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("load-raw {out}/nothing {out}/raw")


def test_date_search_paginates_by_page_number_and_cursor(spark, run, tmp_path):
    assert run("date-stored {stored_notices} {out}/dated") == {"rows": 1200}
    assert run("date-landed {notice_pages} {out}/dated")["rejects"] > 0
    first_page, second_page = (
        run(f"search {{out}}/dated {{out}}/page --size 7 --page {n}") for n in (1, 2)
    )
    cursor = json.dumps(first_page["last"])
    assert run("search {out}/dated {out}/next --size 7 --after", cursor) == second_page
    assert (second_page["rows"], second_page["last"]["row_no"]) == (7, 14)


def test_events_are_journaled_compacted_and_read_incrementally(run):
    apply_command = (
        "apply-events {notice_pages} {notice_patches} {notice_deletions} {out}/notices"
    )
    [apply_counts] = run(f"--retries 2 {apply_command} --adopt {{stored_notices}}")
    assert run(apply_command) == []
    outcome_counts = run(
        "outcomes {out}/notices deletions -999999 999999999 {out}/outcomes"
    )
    assert outcome_counts == {"rows": apply_counts["deletion_outcomes"]}
    assert run("fold {out}/notices --buckets 3") == {"rows": apply_counts["rows"]}
    feed_summary = run("read-journal {out}/notices {out}/feed")
    assert feed_summary == {"rows": apply_counts["journal"], "version": 3}
    assert run("read-journal {out}/notices {out}/feed --since 3")["rows"] == 0
