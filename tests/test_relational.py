"""Tests for atomic JDBC appends, using an in-memory fake database."""

import copy
import re
from types import SimpleNamespace
from unittest import mock

import pytest
from py4j.protocol import Py4JError
from pyspark.sql import DataFrameWriter

from tenderlake.plans import universities
from tenderlake.sources import relational
from tenderlake.sources.relational import append_jdbc
from tests.support import timestamp_at, make_input_df

JDBC_URL = "jdbc:made-up:db"


class FakeDatabase:
    """Store tables as row lists with one transaction. ``deliver`` controls the staged rows."""

    def __init__(self, **tables):
        self.tables, self.uncommitted = tables, None
        self.deliver = lambda rows: rows
        self.fails_at = None

    def write(self, writer, url, table, mode, properties):
        assert mode == "append" or table not in self.tables
        rows = list(map(tuple, writer._df.collect()))
        self.tables.setdefault(table, []).extend(self.deliver(rows))
        self.check("write")

    def check(self, step):
        if step == self.fails_at:
            raise Py4JError("made-up failure")

    def count(self, statement):
        row_count = len(self.tables[statement.split()[-1]])
        return SimpleNamespace(next=lambda: True, getLong=lambda column: row_count)

    def change(self, statement):
        tables = self.uncommitted = copy.deepcopy(self.tables)
        staging_table = re.search(r"[\w.]*staging_\w+", statement)[0]
        if statement.startswith("DROP TABLE"):
            self.check("drop")
            return len(tables.pop(staging_table))
        rows = (
            sorted(set(tables[staging_table]))
            if "DISTINCT" in statement
            else tables[staging_table]
        )
        tables[statement.split()[2]] += [row[:-1] for row in rows]
        self.check("insert")
        return len(rows)

    def end(self, keep):
        self.tables = (
            self.uncommitted if keep and self.uncommitted is not None else self.tables
        )
        self.uncommitted = None

    def connect(self, *_):
        update_methods = dict.fromkeys(
            ["executeUpdate", "executeLargeUpdate"], self.change
        )
        return mock.Mock(
            createStatement=lambda: mock.Mock(
                executeQuery=self.count, **update_methods
            ),
            commit=lambda: self.end(keep=True),
            rollback=lambda: self.end(keep=False),
        )


@pytest.fixture
def database():
    fake_db = FakeDatabase(entries=[("old",)])
    with (
        mock.patch.object(relational, "_connect", fake_db.connect),
        mock.patch.object(DataFrameWriter, "jdbc", lambda *args: fake_db.write(*args)),
    ):
        yield fake_db


@pytest.fixture
def names(spark):
    return spark.createDataFrame([("a",), ("a",), ("b",)], "name string")


def test_append_jdbc_inserts_rows_and_drops_staging_table(database, names):
    assert append_jdbc(names, JDBC_URL, "entries", user="made-up") == 3
    assert append_jdbc(names.limit(0), JDBC_URL, "other.new") == 0
    assert database.tables == {
        "entries": [("old",), ("a",), ("a",), ("b",)],
        "other.new": [],
    }


@pytest.mark.parametrize("step", ["write", "insert"])
def test_failed_append_leaves_target_unchanged(database, names, step):
    database.fails_at = step
    with pytest.raises(Py4JError):
        append_jdbc(names, JDBC_URL, "entries")
    assert database.tables == {"entries": [("old",)]}


def test_rows_staged_by_task_retries_are_deduplicated(database, names):
    database.deliver = lambda rows: rows + rows[:2]
    append_jdbc(names, JDBC_URL, "entries")
    assert database.tables == {"entries": [("old",), ("a",), ("a",), ("b",)]}


def test_append_rolls_back_on_row_count_mismatch(database, names):
    database.deliver = lambda rows: rows[1:]
    with pytest.raises(RuntimeError, match="instead of 3"):
        append_jdbc(names, JDBC_URL, "entries")
    assert database.tables == {"entries": [("old",)]}


def test_committed_append_succeeds_when_staging_cleanup_fails(database, names):
    database.fails_at = "drop"
    assert (
        append_jdbc(names, JDBC_URL, "entries") == len(database.tables["entries"]) - 1
    )


def test_load_universities_writes_to_external_database(spark, database, table):
    response = {
        "response_id": 1,
        "fetched_at": timestamp_at(0),
        "asked_country": "Chile",
        "http_status": 200,
    }
    responses_df = make_input_df(
        spark, "university_responses", [response | {"payload": '[{"name":"U"},7]'}]
    )
    assert (
        universities.load_universities(responses_df, JDBC_URL, "directory", table) == 1
    )
    assert "U" in database.tables["directory"][0] and table.rejects().count() == 1


def test_append_fails_without_jdbc_driver(names):
    with pytest.raises(Py4JError, match="No suitable driver"):
        append_jdbc(names, JDBC_URL, "entries")
