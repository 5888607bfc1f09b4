"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, collect_rows

EDGE_CASE_TEXTS = [None, "", " \t\r\n ", "one", "ÀB 日本語 😀 \x00 x\u00a0y", "!!! 123"]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ke mi so ru na pe lo vi du"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys(names, lit("clash")))


def documents(spark: SparkSession, rows: list, *conflicting_columns: str) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or from texts numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    docs_df = spark.createDataFrame(pairs, "doc_id long, text string")
    return with_conflicting_columns(docs_df, *conflicting_columns).coalesce(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def sample(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, table: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        expected = [dict(zip(column_names, row)) for row in result.fetchall()]
    assert df.columns == column_names
    assert_same_rows(collect_rows(df), expected)
