"""Test helpers for building small tables, comparing rows and inspecting query plans."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, ExitStack
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tenderlake import schemas
from tenderlake.session import configured

# Force small inputs through the large-scale code paths: no broadcasts, salted keys, many partitions.
LARGE_SCALE_CONF = {
    "spark.tenderlake.broadcastBytes": "-1",
    "spark.tenderlake.rowsPerTask": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def timestamp_at(minutes: float) -> datetime:
    return datetime(2026, 2, 2) + timedelta(minutes=minutes)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables not provided are written empty."""
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_document(doc_id: int, key: str | None, **fields) -> dict:
    return {
        "doc_id": doc_id,
        "batch_id": 1,
        "ingested_at": timestamp_at(0),
        schemas.KEY: key,
        **fields,
    }


def page(page_id: int, records: list, minute: float = 0, **overrides) -> dict:
    response = {"http_status": 200, "payload": json.dumps({"data": records})}
    return (
        {
            "page_id": page_id,
            "run_id": 1,
            "fetched_at": timestamp_at(minute),
            "pagina": 1,
        }
        | response
        | overrides
    )


def make_request(
    request_id: int, key: str | None, new_data: object = None, minute: float = 0
) -> dict:
    payload = json.dumps(new_data) if isinstance(new_data, dict) else new_data
    return {
        "request_id": request_id,
        "requested_at": timestamp_at(minute),
        "notice_key": key,
        "new_data": payload,
    }


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(v) for _, v in sorted(row.items()) if not isinstance(v, float)]
    return non_floats, [v for _, v in sorted(row.items()) if isinstance(v, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows are equal as multisets, with a float tolerance for summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys()
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        expected = [dict(zip(column_names, row)) for row in result.fetchall()]
    assert df.columns == column_names
    assert_same_rows(collect_rows(df), expected)


def capture_physical_plans(job: Callable[[], object]) -> list[str]:
    """Run a job and return the physical plan of each DataFrame it checkpoints, collects or writes."""
    plans = []

    def patch_action(cls: type, method_name: str) -> AbstractContextManager:
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(
                getattr(self, "_df", self)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            return original(self, *args, **kwargs)

        return mock.patch.object(cls, method_name, wrapper)

    df_class = type(SparkSession.active().range(0))
    with ExitStack() as stack:
        stack.enter_context(configured(SparkSession.active(), _UNTRUNCATED_PLAN_CONF))
        actions = {
            df_class: "checkpoint collect",
            DataFrameWriter: "parquet saveAsTable",
        }
        for cls, method_names in actions.items():
            for method_name in method_names.split():
                stack.enter_context(patch_action(cls, method_name))
        job()
    return plans


def get_operators_above_scan(plan: str, scan_pattern: str) -> list[list[str]]:
    """Return the ancestor operators of each file scan in the plan that matches the pattern."""
    operator_paths, ancestors = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        ancestors = [
            (depth, name) for depth, name in ancestors if depth < len(line) - len(node)
        ]
        if node.startswith("FileScan") and re.search(scan_pattern, node):
            # A subquery reduces its rows to a single value, so ignore the operators above it.
            operator_paths.append(
                " ".join(name for _, name in ancestors)
                .rpartition("Subquery")[2]
                .split()
            )
        ancestors.append((len(line) - len(node), node.partition(" ")[0]))
    return operator_paths


def count_files_read(df: DataFrame) -> int:
    """Execute the query and count the files scanned. Any exchanges in the plan must be broadcasts."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    plan = plan.plan() if plan.nodeName() == "ResultQueryStage" else plan
    leaves = plan.collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    scans = [scan for scan in scans if scan.nodeName().startswith("Scan parquet")]
    partitions = [
        partition for scan in scans for partition in scan.inputRDD().partitions()
    ]
    return len(
        {
            file.urlEncodedPath()
            for partition in partitions
            for file in partition.files()
        }
    )


def get_formatted_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
