"""Count the paths in arbitrarily nested JSON records.

Spark has no recursive expressions, and emulating them with array functions is several times slower
than traversing the records in Python. Each batch is pre-aggregated by path before the shuffle.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    float: "number",
}


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def _parse_records(payload: bytes) -> list[dict]:
    try:
        text = payload.decode(errors="replace")
        body = json.loads(text, parse_int=float, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return []
    data = body.get("data") if isinstance(body, dict) else None
    return (
        [item for item in data if isinstance(item, dict)]
        if isinstance(data, list)
        else []
    )


def _collect_path_types(record: dict) -> list[tuple[str, str]]:
    path_types, stack = [], list(record.items())
    while stack:
        path, value = stack.pop()
        json_type = _JSON_TYPES.get(type(value), "null")
        path_types.append((path, json_type))
        if json_type == "object":
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif json_type == "array":
            stack += [(f"{path}[]", child) for child in value]
    return path_types


def _count_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, record_counts = Counter(), Counter()
        for envelope in batch.column(0):
            for path_types in map(
                _collect_path_types, _parse_records(envelope.as_buffer().to_pybytes())
            ):
                value_counts.update(path_types)
                record_counts.update(set(path_types))
        yield pa.record_batch(
            {
                "path": pa.array(
                    [path.encode(errors="replace") for path, _ in value_counts],
                    pa.string(),
                ),
                "json_type": pa.array(
                    [json_type for _, json_type in value_counts], pa.string()
                ),
                "n_values": pa.array(value_counts.values(), pa.int64()),
                "n_records": pa.array(
                    [record_counts[path_type] for path_type in value_counts], pa.int64()
                ),
            }
        )


def count_paths(envelopes: DataFrame) -> DataFrame:
    """Count the values, and the records that contain them, per path and JSON type.

    ``envelopes`` has a single column of raw JSON text, which is parsed only here. Records are the
    objects in the ``data`` array; any other payload yields no records. A nested member appends
    ``.`` and its name to the path, and an array element appends ``[]``.
    """
    schema = "path string, json_type string, n_values long, n_records long"
    return (
        envelopes.mapInArrow(_count_paths_in_batches, schema)
        .groupBy("path", "json_type")
        .agg(F.sum("n_values").alias("n_values"), F.sum("n_records").alias("n_records"))
    )
