"""Record-by-record versions of the jobs in plain Python, for the tests to compare with."""

from __future__ import annotations

import copy
import json

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from tenderlake.schemas import KEY, NOTICE, get_types_by_path

INVALID = object()
TYPES_BY_PATH = get_types_by_path(NOTICE)


def try_parse_json(text: str | None) -> object:
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return INVALID


def text_or_none(value: object) -> str | None:
    return value if isinstance(value, str) else None


def is_number(value: object) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def coerce_to_type(value: object, kind) -> object:
    """The value as a column of that type holds it, or ``None``."""
    match kind:
        case StringType():
            return text_or_none(value)
        case DoubleType() if is_number(value):
            return float(value)
        case IntegerType() | LongType() if is_number(value) and value == int(value):
            return (
                int(value)
                if abs(value) < (2**31 if kind == IntegerType() else 2**63)
                else None
            )
        case StructType() if isinstance(value, dict):
            return {
                field.name: coerce_to_type(value.get(field.name), field.dataType)
                for field in kind
            }
    return None


def parse_payload_elements(text: str | None) -> list | None:
    body = try_parse_json(text)
    if isinstance(body, dict):
        body = body.get("data", [body])
        body = [] if body is None else body
    return body if isinstance(body, list) else None


def extract_page_records(pages: list[dict]) -> list[tuple[dict, int, dict]]:
    """Each record of an envelope with its page and position, in order of arrival."""
    found = []
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        body = try_parse_json(page["payload"])
        data = (
            body.get("data")
            if page["http_status"] == 200 and isinstance(body, dict)
            else None
        )
        if isinstance(data, list):
            found += [
                (page, pos, item)
                for pos, item in enumerate(data)
                if isinstance(item, dict)
            ]
    return found


def get_latest_records(stored: list[dict]) -> list[dict]:
    in_order = sorted(stored, key=lambda row: row["doc_id"])
    return list({row[KEY]: row for row in in_order if row[KEY] is not None}.values())


def join_strings(items: object) -> str:
    return (
        ", ".join(x for x in items if isinstance(x, str))
        if isinstance(items, list)
        else ""
    )


def set_untyped(document: dict, path: str, value: object) -> None:
    extra = try_parse_json(document["extra_json"])
    parent = root = extra if isinstance(extra, dict) else {}
    *steps, last = path.split(".")
    for step in steps:
        if not isinstance(parent.get(step), dict):
            parent[step] = {}
        parent = parent[step]
    parent[last] = value
    document["extra_json"] = json.dumps(root)


def _apply_patch(document: dict, patch: dict) -> None:
    for path, value in sorted(patch.items()):
        if path not in TYPES_BY_PATH:
            set_untyped(document, path, value)
        elif path != KEY and (
            value is None or coerce_to_type(value, TYPES_BY_PATH[path]) is not None
        ):
            parent, _, leaf = path.rpartition(".")
            if parent and document[parent] is None:
                document[parent] = coerce_to_type({}, TYPES_BY_PATH[parent])
            (document[parent] if parent else document)[leaf] = coerce_to_type(
                value, TYPES_BY_PATH[path]
            )


def replay_requests(
    stored: list[dict],
    patches: list[dict],
    deletions: list[dict],
    paths: list[str] | None = None,
) -> list[dict]:
    """Run the requests one at a time, each on the earliest copy of its key that is left."""
    copies: dict[str | None, list[dict]] = {}
    for document in sorted(copy.deepcopy(stored), key=lambda row: row["doc_id"]):
        copies.setdefault(document[KEY], []).append(document)
    log = {
        (row["requested_at"], is_deletion, row["request_id"]): row
        for is_deletion, rows in enumerate([patches, deletions])
        for row in rows
    }
    for (_, is_deletion, _), row in sorted(log.items()):
        if row["notice_key"] is None or not copies.get(row["notice_key"]):
            continue
        if is_deletion:
            copies[row["notice_key"]].pop(0)
        elif isinstance(patch := try_parse_json(row["new_data"]), dict):
            wanted = {
                path: v for path, v in patch.items() if paths is None or path in paths
            }
            _apply_patch(copies[row["notice_key"]][0], wanted)
    return [document for group in copies.values() for document in group]


def normalize_documents(documents: list[dict]) -> dict[int, dict]:
    """Documents by id, with ``extra_json`` as a value, since its spelling is open."""

    def value_of(text: str | None) -> object:
        return text if try_parse_json(text) is INVALID else try_parse_json(text)

    return {
        row["doc_id"]: row | {"extra_json": value_of(row["extra_json"])}
        for row in documents
    }


def replay_events(
    stored: list[dict], pages: list[dict], patches: list[dict], deletions: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Insert, update and delete one at a time. Gives each change, and the documents left."""
    copies: dict[str | None, list[dict]] = {}
    for document in sorted(copy.deepcopy(stored), key=lambda row: row["doc_id"]):
        copies.setdefault(document[KEY], []).append(document)
    events = {
        (p["fetched_at"], 0, p["page_id"], pos): r
        for p, pos, r in extract_page_records(pages)
    }
    for step, rows in enumerate([patches, deletions], 1):
        events |= {
            (row["requested_at"], step, row["request_id"], 0): row for row in rows
        }

    journal = []
    last_id = max([0, *(row["doc_id"] for row in stored)])
    for (_, step, source_id, pos), event in sorted(events.items()):
        before = after = None
        if step == 0:
            last_id += 1
            after = {
                "doc_id": last_id,
                **coerce_to_type(event, NOTICE),
                "extra_json": _serialize_extra_fields(event),
            }
            copies.setdefault(after[KEY], []).append(after)
        elif event["notice_key"] is None or not copies.get(event["notice_key"]):
            continue
        elif step == 2:
            before = copies[event["notice_key"]].pop(0)
        elif isinstance(patch := try_parse_json(event["new_data"]), dict):
            before = copy.deepcopy(after := copies[event["notice_key"]][0])
            _apply_patch(after, patch)
        else:
            continue
        place = {
            "action": ("insert", "update", "delete")[step],
            "source_id": source_id,
            "pos": pos,
        }
        journal.append(place | {"before": before, "after": copy.deepcopy(after)})
    return journal, [document for group in copies.values() for document in group]


def _serialize_extra_fields(record: dict) -> str:
    others = {name: value for name, value in record.items() if name not in NOTICE.names}
    for name in NOTICE.names:
        if isinstance(TYPES_BY_PATH[name], StructType) and isinstance(
            record.get(name), dict
        ):
            if nested := {
                k: v
                for k, v in record[name].items()
                if k not in TYPES_BY_PATH[name].names
            }:
                others[name] = nested
    return json.dumps(others)
