"""Partial updates, expressed as JSON objects that map dotted paths to new values.

A path in the typed schema sets that column; any other path sets a member of ``extra_json``.
Conflicts are resolved per path by last-write-wins, so all requests for a document are first merged
into one row, which is then applied in a single pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    create_map,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    parse_json,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StructType

from tenderlake import schemas
from tenderlake.functions import json_text
from tenderlake.functions import json_values as J

REQUEST_ORDER = ["requested_at", "request_id"]
# Columns produced by ``merge_patches`` and consumed by ``apply_patches``.
MERGED_PATCH_COLUMNS = ["set_paths", "set_values", "set_extra"]


def parse_patches(requests: DataFrame) -> DataFrame:
    """Parse ``new_data`` into a ``patch`` column, which is null unless it is a JSON object."""
    parsed = J.with_json(requests, "new_data", "patch")
    return parsed.withColumn("patch", when(J.is_object("patch"), col("patch")))


def _has_type_mismatch(schema: StructType) -> Column:
    paths_by_type = defaultdict(list)
    for path, data_type in schemas.get_types_by_path(schema).items():
        paths_by_type[data_type].append(path)
    is_mismatch = lit(False)
    for data_type, paths in paths_by_type.items():
        is_mismatch |= col("path").isin(paths) & ~J.conforms_to_type(
            col("value"), data_type
        )
    return is_mismatch


@cache
def _raw_patch_members() -> Column:
    """Return the ``name`` and raw ``text`` of ``new_data`` members, keeping the last per name."""

    def deduplicate_by_name(members: Column) -> Column:
        names = members["name"]

        def is_last_occurrence(member: Column, i: Column) -> Column:
            return array_position(reverse(names), member["name"]) == size(members) - i

        has_unique_names = size(array_distinct(names)) == size(members)
        return when(has_unique_names, members).otherwise(
            F.filter(members, is_last_occurrence)
        )

    return json_text.bind_once(
        json_text.member_texts(col("new_data")), deduplicate_by_name
    )


def explode_patch_members(parsed: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Explode patches into one row per member, plus one row per malformed request.

    Each member has a ``path``, a parsed ``value`` and the value's raw ``text``. ``reason`` is null
    for valid members. Otherwise it is not_an_object, key_is_fixed or mistyped, and ``content``
    holds the rejected text.
    """
    passthrough_columns = [
        name for name in parsed.columns if name not in ("patch", "new_data")
    ]
    is_malformed = isnull("patch")
    members = (
        parsed.select(
            *passthrough_columns,
            is_malformed.alias("_unreadable"),
            when(is_malformed, col("new_data")).alias("_text"),
            posexplode_outer(when(~is_malformed, _raw_patch_members())).alias(
                "pos", "_member"
            ),
        )
        .where(col("_unreadable") | isnotnull("_member"))
        .withColumns({"path": col("_member.name"), "text": col("_member.text")})
        .drop("_member")
        .transform(J.with_json, "text", "value")
    )
    reason = (
        when(col("_unreadable"), "not_an_object")
        .when(col("path") == key, "key_is_fixed")
        .when(_has_type_mismatch(schema), "mistyped")
    )
    content = when(col("_unreadable"), col("_text")).when(
        isnotnull("reason"), to_json(create_map("path", "value"))
    )
    return (
        members.withColumn("reason", reason)
        .withColumn("content", content)
        .drop("_unreadable", "_text")
    )


def _member_to_writes(schema: StructType) -> Column:
    """Expand a patch member into an array of single-path writes.

    Setting a struct also sets each of its leaf fields, and setting a leaf creates its parent.
    """

    def build_write(path: Column, value: Column) -> Column:
        text = coalesce(to_json(value), lit("null"))
        return struct(path.alias("path"), text.alias("value"))

    typed_write = build_write(col("path"), col("value"))
    raw_write = struct("path", col("text").alias("value"))
    is_typed = col("path").isin(*schemas.get_types_by_path(schema))
    writes = array(when(is_typed, typed_write).otherwise(raw_write))
    for field in schema:
        if isinstance(field.dataType, StructType):
            leaves_by_path = {
                f"{field.name}.{leaf}": leaf for leaf in field.dataType.names
            }
            leaf_writes = [
                build_write(lit(path), J.get_path("value", leaf))
                for path, leaf in leaves_by_path.items()
            ]
            parent_write = build_write(lit(field.name), parse_json(lit("{}")))
            writes = (
                when(col("path") == field.name, array(typed_write, *leaf_writes))
                .when(
                    col("path").isin(*leaves_by_path), array(typed_write, parent_write)
                )
                .otherwise(writes)
            )
    return writes


def _path_to_field_name(path: str) -> str:
    return path.replace(".", "__")


def _typed_value(path: str, data_type: DataType) -> Column:
    """Return the value of ``path`` in the ``_typed`` map, or an existence flag for a struct."""
    value = try_element_at("_typed", lit(path))
    typed_value = (
        J.is_object(value)
        if isinstance(data_type, StructType)
        else J.cast_unpacked(value, data_type)
    )
    return typed_value.alias(_path_to_field_name(path))


def merge_patches(
    members: DataFrame, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Merge valid patch members into one row per key, with ``MERGED_PATCH_COLUMNS``.

    ``schema`` may nest structs one level deep. Each row holds one write per path, so it is no
    larger than the resulting document.
    """
    writes = members.where(isnull("reason")).select(
        *keys,
        *REQUEST_ORDER,
        col("path").alias("member"),
        inline(_member_to_writes(schema)),
    )
    # Break ties within a request by member name, so dotted leaf paths override their parent struct.
    sortable_write = struct(*REQUEST_ORDER, "member", "path", "value")
    last_writes = writes.groupBy(*keys, "path").agg(
        F.max(sortable_write).alias("write")
    )

    types_by_path = schemas.get_types_by_path(schema)
    is_typed = col("path").isin(*types_by_path)
    entry = struct("path", parse_json("write.value"))
    merged = last_writes.groupBy(*keys).agg(
        map_from_entries(collect_list(when(is_typed, entry))).alias("_typed"),
        sort_array(collect_list(when(~is_typed, col("write")))).alias("_untyped"),
    )
    return merged.select(
        *keys,
        map_keys("_typed").alias("set_paths"),
        struct(
            *[
                _typed_value(path, data_type)
                for path, data_type in types_by_path.items()
            ]
        ).alias("set_values"),
        transform("_untyped", lambda w: struct(w["path"], w["value"])).alias(
            "set_extra"
        ),
    )


def _patched_value(path: str, current_value: Column) -> Column:
    is_set = array_contains("set_paths", path)
    return when(is_set, col(f"set_values.{_path_to_field_name(path)}")).otherwise(
        current_value
    )


@cache
def _patched_extra(extra_col: str) -> Column:
    valid_json = when(isnotnull(J.parse_strict(extra_col)), col(extra_col))
    patched_json = json_text.set_members(valid_json, col("set_extra"))
    return when(array_size("set_extra") > 0, patched_json).otherwise(col(extra_col))


def get_patch_value(patch: Column, path: str, schema: StructType) -> Column:
    """Return the value a parsed patch assigns to a typed leaf as ``struct<value>``, else null."""
    types_by_path, (parent, _, leaf) = schemas.get_types_by_path(
        schema
    ), path.rpartition(".")

    def value_from_member(name: str, *subpath: str) -> Column:
        member = J.get_path(patch, name)
        value = J.cast_unpacked(
            J.get_path(member, *subpath), types_by_path[path]
        ).alias("value")
        return when(
            member.isNotNull() & J.conforms_to_type(member, types_by_path[name]),
            struct(value),
        )

    return (
        coalesce(value_from_member(path), value_from_member(parent, leaf))
        if parent
        else value_from_member(path)
    )


def apply_patches(
    documents: DataFrame, schema: StructType, extra_col: str = schemas.EXTRA
) -> DataFrame:
    """Apply and then drop ``MERGED_PATCH_COLUMNS``, which are null for unchanged documents.

    Paths outside ``schema`` are ignored if ``documents`` has no ``extra_col`` column.
    """
    patched_columns = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            paths = {leaf: f"{field.name}.{leaf}" for leaf in field.dataType.names}
            leaves = [
                _patched_value(path, col(path)).alias(leaf)
                for leaf, path in paths.items()
            ]
            struct_exists = _patched_value(field.name, isnotnull(field.name))
            patched_columns[field.name] = when(struct_exists, struct(*leaves))
        else:
            patched_columns[field.name] = _patched_value(field.name, col(field.name))

    if extra_col in documents.columns:
        patched_columns[extra_col] = _patched_extra(extra_col)
    return documents.withColumns(patched_columns).drop(*MERGED_PATCH_COLUMNS)
