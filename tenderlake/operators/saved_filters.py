"""Evaluate a table of equality filters in a single scan of the documents.

Each document is exploded into path-value pairs, which are joined to one condition of each filter.
The remaining conditions are checked after the join. The query plan is therefore independent of the
number of filters and paths, and duplicate filters are evaluated only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    forall,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    map_from_entries,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.operators.filters import with_members
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.ordering import (
    MAX_PUSHED_RANK,
    with_window_columns,
    top_per_group,
)
from tenderlake.schemas import DOC_ID, KEY, MEMBERS
from tenderlake.session import checkpoint, checkpoint_with_metrics

_NULL_TOKEN = "null"
# Wildcard emitted for every document, as the join key for filters without a non-null condition.
_ANY_TOKEN = "any"
# Placeholder for any object or array. It never equals the value of a valid filter.
_NESTED_TOKEN = "nested"


def _text_token(text: Column) -> Column:
    return concat(lit('"'), text)


def _json_token(value: Column) -> Column:
    """Encode a value as a token. Scalars share a token only if their JSON type and value match."""
    return when(J.is_missing(value), _NULL_TOKEN).otherwise(
        coalesce(
            _text_token(J.as_text(value)),
            J.as_integer(value).cast("string"),
            J.as_number(value).cast("string"),
            J.as_boolean(value).cast("string"),
            lit(_NESTED_TOKEN),
        )
    )


def _column_token(value: Column, data_type: DataType) -> Column:
    """Encode the value of a typed column the same way as ``_json_token``."""
    match data_type:
        case StringType():
            token = _text_token(value)
        case DoubleType():
            as_long = value.try_cast("bigint")
            token = when(value == as_long, as_long.cast("string")).otherwise(
                value.cast("string")
            )
        case StructType():
            token = when(value.isNotNull(), _NESTED_TOKEN)
        case _:
            token = value.cast("string")
    return coalesce(token, lit(_NULL_TOKEN))


def _condition_struct(path: Column, token: Column) -> Column:
    return struct(path.alias("path"), token.alias("token"))


def validate_filters(filters: DataFrame) -> DataFrame:
    """Add each filter's sorted ``conditions`` (path and token) and reject ``reason``, if any."""
    parsed = J.with_json(filters, coalesce("filter_json", lit("{}")), "_filter")
    members = map_entries(J.as_map("_filter"))
    conditions = transform(
        members, lambda m: _condition_struct(m["key"], _json_token(m["value"]))
    )
    reason = (
        when(col("max_rows") < 0, "negative_limit")
        .when(isnull("conditions"), "not_an_object")
        .when(array_contains("conditions.token", _NESTED_TOKEN), "nested_value")
    )
    with_conditions = parsed.withColumn("conditions", sort_array(conditions))
    return with_conditions.withColumn("reason", reason).drop("_filter")


def rejected_filters(filters: DataFrame) -> DataFrame:
    """Return the invalid filters, which never match any document, with their reject reason."""
    return (
        validate_filters(filters)
        .where(isnotnull("reason"))
        .select(*filters.columns, "reason")
    )


def _untyped_path_tokens(variant: Column, max_depth: int) -> Column:
    """Return the path and token of every member of ``variant``, up to ``max_depth`` levels deep."""

    def make_node(segments: Column, value: Column) -> Column:
        return struct(segments.alias("steps"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        members = map_entries(J.as_map_or_empty(parent["value"]))
        # A member whose name contains a dot cannot be addressed by a dotted path.
        addressable = F.filter(members, lambda member: ~member["key"].contains("."))
        return transform(
            addressable,
            lambda m: make_node(array_append(parent["steps"], m["key"]), m["value"]),
        )

    def expand_level(nodes: Column, level: Column) -> Column:
        parents = F.filter(nodes, lambda node: size(node["steps"]) == level)
        return concat(nodes, flatten(transform(parents, get_children)))

    root = array(make_node(array().cast("array<string>"), variant))
    nodes = aggregate(sequence(lit(0), lit(max_depth - 1)), root, expand_level)
    return transform(
        F.filter(nodes, lambda node: size(node["steps"]) > 0),
        lambda node: _condition_struct(
            array_join(node["steps"], "."), _json_token(node["value"])
        ),
    )


def _explode_path_tokens(documents: DataFrame, untyped_depth: int) -> DataFrame:
    """Explode each document into ``path`` and ``token`` rows, with the full map in ``held``."""
    path_types = schemas.get_types_by_path(schemas.NOTICE)
    entries = array(
        *[
            _condition_struct(lit(p), _column_token(col(p), t))
            for p, t in path_types.items()
        ]
    )
    if untyped_depth:
        documents = with_members(documents)
        untyped = _untyped_path_tokens(col(MEMBERS), untyped_depth)
        entries = concat(
            entries, F.filter(untyped, lambda entry: ~entry["path"].isin(*path_types))
        )
    tokenized = J.with_column_once(documents, "held", map_from_entries(entries))
    wildcard = struct(lit("").alias("key"), lit(_ANY_TOKEN).alias("value"))
    all_entries = array_append(map_entries("held"), wildcard)
    return tokenized.select(
        DOC_ID, KEY, "held", inline(all_entries).alias("path", "token")
    )


def evaluate_filters(documents: DataFrame, filters: DataFrame) -> DataFrame:
    """Return ``filter_id``, ``doc_id`` and the key for each filter and matching document.

    A positive ``max_rows`` limits a filter to its first matches in insertion order. Untyped paths
    are read from the ``MEMBERS`` variant; only documents without it are parsed.
    """
    max_rows = col("max_rows")
    has_small_limit = max_rows.between(1, MAX_PUSHED_RANK)
    has_large_limit = max_rows > MAX_PUSHED_RANK
    untyped_paths = F.filter(
        "conditions.path", lambda p: ~p.isin(*schemas.get_types_by_path(schemas.NOTICE))
    )
    valid_filters, metrics = checkpoint_with_metrics(
        validate_filters(filters.fillna(0, ["max_rows"]))
        .where(isnull("reason"))
        .withColumn(
            "question", unhex(sha2(to_json(struct("conditions", max_rows)), 256))
        )
        .select("filter_id", "question", "conditions", max_rows),
        longest_short=F.max(when(has_small_limit, max_rows)),
        n_long=count_if(has_large_limit),
        depth=F.max(
            array_max(transform(untyped_paths, lambda path: size(split(path, r"\."))))
        ),
    )
    # Join on the longest value: long ones, such as keys and tax ids, tend to be the most selective.
    non_null_conditions = F.filter(
        "conditions", lambda condition: condition["token"] != _NULL_TOKEN
    )
    longest = array_max(
        transform(
            non_null_conditions, lambda c: struct(length(c["token"]), c.alias("c"))
        )
    )
    distinct_filters = (
        valid_filters.drop("filter_id")
        .distinct()
        .withColumn(
            "anchor",
            coalesce(longest["c"], _condition_struct(lit(""), lit(_ANY_TOKEN))),
        )
        .select("question", "conditions", max_rows, "anchor.*")
    )

    def is_satisfied(condition: Column) -> Column:
        document_token = try_element_at("held", condition["path"])
        return coalesce(document_token, lit(_NULL_TOKEN)) == condition["token"]

    matches = (
        LookupTable(distinct_filters, ["path", "token"], fans_out=True)
        .join(_explode_path_tokens(documents, metrics["depth"] or 0), "inner")
        .where(forall("conditions", is_satisfied))
        .select("question", max_rows, DOC_ID, KEY)
    )
    if metrics["longest_short"]:
        # For filters without a small limit, each match forms its own group, so none are dropped.
        group_keys = ["question", when(~has_small_limit, col(DOC_ID))]
        ranked = top_per_group(
            matches, group_keys, [DOC_ID], metrics["longest_short"], "_rank"
        )
        matches = ranked.where(~has_small_limit | (col("_rank") <= max_rows)).drop(
            "_rank"
        )
    if metrics["n_long"]:
        matches = checkpoint(matches)
        ranked = with_window_columns(
            matches.where(has_large_limit),
            ["question"],
            [DOC_ID],
            running={"_rank": lit(1)},
        )
        within_limit = ranked.where(col("_rank") <= max_rows).drop("_rank")
        matches = matches.where(~has_large_limit).unionByName(within_limit)

    # A fixed partition count avoids skew: otherwise the few matches of a heavily duplicated filter
    # could all fan out in a single task.
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filter_id_lookup = LookupTable(
        valid_filters.select("question", "filter_id"), ["question"], fans_out=True
    )
    results = filter_id_lookup.join(
        matches.repartition(n_partitions, "question", DOC_ID), "inner"
    )
    return results.select("filter_id", DOC_ID, KEY)
