"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Documents with identical shingle sets are deduplicated into one equivalence class, so duplicates
   add no further cost.
2. A class is pruned if too many of its shingles occur in no other class.
3. The remaining classes are partitioned into bounded-size groups of similar classes. Each group
   stores the union of its members' shingles.
4. The matrix is an inverted index from shingles to groups. It routes each class, as a query, to the
   groups that share one of its rarest shingles (prefix filtering).
5. The query's overlap with a group's union is an upper bound on its overlap with any member. The
   group is verified member by member only if that bound reaches the threshold.

Verifying a group emits link counts and a spanning forest, never the individual pairs.

Counting links requires comparing all pairs of groups in a family of near-duplicates. Computing only
the components is much cheaper: each group of a large family is first compared with two neighbours,
and candidate generation then skips the groups that are already connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    isnotnull,
    lit,
    mode,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tenderlake.llm.batches import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    run_starts,
    hash_shingles,
    slice_batches,
    sorted_unique,
    split_words,
    select_text_columns,
)
from tenderlake.operators.components import connected_components
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.ordering import with_window_columns, top_per_group
from tenderlake.session import checkpoint, checkpoint_with_metrics

# Sentinel owner for a shingle that is known to occur in multiple classes.
_MULTIPLE_OWNERS = 0
_ENTRIES_PER_BUCKET = 1_000_000
_NUM_NEIGHBOURS = 2
# Below this size, comparing a component again is cheaper than giving it dedicated groups.
_MIN_FAMILY_SIZE = 32

Batches = Iterator[pa.RecordBatch]


def cluster_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    group_shingles: int = 50_000,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``
    percent. ``component_id`` is the smallest id in the connected component, and ``n_links`` is the
    number of other documents linked directly. Shingles are compared by their 64-bit hashes.
    ``group_shingles`` is the size at which groups are split; it affects performance, never the
    result. If ``count_links`` is false, ``n_links`` is omitted and the same components are computed
    in time roughly linear in the size of a family of near-duplicates.

    A null or blank text has no shingles and no links. A text of fewer than ``shingle_words`` words
    is a single shingle. Texts are not truncated. Rows with the same id count as one document, rows
    with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must lie in 1..100, not {percent}")
    texts = select_text_columns(docs).where(col("doc_id").isNotNull())
    digests = texts.mapInArrow(
        partial(_digest_batches, n=shingle_words),
        "doc_id long, owner long, rest long, size long",
    )
    documents, metrics = checkpoint_with_metrics(
        digests.groupBy("doc_id")
        .agg(F.max(struct("owner", "rest", "size")).alias("set"))
        .select("doc_id", "set.*"),
        shingles=zeroifnull(F.sum("size")),
    )
    classes = checkpoint(
        documents.where("size > 0")
        .groupBy("owner", "rest", "size")
        .agg(F.min("doc_id").alias("class_id"), count(lit(1)).alias("copies"))
    )

    exclusive_counts = _count_exclusive_shingles(
        texts, shingle_words, metrics["shingles"]
    )
    candidates = classes.join(exclusive_counts, "owner", "left").where(
        col("size") - zeroifnull("private") >= _min_overlap(col("size"), percent)
    )
    shingle_sets = _build_class_shingle_sets(texts, candidates, shingle_words)
    members = _assign_groups(
        _rank_shingles_by_frequency(shingle_sets, percent), group_shingles
    )
    salted_members = members.where(isnotnull("shares"))
    if count_links or salted_members.isEmpty():
        matches = _verify_tiles(_build_tiles(members, percent), percent)
    else:
        matches = _verify_tiles(_build_neighbour_tiles(salted_members), percent)
        matches = matches.union(
            _verify_tiles(
                _build_tiles(_assign_families(members, matches), percent), percent
            )
        )

    link_counts = matches.groupBy("class_id").agg(F.sum("links").alias("links"))
    per_class = classes.join(link_counts, "class_id", "left").join(
        _find_components(matches), "class_id", "left"
    )
    class_results = per_class.select(
        "owner",
        "rest",
        coalesce("component_id", "class_id").alias("component_id"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
    joined = LookupTable(class_results.where("n_links > 0"), ["owner", "rest"]).join(
        documents, "left"
    )
    result = joined.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def _min_overlap(size: Column, percent: int) -> Column:
    return floor((size * percent + 99) / 100)


def _compute_shingle_sets(
    batch: pa.RecordBatch, n: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's shingle set and the two halves of that set's 128-bit digest."""
    shingles, offsets = hash_shingles(split_words(batch["text"]), n)
    shingle_sets = [sorted_unique(part) for part in np.split(shingles, offsets[1:-1])]
    digests = b"".join(map(xxhash.xxh3_128_digest, shingle_sets))
    return shingle_sets, np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _digest_batches(batches: Batches, n: int) -> Batches:
    for batch in slice_batches(batches):
        shingle_sets, (owner, rest) = _compute_shingle_sets(batch, n)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "owner": owner, "rest": rest, "size": sizes}
        )


def _count_exclusive_shingles(texts: DataFrame, n: int, n_shingles: int) -> DataFrame:
    """Return, per ``owner``, a lower bound on the number of shingles found in no other class.

    Sampling half of the hash range and truncating hashes to 32 bits is enough to prune texts with
    little overlap. Both can only lower the count, which leaves more candidates for the exact steps.
    Entries are shuffled as arrays, one row per slice and bucket, and shingles are deduplicated
    within each slice.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(2 * parallelism, math.ceil(n_shingles / 2 / _ENTRIES_PER_BUCKET))

    def bucket_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingle_sets, (owner, _) = _compute_shingle_sets(batch, n)
            shingles = np.concatenate(shingle_sets)
            owners = np.repeat(
                owner, [len(shingle_set) for shingle_set in shingle_sets]
            )
            shingles, owners = _resolve_key_owners(
                shingles[shingles >= 0], owners[shingles >= 0]
            )
            yield _pack_buckets(
                (shingles >> 32) % n_buckets,
                key=shingles.astype(np.int32),
                owner=owners,
            )

    def count_in_bucket(table: pa.Table) -> pa.Table:
        _, owners = _resolve_key_owners(
            _flatten_column(table, "key"), _flatten_column(table, "owner")
        )
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table(
            _pack_buckets(owners % n_buckets, owner=owners, n=counts.astype(np.int32))
        )

    def sum_by_owner(table: pa.Table) -> pa.Table:
        owners, codes = np.unique(_flatten_column(table, "owner"), return_inverse=True)
        counts = np.bincount(codes, _flatten_column(table, "n"), len(owners)).astype(
            np.int64
        )
        return pa.table({"owner": owners, "private": counts})

    return (
        texts.mapInArrow(
            bucket_shingles, "bucket long, key array<int>, owner array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(count_in_bucket, "bucket long, owner array<long>, n array<int>")
        .groupBy("bucket")
        .applyInArrow(sum_by_owner, "owner long, private long")
    )


def _resolve_key_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key with its owner, or ``_MULTIPLE_OWNERS`` if it has several."""
    if not len(keys):
        return keys, owners
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = run_starts(keys)
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return keys[starts], np.where(min_owner == max_owner, min_owner, _MULTIPLE_OWNERS)


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with its entries collected into arrays."""
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    offsets = np.append(starts, len(order))
    list_columns = {
        name: list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]], **list_columns})


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _build_class_shingle_sets(
    texts: DataFrame, classes: DataFrame, n: int
) -> DataFrame:
    """Return ``class_id``, ``copies``, ``size`` and ``shingles`` for the given classes."""

    def add_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingle_sets, (owner, _) = _compute_shingle_sets(batch, n)
            offsets = lengths_to_offsets(
                [len(shingle_set) for shingle_set in shingle_sets]
            )
            columns = batch.select(["doc_id", "copies", "size"])
            with_shingles = columns.append_column(
                "shingles", list_array(np.concatenate(shingle_sets), offsets)
            )
            yield with_shingles.filter(owner == batch["owner"].to_numpy())

    representatives = classes.select(
        col("class_id").alias("doc_id"), "owner", "copies", "size"
    )
    class_texts = LookupTable(representatives, ["doc_id"]).join(
        texts, "inner", unique=True
    )
    shingle_sets = class_texts.mapInArrow(
        add_shingles, "doc_id long, copies long, size long, shingles array<long>"
    )
    return checkpoint(shingle_sets.withColumnRenamed("doc_id", "class_id"))


def _rank_shingles_by_frequency(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each class with its shared shingles (rarest first), ``n_rarest`` and an ``anchor``.

    Two linked classes always have a shingle in common among their first ``n_rarest`` (the prefix).
    The anchor is the max-hash of the remaining, more frequent shingles, so small edits or a shared
    footer rarely change it.
    """
    entries = shingle_sets.select("class_id", explode("shingles").alias("shingle"))
    # Checkpoint before the join so that AQE can split the skewed partitions of frequent shingles.
    shared_shingles = checkpoint(entries.groupBy("shingle").count().where("count > 1"))
    ranked = (
        entries.join(shared_shingles, "shingle")
        .repartition("class_id")
        .groupBy("class_id")
        .agg(
            sort_array(collect_set(struct("count", "shingle")))["shingle"].alias(
                "shingles"
            )
        )
        .join(shingle_sets.select("class_id", "copies", "size").distinct(), "class_id")
    )
    min_overlap = _min_overlap(col("size"), percent).cast("int")
    prefix_length = F.size("shingles") - min_overlap + 1
    return checkpoint(
        ranked.where(prefix_length > 0).withColumns(
            {
                "n_rarest": prefix_length,
                "anchor": array_max(F.slice("shingles", prefix_length, min_overlap)),
            }
        )
    )


def _assign_groups(classes: DataFrame, group_shingles: int) -> DataFrame:
    """Assign each class a ``group`` by its anchor, salting anchors that are too large for one."""
    n_splits = ceil(F.sum(F.size("shingles") + 16) / group_shingles)
    large_anchors = (
        classes.groupBy("anchor").agg(n_splits.alias("shares")).where("shares > 1")
    )
    salt = pmod(xxhash64("class_id"), coalesce("shares", lit(1)))
    with_splits = LookupTable(large_anchors, ["anchor"]).join(classes, "left")
    return with_splits.withColumn("group", xxhash64("anchor", salt))


def _collect_groups(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``group`` with its ``members``, without and with their shingle ``union``."""
    member = struct("class_id", "copies", "size", "shingles")
    groups = checkpoint(
        members.groupBy("group").agg(collect_list(member).alias("members"))
    )
    return groups, groups.withColumn(
        "union", array_distinct(flatten("members.shingles"))
    )


def _explode_prefix_shingles() -> Column:
    return explode(F.slice("shingles", 1, "n_rarest")).alias("shingle")


def _build_neighbour_tiles(members: DataFrame) -> DataFrame:
    """Pair each group with itself and with the groups that most often precede it in the matrix."""
    groups, targets = _collect_groups(members)
    entries = (
        members.select("group", _explode_prefix_shingles())
        .groupBy("shingle", "group")
        .count()
    )
    with_previous = with_window_columns(
        entries, ["shingle"], ["group"], previous={"target": col("group")}
    )
    votes = (
        with_previous.dropna()
        .groupBy("group", "target")
        .agg(F.sum("count").alias("votes"))
    )
    cross_group_tiles = (
        top_per_group(
            votes, ["group"], [desc("votes"), "target"], _NUM_NEIGHBOURS, "rank"
        )
        .join(groups, "group")
        .select(col("target").alias("group"), col("members").alias("queries"))
        .join(targets, "group")
    )
    return cross_group_tiles.unionByName(targets, allowMissingColumns=True).drop(
        "group"
    )


def _assign_families(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``family``, the class's component so far (null unless large), and split groups by it."""
    components = _find_components(matches).withColumnRenamed("component_id", "family")
    large_families = (
        components.groupBy("family").count().where(col("count") >= _MIN_FAMILY_SIZE)
    )
    class_families = LookupTable(large_families.drop("count"), ["family"]).join(
        components, "left_semi"
    )
    with_family = LookupTable(class_families, ["class_id"]).join(
        members, "left", unique=True
    )
    return with_family.withColumn("group", xxhash64("group", "family"))


def _find_cross_group_pairs(matrix: DataFrame) -> DataFrame:
    """Self-join the matrix on shingle, pairing ``q`` and ``g`` across groups not in one family."""
    is_ordered = col("q.group") < col("g.group")
    if "family" not in matrix.columns:
        return matrix.alias("q").join(matrix.alias("g"), "shingle").where(is_ordered)
    # Exclude each shingle's most frequent family from the query side, so that the join never
    # generates pairs within that family.
    by_shingle = matrix.where(isnotnull("family")).groupBy("shingle")
    leaders = LookupTable(by_shingle.agg(mode("family").alias("leader")), ["shingle"])
    flagged = leaders.join(matrix, "left").withColumn(
        "leads", expr("(family = leader) IS TRUE")
    )
    not_same_family = expr("(q.family = g.family) IS NOT TRUE")
    pairs = flagged.where("NOT leads").alias("q").join(flagged.alias("g"), "shingle")
    return pairs.where(col("g.leads") | (is_ordered & not_same_family))


def _build_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Build tiles: a group's ``union`` and ``members``, plus the ``queries`` to compare with them.

    Null ``queries`` means that the group is compared with its own members.
    """
    groups, targets = _collect_groups(members)
    group_cols = [name for name in ("group", "family") if name in members.columns]
    matrix = checkpoint(
        members.select(*group_cols, "class_id", "size", _explode_prefix_shingles())
        .repartition("group", "shingle")
        .groupBy(*group_cols, "shingle")
        .agg(
            collect_list("class_id").alias("ids"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )
    )
    candidates = (
        _find_cross_group_pairs(matrix)
        .where(
            (col("q.most") * 100 >= col("g.least") * percent)
            & (col("g.most") * 100 >= col("q.least") * percent)
        )
        .groupBy(col("q.group").alias("group"), col("g.group").alias("target"))
        .agg(array_distinct(flatten(collect_set("q.ids"))).alias("ids"))
    )
    queries = F.filter(
        "members", lambda member: array_contains("ids", member["class_id"])
    )
    cross_group_tiles = (
        candidates.join(groups, "group")
        .select(col("target").alias("group"), queries.alias("queries"))
        .join(targets, "group")
    )
    within_group_tiles = targets.where(F.size("members") > 1)
    return cross_group_tiles.unionByName(
        within_group_tiles, allowMissingColumns=True
    ).drop("group")


class _TileClasses:
    """NumPy view of the member or query classes in one tile row."""

    def __init__(self, structs: pa.StructArray):
        self.ids, self.copies, self.sizes = (
            structs.field(name).to_numpy() for name in ("class_id", "copies", "size")
        )
        self.shingles, self.offsets = flatten_lists(structs.field("shingles"))


def _verify_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    schema = "class_id long, other long, links long"
    return checkpoint(
        tiles.mapInArrow(partial(_verify_tile_batches, percent=percent), schema)
    )


def _verify_tile_batches(batches: Batches, percent: int) -> Batches:
    for batch in batches:
        rows = []
        for queries, members, union in zip(
            batch["queries"], batch["members"], batch["union"]
        ):
            group = _TileClasses(members.values)
            query_classes = _TileClasses(queries.values) if queries.is_valid else group
            rows += _verify_group(
                query_classes, group, np.sort(union.values.to_numpy()), percent
            )
        class_id, other, links = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.record_batch({"class_id": class_id, "other": other, "links": links})


def _verify_group(
    queries: _TileClasses, group: _TileClasses, union: np.ndarray, percent: int
) -> list[tuple]:
    """Compare queries with a group; return ``(class, connected class, link count increment)`` rows."""
    query_positions = np.searchsorted(union, queries.shingles).clip(max=len(union) - 1)
    in_union = union[query_positions] == queries.shingles
    upper_bounds = np.add.reduceat(in_union, queries.offsets[:-1], dtype=np.int64)
    is_candidate = 100 * upper_bounds >= percent * np.maximum(
        queries.sizes, group.sizes.min()
    )
    if not is_candidate.any():
        return []

    member_positions = np.searchsorted(union, group.shingles)
    roots = np.arange(len(group.ids))
    link_counts = np.zeros(len(group.ids), np.int64)
    rows = []
    for query in np.flatnonzero(is_candidate):
        query_slice = slice(*queries.offsets[query : query + 2])
        in_query = np.zeros(len(union), bool)
        in_query[query_positions[query_slice][in_union[query_slice]]] = True
        overlap = np.add.reduceat(
            in_query[member_positions], group.offsets[:-1], dtype=np.int64
        )
        is_linked = 100 * overlap >= percent * (
            queries.sizes[query] + group.sizes - overlap
        )
        if queries is group:
            is_linked[query:] = False
        if is_linked.any():
            link_counts[is_linked] += queries.copies[query]
            root, *other_roots = linked_roots = sorted_unique(roots[is_linked])
            rows.append(
                (queries.ids[query], group.ids[root], group.copies[is_linked].sum())
            )
            rows += [(group.ids[other], group.ids[root], 0) for other in other_roots]
            roots[np.isin(roots, linked_roots)] = root
    return rows + [
        (group.ids[i], group.ids[i], link_counts[i])
        for i in np.flatnonzero(link_counts)
    ]


def _find_components(matches: DataFrame) -> DataFrame:
    """Return ``class_id`` and ``component_id`` for every class with at least one link."""
    edges = matches.select(col("class_id").cast("string"), col("other").cast("string"))
    components = connected_components(edges.toDF("a", "b"))
    components = checkpoint(
        components.select(col("vertex").cast("long").alias("class_id"), "component")
    )
    min_ids = components.groupBy("component").agg(
        F.min("class_id").alias("component_id")
    )
    return (
        LookupTable(min_ids, ["component"]).join(components, "inner").drop("component")
    )
