"""Connected components of a graph that may have long paths and high-degree vertices.

Each iteration hash-partitions the edges into partitions of bounded size, so high-degree vertices
do not cause skew. Every partition is contracted to its local components, and the next iteration
merges those that share a vertex. The graph shrinks with each iteration, regardless of its diameter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tenderlake.operators.joins import LookupTable
from tenderlake.session import (
    checkpoint,
    checkpoint_with_metrics,
    limit,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)


def _contract_partition(edges: pa.Table) -> pa.Table:
    """Map each vertex in a partition to the lowest-ranked vertex of its local component."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    encoded = endpoints.dictionary_encode()
    codes = encoded.indices.to_numpy()
    ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[codes], 2)

    root = np.arange(len(rank_order))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]

    vertices = encoded.dictionary.take(rank_order)
    return pa.table(
        {
            "vertex": vertices,
            "rank": ranks[rank_order][root],
            "root": vertices.take(root),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex`` and ``component`` for every endpoint of the edges ``(a, b)``.

    Vertex ids are strings, and a component is labelled with the id of one of its vertices.
    Self-loops are ignored.
    """
    rows_per_task = limit(edges.sparkSession, "rowsPerTask")
    mappings = []
    while True:
        distinct_edges = edges.where(col("a") != col("b")).distinct()
        edges, metrics = checkpoint_with_metrics(distinct_edges, n=count(lit(1)))
        if not metrics["n"]:
            break
        seed = lit(len(mappings))
        n_partitions = math.ceil(metrics["n"] / rows_per_task)
        roots = checkpoint(
            edges.select(
                "a",
                "b",
                xxhash64(seed, "a").alias("rank_a"),
                xxhash64(seed, "b").alias("rank_b"),
                pmod(xxhash64(seed, "a", "b"), lit(n_partitions)).alias("share"),
            )
            .groupBy("share")
            .applyInArrow(_contract_partition, "vertex string, rank long, root string")
            # A vertex has at most one root per partition.
            .groupBy("vertex")
            .agg(array_sort(collect_set(struct("rank", "root")))["root"].alias("roots"))
        )
        mappings.append(roots.select("vertex", col("roots")[0].alias("component")))
        edges = roots.select(col("roots")[0].alias("a"), explode("roots").alias("b"))

    result = mappings.pop() if mappings else edges.toDF("vertex", "component")
    for mapping in reversed(mappings):
        component_lookup = LookupTable(
            result.toDF("component", "_merged"), ["component"]
        )
        result = component_lookup.join(mapping, "left").select(
            "vertex", coalesce("_merged", "component").alias("component")
        )
    return result
