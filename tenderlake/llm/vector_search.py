"""Exact top-k search by integer inner product, using a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it. By the triangle inequality, a
query at distance ``d`` from the pivot is at least ``|d - r|`` away from a vector at distance ``r``,
and since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, that gives an upper bound on their score.

A pivot's vectors are sorted by distance and partitioned into cells. A query first searches a home
cell of its nearest pivot, and its k-th score there is the threshold for pruning the other cells.
Within a cell it scans annuli outwards from its own distance, and stops once the bound falls below
its k-th score. Queries are shuffled in blocks, so neither side needs to be small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    floor,
    forall,
    format_string,
    greatest,
    least,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tenderlake.llm.batches import (
    flatten_lists,
    list_array,
    offsets_to_parent_indices,
    concat_ranges,
    uniform,
)
from tenderlake.operators.ordering import with_window_columns, top_per_group
from tenderlake.session import checkpoint, checkpoint_with_metrics

_ANNULUS_ROWS = 256
_BANDS_PER_PIVOT = 16
_QUERIES_PER_BLOCK = 512
_NO_SCORE = np.iinfo(np.int64).min
# Overflow sentinel: scores saturate at this value and at its negative.
_OVERFLOW_SCORE = np.iinfo(np.int64).max
# Bounds are computed in floating point, so widen them by this fraction to absorb rounding errors.
_TOLERANCE = 1e-6
_KEYED_VECTOR_SCHEMA = (
    "pivot long, distance double, norm double, vec_id long, vector array<long>"
)
_QUERY_BLOCK_SCHEMA = "pivot long, share long, query_ids array<long>, queries array<long>, floors array<long>"

Batches = Iterator[pa.RecordBatch]


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` ``floor(scale * x)`` for each ``embedding``.

    Rows are dropped if the id or vector is null, or if a component is null or not finite.
    Components that exceed 64 bits are clamped to the long range, which ``search`` treats as an
    overflow. Rows are deduplicated by id, keeping the smallest vector.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)

    def quantize_component(x: Column) -> Column:
        clamped = greatest(
            least(x.cast("double") * scale, lit(2.0**63)), lit(-(2.0**63))
        )
        return floor(clamped)

    valid = vectors.where(col("vec_id").isNotNull() & is_finite)
    return valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(transform("embedding", quantize_component)).alias("vector")
    )


class Band(NamedTuple):
    """Consecutive cells of a pivot, with their distance range and maximum squared norm."""

    shares: range
    inner: float
    outer: float
    norm: float


@dataclass(frozen=True)
class Pivots:
    """Pivot points and up to ``_BANDS_PER_PIVOT`` bands per pivot, used to route queries."""

    points: np.ndarray
    bands: list[list[Band]]


@dataclass(frozen=True)
class PivotIndex:
    """Vector index. ``cells`` has one row per ``(pivot, share)``, its vectors sorted by distance."""

    pivots: Pivots
    cells: DataFrame


def build_index(
    vectors: DataFrame,
    cell_rows: int = 2048,
    max_pivots: int = 4096,
    samples_per_pivot: int = 32,
) -> PivotIndex:
    """Build an index over ``vec_id`` and ``vector``. Shorter vectors are zero-padded.

    There is one pivot per ``cell_rows`` rows, up to ``max_pivots``, fitted by k-means on at most
    ``samples_per_pivot`` rows each. Pivots affect performance only, never the result. A skewed
    pivot, such as that of a heavily duplicated vector, is split into cells of ``cell_rows`` rows.
    """
    vectors, metrics = checkpoint_with_metrics(
        vectors.select("vec_id", "vector"), n=count(lit(1)), width=F.max(size("vector"))
    )
    n_pivots = min(max(math.ceil(metrics["n"] / cell_rows), 1), max_pivots)
    dim = metrics["width"] or 1
    n_samples = n_pivots * samples_per_pivot
    sample_key = uniform("vec_id")
    sample = (
        vectors.where(sample_key * metrics["n"] < n_samples)
        .orderBy(sample_key)
        .limit(n_samples)
        .toArrow()
    )
    points = _k_means(_to_matrix(sample["vector"].combine_chunks(), dim), n_pivots)

    def assign_pivots(batches: Batches) -> Batches:
        for batch in _blocks(batches):
            matrix = _to_matrix(batch["vector"], dim)
            pivot = _pairwise_distances(matrix, points).argmin(axis=1)
            keys = {
                "pivot": pivot,
                "distance": np.linalg.norm(matrix - points[pivot], axis=1),
            }
            yield pa.record_batch(
                keys
                | {
                    "norm": _squared_norms(matrix),
                    "vec_id": batch["vec_id"],
                    "vector": _to_list_array(matrix),
                }
            )

    keyed = checkpoint(vectors.mapInArrow(assign_pivots, _KEYED_VECTOR_SCHEMA))
    ranked = with_window_columns(
        keyed,
        ["pivot"],
        ["distance", "vec_id"],
        running={"place": lit(1)},
        total={"n": lit(1)},
    )
    members = sort_array(collect_list(struct("distance", "vec_id", "vector")))
    cells = checkpoint(
        ranked.groupBy("pivot", expr(f"(place - 1) div {cell_rows}").alias("share"))
        .agg(
            members.alias("members"), F.max("norm").alias("norm"), F.max("n").alias("n")
        )
        .select(
            "pivot",
            "share",
            expr(f"share * {cell_rows * _BANDS_PER_PIVOT} div n").alias("band"),
            "norm",
            col("members.distance").alias("distances"),
            col("members.vec_id").alias("ids"),
            flatten("members.vector").alias("vectors"),
        )
    )
    return PivotIndex(
        Pivots(points, _build_bands(cells, len(points))), cells.drop("band", "norm")
    )


def search(index: PivotIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``queries`` must have ``vec_id`` and ``vector``; other columns are ignored. A query never
    matches the row with its own id, and ties are broken by the smaller id. A query returns all
    candidates if there are fewer than ``k``. An empty index or query set returns no rows. Vectors
    may have any magnitude, but the job fails if a score in the result overflows a long.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    pivots = index.pivots
    queries = queries.select("vec_id", "vector")

    def search_cells(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                arrays = {
                    name: batch[name][row].values.to_numpy()
                    for name in batch.schema.names[2:]
                }
                yield _search_cell(
                    pivots.points[batch["pivot"][row].as_py()], k, **arrays
                )

    def find_candidates(query_df: DataFrame, at_home: bool) -> DataFrame:
        blocks = query_df.mapInArrow(
            partial(_route_queries, pivots=pivots, at_home=at_home), _QUERY_BLOCK_SCHEMA
        )
        joined = blocks.join(index.cells.hint("merge"), ["pivot", "share"])
        return joined.mapInArrow(search_cells, "query_id long, vec_id long, score long")

    no_threshold = lit(int(_NO_SCORE))
    home_candidates = checkpoint(
        find_candidates(queries.withColumn("floor", no_threshold), at_home=True)
    )
    thresholds = home_candidates.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") >= k, F.min("score")).alias("floor")
    )
    threshold = coalesce("floor", no_threshold)
    bounded_queries = queries.join(thresholds, "vec_id", "left").withColumn(
        "floor", threshold
    )
    candidates = home_candidates.union(find_candidates(bounded_queries, at_home=False))
    ranked = top_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    overflow_message = format_string(
        "the score of %d and %d does not fit a long", "query_id", "vec_id"
    )
    score = when(F.abs("score") < _OVERFLOW_SCORE, col("score")).otherwise(
        raise_error(overflow_message)
    )
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _build_bands(cells: DataFrame, n_pivots: int) -> list[list[Band]]:
    band_stats = cells.groupBy("pivot", "band").agg(
        F.min("share"),
        F.max("share"),
        F.min(array_min("distances")),
        F.max(array_max("distances")),
        F.max("norm"),
    )
    bands = [[] for _ in range(n_pivots)]
    for pivot, _, first_cell, last_cell, *bounds in sorted(band_stats.collect()):
        bands[pivot].append(Band(range(first_cell, last_cell + 1), *bounds))
    return bands


def _route_queries(batches: Batches, pivots: Pivots, at_home: bool) -> Batches:
    """Yield blocks of queries, keyed by the cell they must search.

    With ``at_home``, a query is routed to its home cell, which is in the band of its nearest pivot
    with the highest score bound. Otherwise it is routed to every other cell whose bound meets its
    score threshold (``floor``).
    """
    nonempty_pivots = np.flatnonzero([len(bands) for bands in pivots.bands])
    for batch in _blocks(batches if len(nonempty_pivots) else []):
        ids = batch["vec_id"].to_numpy()
        matrix = _to_matrix(batch["vector"], pivots.points.shape[1])
        floors = batch["floor"].to_numpy()
        distances = _pairwise_distances(matrix, pivots.points)
        nearest, sq_norms = nonempty_pivots[
            distances[:, nonempty_pivots].argmin(axis=1)
        ], _squared_norms(matrix)
        block = {"query_ids": ids, "queries": matrix, "floors": floors}
        for pivot in nonempty_pivots:
            bands, pivot_distances = pivots.bands[pivot], distances[:, pivot]
            bounds = np.stack(
                [
                    _score_upper_bound(
                        sq_norms, pivot_distances, b.inner, b.outer, b.norm
                    )
                    for b in bands
                ]
            )
            home_band = np.where(nearest == pivot, bounds.argmax(axis=0), -1)
            for band_idx, (cell_ids, *_) in enumerate(bands):
                home_cell = np.where(
                    home_band == band_idx, cell_ids.start + ids % len(cell_ids), -1
                )
                band_mask = home_cell >= 0 if at_home else bounds[band_idx] >= floors
                for cell_id in cell_ids if band_mask.any() else ():
                    cell_mask = band_mask & ((home_cell == cell_id) == at_home)
                    if cell_mask.any():
                        columns = {
                            name: _to_list_array(v[cell_mask].reshape(1, -1))
                            for name, v in block.items()
                        }
                        yield pa.record_batch(
                            {"pivot": [pivot], "share": [cell_id], **columns}
                        )


def _blocks(batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, batch.num_rows, _QUERIES_PER_BLOCK):
            yield batch.slice(offset, _QUERIES_PER_BLOCK)


def _to_matrix(lists: pa.Array, dim: int) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with ``dim`` columns.

    Extra components are dropped, since they would only be multiplied by zeros.
    """
    values, offsets = flatten_lists(lists)
    columns = concat_ranges(np.zeros(len(lists), np.int64), np.diff(offsets))
    matrix = np.zeros((len(lists), dim), np.int64)
    matrix[
        offsets_to_parent_indices(offsets)[columns < dim], columns[columns < dim]
    ] = values[columns < dim]
    return matrix


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=1)


def _pairwise_distances(matrix: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        (
            _squared_norms(matrix)[:, None]
            - 2.0 * matrix @ points.T
            + _squared_norms(points)
        ).clip(0)
    )


def _k_means(sample: np.ndarray, k: int, iterations: int = 5) -> np.ndarray:
    """Fit 1 to ``k`` centroids, rounded to integers to limit precision loss in distances."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = np.unique(sample[:k], axis=0).astype(float)
    for _ in range(iterations):
        chunks = np.array_split(sample, math.ceil(len(sample) / _QUERIES_PER_BLOCK))
        nearest = np.concatenate(
            [_pairwise_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, sample)
        centroids = np.round(sums[counts > 0] / counts[counts > 0, None])
    return centroids


def _score_upper_bound(
    query_sq_norms, distances, inner, outer, max_sq_norms
) -> np.ndarray:
    """Return an upper bound on each query's score against the vectors in an annulus.

    The vectors have a pivot distance between ``inner`` and ``outer`` and a squared norm of at most
    ``max_sq_norms``.
    """
    gap = np.maximum(np.maximum(inner - distances, distances - outer), 0)
    return (
        (query_sq_norms + max_sq_norms - gap**2) / 2
        + _TOLERANCE * (query_sq_norms + max_sq_norms + distances**2)
        + 1
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Compute exact inner products using the fastest dtype in which no sum can overflow."""
    if max_abs_score < 2.0**62:
        dtype = float if max_abs_score < 2.0**52 else np.int64
        return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    # A component clamped to the long range counts as an overflow when multiplied by a nonzero value.
    query_clamped, vector_clamped = (
        (x == _NO_SCORE) | (x == _OVERFLOW_SCORE) for x in (queries, vectors)
    )
    is_unknown = query_clamped @ (vectors != 0).T | (queries != 0) @ vector_clamped.T
    products[is_unknown & (products > -_OVERFLOW_SCORE)] = _OVERFLOW_SCORE
    return products.clip(-_OVERFLOW_SCORE, _OVERFLOW_SCORE).astype(np.int64)


def _search_cell(
    pivot: np.ndarray,
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    floors: np.ndarray,
    distances: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
) -> pa.RecordBatch:
    """Return each query's top ``k`` vectors in one cell that meet its threshold in ``floors``."""
    queries = queries.reshape(len(query_ids), -1)
    vectors = vectors.reshape(len(ids), -1)
    query_sq_norms = _squared_norms(queries)
    vector_sq_norms = _squared_norms(vectors)
    starts = np.arange(0, len(ids), _ANNULUS_ROWS)
    bounds = _score_upper_bound(
        query_sq_norms[:, None],
        np.linalg.norm(queries - pivot, axis=1)[:, None],
        distances[starts],
        np.maximum.reduceat(distances, starts),
        np.maximum.reduceat(vector_sq_norms, starts),
    )
    top_scores, top_ids = np.full((2, len(queries), k), _NO_SCORE)

    # Best-first search: in each step, every query scans its unvisited annulus with the highest bound.
    for annuli in np.argsort(-bounds, axis=1, kind="stable").T:
        is_active = bounds[np.arange(len(queries)), annuli] >= np.maximum(
            floors, top_scores[:, -1]
        )
        if not is_active.any():
            break
        for annulus in np.unique(annuli[is_active]):
            query_idx = np.flatnonzero(is_active & (annuli == annulus))
            annulus_rows = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
            max_abs_score = math.sqrt(
                query_sq_norms[query_idx].max() * vector_sq_norms[annulus_rows].max()
            )
            scores = _inner_products(
                queries[query_idx], vectors[annulus_rows], max_abs_score
            )
            scores[query_ids[query_idx, None] == ids[annulus_rows]] = _NO_SCORE
            can_improve = (
                scores.max(axis=1) >= np.maximum(floors, top_scores[:, -1])[query_idx]
            )
            query_idx = query_idx[can_improve]
            scores = scores[can_improve]
            candidate_ids = np.hstack(
                [top_ids[query_idx], np.broadcast_to(ids[annulus_rows], scores.shape)]
            )
            scores = np.hstack([top_scores[query_idx], scores])
            top_idx = np.lexsort((candidate_ids, ~scores))[:, :k]
            top_scores[query_idx] = np.take_along_axis(scores, top_idx, axis=1)
            top_ids[query_idx] = np.take_along_axis(candidate_ids, top_idx, axis=1)

    is_match = (top_scores > _NO_SCORE) & (top_scores >= floors[:, None])
    matched_query_ids = np.repeat(query_ids, is_match.sum(axis=1))
    return pa.record_batch(
        {
            "query_id": matched_query_ids,
            "vec_id": top_ids[is_match],
            "score": top_scores[is_match],
        }
    )
