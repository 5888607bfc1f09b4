"""Exact Hamming-distance self-join of 64-bit fingerprints using a hierarchical Gray-code index.

Fingerprints are sorted by Gray-code rank, an order in which neighbours share the most bits. Each
node covers a contiguous range of that order and stores two bitmasks: the ``ones`` and ``zeros``
common to all its members. Conflicting bits in two nodes' masks give a lower bound on the distance
between their members. The bound tightens at each level down, and a node pair is pruned as soon as
it exceeds the limit.

The upper levels are DataFrames that Spark traverses with joins. Their leaves are cells of bounded
size, regardless of data skew. Tasks traverse the lower levels within each pair of cells (a tile).

Sorting separates nodes only by their leading bits. For a radius ``r``, the bits are therefore split
into ``r + 1`` blocks and indexed once per block, rotated so that block comes first. By the cycle
lemma, two fingerprints within the radius have a rotation in which their first ``j`` blocks differ
in fewer than ``j`` bits, for every ``j``. Each index only needs to find pairs within these limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from tenderlake.operators.ordering import with_global_row_number
from tenderlake.session import checkpoint, checkpoint_with_metrics

_UPPER_FAN, _LOWER_FAN = 16, 4
# Maximum number of node pairs a task expands at a time.
_PAIRS_PER_STEP = 8192
_ALL_BITS = ~np.uint64(0)

Batches = Iterator[pa.RecordBatch]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, cell_size: int = 16_384
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of matching ``fingerprint`` values.

    Two values match if they differ in at most ``radius`` bits. Each cell pair emits a spanning
    forest rather than all matching pairs, so an edge's endpoints may be connected only
    transitively. ``cell_size`` affects performance but never the components. Values are
    deduplicated and nulls are dropped.
    """
    if not 0 <= radius < 64 or cell_size < 1:
        raise ValueError(f"cannot search within {radius} bits in cells of {cell_size}")
    cells, n_cells = _build_cells(fingerprints, radius, cell_size)
    tiles = _join_node_column(
        _find_candidate_cell_pairs(cells, n_cells, radius), cells, "members"
    )
    members_b = when(col("a") != col("b"), col("members_b")).alias("members_b")
    return tiles.select("turn", "members_a", members_b).mapInArrow(
        partial(_search_tiles, radius=radius), "a long, b long"
    )


def _block_ends(radius: int) -> list[int]:
    """Return the bit lengths of the first 0, 1, 2, ... blocks of the unrotated fingerprint."""
    return [64 * block // (radius + 1) for block in range(radius + 2)]


def _prefix_distance_limits(radius: int) -> list[tuple[int, int]]:
    """Return ``(prefix length in bits, maximum Hamming distance)`` pairs.

    The limits hold for every rotation, because its first ``j`` blocks have at least as many bits
    as those of the unrotated fingerprint.
    """
    return list(zip(_block_ends(radius)[1:], range(radius + 1)))


def _build_cells(
    fingerprints: DataFrame, radius: int, cell_size: int
) -> tuple[DataFrame, int]:
    """Group fingerprints into cells and return them with the number of cells per rotation.

    Each cell has ``turn`` (the rotation index), ``node``, its bitmasks and sorted ``members``.
    """
    fingerprint = col("fingerprint")
    distinct_fingerprints, metrics = checkpoint_with_metrics(
        fingerprints.select(fingerprint).dropna().distinct(), n=count(lit(1))
    )
    rotations = [
        struct(
            lit(rotation).alias("turn"),
            shiftleft(fingerprint, bit_offset)
            .bitwiseOR(shiftrightunsigned(fingerprint, -bit_offset % 64))
            .alias("bits"),
        )
        for rotation, bit_offset in enumerate(_block_ends(radius)[:-1])
    ]
    ranked = distinct_fingerprints.select(inline(array(*rotations))).withColumn(
        "rank", col("bits")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    numbered = with_global_row_number(
        ranked, ["turn", col("rank") < 0, "rank"], "place"
    )
    node_id = expr(f"(place - 1 - turn * {metrics['n']}L) div {cell_size}")
    cells = numbered.groupBy("turn", node_id.alias("node")).agg(
        bit_and("bits").alias("ones"),
        bitwise_not(bit_or("bits")).alias("zeros"),
        sort_array(collect_list(struct("place", "bits")))["bits"].alias("members"),
    )
    return checkpoint(cells), -(-metrics["n"] // cell_size)


def _find_candidate_cell_pairs(
    cells: DataFrame, n_cells: int, radius: int
) -> DataFrame:
    """Return ``turn``, ``a`` and ``b`` for the cell pairs that the upper levels cannot prune."""
    nodes, levels = cells.drop("members"), []
    while _UPPER_FAN ** len(levels) < n_cells:
        nodes = (
            nodes.withColumn("child", struct("node", "ones", "zeros"))
            .groupBy("turn", expr(f"node div {_UPPER_FAN}").alias("node"))
            .agg(
                bit_and("ones").alias("ones"),
                bit_and("zeros").alias("zeros"),
                collect_list("child").alias("children"),
            )
        )
        levels.append(nodes)

    pairs = nodes.select("turn", col("node").alias("a"), col("node").alias("b"))
    for level in reversed(levels):
        pairs = (
            _join_node_column(pairs, level, "children")
            .select("turn", "children_b", explode("children_a").alias("a"))
            .select("turn", "a", explode("children_b").alias("b"))
            .where(
                (col("a.node") <= col("b.node"))
                & _may_be_within_radius(col("a"), col("b"), radius)
            )
            .select("turn", col("a.node").alias("a"), col("b.node").alias("b"))
        )
    return pairs


def _join_node_column(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from both nodes onto each pair, with the suffixes ``_a`` and ``_b``."""
    for side in "ab":
        side_nodes = nodes.select("turn", "node", column).toDF(
            "turn", side, f"{column}_{side}"
        )
        pairs = pairs.join(side_nodes.hint("merge"), ["turn", side])
    return pairs


def _may_be_within_radius(a: Column, b: Column, radius: int) -> Column:
    diff_bits = (
        a["ones"].bitwiseAND(b["zeros"]).bitwiseOR(a["zeros"].bitwiseAND(b["ones"]))
    )
    within_limits = lit(True)
    for n_bits, max_distance in _prefix_distance_limits(radius):
        within_limits &= (
            bit_count(shiftrightunsigned(diff_bits, 64 - n_bits)) <= max_distance
        )
    return within_limits


def _search_tiles(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for rotation, *sides in zip(
            batch["turn"].to_pylist(), batch["members_a"], batch["members_b"]
        ):
            cells = [
                side.values.to_numpy().view(np.uint64)
                for side in sides
                if side.is_valid
            ]
            rotated = np.concatenate(cells)
            bit_offset = _block_ends(radius)[rotation]
            fingerprints = (
                rotated >> np.uint64(bit_offset)
                | rotated << np.uint64(-bit_offset % 64)
            ).view(np.int64)
            roots = _TileIndex(cells, radius).search()
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
            )


class _TileIndex:
    """The lower index levels, used to self-join one cell or to join two cells."""

    def __init__(self, cells: list[np.ndarray], radius: int):
        self.n_cells = len(cells)
        self.depth = 1
        self.allowances = _prefix_distance_limits(radius)
        while _LOWER_FAN**self.depth < max(map(len, cells)):
            self.depth += 1
        leaves = np.arange(_LOWER_FAN**self.depth)
        self.is_used = np.concatenate([leaves < len(cell) for cell in cells])
        self.member_at = np.cumsum(self.is_used) - 1
        self.patterns = self._factored(np.concatenate(cells))
        self.n_compared = 0

    def search(self) -> np.ndarray:
        """Return each member's root: the lowest index in its connected component in this tile."""
        roots = np.arange(self.is_used.sum())
        root_masks = None
        stack = [(self.depth, np.array([0]), np.array([self.n_cells - 1]))]
        while stack:
            level, a, b = stack.pop()
            if root_masks:
                # Skip node pairs whose members all share one root, since they are already connected.
                ones, zeros = root_masks[level][:, a] & root_masks[level][:, b]
                has_multiple_roots = ones | zeros != _ALL_BITS
                a, b = a[has_multiple_roots], b[has_multiple_roots]
            a, b = self._close_children(level, a, b)
            if level > 1:
                chunks = (
                    slice(start, start + _PAIRS_PER_STEP)
                    for start in range(0, len(a), _PAIRS_PER_STEP)
                )
                stack += [(level - 1, a[chunk], b[chunk]) for chunk in chunks]
            elif (roots[a := self.member_at[a]] != roots[b := self.member_at[b]]).any():
                roots = _union_roots(roots, a, b)
                root_masks = self._factored(roots.astype(np.uint64))
        return roots

    def _factored(self, values: np.ndarray) -> list[np.ndarray]:
        """Build each level's ones and zeros masks, leaves first. Padding leaves match nothing."""
        levels = [np.full((2, len(self.is_used)), _ALL_BITS)]
        levels[0][:, self.is_used] = values, ~values
        for _ in range(self.depth):
            levels.append(
                np.bitwise_and.reduce(levels[-1].reshape(2, -1, _LOWER_FAN), axis=2)
            )
        return levels

    def _close_children(
        self, level: int, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ones, zeros = self.patterns[level - 1].reshape(2, -1, _LOWER_FAN)
        diff_bits = (
            ones[a, :, None] & zeros[b, None] | zeros[a, :, None] & ones[b, None]
        ).ravel()
        self.n_compared += len(diff_bits)
        within_limits = np.ones(len(diff_bits), bool)
        for n_bits, max_distance in self.allowances:
            within_limits &= (
                np.bitwise_count(diff_bits >> np.uint64(64 - n_bits)) <= max_distance
            )
        pair_indices, i, j = np.unravel_index(
            np.flatnonzero(within_limits), (len(a), _LOWER_FAN, _LOWER_FAN)
        )
        a = a[pair_indices] * _LOWER_FAN + i
        b = b[pair_indices] * _LOWER_FAN + j
        return a[a <= b], b[a <= b]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of each ``(a, b)`` pair and return the updated union-find roots."""
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
