"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item with 30 shingles and a document with 10,000 have near-zero Jaccard similarity, even if the
document contains the item. Items are therefore partitioned by size, and each partition compares
its items against document windows of similar length. For an item with ``s`` shingles and
containment ``t``, a given min-hash matches that of some ``w``-shingle window with probability at
least ``t * s / (s + w)``, regardless of where the shingles occur. This bound determines how many
hash functions each partition needs. Every candidate is verified against the exact shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from tenderlake.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    hash_shingles,
    slice_batches,
    sorted_unique,
    split_words,
    select_text_columns,
)
from tenderlake.session import checkpoint

_MATCH_SCHEMA = "doc_id long, item_id long, n_item_shingles long, n_shared long"
_FILTER_BITS = 20
# Estimated index size of one item's min-hashes, excluding its shingles.
_ITEM_BYTES = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    miss_rate: float = 1e-6,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Find documents that contain at least ``threshold`` of a benchmark item's distinct shingles.

    Returns ``doc_id``, ``item_id``, ``n_item_shingles``, ``n_shared`` and ``containment`` for each
    matching pair; clean documents produce no rows. There are no false positives, and the false
    negative probability per pair is below ``miss_rate``. Case and punctuation are ignored.

    Documents are scanned without a shuffle. The benchmark (``item_id``, ``text``) is split by
    estimated size into shards of about ``shard_bytes``. Each shard is sent to the tasks and
    requires one scan of the documents.

    Null or blank text matches nothing. An item with fewer than ``shingle_words`` words is a single
    shingle and matches every document that contains those words consecutively. Texts are not
    truncated. Duplicate items are deduplicated, while duplicate documents are reported once per
    occurrence. Null ids are passed through, extra columns are ignored, and empty input returns no
    rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    items = select_text_columns(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    )
    total_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 0
    n_shards = max(1, math.ceil(total_bytes / shard_bytes))

    def match_shard(shard: int) -> DataFrame:
        shard_items = items.where(
            pmod(xxhash64("doc_id", "text"), lit(n_shards)) == shard
        )
        indexes = _build_item_indexes(
            shard_items.distinct().toArrow(), shingle_words, threshold, miss_rate
        )
        matches = select_text_columns(docs).mapInArrow(
            partial(_search_batches, indexes), _MATCH_SCHEMA
        )
        return checkpoint(matches) if n_shards > 1 else matches

    matches = reduce(DataFrame.union, map(match_shard, range(n_shards)))
    return matches.withColumn("containment", col("n_shared") / col("n_item_shingles"))


def find_common_phrases(
    matches: DataFrame,
    n_documents: int,
    max_share: float = 0.001,
    min_documents: int = 5,
) -> DataFrame:
    """Return ``item_id`` and ``n_documents`` for matched items too common to indicate leakage.

    A common phrase is a single-shingle item that occurs in more than ``max_share`` of all
    ``n_documents`` and in at least ``min_documents``. Longer items count as contamination
    regardless of their frequency. Empty ``matches`` returns no rows.
    """
    single_shingle_matches = matches.where("n_item_shingles = 1")
    counts = single_shingle_matches.groupBy("item_id").agg(
        count(lit(1)).alias("n_documents")
    )
    n = col("n_documents")
    return counts.where((n > max_share * n_documents) & (n >= min_documents))


def _split_normalized_words(texts: pa.Array) -> EncodedWords:
    words = split_words(texts)
    alphanumeric = pc.replace_substring_regex(words.vocabulary, r"[^\pL\pN]+", "")
    return words.respelled(pc.utf8_lower(alphanumeric))


def _build_item_indexes(
    items: pa.Table, n: int, threshold: float, miss_rate: float
) -> list[_ItemIndex]:
    """Build one index for items with at least ``n`` words, and one per shorter word count."""
    lengths = np.minimum(
        np.diff(_split_normalized_words(items["text"].combine_chunks()).offsets), n
    )
    return [
        _ItemIndex(items.filter(lengths == length), int(length), threshold, miss_rate)
        for length in np.unique(lengths[lengths > 0])
    ]


def _search_batches(
    indexes: list[_ItemIndex], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = _split_normalized_words(batch["text"])
        for index in indexes:
            yield from index.search(batch["doc_id"], words)


def _build_window_matrix(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one column per window, padding short windows with their last shingle."""
    positions = np.minimum(starts + np.arange(width)[:, None], ends - 1)
    return shingles[positions].astype(np.uint32)


class _MinHashPartition:
    """A MinHash index of the items with more than ``width / 2`` and at most ``width`` shingles."""

    def __init__(
        self, index: _ItemIndex, item_indices: np.ndarray, width: int, miss_rate: float
    ):
        self.width = width
        min_size = int(np.diff(index.offsets)[item_indices].min())
        self.least_overlap = index.threshold * min_size
        n_hashes = math.ceil(
            math.log(miss_rate, 1 - self.least_overlap / (min_size + width))
        )
        # A single-shingle item is identical to its matching window, so one hash function suffices.
        n_hashes = n_hashes if width > 1 else 1
        self.multipliers = (
            np.random.default_rng(width).integers(1 << 32, size=n_hashes) | 1
        )

        windows = _build_window_matrix(
            index.shingles,
            index.offsets[item_indices],
            index.offsets[item_indices + 1],
            width,
        )
        keys = np.concatenate(list(self._keys(windows)))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = np.tile(item_indices, n_hashes)[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[keys % len(self.maybe)] = True

    def _keys(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the windows' min-hashes for each hash function, with its index in the high bits."""
        for hash_index, multiplier in enumerate(self.multipliers.astype(np.uint32)):
            yield (windows * multiplier).min(axis=0).astype(np.int64) | (
                hash_index << 32
            )

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the pairs that share a min-hash, packed as ``doc_index << 32 | item_index``."""
        lengths = np.diff(offsets)
        window_counts = np.where(
            lengths >= self.least_overlap, -(-lengths // self.width), 0
        )
        doc_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        starts = (
            offsets[doc_indices]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * self.width
        )
        pairs_per_hash = []
        for keys in self._keys(
            _build_window_matrix(shingles, starts, offsets[doc_indices + 1], self.width)
        ):
            candidate_windows = np.flatnonzero(self.maybe[keys & (len(self.maybe) - 1)])
            hit_starts = np.searchsorted(self.keys, keys[candidate_windows], "left")
            hit_counts = (
                np.searchsorted(self.keys, keys[candidate_windows], "right")
                - hit_starts
            )
            pairs = (
                np.repeat(doc_indices[candidate_windows], hit_counts) << 32
                | self.items[concat_ranges(hit_starts, hit_counts)]
            )
            pairs_per_hash.append(sorted_unique(pairs))
        return sorted_unique(np.concatenate(pairs_per_hash))


class _ItemIndex:
    """An index of the items' ``n``-word shingle sets, with one MinHash partition per size range."""

    def __init__(self, items: pa.Table, n: int, threshold: float, miss_rate: float):
        self.n, self.threshold = n, threshold
        self.ids = items["doc_id"].combine_chunks()
        shingles, offsets = hash_shingles(
            _split_normalized_words(items["text"].combine_chunks()), n
        )
        shingle_sets = [
            sorted_unique(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
        self.shingles = np.concatenate([shingles[:0], *shingle_sets])
        self.offsets = lengths_to_offsets(sizes)
        widths = np.array(
            [1 << int(size - 1).bit_length() if size else 0 for size in sizes], int
        )
        self.partitions = [
            _MinHashPartition(
                self, np.flatnonzero(widths == width), int(width), miss_rate
            )
            for width in np.unique(widths[widths > 0])
        ]

    def search(
        self, doc_ids: pa.Array, words: EncodedWords
    ) -> Iterator[pa.RecordBatch]:
        shingles, offsets = hash_shingles(words, self.n)
        for partition in self.partitions:
            pairs = partition.candidates(shingles, offsets)
            doc_indices = pairs >> 32
            item_indices = pairs & 0xFFFFFFFF
            sizes = np.diff(self.offsets)[item_indices]
            n_shared = self._count_shared(shingles, offsets, doc_indices, item_indices)
            matches = {
                "doc_id": doc_ids.take(doc_indices),
                "item_id": self.ids.take(item_indices),
                "n_item_shingles": sizes,
                "n_shared": n_shared,
            }
            yield pa.record_batch(matches).filter(n_shared / sizes >= self.threshold)

    def _count_shared(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        doc_indices: np.ndarray,
        item_indices: np.ndarray,
    ) -> np.ndarray:
        """Count the exact shingle overlap of each candidate pair. Pairs are sorted by document."""
        n_shared = np.zeros(len(doc_indices), np.int64)
        current_doc = None
        doc_shingles = None
        for pair_index, (doc_index, item_index) in enumerate(
            zip(doc_indices, item_indices)
        ):
            if doc_index != current_doc:
                current_doc = doc_index
                doc_shingles = np.sort(
                    shingles[offsets[doc_index] : offsets[doc_index + 1]]
                )
            item_shingles = self.shingles[
                self.offsets[item_index] : self.offsets[item_index + 1]
            ]
            n_shared[pair_index] = (
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            ).sum()
        return n_shared
