"""Find periodic runs (tandem repeats) in text by seed-and-extend along diagonals.

A run of period ``q`` matches itself at lag ``q`` in all but ``q`` of its words. Its self-overlap
is therefore at least ``k = min_length / 2`` words, or ``q`` words if that is larger.

1. Index the k-grams of each text. Two occurrences of a k-gram form a seed on the diagonal of their
   lag. Lags of ``2k`` or more guarantee an overlap of ``2k`` words, so they use 2k-grams, and so on.
2. Extend each seed along its diagonal, word by word, in text order.
3. Track the furthest position covered at each lag. A run covers every multiple of its period, so
   seeds at those lags are skipped and each run is reported with its smallest period.

The cost is roughly ``O(n log n)``, even for a text that repeats one word ``n`` times. No shuffle is
required.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tenderlake.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slice_batches,
    split_words,
    select_text_columns,
)

_RESULT_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, collapsed string"
)
# Odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


def find_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the ``collapsed`` text per row.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a span of at
    least ``min_length`` words that contains its smallest period at least twice and cannot be
    extended in either direction. ``runs`` lists each run's ``start``, ``length`` and ``period``,
    sorted by start and then period; runs may overlap or nest. ``collapsed`` joins the words with
    spaces, omitting any that fall after the first period of a run.

    Null or blank text has no runs and collapses to an empty string. Texts are not truncated, and
    periods may have any length. Each input row yields one output row, including duplicates and rows
    with a null id. Other columns are ignored, and empty input yields no rows.
    """
    if min_length < 2:
        raise ValueError(f"a run has at least two words, not {min_length}")
    return select_text_columns(docs).mapInArrow(
        partial(_find_runs_in_batches, min_length=min_length), _RESULT_SCHEMA
    )


def _find_runs_in_batches(batches: Batches, min_length: int) -> Batches:
    for batch in slice_batches(batches):
        words = split_words(batch["text"], keep_case=True)
        # Concatenate the slice's texts into one sequence, delimited by unique sentinels.
        indices = np.arange(len(words.offsets))
        sequence = np.insert(words.codes, words.offsets, -1 - indices)
        boundaries = words.offsets + indices
        start, length, period = _find_sequence_runs(sequence, min_length).T

        coverage_delta = np.bincount(start + period, minlength=len(sequence))
        coverage_delta -= np.bincount(start + length, minlength=len(sequence))
        keep_mask = (np.cumsum(coverage_delta) == 0) & (sequence >= 0)
        kept_offsets = lengths_to_offsets(keep_mask)[boundaries]
        kept_words = list_array(
            words.vocabulary.cast(pa.string()).take(sequence[keep_mask]), kept_offsets
        )

        relative_start = start - boundaries[np.searchsorted(boundaries, start) - 1] - 1
        runs = pa.StructArray.from_arrays(
            [relative_start, length, period], ["start", "length", "period"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "runs": list_array(runs, np.searchsorted(start, boundaries)),
                "n_dropped": np.diff(words.offsets - kept_offsets),
                "collapsed": pc.binary_join(kept_words, " "),
            }
        )


def _find_sequence_runs(sequence: np.ndarray, min_length: int) -> np.ndarray:
    """Return one ``(start, length, period)`` row per run, sorted by start and then period."""
    starts, lags = np.concatenate(
        [np.empty((2, 0), np.int64), *_generate_seeds(sequence, min_length)], axis=1
    )
    order = np.lexsort((lags, starts))
    covered_until = np.zeros(len(sequence), np.int64)
    runs = []
    for start, lag in zip(starts[order].tolist(), lags[order].tolist()):
        if start + lag < covered_until[lag]:
            continue
        end = _extend(sequence, start + lag, lag)
        if end - start >= max(min_length, 2 * lag):
            runs.append((start, end - start, lag))
            multiples = covered_until[lag : end - start : lag]
            np.maximum(multiples, end, out=multiples)
    return np.array(runs, np.int64).reshape(-1, 3)


def _extend(sequence: np.ndarray, at: int, lag: int) -> int:
    """Return the first index from ``at`` whose word differs from the one ``lag`` positions earlier."""
    chunk_size = 64
    while True:
        chunk = sequence[at : at + chunk_size]
        mismatches = chunk != sequence[at - lag : at - lag + len(chunk)]
        if mismatches.any():
            return at + int(mismatches.argmax())
        at, chunk_size = at + chunk_size, 2 * chunk_size


def _generate_seeds(sequence: np.ndarray, min_length: int) -> Iterator[np.ndarray]:
    """Yield the starts and lags of candidate runs, one n-gram size at a time.

    N-grams are compared by hash. A collision can only add a false seed, which extension rejects.
    """
    k, min_lag = (min_length + 1) // 2, 1
    hashes = np.cumsum(sequence < 0).astype(np.uint64)
    for shift in range(k):
        hashes = _combined(hashes, np.roll(sequence, -shift).astype(np.uint64))
    positions = np.flatnonzero(sequence >= 0)
    position_bits = (3 * len(sequence)).bit_length()

    while len(positions) and k < len(sequence):
        index = _index_repeated_ngrams(hashes[positions], positions, position_bits)
        positions = index & ((1 << position_bits) - 1)
        first, second = _find_occurrence_pairs(
            index, sequence[positions - 1], min_lag, 2 * k - 1
        )
        starts = positions[first]
        lags = positions[second] - positions[first]
        # The last n-gram of a run's minimum overlap must also match.
        last = starts + np.maximum(lags, min_length - lags) - k
        tail_matches = hashes.take(last, mode="clip") == hashes.take(
            last + lags, mode="clip"
        )
        yield np.stack([starts[tail_matches], lags[tail_matches]])
        # A unique n-gram keeps its hash, which makes every longer n-gram containing it unique too.
        hashes[positions] = _combined(
            hashes[positions], hashes.take(positions + k, mode="clip")
        )
        k = min_lag = 2 * k


def _combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER + right
    return (mixed ^ mixed >> np.uint64(32)) * _HASH_MULTIPLIER


def _index_repeated_ngrams(
    hashes: np.ndarray, positions: np.ndarray, position_bits: int
) -> np.ndarray:
    """Return the occurrences of repeated n-grams as sorted, bit-packed ``(hash, position)`` keys."""
    ngram_keys = (hashes >> np.uint64(position_bits + 1)).astype(np.int64)
    index = np.sort(ngram_keys << position_bits | positions)
    same_ngram = index[1:] >> position_bits == index[:-1] >> position_bits
    return index[np.append(same_ngram, False) | np.append(False, same_ngram)]


def _find_occurrence_pairs(
    index: np.ndarray, before: np.ndarray, min_lag: int, max_lag: int
) -> np.ndarray:
    """Return pairs of index entries with the same n-gram, a lag in range and different predecessors.

    ``before`` holds the word preceding each entry. A pair with the same preceding word lies on a
    diagonal already seeded by an earlier pair. Such entries are contiguous in the index and are
    skipped a block at a time.
    """
    block_offsets = np.append(run_starts(before), len(index))
    block_ends = np.repeat(block_offsets[1:], np.diff(block_offsets))
    first = np.arange(len(index))
    cursor = index.searchsorted(index + min_lag)
    stop = index.searchsorted(index + max_lag + 1)
    pairs = [np.empty((2, 0), np.int64)]
    while (active := cursor < stop).any():
        first = first[active]
        cursor = cursor[active]
        stop = stop[active]
        ends = np.minimum(block_ends[cursor], stop)
        sizes = np.where(before[first] != before[cursor], ends - cursor, 0)
        pairs.append(np.stack([np.repeat(first, sizes), concat_ranges(cursor, sizes)]))
        cursor = ends
    return np.concatenate(pairs, axis=1)
