"""Vectorized word splitting and shingling for batches of texts, for use inside Arrow tasks.

Variable-length lists are stored as a flat values array plus an offsets array: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

# Bytes of text a task processes at a time, which bounds its memory regardless of Arrow batch size.
SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64
# Spark's default limit is 64 MiB, and both the JVM and Python hold several copies of a batch.
_BATCH_BYTES = 8 << 20
# Odd 64-bit multipliers: the golden ratio constant and the first SplitMix64 finalizer constant.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def select_text_columns(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` for an Arrow task. Null text becomes empty.

    Also lowers the session's Arrow batch size limit unless it has been set explicitly.
    """
    conf = docs_df.sparkSession.conf
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(batch_bytes_key, None) is None:
        conf.set(batch_bytes_key, str(_BATCH_BYTES))
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def in_fold(doc_id: Column | str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return coalesce(
        crc32(doc_id.cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), stable across runs and retries."""
    return pmod(xxhash64(*columns), lit(1 << 52)) / float(1 << 52)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices holding about ``target_bytes`` of ``column`` each, never splitting a value."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            byte_lengths(batch[column]) + _ROW_OVERHEAD_BYTES
        )
        slice_ids = (
            byte_offsets[:-1]
            * round(byte_offsets[-1] / target_bytes)
            // max(byte_offsets[-1], 1)
        )
        boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), batch.num_rows]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)
    # The Python worker is reused and would otherwise retain its peak memory while idle.
    pa.default_memory_pool().release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int64)[texts.offset]
    return np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]], offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per list."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array, which must not contain nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_lists(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(
            values, offsets[non_empty], axis=0, dtype=sums.dtype
        )
    return sums


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. ``codes`` index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def where(self, vocab_mask: np.ndarray) -> EncodedWords:
        """Keep only the words whose vocabulary entry is true in ``vocab_mask``."""
        dropped_indices = np.flatnonzero(~vocab_mask[self.codes])
        offsets = self.offsets - np.searchsorted(dropped_indices, self.offsets)
        return EncodedWords(
            self.vocabulary, np.delete(self.codes, dropped_indices), offsets
        )

    def respelled(self, vocabulary: pa.Array) -> EncodedWords:
        """Replace the vocabulary, dropping words whose new entry is empty."""
        return self._replace(vocabulary=vocabulary).where(byte_lengths(vocabulary) > 0)


def split_words(texts: pa.Array, keep_case: bool = False) -> EncodedWords:
    """Split on ASCII whitespace, lowercasing ASCII letters unless ``keep_case`` is set."""
    word_lists = pc.ascii_split_whitespace(
        texts if keep_case else pc.ascii_lower(texts)
    )
    encoded = word_lists.flatten().dictionary_encode()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    words = EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    return words.respelled(encoded.dictionary)


def hash_shingles(words: EncodedWords, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every ``n``-word shingle, in order, and the offsets of each text.

    A text with fewer than ``n`` words has one shingle covering all of them; an empty text has none.
    """
    lengths = np.diff(words.offsets)
    shingle_counts = np.maximum(lengths - n + 1, lengths > 0)
    # Zero-pad between texts so that short texts still fill a whole shingle.
    padded = np.zeros(len(words.codes) + n * (len(lengths) + 1), np.uint64)
    starts = words.offsets[:-1] + n * np.arange(len(lengths))
    padded[concat_ranges(starts, lengths)] = hash_words(words.vocabulary)[words.codes]
    rolling_hashes = np.zeros(len(padded) - n, np.uint64)
    for shift in range(n):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    hashes = rolling_hashes[concat_ranges(starts, shingle_counts)]
    hashes ^= hashes >> np.uint64(31)
    hashes *= _HASH_MIXER
    hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64), lengths_to_offsets(shingle_counts)
