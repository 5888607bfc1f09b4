"""A distributed Bloom filter, stored as a table so that it never has to fit on one machine.

Each key sets a few bits in one 64-bit word. The filter has one row per non-empty word, and a
membership test is a join on the word index. It takes about three bytes per key on disk, has no
false negatives, and has a false positive rate of about 1 in 250. Keys are hashed, so they must be
probed with the same column types that were used to build the filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def _word_index(keys: Sequence[str], n_words: int) -> Column:
    return pmod(xxhash64(*keys), lit(n_words))


def _bit_mask(keys: Sequence[str]) -> Column:
    second_hash = f"xxhash64(1, {', '.join(f'`{key}`' for key in keys)})"
    bit_positions = [
        f"int(({second_hash} >> {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    ]
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))


def _get_word_count(bloom_filter: DataFrame) -> int:
    row = bloom_filter.select("n_words").first()
    return row.n_words if row else 1


def _to_bloom_words(df: DataFrame, keys: Sequence[str], n_words: int) -> DataFrame:
    word_index = _word_index(keys, n_words)
    word_count = lit(n_words).cast("long")
    return df.select(
        word_index.alias("word"),
        _bit_mask(keys).alias("bits"),
        word_count.alias("n_words"),
    )


def _merge_bloom_words(words: DataFrame) -> DataFrame:
    bits = bit_or("bits").alias("bits")
    word_count = F.max("n_words").alias("n_words")
    return words.groupBy("word").agg(bits, word_count)


def build_bloom_filter(df: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    """Build a Bloom filter of the keys in ``df``, sized for up to ``capacity`` distinct keys."""
    return _merge_bloom_words(
        _to_bloom_words(df, keys, max(1, math.ceil(capacity / KEYS_PER_WORD)))
    )


def add_to_bloom_filter(
    bloom_filter: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the filter with the keys in ``df`` added, without rescanning the existing keys."""
    return _merge_bloom_words(
        bloom_filter.unionByName(
            _to_bloom_words(df, keys, _get_word_count(bloom_filter))
        )
    )


def with_maybe_stored(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Add a ``maybe_stored`` column, which is false if the key is definitely not in the filter.

    Deduplicate ``df`` by key first unless the filter is broadcast.
    """
    words = bloom_filter.select(col("word").alias("_word"), col("bits").alias("_bits"))
    probes = df.withColumn("_word", _word_index(keys, _get_word_count(bloom_filter)))
    all_bits_set = col("_bits").bitwiseOR(_bit_mask(keys)) == col("_bits")
    return probes.join(words, "_word", "left").select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias("maybe_stored")
    )
