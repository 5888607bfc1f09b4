"""Cluster near-duplicate documents by SimHash fingerprint.

Each text is read once and reduced to a 64-bit fingerprint, so text is never shuffled. Fingerprints
are deduplicated before ``gray_index`` finds the edges between them, so exact duplicates add no
search cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from tenderlake.llm.batches import (
    EncodedWords,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
    slice_batches,
    split_words,
    select_text_columns,
)
from tenderlake.llm.gray_index import find_spanning_edges
from tenderlake.operators.components import connected_components
from tenderlake.operators.joins import LookupTable
from tenderlake.session import checkpoint

HASH_SEED = 42
# Small enough that vote counts fit in 16 bits and each chunk fits in the CPU cache.
_SHINGLES_PER_STEP = 16_384

Batches = Iterator[pa.RecordBatch]


def fingerprint_documents(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint``, as a long, for every row.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Each shingle, including
    repeats, is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in
    more than half of the hashes, so ties yield 0.

    Null or blank text has fingerprint 0, and a text with fewer than ``shingle_size`` words forms a
    single shingle. Texts are not truncated. Each input row yields one output row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input yields no rows.
    """
    if shingle_size < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_size}")
    fingerprint_fn = partial(_fingerprint_batches, n=shingle_size)
    return select_text_columns(docs).mapInArrow(
        fingerprint_fn, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 4, **index_options: int
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Two fingerprints are connected if their Hamming distance is at most ``radius``; fingerprint 0 is
    not special-cased. The search is exact. ``index_options`` are passed to ``find_spanning_edges``.

    Each input row yields one output row, including duplicates. Rows with a null id are clustered as
    usual, and a component containing only such rows has a null id. A row with a null fingerprint
    is its own component. Other columns are ignored, and empty input yields no rows.
    """
    documents = checkpoint(fingerprints.select("doc_id", "fingerprint"))
    distinct_fingerprints = checkpoint(
        documents.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count(lit(1)).alias("copies")
        )
    )
    edges = find_spanning_edges(distinct_fingerprints, radius, **index_options)
    components = connected_components(
        edges.select(*(col(endpoint).cast("string") for endpoint in "ab"))
    )
    vertex = col("vertex").cast("long").alias("fingerprint")
    clustered = checkpoint(
        distinct_fingerprints.join(
            components.select(vertex, "component"), "fingerprint", "left"
        )
        .where((col("copies") > 1) | isnotnull("component"))
        .withColumn("component", coalesce(col("component").cast("long"), "fingerprint"))
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = LookupTable(component_ids, ["component"]).join(
        clustered.select("fingerprint", "component"), "inner"
    )
    joined = LookupTable(assignments.drop("component"), ["fingerprint"]).join(
        documents, "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _fingerprint_batches(batches: Batches, n: int) -> Batches:
    for batch in slice_batches(batches):
        votes, n_shingles = _count_votes(split_words(batch["text"]), n)
        bits = np.packbits(2 * votes > n_shingles[:, None], axis=1)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)[:, 0]}
        )


def _count_votes(words: EncodedWords, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of shingle hashes with each bit set and the shingle count."""
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - n + 1, lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
    vocabulary = words.vocabulary.cast(pa.binary())
    votes = np.zeros((len(lengths), 64), np.int64)
    for chunk_start in range(0, len(starts), _SHINGLES_PER_STEP):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_STEP)
        sizes = np.minimum(lengths[doc_indices[chunk]], n)
        tokens = vocabulary.take(words.codes[concat_ranges(starts[chunk], sizes)])
        shingles = pc.binary_join(
            list_array(tokens, lengths_to_offsets(sizes)), b" "
        ).to_numpy(False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        # Pack four 16-bit counters into each uint64 so that one addition updates all four.
        bits = np.unpackbits(hashes.view(np.uint8)).astype(np.uint16).reshape(-1, 64)
        doc_starts = run_starts(doc_indices[chunk])
        votes[doc_indices[chunk][doc_starts]] += np.add.reduceat(
            bits.view(np.uint64), doc_starts
        ).view(np.uint16)
    return votes, counts
