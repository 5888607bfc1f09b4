"""Align the tokens of a byte-level BPE (A) with those of a SentencePiece model (B).

Both tokenize the same bytes: the text with a leading space. A *link* is an A token and a B token
whose byte spans overlap, and a *group* ends at every token boundary the two tokenizers share.

1. ``align_texts`` deduplicates documents by full text, so each distinct text is tokenized and
   aligned once. Duplicates are pre-aggregated before the shuffle, however many there are.
2. ``count_pairs`` counts the documents that link each id pair, weighting each text by ``copies``.
3. ``score_links`` and ``format_groups`` compute results for each distinct text.
4. ``per_document`` joins those results back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    sha2,
    shiftleft,
    shiftright,
    unhex,
)

from tenderlake.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
    slice_batches,
    sum_lists,
    select_text_columns,
)
from tenderlake.llm.frequencies import select_most_frequent
from tenderlake.llm.pieces import PieceModel
from tenderlake.llm.subwords import BytePairModel
from tenderlake.operators.joins import LookupTable
from tenderlake.session import checkpoint, new_scratch_path

# Columns that identify a distinct text, and columns with its token, group and link counts.
TEXT_COLUMNS = ["text_key", "first_id", "copies"]
SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
A_ENDS, B_ENDS, GROUP_ENDS = 1, 2, 3

_PACKED_COLUMNS = ["ids_a", "ids_b", "steps"]
_METADATA_SCHEMA = "text_key binary, " + ", ".join(
    f"{name} long" for name in [*TEXT_COLUMNS[1:], *SIZE_COLUMNS]
)
# Two token ids and the row index within a slice are bit-packed into one long.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
_LINKS_PER_SLICE = 1 << 20
_ROW_GROUP_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]


def align_texts(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """Return one alignment per distinct text, materialized as Parquet in shared scratch storage.

    ``TEXT_COLUMNS`` hold the text's SHA-256, minimum ``doc_id`` and row count, and ``SIZE_COLUMNS``
    its token, group and link counts. ``ids_a`` and ``ids_b`` are token ids packed as little-endian
    uint32. ``steps`` encodes the alignment as one byte per link, in order, indicating whether the A
    token, the B token or both end at that link. Special tokens are not added, and their strings are
    encoded as plain text.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it.
    Texts are not truncated. Duplicate rows and rows with a null id count toward ``copies``, other
    columns are ignored, and empty input returns no rows.
    """
    models = BytePairModel(tokenizer_file, special_tokens=False), PieceModel(piece_file)
    if max(model.size for model in models) > _ID_MASK:
        raise ValueError(f"a vocabulary may have at most {_ID_MASK} ids")
    distinct_texts = (
        select_text_columns(docs)
        .groupBy("text")
        .agg(F.min("doc_id").alias("first_id"), count(lit(1)).alias("copies"))
        .withColumn("text_key", _text_key())
    )
    schema = ", ".join(
        [_METADATA_SCHEMA, *(f"{name} binary" for name in _PACKED_COLUMNS)]
    )
    aligned = distinct_texts.mapInArrow(partial(_align_batches, models=models), schema)
    path = new_scratch_path(docs.sparkSession, "alignment")
    aligned.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(schema).parquet(path)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Count the documents linking each id pair, as ``id_a``, ``id_b``, ``n`` and ``is_best``.

    ``is_best`` flags the pairs with the highest count for their A id, including ties. The result
    maps the vocabulary of A to that of B.
    """
    counts = checkpoint(
        aligned.select("copies", *_PACKED_COLUMNS)
        .mapInArrow(_count_pairs_in_batches, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .select(
            shiftright("pair", _ID_BITS).alias("id_a"),
            col("pair").bitwiseAND(_ID_MASK).alias("id_b"),
            "n",
        )
    )
    # Safe to broadcast: at most one row per vocabulary entry.
    max_counts = broadcast(counts.groupBy("id_a").agg(F.max("n").alias("highest")))
    is_best = (col("n") == col("highest")).alias("is_best")
    return counts.join(max_counts, "id_a").select("id_a", "id_b", "n", is_best)


def score_links(
    aligned: DataFrame, pairs: DataFrame, max_broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Return each ``text_key``'s number of best links (``n_best``) and sum of all link counts.

    Up to ``max_broadcast_pairs`` frequent pairs are broadcast, and the rest are looked up with a
    sort-merge join. The limit only affects performance. Links missing from ``pairs`` count as 0.
    """
    pair = (shiftleft(col("id_a").cast("long"), _ID_BITS) + col("id_b")).alias("pair")
    counts = pairs.select(pair, "n", col("is_best").cast("byte").alias("best"))
    frequent = select_most_frequent(counts, max_broadcast_pairs).toArrow()
    lookup = aligned.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in frequent.columns]
    )

    def score_batches(batches: Batches) -> Batches:
        pair_index = pd.Index(lookup.value[0])
        n, is_best = (np.append(values, 0) for values in lookup.value[1:])
        for batch in _slice_by_links(batches):
            links, offsets = _encode_links(batch)
            rows = pair_index.get_indexer(links)
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"],
                    "n_best": sum_lists(is_best[rows], offsets, np.int64),
                    "count_sum": sum_lists(n[rows], offsets),
                    "others": list_array(
                        links[rows < 0], lengths_to_offsets(rows < 0)[offsets]
                    ),
                }
            )

    schema = "text_key binary, n_best long, count_sum long, others array<long>"
    partial_scores = checkpoint(
        aligned.select("text_key", *_PACKED_COLUMNS).mapInArrow(score_batches, schema)
    )
    joined_scores = (
        partial_scores.select("text_key", explode("others").alias("pair"))
        .groupBy("text_key", "pair")
        .count()
        .join(counts.hint("merge"), "pair")
        .select("text_key", col("count") * col("best"), col("count") * col("n"))
    )
    sums = [F.sum(name).alias(name) for name in ("n_best", "count_sum")]
    return (
        partial_scores.drop("others")
        .union(joined_scores)
        .groupBy("text_key")
        .agg(*sums)
    )


def format_groups(aligned: DataFrame) -> DataFrame:
    """Format each text's ``groups`` as decimal token ids, like ``a1,a2|b1;a3|b2,b3``.

    Also returns ``TEXT_COLUMNS`` and ``SIZE_COLUMNS``. A text with no tokens gets an empty string.
    """
    packed = aligned.select(*TEXT_COLUMNS, *SIZE_COLUMNS, *_PACKED_COLUMNS)
    return packed.mapInArrow(
        _format_group_batches, f"{_METADATA_SCHEMA}, groups string"
    )


def per_document(docs: DataFrame, per_text: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the per-text results, minus ``TEXT_COLUMNS``, for each row of ``docs``.

    A unique text already has its ``doc_id`` in ``first_id``, so only duplicated texts are joined
    on ``text_key``.
    """
    per_text = checkpoint(per_text)
    metrics = [name for name in per_text.columns if name not in TEXT_COLUMNS]
    unique_docs = per_text.where("copies = 1").select(
        col("first_id").alias("doc_id"), *metrics
    )
    lookup = LookupTable(
        per_text.where("copies > 1").select("text_key", *metrics), ["text_key"]
    )
    keys = select_text_columns(docs).select("doc_id", _text_key().alias("text_key"))
    duplicate_docs = lookup.join(keys if lookup.is_small else checkpoint(keys), "inner")
    return unique_docs.unionByName(duplicate_docs.drop("text_key"))


def _text_key() -> Column:
    return unhex(sha2("text", 256))


def _align_batches(
    batches: Batches, models: tuple[BytePairModel, PieceModel]
) -> Batches:
    for batch in slice_batches(batches):
        prefixed = pc.binary_join_element_wise(
            b"", batch["text"].cast(pa.binary()), b" "
        )
        is_valid = pc.greater(pc.binary_length(prefixed), 1).to_numpy(False).copy()
        encodings = []
        for model in models:
            ids, offsets = model.encode(prefixed)
            data, byte_offsets = flatten_bytes(model.spellings.take(ids))
            is_valid &= pc.equal(
                binary_array(data, byte_offsets[offsets]), prefixed
            ).to_numpy(False)
            encodings.append((ids, np.diff(byte_offsets), np.diff(offsets)))

        text_ends = lengths_to_offsets(pc.binary_length(prefixed).to_numpy() * is_valid)
        end_flags, columns = np.zeros(text_ends[-1] + 1, np.uint8), {}
        for side, flag, (ids, widths, counts) in zip("ab", (A_ENDS, B_ENDS), encodings):
            token_mask = np.repeat(is_valid, counts)
            counts = counts * is_valid
            end_flags[np.cumsum(widths[token_mask])] |= flag
            columns[f"n_{side}"] = counts
            columns[f"ids_{side}"] = binary_array(
                ids[token_mask].astype("<u4"), lengths_to_offsets(counts)
            )
        # There is exactly one link between consecutive token boundaries.
        link_ends = np.flatnonzero(end_flags)
        steps = end_flags[link_ends]
        offsets = np.searchsorted(link_ends, text_ends, side="right")
        columns["n_groups"] = sum_lists(steps == GROUP_ENDS, offsets, np.int64)
        columns["n_links"] = np.diff(offsets)
        columns["steps"] = binary_array(steps, offsets)
        yield pa.record_batch(
            {name: batch[name] for name in TEXT_COLUMNS}
            | {name: columns[name] for name in SIZE_COLUMNS + _PACKED_COLUMNS}
        )


def _slice_by_links(batches: Batches) -> Batches:
    return slice_batches(batches, _LINKS_PER_SLICE, "steps")


def _unpack_alignments(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the batch's flattened A ids, B ids and steps, plus per-text step offsets."""
    ids = (
        np.frombuffer(flatten_bytes(batch[name])[0].tobytes(), "<u4")
        for name in _PACKED_COLUMNS[:2]
    )
    return *ids, *flatten_bytes(batch["steps"])


def _encode_links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair packed into one int64, plus per-text link offsets."""
    ids_a, ids_b, steps, offsets = _unpack_alignments(batch)
    a = ids_a[lengths_to_offsets(steps != B_ENDS)[:-1]]
    b = ids_b[lengths_to_offsets(steps != A_ENDS)[:-1]]
    return a.astype(np.int64) << _ID_BITS | b, offsets


def _count_pairs_in_batches(batches: Batches) -> Batches:
    for batch in _slice_by_links(batches):
        links, offsets = _encode_links(batch)
        pair_rows = np.sort(links << _ID_BITS | offsets_to_parent_indices(offsets))
        pair_rows = pair_rows[run_starts(pair_rows)]
        pairs = pair_rows >> _ID_BITS
        copies = batch["copies"].to_numpy()[pair_rows & _ID_MASK]
        starts = run_starts(pairs)
        n = sum_lists(copies, np.append(starts, len(pairs)))
        yield pa.record_batch({"pair": pairs[starts], "n": n})


def _format_group_batches(batches: Batches) -> Batches:
    separators, n_ids, id_strings = [",", "|", ";", ""], 0, pa.array([], pa.string())
    for batch in _slice_by_links(batches):
        ids_a, ids_b, steps, _ = _unpack_alignments(batch)
        # Cumulative A and B token counts at each group boundary, including the final one.
        bounds = np.append(0, np.flatnonzero(steps == GROUP_ENDS) + 1)
        offsets_a = lengths_to_offsets(steps != B_ENDS)[bounds]
        offsets_b = lengths_to_offsets(steps != A_ENDS)[bounds]
        first_a = (offsets_a + offsets_b)[:-1]
        first_b = offsets_a[1:] + offsets_b[:-1]
        tokens = np.empty(len(ids_a) + len(ids_b), np.int32)
        tokens[concat_ranges(first_a, np.diff(offsets_a))] = ids_a
        tokens[concat_ranges(first_b, np.diff(offsets_b))] = ids_b

        offsets = lengths_to_offsets(batch["n_a"].to_numpy() + batch["n_b"].to_numpy())
        sep_idx = np.zeros(len(tokens) + 1, np.int32)
        sep_idx[first_b], sep_idx[first_a], sep_idx[offsets] = map(
            separators.index, ["|", ";", ""]
        )
        if tokens.max(initial=-1) >= n_ids:
            n_ids = 1 << int(tokens.max()).bit_length()
            id_strings = pa.array(
                [f"{sep}{i}" for i in range(n_ids) for sep in separators]
            )
        data, byte_offsets = flatten_bytes(
            id_strings.take(tokens * len(separators) + sep_idx[:-1])
        )
        groups = binary_array(data, byte_offsets[offsets]).view(pa.string())
        yield batch.select(TEXT_COLUMNS + SIZE_COLUMNS).append_column("groups", groups)
