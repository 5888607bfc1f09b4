"""Score documents with a causal self-attention model and an add-one smoothed unigram baseline.

Each text is split into words, with A to Z lowercased, followed by an end-of-sequence (EOS) token.
The model's input is the subword ids of each word with a leading space. Training has three steps:

1. Count the words in all training texts. These counts form the baseline, and the subword counts
   derived from them define the model's output tree and initial weights.
2. Run a short warm-up on a fixed number of words, so that all shards share a starting point.
3. Hash-partition the texts into shards. Each shard continues from the warm-up with one pass over
   every token, and each weight is updated by the mean delta of the shards that changed it. Scores
   are therefore independent of the input partitioning.

Texts are encoded to ids once and stored in a table that both training and scoring read.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    md5,
    octet_length,
    pmod,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tenderlake.llm.attention import AttentionModel, Weights, Windows, build_windows
from tenderlake.llm.batches import (
    EncodedWords,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
    slice_batches,
    split_words,
    sum_lists,
    uniform,
    select_text_columns,
)
from tenderlake.llm.frequencies import select_most_frequent
from tenderlake.llm.subwords import BytePairModel, expand_word_codes, merge_fallback_ids
from tenderlake.session import checkpoint, checkpoint_with_metrics, new_scratch_path

_MAX_WORD_BYTES = 64
_PASSAGE_WORDS = 32
_PASSAGES_PER_SAMPLE = 16
_SLICE_BYTES = 4 << 20
_WEIGHTS_PER_BLOCK = 1 << 12
_SHARD_WORDS = 1_000_000
_SHARDS_PER_TASK = 16
_TASKS_PER_SUM = 16
# A shard that exceeds this size because of very long texts is trained in several rounds.
_ROUND_BYTES = 8 << 20
_ROW_GROUP_BYTES = 16 << 20
_SUM_COLUMNS = "slots", "changes", "targets"
# Batch sizes, in windows. Small batches are more sample-efficient; large ones cost far less per token.
_WARM_UP_STEP, _PASS_STEP = 256, 4096

Batches = Iterator[pa.RecordBatch]


class _SubwordEncoder:
    """Encode words as subword ids, using a lookup table for frequent words and BPE for the rest."""

    def __init__(self, model: BytePairModel, frequent_words: pa.Table):
        self.model = model
        self.end_id = model.size
        self.id_type = np.min_scalar_type(model.size)
        self.words = frequent_words["word"].combine_chunks()
        self.counts = frequent_words["n"].to_numpy()
        self.ids = list_array(*self.merged(self.words))

    def merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.model.encode(pc.binary_join_element_wise("", words, " "))

    def spell(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' ids and offsets, and each distinct word's lookup row (-1 if absent)."""
        lookup_rows = pc.index_in(words.vocabulary, self.words).fill_null(-1).to_numpy()
        cached = flatten_lists(self.ids.take(lookup_rows[lookup_rows >= 0]))
        encoded = merge_fallback_ids(
            lookup_rows >= 0,
            cached,
            self.merged(words.vocabulary.filter(lookup_rows < 0)),
        )
        return *expand_word_codes(*encoded, words.codes, words.offsets), lookup_rows

    def passages(self, batch: pa.RecordBatch, share: float) -> Windows:
        """Return windows for about ``share`` of the passages, sampled alike across runs and retries."""
        words = split_words(batch["text"])
        lengths = np.diff(words.offsets)
        n_passages = np.maximum(-(-lengths // _PASSAGE_WORDS), 1)
        text_idx = offsets_to_parent_indices(lengths_to_offsets(n_passages))
        passage_idx = concat_ranges(np.zeros_like(n_passages), n_passages)
        # A golden-ratio sequence spreads the sampled passages evenly over each text.
        is_sampled = (
            batch["draw"].to_numpy()[text_idx] + passage_idx * 0.6180339887498949
        ) % 1 < share
        text_idx = text_idx[is_sampled]
        passage_idx = passage_idx[is_sampled]
        sizes = np.minimum(
            lengths[text_idx] - passage_idx * _PASSAGE_WORDS, _PASSAGE_WORDS
        )
        positions = concat_ranges(
            words.offsets[text_idx] + passage_idx * _PASSAGE_WORDS, sizes
        )
        vocab_indices, codes = np.unique(words.codes[positions], return_inverse=True)
        ids, offsets, _ = self.spell(
            EncodedWords(
                words.vocabulary.take(vocab_indices), codes, lengths_to_offsets(sizes)
            )
        )
        windows, window_offsets = build_windows(ids, offsets, self.end_id)
        # Mask the EOS target in every passage except the last one of each text.
        has_next_passage = (passage_idx < n_passages[text_idx] - 1)[
            offsets_to_parent_indices(window_offsets), None
        ]
        windows.targets[has_next_passage & (windows.targets == self.end_id)] = -1
        return windows


@dataclass(frozen=True)
class LanguageScorer:
    """The trained model and word counts. The counts stay a DataFrame as they grow with the corpus.

    ``n_trained`` is the number of targets (subwords and EOS tokens) seen in the gradient pass.
    """

    model: AttentionModel
    speller: _SubwordEncoder
    counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int
    n_trained: int


def fit_scorer(
    docs: DataFrame,
    tokenizer_file: str,
    warm_up_words: int = 200_000,
    max_lookup_words: int = 250_000,
) -> LanguageScorer:
    """Fit a scorer on the ``text`` of ``docs``, treating nulls as empty and keeping duplicates.

    The word counts and the gradient pass both cover every token of every text. The pass starts from
    a warm-up on about ``warm_up_words`` words. At most ``max_lookup_words`` frequent words are
    shipped with the tasks, which affects performance but not the result. With no training text, all
    subwords are equally likely.
    """
    return _fit_and_encode(
        docs, lit(True), tokenizer_file, warm_up_words, max_lookup_words
    )[0]


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    tokenizer_file: str,
    warm_up_words: int = 200_000,
    max_lookup_words: int = 250_000,
) -> DataFrame:
    """Run ``fit_scorer`` on the training rows and ``score_documents`` on all, encoding each once."""
    return _score_encoded(
        *_fit_and_encode(
            docs, is_training, tokenizer_file, warm_up_words, max_lookup_words
        )
    )


def score_documents(docs: DataFrame, scorer: LanguageScorer) -> DataFrame:
    """Return each text's log10 probability: ``score`` (model) and ``base_score`` (unigram baseline).

    ``n_tokens`` counts the words plus EOS, ``n_known`` counts those seen in training, and
    ``train_tokens`` is the total number of training tokens. ``n_subwords`` is the number of model
    predictions, and ``perplexity`` is per prediction.

    A null or empty text is scored as a single EOS token. Texts are not truncated. Each input row
    produces one output row, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns no rows.
    """
    return _score_encoded(
        scorer, _encode_texts(docs, lit(False), scorer.speller, scorer.n_documents)
    )


def _fit_and_encode(
    docs: DataFrame,
    is_training: Column,
    tokenizer_file: str,
    warm_up_words: int,
    max_lookup_words: int,
) -> tuple[LanguageScorer, DataFrame]:
    texts = select_text_columns(
        docs.where(is_training), uniform("doc_id").alias("draw")
    ).drop("doc_id")
    partial_counts = texts.mapInArrow(_count_words, "word string, n long")
    counts, totals = checkpoint_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
        tokens=zeroifnull(F.sum("n")),
        distinct=count(lit(1)),
        documents=zeroifnull(F.sum(when(col("word") == "", col("n")))),
    )
    words = counts.where(col("word") != "")
    frequent_words = select_most_frequent(
        words.where(octet_length("word") <= _MAX_WORD_BYTES), max_lookup_words
    )
    encoder = _SubwordEncoder(BytePairModel(tokenizer_file), frequent_words.toArrow())

    encoded_docs = _encode_texts(docs, is_training, encoder, totals["documents"])
    training_docs = encoded_docs.where("learns")
    subword_counts = np.append(
        _count_subwords(training_docs, encoder), totals["documents"]
    )
    model = AttentionModel(subword_counts + 0.5)
    n_trained = 0
    if totals["documents"]:
        squared_grads = _warm_up(model, encoder, texts, warm_up_words, totals["tokens"])
        n_shards = math.ceil(totals["tokens"] / _SHARD_WORDS)
        n_trained = _train_on_shards(
            model, squared_grads, encoder, training_docs, n_shards
        )
    corpus_stats = totals["documents"], totals["tokens"], totals["distinct"], n_trained
    return LanguageScorer(model, encoder, counts, *corpus_stats), encoded_docs


def _encode_texts(
    docs: DataFrame, is_training: Column, encoder: _SubwordEncoder, eos_count: int
) -> DataFrame:
    """Encode the texts and materialise them as a Parquet table.

    Each row holds the subword ``ids``, the baseline statistics for the words in the lookup table,
    and the remaining words in ``others``.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = split_words(batch["text"])
            ids, offsets, lookup_rows = encoder.spell(words)
            log_counts = np.log10(np.append(encoder.counts, 0)[lookup_rows] + 1)[
                words.codes
            ]
            rare_words = words.where(lookup_rows < 0)
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "key", "learns")}
                | {
                    "n_tokens": np.diff(words.offsets) + 1,
                    "n_known": np.diff(words.offsets - rare_words.offsets)
                    + (eos_count > 0),
                    "log_counts": sum_lists(log_counts, words.offsets)
                    + math.log10(eos_count + 1),
                    "n_subwords": np.diff(offsets) + 1,
                    "ids": binary_array(ids.astype(encoder.id_type), offsets),
                    "others": list_array(
                        rare_words.vocabulary.take(rare_words.codes), rare_words.offsets
                    ),
                }
            )

    schema = (
        "doc_id long, key binary, learns boolean, n_tokens long, n_known long, log_counts double, "
        "n_subwords long, ids binary, others array<string>"
    )
    text_hash = unhex(md5(col("text").cast("binary")))
    texts = select_text_columns(docs, is_training.alias("learns")).withColumn(
        "key", text_hash
    )
    writer = texts.mapInArrow(encode_batches, schema).write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.parquet(
        path := new_scratch_path(docs.sparkSession, "spelled"), compression="zstd"
    )
    return docs.sparkSession.read.schema(schema).parquet(path)


def _score_encoded(scorer: LanguageScorer, encoded_docs: DataFrame) -> DataFrame:
    model = scorer.model
    id_type = scorer.speller.id_type
    end_id = scorer.speller.end_id

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES, "ids"):
            data, offsets = flatten_bytes(batch["ids"])
            ids = np.frombuffer(data.tobytes(), id_type)
            windows, window_offsets = build_windows(
                ids, offsets // id_type.itemsize, end_id
            )
            window_log_probs = model.log_probabilities(windows).sum(
                axis=1, dtype=np.float64
            )
            scores = pa.array(
                sum_lists(window_log_probs, window_offsets) / math.log(10)
            )
            yield batch.drop_columns("ids").append_column("score", scores)

    inputs = encoded_docs.drop("learns", "others")
    scored = inputs.mapInArrow(
        score_batches, f"{inputs.drop('ids').schema.toDDL()}, score double"
    )
    # Join words missing from the lookup table to their counts, once per distinct text.
    rare_word_stats = (
        encoded_docs.select("key", "others")
        .dropDuplicates(["key"])
        .select("key", explode("others").alias("word"))
        .join(scorer.counts, "word")
        .groupBy("key")
        .agg(
            count(lit(1)).alias("n_other"),
            F.sum(log10(col("n") + 1)).alias("log_other"),
        )
    )
    log_denominator = math.log10(scorer.n_tokens + scorer.n_distinct + 1)
    log_counts = col("log_counts") + zeroifnull("log_other")
    return scored.join(checkpoint(rare_word_stats), "key", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_other")).alias("n_known"),
        lit(scorer.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_denominator).alias("base_score"),
        "score",
        "n_subwords",
        F.pow(10, -col("score") / col("n_subwords")).alias("perplexity"),
    )


def _count_words(batches: Batches) -> Batches:
    """Yield word counts per slice. The empty string, which is never a real word, represents EOS."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = split_words(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        yield pa.record_batch({"word": words.vocabulary, "n": counts}).filter(
            counts > 0
        )
        yield pa.record_batch({"word": [""], "n": [batch.num_rows]})


def _count_subwords(encoded_docs: DataFrame, encoder: _SubwordEncoder) -> np.ndarray:
    id_type = encoder.id_type
    vocab_size = encoder.model.size

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = np.frombuffer(flatten_bytes(batch["ids"])[0].tobytes(), id_type)
            totals += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = encoded_docs.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    counts = partial_counts.groupBy("id").sum("n").toArrow()
    return np.bincount(counts["id"].to_numpy(), counts["sum(n)"].to_numpy(), vocab_size)


def _warm_up(
    model: AttentionModel,
    encoder: _SubwordEncoder,
    texts: DataFrame,
    n_words: int,
    n_tokens: int,
) -> Weights:
    """Train on about ``n_words`` words, running several epochs if the corpus is smaller."""
    fraction = n_words / n_tokens
    # Sample texts first, so that only the sampled ones have to be split into words.
    text_fraction = min(1, fraction * _PASSAGES_PER_SAMPLE)
    sampled_texts = texts.where(col("draw") < text_fraction).withColumn(
        "draw", col("draw") / text_fraction
    )

    def sample_windows(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            rows = np.hstack(encoder.passages(batch, fraction / text_fraction))
            offsets = np.arange(len(rows) + 1) * rows.shape[1]
            yield pa.record_batch({"ids": list_array(rows.ravel(), offsets)})

    sample = (
        sampled_texts.mapInArrow(sample_windows, "ids array<int>")
        .toArrow()["ids"]
        .combine_chunks()
    )
    squared_grads = {
        name: np.ones_like(values) for name, values in model.weights.items()
    }
    if len(sample):
        rows = sample.flatten().to_numpy().reshape(len(sample), -1)
        windows = Windows(
            *np.split(rows[np.lexsort(rows.T)], [2 * rows.shape[1] // 3], axis=1)
        )
        for _ in range(min(math.ceil(fraction), 8)):
            model.train(windows, squared_grads, _WARM_UP_STEP)
    return squared_grads


def _train_on_shards(
    model: AttentionModel,
    squared_grads: Weights,
    encoder: _SubwordEncoder,
    encoded_docs: DataFrame,
    n_shards: int,
) -> int:
    """Apply the shards' mean weight deltas, weighted by target count. Return the total target count."""
    id_type, end_id = encoder.id_type, encoder.end_id

    def flatten_weights(weights: Weights) -> np.ndarray:
        return np.concatenate([values.ravel() for values in weights.values()])

    def train_shard(texts: Iterator[bytes]) -> tuple[np.ndarray, int]:
        local_model = copy.copy(model)
        local_squared_grads = copy.deepcopy(squared_grads)
        n_targets = 0
        local_model.weights = copy.deepcopy(model.weights)
        for chunk in _iter_training_rounds(texts):
            offsets = lengths_to_offsets(
                [len(text) // id_type.itemsize for text in chunk]
            )
            windows, _ = build_windows(
                np.frombuffer(b"".join(chunk), id_type), offsets, end_id
            )
            local_model.train(windows, local_squared_grads, _PASS_STEP)
            n_targets += np.count_nonzero(windows.targets >= 0)
        # Append a sentinel slot that every shard updates, so it accumulates the total target count.
        return (
            np.append(
                flatten_weights(local_model.weights) - flatten_weights(model.weights), 1
            ),
            n_targets,
        )

    def train_partition(batches: Batches) -> Batches:
        delta_sums, target_counts = np.zeros(
            (2, len(flatten_weights(model.weights)) + 1)
        )
        rows = (
            row
            for b in batches
            for row in zip(b["shard"].to_pylist(), b["ids"].to_pylist())
        )
        group = 0
        for shard, shard_rows in groupby(rows, lambda row: row[0]):
            delta, n_targets = train_shard(ids for _, ids in shard_rows)
            delta_sums += delta * n_targets
            target_counts += (delta != 0) * n_targets
            group = shard % n_tasks // max(_TASKS_PER_SUM, math.isqrt(n_tasks))
        yield _pack_update_blocks(group, 0, delta_sums, target_counts)

    spark = encoded_docs.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_shards, max(n_partitions, n_shards // _SHARDS_PER_TASK))
    shard = pmod(xxhash64("doc_id", "key"), lit(n_shards)).alias("shard")
    schema = "group long, block long, slots array<long>, changes array<double>, targets array<double>"
    updates = (
        encoded_docs.select(shard, "key", "ids")
        .repartitionById(n_tasks, (col("shard") % n_tasks).cast("int"))
        .sortWithinPartitions("shard", "key")
        .mapInArrow(train_partition, schema)
        .groupBy("group", "block")
        .applyInArrow(_sum_update_blocks, schema)
        .groupBy("block")
        .applyInArrow(_sum_update_blocks, schema)
        .toArrow()
    )
    slots, delta_sums, target_counts = (
        pc.list_flatten(updates[name]).to_numpy() for name in _SUM_COLUMNS
    )
    sizes = [values.size for values in model.weights.values()]
    mean_deltas = np.bincount(slots, delta_sums / target_counts)
    for values, delta in zip(
        model.weights.values(), np.split(mean_deltas, np.cumsum(sizes))
    ):
        values += delta.reshape(values.shape).astype(np.float32)
    return round(target_counts[slots.argmax()])


def _iter_training_rounds(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for text in texts:
        if chunk_bytes >= _ROUND_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(text)
        chunk_bytes += len(text) + 16
    yield chunk


def _pack_update_blocks(
    group: int, first_slot: int, delta_sums: np.ndarray, target_counts: np.ndarray
) -> pa.RecordBatch:
    """Pack the updated slots into one row per block. The input arrays start at ``first_slot``."""
    updated = np.flatnonzero(target_counts)
    blocks = (first_slot + updated) // _WEIGHTS_PER_BLOCK
    starts = run_starts(blocks)
    values = first_slot + updated, delta_sums[updated], target_counts[updated]
    list_columns = {
        n: list_array(v, np.append(starts, len(updated)))
        for n, v in zip(_SUM_COLUMNS, values)
    }
    return pa.record_batch(
        {"group": np.full(len(starts), group), "block": blocks[starts], **list_columns}
    )


def _sum_update_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, first_slot = np.zeros((2, _WEIGHTS_PER_BLOCK)), 0
    for batch in batches:
        first_slot = batch["block"][0].as_py() * _WEIGHTS_PER_BLOCK
        slots, *columns = (batch[name].flatten().to_numpy() for name in _SUM_COLUMNS)
        sums += [
            np.bincount(slots - first_slot, column, _WEIGHTS_PER_BLOCK)
            for column in columns
        ]
    yield _pack_update_blocks(0, first_slot, *sums)
