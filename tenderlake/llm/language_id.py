"""Word-level language identification for documents that may contain code-switching.

Labels exist only at the document level, so training sequences are synthesised by concatenating runs
of words in different languages. A conditional random field (CRF) trained on them learns weights for
affixes, n-grams and lexicon entries, as well as the transition probabilities between languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tenderlake.llm.batches import (
    EncodedWords,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    slice_batches,
    sorted_unique,
    split_words,
    sum_lists,
    uniform,
    select_text_columns,
)
from tenderlake.llm.crf import WordCrf
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.ordering import top_per_group
from tenderlake.session import checkpoint, checkpoint_with_metrics

UNDETERMINED = "und"
_SAMPLE_BYTES_PER_PARTITION = 4 << 20
_MIN_STEPS = 40
_RUN_WORDS = 12
_RUNS_PER_SEQUENCE = 4
_SEQUENCES_PER_BATCH = 128


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    crf: WordCrf
    letters: str

    def can_read(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that contain at least one letter seen in training."""
        if not self.letters:
            return np.zeros(len(words), bool)
        return pc.match_substring_regex(words, f"[{self.letters}]").to_numpy(
            zero_copy_only=False
        )


def fit_language_model(
    labelled: DataFrame, max_examples: int = 4000, epochs: int = 2
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The model is fitted on at most ``max_examples`` untruncated texts, stratified equally by language
    but with at least one per language. Distinct texts are sampled by hash, so neither duplicates
    nor row order affect the result. The sample is streamed to the driver a few megabytes at a time.
    """
    examples = labelled.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    examples = examples.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    examples = examples.withColumn("draw", uniform("text"))
    distinct_keys, metrics = checkpoint_with_metrics(
        examples.select("lang", "draw").distinct(), languages=collect_set("lang")
    )
    quota = max(max_examples // max(len(metrics["languages"]), 1), 1)
    # Pre-filter so that only slightly more than the quota is ranked, however large the language.
    with_counts = LookupTable(distinct_keys.groupBy("lang").count(), ["lang"]).join(
        distinct_keys, "inner"
    )
    candidates = with_counts.where(col("draw") * col("count") < 1.25 * quota + 30)
    sampled_keys = top_per_group(candidates, ["lang"], ["draw"], quota, "rank").select(
        "lang", "draw"
    )
    sample, sample_metrics = checkpoint_with_metrics(
        LookupTable(sampled_keys, ["lang", "draw"])
        .join(examples, "left_semi")
        .drop("draw")
        .distinct(),
        bytes=zeroifnull(F.sum(octet_length("text"))),
    )
    shuffle_key = xxhash64("lang", "text")
    partitioned = sample.repartition(
        sample_metrics["bytes"] // _SAMPLE_BYTES_PER_PARTITION + 1, shuffle_key
    )
    shuffled = checkpoint(partitioned.sortWithinPartitions(shuffle_key))
    return _train(shuffled, sorted(metrics["languages"]), epochs)


def identify_languages(
    docs: DataFrame, model: LanguageModel, word_labels: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``n_switches`` and ``confidence`` for each row.

    ``lang_pred`` is the language with the highest probability summed over the words, with ties
    broken alphabetically, and ``score`` is its mean probability per word. ``n_switches`` counts the
    language changes between adjacent words. ``confidence`` is the mean probability of each word's
    predicted language, so it stays high when known languages alternate; a word with no letter seen
    in training counts as 0. If ``word_labels`` is true, ``word_langs`` lists the language of every
    word that contains a letter.

    A text that is null or has no letters gets ``und`` and zeros, as does every text if the model
    has no languages. Texts are not truncated. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    label_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _split_alphabetic_words(batch["text"])
            if model.languages:
                posterior = model.crf.label(
                    words.vocabulary, words.codes, words.offsets
                )
            else:
                words = words.where(np.zeros(len(words.vocabulary), bool))
                posterior = np.zeros((0, 1))
            totals = sum_lists(posterior, words.offsets, np.float64)
            labels = posterior.argmax(1)
            lengths = np.diff(words.offsets)
            confidence = posterior[np.arange(len(labels)), labels].clip(max=1)
            confidence *= model.can_read(words.vocabulary)[words.codes]
            is_switch = np.diff(labels, prepend=0) != 0
            is_switch[words.offsets[:-1][lengths > 0]] = False
            columns = {
                "doc_id": batch["doc_id"],
                "lang_pred": label_names.take(
                    np.where(lengths, totals.argmax(1), len(label_names) - 1)
                ),
                "score": np.minimum(totals.max(1) / np.maximum(lengths, 1), 1),
                "n_switches": sum_lists(is_switch, words.offsets, np.int64),
                "confidence": sum_lists(confidence, words.offsets, np.float64)
                / np.maximum(lengths, 1),
            }
            if word_labels:
                columns["word_langs"] = list_array(
                    label_names.take(labels), words.offsets
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, lang_pred string, score double, n_switches long, confidence double"
    if word_labels:
        schema += ", word_langs array<string>"
    return select_text_columns(docs).mapInArrow(predict_batches, schema)


def _split_alphabetic_words(texts: pa.Array) -> EncodedWords:
    """Return the words that contain a letter, lowercased and stripped of non-letter characters."""
    words = split_words(texts)
    return words.respelled(
        pc.utf8_lower(pc.replace_substring_regex(words.vocabulary, r"\PL+", ""))
    )


def _train(sample: DataFrame, languages: list[str], epochs: int) -> LanguageModel:
    """Train the CRF with a lexicon of all words that occur more than once in the sample."""
    word_counts = Counter()
    for words, _ in _iter_sample_partitions(sample, languages):
        for word, n in zip(
            words.vocabulary.to_pylist(), np.bincount(words.codes).tolist()
        ):
            word_counts[word] += n
    lexicon = pa.array([word for word, n in word_counts.items() if n > 1], pa.string())
    crf = WordCrf.untrained(lexicon, len(languages))

    def iter_epoch() -> Iterator[tuple]:
        return (
            batch
            for partition in _iter_sample_partitions(sample, languages)
            for batch in _generate_code_switched_batches(*partition)
        )

    if (
        word_counts.total()
        > _MIN_STEPS * _RUN_WORDS * _RUNS_PER_SEQUENCE * _SEQUENCES_PER_BATCH
    ):
        crf.fit(batch for _ in range(epochs) for batch in iter_epoch())
    elif batches := list(iter_epoch()):
        # Run extra epochs on a small sample so that the weights get enough gradient steps.
        crf.fit(batches * max(epochs, -(-_MIN_STEPS // len(batches))))
    return LanguageModel(languages, crf, "".join(sorted(set("".join(word_counts)))))


def _iter_sample_partitions(
    sample: DataFrame, languages: list[str]
) -> Iterator[tuple[EncodedWords, np.ndarray]]:
    """Yield the words of each partition together with each word's language index."""
    rows = sample.select(spark_partition_id(), "lang", "text").toLocalIterator()
    for _, partition in groupby(rows, lambda row: row[0]):
        _, langs, texts = zip(*partition)
        words = _split_alphabetic_words(pa.array(texts, pa.string()))
        yield words, np.array([languages.index(lang) for lang in langs])[
            offsets_to_parent_indices(words.offsets)
        ]


def _generate_code_switched_batches(
    words: EncodedWords, labels: np.ndarray
) -> Iterator[tuple]:
    """Yield minibatches of code-switched sequences, made by shuffling randomly split runs of words."""
    rng = np.random.default_rng(0)
    split_points = np.flatnonzero(rng.random(len(labels)) < 1 / _RUN_WORDS)
    boundaries = sorted_unique(np.concatenate([words.offsets, split_points]))
    runs = rng.permutation(len(boundaries) - 1)
    runs_per_batch = _RUNS_PER_SEQUENCE * _SEQUENCES_PER_BATCH
    for start in range(0, len(runs), runs_per_batch):
        batch_runs = runs[start : start + runs_per_batch]
        lengths = boundaries[batch_runs + 1] - boundaries[batch_runs]
        positions = concat_ranges(boundaries[batch_runs], lengths)
        run_offsets = lengths_to_offsets(lengths)
        vocab_indices, codes = np.unique(words.codes[positions], return_inverse=True)
        offsets = np.append(run_offsets[:-1:_RUNS_PER_SEQUENCE], run_offsets[-1])
        yield words.vocabulary.take(vocab_indices), codes, offsets, labels[positions]
