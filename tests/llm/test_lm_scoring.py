import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tenderlake.llm import lm_scoring, queries
from tenderlake.llm.attention import STRIDE, AttentionModel, build_windows
from tenderlake.llm.lm_scoring import fit_scorer, score_documents
from tenderlake.llm.subwords import default_tokenizer_file
from tenderlake.session import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    sample,
    words_of,
)

END_TOKEN_ID = 11


@pytest.fixture
def model():
    """Return an attention model with random double-precision weights."""
    model = AttentionModel(np.arange(1.0, END_TOKEN_ID + 2))
    rng = np.random.default_rng(1)
    model.weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in model.weights.items()
    }
    return model


def windows(*texts):
    offsets = np.cumsum([0, *map(len, texts)])
    return build_windows(
        np.array([i for text in texts for i in text], np.int32), offsets, END_TOKEN_ID
    )[0]


def log_probabilities(model, *texts):
    batch = windows(*texts)
    return model.log_probabilities(batch)[batch.targets >= 0]


def test_each_token_is_scored_once_with_causal_context(model):
    text = random.Random(0).choices(range(END_TOKEN_ID), k=5 * STRIDE + 3)
    scores = log_probabilities(model, text)
    assert len(scores) == len(text) + 1
    perturbed = log_probabilities(
        model, [*text[:20], (text[20] + 1) % END_TOKEN_ID, *text[21:]]
    )
    assert np.allclose(scores[:20], perturbed[:20])
    assert not np.allclose(scores[3 * STRIDE], perturbed[3 * STRIDE])
    assert np.allclose(log_probabilities(model, [1, 2], [], text)[4:], scores)


def test_next_token_probabilities_sum_to_one(model):
    prefix = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3]
    candidates = [[*prefix, token] for token in range(END_TOKEN_ID)] + [prefix]
    total = sum(
        math.exp(log_probabilities(model, text)[len(prefix)]) for text in candidates
    )
    assert total == pytest.approx(1, abs=1e-5)


def test_gradients_match_finite_differences(model):
    batch = windows(random.Random(1).choices(range(END_TOKEN_ID), k=21), [4])
    for name, (rows, gradient) in model.gradients(batch).items():
        direction = np.random.default_rng(2).normal(size=gradient.shape)
        losses = []
        for step in (1e-3, -2e-3):
            model.weights[name][rows] += step * direction
            losses.append(-model.log_probabilities(batch).sum(dtype=float))
        model.weights[name][rows] += 1e-3 * direction
        expected = pytest.approx((gradient * direction).sum(), 0.05)
        assert (losses[0] - losses[1]) / 2e-3 == expected, name


def assert_unigram_scores(results, train_texts, texts):
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total = sum(counts.values())
    for doc_id, text in texts.items():
        tokens, row = [*words_of(text), None], results[doc_id]
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(base_score, abs=1e-6)
        assert -math.inf < row.score < 0


def test_scores_edge_case_rows_and_out_of_vocabulary_words(spark, crowded):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(i, 300) for i in range(20)),
        generate_text(0, 300),
        "x" * 5000,
    ]
    scorer = fit_scorer(
        documents(spark, train_texts, "draw"), default_tokenizer_file(), 4000, 20
    )
    texts = dict(
        enumerate([*train_texts, "Unseen WORDS", generate_text(99, 60_000)])
    ) | {None: "no id"}
    rows = [*texts.items(), (0, None)]
    scored_df = score_documents(
        documents(spark, rows, "score", "key", "others"), scorer
    )
    assert scored_df.count() == len(rows)
    assert_unigram_scores(collect_by_id(scored_df), train_texts, texts)


def test_learns_word_order(spark):
    sentence = "the cat sat on a mat and then it ran off to bed "
    scorer = fit_scorer(
        documents(spark, [sentence * 20] * 40), default_tokenizer_file()
    )
    reversed_sentence = " ".join(reversed(sentence.split()))
    results = collect_by_id(
        score_documents(documents(spark, [sentence, reversed_sentence]), scorer)
    )
    assert results[0].base_score == pytest.approx(results[1].base_score)
    assert results[0].score > results[1].score + 10


def test_trains_on_all_tokens_beyond_warm_up(spark):
    sentence = "the cat sat on a mat and then it ran off to bed "
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 3000) + " " + sentence * 20_000]
    docs = documents(spark, texts)
    scorer = fit_scorer(docs, default_tokenizer_file(), warm_up_words=0)
    scored_rows = score_documents(docs, scorer).collect()
    assert scorer.n_trained == sum(row.n_subwords for row in scored_rows)
    reversed_sentence = " ".join(reversed(sentence.split()))
    results = collect_by_id(
        score_documents(documents(spark, [sentence, reversed_sentence]), scorer)
    )
    assert results[0].score > results[1].score + 10


def test_batch_gradients_equal_sum_of_sub_batch_gradients(model):
    batch = windows(random.Random(2).choices(range(END_TOKEN_ID), k=700 * STRIDE))
    accumulated = {
        name: np.zeros_like(values) for name, values in model.weights.items()
    }
    for batch_slice in (slice(300), slice(300, None)):
        for name, (rows, gradient) in model.gradients(batch.take(batch_slice)).items():
            accumulated[name][rows] += gradient
    for name, (rows, gradient) in model.gradients(batch).items():
        assert np.allclose(gradient, accumulated[name][rows]), name


def test_batched_attention_matches_per_token_reference(model):
    text = random.Random(3).choices(range(END_TOKEN_ID), k=4 * STRIDE + 5)
    w, tree = model.weights, model.tree
    inputs, expected = [END_TOKEN_ID, *text], []
    for i, target in enumerate([*text, END_TOKEN_ID]):
        positions = np.arange(max(i // STRIDE - 1, 0) * STRIDE, i + 1)
        x = w["embedding"][np.take(inputs, positions)]
        attn_weights = np.exp(
            x @ w["key"] @ (x[-1] @ w["query"]) + w["distance"][i - positions]
        )
        residual = x[-1] + attn_weights / attn_weights.sum() @ (x @ w["value"])
        hidden_state = residual + np.maximum(residual @ w["up"], 0) @ w["down"]
        path = slice(*tree.offsets[target : target + 2])
        logits = (
            w["node"][tree.nodes[path]] @ hidden_state
            + w["node_bias"][tree.nodes[path]]
        )
        expected.append(-np.logaddexp(0, -tree.turns[path] * logits).sum())
    assert np.allclose(log_probabilities(model, text), expected, atol=1e-4)


def test_fit_and_score_matches_separate_steps_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_SHARD_WORDS", 1500)
    docs = documents(spark, [generate_text(i, 200) for i in range(50)])
    is_train = col("doc_id") >= 5
    options = {"tokenizer_file": default_tokenizer_file(), "warm_up_words": 2000}
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        expected = collect_by_id(
            lm_scoring.fit_and_score(docs.coalesce(1), is_train, **options)
        )
    actual = collect_by_id(
        score_documents(
            docs, fit_scorer(docs.repartition(8).where(is_train), **options)
        )
    )
    assert [actual[i].score for i in expected] == pytest.approx(
        [row.score for row in expected.values()]
    )


def test_handles_empty_input(spark):
    scorer = fit_scorer(documents(spark, []), default_tokenizer_file())
    assert score_documents(documents(spark, []), scorer).collect() == []
    assert_unigram_scores(
        collect_by_id(score_documents(documents(spark, ["a b"]), scorer)),
        [],
        {0: "a b"},
    )


def test_language_model_scores_query_on_sample_data(spark, sample_dir):
    results = collect_by_id(queries.language_model_scores(spark, sample_dir))
    texts = {doc["doc_id"]: doc["text"] for doc in sample(sample_dir, "documents")}
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    assert {i for i, row in results.items() if row.held_out} == held_out
    assert_unigram_scores(
        results, [text for i, text in texts.items() if i not in held_out], texts
    )
    assert np.median([results[i].perplexity for i in held_out]) < 100
