from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tenderlake.llm import queries
from tenderlake.llm.crf import PackedSequences, WordCrf, compute_posteriors
from tenderlake.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    sample,
    with_conflicting_columns,
)

# Two synthetic languages that share some syllables.
SYLLABLES = {"aa": "ta ke mi so ru na", "bb": "ta ke zhö wrin gux ёл"}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string"), "rank", "count"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(i, 120, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(30)
    ]
    return fit_language_model(
        make_labelled_df(
            spark, [*rows, rows[0], (None, "cc"), ("123", "dd"), ("x", None)]
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 5, 5, 8])
    emissions = rng.uniform(0.1, 1, (8, 3))
    transitions = rng.uniform(0.1, 1, (3, 3))
    posterior = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(offsets, offsets[1:]):
        positions = np.arange(start, end)
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        weights = [
            emissions[positions, p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, weight in zip(paths, weights / np.sum(weights)):
            posterior[positions, path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    actual = PackedSequences(offsets).marginals(emissions, transitions)
    assert np.allclose(actual[0], posterior) and np.allclose(
        actual[1], transition_counts
    )


@pytest.mark.parametrize("stickiness, spread", [(3, 0.9), (5000, 0.01)])
def test_long_sequence_posteriors_match_naive_forward_backward(stickiness, spread):
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1000, 1000, 1003, 1260, 1772, 3500])
    emissions = rng.uniform(1 - spread, 1, (3500, 3))
    emissions[offsets[:-1]] *= [1, 0.01, 0.01]
    transitions = rng.uniform(0.1, 1, (3, 3)) + stickiness * np.eye(3)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for start, end in zip(offsets, offsets[1:]):
        for i in range(start + 1, end):
            forward[i] *= forward[i - 1] / forward[i - 1].sum() @ transitions
        for i in range(end - 2, start - 1, -1):
            backward[i] = transitions @ (
                emissions[i + 1] * backward[i + 1] / backward[i + 1].sum()
            )
    expected = forward * backward / (forward * backward).sum(axis=1, keepdims=True)
    assert np.allclose(compute_posteriors(emissions, offsets, transitions), expected)


def test_weights_are_invariant_to_duplicates_and_row_order(spark):
    rows = [
        (generate_text(i, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(50)
    ]
    duplicates_df = spark.range(500_000).select(*map(lit, [*rows[0], "clash", "clash"]))
    baseline_model = fit_language_model(make_labelled_df(spark, rows), max_examples=60)
    skewed_model = fit_language_model(
        make_labelled_df(spark, rows[::-1]).union(duplicates_df), max_examples=60
    )
    assert baseline_model.languages == skewed_model.languages == ["aa", "bb"]
    assert (baseline_model.crf.weights == skewed_model.crf.weights).all()


def test_fit_uses_full_texts_and_supports_many_languages(spark):
    rows = [
        (f"ψ {generate_text(1, 3000)} ξ", "long"),
        *((generate_text(n, 2), f"l{n}") for n in range(260)),
    ]
    model = fit_language_model(make_labelled_df(spark, rows), epochs=1)
    assert len(model.languages) == 261 and {"ψ", "ξ"} <= set(model.letters)


def test_ties_resolve_to_first_language(spark):
    untrained_model = LanguageModel(
        ["aa", "bb"], WordCrf.untrained(pa.array(["x"]), 2), "x"
    )
    [row] = identify_languages(
        documents(spark, ["x " * 600]), untrained_model
    ).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.5))


def test_code_switched_words_are_labelled_by_context(spark, model):
    aa_text = generate_text(90, 30, SYLLABLES["aa"])
    bb_text = generate_text(91, 10, SYLLABLES["bb"])
    text = f"{aa_text} miso 42 wringux take guxwrin {bb_text}"
    [row] = identify_languages(
        documents(spark, [text]), model, word_labels=True
    ).collect()
    assert row.word_langs == ["aa"] * 31 + ["bb"] * 13
    assert (row.lang_pred, row.n_switches) == ("aa", 1) and 0.6 < row.score < 0.8


def test_confidence_distinguishes_code_switching_from_unknown_script(spark, model):
    aa_text = generate_text(92, 40, SYLLABLES["aa"])
    bb_text = generate_text(93, 40, SYLLABLES["bb"])
    unknown_text = generate_text(94, 40, "κα λο θη ψυ ξε")
    texts = [
        f"{aa_text} {bb_text}",
        unknown_text,
        f"{aa_text} {unknown_text}",
        None,
        "12 !?",
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, texts, "confidence"), model)
    )
    assert (
        predictions[0].score == pytest.approx(0.5, abs=0.05)
        and 0.9 < predictions[0].confidence <= 1
    )
    assert predictions[2].confidence == pytest.approx(0.5, abs=0.05)
    assert [predictions[i].confidence for i in (1, 3, 4)] == [0, 0, 0]


def test_handles_edge_case_rows(spark, model):
    late_switch_text = f"{generate_text(1, 30_000, SYLLABLES['aa'])} {generate_text(2, 70_000, SYLLABLES['bb'])}"
    rows = [
        *enumerate([None, "", "12 !? 😀", "日本語", "x" * 50_000, late_switch_text]),
        (0, None),
        (None, "miso"),
    ]
    predictions_df = identify_languages(
        documents(spark, rows, "lang", "score", "lang_pred"), model
    )
    predictions = collect_by_id(predictions_df)
    assert model.languages == ["aa", "bb"] and predictions_df.count() == len(rows)
    assert [predictions[i][1:3] for i in range(3)] == [("und", 0.0)] * 3
    assert all(
        predictions[i].lang_pred in model.languages and 0.5 <= predictions[i].score <= 1
        for i in (3, 4)
    )
    assert predictions[5].lang_pred == "bb" and predictions[5].score == pytest.approx(
        0.7, abs=0.02
    )


def test_handles_empty_inputs(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(make_labelled_df(spark, []))
    predictions_df = identify_languages(documents(spark, ["text"]), empty_model)
    assert predictions_df.collect() == [(0, "und", 0.0, 0, 0.0)]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = collect_by_id(queries.languages(spark, sample_dir))
    held_out_docs = [
        doc
        for doc in sample(sample_dir, "documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]].lang_pred == doc["lang"]
                for doc in held_out_docs
            ]
        )
        > 0.97
    )
