"""The insults in this module are test inputs, and the labelled texts are synthetic."""

import random
import re

import pytest

from tenderlake.llm import queries
from tenderlake.llm.toxicity import TextNormalizer, Lexicon, fit_lexicon, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    sample,
)


@pytest.mark.parametrize(
    "text, words",
    [
        ("1d10t ID!OT $tup1d m0r0n", ["idiot", "idiot", "stupid", "moron"]),
        ("іdіоt ｓｔｕｐｉｄ mo\u200bron", ["idiot", "stupid", "moron"]),
        ("stupid$$$ scum!! !moron", ["stupid", "scum", "moron"]),
        ("1337 in 2024, café", ["1337", "in", "2024", "cafe"]),
        ("ídiot ΜΟRΟΝ", ["idiot", "moron"]),
    ],
)
def test_normalizes_text(text, words):
    assert TextNormalizer()(text) == words


def test_scores_increase_with_hit_density(spark):
    texts = [
        "you 1d10t, you m0r0n",
        f"you idiot, you moron {generate_text(1, 5000)}",
        "an idiot-proof way to remove soap scum",
        "oxymoron and scumble",
        f"{generate_text(2, 200_000)} idiot",
        *EDGE_CASE_TEXTS,
    ]
    results = collect_by_id(
        score_toxicity(documents(spark, texts, "score", "density", "terms"))
    )
    assert [results[i].n_hits for i in range(5)] == [2, 2, 0, 0, 1]
    assert results[0].score > 0.7 > results[1].score > results[2].score > 0
    assert results[0].terms == ["idiot*", "moron"]
    assert {results[i].score for i in range(5, len(texts))} == {results[2].score}


def test_digit_one_matches_i_or_l_but_letters_are_not_interchangeable(spark):
    texts = ["assho1e", "imbeci1e", "1mbec11e", "asshoie", "ldlot"]
    results = collect_by_id(score_toxicity(documents(spark, texts)))
    assert [results[i].n_hits for i in range(5)] == [1, 1, 1, 0, 0]


def test_automaton_matches_brute_force_scan(spark):
    terms = {"li": 1.0, "li*": 1.0, "ill*": 0.5, "il li": 2.0, "lili": 0.2, "iil*": 3.0}
    lexicon = Lexicon(terms, ("li ll", "ii il li"))
    rng = random.Random(1)
    texts = [generate_text(n, rng.randint(0, 60), "i l li il l1") for n in range(40)]

    def match_at_start(term, remaining_words):
        pattern = "".join(
            "[i1]" if c == "i" else "[l1]" if c == "l" else c for c in term
        )
        return re.match(
            pattern[:-1] if term.endswith("*") else rf"{pattern}\b",
            " ".join(remaining_words),
        )

    for doc_id, row in collect_by_id(
        score_toxicity(documents(spark, texts), lexicon)
    ).items():
        words, hits, exception_end = texts[doc_id].split(), [], 0
        for i in range(len(words)):
            ends = (
                i + len(e.split())
                for e in lexicon.exceptions
                if match_at_start(e, words[i:])
            )
            exception_end = max([exception_end, *ends])
            matches = [
                (weight, t)
                for t, weight in terms.items()
                if match_at_start(t, words[i:])
            ]
            hits += [max(matches)] if matches and i >= exception_end else []
        assert (row.n_hits, row.terms) == (
            len(hits),
            sorted({term for _, term in hits}),
        )
        assert row.density == pytest.approx(
            1e-3 + sum(w for w, _ in hits) / (len(words) + 100)
        )


def test_learns_words_and_stems_from_labels(spark):
    toxic_texts = [
        f"{generate_text(i, 60)} grobnak zwerf{generate_text(i, 1)} {generate_text(-i, 30)}"
        for i in range(1, 13)
    ]
    texts = [
        *toxic_texts,
        *(generate_text(i, 90) for i in range(100, 160)),
        None,
        toxic_texts[0],
    ]
    labels = [(i, int(i < 12)) for i in range(72)] + [(72, None), (0, 1), (999, 1)]
    lexicon = fit_lexicon(
        documents(spark, texts, "toxic"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    unseen_texts = [f"{generate_text(500, 80)} gr0bnak grobnak", generate_text(501, 80)]
    results = collect_by_id(score_toxicity(documents(spark, unseen_texts), lexicon))
    assert results[0].score > 0.7 and results[1].score < 0.1


def test_learns_rare_terms_despite_long_toxic_near_duplicates(spark):
    long_text = generate_text(
        1, 12_000, "ba ce di fo gu ha je ki lu mo ny po qua ri sy tu vo wa xe zi"
    )
    near_duplicates = [f"{long_text} idiot {generate_text(i, 3)}" for i in range(20)]
    toxic_texts = [f"{generate_text(i, 60)} grobnak" for i in range(20, 26)]
    texts = [
        *near_duplicates,
        *toxic_texts,
        *(generate_text(i, 60) for i in range(100, 300)),
    ]
    labels = [(i, int(i < 26)) for i in range(len(texts))]
    lexicon = fit_lexicon(
        documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert "grobnak" in lexicon.terms and len(lexicon.terms) < len(Lexicon().terms) + 26
    unseen_texts = [f"{generate_text(500, 60)} grobnak", generate_text(501, 60)]
    results = collect_by_id(score_toxicity(documents(spark, unseen_texts), lexicon))
    assert results[0].score > 0.7 and results[1].score < 0.1


def test_handles_empty_labels_documents_and_lexicon(spark):
    empty_labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert fit_lexicon(documents(spark, ["a"]), empty_labels) == Lexicon()
    assert score_toxicity(documents(spark, [])).collect() == []
    docs_with_duplicates = documents(spark, [(1, "a"), (1, "a"), (None, "b")])
    assert score_toxicity(docs_with_duplicates, Lexicon({}, ())).count() == 3


def test_held_out_f1_on_sample_data(spark, sample_dir):
    results = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    labels = [
        row for row in sample(sample_dir, "labels") if results[row["doc_id"]].held_out
    ]
    pairs = [(row["toxic"], results[row["doc_id"]].predicted) for row in labels]
    true_positives = pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + pairs.count((0, 1)) + pairs.count((1, 0)))
        > 0.8
    )
