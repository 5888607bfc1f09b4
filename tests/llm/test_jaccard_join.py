import random

import pytest

from tenderlake.llm import queries, queries_sql
from tenderlake.llm.jaccard_join import cluster_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    words_of,
)


def brute_force_clusters(texts, percent):
    word_lists = list(map(words_of, texts))
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in word_lists
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids, previous_ids = list(range(len(texts))), None
    while component_ids != previous_ids:
        previous_ids = component_ids
        component_ids = [
            min(previous_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(adjacency[i]))
        for i in range(len(texts))
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", "z"])
    return " ".join(words)


def corpus():
    rng = random.Random(5)
    footer = generate_text(1, 40)
    chain_words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "a b c d",
        "a b c d e",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts += [
        apply_random_edits(rng, generate_text(3, 80), rng.randrange(5))
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(rng, generate_text(100 + i // 3, 60), rng.randrange(3))
        for i in range(90)
    ]
    texts += [
        f"{generate_text(200 + i, rng.randrange(30))} {footer}" for i in range(60)
    ]
    texts += [" ".join(chain_words[i : i + 60]) for i in range(0, 340, 7)]
    texts += [generate_text(4, 30)] * 40 + [
        generate_text(5, 8000),
        generate_text(5, 7000),
        generate_text(5, 4000),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, group_shingles", [(75, 50_000), (60, 500)])
def test_edge_counts_and_components_match_brute_force(
    spark, request, percent, group_shingles
):
    if group_shingles == 500:
        request.getfixturevalue("crowded")
    texts = corpus()
    docs_df = documents(spark, texts, "size", "owner", "component_id", "group")
    clusters_df = cluster_documents(docs_df, 5, percent, group_shingles)
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        texts, percent
    )


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text(1, 50)
    rows = [(-4, text), (-4, text), (None, text), (2**62, f"{text} more"), (3, None)]
    clusters_df = cluster_documents(documents(spark, rows))
    assert sorted(map(tuple, clusters_df.collect())) == [
        (-4, 46, -4, 1),
        (3, 0, 3, 0),
        (2**62, 47, -4, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_documents(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference_sql(spark, sample_dir):
    clusters_df = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(
        clusters_df, queries_sql.SHINGLE_COMPONENTS, sample_dir, "documents"
    )
