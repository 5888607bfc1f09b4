import random

import pytest

from tenderlake.llm import queries
from tenderlake.llm.decontamination import find_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample, words_of
from tests.support import get_formatted_plan


def normalize_words(text):
    return [
        w
        for word in words_of(text)
        if (w := "".join(filter(str.isalnum, word)).lower())
    ]


def shingles(words, n):
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def brute_force_overlaps(texts, items):
    shingle_sizes = {
        item_id: n
        for item_id, text in items.items()
        if (n := min(len(normalize_words(text)), 5))
    }
    shingles_by_item = {
        item_id: shingles(normalize_words(items[item_id]), n)
        for item_id, n in shingle_sizes.items()
    }
    overlaps = []
    for doc_id, text in texts.items():
        words = normalize_words(text)
        doc_shingles = set().union(
            *(shingles(words, n) for n in set(shingle_sizes.values()))
        )
        overlaps += [
            (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
            for item_id, item_shingles in shingles_by_item.items()
            if len(item_shingles & doc_shingles) >= 0.75 * len(item_shingles)
        ]
    return sorted(overlaps)


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("shard_bytes", [1 << 20, 8000])
def test_find_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(4)
    items = [
        generate_text(i, n)
        for i, n in enumerate([5, 6, 8, 12, 20, 21, 36, 70, 150, 900])
    ] + EDGE_CASE_TEXTS
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(50, 150_000)} {items[2].upper()}!"]
    for i in range(150):
        words = rng.choice(items[:10]).split()
        excerpt = words[: round(len(words) * rng.uniform(0.6, 1.1))]
        excerpt.insert(
            rng.randrange(len(excerpt) + 1), rng.choice(["|", generate_text(-i, 300)])
        )
        texts.append(
            f"{generate_text(100 + i, rng.randrange(400))} {', '.join(excerpt)} {generate_text(300 + i, 9)}"
        )
    docs_df = documents(spark, texts, "item_id", "containment")
    matches_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), shard_bytes=shard_bytes
    )
    expected = brute_force_overlaps(dict(enumerate(texts)), dict(enumerate(items)))
    assert sorted(row[:4] for row in matches_df.collect()) == expected
    assert 30 < len(expected) < 140 and "Exchange" not in get_formatted_plan(matches_df)


def test_short_items_are_found_inside_documents(spark):
    items = [
        "Zebra",
        "red fox",
        "old grey owl",
        "two big brown bears",
        generate_text(1, 20),
        "?!",
    ]
    texts = [
        f"{generate_text(2, 50)} ZEBRA, {generate_text(3, 50)} zebra",
        f"Red - fox! {generate_text(4, 50)} old grey owl",
        f"{items[4]} two big brown bears {generate_text(5, 50)}",
        "red fox",
        "zebras, fox red, old grey old owl, two big brown",
        "bears red",
        "fox",
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert sorted(row[:4] for row in matches_df.collect()) == [
        (0, 0, 1, 1),
        (1, 1, 1, 1),
        (1, 2, 1, 1),
        (2, 3, 1, 1),
        (2, 4, 16, 16),
        (3, 1, 1, 1),
    ]


def test_handles_duplicate_rows_and_empty_inputs(spark):
    text = generate_text(1, 20)
    docs_df = documents(spark, [(1, text), (1, text), (None, text)])
    benchmark_df = make_benchmark_df(spark, [(5, text)] * 2)
    assert [
        row.item_id for row in find_contamination(docs_df, benchmark_df).collect()
    ] == [5, 5, 5]
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert find_contamination(docs_df, benchmark_df.limit(0)).collect() == []


def test_benchmark_leaks_query_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in sample(sample_dir, "documents")}
    items = {row["item_id"]: row["text"] for row in sample(sample_dir, "benchmark")}
    matches = queries.benchmark_leaks(spark, sample_dir).collect()
    assert matches and sorted(row[:4] for row in matches) == brute_force_overlaps(
        texts, items
    )
