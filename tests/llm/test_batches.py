import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlake.llm.batches import (
    flatten_bytes,
    hash_shingles,
    slice_batches,
    split_words,
)
from tenderlake.llm.frequencies import select_most_frequent
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("aAbÉ \t\n\x0b\x1c\u00a0😀", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_splits_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    actual = [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [words_of(text) for text in texts]


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_shingles_are_equal(texts):
    hashes, _ = hash_shingles(split_words(pa.array(texts, pa.string())), 3)
    word_lists = [words for words in map(words_of, texts) if words]
    shingles = [
        tuple(w[i : i + 3]) for w in word_lists for i in range(max(len(w) - 2, 1))
    ]
    assert len(hashes) == len(shingles)
    assert len(set(zip(hashes, shingles))) == len(set(hashes)) == len(set(shingles))


def test_slice_batches_keeps_texts_intact():
    texts = ["a" * n for n in (10, 5000, 0, 300, 300, 300, 300, 1)]
    chunks = [
        batch["text"]
        for batch in slice_batches([pa.record_batch({"text": texts})], 1000)
    ]
    assert 2 < len(chunks) < len(texts)
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert (
        b"".join(np.asarray(flatten_bytes(chunk)[0]).tobytes() for chunk in chunks)
        == b"a" * 6211
    )


def test_select_most_frequent_respects_row_limit(spark):
    counts_df = spark.createDataFrame(
        [(n,) for n in (1, 1, 1, 5, 5, 9, 1000)], "n long"
    )
    actual = {
        limit: sorted(r.n for r in select_most_frequent(counts_df, limit).collect())
        for limit in (0, 3, 7)
    }
    assert actual == {0: [], 3: [9, 1000], 7: [1, 1, 1, 5, 5, 9, 1000]}
