import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlake.llm import periodic_runs
from tenderlake.llm.periodic_runs import find_runs
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import get_formatted_plan


def split_on_ascii_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, min_length=12):
    """Find runs by trying every period, keeping the smallest period for each span."""
    periods = {}
    for period in range(len(words) // 2, 0, -1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_length, 2 * period):
                    periods[start, end - start] = period
                start = end - period + 1
    return sorted(
        ((*span, min_period) for span, min_period in periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def assert_matches_reference(row, text, min_length=12):
    words = split_on_ascii_whitespace(text)
    runs = brute_force_runs(words, min_length)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    assert [(run["start"], run["length"], run["period"]) for run in row["runs"]] == runs
    assert row["collapsed"] == " ".join(
        word for i, word in enumerate(words) if i not in dropped
    )
    assert (row["n_words"], row["n_dropped"]) == (len(words), len(dropped))


def describe_single_batch(texts, min_length=12):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return pa.Table.from_batches(
        periodic_runs._find_runs_in_batches([batch], min_length)
    ).to_pylist()


def nested_texts():
    """Return texts with nested runs whose periods cannot be inferred from short n-grams."""
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(512))
    blocks = [("a" * 40 + "b") * 5, ("ab" * 15 + "c") * 3 + "ab" * 40, "a" * 300]
    return [" ".join(letters) for letters in (fibonacci[-1], thue_morse, *blocks)]


def test_runs_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(5, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *nested_texts(),
        *(" ".join(rng.choices("ab", k=200)) for _ in range(10)),
        f"{generate_text(1, 30)} {passage}\n{passage}\t{passage[:200]} end",
        f"{passage} between {passage}",
        "x " * 11,
        "x " * 12,
        "x X " * 6,
        "é 日本 " * 7,
    ]
    result_df = find_runs(documents(spark, texts, "runs", "collapsed", "n_words"))
    for doc_id, row in collect_by_id(result_df).items():
        assert_matches_reference(row, texts[doc_id])
    assert "Exchange" not in get_formatted_plan(result_df)


_PIECES = st.lists(st.tuples(st.text("abc", max_size=9), st.integers(1, 7)), max_size=6)


@given(
    st.lists(st.tuples(_PIECES, st.integers(1, 2)), min_size=1, max_size=3),
    st.integers(2, 15),
)
@settings(deadline=None, max_examples=150)
def test_generated_texts_match_reference_for_any_min_length(text_specs, min_length):
    texts = [
        " ".join("".join(unit * n for unit, n in pieces) * repeats)
        for pieces, repeats in text_specs
    ]
    for row, text in zip(describe_single_batch(texts, min_length), texts):
        assert_matches_reference(row, text, min_length)


def test_runs_do_not_cross_document_boundaries():
    assert [
        row["runs"]
        for row in describe_single_batch(["a b c d e f g"] * 5 + ["x " * 11] * 3)
    ] == [[]] * 8


def test_hash_collisions_do_not_affect_results():
    texts = [*nested_texts(), generate_text(3, 60, "x y") * 3]
    combine_hashes = periodic_runs._combined
    hash_mask = np.uint64(3 << 62)
    with mock.patch.object(
        periodic_runs, "_combined", lambda a, b: combine_hashes(a, b) & hash_mask
    ):
        for row, text in zip(describe_single_batch(texts), texts):
            assert_matches_reference(row, text)


def test_run_is_extended_once_regardless_of_repeat_count():
    with mock.patch.object(
        periodic_runs, "_extend", wraps=periodic_runs._extend
    ) as extend_spy:
        [row] = describe_single_batch(["start " + "one two three " * 20_000])
    assert row["runs"] == [{"start": 1, "length": 60_000, "period": 3}]
    assert extend_spy.call_count == 1


def test_handles_very_long_texts_and_periods(spark):
    passage = " ".join(f"w{n}" for n in range(200_000))
    results = collect_by_id(
        find_runs(
            documents(spark, [f"first {passage} {passage} last", "ha " * 500_000])
        )
    )
    assert [tuple(run) for run in results[0].runs] == [(1, 400_000, 200_000)]
    assert results[0].collapsed == f"first {passage} last"
    assert ([tuple(run) for run in results[1].runs], results[1].collapsed) == (
        [(0, 500_000, 1)],
        "ha",
    )


def test_preserves_row_count_and_rejects_invalid_min_length(spark):
    rows = [(1, "a " * 12), (1, "a " * 12), (None, "b " * 13)]
    results = find_runs(documents(spark, rows)).select("doc_id", "n_dropped").collect()
    assert sorted(map(tuple, results), key=str) == [(1, 11), (1, 11), (None, 12)]
    assert find_runs(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_runs(documents(spark, []), min_length=1)
