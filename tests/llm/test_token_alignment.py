import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenderlake.llm import queries, token_alignment
from tenderlake.llm.pieces import PieceModel, default_piece_file
from tenderlake.llm.subwords import BytePairModel, default_tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample
from tests.support import assert_same_rows, collect_rows

TOKENIZER_FILES = default_tokenizer_file(), default_piece_file()
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "It's  unbelievably   simple \n\n  isn't it? ",
    "<|endoftext|> and <s> and <unk> and <0x41> are plain text",
    "the sign ▁ does not come back",
    "tabs\tand\r\nreturns;\r \r 12345.678",
]


@cache
def libraries():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


@cache
def models():
    return BytePairModel(TOKENIZER_FILES[0], special_tokens=False), PieceModel(
        TOKENIZER_FILES[1]
    )


def get_token_spans(text):
    """Return a list of (token ID, start byte, end byte) for each reference tokenizer."""
    tokenizer, sp = libraries()
    a = tokenizer.encode(f" {text}", add_special_tokens=False)
    b = sp.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b, map(sp.id_to_piece, b))
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    return [
        [
            (i, *span)
            for i, span in zip(ids, pairwise(accumulate(map(len, tokens), initial=0)))
        ]
        for ids, tokens in ((a.ids, a.tokens), (b, piece_bytes))
    ]


def brute_force_alignment(rows):
    """Align each document independently, linking tokens whose byte spans overlap."""
    alignments = []
    for doc_id, text in rows:
        a, b = get_token_spans(text)
        tokens_by_byte = (
            [token for token in side for _ in range(*token[1:])] for side in (a, b)
        )
        links = [(x[0], y[0]) for x, y in set(zip(*tokens_by_byte))]
        alignments.append((doc_id, a, b, links))
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = {
        a: n for (a, _), n in sorted(counts.items(), key=lambda item: item[1])
    }

    for doc_id, a, b, links in alignments:
        boundaries = {end for *_, end in a} & {end for *_, end in b}
        sides = (
            "".join(f"{i}{';' if end in boundaries else ','}" for i, _, end in s)
            for s in (a, b)
        )
        groups = ";".join(map("|".join, zip(*(side.split(";")[:-1] for side in sides))))
        yield {
            "doc_id": doc_id,
            "n_a": len(a),
            "n_b": len(b),
            "n_groups": len(boundaries),
            "n_links": len(links),
            "n_best": sum(counts[pair] == max_counts[pair[0]] for pair in links),
            "count_sum": sum(counts[pair] for pair in links),
            "groups_sha256": groups and hashlib.sha256(groups.encode()).hexdigest(),
        }


def run_alignment_query(spark, data_dir, rows):
    ids, texts = (
        pa.array([row[i] for row in rows], t) for i, t in enumerate(["int64", "utf8"])
    )
    conflicting_columns = dict.fromkeys(["copies", "text_key", "n_a", "groups"], ids)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts} | conflicting_columns),
        data_dir / "documents.parquet",
    )
    return collect_rows(queries.tokenizer_alignment(spark, str(data_dir)))


def test_query_matches_brute_force_alignment(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in sample(sample_dir, "documents")]
    result_df = queries.tokenizer_alignment(spark, sample_dir)
    assert_same_rows(collect_rows(result_df), brute_force_alignment(rows))


def test_aligns_edge_case_duplicate_skewed_and_long_texts_without_broadcast(
    spark, crowded, tmp_path
):
    rows = [
        *enumerate(
            TEXTS + TEXTS[3:] + ["a much copied text"] * 90 + [generate_text(1, 60_000)]
        )
    ]
    rows += [rows[7], (None, "without an id"), (None, TEXTS[7])]
    assert_same_rows(
        run_alignment_query(spark, tmp_path, rows), brute_force_alignment(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, tmp_path, rows):
    assert_same_rows(
        run_alignment_query(spark, tmp_path, rows), brute_force_alignment(rows)
    )


def test_duplicates_are_aligned_once_and_weighted_by_count(spark):
    docs = documents(spark, ["the the"] * 5 + ["the", "12"])
    aligned = token_alignment.align_texts(docs, *TOKENIZER_FILES)
    formatted_rows = (
        token_alignment.format_groups(aligned).orderBy("first_id").collect()
    )
    [(the_id_a, *_)], [(the_id_b, *_)] = get_token_spans("the")
    assert [(row.copies, row.groups) for row in formatted_rows[:2]] == [
        (5, f"{the_id_a}|{the_id_b};{the_id_a}|{the_id_b}"),
        (1, f"{the_id_a}|{the_id_b}"),
    ]
    # Tokenizer A encodes the number as one token; B splits it into a space and two digits, a three-way tie.
    [(number_id_a, *_)], number_spans_b = get_token_spans("12")
    assert sorted(map(tuple, token_alignment.count_pairs(aligned).collect())) == sorted(
        [(the_id_a, the_id_b, 6, True)]
        + [(number_id_a, piece_id, 1, True) for piece_id, *_ in number_spans_b]
    )


def test_pairs_over_broadcast_limit_fall_back_to_join(spark):
    texts = [generate_text(n, 80) for n in range(20)]
    aligned = token_alignment.align_texts(
        documents(spark, texts + texts[:5] + TEXTS), *TOKENIZER_FILES
    )
    pairs = token_alignment.count_pairs(aligned)
    assert pairs.count() > 200
    expected = collect_rows(token_alignment.score_links(aligned, pairs))
    for broadcast_limit in (0, 100):
        result_df = token_alignment.score_links(aligned, pairs, broadcast_limit)
        assert_same_rows(collect_rows(result_df), expected)


_PARTS = st.sampled_from(
    [" ", "  ", "\n", "\r", "'s", "a", "The", "1", "<|endoftext|>", " "]
)


@given(
    st.lists(
        st.lists(_PARTS | st.text(max_size=3)).map("".join), min_size=1, max_size=4
    )
)
@settings(deadline=None)
def test_per_word_encoding_matches_reference_tokenizers(texts):
    tokenizer, sp = libraries()
    texts = [text.replace("▁", "") for text in texts]
    prefixed_texts = [f" {text}" for text in texts]
    bpe_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in prefixed_texts
    ]
    for model, expected in zip(models(), [bpe_ids, sp.encode(texts)]):
        ids, offsets = model.encode(pa.array(prefixed_texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
