import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderlake.llm import queries
from tenderlake.llm.bpe import compile_lexicon, decode_documents, encode_documents
from tenderlake.llm.subwords import BytePairModel, default_tokenizer_file
from tenderlake.llm.transducer import Transducer, compile_transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    sample,
)

PIECES = [
    *"'stredvml aA1!\n\t\u00a0\u3000\x1c\x85é½日😀\u0301",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
]
TEXT = st.one_of(
    st.lists(st.sampled_from(PIECES), max_size=25).map("".join), st.text(max_size=20)
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def model():
    return BytePairModel(default_tokenizer_file())


def encode_to_bytes(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def split_by_offsets(values, offsets):
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT, max_size=8))
def test_token_ids_match_reference_tokenizer(library, model, texts):
    ids, offsets = model.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert split_by_offsets(ids, offsets) == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert model.decode(ids, offsets).to_pylist() == texts


def test_truncated_utf8_decoding_matches_reference_tokenizer(library, model):
    ids = library.encode("日本😀").ids[1:-1]
    assert model.decode(np.array(ids), np.array([0, len(ids)]))[
        0
    ].as_py() == library.decode(ids)


WORDS = st.binary(max_size=4).map(lambda word: bytes(byte % 3 * 127 for byte in word))


@settings(deadline=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3).map(tuple)),
    st.lists(WORDS),
)
def test_transducer_lookup_matches_lexicon(tmp_path_factory, entries, extra_words):
    path = tmp_path_factory.mktemp("lexicon") / "words"
    path.write_bytes(compile_transducer(entries))
    words = [*extra_words, *entries]
    found, ids = Transducer(str(path)).look_up(pa.array(words, pa.binary()))
    assert found.tolist() == [word in entries for word in words]
    assert split_by_offsets(*ids) == [
        list(entries[word]) for word in words if word in entries
    ]


def test_transducer_shares_suffix_states(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"stalk": 3}
    entries = {
        stem + suffix: (i, *suffix_ids)
        for stem, i in stems.items()
        for suffix, suffix_ids in ((b"", ()), (b"ing", (9,)))
    }
    (tmp_path / "words").write_bytes(compile_transducer(entries))
    # Start and end states, plus one state after "s", four for "alk" and three for "ing".
    assert Transducer(str(tmp_path / "words")).n_states == 10


@pytest.mark.parametrize("n_words", [0, 50])
def test_documents_round_trip_regardless_of_lexicon_size(spark, library, n_words):
    long_words = [
        "a" * 30_001,
        generate_text(1, 9000).replace(" ", ""),
        " " * 999 + "x",
        "=" * 700,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_words,
        "<|endoftext|>it's <|endoftext|>" * 500,
        generate_text(2, 100_000),
    ]
    rows = [*enumerate(texts), (0, None), (None, "no id")]
    docs_df = documents(spark, rows, "ids", "n_tokens", "word")
    encoded_df = encode_documents(
        docs_df, compile_lexicon(docs_df, default_tokenizer_file(), n_words)
    )
    assert encoded_df.count() == len(rows)
    encoded_by_id = collect_by_id(encoded_df)
    decoded_by_id = collect_by_id(
        decode_documents(encoded_df, default_tokenizer_file())
    )
    for doc_id, text in rows:
        assert encoded_by_id[doc_id].ids == encode_to_bytes(library, text)
        assert decoded_by_id[doc_id].text == (text or "")


def test_null_and_empty_ids_decode_to_empty_texts(spark, library):
    rows = [(1, None), (2, b""), (None, struct.pack("<I", library.token_to_id("a")))]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids binary")
    decoded_df = decode_documents(encoded_df, default_tokenizer_file())
    assert decoded_df.collect() == [(1, ""), (2, ""), (None, "a")]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        encode_documents(
            empty_df, compile_lexicon(empty_df, default_tokenizer_file())
        ).collect()
        == []
    )


def test_token_ids_query_matches_reference_tokenizer(spark, sample_dir, library):
    rows_by_id = collect_by_id(queries.token_ids(spark, sample_dir))
    for doc in sample(sample_dir, "documents"):
        ids = encode_to_bytes(library, doc["text"])
        text = doc["text"].encode()
        digests = hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()
        assert rows_by_id[doc["doc_id"]][1:] == (len(ids) // 4, *digests)
