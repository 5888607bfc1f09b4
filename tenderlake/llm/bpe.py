"""BPE encoding and decoding of a corpus, using a transducer lexicon of its most frequent words.

Words are counted across all documents, and the most frequent are compiled with their token ids into
a minimal finite-state transducer. Tasks memory-map it to look up those words, and run BPE merges
only on lookup misses. The ids match the tokenizers library regardless of the lexicon's contents.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tenderlake.llm.batches import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    slice_batches,
    select_text_columns,
)
from tenderlake.llm.frequencies import select_most_frequent
from tenderlake.llm.subwords import BytePairModel, expand_word_codes, merge_fallback_ids
from tenderlake.llm.transducer import Transducer, compile_transducer
from tenderlake.session import checkpoint, new_scratch_path
from tenderlake.sources import storage

_MAX_WORD_BYTES = 64

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer and the path of its compiled lexicon file, accessible to every executor."""

    model: BytePairModel
    path: str


def compile_lexicon(
    docs_df: DataFrame, tokenizer_file: str, max_words: int = 100_000
) -> Lexicon:
    """Compile up to ``max_words`` of the most frequent words in ``docs_df`` to shared storage.

    Null texts contribute no words, duplicate rows are counted each time, and empty input produces
    an empty lexicon. Frequency tie-breaking affects encoding performance, but never the token ids.
    """
    spark = docs_df.sparkSession
    model = BytePairModel(tokenizer_file)

    def count_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            word_counts = pc.value_counts(model.split(batch["text"])[0])
            word_counts = word_counts.filter(
                byte_lengths(word_counts.field("values")) <= _MAX_WORD_BYTES
            )
            yield pa.record_batch(
                {"word": word_counts.field("values"), "n": word_counts.field("counts")}
            )

    partial_counts_df = (
        select_text_columns(docs_df)
        .select("text")
        .mapInArrow(count_words, "word binary, n long")
    )
    counts_df = checkpoint(partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")))
    words = (
        select_most_frequent(counts_df, max_words).toArrow()["word"].combine_chunks()
    )
    ids, offsets = (array.tolist() for array in model.merge(words))
    ids_per_word = (tuple(ids[start:end]) for start, end in zip(offsets, offsets[1:]))

    path = storage.qualify_path(spark, new_scratch_path(spark, "lexicon"))
    storage.create_file(
        spark, path, compile_transducer(dict(zip(words.to_pylist(), ids_per_word)))
    )
    return Lexicon(model, path)


def encode_documents(
    docs_df: DataFrame, lexicon: Lexicon, decode: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    No special tokens are added, but any that appear literally in the text are encoded as special
    tokens. If ``decode`` is set, a ``decoded`` column holds the text decoded back from the ids.

    Null or empty text produces no ids, and text is never truncated. Each input row produces one
    output row, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces no rows.
    """
    docs_df.sparkSession.sparkContext.addFile(lexicon.path)
    model = lexicon.model
    file_name = posixpath.basename(lexicon.path)

    def encode_batches(batches: Batches) -> Batches:
        transducer = Transducer(SparkFiles.get(file_name))
        for batch in slice_batches(batches):
            words, offsets = model.split(batch["text"])
            dict_encoded = words.dictionary_encode()
            is_hit, lexicon_ids = transducer.look_up(dict_encoded.dictionary)
            ids_per_word = merge_fallback_ids(
                is_hit,
                lexicon_ids,
                model.merge(dict_encoded.dictionary.filter(~is_hit)),
            )
            ids, offsets = expand_word_codes(
                *ids_per_word, dict_encoded.indices.to_numpy(), offsets
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids.astype("<u4"), offsets),
            }
            if decode:
                columns["decoded"] = model.decode(ids, offsets)
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if decode else ""
    )
    return select_text_columns(docs_df).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode packed ``ids``, returning ``doc_id`` and ``text``. Null ids give an empty string."""
    model = BytePairModel(tokenizer_file)

    def decode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            texts = model.decode(np.frombuffer(data.tobytes(), "<u4"), offsets // 4)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    packed_ids = coalesce("ids", lit(b"")).alias("text")
    packed_df = encoded_df.select(col("doc_id").cast("long"), packed_ids)
    return packed_df.mapInArrow(decode_batches, "doc_id long, text string")
