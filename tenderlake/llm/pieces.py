"""Batched SentencePiece encoding."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tenderlake.llm.batches import binary_array, flatten_bytes, flatten_lists
from tenderlake.llm.subwords import expand_word_codes

_SPACE_MARKER = "▁"


def default_piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """A SentencePiece model that adds a prefix space to every text, and the bytes of each piece.

    The model file is read once on the driver, and the model is serialized with the tasks.
    """

    def __init__(self, model_file: str):
        self.processor = SentencePieceProcessor(model_file=model_file)
        piece_bytes = [
            self._spelling(i) for i in range(self.processor.get_piece_size())
        ]
        if b"".join(piece_bytes[i] for i in self.processor.encode("a")) != b" a":
            raise ValueError(f"{model_file} puts no space before a text")
        self.size = len(piece_bytes)
        self.spellings = pa.array(piece_bytes, pa.binary())
        self._keeps_words_apart = not any(
            b" " in piece.lstrip(b" ") for piece in piece_bytes
        )

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids and offsets for texts that already include the model's prefix space.

        If no piece spans a word boundary, each distinct word is encoded only once.
        """
        data, offsets = flatten_bytes(prefixed_texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[offsets] = True
        if self._keeps_words_apart:
            is_space = data == ord(" ")
            # Keep a trailing space with the preceding word, since empty input encodes to no pieces.
            is_word_start[1:-1] |= is_space[1:] & ~is_space[:-1] & ~is_word_start[2:]
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(data, word_offsets).dictionary_encode()
        unprefixed_words = [word[1:] for word in words.dictionary.to_numpy(False)]
        ids = self.processor.encode(unprefixed_words, num_threads=1)
        encoded_words = flatten_lists(pa.array(ids, pa.list_(pa.int32())))
        return expand_word_codes(
            *encoded_words,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
        )

    def _spelling(self, piece_id: int) -> bytes:
        piece = self.processor.id_to_piece(piece_id)
        if self.processor.is_byte(piece_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARKER, " ").encode()
