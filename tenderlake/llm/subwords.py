"""Vectorized byte-level BPE: pre-tokenization, exact merging and decoding."""

from __future__ import annotations

import heapq
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from tenderlake.llm.batches import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
    sorted_unique,
)

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
# Contraction suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max
# Words longer than this many bytes are merged individually so they don't stall the whole batch.
_LONG_WORD_THRESHOLD = 128


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """Map tokenizer file characters to byte values. Printable bytes represent themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }


class BytePairModel:
    """Byte-level BPE vocabulary and merges, loaded from a ``tokenizers`` JSON file.

    The file is read once on the driver, and the model is serialized with the tasks. If
    ``special_tokens`` is false, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_file: str, special_tokens: bool = True):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or spec.get("normalizer")
        ):
            raise ValueError(f"{tokenizer_file} is no plain byte-level BPE")
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        added = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self.special = {text: i for i, text in added.items()} if special_tokens else {}
        id_to_bytes = {
            i: bytes(map(alphabet.get, t)) for t, i in vocab.items() if i not in added
        } | added
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)], pa.binary()
        )
        self.byte_ids = np.array(
            [vocab[c] for c in sorted(alphabet, key=alphabet.get)], np.int32
        )

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] * self.size + vocab[right] for left, right in pairs], np.int64
        )
        self.merged = np.array([vocab[left + right] for left, right in pairs], np.int32)
        self.pairs = pa.array(keys)
        self._classes = None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning the words as binary values and per-text word offsets.

        A word is a run of letters, numbers or other symbols with an optional leading space; a run
        of whitespace; a contraction; or a special token.
        """
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes()
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        special = np.searchsorted(char_offsets, self._special_spans(raw, offsets))
        # Words never cross a text boundary or a special token boundary.
        boundaries = np.zeros(len(chars) + 1, bool)
        boundaries[np.searchsorted(char_offsets, offsets)] = boundaries[
            special.ravel()
        ] = True

        classes = self._classes_of(chars)
        starts = boundaries.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes[:-1] == _BLANK) & starts[1:-1] & ~boundaries[1:-1]
        )
        starts[last_spaces + 1] = chars[last_spaces] != ord(" ")
        starts[last_spaces] = True
        apostrophes = np.flatnonzero((chars == ord("'")) & starts[:-1])
        for suffix in _CONTRACTIONS:
            pos = apostrophes[apostrophes + len(suffix) < len(chars)]
            for i, letter in enumerate(suffix, 1):
                pos = pos[(chars[pos + i] == ord(letter)) & ~boundaries[pos + i]]
            starts[pos + 1], starts[pos + 1 + len(suffix)] = False, True
        starts[concat_ranges(special[:, 0] + 1, special[:, 1] - special[:, 0] - 1)] = (
            False
        )

        word_offsets = char_offsets[starts]
        return binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges in rank order, returning token ids and per-word offsets."""
        unbatched = byte_lengths(words) > _LONG_WORD_THRESHOLD
        unbatched |= pc.is_in(words, pa.array(self.special, pa.binary())).to_numpy(
            False
        )
        data, offsets = flatten_bytes(words.filter(~unbatched))
        word_idx = np.flatnonzero(~unbatched)[offsets_to_parent_indices(offsets)]
        parts = self._merge_together(self.byte_ids[data], word_idx)
        if unbatched.any():
            ranks = {pair: rank for rank, pair in enumerate(self.pairs.to_pylist())}
            for i in np.flatnonzero(unbatched):
                ids = np.array(self._merge_alone(words[i].as_py(), ranks), np.int32)
                parts.append((ids, np.full(len(ids), i)))
        ids, word_idx = map(np.concatenate, zip(*parts))
        lengths = np.bincount(word_idx, minlength=len(words))
        return ids[np.argsort(word_idx, kind="stable")], lengths_to_offsets(lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as token ids and offsets, merging each distinct word once per call."""
        words, offsets = self.split(texts)
        distinct = words.dictionary_encode()
        return expand_word_codes(
            *self.merge(distinct.dictionary), distinct.indices.to_numpy(), offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, byte_offsets = flatten_bytes(self.spellings.take(ids))
        texts = binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        present = sorted(
            (token for token in self.special if token in raw), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, present)))
        bounds = zip(offsets, offsets[1:]) if present else ()
        spans = [
            m.span() for start, end in bounds for m in pattern.finditer(raw, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classes_of(self, chars: np.ndarray) -> np.ndarray:
        """Classify characters by probing ``tokenizers``, so results match its Unicode version."""
        if self._classes is None:
            self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        classes = self._classes[chars]
        unknown = sorted_unique(chars[classes == _UNKNOWN])
        if not len(unknown):
            return classes
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for char in unknown:
            probes = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
            matches = (
                kind for kind, probe in probes if len(split(probe + chr(char))) == 1
            )
            self._classes[char] = next(matches, _BLANK)
        return self._classes[chars]

    def _ranks(
        self, ids: np.ndarray, word_idx: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each token at ``pos`` with the next token in the same word."""
        next_pos = np.minimum(pos + 1, len(ids) - 1)
        keys = ids[pos].astype(np.int64) * self.size + ids[next_pos]
        ranks = pc.index_in(keys, self.pairs).fill_null(_NO_MERGE).to_numpy()
        return np.where(
            (word_idx[pos] == word_idx[next_pos]) & (next_pos > pos), ranks, _NO_MERGE
        )

    def _merge_together(self, ids: np.ndarray, word_idx: np.ndarray) -> list[tuple]:
        """Merge each word's lowest-rank pair per iteration. Return words in completion order."""
        finished = [(ids[:0], word_idx[:0])]
        ranks = self._ranks(ids, word_idx, np.arange(len(ids)))
        while len(ids):
            starts = run_starts(word_idx)
            # Pack the position into the low bits so that ties go to the leftmost pair.
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ids)), starts
            )
            has_merge = best >> 32 != _NO_MERGE
            active = np.repeat(has_merge, np.diff(starts, append=len(ids)))
            finished.append((ids[~active], word_idx[~active]))
            pos = best[has_merge] & 0xFFFFFFFF
            ids[pos] = self.merged[ranks[pos]]
            active[pos + 1] = False
            stale = np.zeros(len(ids), bool)
            stale[pos] = stale[pos - 1] = True
            ids = ids[active]
            word_idx = word_idx[active]
            ranks = ranks[active]
            pos = np.flatnonzero(stale[active])
            ranks[pos] = self._ranks(ids, word_idx, pos)
        return finished

    def _merge_alone(self, word: bytes, ranks: dict[int, int]) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        ids = [*self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = []

        def get_rank(i: int) -> int | None:
            if ids[i] is None or ids[next_pos[i]] is None:
                return None
            return ranks.get(ids[i] * self.size + ids[next_pos[i]])

        def push_candidate(i: int) -> None:
            if (rank := get_rank(i)) is not None:
                heapq.heappush(heap, (rank, i))

        for i in range(len(word)):
            push_candidate(i)
        while heap:
            rank, i = heapq.heappop(heap)
            if get_rank(i) == rank:
                ids[i], ids[next_pos[i]] = int(self.merged[rank]), None
                next_pos[i] = next_pos[next_pos[i]]
                prev_pos[next_pos[i]] = i
                push_candidate(i)
                push_candidate(prev_pos[i])
        return [i for i in ids if i is not None]


def expand_word_codes(
    ids: np.ndarray, id_offsets: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand dictionary-encoded words into token ids and per-text offsets."""
    lengths = np.diff(id_offsets)[codes]
    return (
        ids[concat_ranges(id_offsets[codes], lengths)],
        lengths_to_offsets(lengths)[offsets],
    )


def merge_fallback_ids(
    found: np.ndarray,
    known: tuple[np.ndarray, np.ndarray],
    fallback: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Combine the token ids of lookup hits and fallback words in the original word order."""
    position = np.where(found, np.cumsum(found), found.sum() + np.cumsum(~found)) - 1
    ids = np.concatenate([known[0], fallback[0]])
    id_offsets = np.concatenate([known[1][:-1], fallback[1] + len(known[0])])
    return expand_word_codes(ids, id_offsets, position, np.arange(len(found) + 1))
