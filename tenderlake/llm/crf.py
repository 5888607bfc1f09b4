"""A vectorized linear-chain conditional random field (CRF) for word-level sequence labeling."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tenderlake.llm.batches import (
    flatten_bytes,
    hash_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sum_lists,
)

_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)
# Sentinel byte marking the start and end of a word; it never occurs in valid UTF-8.
_BOUNDARY_BYTE = 0xFF
# Maximum words per chunk. Long sequences are split into chunks that are processed as one batch and
# linked by message passing.
_CHUNK_WORDS = 256


class PackedSequences:
    """Sequences packed in time-major order, longest first, to vectorize each time step."""

    def __init__(self, offsets: np.ndarray):
        self.offsets, lengths = offsets, np.diff(offsets)
        by_length = np.argsort(-lengths, kind="stable")
        self.active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        self.starts = lengths_to_offsets(self.active)
        rank = concat_ranges(np.zeros_like(self.active), self.active)
        self.order = offsets[by_length][rank] + offsets_to_parent_indices(self.starts)

    def last_forward(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Return the label probabilities of each sequence's last word. No sequence may be empty."""
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return self._forward(self._in_steps(emissions), transitions)[
            :, inverse_order[self.offsets[1:] - 1]
        ].T

    def marginals(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return per-word label marginals and expected transition counts.

        ``emissions`` has one row of label potentials per word, and ``transitions`` one per label.
        """
        packed_emissions = self._in_steps(emissions)
        forward = self._forward(packed_emissions.copy(), transitions)
        backward = np.ones_like(forward)
        expected_counts = np.zeros_like(transitions)
        for step in range(len(self.active) - 1, 0, -1):
            n_active = self.active[step]
            current, previous = (
                slice(self.starts[s], self.starts[s] + n_active)
                for s in (step, step - 1)
            )
            weighted_backward = packed_emissions[:, current] * backward[:, current]
            message = transitions @ weighted_backward
            normalizer = (forward[:, previous] * message).sum(axis=0)
            backward[:, previous] = message / normalizer
            expected_counts += (forward[:, previous] / normalizer) @ weighted_backward.T

        posterior = np.empty_like(emissions)
        posterior[self.order] = (forward * backward).T
        return posterior, expected_counts * transitions

    def _in_steps(self, emissions: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(emissions.take(self.order, axis=0).T)

    def _forward(
        self, packed_emissions: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Convert packed emission potentials to forward probabilities in place."""
        for step, (start, n_active) in enumerate(zip(self.starts, self.active)):
            current = packed_emissions[:, start : start + n_active]
            if step:
                current *= (
                    transitions.T
                    @ packed_emissions[:, self.starts[step - 1] :][:, :n_active]
                )
            current /= current.sum(axis=0)
        return packed_emissions


def compute_posteriors(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute label posteriors in chunks, matching a full forward-backward pass at any length."""
    chunk_counts = -(-np.diff(offsets) // _CHUNK_WORDS)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_offsets = np.append(
        np.repeat(offsets[:-1], chunk_counts) + chunk_indices * _CHUNK_WORDS,
        offsets[-1],
    )
    has_next = chunk_indices[1:] > 0
    forward_messages = _propagate_messages(
        emissions, chunk_offsets, has_next, transitions
    )
    backward_messages = _propagate_messages(
        emissions[::-1].copy(),
        chunk_offsets[-1] - chunk_offsets[::-1],
        has_next[::-1],
        transitions.T,
    )
    adjusted_emissions = emissions.copy()
    adjusted_emissions[chunk_offsets[:-1]] *= forward_messages
    adjusted_emissions[chunk_offsets[1:] - 1] *= backward_messages[::-1]
    return PackedSequences(chunk_offsets).marginals(adjusted_emissions, transitions)[0]


def _propagate_messages(
    emissions: np.ndarray,
    chunk_offsets: np.ndarray,
    has_next: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the forward message into each chunk's first word from the preceding words.

    A chunk is recomputed whenever its incoming message changes by more than rounding error. Its
    outgoing message usually depends very little on the incoming one, so two iterations tend to
    suffice, but the loop runs until convergence.
    """
    incoming = np.ones((len(chunk_offsets) - 1, len(transitions)), emissions.dtype)
    stale = senders = np.flatnonzero(has_next)
    while len(stale):
        lengths = chunk_offsets[stale + 1] - chunk_offsets[stale]
        chunk_emissions = emissions.take(
            concat_ranges(chunk_offsets[stale], lengths), axis=0
        )
        offsets = lengths_to_offsets(lengths)
        chunk_emissions[offsets[:-1]] *= incoming[stale]
        outgoing = (
            PackedSequences(offsets).last_forward(chunk_emissions, transitions)
            @ transitions
        )
        outgoing /= outgoing.max(axis=1, keepdims=True)
        has_changed = ~np.isclose(outgoing, incoming[stale + 1], rtol=1e-5, atol=0).all(
            axis=1
        )
        incoming[stale + 1] = outgoing
        stale = np.intersect1d(stale[has_changed] + 1, senders)
    return incoming


def extract_word_features(
    words: pa.Array, lexicon: pd.Index
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(weight rows, offsets)`` pairs for the words' n-gram, affix and lexicon features.

    Byte n-grams and affixes use feature hashing. Each word whose hash is in ``lexicon`` has a
    dedicated row, and all out-of-vocabulary words share one.
    """
    data, offsets = flatten_bytes(words)
    padded_offsets = offsets + 2 * np.arange(len(offsets))
    padded_lengths = np.diff(padded_offsets)
    padded_bytes = np.full(
        padded_offsets[-1] + max(_AFFIX_LENGTHS), _BOUNDARY_BYTE, np.uint32
    )
    padded_bytes[concat_ranges(padded_offsets[:-1] + 1, padded_lengths - 2)] = data

    def hash_to_rows(hashes: np.ndarray, salt: int) -> np.ndarray:
        return ((hashes ^ (hashes >> 15)) + np.uint32(salt)) * _HASH_MULTIPLIER >> (
            32 - _FEATURE_BITS
        )

    features, word_level_rows, hashes = [], [], np.zeros(padded_offsets[-1], np.uint32)
    for n in range(1, max(_AFFIX_LENGTHS) + 1):
        hashes = (
            hashes + padded_bytes[n - 1 :][: padded_offsets[-1]]
        ) * _HASH_MULTIPLIER
        if n in _NGRAM_SIZES:
            rows = hash_to_rows(hashes, n)
            # Map n-grams that cross a word boundary to row 0, whose weights stay zero.
            rows[
                concat_ranges(padded_offsets[1:] - (n - 1), np.full(len(words), n - 1))
            ] = 0
            features.append((rows, padded_offsets))
        if n in _AFFIX_LENGTHS:
            has_affix = padded_lengths - 2 >= n
            word_level_rows.append(
                hash_to_rows(hashes[padded_offsets[:-1] + 1], 100 + n) * has_affix
            )
            word_level_rows.append(
                hash_to_rows(hashes[np.maximum(padded_offsets[1:] - 1 - n, 0)], 200 + n)
                * has_affix
            )
    lexicon_ids = lexicon.get_indexer(hash_words(words)) + 1
    word_level_rows.append(lexicon_ids + (1 << _FEATURE_BITS))
    return [
        *features,
        (
            np.stack(word_level_rows, axis=1).ravel(),
            np.arange(len(words) + 1) * len(word_level_rows),
        ),
    ]


@dataclass
class WordCrf:
    """A word-level CRF with feature weights and label transition weights."""

    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, lexicon: pa.Array, n_labels: int) -> WordCrf:
        weights = np.zeros(
            ((1 << _FEATURE_BITS) + len(lexicon) + 1, n_labels), np.float32
        )
        return cls(lexicon, weights, np.zeros((n_labels, n_labels), np.float32))

    def label(
        self, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the label probabilities of each word in the sequences."""
        emissions = self._emissions(
            extract_word_features(vocabulary, self._entries)
        ).take(codes, axis=0)
        return compute_posteriors(emissions, offsets, np.exp(self.transitions))

    def fit(self, minibatches: Iterable[tuple], learning_rate: float = 0.1) -> None:
        """Maximize the conditional likelihood with AdaGrad.

        Each minibatch is a ``(vocabulary, codes, offsets, labels)`` tuple.
        """
        # Initialize the accumulators above zero so features seen only once don't take a full step.
        accumulators = [np.ones_like(self.weights), np.ones_like(self.transitions)]
        for vocabulary, codes, offsets, labels in minibatches:
            features = extract_word_features(vocabulary, self._entries)
            emissions = self._emissions(features).take(codes, axis=0)
            errors, transition_grad = PackedSequences(offsets).marginals(
                emissions, np.exp(self.transitions)
            )
            errors[np.arange(len(labels)), labels] -= 1
            non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
            np.subtract.at(
                transition_grad, (labels[non_initial - 1], labels[non_initial]), 1
            )

            rows = np.concatenate([rows for rows, _ in features])
            word_indices = np.concatenate(
                [offsets_to_parent_indices(row_offsets) for _, row_offsets in features]
            )
            errors_by_word = [
                np.bincount(codes, column, len(vocabulary)) for column in errors.T
            ]
            active_rows = np.flatnonzero(np.bincount(rows)[1:]) + 1
            weight_grad = np.stack(
                [
                    np.bincount(rows, e[word_indices])[active_rows]
                    for e in errors_by_word
                ],
                axis=1,
            )
            for params, indices, grad, accumulator, step_size in (
                (
                    self.weights,
                    active_rows,
                    weight_grad,
                    accumulators[0],
                    learning_rate,
                ),
                (
                    self.transitions,
                    slice(None),
                    transition_grad,
                    accumulators[1],
                    10 * learning_rate,
                ),
            ):
                accumulator[indices] = sum_squares = accumulator[indices] + grad**2
                params[indices] -= step_size * grad / np.sqrt(sum_squares)

    @cached_property
    def _entries(self) -> pd.Index:
        return pd.Index(hash_words(self.lexicon))

    def _emissions(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        scores = sum(
            sum_lists(self.weights.take(rows, axis=0), row_offsets)
            for rows, row_offsets in features
        )
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
