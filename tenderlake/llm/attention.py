"""A small causal self-attention language model in NumPy: scoring, gradients and training.

The model has one block: attention with a learned relative position bias, then a feed-forward layer,
each with a residual connection. The output is a hierarchical softmax over a Huffman tree, so a
token costs about one binary decision per bit of its code, and the probabilities over the whole
vocabulary still sum to one.

Each text is split into strides. A window consists of a stride and the preceding one, so windows
overlap by half, and every token is predicted once, from up to ``2 * STRIDE`` tokens of context.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tenderlake.llm.batches import lengths_to_offsets, concat_ranges, run_starts

STRIDE = 8
EMBEDDING_DIM = 16
_HIDDEN_DIM = 32
_SCORE_LIMIT = 30
# Small enough for all intermediate arrays to fit in the CPU cache.
_WINDOWS_PER_CALL, _STATES_PER_CALL = 480, 4096
_WINDOWS_PER_ROUND = 1 << 14
# Approximate overhead of one extra block of states, measured in padding rows.
_BLOCK_COST = 12
_SUM_BLOCK_SIZE = 16
# Query position minus key position, for each query in a stride and each key in its window.
_RELATIVE_POSITIONS = STRIDE + np.arange(STRIDE)[:, None] - np.arange(2 * STRIDE)

Weights = dict[str, np.ndarray]


class Windows(NamedTuple):
    """Input ids for full windows and target ids for their second halves, padded with -1."""

    inputs: np.ndarray
    targets: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Windows:
        return Windows(self.inputs[indices], self.targets[indices])


class _PathBlocks(NamedTuple):
    """Blocks of hidden states with one target per block, and all targets at the same tree depth.

    Each block of ``odds`` has one row per node on the path and one column per state.
    """

    rows: np.ndarray
    states: np.ndarray
    nodes: np.ndarray
    against: np.ndarray
    vectors: np.ndarray
    odds: np.ndarray


def build_windows(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[Windows, np.ndarray]:
    """Return the sliding windows for a batch of texts, and the window offsets of each text.

    ``end_id`` is used as both the first input and the last target of every text.
    """
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(lengths // STRIDE + 1)
    text_starts = window_offsets[:-1] * STRIDE
    inputs, targets = np.full((2, window_offsets[-1] * STRIDE), -1, np.int32)
    positions = concat_ranges(text_starts, lengths)
    targets[positions] = inputs[positions + 1] = ids
    targets[text_starts + lengths] = inputs[text_starts] = end_id
    inputs = inputs.reshape(-1, STRIDE)
    prev_strides = np.roll(inputs, 1, axis=0)
    prev_strides[window_offsets[:-1]] = -1
    return (
        Windows(np.hstack([prev_strides, inputs]), targets.reshape(-1, STRIDE)),
        window_offsets,
    )


class SoftmaxTree:
    """A Huffman tree storing each token's path as internal nodes and branch signs (+1 or -1)."""

    def __init__(self, counts: np.ndarray):
        vocab_size = len(counts)
        heap = [(count, node) for node, count in enumerate(counts.tolist())]
        heapq.heapify(heap)
        parents = np.full(2 * vocab_size - 1, -1)
        signs = np.zeros(2 * vocab_size - 1, np.float32)
        self.log_odds = np.zeros(vocab_size - 1, np.float32)
        for inner in range(vocab_size - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parents[left] = parents[right] = vocab_size + inner
            signs[left], signs[right], self.log_odds[inner] = (
                1,
                -1,
                np.log(left_count / right_count),
            )
            heapq.heappush(heap, (left_count + right_count, vocab_size + inner))

        tokens = nodes = np.arange(vocab_size)
        path_steps = []
        while len(tokens):
            path_steps.append((tokens, parents[nodes] - vocab_size, signs[nodes]))
            has_grandparent = parents[parents[nodes]] >= 0
            tokens = tokens[has_grandparent]
            nodes = parents[nodes][has_grandparent]
        tokens, nodes, signs = map(np.concatenate, zip(*path_steps))
        order = np.argsort(tokens, kind="stable")
        self.nodes = nodes[order].astype(np.int32)
        self.turns = signs[order].astype(np.int8)
        self.depths = np.bincount(tokens)
        self.offsets = lengths_to_offsets(self.depths)


class AttentionModel:
    """A language model over the tokens in ``counts``, initialized to their unigram distribution."""

    def __init__(self, counts: np.ndarray):
        rng = np.random.default_rng(0)

        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.tree = SoftmaxTree(counts)
        self.weights: Weights = {
            "embedding": init_normal(0.3, len(counts), EMBEDDING_DIM),
            "query": init_normal(0.1, EMBEDDING_DIM, EMBEDDING_DIM),
            "key": init_normal(0.1, EMBEDDING_DIM, EMBEDDING_DIM),
            "value": init_normal(0.1, EMBEDDING_DIM, EMBEDDING_DIM),
            "distance": -0.5 * np.abs(np.arange(2 * STRIDE, dtype=np.float32) - 1),
            "up": init_normal(0.2, EMBEDDING_DIM, _HIDDEN_DIM),
            "down": init_normal(0.1, _HIDDEN_DIM, EMBEDDING_DIM),
            "node": np.zeros((len(counts) - 1, EMBEDDING_DIM), np.float32),
            "node_bias": self.tree.log_odds.copy(),
        }

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each target, or 0 for padding."""
        log_probs = np.zeros(windows.targets.shape, np.float32)
        for start in range(0, len(log_probs), _WINDOWS_PER_ROUND):
            batch = windows.take(slice(start, start + _WINDOWS_PER_ROUND))
            states = self._states(batch.inputs, self._prepared(batch.inputs))
            losses = np.zeros(len(states), np.float32)
            for blocks in self._turns(states, batch.targets.ravel()):
                node_losses = np.log(
                    np.add(blocks.odds, 1, out=blocks.odds), out=blocks.odds
                )
                losses[blocks.rows] = node_losses.sum(axis=1)
            log_probs[start : start + len(batch.targets)] = -losses[:-1].reshape(
                -1, STRIDE
            )
        return log_probs

    def train(
        self,
        windows: Windows,
        grad_sq_sums: Weights,
        batch_size: int,
        learning_rate: float = 0.1,
    ) -> None:
        """Run one shuffled AdaGrad epoch, updating the ``grad_sq_sums`` accumulators in place."""
        order = np.random.default_rng(len(windows.inputs)).permutation(
            len(windows.inputs)
        )
        for start in range(0, len(order), batch_size):
            batch = windows.take(order[start : start + batch_size])
            for name, (rows, grad) in self.gradients(batch).items():
                grad_sq_sums[name][rows] = sq_sum = grad_sq_sums[name][rows] + grad**2
                self.weights[name][rows] -= learning_rate * grad / np.sqrt(sq_sum)

    def gradients(self, windows: Windows) -> dict[str, tuple]:
        """Return the affected rows and the gradient of the total loss for each weight."""
        w = self._prepared(windows.inputs)
        activations = []
        states = self._states(windows.inputs, w, activations)
        grads = self._output_slopes(states, windows.targets.ravel())
        token_acc = _KeyedAccumulator(windows.inputs.ravel(), states.dtype)
        dense_grads = []
        batches = zip(
            _split_window_batches(windows.inputs),
            _split_window_batches(states[:-1].reshape(-1, STRIDE, EMBEDDING_DIM)),
            _split_window_batches(token_acc.slots.reshape(windows.inputs.shape)),
        )
        # Iterate in reverse, while the most recent activations are still in the CPU cache.
        for inputs, d_state, slots in reversed(list(batches)):
            d_inputs, batch_grads = _backward(
                w, inputs, activations.pop(), d_state.reshape(-1, EMBEDDING_DIM)
            )
            token_acc.put(slots.ravel(), d_inputs)
            dense_grads.append(batch_grads)
        totals = {
            name: sum(batch_grads[name] for batch_grads in dense_grads)
            for name in dense_grads[0]
        }
        d_product = totals.pop("product")
        d_scores = totals.pop("scores")
        totals["query"], totals["key"] = d_product @ w["key"], d_product.T @ w["query"]
        totals["distance"] = np.bincount(
            _RELATIVE_POSITIONS.clip(0).ravel(), d_scores.ravel()
        )
        grads["embedding"] = token_acc.totals()
        return grads | {name: (slice(None), grad) for name, grad in totals.items()}

    def _prepared(self, inputs: np.ndarray) -> Weights:
        """Return the weights plus tensors precomputed from them, such as the projected queries.

        The key and value projections are applied on the query side, since a window has half as many
        queries as keys. ``probes`` holds each input token's query after the key projection.
        """
        w = self.weights
        is_used = np.zeros(len(self.weights["embedding"]), bool)
        is_used[inputs[:, STRIDE:]] = True
        used_ids = np.flatnonzero(is_used)
        qk_product = w["query"] @ w["key"].T
        projected_queries = np.empty_like(w["embedding"])
        projected_queries[used_ids] = w["embedding"].take(used_ids, axis=0) @ qk_product
        mask = np.exp(w["distance"])[_RELATIVE_POSITIONS] * (_RELATIVE_POSITIONS >= 0)
        return w | {"product": qk_product, "probes": projected_queries, "mask": mask}

    def _states(
        self, inputs: np.ndarray, w: Weights, activations: list | None = None
    ) -> np.ndarray:
        """Return the hidden state of each token in the windows' second halves, plus a zero row.

        If ``activations`` is given, the intermediate activations of each batch from
        ``_split_window_batches`` are appended to it.
        """
        states = np.empty(
            (len(inputs) * STRIDE + 1, EMBEDDING_DIM), w["embedding"].dtype
        )
        states[-1] = 0
        for batch, out in zip(
            _split_window_batches(inputs),
            _split_window_batches(states[:-1].reshape(-1, STRIDE, EMBEDDING_DIM)),
        ):
            batch_activations = _forward(w, batch, out.reshape(-1, EMBEDDING_DIM))
            if activations is not None:
                activations.append(batch_activations)
        return states

    def _output_slopes(self, states: np.ndarray, targets: np.ndarray) -> dict:
        """Return node gradients along the target paths, overwriting each state with its gradient."""
        nodes = [targets[:0]]
        d_nodes = [states[:0]]
        d_biases = [states[:0, 0]]
        for blocks in self._turns(states, targets):
            d_logits = np.divide(blocks.odds, blocks.odds + 1, out=blocks.odds)
            d_blocks = d_logits.transpose(0, 2, 1) @ blocks.vectors
            _as_record_view(states)[blocks.rows.ravel()] = _as_record_view(d_blocks)
            states[-1] = 0
            d_logits *= blocks.against
            valid_mask = (blocks.rows < len(targets)).astype(states.dtype)
            nodes.append(blocks.nodes.ravel())
            d_nodes.append((d_logits @ blocks.states).reshape(-1, EMBEDDING_DIM))
            d_biases.append((d_logits @ valid_mask[:, :, None]).ravel())
        states[np.flatnonzero(targets < 0)] = 0
        nodes = np.concatenate(nodes)
        node_acc = _KeyedAccumulator(nodes, states.dtype)
        node_acc.put(node_acc.slots, np.concatenate(d_nodes))
        used_nodes, d_node = node_acc.totals()
        d_bias = np.bincount(nodes, np.concatenate(d_biases))[used_nodes]
        return {"node": (used_nodes, d_node), "node_bias": (used_nodes, d_bias)}

    def _turns(self, states: np.ndarray, targets: np.ndarray) -> Iterator[_PathBlocks]:
        """Yield the odds of taking the wrong branch at every node on the target paths.

        States with the same target share a path, so each block is one small matrix multiplication.
        Targets at the same depth have similar frequencies, so the block size is chosen per depth.
        """
        order, tokens, counts = _argsort_and_count(targets)
        depth_order = np.argsort(self.tree.depths[tokens], kind="stable")
        order = order[
            concat_ranges(lengths_to_offsets(counts)[depth_order], counts[depth_order])
        ]
        tokens = tokens[depth_order]
        counts = counts[depth_order]
        depths = self.tree.depths[tokens]
        mean_counts = np.bincount(depths, counts)[depths] / np.bincount(depths)[depths]
        block_sizes = np.ceil(
            np.minimum(2 * mean_counts, np.sqrt(2 * _BLOCK_COST * mean_counts))
        ).astype(np.int64)
        n_blocks = -(-counts // block_sizes)
        token_offsets = lengths_to_offsets(n_blocks * block_sizes)
        padded_rows = np.full(token_offsets[-1], len(targets))
        padded_rows[concat_ranges(token_offsets[:-1], counts)] = order

        for start, end in pairwise([*run_starts(depths), len(depths)]):
            blocks = padded_rows[token_offsets[start] : token_offsets[end]].reshape(
                -1, block_sizes[start]
            )
            path_starts = np.repeat(
                self.tree.offsets[tokens[start:end]], n_blocks[start:end]
            )
            batch_size = max(_STATES_PER_CALL // block_sizes[start], 1)
            for i in range(0, len(blocks), batch_size):
                path_indices = path_starts[i : i + batch_size, None] + np.arange(
                    depths[start]
                )
                yield self._turns_of(states, blocks[i : i + batch_size], path_indices)

    def _turns_of(
        self, states: np.ndarray, rows: np.ndarray, path_indices: np.ndarray
    ) -> _PathBlocks:
        nodes = self.tree.nodes[path_indices]
        negated_signs = -self.tree.turns[path_indices][:, :, None].astype(states.dtype)
        vectors = self.weights["node"].take(nodes, axis=0)
        vectors *= negated_signs
        block_states = states.take(rows, axis=0)
        odds = vectors @ block_states.transpose(0, 2, 1)
        odds += self.weights["node_bias"][nodes][:, :, None] * negated_signs
        np.exp(odds.clip(-80, 80, out=odds), out=odds)
        return _PathBlocks(rows, block_states, nodes, negated_signs, vectors, odds)


def _forward(w: Weights, inputs: np.ndarray, state: np.ndarray) -> Weights:
    """Run the forward pass on a batch of windows, filling ``state`` and returning the activations.

    Padding comes after a text's last token, so the causal mask excludes it.
    """
    x = w["embedding"].take(inputs, axis=0)
    attn_weights = w["probes"].take(inputs[:, STRIDE:], axis=0) @ x.transpose(0, 2, 1)
    np.exp(
        attn_weights.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attn_weights),
        out=attn_weights,
    )
    attn_weights *= w["mask"]
    attn_weights[inputs[:, 0] < 0, :, :STRIDE] = 0
    attn_weights *= 1 / _row_sums(attn_weights)
    attended = (attn_weights @ x).reshape(-1, EMBEDDING_DIM)
    residual = attended @ w["value"]
    residual += x[:, STRIDE:].reshape(-1, EMBEDDING_DIM)
    hidden = residual @ w["up"]
    np.matmul(hidden.clip(0, np.inf, out=hidden), w["down"], out=state)
    state += residual
    return {
        "shares": attn_weights,
        "attended": attended,
        "mixed": residual,
        "hidden": hidden,
    }


def _backward(
    w: Weights, inputs: np.ndarray, activations: Weights, d_state: np.ndarray
) -> tuple[np.ndarray, Weights]:
    """Backpropagate through ``_forward``, returning the input and weight gradients."""
    grads = {"down": activations["hidden"].T @ d_state}
    d_hidden = d_state @ w["down"].T
    d_hidden *= activations["hidden"] > 0
    grads["up"] = activations["mixed"].T @ d_hidden
    d_residual = d_hidden @ w["up"].T
    d_residual += d_state
    grads["value"] = activations["attended"].T @ d_residual
    d_attended = (d_residual @ w["value"].T).reshape(-1, STRIDE, EMBEDDING_DIM)

    x = w["embedding"].take(inputs, axis=0)
    attn_weights = activations["shares"]
    d_scores = d_attended @ x.transpose(0, 2, 1)
    d_scores -= np.einsum("wqk,wqk->wq", d_scores, attn_weights)[:, :, None]
    d_scores *= attn_weights
    d_projected_queries = (d_scores @ x).reshape(-1, EMBEDDING_DIM)
    grads["scores"] = d_scores.sum(axis=0)
    grads["product"] = x[:, STRIDE:].reshape(-1, EMBEDDING_DIM).T @ d_projected_queries
    d_residual += d_projected_queries @ w["product"].T
    # Each input acts as both a value and a key. A single matmul sums both gradient contributions.
    value_key_factors = np.hstack(
        [d_attended, w["probes"].take(inputs[:, STRIDE:], axis=0)]
    )
    d_x = np.matmul(
        np.hstack([attn_weights, d_scores]).transpose(0, 2, 1), value_key_factors, out=x
    )
    d_x[:, STRIDE:] += d_residual.reshape(-1, STRIDE, EMBEDDING_DIM)
    return d_x, grads


class _KeyedAccumulator:
    """Sums rows by key. ``put`` writes each row to its assigned slot in a block for that key."""

    def __init__(self, keys: np.ndarray, dtype: np.dtype):
        order, self._keys, counts = _argsort_and_count(keys)
        self._starts = lengths_to_offsets(-(-counts // _SUM_BLOCK_SIZE))
        # Rows with key -1 go to an extra trailing block that is excluded from the totals.
        self._blocks = np.zeros(
            (self._starts[-1] + 1, _SUM_BLOCK_SIZE, EMBEDDING_DIM), dtype
        )
        self.slots = np.full(len(keys), -1)
        self.slots[order] = concat_ranges(self._starts[:-1] * _SUM_BLOCK_SIZE, counts)

    def put(self, slots: np.ndarray, rows: np.ndarray) -> None:
        _as_record_view(self._blocks)[slots] = _as_record_view(rows)

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys, excluding -1, and the sum of the rows for each key."""
        block_sums = np.ones(_SUM_BLOCK_SIZE, self._blocks.dtype) @ self._blocks[:-1]
        return self._keys, np.add.reduceat(block_sums, self._starts[:-1], axis=0)


def _split_window_batches(windows: np.ndarray) -> list[np.ndarray]:
    return np.split(windows, range(_WINDOWS_PER_CALL, len(windows), _WINDOWS_PER_CALL))


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matmul, which is much faster than ``sum`` for a short axis."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _as_record_view(states: np.ndarray) -> np.ndarray:
    """Return a 1-D view with one record per state, so indexing copies a whole vector at once."""
    return states.view(f"V{EMBEDDING_DIM * states.itemsize}").ravel()


def _argsort_and_count(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, the distinct keys and their counts, excluding -1."""
    counts = np.bincount(keys + 1, minlength=1)
    order = np.argsort(
        (keys + 1).astype(np.min_scalar_type(len(counts))), kind="stable"
    )
    distinct_keys = np.flatnonzero(counts[1:] > 0)
    return order[counts[0] :], distinct_keys, counts[distinct_keys + 1]
