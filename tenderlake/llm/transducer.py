"""A minimal acyclic finite-state transducer (FST) that maps words to token ids.

Each id is emitted on the earliest arc that determines it. Words then often share a suffix and its
output, such as ``ing`` with a single id, and those equivalent states are stored once.
The compiled FST is one flat array, so it can be used directly from a memory-mapped file.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa

from tenderlake.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges

# An arc label is either a byte value or this end-of-word sentinel.
_END_LABEL = 256
_NUM_LABELS = 257


def compile_transducer(entries: dict[bytes, tuple[int, ...]]) -> bytes:
    """Compile a mapping from words to token ids into a serialized transducer."""
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(
            words, lambda word: word[depth] if depth < len(word) else _END_LABEL
        ):
            group = list(group)
            outputs = [entries[word] for word in group]
            min_output = min(outputs)
            max_output = max(outputs)
            prefix_len = n_emitted
            while (
                prefix_len < len(min_output)
                and min_output[prefix_len] == max_output[prefix_len]
            ):
                prefix_len += 1
            target = (
                0 if label == _END_LABEL else build_state(group, depth + 1, prefix_len)
            )
            arcs.append((label, target, min_output[n_emitted:prefix_len]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(sorted(entries), 0, 0)
    arcs = [
        (state * _NUM_LABELS + arc[0], *arc[1:])
        for out_arcs, state in states.items()
        for arc in out_arcs
    ]
    sections = [
        [root, len(arcs)],
        [key for key, _, _ in arcs],
        [target for _, target, _ in arcs],
        lengths_to_offsets([len(output) for _, _, output in arcs]),
        [token for _, _, output in arcs for token in output],
    ]
    if len(states) * _NUM_LABELS >= 1 << 32:
        raise ValueError("the lexicon is too large")
    return np.concatenate([np.array(section, "<u4") for section in sections]).tobytes()


class Transducer:
    """A compiled lexicon, memory-mapped so that all workers on a host share its pages."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<u4", "r"))
        self.root, n = int(data[0]), int(data[1])
        self.keys, self.targets, self.bounds, self.ids = np.split(
            data[2:], [n, 2 * n, 3 * n + 1]
        )

    @property
    def n_states(self) -> int:
        return self.root + 1

    def look_up(
        self, words: pa.Array
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return a mask of the words found, and their ids and offsets. Vectorized across words."""
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(np.uint32), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        visited_arcs = np.zeros(len(labels), np.int64)
        found = np.zeros(len(words), bool)

        active = np.arange(len(words) if len(self.keys) else 0)
        pos = offsets[active]
        states = np.full(len(active), self.root, np.uint32)
        while len(active):
            keys = states * np.uint32(_NUM_LABELS) + labels[pos]
            arcs = visited_arcs[pos] = np.searchsorted(self.keys, keys).clip(
                max=len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == keys
            is_end = labels[pos] == _END_LABEL
            found[active[has_arc & is_end]] = True
            has_next = has_arc & ~is_end
            active = active[has_next]
            pos = pos[has_next] + 1
            states = self.targets[arcs[has_next]]

        path_lengths = np.diff(offsets)[found]
        arcs = visited_arcs[concat_ranges(offsets[:-1][found], path_lengths)]
        starts = self.bounds[arcs].astype(np.int64)
        lengths = self.bounds[arcs + 1] - starts
        ids = self.ids[concat_ranges(starts, lengths)].astype(np.int32)
        return found, (
            ids,
            lengths_to_offsets(lengths)[lengths_to_offsets(path_lengths)],
        )
