"""Double-array tries over numbered symbols, walked from many places at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class DoubleArray:
    """State s goes to base[s] + symbol, if that slot's owner is s. The root is state 0; symbols start at 1."""

    base: np.ndarray
    owner: np.ndarray

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next state for each pair, -1 where there is none. Symbol 0 leads nowhere."""
        slots = self.base[states] + symbols
        return np.where((symbols > 0) & (self.owner[slots] == states), slots, -1)


def _reserve(trie: DoubleArray, size: int) -> None:
    more = size - len(trie.owner)
    if more > 0:
        more = max(more, len(trie.owner))
        trie.base = np.append(trie.base, np.zeros(more, np.int32))
        trie.owner = np.append(trie.owner, np.full(more, -1, np.int32))


def build(phrases: np.ndarray, symbols: int) -> tuple[DoubleArray, np.ndarray]:
    """The trie of phrases (rows of symbols up to `symbols`, zeros after the end), and each phrase's state.

    States with many children come first, each at the next base where all its children's slots are free; an only
    child fits any free slot, so these fill the gaps.
    """
    trie = DoubleArray(np.zeros(symbols + 2, np.int32), np.full(symbols + 2, -1, np.int32))
    states = np.zeros(len(phrases), np.int64)
    for depth in range(phrases.shape[1]):
        alive = np.flatnonzero(phrases[:, depth] > 0)
        if not len(alive):
            break
        edges, which = np.unique(states[alive] * (symbols + 1) + phrases[alive, depth], return_inverse=True)
        parents, children = edges // (symbols + 1), edges % (symbols + 1)
        slots = np.zeros(len(edges), np.int64)
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(edges))
        low = 1
        for at in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            group = children[starts[at] : starts[at] + sizes[at]]
            reach = 256
            first = max(low, group[0])
            while True:
                _reserve(trie, first + reach + symbols + 1)
                tries = first - group[0] + np.flatnonzero(trie.owner[first : first + reach] < 0)
                for part in range(0, len(group), 16):
                    tries = tries[(trie.owner[tries[:, None] + group[part : part + 16]] < 0).all(1)]
                if len(tries):
                    break
                first = low = first + reach
            place = tries[0]
            trie.base[parents[starts[at]]] = place
            trie.owner[place + group] = parents[starts[at]]
            slots[starts[at] : starts[at] + sizes[at]] = place + group
        single = starts[sizes == 1]
        _reserve(trie, np.count_nonzero(trie.owner >= 0) + len(single) + symbols + 2)
        free = symbols + 1 + np.flatnonzero(trie.owner[symbols + 1 :] < 0)[: len(single)]
        trie.base[parents[single]] = free - children[single]
        trie.owner[free] = parents[single]
        slots[single] = free
        states[alive] = slots[which]
    used = int(np.flatnonzero(trie.owner >= 0).max(initial=0)) + symbols + 2
    _reserve(trie, used)
    return DoubleArray(trie.base[:used], trie.owner[:used]), states
