"""A word-level suffix automaton (Blumer et al., 1985) that tracks each substring's first end position."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# A passage's text and the corpus position of its first word. Positions increase by one per word.
Passage = tuple[bytes, int]


class SuffixAutomaton(NamedTuple):
    """Transitions, suffix links, longest substring lengths and first end positions, indexed by state."""

    edges: list[dict]
    links: list[int]
    depths: list[int]
    first_ends: list[int]

    @classmethod
    def build(cls, passages: Iterable[Passage]) -> "SuffixAutomaton":
        """Build from passages in corpus order. A ``None`` sentinel prevents matches across passages."""
        edges = [{}]
        links = [-1]
        depths = [0]
        first_ends = [0]
        last = 0
        for text, start in passages:
            for position, word in enumerate((*text.split(), None), start):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                depths.append(depths[state] + 1)
                first_ends.append(position)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                target = links[last] = edges[state][word]
                if depths[target] > depths[state] + 1:
                    clone = len(edges)
                    edges.append(edges[target].copy())
                    links.append(links[target])
                    depths.append(depths[state] + 1)
                    first_ends.append(first_ends[target])
                    links[target] = links[last] = clone
                    while state >= 0 and edges[state].get(word) == target:
                        edges[state][word] = clone
                        state = links[state]
        return cls(edges, links, depths, first_ends)

    def seen_earlier(self, passage: Passage, window: int) -> np.ndarray:
        """Return a mask of the passage's windows that occur in the automaton at an earlier corpus position.

        Computes matching statistics (the length of the longest match ending at each word) in one
        pass. The length is capped at ``window`` so that the current state represents the window itself.
        """
        edges, links, depths, first_ends = self
        words, start = passage[0].split(), passage[1]
        seen = bytearray(len(words))
        state = match_length = 0
        for index, word in enumerate(words):
            while (target := edges[state].get(word)) is None and state:
                state = links[state]
                match_length = depths[state]
            if target is None:
                continue
            state = target
            match_length += 1
            if match_length >= window:
                while depths[links[state]] >= window:
                    state = links[state]
                match_length = window
                seen[index] = first_ends[state] < start + index
        return np.frombuffer(seen, bool)[window - 1 :]
