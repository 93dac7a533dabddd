"""Build a suffix automaton for a reference text and parse other texts into its longest matching substrings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pads the end of a block. This byte never occurs in UTF-8.
PADDING = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """Recognises exactly the substrings of a text, starting from state 0. ``edges`` has (source, byte, target) rows."""

    text_bytes: int
    edges: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton one byte at a time (Blumer et al., 1985). It has fewer than 2n states and 3n edges."""
        transitions: list[dict[int, int]] = [{}]
        link, depth, last = [-1], [0], 0

        def add_state(
            outgoing: dict[int, int], suffix_link: int, state_depth: int
        ) -> int:
            transitions.append(outgoing)
            link.append(suffix_link)
            depth.append(state_depth)
            return len(transitions) - 1

        for byte in text:
            state, last = last, add_state({}, 0, depth[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte], state = last, link[state]
            if state < 0:
                continue
            target = link[last] = transitions[state][byte]
            if depth[target] > depth[state] + 1:
                link[target] = link[last] = add_state(
                    dict(transitions[target]), link[target], depth[state] + 1
                )
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte], state = link[last], link[state]
        edges = [
            (state, byte, target)
            for state, outgoing in enumerate(transitions)
            for byte, target in outgoing.items()
        ]
        return cls(len(text), np.array(edges, np.int32).reshape(-1, 3))

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column of bytes, vectorised across columns.

        A byte that does not occur in the reference text counts as its own phrase.
        """
        byte_to_symbol, table, width = self._parsing_table()
        # Start in row 0, the state that follows an unknown byte.
        row_offsets = np.zeros(blocks.shape[1], np.int32)
        n_phrases = np.zeros(blocks.shape[1], np.int32)
        for current_bytes in blocks:
            row_offsets = table.take(row_offsets + byte_to_symbol.take(current_bytes))
            n_phrases += row_offsets < width * width
        return n_phrases

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a dense, flattened transition table whose entries are row offsets.

        When a match cannot be extended, the entry points to one of ``width`` extra rows at the top. Each is a copy of
        the state reached after a single symbol, so entering one marks the start of a new phrase.
        """
        sources, labels, targets = self.edges.T
        alphabet = np.unique(labels)
        width = len(alphabet) + 2
        byte_to_symbol = np.zeros(256, np.int32)
        byte_to_symbol[[*alphabet, PADDING]] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32), (width + targets.max(initial=0) + 1, 1)
        )
        table[:, byte_to_symbol[PADDING]] = width
        table[width + sources, byte_to_symbol[labels]] = width + targets
        table[byte_to_symbol[alphabet]] = table[table[width, byte_to_symbol[alphabet]]]
        return byte_to_symbol, table.ravel() * width, width
