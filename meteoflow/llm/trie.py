"""A trie over byte strings as a table, for walking many words at once in numpy."""

from __future__ import annotations

import numpy as np


class Trie:
    """Nodes in order of depth; node 0 is the root. `labels[i]` ends at the node where `item` is i."""

    def __init__(self, labels: dict[bytes, int]):
        prefixes = sorted({label[:n] for label in labels for n in range(len(label) + 1)}, key=lambda p: (len(p), p))
        number = {prefix: node for node, prefix in enumerate(prefixes)}
        self.parents = np.array([number[p[:-1]] for p in prefixes], np.int32)
        self.letters = np.array([p[-1] if p else 0 for p in prefixes], np.uint8)
        self.items = np.array([labels.get(p, -1) for p in prefixes], np.int32)

    def children(self) -> np.ndarray:
        """The table of (node, byte) to the node below, 0 where there is none."""
        table = np.zeros((len(self.parents), 256), np.int32)
        table[self.parents[1:], self.letters[1:]] = np.arange(1, len(self.parents))
        return table
