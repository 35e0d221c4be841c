"""Probabilities of words summed over all their segmentations into pieces.

A fixed vocabulary of pieces and one log probability per piece span a lattice
over each word: every piece found at some position is an edge.  The forward
recursion adds, in log space, the probabilities of all paths through it.  Any
single byte is a piece, so every word has at least one path.

Words of similar length are handled together as a byte matrix, so the recursion
runs over positions, not over words, and each word is read off at its own end.
This keeps scripts without spaces, where a sentence is one long word, as fast
as others.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Words handled at once; bounds the memory of one lattice block.
BLOCK_BYTES = 400_000

# Words of a block differ in length by this factor at most, unless there are
# fewer than so many.
LENGTH_SPREAD = 1.25
LEAST_WORDS = 256


def read_pieces(folder: str | None = None, file: str = VOCABULARY_FILE) -> list[bytes]:
    """Distinct lower-case pieces of a rank file, most frequent first.

    Spaces around a piece are dropped, and all 256 single bytes are present.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], file)
    with open(path, "rb") as source:
        ranked = [base64.b64decode(line.split()[0]).strip().lower() for line in source if line.strip()]
    pieces = dict.fromkeys(p for p in ranked if p)
    return list(pieces | dict.fromkeys(bytes([b]) for b in range(256)))


def rank_scores(n_pieces: int) -> np.ndarray:
    """Log probabilities that fall with a piece's place in the vocabulary."""
    weight = 1.0 / (np.arange(n_pieces) + 10.0)
    return np.log(weight / weight.sum())


class Edges(NamedTuple):
    """The places of all pieces of one length, in order of their starts."""

    length: int
    rows: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray  # from which item on the pieces at each start stand

    def at(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Words with a piece at ``start``, and its id."""
        own = slice(self.starts[start], self.starts[start + 1])
        return self.rows[own], self.pieces[own]


class Lattice:
    """Finds a vocabulary's pieces in words."""

    def __init__(self, pieces: list[bytes]):
        self.pieces, self.n_pieces = pieces, len(pieces)
        # A tree of all beginnings of pieces.  Those that go on come first, with
        # a row for their next bytes; 0 is the root, and as a child stands for none.
        begun = dict.fromkeys(p[:k] for p in pieces for k in range(len(p)))
        nodes = {beginning: node for node, beginning in enumerate(begun | dict.fromkeys(pieces))}
        self._inner = len(begun)
        self._next = np.zeros((self._inner, 256), np.int32)
        for beginning, node in nodes.items():
            if node:
                self._next[nodes[beginning[:-1]], beginning[-1]] = node
        self._piece = np.full(len(nodes), -1)
        self._piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    def __reduce__(self) -> tuple:
        """Only the pieces travel; the tree is built again where it arrives."""
        return Lattice, (self.pieces,)

    def edges(self, chars: np.ndarray) -> list[Edges]:
        """Every piece at every place of the words, by length."""
        n, length = chars.shape
        following, table = chars.T.ravel(), self._next.ravel()
        places, nodes, found = np.arange(n * length), np.zeros(n * length, np.int32), []
        for size in range(1, length + 1):
            nodes = table[nodes * 256 + following[places + n * (size - 1)]]
            pieces = self._piece[nodes]
            whole = np.flatnonzero(pieces >= 0)
            if len(whole):
                own = places[whole]
                found.append(Edges(size, own % n, pieces[whole], np.searchsorted(own, np.arange(length + 1) * n)))
            more = np.flatnonzero((nodes > 0) & (nodes < self._inner) & (places < n * (length - size)))
            if not len(more):
                break
            places, nodes = places[more], nodes[more]
        return found

    def blocks(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Positions of words of similar length, their lengths, and their byte matrix filled up with zeros."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        start, lengths = int(np.searchsorted(lengths[order], 1)), lengths[order]
        while start < len(order):
            end = max(int(np.searchsorted(lengths, lengths[start] * LENGTH_SPREAD, side="right")), min(start + LEAST_WORDS, len(order)))
            while end > start + 1 and lengths[end - 1] * (end - start) > BLOCK_BYTES:
                end = max(start + 1, min(end - 1, start + BLOCK_BYTES // int(lengths[end - 1])))
            own, sizes = order[start:end], lengths[start:end]
            chars = np.zeros((len(own), int(sizes[-1])), np.uint8)
            chars[np.arange(chars.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(words[i] for i in own), np.uint8)
            yield own, sizes, chars
            start = end

    @staticmethod
    def _forward(edges: list[Edges], scores: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Log probability of reaching each position: (position, word, model)."""
        n, length = shape
        reach = np.full((length + 1, n, scores.shape[1]), -np.inf)
        reach[0] = 0
        for end in range(1, length + 1):
            for own in edges:
                if own.length <= end:
                    rows, pieces = own.at(end - own.length)
                    if len(rows):
                        path = reach[end - own.length, rows] + scores[pieces]
                        reach[end, rows] = np.logaddexp(reach[end, rows], path)
        return reach

    def log_prob(self, words: list[bytes], scores: np.ndarray) -> np.ndarray:
        """Natural log probability of each word under each model: (word, model).

        ``scores`` holds log probabilities, (piece, model).  Empty words give 0.
        """
        out = np.zeros((len(words), scores.shape[1]))
        for own, sizes, chars in self.blocks(words):
            out[own] = self._forward(self.edges(chars), scores, chars.shape)[sizes, np.arange(len(own))]
        return out

    def expected_counts(self, words: list[bytes], weights: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations: (piece, model).

        ``weights`` says how often each word occurs for each model.
        """
        out = np.zeros((self.n_pieces, scores.shape[1]))
        for own, sizes, chars in self.blocks(words):
            length, edges = chars.shape[1], self.edges(chars)
            reach = self._forward(edges, scores, chars.shape)
            leave = np.full_like(reach, -np.inf)
            leave[sizes, np.arange(len(own))] = 0
            for start in range(length - 1, -1, -1):
                for found in edges:
                    if start + found.length <= length:
                        rows, pieces = found.at(start)
                        if len(rows):
                            path = leave[start + found.length, rows] + scores[pieces]
                            leave[start, rows] = np.logaddexp(leave[start, rows], path)
            total = reach[sizes, np.arange(len(own))]
            for found in edges:
                starts = np.repeat(np.arange(length + 1)[:-1], np.diff(found.starts))
                path = reach[starts, found.rows] + scores[found.pieces] + leave[starts + found.length, found.rows]
                share = np.exp(path - total[found.rows]) * weights[own][found.rows]
                for model in range(scores.shape[1]):
                    out[:, model] += np.bincount(found.pieces, share[:, model], self.n_pieces)
        return out
