"""Word-piece counts by a linear longest-match automaton."""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import functions as F

# Word lengths that a task remembers before it starts afresh.
REMEMBERED = 1 << 20


class Automaton:
    """Counts the pieces of greedy longest-match tokenisation without building them.

    A trie of the vocabulary has, for each node, a failure link and the number of
    pieces that leaving by it completes. Reading a character either goes down the trie
    or follows failure links, so a word takes time in proportion to its length,
    however long its pieces are.

    ``first`` are pieces that begin a word and ``later`` those that continue it.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.down: list[dict[str, int]] = [{}, {}]
        self.fail, self.popped = [-1, -1], [0, 0]
        piece = [False, False]
        for root, words in ((0, first), (1, later)):
            for word in words:
                at = root
                for letter in word:
                    if letter not in self.down[at]:
                        self.down[at][letter] = len(self.down)
                        self.down.append({})
                        self.fail.append(-1)
                        self.popped.append(0)
                        piece.append(False)
                    at = self.down[at][letter]
                piece[at] = at > 1
        # Breadth first: a piece pops itself and goes on at the continuation root. Any other node
        # pops what its parent would and finds where the last letter leads from there.
        queue = deque((node, letter, parent) for parent in (0, 1) for letter, node in self.down[parent].items())
        while queue:
            node, letter, parent = queue.popleft()
            if piece[node]:
                self.fail[node], self.popped[node] = 1, 1
            else:
                at, count = self.fail[parent], self.popped[parent]
                while at >= 0 and letter not in self.down[at]:
                    count += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.down[at][letter], count
            queue.extend((child, x, node) for x, child in self.down[node].items())

    def count(self, word: str) -> int:
        """Pieces of ``word``; 1, the unknown piece, if the vocabulary cannot spell it."""
        at, pieces = 0, 0
        down, fail, popped = self.down, self.fail, self.popped
        for letter in word:
            while letter not in down[at]:
                pieces += popped[at]
                at = fail[at]
                if at < 0:
                    return 1
            at = down[at][letter]
        while at > 1:
            pieces += popped[at]
            at = fail[at]
        return pieces if at == 1 else int(bool(word))


@lru_cache(maxsize=2)
def _automaton(pieces: tuple[bytes, ...]) -> Automaton:
    words = [p.decode("latin-1") for p in pieces]
    return Automaton(words, (w for w in words if not w.startswith(" ")))


class _Lengths(dict):
    """Pieces of each word, worked out at first sight."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        n = self.automaton.count(" " + word.encode("utf-8", "replace").decode("latin-1"))
        if len(word) <= 64:
            self[word] = n
        return n


def read_vocabulary(path: str) -> tuple[bytes, ...]:
    """The pieces of a vocabulary file with lines of a base64 piece and its rank."""
    with open(path, "rb") as file:
        return tuple(base64.b64decode(line.split()[0]) for line in file if line.strip())


def counter(pieces: tuple[bytes, ...]):
    """A column function: the number of word pieces in a text.

    Words are what white space separates. Each is read with a space before it, as byte
    pieces write the start of a word, and cut greedily into the longest pieces. A null
    or blank text has none. A word that the vocabulary cannot spell counts as one.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        lengths, out = _Lengths(_automaton(pieces)), []
        for text in texts:
            out.append(sum(map(lengths.__getitem__, (text or "").split())))
            if len(lengths) > REMEMBERED:
                lengths.clear()
        return pd.Series(out, dtype="int64")

    return count
