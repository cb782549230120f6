"""Made-up texts for the corpus tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    """Made-up text of random words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def odd_rows(first: int = 1) -> list[tuple[int, str | None]]:
    """Null, empty, blank, repeated and very long texts, and a repeated row, with ids from ``first``."""
    texts = [None, "", " \n ", "word", prose(2, 50), prose(2, 50), prose(1, 30_000), "ñ" * 9]
    rows = [(first + i, text) for i, text in enumerate(texts)]
    return [*rows, rows[5]]
