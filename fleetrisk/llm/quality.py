"""Quality classifier: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows that training takes at most, spread over the labels by a hash of their id.
TRAINING_ROWS = 20_000

SENTENCE_MARKS = np.frombuffer(b".,;:?'\"-()", np.uint8)
SYMBOLS = np.setdiff1d(np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8), SENTENCE_MARKS)


class Trees(NamedTuple):
    """Complete binary trees as arrays with a row per tree; the children of node i are 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def statistics(text: str | None) -> list[float]:
    """What a text looks like: its characters, words and lines as shares and means."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(data, minlength=256)
    size, words, lines = max(len(data), 1), text.split(), text.split("\n")
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    share = counts[counts > 0] / size
    n = max(len(words), 1)
    return [
        np.log1p(len(data)),
        upper / max(upper + lower, 1),
        counts[48:58].sum() / size,
        counts[SENTENCE_MARKS].sum() / size,
        counts[SYMBOLS].sum() / size,
        counts[SYMBOLS].max() / size,
        counts[128:].sum() / size,
        -(share * np.log(share)).sum(),
        len(data) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        np.log1p(len(data) / len(lines)),
    ]


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 1.0
) -> Trees:
    """Boosts trees on the logistic loss. Splits are found on histograms of ``bins`` quantile bins."""
    nodes, leaves = 2**depth - 1, 2**depth
    prior = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(prior / (1 - prior)))
    feature, threshold = np.zeros((rounds, nodes), np.int32), np.full((rounds, nodes), np.inf)
    leaf = np.zeros((rounds, leaves))
    if len(np.unique(y)) < 2:
        return Trees(base, feature, threshold, leaf)
    wide = x.shape[1]
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    codes = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(wide)], axis=1)
    cell = codes + bins * np.arange(wide)
    margin = np.full(len(y), base)
    for tree in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        pull, weight = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            flat = ((at - first)[:, None] * wide * bins + cell).ravel()
            g, h = (
                np.bincount(flat, np.repeat(v, wide), width * wide * bins).reshape(width, wide, bins).cumsum(axis=2)
                for v in (pull, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain = np.where((h > 1) & (all_h - h > 1), gain, 0)[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            f, edge = np.divmod(best, bins - 1)
            split = gain[np.arange(width), best] > 1e-6
            here = slice(first, first + width)
            feature[tree, here] = f
            threshold[tree, here] = np.where(split, edges[edge, f], np.inf)
            at = 2 * at + 1 + (x[np.arange(len(y)), feature[tree, at]] > threshold[tree, at])
        g, h = (np.bincount(at - nodes, v, leaves) for v in (pull, weight))
        leaf[tree] = rate * g / (h + ridge)
        margin += leaf[tree, at - nodes]
    return Trees(base, feature, threshold, leaf)


def predict(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row of ``x``, all rows going down a tree together."""
    margin, rows, nodes = np.full(len(x), trees.base), np.arange(len(x)), trees.feature.shape[1]
    for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf, strict=True):
        at = np.zeros(len(x), np.int64)
        while len(at) and at[0] < nodes:
            at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
        margin += leaf[at - nodes]
    return 1 / (1 + np.exp(-margin))


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(len(texts), -1)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = TRAINING_ROWS) -> Trees:
    """Fits the classifier on ``labels`` (``key``, quality 0 or 1) and the texts they mark.

    At most ``max_rows`` labels are used, those with the smallest hash of the key.
    Labels without a key, quality or document are ignored. Without any, every text
    later scores one half; with labels of one kind only, all score alike.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("label_of"), F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("label_of"), "label_of", "label")
        .limit(max_rows)
    )
    marked = docs.select(F.col(key).alias("marked"), F.col(text).alias("content")).join(
        F.broadcast(chosen), F.col("marked") == F.col("label_of")
    )

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(_table(batch["content"])), "label": batch["label"]})

    rows = marked.select("content", "label").mapInPandas(measure, "x array<double>, label double").toPandas()
    if rows.empty:
        return fit(np.zeros((0, 1)), np.zeros(0))
    order = np.lexsort([*np.stack(rows["x"]).T, rows["label"]])
    return fit(np.stack(rows["x"])[order], rows["label"].to_numpy()[order])


def scorer(trees: Trees):
    """A column function: the probability that a text is of good quality.

    A null text scores as an empty one. Only the text matters, so equal texts score alike.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(predict(trees, _table(texts)))

    return score
