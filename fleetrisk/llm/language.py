"""Language identification: each document as a mixture of languages, fitted by expectation-maximisation."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SEGMENT = 64  # bytes of text that are taken to be in one language
CHUNK = 1 << 21  # bytes whose trigrams are held at once
ROUNDS = 12
UNKNOWN = "und"

LETTER = re.compile(r"[^\W\d_]")
# Bytes as trigrams see them: ASCII letters in lower case, other ASCII as a space, the rest as they are.
FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint32)


class Languages(NamedTuple):
    names: list[str]
    table: np.ndarray  # log-likelihood of each trigram bucket (row) in each language (column)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, each filled up with spaces to whole segments, and their numbers of segments."""
    coded = [t.lower().encode("utf-8", "replace") for t in texts]
    segments = np.array([(len(b) + 2) // SEGMENT + 1 for b in coded], np.int64)
    data = b"".join(b.ljust(n * SEGMENT) for b, n in zip(coded, segments, strict=True))
    return np.frombuffer(b"  " + data, np.uint8), segments


def _trigrams(data: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the trigrams that end at each byte after the first two, a chunk at a time."""
    for start in range(0, len(data) - 2, CHUNK):
        b = FOLD[data[start : start + CHUNK + 2]]
        key = b[:-2] | b[1:-1] << 8 | b[2:] << 16
        yield (key * np.uint32(2654435761)) >> np.uint32(16)


BLANK = next(_trigrams(np.frombuffer(b"   ", np.uint8)))[0]


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Trigram likelihoods of each language, counted over every row with a text and a language.

    Tasks add up their own counts first, so what is shuffled and returned is bounded by
    languages times buckets.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                data, _ = _joined(rows["content"].tolist())
                mine = total.setdefault(name, np.zeros(BUCKETS, np.int64))
                for buckets in _trigrams(data):
                    mine += np.bincount(buckets, minlength=BUCKETS)
        for name, counts in total.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "bucket": used, "n": counts[used]})

    rows = docs.select(F.col(text).alias("content"), F.col(lang).alias("lang")).dropna()
    counts = (
        rows.mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"], np.searchsorted(names, counts["lang"])] += counts["n"]
    table[BLANK] = 0.5
    # A letter is part of three trigrams, so each counts for a third.
    table = np.log(table / table.sum(axis=0)) / 3
    table[BLANK] = 0
    return Languages(names, table.astype(np.float32))


def _mixtures(model: Languages, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The main language of each text, as a column of the table, its share of the text, and the fit.

    The fit is the mixture's log-likelihood for each byte, less that of evenly spread trigrams.
    """
    data, segments = _joined(texts)
    wide = len(model.names)
    fits, filled = [], []
    for b in _trigrams(data):
        fits.append(model.table[b].reshape(-1, SEGMENT, wide).sum(axis=1))
        filled.append((b != BLANK).reshape(-1, SEGMENT).sum(axis=1))
    fit = np.concatenate(fits).astype(float)
    top = fit.max(axis=1, keepdims=True)
    likely, starts = np.exp(fit - top), np.r_[0, segments.cumsum()[:-1]]

    def maximise(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shares = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS):
            weighted = likely * np.repeat(shares, segments, axis=0)
            each = weighted.sum(axis=1, keepdims=True) + 1e-300
            shares = np.add.reduceat(weighted / each, starts) / segments[:, None]
            shares = np.where(allowed, shares + 1e-12, 0)
            shares /= shares.sum(axis=1, keepdims=True)
        return shares, np.add.reduceat((np.log(each) + top)[:, 0], starts)

    shares, _ = maximise(np.ones((len(texts), wide), bool))
    rank = (-shares).argsort(axis=1, kind="stable").argsort(axis=1)
    best = explained = np.full(len(texts), -np.inf)
    chosen = shares
    for size in range(1, wide + 1):
        shares, fitted = maximise(rank < size)
        value = fitted - size * (np.log(segments) / 2 + 3)
        better = value > best
        chosen, best = np.where(better[:, None], shares, chosen), np.maximum(value, best)
        explained = np.where(better, fitted, explained)
    size = np.add.reduceat(np.concatenate(filled), starts)
    return chosen.argmax(axis=1), chosen.max(axis=1), explained / np.maximum(size, 1) + np.log(BUCKETS) / 3


def identifier(model: Languages):
    """A column function: the main language of a text and its share, as a struct (lang, score, fit).

    The shares of all languages are fitted to the text's segments. A language is only
    added to the mixture if it raises the likelihood by more than its penalty. A text
    that is null or has no letter is ``und`` with score 0, and so is every text if
    nothing was learned. fit tells how much likelier the mixture makes each byte than
    chance does; text in none of the languages is mostly below 0.
    """

    @F.pandas_udf("lang string, score double, fit double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "fit": 0.0}, index=range(len(texts)))
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)]
        if known and model.names:
            main, share, fit = _mixtures(model, [texts.iloc[i] for i in known])
            out.loc[known, "lang"] = np.array(model.names, object)[main]
            out.loc[known, "score"] = share
            out.loc[known, "fit"] = fit
        return out

    return identify
