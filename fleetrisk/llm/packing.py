"""Best-fit packing of documents into training sequences, keeping conflicting ones apart."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.near_duplicates import ngrams

# Documents that are packed together, and the text that they may have; a task holds one such batch.
BATCH_DOCS = 4096
BATCH_BYTES = 1 << 25
# Batches that one task packs, one after the other.
TASK_BATCHES = 4
# Ids travel as text, since pandas would turn whole numbers beside a null into floats.
PACKED_SCHEMA = "doc_id string, piece long, start long, length long, sequence string, position long"


def best_fit(pieces: Iterable[tuple[int, int, int]], capacity: int) -> tuple[list[int], int]:
    """The bin of each piece (length, source bit, cluster bit), and the number of bins.

    Bins are kept in order of the room left, each with the bits of the sources and
    clusters it holds. A piece looks from the first bin with enough room upward, until
    a bin shares no bit with it: the tightest that is compatible. Otherwise it opens a bin.
    """
    bins: list[tuple[int, int, int, int]] = []  # room, number, sources, clusters
    placed, opened = [], 0
    for length, source, cluster in pieces:
        at = bisect_left(bins, (length,))
        while at < len(bins) and (bins[at][2] & source or bins[at][3] & cluster):
            at += 1
        if at < len(bins):
            room, number, sources, clusters = bins.pop(at)
        else:
            room, number, sources, clusters = capacity, opened, 0, 0
            opened += 1
        if room > length:
            insort(bins, (room - length, number, sources | source, clusters | cluster))
        placed.append(number)
    return placed, opened


def near_groups(texts: list[str | None], words: int = 5, percent: int = 80) -> list[int | None]:
    """A number for each text, equal for texts that links of near copies lead to; None without words.

    Texts link if the Jaccard similarity of their word n-grams is at least ``percent``
    hundredths. Such texts share one of their rarest n-grams, so only texts that do are compared.
    """
    sets = [ngrams(text, words) for text in texts]
    sizes = np.array([len(s) for s in sets], dtype=int)
    # Only n-grams that several texts have can link them; most have one text, and are just counted.
    every = np.sort(np.concatenate([*sets, np.zeros(0, np.uint64)]))
    common = np.unique(every[1:][every[1:] == every[:-1]])
    held = np.searchsorted(every, common, "right") - np.searchsorted(every, common)
    del every
    grams = [at[common[at] == s] for s in sets for at in [np.searchsorted(common[:-1], s)]] if len(common) else []
    found = np.array([len(g) for g in grams] or [0] * len(sets), dtype=int)
    owner, gram = np.repeat(np.arange(len(sets)), found), np.concatenate([*grams, np.zeros(0, int)])
    order = np.lexsort((gram, held[gram], owner))
    # A text's own n-grams are its rarest, so they take the first places.
    place = np.arange(len(order)) + np.repeat(sizes - found.cumsum(), found)
    chosen = order[place <= sizes[owner] - -(-percent * sizes[owner] // 100)]
    chosen = chosen[np.lexsort((owner[chosen], gram[chosen]))]

    group = list(range(len(sets)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    tried: set[tuple[int, int]] = set()
    for sharing in np.split(owner[chosen], np.flatnonzero(np.diff(gram[chosen])) + 1):
        members = sharing.tolist()
        for at, a in enumerate(members):
            for b in members[:at]:
                low, high = sorted((sizes[a], sizes[b]))
                if 100 * low < percent * high or top(a) == top(b) or (b, a) in tried:
                    continue
                tried.add((b, a))
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * shared >= percent * (sizes[a] + sizes[b] - shared):
                    group[top(a)] = top(b)
    return [top(i) if size else None for i, size in enumerate(sizes)]


def _batches(frames: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """The rows of a task, ``most`` or BATCH_BYTES of text at a time."""
    left = None
    for frame in frames:
        left = frame if left is None else pd.concat([left, frame], ignore_index=True)
        text = left["content"].str.len().fillna(0).astype("int64").cumsum()
        batch = np.arange(len(left)) // most + text // BATCH_BYTES
        for _, rows in left[batch < batch.iloc[-1]].groupby(batch):
            yield rows
        left = left[batch == batch.iloc[-1]].reset_index(drop=True)
    if left is not None and len(left):
        yield left


def _bits(values: pd.Series) -> list[int]:
    """A bit for each value that occurs more than once; others and nulls cannot conflict."""
    repeated = {v: 1 << i for i, v in enumerate(v for v, n in Counter(values.dropna()).items() if n > 1)}
    return [repeated.get(v, 0) for v in values]


def pack(
    docs: DataFrame,
    capacity: int = 8192,
    key: str = "doc_id",
    size: str = "size",
    source: str = "source",
    cluster: str | None = "cluster",
    text: str | None = None,
    batch_docs: int = BATCH_DOCS,
) -> DataFrame:
    """Packs documents into sequences of at most ``capacity``, one row per piece of a document.

    ``size`` is a document's length, in whatever unit ``capacity`` has. A longer
    document is cut into full sequences and a rest. Rests share sequences, longest
    placed first, but never two of one source or of one cluster of near copies. A null
    source or cluster conflicts with nothing. With ``text`` instead of ``cluster``, near
    copies are found among the documents that are packed together: texts that share four
    fifths of their runs of five words, also by way of others. Documents of null or zero size get one
    row of length 0 and no sequence. Repeated rows are packed each. An empty table
    gives no rows.

    Returns the key as doc_id, the piece's number, its start in the document and
    length, its sequence, and its position there. Documents are dealt to tasks by a
    hash of the key and packed ``batch_docs`` at a time, so a source or cluster of any
    size is spread over all tasks.
    """
    rows = docs.select(
        F.col(key).cast("string").alias("doc_id"),
        F.coalesce(F.greatest(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
        F.col(source).cast("string").alias("source"),
        (F.col(cluster) if cluster and not text else F.lit(None)).cast("string").alias("cluster"),
        (F.col(text) if text else F.lit(None)).cast("string").alias("content"),
    )
    tasks = docs.count() // (batch_docs * TASK_BATCHES) + 1
    dealt = rows.repartition(tasks, F.xxhash64("doc_id", "size")).withColumn("part", F.spark_partition_id())

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, rows in enumerate(_batches(batches, batch_docs)):
            if text:
                rows = rows.assign(cluster=pd.Series(near_groups(rows["content"].tolist()), rows.index, object))
            yield from (frame for frame in frames(rows.drop(columns="content"), number) if len(frame))

    def frames(rows: pd.DataFrame, number: int) -> Iterator[pd.DataFrame]:
        d = rows.sort_values(["size", "doc_id"], ignore_index=True)
        part = f"{d['part'].iloc[0]}-{number}"
        full = (d["size"] // capacity).to_numpy()
        d["rest"] = d["size"] % capacity
        # Full pieces have sequences of their own.
        of = np.repeat(np.arange(len(d)), full)
        piece = np.arange(len(of)) - np.repeat(full.cumsum() - full, full)
        whole = pd.DataFrame({"doc_id": d["doc_id"].to_numpy()[of], "piece": piece, "start": piece * capacity})
        yield whole.assign(length=capacity, sequence=[f"{part}-full-{i}" for i in range(len(whole))], position=0)
        none = d[d["size"] == 0]
        yield pd.DataFrame({"doc_id": none["doc_id"], "piece": 0, "start": 0, "length": 0, "sequence": None, "position": None})
        rest = d.assign(piece=full, start=full * capacity)[d["rest"] > 0].sort_values(
            ["rest", "doc_id"], ascending=[False, True], ignore_index=True
        )
        placed, _ = best_fit(zip(rest["rest"], _bits(rest["source"]), _bits(rest["cluster"]), strict=True), capacity)
        rest["bin"] = placed
        rest["position"] = rest.groupby("bin")["rest"].cumsum() - rest["rest"]
        rest["sequence"] = [f"{part}-{b}" for b in placed]
        yield rest[["doc_id", "piece", "start", "rest", "sequence", "position"]].rename(columns={"rest": "length"})

    return dealt.mapInPandas(fill, PACKED_SCHEMA).withColumn("doc_id", F.col("doc_id").cast("long"))
