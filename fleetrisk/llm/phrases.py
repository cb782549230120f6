"""Phrases whose words occur together unusually often, read from partitioned suffix trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.common import saved
from fleetrisk.llm.words import byte_classes, cut

# White space inside a piece, and what ends one: punctuation and line breaks.
CLASSES = byte_classes(b" \t", b".,;:!?\n\x0b\x0c\r")
# Suffixes that are sorted together before they are shuffled.
SLICE = 1 << 18
# Suffixes in one subtree, which its task holds in memory.
TREE_SUFFIXES = 1 << 19
# Word prefixes are grouped by the first bits of their ids, whose loads the driver sees.
SLOT_BITS = 16
NO_WORD = 0


def _ids(words: pa.Array, lang: str, seed: int) -> np.ndarray:
    """Odd 64-bit numbers of a language's words, which leave 0 for the end of a piece."""
    named = np.array([f"{lang}\n".encode() + w for w in words.to_pylist()], object)
    return (pd.util.hash_array(named, hash_key=f"{seed:016d}", categorize=False) | np.uint64(1)).view(np.int64)


def _slots(ids: np.ndarray) -> np.ndarray:
    return (ids.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _counted_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """(id, lang, word, f) for every word, and the seed with which no two words share an id."""
    for seed in count():

        def measure(batches: Iterator[pd.DataFrame], seed: int = seed) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    for words, _ in cut(rows["content"], CLASSES):
                        coded = words.dictionary_encode()
                        known = coded.dictionary
                        n = np.bincount(coded.indices.to_numpy(), minlength=len(known))
                        text = known.cast(pa.large_string()).to_pandas()
                        yield pd.DataFrame({"id": _ids(known, lang, seed), "lang": lang, "word": text, "n": n})

        named = F.struct("lang", "word")
        words = saved(
            docs.mapInPandas(measure, "id long, lang string, word string, n long")
            .groupBy("id")
            .agg(F.min(named).alias("named"), F.max(named).alias("other"), F.sum("n").alias("f")),
            "phrase-words",
        )
        if words.where("named != other").isEmpty():
            return words.select("id", "named.*", "f"), seed
    raise AssertionError("unreachable")


def partition_prefixes(loads: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """The first subtree of each slot of word prefixes, and over how many subtrees it is spread.

    Neighbouring slots share a subtree while their suffixes fit into ``budget``. A slot
    with more has several subtrees, to which its suffixes are dealt by all their words.
    """
    spread = np.maximum(-(-loads // budget), 1)
    first = np.zeros(len(loads), np.int64)
    tree, room = -1, 0
    for slot, (load, parts) in enumerate(zip(loads.tolist(), spread.tolist(), strict=True)):
        if parts > 1:
            first[slot], tree, room = tree + 1, tree + parts, 0
            continue
        if load > room or tree < 0:
            tree, room = tree + 1, budget
        first[slot] = tree
        room -= load
    return first, spread


def _suffixes(words: pa.Array, pieces: np.ndarray, size: int, lang: str, seed: int, first: np.ndarray, spread: np.ndarray):
    """The suffixes that start at the first ``size`` words, cut to three words and counted, a row per subtree."""
    coded = words.dictionary_encode()
    ids = np.r_[_ids(coded.dictionary, lang, seed), NO_WORD]
    end, base = len(ids) - 1, len(ids)
    code = np.r_[coded.indices.to_numpy().astype(np.int64), end, end]
    piece = np.r_[pieces, -1, -1]
    second = np.where(piece[1 : size + 1] == piece[:size], code[1 : size + 1], end)
    third = np.where(piece[2 : size + 2] == piece[:size], code[2 : size + 2], end)
    keys = ((code[:size] * base + second) * base + third)[second != end]
    keys, n = np.unique(keys, return_counts=True)
    triples = np.stack([keys // (base * base), keys // base % base, keys % base])

    start = ids[triples[0]]
    mixed = (start * 3 + ids[triples[1]]) * 5 + ids[triples[2]]
    slot = _slots(start)
    tree = first[slot] + (mixed.view(np.uint64) >> np.uint64(20)).astype(np.int64) % spread[slot]
    order = np.argsort(tree, kind="stable")
    tree, triples, n = tree[order], triples[:, order], n[order]
    trees, starts = np.unique(tree, return_index=True)

    # Each row names its words once; suffixes refer to them by place.
    names, place = np.unique(tree * base + triples, return_inverse=True)
    name_starts = np.searchsorted(names, trees * base)
    place = place.reshape(triples.shape) - np.repeat(name_starts, np.diff(np.r_[starts, len(tree)]))

    def lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.r_[cuts, len(values)].astype(np.int32), values)

    columns = [lists(ids[names % base], name_starts), *(lists(p.astype(np.int32), starts) for p in place)]
    return pa.RecordBatch.from_arrays(
        [pa.array(trees), *columns, lists(n.astype(np.int32), starts)], ["tree", "names", "a", "b", "c", "n"]
    )


def _nodes(least: int, whole: np.ndarray):
    """Counts the nodes of one subtree: leaves are suffixes of three words, and pairs are their sums."""

    def count_nodes(rows: pa.Table) -> pa.Table:
        def flat(column: str) -> np.ndarray:
            return np.concatenate([c.flatten().to_numpy() for c in rows[column].chunks])

        sizes, named = (np.concatenate([c.value_lengths().to_numpy() for c in rows[x].chunks]) for x in ("n", "names"))
        shift = np.repeat(named.cumsum() - named, sizes)
        ids, code = np.unique(flat("names"), return_inverse=True)
        a, b, c = (code[flat(x) + shift] for x in "abc")
        base = len(ids)
        pairs, pair = np.unique(a * base + b, return_inverse=True)
        leaves, leaf = np.unique(pair * base + c, return_inverse=True)
        total = np.bincount(leaf, flat("n")).astype(np.int64)
        of, last = leaves // base, ids[leaves % base]
        pair_total = np.bincount(of, total).astype(np.int64)
        # A pair may go on in other subtrees if its slot is spread over several.
        keep = pair_total >= (least if whole[rows["tree"][0].as_py()] else 1)
        often = (total >= least) & (last != NO_WORD)
        key = np.r_[pairs[keep], pairs[of[often]]]
        third = np.r_[np.full(keep.sum(), NO_WORD), last[often]]
        return pa.table({"a": ids[key // base], "b": ids[key % base], "c": third, "n": np.r_[pair_total[keep], total[often]]})

    return count_nodes


def frequent_phrases(docs: DataFrame, least: int, tree_suffixes: int = TREE_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Words (id, lang, word, f), and phrases of two (c = 0) or three words (a, b, c, n) that occur ``least`` times."""
    words, seed = _counted_words(docs)
    slot = F.shiftrightunsigned("id", 64 - SLOT_BITS).alias("slot")
    loads = np.zeros(1 << SLOT_BITS, np.int64)
    for row in words.groupBy(slot).agg(F.sum("f").alias("load")).collect():
        loads[row["slot"]] = row["load"]
    first, spread = partition_prefixes(loads, tree_suffixes)
    whole = np.ones(int((first + spread).max()), bool)
    for at in np.flatnonzero(spread > 1):
        whole[first[at] : first[at] + spread[at]] = False

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in batch.to_pandas().groupby("lang"):
                for words, pieces in cut(rows["content"], CLASSES):
                    for at in range(0, len(words), SLICE):
                        part = slice(at, at + SLICE + 2)
                        size = min(SLICE, len(words) - at)
                        yield _suffixes(words[part], pieces[part], size, lang, seed, first, spread)

    lists = "names array<long>, a array<int>, b array<int>, c array<int>, n array<int>"
    nodes = (
        docs.mapInArrow(suffixes, f"tree long, {lists}")
        .groupBy("tree")
        .applyInArrow(_nodes(least, whole), "a long, b long, c long, n long")
        .groupBy("a", "b", "c")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
    )
    return words, saved(nodes, "phrase-nodes")


def _score(whole: str, left: str, right: str):
    """floor(1,000,000 a a / (l r)) in decimals, exact for counts below 10**15."""
    a, b, c = (f"cast({x} AS decimal(15, 0))" for x in (whole, left, right))
    return F.expr(f"(cast(1000000 AS decimal(7, 0)) * {a} * {a}) div ({b} * {c})")


def collocations(
    docs: DataFrame, least: int = 10, absorbed_percent: int = 50, top: int = 2000, text: str = "text", lang: str = "lang",
    tree_suffixes: int = TREE_SUFFIXES,
) -> DataFrame:
    """The best phrases of two or three words of each language.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n
    (all words of the language) and score. A phrase does not cross punctuation or a line
    break. Its score is floor(1,000,000 a a / (l r)) at the cut where that is lowest, the
    first of equal ones. A pair is left out if a longer phrase that holds it occurs at least
    ``absorbed_percent`` hundredths as often. Ties go by a, then by the phrase's bytes.

    Suffixes are cut to three words and dealt by their first word to subtrees that fit
    into memory; each subtree is counted on its own. The suffixes of very frequent words
    are spread over several subtrees, whose counts are added up.

    A null text is empty, a null language is ``und``, repeated rows count each, and other
    columns are ignored. An empty table gives no rows.
    """
    docs = docs.select(F.col(text).alias("content"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    words, counted = frequent_phrases(docs, least, tree_suffixes)
    frequent = words.where(F.col("f") >= least)

    def word(place: str) -> DataFrame:
        return frequent.select(F.col("id").alias(place), F.col("word").alias(f"word_{place}"), F.col("f").alias(f"f_{place}"))

    pairs = counted.where(F.col("c") == NO_WORD).select("a", "b", "n")
    longer = counted.where(F.col("c") != NO_WORD)
    holding = longer.select("a", "b", "n").union(longer.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("held"))
    free = pairs.join(holding, ["a", "b"], "left").where(
        F.col("held").isNull() | (100 * F.col("held") < absorbed_percent * F.col("n"))
    )
    one_cut = free.join(word("a"), "a").join(word("b"), "b")
    scored = one_cut.select(
        "a",
        F.concat_ws(" ", "word_a", "word_b").alias("phrase"),
        "n",
        F.struct(_score("n", "f_a", "f_b").alias("score"), F.lit(1).alias("k"), F.col("f_a").alias("l"), F.col("f_b").alias("r")).alias("cut"),
    )
    heads = pairs.withColumnRenamed("n", "head")
    tails = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("tail"))
    two_cuts = longer.join(heads, ["a", "b"]).join(tails, ["b", "c"]).join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
    cuts = [
        F.struct(_score("n", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
        for k, (left, right) in enumerate([("f_a", "tail"), ("head", "f_c")], 1)
    ]
    scored = scored.union(
        two_cuts.select("a", F.concat_ws(" ", "word_a", "word_b", "word_c"), "n", F.least(*cuts))
    )
    totals = words.groupBy("lang").agg(F.sum("f").alias("total"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(frequent.select(F.col("id").alias("a"), "lang"), "a")
        .select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )
