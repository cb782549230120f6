"""Documents that share most of their word n-grams, found by a prefix-filtered Jaccard join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.common import connected_components, saved
from fleetrisk.session import broadcast_if_small

# Counters of the documents that hold an n-gram, and as many of the places of each word,
# shared by hash. They only order n-grams from rare to frequent, so sharing costs speed
# at most, and their number is fixed.
COUNTERS = 1 << 16
# Bits that tell sets apart: each n-gram flips one. Groups carry a short form, folded from the long one.
PARITY_BITS = 2048
SHORT_BITS = 256
# Buckets in which the n-grams of two sets are counted before the sets are compared whole.
BUCKETS = 2048

# Ids travel as text, since pandas would turn whole numbers beside a null into floats.
FACTS_SCHEMA = "doc_id string, n_shingles long, set_id long, parity array<long>, counts array<long>"


def _hashed(text: str | None, words: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of a text's words, and of its n-grams in order."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array(parts, object), categorize=False)
    taken = min(words, len(parts))
    mixed = np.full(len(parts) - taken + 1, taken, np.uint64)
    for i in range(taken):
        mixed = (mixed ^ hashed[i : len(mixed) + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return hashed, mixed


def _distinct(ordered: np.ndarray) -> np.ndarray:
    return ordered[np.r_[True, ordered[1:] != ordered[:-1]]] if len(ordered) else ordered


def ngrams(text: str | None, words: int) -> np.ndarray:
    """The distinct n-grams of a text's words as sorted 64-bit hashes.

    Words are what ASCII white space separates, with A-Z in lower case. A text of
    fewer words is one n-gram, and one without words has none.
    """
    return _distinct(np.sort(_hashed(text, words)[1]))


def _set_id(grams: np.ndarray) -> int:
    return int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), signed=True)


def _facts(words: int):
    """A row per document, and a last row per task with its document counts of n-grams."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(2 * COUNTERS, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["content"], strict=True):
                hashed, grams = _hashed(text, words)
                grams = _distinct(np.sort(grams))
                if not len(grams):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                np.add.at(counts, grams % COUNTERS, 1)
                np.add.at(counts, COUNTERS + hashed % COUNTERS, 1)
                odd = np.bincount((grams >> np.uint64(20)) % PARITY_BITS, minlength=PARITY_BITS) & 1
                parity = np.packbits(odd.astype(np.uint8)).view(np.int64)
                rows.append((doc_id, len(grams), _set_id(grams), parity, None))
            frame = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "parity", "counts"], dtype=object)
            yield frame.astype({"n_shingles": "int64", "set_id": "Int64"})
        yield pd.DataFrame({"doc_id": [None], "n_shingles": [None], "set_id": [None], "parity": [None], "counts": [counts]})

    return measure


def _prefixes(words: int, percent: int, counts: np.ndarray):
    """The rarest n-grams of each set, as many as two similar sets cannot both miss.

    N-grams whose counter stands out from chance are frequent and come last. The others
    are ordered by how frequent their words are.
    """
    shared, common = counts[:COUNTERS], np.log1p(counts[COUNTERS:])
    usual = np.median(shared)
    frequent = np.log2(np.maximum((shared - usual) / (8 * np.sqrt(usual + 1)), 1)).astype(np.int64)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies within a task tell nothing new
        for batch in batches:
            out = []
            for text in batch["content"]:
                hashed, grams = _hashed(text, words)
                if not len(grams):
                    continue
                distinct = _distinct(np.sort(grams))
                if (key := _set_id(distinct)) in seen:
                    continue
                seen.add(key)
                length = len(distinct) - (percent * len(distinct) + 99) // 100 + 1
                weight = common[hashed % COUNTERS]
                weight = sum(weight[i : len(grams) + i] for i in range(len(hashed) - len(grams) + 1))
                order = np.lexsort((grams, weight, frequent[grams % COUNTERS]))
                chosen = _distinct(grams[order])[:length]
                sized = np.full(length, len(distinct), np.int32)
                out.append((chosen.view(np.int64), np.full(length, key), np.arange(length, dtype=np.int32), sized))
            if out:
                yield pd.DataFrame(dict(zip(("gram", "set_id", "place", "n"), map(np.concatenate, zip(*out)), strict=True)))

    return rarest


def _differ(a: Column, b: Column, bits: int) -> Column:
    """Parities that differ: at most as many as there are n-grams in only one of two sets."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(bits // 64)), F.lit(0))


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Filters that no linked pair of members fails, for a pair's first shared n-gram.

    Length: the smaller set is large enough. Position: what follows the shared n-gram
    is enough to overlap. Suffix: the sets differ in at least as many n-grams as parities.
    """
    both = a["n"] + b["n"]
    return (
        (100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"]))
        & ((100 + percent) * F.least(a["n"] - a["place"], b["n"] - b["place"]) >= percent * both)
        & ((100 + percent) * _differ(a["short"], b["short"], SHORT_BITS) <= (100 - percent) * both)
    )


def _pairs(a: Column, b: Column, rows: DataFrame) -> DataFrame:
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that the long parities do not rule out; the short ones tell little of long texts."""
    a, b = (sets.select(F.col("doc").alias(x), F.col("n").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
    differ = _differ(F.col("parity_a"), F.col("parity_b"), PARITY_BITS)
    near = (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(a, "a").join(b, "b").where(near).select("a", "b")


def _member() -> Column:
    """A member of a group. Members compare by reach first, so the smallest is the one that meets the most others."""
    return F.struct((-F.col("reach")).alias("reach"), "place", "n", "doc", "short")


def _with_main(groups: DataFrame, label: str) -> DataFrame:
    """Adds ``main``: each group's likely origin, the member that meets the most others in all its groups."""
    origin = F.struct(_member().alias("member"), F.col(label).alias("label"))
    return groups.withColumn("main", F.min(origin).over(Window.partitionBy("gram")))


def _with_sets(docs: DataFrame, pairs: DataFrame, words: int, form, schema: str) -> DataFrame:
    """``pairs`` with set_a and set_b: what ``form`` makes of the n-grams of both documents."""
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-wanted")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc_id"], "set": [form(ngrams(text, words)) for text in batch["content"]]})

    sets = docs.join(broadcast_if_small(wanted), "doc_id", "left_semi").mapInPandas(measure, f"doc long, set {schema}")
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("doc").alias(x), F.col("set").alias(f"set_{x}")), x)
    return pairs


def _bucket_sizes(grams: np.ndarray) -> np.ndarray:
    return np.bincount((grams >> np.uint64(20)) % BUCKETS, minlength=BUCKETS).astype(np.int32)


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    First the n-grams are only counted in buckets: two sets differ in at least as many n-grams
    as their counts do. This rules out most pairs of long texts, whose whole sets are large.
    """
    counted = _with_sets(docs, pairs, words, _bucket_sizes, "array<int>")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda n, value: n + value)

    differ = total(F.zip_with("set_a", "set_b", lambda a, b: F.abs(a - b)))
    near = (100 + percent) * differ <= (100 - percent) * (total(F.col("set_a")) + total(F.col("set_b")))
    pairs = saved(counted.where(near).select("a", "b"), "near-counted")

    whole = _with_sets(docs, pairs, words, lambda grams: grams.view(np.int64), "array<long>")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        whole.select("a", "b", (F.size("set_a") + F.size("set_b")).alias("both"), shared.alias("shared"))
        .where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared")))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, its number of distinct n-grams, and its component.

    Two documents link if the Jaccard similarity of their sets of ``words``-grams is at
    least ``percent`` hundredths. component_id is the smallest doc_id that links lead to.

    Equal sets are joined first. The others meet in groups that share one of their
    rarest n-grams. Each is compared with the member that meets the most others in such
    groups, the likely origin of the copies. Afterwards only members of different
    components can add anything, so a group of n copies costs about n comparisons, not
    n squared, and no link between components is missed.

    Null and blank texts have no n-grams and stay alone. Other rows that repeat a doc_id
    are one document with several texts. A row without doc_id has no component of its own
    unless its text is that of another. Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("content"))
    measured = docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(_facts(words), FACTS_SCHEMA)
    facts = saved(measured.withColumn("doc_id", F.col("doc_id").cast("long")), "near-facts")
    counts = np.zeros(2 * COUNTERS, np.int64)
    total = facts.where("counts IS NOT NULL").select(F.posexplode("counts").alias("counter", "n"))
    for row in total.groupBy("counter").agg(F.sum("n").alias("n")).collect():
        counts[row["counter"]] = row["n"]
    facts = facts.where("counts IS NULL").drop("counts")
    sets = saved(
        facts.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("parity").alias("parity")),
        "near-sets",
    )
    short = F.array(
        *(
            reduce(Column.bitwiseXOR, (F.col("parity")[j] for j in range(i, PARITY_BITS // 64, SHORT_BITS // 64)))
            for i in range(SHORT_BITS // 64)
        )
    )

    # Sets that share an n-gram, by size: one that could link with any could with the next smaller or larger.
    group = Window.partitionBy("gram")
    by_size = group.orderBy("n", "set_id")
    prefixes = (
        docs.where("doc_id IS NOT NULL")
        .select("content")
        .mapInPandas(_prefixes(words, percent, counts), "gram long, set_id long, place int, n int")
        .withColumn("copy", F.coalesce(F.lag("set_id").over(by_size) == F.col("set_id"), F.lit(False)))
        .where("NOT copy")
        .withColumns({"smaller": F.lag("n").over(by_size), "larger": F.lead("n").over(by_size)})
        .where((100 * F.col("smaller") >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.col("larger")))
        .drop("copy", "smaller", "larger")
        .withColumn("others", F.count(F.lit(1)).over(group))
        .withColumn("reach", F.sum("others").over(Window.partitionBy("set_id")))
    )
    groups = saved(
        prefixes.join(sets.select("set_id", "doc", short.alias("short")), "set_id").drop("set_id"), "near-groups"
    )

    # Each set is compared with the likely origins of its groups, which are mostly the same one.
    stars = _with_main(groups.drop("others"), "doc").where("doc != main.label")
    stars = stars.where(_may_link(_member(), F.col("main.member"), percent))
    tried = saved(_plausible(_pairs(F.col("doc"), F.col("main.label"), stars), sets, percent), "near-pairs")
    links = saved(_verified(docs, tried, words, percent), "near-links")
    joined = connected_components(links).withColumnRenamed("node", "doc")

    # What is left: sets outside the component of their group's origin meet all that they are not joined to.
    # Groups of two are done. Both sides of the join read the same shuffled groups.
    known = groups.where("others > 2").drop("others").join(joined, "doc", "left")
    known = _with_main(known.withColumn("label", F.coalesce("label", "doc")), "label")
    known = known.select("gram", "label", _member().alias("member"), (F.col("label") != F.col("main.label")).alias("outside"))
    a, b = known.where("outside").alias("a"), known.alias("b")
    left, right = F.col("a.member"), F.col("b.member")
    rest = (
        a.join(b, F.col("a.gram") == F.col("b.gram"))
        .where((F.col("a.label") != F.col("b.label")) & (~F.col("b.outside") | (left["doc"] < right["doc"])))
        .where(_may_link(left, right, percent))
    )
    rest = _pairs(left["doc"], right["doc"], rest).join(tried, ["a", "b"], "left_anti")
    rest = saved(_plausible(rest, sets, percent), "near-pairs")
    components = connected_components(links.union(_verified(docs, rest, words, percent)))

    of_set = sets.join(components, F.col("doc") == F.col("node"), "left").select(
        "set_id", F.coalesce("label", "doc").alias("component_id")
    )
    return facts.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
