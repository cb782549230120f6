"""Benchmark decontamination: passages of documents that repeat benchmark items."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.common import saved
from fleetrisk.session import broadcast_if_small

SHINGLE = 5
BITS = 64
# Fingerprints are cut into blocks. Where two differ in at most RADIUS bits, they differ in at
# most FLIPS bits of some block. Windows that just reach a similarity of 0.8 differ in about 9.
BLOCKS = 6
FLIPS = 2
RADIUS = BLOCKS * (FLIPS + 1) - 1


def _words(text: str) -> Column:
    return F.split(F.trim(F.lower(F.coalesce(F.col(text), F.lit("")))), r"\s+")


def _shingles(words: str | Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(SHINGLE))))


def _simhash(passages: DataFrame) -> DataFrame:
    """(length, passage, simhash): each bit is what most of the passage's words have there."""
    hashed = passages.select("length", "passage", F.explode_outer(F.split("passage", " ")).alias("word"))
    hashed = hashed.select("length", "passage", F.xxhash64("word").alias("hash"))
    ones = [F.sum(F.getbit("hash", F.lit(bit)).cast("int")).alias(f"b{bit}") for bit in range(BITS)]
    counted = hashed.groupBy("length", "passage").agg(F.count(F.lit(1)).alias("n"), *ones)
    simhash = F.lit(0).cast("long")
    for bit in range(BITS):
        simhash = simhash.bitwiseOR(F.shiftleft((2 * F.col(f"b{bit}") > F.col("n")).cast("long"), bit))
    return counted.select("length", "passage", simhash.alias("simhash"))


def _blocks(prints: DataFrame, flips: int) -> DataFrame:
    """A row per block of each fingerprint, and per variant of it with up to ``flips`` bits changed."""
    edges = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = []
    for low, high in zip(edges, edges[1:], strict=False):
        bits = F.shiftrightunsigned("simhash", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        changes = [sum(1 << bit for bit in some) for n in range(flips + 1) for some in combinations(range(high - low), n)]
        blocks.append(F.transform(F.lit(changes), bits.bitwiseXOR))
    numbered = prints.select("*", F.posexplode_outer(F.array(*blocks)).alias("block", "variants"))
    return numbered.select("length", "passage", "simhash", "block", F.explode_outer("variants").alias("bits"))


def _near_prints(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (passage, item) of a window and an item of its size whose fingerprints differ in at most RADIUS bits."""
    a, b = _blocks(_simhash(windows), 0).alias("a"), _blocks(_simhash(items), FLIPS).alias("b")
    near = F.bit_count(F.col("a.simhash").bitwiseXOR(F.col("b.simhash"))) <= RADIUS
    pairs = a.join(b, ["length", "block", "bits"]).where(near)
    return pairs.select(F.col("a.passage").alias("passage"), F.col("b.passage").alias("item")).distinct()


def _starts(similarity: float) -> Column:
    """Where windows of ``length`` words begin that may be similar enough, given the sorted places ``hits``.

    Of an item's runs, a window must hold the share ``similarity``. A window that begins with a
    run of no item is never better than the next one, so each begins at a hit. Where a text
    begins amid an item, windows that end with a hit begin before the text.
    """
    runs = F.greatest(F.col("length") - SHINGLE + 1, F.lit(1))
    least = F.greatest(F.ceil(similarity * runs - 1e-9), F.lit(1)).cast("int")

    def dense(at: Column, i: Column) -> Column:
        return F.coalesce(F.get("hits", i + least - 1) - at < runs, F.lit(False))

    def cut_off(at: Column, i: Column) -> Column:
        return (i + 1 >= least) & (at < runs - 1)

    before = F.transform(F.filter("hits", cut_off), lambda at: at - runs + 1)
    return F.concat(F.filter("hits", dense), before)


def _runs(passage: str) -> Column:
    return F.greatest(F.size(F.split(passage, " ")) - SHINGLE + 1, F.lit(1))


def _weights(passages: DataFrame) -> DataFrame:
    """(passage, shingle, weight): how often each run of five words occurs."""
    words = passages.select("passage", F.split("passage", " ").alias("words"))
    shingles = words.select("passage", F.explode_outer(_shingles("words")).alias("shingle"))
    return shingles.groupBy("passage", "shingle").agg(F.count(F.lit(1)).alias("weight"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it repeats: doc_id, item_id, first_word, similarity.

    ``benchmark`` has item_id and text. Windows of the items' sizes are laid over each document,
    save where too few runs of five words come from items for any to be similar enough. SimHash
    fingerprints, matched by blocks, pair each window with the items of its size that differ in
    at most 17 of 64 bits. As they are made of single words, parts of an item may come in another
    order. The pairs are then compared by their runs of five words, each weighted by how often it
    occurs: the generalised Jaccard similarity must reach ``similarity``. first_word is the best
    window's start, in words from 0.

    Case and white space do not matter. Null and blank texts match nothing. An item of
    fewer than five words matches only documents of just these words. Repeated rows
    and items with equal texts are reported by their ids, once each. Documents without an id
    are not reported.
    """
    texts = docs.select(F.col(key).alias("doc_id"), _words(text).alias("words")).where("doc_id IS NOT NULL")
    items = saved(
        benchmark.select("item_id", F.array_join(_words("text"), " ").alias("passage")).where("passage != ''"),
        "leak-items",
    )
    wanted = items.select(F.size(F.split("passage", " ")).alias("length"), "passage").distinct()
    seeds = wanted.select("length", F.explode_outer(_shingles(F.split("passage", " "))).alias("shingle")).distinct()
    runs = texts.select("doc_id", F.posexplode_outer(_shingles("words")).alias("at", "shingle"))
    spots = saved(
        runs.join(broadcast_if_small(seeds), "shingle")
        .groupBy("doc_id", "length")
        .agg(F.sort_array(F.collect_set("at")).alias("hits"))
        .select("doc_id", "length", _starts(similarity).alias("starts"))
        .where(F.size("starts") > 0)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("length", "starts")).alias("spots")),
        "leak-spots",
    )

    def window(length: Column, start: Column) -> Column:
        first = F.greatest(start, F.lit(0))
        words = F.slice("words", first + 1, start + length - first)
        return F.struct(first.alias("first_word"), length.alias("length"), F.array_join(words, " ").alias("passage"))

    laid = F.transform("spots", lambda spot: F.transform(spot["starts"], lambda start: window(spot["length"], start)))
    windows = saved(texts.join(spots, "doc_id").select("doc_id", F.inline_outer(F.flatten(laid))), "leak-windows")

    pairs = saved(_near_prints(windows.select("length", "passage").distinct(), wanted), "leak-pairs")
    of_item = _weights(wanted).select(F.col("passage").alias("item"), "shingle", F.col("weight").alias("item_weight"))
    alike = (
        pairs.join(_weights(pairs.select("passage").distinct()), "passage")
        .join(of_item, ["item", "shingle"])
        .groupBy("passage", "item")
        .agg(F.sum(F.least("weight", "item_weight")).alias("common"))
        .withColumn("similarity", F.col("common") / (_runs("passage") + _runs("item") - F.col("common")))
        .where(F.col("similarity") >= similarity)
    )
    named = alike.join(items.select("item_id", F.col("passage").alias("item")), "item")
    return (
        windows.join(named.select("passage", "item_id", "similarity"), "passage")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), F.col("best.similarity").alias("similarity"))
    )
