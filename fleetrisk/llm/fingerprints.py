"""Document fingerprints by consistent weighted sampling, in built-in expressions only."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Draws per term. Each scale is combined with two levels, so there are twice as many samples.
DRAWS = 32
SAMPLES = [f"s{i}" for i in range(2 * DRAWS)]
# Text that is sorted together to find each document's successor.
BLOCK_BYTES = 1 << 24


def _uniform(bits: Column, high: bool) -> Column:
    """A number between 0 and 1 from one half of a 64-bit hash."""
    half = F.shiftrightunsigned(bits, 33) if high else bits.bitwiseAND(F.lit(0x7FFFFFFF))
    return (half.cast("double") + 0.5) * F.lit(2.0**-31)


def _gamma(bits: Column) -> Column:
    """Gamma(2, 1): the sum of two exponential numbers."""
    return -F.log(_uniform(bits, True) * _uniform(bits, False))


def fingerprint(texts: DataFrame, by: list[str], text: str = "text") -> DataFrame:
    """The samples of each text, as an array of numbers, one row per distinct ``by``.

    A text is a set of words weighted by how often they occur. For a word of weight w,
    scale r and level c are drawn from Gamma(2, 1) and a shift b from 0 to 1, all fixed by
    the word. With t = floor(ln w / r + b), the smallest c exp(-r (t + 1 - b)) of a text is
    its sample. Two texts have a sample in common with a probability equal to their
    generalised Jaccard similarity, so the share of equal samples estimates it.

    A null or blank text has one empty word.
    """
    words = F.split(F.trim(F.lower(F.coalesce(F.col(text), F.lit("")))), r"\s+")
    hashed = texts.select(*by, F.sort_array(F.transform(words, lambda w: F.xxhash64(w))).alias("hashes"))
    # Equal words are neighbours after sorting; a word's weight is the distance to the next one's start.
    starts = hashed.withColumn(
        "starts",
        F.filter(
            F.sequence(F.lit(0), F.size("hashes") - 1),
            lambda i: (i == 0) | (F.get("hashes", i) != F.get("hashes", i - 1)),
        ),
    )
    weighted = F.transform(
        "starts",
        lambda start, i: F.struct(
            F.get("hashes", start).alias("word"),
            (F.coalesce(F.get("starts", i + 1), F.size("hashes")) - start).alias("weight"),
        ),
    )
    # Never empty; the outer form keeps Spark from testing that, which would work the terms out twice.
    terms = starts.select(*by, weighted.alias("terms")).select(*by, F.inline_outer("terms"))
    terms = terms.select(*by, "word", F.log("weight").alias("log_weight"))

    scales, levels = [], []
    for i in range(DRAWS):
        scale = _gamma(F.xxhash64("word", F.lit(3 * i)))
        shift = _uniform(F.xxhash64("word", F.lit(3 * i + 1)), True)
        step = F.floor(F.col("log_weight") / scale + shift)
        scales.append(F.exp(-scale * (step + 1 - shift)))
        levels.append(_gamma(F.xxhash64("word", F.lit(3 * i + 2))))
    # Inside the aggregates, Spark works each draw out once and in a method small enough to compile.
    smallest = [
        F.min(scales[i % DRAWS] * levels[(i + i // DRAWS) % DRAWS]).alias(name) for i, name in enumerate(SAMPLES)
    ]
    return terms.groupBy(*by).agg(*smallest).select(*by, F.array(*SAMPLES).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples: an estimate of two texts' generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / len(SAMPLES)


def as_text(samples: Column) -> Column:
    """Samples as hexadecimal text, four digits each."""
    digits = F.transform(samples, lambda s: F.lpad(F.hex(F.xxhash64(s).bitwiseAND(F.lit(0xFFFF))), 4, "0"))
    return F.lower(F.array_join(digits, ""))


def with_successors(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents in blocks of consecutive keys, each block with a guest: the first of the next.

    So a window over one block finds every successor, the last document's being the first
    of all, and texts are shuffled once. Rows without a key come first.
    """
    at = F.coalesce(F.col(key).cast("double"), F.lit(-1e300))
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), at.alias("at"))
    size, least = rows.agg(F.sum(F.octet_length("text")), F.min("at")).first()
    blocks = (size or 0) // block_bytes + 1
    quantiles = [i / blocks for i in range(1, blocks)]
    starts = rows.agg(F.percentile_approx("at", quantiles, 100 * blocks)).first()[0] if quantiles else []
    splits = sorted({least or 0.0, *(starts or [])})
    buckets = Bucketizer(
        splitsArray=[[-math.inf, *splits, math.inf]] * 2, inputCols=["at", "before"], outputCols=["block", "other"]
    )
    # A document may begin a block if a slightly smaller key falls into another. Of several such guests
    # the smallest key comes first, so more of them than needed do no harm.
    placed = buckets.transform(rows.withColumn("before", F.col("at") - F.greatest(F.lit(0.5), F.abs("at") * 2.0**-52)))
    block = F.col("block").cast("int")
    previous = F.when(block == 1, len(splits)).otherwise(block - 1)
    places = F.when(F.col("block") == F.col("other"), F.array(block)).otherwise(F.array(block, previous))
    return placed.select("doc_id", "text", F.posexplode(places).alias("guest", "block"))


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are.

    In the edited text, the second half is replaced by as many characters from the start
    of the next document by ``key``. ``near_edited`` and ``near_next`` are the likeness of the
    document to its edited text and to the next document.

    A null text counts as empty. Repeated rows are documents of their own that follow each
    other. An empty table gives no rows. Keys are whole numbers.
    """
    order = Window.partitionBy("block").orderBy("guest", "doc_id", F.xxhash64("text"))
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), length - half), F.col("next").substr(F.lit(1), half))
    pairs = (
        with_successors(docs, key, text)
        .repartition("block")
        .withColumns({"row": F.row_number().over(order), "next": F.lead("text").over(order)})
        .select("block", "row", "guest", "doc_id", length.cast("long").alias("n_chars"), "text", edited.alias("edited"))
        .withColumn("edited_sha256", F.sha2("edited", 256))
    )
    versions = F.when(F.col("guest") == 0, F.array("text", "edited")).otherwise(F.array("text"))
    by = ["block", "row", "version", "guest", "doc_id", "n_chars", "edited_sha256"]
    texts = pairs.select(*(c for c in by if c != "version"), F.posexplode(versions).alias("version", "text"))
    # After a document's row come that of its edited text and that of the next document.
    follows = Window.partitionBy("block").orderBy("row", "version")
    return (
        fingerprint(texts, by)
        .withColumns({"edited": F.lead("samples", 1).over(follows), "next": F.lead("samples", 2).over(follows)})
        .where("version = 0 AND guest = 0")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("samples")).alias("fingerprint"),
            as_text(F.col("edited")).alias("edited_fingerprint"),
            likeness(F.col("samples"), F.col("edited")).alias("near_edited"),
            likeness(F.col("samples"), F.col("next")).alias("near_next"),
        )
    )
