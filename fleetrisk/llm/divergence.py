"""How the wording of sources differs, from bitmaps of the terms that occur equally often."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.common import saved
from fleetrisk.llm.words import byte_classes, cut

# Terms are made of letters: of ASCII only A-Z and a-z, and everything beyond ASCII.
CLASSES = byte_classes(b for b in range(128) if not chr(b).isalpha())
# Shares are counted in billionths.
WHOLE = 1_000_000_000
# Terms that are numbered together; 64 neighbours share a bitmap.
NUMBERED_TERMS = 4096
GROUP = ["lang", "source"]


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term, and documents that hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, source), rows in batch.groupby(GROUP):
                for words, text in cut(rows["content"], CLASSES):
                    coded = words.dictionary_encode()
                    terms, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
                    held = np.unique(text * len(terms) + code) % max(len(terms), 1)
                    n, docs = (np.bincount(x, minlength=len(terms)) for x in (code, held))
                    named = terms.cast(pa.large_string()).to_pandas()
                    yield pd.DataFrame({"lang": lang, "source": source, "term": named, "n": n, "docs": docs})

    counted = docs.mapInPandas(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(WHOLE (n + 1) / (total + terms)), in decimals since the product may pass 64 bits."""
    wide = F.call_function("div", F.lit(WHOLE).cast("decimal(10, 0)") * (n + 1).cast("decimal(19, 0)"), F.greatest(total + terms, F.lit(1)).cast("decimal(19, 0)"))
    return wide + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pairs(levels: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language: the distances of all its terms, added up.

    A term's distance depends only on how often each source has it. So the bitmaps of the
    terms that one source has n times and the other m times are ANDed, and the number of
    bits is multiplied by that distance. Terms that a source lacks are the complement: all
    terms are first taken as absent from both, then those present in one or both put right.
    """
    a, b = levels.alias("a"), levels.alias("b")
    both = F.bit_count(F.col("a.bits").bitwiseAND(F.col("b.bits")))

    def put_right(x: str, y: str) -> Column:
        p, q, p0, q0 = (F.col(c) for c in (f"{x}.share", f"{y}.share", f"{x}.absent", f"{y}.absent"))
        return F.sum(both * (_distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)))

    joint = (
        a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.block") == F.col("b.block")) & (F.col("a.source") < F.col("b.source")))
        .where(both > 0)
        .groupBy(F.col("a.lang").alias("lang"), F.col("a.source").alias("one"), F.col("b.source").alias("other"))
        .agg(put_right("a", "b").alias("there"), put_right("b", "a").alias("back"))
    )
    joint = joint.select("lang", F.inline(F.array(
        F.struct(F.col("one").alias("source"), F.col("other").alias("item"), F.col("there").alias("value")),
        F.struct(F.col("other").alias("source"), F.col("one").alias("item"), F.col("back").alias("value")),
    )))

    sizes = levels.groupBy(*GROUP, "share", "absent").agg(F.sum(F.bit_count("bits")).alias("size"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"), "terms")
    p, p0, q0, size = (F.col(c) for c in ("share", "absent", "item_absent", "size"))
    neither = _distance(p0, q0)
    single = sizes.join(others, "lang").where("source != item").groupBy("lang", "source", "item").agg(
        F.sum(size * (_distance(p, q0) - neither)).alias("there"), F.sum(size * (_distance(q0, p) - _distance(q0, p0))).alias("back")
    )
    single = single.select("lang", F.inline(F.array(
        F.struct("source", "item", F.col("there").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")),
    )))
    none = groups.drop("terms").join(others, "lang").where("source != item").select("lang", "source", "item", (F.col("terms") * neither).alias("value"))
    return none.union(single).union(joint).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame, least_docs: int = 3, top_terms: int = 200, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """How far each source's wording lies from that of the other sources, and which terms set it apart.

    Returns lang, source, part, item, value and rank. A language's terms are those that at
    least ``least_docs`` of its documents hold. A source has each with a share of
    p = 1 + floor(10**9 (n + 1) / (N + V)), for n occurrences of N and V terms. The distance
    from p to q is floor((p - q)**2 / q).

    In part ``pair``, item is another source of the language and value the sum of the
    distances of all terms to that source's shares. In part ``term``, item is one of the
    source's ``top_terms`` terms that it has more often than the whole language, furthest first.

    Null texts, languages and sources are empty ones. Repeated rows count each. A source
    without terms still has its pairs, and a language without terms has pairs of value 0.
    An empty table gives no rows.
    """
    content, *named = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text, lang, source))
    docs = docs.select(content.alias("content"), *(c.alias(x) for c, x in zip(named, GROUP, strict=True)))
    counted = saved(count_terms(docs), "divergence-counts")
    terms = counted.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    terms = saved(terms.drop("docs"), "divergence-terms")
    parts = terms.count() // NUMBERED_TERMS + 1
    # Terms of like frequency are neighbours, so that a bitmap holds many of them.
    order = Window.partitionBy("lang", "part").orderBy(F.desc("all"), "term")
    placed = terms.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts))).withColumn("place", F.row_number().over(order) - 1)
    known = counted.drop("docs").join(placed, ["lang", "term"])

    whole = terms.groupBy("lang").agg(F.sum("all").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    totals = known.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(whole, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups = saved(groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))), "divergence-groups")

    block = F.struct("part", F.floor(F.col("place") / 64).alias("row")).alias("block")
    bits = F.call_function("bit_or", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % 64))
    levels = known.groupBy(*GROUP, block, "n").agg(bits.alias("bits")).join(groups, GROUP)
    levels = levels.withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    levels = saved(levels.select(*GROUP, "block", "bits", "share", "absent"), "divergence-levels")
    pairs = _pairs(levels, groups.select(*GROUP, "absent", "terms"))

    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    own, usual = F.col("share"), F.col("usual")
    shares = known.join(groups, GROUP).select(
        *GROUP,
        F.col("term").alias("item"),
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("usual"),
    )
    telling = shares.where(own > usual).select(*GROUP, "item", _distance(own, usual).alias("value"))
    telling = telling.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))
    columns = ["item", "value", "rank"]
    return pairs.select(*GROUP, F.lit("pair").alias("part"), *columns).union(telling.select(*GROUP, F.lit("term").alias("part"), *columns))
