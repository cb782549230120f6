"""Shards and packed sequences against the laws that they must keep."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import defaultdict

import pytest
from corpus_rows import odd_rows, prose

from fleetrisk.llm import jobs, packing, sharding
from pyspark.sql import functions as F


def test_schedule_places_each_group_in_the_least_loaded_shard():
    runs = [(1, 900), (3, 900), (50, 5000), (1000, 10_000), (7, 7)]
    given = sharding.schedule(runs, 4)
    loads, want = [0.0] * 4, []
    for groups, total in runs:
        for _ in range(groups):
            k = loads.index(min(loads))
            loads[k] += total / groups
        want.append(groups)
    got = [sum(n * total / groups for n, (groups, total) in zip(shard, runs, strict=True)) for shard in zip(*given, strict=True)]
    assert [sum(n) for n in given] == want
    assert sorted(got) == pytest.approx(sorted(loads))


def test_shards_are_balanced_gapless_and_keep_copies_together(documents):
    rows = [(i, prose(i % 300, 20 + i % 40)) for i in range(900)] + odd_rows(1000)
    out = sharding.shard_by_bytes(documents(rows), shards=5).collect()
    assert len(out) == len(rows)
    by_shard, shards_of = defaultdict(list), defaultdict(set)
    texts = dict(rows)
    for r in out:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        by_shard[r["shard"]].append(r)
        shards_of[text].add(r["shard"])
    assert all(len(s) == 1 for s in shards_of.values())
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in by_shard.values())
    # The very long text has a shard nearly to itself; the others are level.
    loads = sorted(sum(r["size"] for r in s) for s in by_shard.values())
    assert loads[-2] - loads[0] < 0.02 * loads[0]


def test_an_empty_table_has_no_shards(documents):
    assert sharding.shard_by_bytes(documents([])).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    pieces = [(6, 1, 0), (5, 2, 0), (4, 1, 0), (4, 4, 0), (5, 8, 0)]
    # The third fits bin 0 exactly but shares its source, so it goes to bin 1.
    assert packing.best_fit(pieces, 10) == ([0, 1, 1, 0, 2], 3)


def test_packing_is_whole_within_capacity_and_free_of_conflicts(documents):
    source = {i: "hot" if i % 3 == 0 else f"s{i % 7}" for i in range(600)}
    rows = [(i, prose(i % 450, 5 + i % 90)) for i in range(600)]
    docs = documents(rows, source=source).select("doc_id", "source", F.length("text").alias("size"), F.md5("text").alias("cluster"))
    out = packing.pack(docs, capacity=300, batch_docs=200).collect()
    covered, sequences = defaultdict(int), defaultdict(list)
    for r in out:
        assert r["start"] == covered[r["doc_id"]] or r["length"] == 300 or r["start"] % 300 == 0
        covered[r["doc_id"]] += r["length"]
        sequences[r["sequence"]].append(r)
    assert covered == {i: len(t) for i, t in rows}
    texts = dict(rows)
    for held in sequences.values():
        held.sort(key=lambda r: r["position"])
        assert sum(r["length"] for r in held) <= 300
        assert [r["position"] for r in held] == [sum(x["length"] for x in held[:i]) for i in range(len(held))]
        assert len({source[r["doc_id"]] for r in held}) == len({texts[r["doc_id"]] for r in held}) == len(held)


def test_packing_defines_nulls_and_empty_tables(documents):
    docs = documents(odd_rows()).select("doc_id", "source", F.length("text").alias("size"), F.lit(None).alias("cluster"))
    out = packing.pack(docs, capacity=100).collect()
    assert {r["doc_id"] for r in out if r["sequence"] is None} == {1, 2}
    assert sum(r["length"] for r in out) == sum(len(t or "") for _, t in odd_rows())
    assert packing.pack(docs.limit(0), capacity=100).count() == 0


def test_near_copies_from_different_sources_never_share_a_sequence(spark, documents, tmp_path):
    # Each text has four versions that differ in their last word, one of them without an id.
    rows = [(None if v == 3 else 10 * i + v, f"{prose(i, 60)} version{v}") for i in range(12) for v in range(4)]
    table = documents(rows).withColumn("source", F.md5("text"))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    sequences = defaultdict(list)
    length_of = {len(text): i // 4 for i, (_, text) in enumerate(rows)}
    assert len(length_of) == 12
    for r in jobs.pack_sequences(spark, str(tmp_path)).collect():
        sequences[r["sequence"]].append(length_of[r["length"]])
    assert sum(map(len, sequences.values())) == len(rows)
    assert all(len(set(held)) == len(held) for held in sequences.values())
    assert len(sequences) == 4


def test_grouping_near_copies_holds_little_more_than_the_word_sequences():
    # Made-up texts of words that no other text has, and one copy.
    texts = [" ".join(f"w{i}x{j}" for j in range(2000)) for i in range(100)]
    tracemalloc.start()
    groups = packing.near_groups([*texts, texts[0]])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert groups[0] == groups[-1] and len(set(groups)) == 100
    assert peak < 50 * 2000 * len(texts)
