"""Ids beyond the whole numbers that floats hold, and the stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import hashlib

import corpus_pipeline
import pytest
from corpus_rows import prose

from fleetrisk.llm import fingerprints, near_duplicates, packing, warc
from fleetrisk.session import job_dir

FIRST = 2**60


@pytest.mark.parametrize("missing", [0, 1])
def test_ids_stay_exact_with_and_without_a_null_beside_them(spark, documents, missing):
    rows = [(FIRST + i, prose(i // 2, 30)) for i in range(40)] + [(None, "no id")] * missing
    table = documents(rows)
    ids = [i for i, _ in rows]

    found = near_duplicates.near_duplicates(table).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(i, i and i - i % 2) for i in ids}

    packed = packing.pack(table.withColumn("size", table["at"]), capacity=10, text="text").collect()
    assert {r["doc_id"] for r in packed} == set(ids)

    edited = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.fingerprint_edits(table).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        assert edited[i] == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()

    pages = table.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    folder = job_dir(spark, "warc-test")
    read = warc.read_records(warc.write_archives(pages, folder), folder).collect()
    assert {(r["page_id"], r["refers_to"]) for r in read} == {(i, i + 1 if i and i % 2 == 0 else None) for i in ids}


def test_blocks_of_large_neighbouring_ids_find_each_successor(documents):
    rows = [(FIRST + i, prose(i, 3)) for i in range(50)]
    placed = fingerprints.with_successors(documents(rows), "doc_id", "text", block_bytes=60).collect()
    blocks = {r["block"] for r in placed}
    assert sorted(r["doc_id"] for r in placed if r["guest"] == 0) == [i for i, _ in rows]
    for block in blocks:
        last = max(r["doc_id"] for r in placed if r["block"] == block and r["guest"] == 0)
        guests = [r["doc_id"] for r in placed if r["block"] == block and r["guest"] == 1]
        assert min(guests) == (last + 1 if last < rows[-1][0] else FIRST)


def test_near_groups_equal_those_of_all_pairs():
    texts = [f"{prose(i % 7, 40)} {prose(i, i % 5)}" for i in range(60)] + [None, "", "one two", "one two", prose(3, 400)]
    sets = [set(near_duplicates.ngrams(t, 5).tolist()) for t in texts]
    want = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    want[i] = want[j] = min(want[i], want[j])
    got = packing.near_groups(texts)
    assert [g is None for g in got] == [not s for s in sets]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j]]
    assert [got[i] == got[j] for i, j in pairs] == [want[i] == want[j] for i, j in pairs]
    assert 5 < len({w for w, s in zip(want, sets, strict=True) if s}) < 30


def test_one_row_of_each_group_of_copies_stays(spark, documents):
    text = prose(1, 60)
    rows = [(5, text), (5, text), (None, text), (None, text + " more"), (7, text), (8, prose(2, 60)), (9, None), (10, "")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(rows), "").collect()
    assert sorted(len(r["text"] or "") for r in kept) in ([0, 0, len(prose(2, 60)), n] for n in (len(text), len(text) + 5))
    unique = documents([(i, t) for i, (_, t) in enumerate(rows)])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, unique, "")
    assert kept.columns == unique.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 5, 6, 7}


def test_text_in_no_learned_language_goes(spark, documents):
    # Two made-up languages of different letters, and texts of letters that neither has.
    known = [(i, prose(i, 80)) for i in range(40)]
    other = [(100 + i, prose(i, 80).translate(str.maketrans("abcdefghij", "klmnopqrst"))) for i in range(40)]
    strange = [(200, prose(1, 80).translate(str.maketrans("abcdefghij", "αβγδεζηθικ"))), (201, None), (202, "12 - 34")]
    table = documents(known + other + strange, lang={i: "a" if i < 100 else "b" for i, _ in known + other})
    kept = corpus_pipeline.keep_known_languages(spark, table, "").collect()
    assert {r["doc_id"] for r in kept} == {i for i, _ in known + other}
