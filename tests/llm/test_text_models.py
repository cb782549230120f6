"""Quality, language, word pieces, near duplicates and archives on small tables."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import odd_rows, prose
from pyspark.sql import functions as F

from fleetrisk.llm import language, near_duplicates, quality, tokens, warc


def test_trees_fit_held_out_rows_and_predict_as_a_walk_does():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(3000, 5))
    y = ((x[:, 0] * x[:, 1] > 0) & (x[:, 2] < 1)).astype(float)
    trees = quality.fit(x[:2000], y[:2000])
    scores = quality.predict(trees, x[2000:])
    assert ((scores > 0.5) == y[2000:]).mean() > 0.93
    margin = trees.base
    for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf, strict=True):
        at = 0
        while at < len(feature):
            at = 2 * at + 1 + int(x[2000, feature[at]] > threshold[at])
        margin += leaf[at - len(feature)]
    assert scores[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_quality_is_learned_from_labels_and_defined_for_odd_texts(spark, documents):
    good = [(i, prose(i, 80).capitalize() + ".") for i in range(100, 200)]
    junk = [(i, "Buy now!!! $$$ " * 20 + prose(i, 9)) for i in range(200, 300)]
    labels = [(i, int(i < 200)) for i, _ in good[:70] + junk[:70]] + [(None, 1), (1, None), (9999, 1)]
    labelled = spark.createDataFrame(labels, "doc_id long, quality int")
    docs = documents(odd_rows() + good + junk)
    score = quality.scorer(quality.train(docs, labelled))
    out = {r[0]: r[1] for r in docs.select("doc_id", score("text")).collect()}
    assert all(out[i] > 0.7 for i, _ in good[70:]) and all(out[i] < 0.3 for i, _ in junk[70:])
    assert all(0 <= s <= 1 for s in out.values()) and out[1] == out[2]
    blank = quality.scorer(quality.train(docs, labelled.limit(0)))
    assert {r[0] for r in docs.select(blank("text")).collect()} == {0.5}


def test_main_language_of_plain_and_mixed_texts(documents):
    # Two made-up languages that use different letters.
    def text(letters: str, seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))

    rows = {i: ("aa", text("abcdeé", i, 60)) for i in range(100, 140)} | {i: ("bb", text("vwxyzß", i, 60)) for i in range(200, 240)}
    learned = documents([(i, t) for i, (_, t) in rows.items()], lang={i: name for i, (name, _) in rows.items()})
    model = language.train(learned)
    assert model.names == ["aa", "bb"]
    asked = odd_rows() + [
        (20, text("ABCDE", 5, 30)),
        (21, text("vwxyz", 6, 300) + " " + text("abcde", 7, 100)),
        (22, "123 456!"),
    ]
    docs = documents(asked)
    out = {r[0]: r[1] for r in docs.select("doc_id", language.identifier(model)("text")).collect()}
    assert (out[20]["lang"], out[21]["lang"]) == ("aa", "bb")
    assert out[21]["score"] == pytest.approx(0.75, abs=0.03)
    assert all(tuple(out[i]) == ("und", 0.0, 0.0) for i in (1, 2, 3, 22))
    nothing = language.identifier(language.train(docs))
    assert {r[0]["lang"] for r in docs.select(nothing("text")).collect()} == {"und"}


def greedy(word: str, first: set[str], later: set[str]) -> int:
    at, pieces, known = 0, 0, first
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return 1
        at, pieces, known = end, pieces + 1, later
    return pieces


def test_automaton_counts_the_pieces_of_a_greedy_search():
    draw = random.Random(3)
    for _ in range(60):
        first, later = ({"".join(draw.choices("abc", k=draw.randint(1, 5))) for _ in range(12)} for _ in range(2))
        automaton = tokens.Automaton(sorted(first), sorted(later))
        for _ in range(200):
            word = "".join(draw.choices("abc", k=draw.randint(0, 14)))
            assert automaton.count(word) == greedy(word, first, later), (word, first, later)


def test_token_counts_use_a_public_vocabulary(documents):
    pieces = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = odd_rows()
    out = {r[0]: r[1] for r in documents(rows).select("doc_id", tokens.counter(pieces)("text")).collect()}
    known = {p.decode("latin-1") for p in pieces}
    later = {p for p in known if p[0] != " "}
    for doc_id, text in rows:
        assert out[doc_id] == sum(greedy(" " + w.encode().decode("latin-1"), known, later) for w in (text or "").split())


def components(rows: list, words: int, percent: int) -> dict[int, int]:
    sets = defaultdict(set)
    for doc_id, text in rows:
        parts = (text or "").lower().split()
        if parts:
            sets[doc_id] = {tuple(parts[i : i + words]) for i in range(max(len(parts) - words, 0) + 1)}
    label = {doc_id: doc_id for doc_id, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return label


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_are_the_components_of_all_links(documents, words, percent):
    draw = random.Random(words)
    rows = [(i + 50, t) for i, t in odd_rows()]
    for i in range(160):  # copies of six texts with up to six changed words, so that many are linked only through others
        parts = prose(i % 6, 110).split()
        for _ in range(draw.randint(0, 6)):
            parts[draw.randrange(len(parts))] = f"w{draw.randrange(99)}"
        rows.append((1000 - i, " ".join(parts)))
    out = near_duplicates.near_duplicates(documents(rows), words, percent).collect()
    assert len(out) == len(rows)
    want = components(rows, words, percent)
    assert len(set(want.values())) > 12
    assert {r["doc_id"]: r["component_id"] for r in out} == want
    assert near_duplicates.near_duplicates(documents([]), words, percent).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "x" * 70_000), (6, "http://e", "y\r\n\r\nz")]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, sha1 string")
    index = warc.write_archives(table, str(tmp_path), archive_bytes=200)
    out = {r["page_id"]: r for r in warc.read_records(index, str(tmp_path)).collect()}
    newest = {html or "": page_id for page_id, _, html in pages}
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), out[page_id]
        revisit = newest[html or ""] != page_id
        assert (r["record_type"], r["refers_to"]) == (("revisit", newest[html or ""]) if revisit else ("response", None))
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["payload"] == (None if revisit else payload)
    some = warc.read_records(index.where("page_id in (2, 6)"), str(tmp_path), gap_bytes=0)
    assert {r["page_id"] for r in some.collect()} == {2, 6}
    archive = next(tmp_path.glob("*.warc.gz")).read_bytes()
    assert gzip.decompress(archive).startswith(b"WARC/1.1\r\n")
    assert warc.read_records(warc.write_archives(table.limit(0), str(tmp_path)), str(tmp_path)).select(F.count("*")).first()[0] == 0


def test_a_mixture_does_not_depend_on_the_other_texts():
    # The second language alone is not worth its penalty, but together with the third it is.
    table = np.zeros((language.BUCKETS, 3), np.float32)
    for letter, fit in {"x": (0, -0.3, -30), "y": (0, 0.5, -30), "z": (0, 0, 20)}.items():
        bucket = next(language._trigrams(np.frombuffer(letter.encode() * 3, np.uint8)))[0]
        table[bucket] = np.array(fit) / language.SEGMENT
    model = language.Languages(["a", "b", "c"], table)
    text, other = ("".join(c * n * language.SEGMENT for c, n in parts) for parts in ([("x", 20), ("y", 35), ("z", 3)], [("x", 9), ("z", 9)]))
    alone, beside = (language._mixtures(model, texts) for texts in ([text], [text, other]))
    assert (alone[0][0], alone[1][0]) == pytest.approx((beside[0][0], beside[1][0]))
