"""Collocations and the divergence of sources against plain counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from corpus_rows import odd_rows

from fleetrisk.llm import divergence, phrases


def few_words(seed: int, words: int) -> str:
    """Made-up text of few different words, so that phrases recur, with punctuation and capitals."""
    draw = random.Random(seed)
    known = ["ab", "Cd", "éf", "gh", "x|y", "É", "of", "of", "of", "the"]
    return "".join(draw.choice(known) + draw.choice([" "] * 8 + ["\t ", ". ", "\n", ","]) for _ in range(words))


def expected_collocations(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def test_collocations_equal_plain_counts_for_any_size_of_subtrees(documents):
    rows = odd_rows() + [(100 + i, few_words(i, 5 * i)) for i in range(60)]
    langs = {i: ("en", "fr", None)[i % 3] for i, _ in rows}
    table = documents(rows, lang=langs)
    want = expected_collocations([(t, langs[i]) for i, t in rows], 10, 20)
    assert len(want) > 40
    for suffixes in (100, 1 << 20):  # the words "of" and "the" alone pass the smaller size
        got = phrases.collocations(table, top=20, tree_suffixes=suffixes)
        assert sorted(map(tuple, got.collect())) == want


def test_collocations_of_empty_tables_and_texts(documents):
    assert phrases.collocations(documents([])).count() == 0
    assert phrases.collocations(documents([(1, None), (2, " . ")])).count() == 0


def test_prefixes_are_grouped_within_the_budget():
    loads = np.array([3, 4, 4, 25, 10, 1])
    first, spread = phrases.partition_prefixes(loads, 10)
    assert first.tolist() == [0, 0, 1, 2, 5, 6]
    assert spread.tolist() == [1, 1, 1, 3, 1, 1]


def expected_divergence(rows: list[tuple[str | None, str | None, str | None]], top: int) -> list[tuple]:
    """Every source's shares of every term, compared one by one."""
    counts: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
    held: dict[str, Counter] = defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or ""][source or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang, sources in counts.items():
        terms = [t for t, n in held[lang].items() if n >= 3]
        every = sum(sources.values(), Counter())

        def shares(n: Counter, terms: list[str] = terms) -> dict[str, int]:
            total = sum(n[t] for t in terms) + len(terms)
            return {t: 1 + 1_000_000_000 * (n[t] + 1) // total for t in terms}

        usual, own = shares(every), {s: shares(n) for s, n in sources.items()}
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), o.encode()) for o, q in own.items() if o != s]
            telling = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in terms if sources[s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_equals_shares_compared_one_by_one(documents):
    rows = odd_rows() + [(100 + i, few_words(i, 5 * i) + f" only{'abcdefg'[i % 7]} " * (i % 9)) for i in range(60)]
    langs = {i: ("en", "fr", None)[i % 3] for i, _ in rows} | {900: "de", 901: "de"}
    sources = {i: ("s1", "s2", "É", None)[i % 4] for i, _ in rows} | {900: "s1", 901: "s2"}
    rows += [(900, "too few"), (901, None)]
    got = divergence.audit_sources(documents(rows, lang=langs, source=sources), top_terms=5)
    want = expected_divergence([(t, langs[i], sources[i]) for i, t in rows], 5)
    assert ("de", "s1", "pair", "s2", 0, 1) in want
    assert sorted(map(tuple, got.collect())) == want
    assert dict(got.dtypes)["value"] == "bigint"
    assert divergence.audit_sources(documents([])).count() == 0
