"""Fingerprints, benchmark leaks and licence scans against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from corpus_rows import odd_rows, prose

from fleetrisk.llm import decontamination, fingerprints, licenses


def likeness(a: str, b: str) -> float:
    a, b = (Counter(t.lower().split() or [""]) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_fingerprints_estimate_the_generalised_jaccard_similarity(documents):
    repeated = [(100 + i, " ".join([prose(i // 2, 40)] * (1 + i % 3)) + " " + prose(i, 30)) for i in range(120)]
    rows = sorted([(i, t or "") for i, t in odd_rows() + repeated], key=lambda r: r[0])
    out = fingerprints.fingerprint_edits(documents(odd_rows() + repeated)).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in out] == [i for i, _ in rows]
    errors, seen = [], {}
    for at, (r, (_, text)) in enumerate(zip(out, rows, strict=True)):
        following = rows[(at + 1) % len(rows)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert seen.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        errors += [r["near_edited"] - likeness(text, edited), r["near_next"] - likeness(text, following)]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.09
    assert fingerprints.fingerprint_edits(documents([])).count() == 0


def test_blocks_find_each_successor_and_wrap_around(documents):
    rows = [(None, "no key")] + [(i * i, prose(i, 3)) for i in range(50)]
    placed = fingerprints.with_successors(documents(rows), "doc_id", "text", block_bytes=100).collect()
    blocks: dict[int, list] = {}
    for r in placed:
        blocks.setdefault(r["block"], []).append((r["guest"], -1 if r["doc_id"] is None else r["doc_id"]))
    assert len(blocks) > 3
    following = {a: b for held in blocks.values() for (_, a), (_, b) in zip(sorted(held), sorted(held)[1:], strict=False)}
    keys = [-1] + [i * i for i in range(50)]
    assert following == dict(zip(keys, keys[1:] + keys[:1], strict=True))


def runs(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def test_leaks_are_those_of_a_brute_force_search(spark, documents):
    items = {i: prose(1000 + i, 12 + 5 * i) for i in range(8)} | {8: "one two three", 9: None, 10: "", 11: prose(1000, 12)}
    changed = items[7].split()
    changed[20] = "changed"
    rows = odd_rows() + [
        (20, f"{prose(20, 60)} {items[2].upper()}\n{prose(21, 9)}"),
        (21, items[0]),
        (22, f"{prose(22, 30)} {' '.join(changed)} {items[3]} {items[3]}"),
        (23, " ".join(items[5].split()[:14]) + " " + prose(23, 50)),
        (24, "One two THREE"),
        (25, "one two three four"),
    ]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    out = decontamination.find_leaks(documents(rows), benchmark).collect()
    want = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        for item_id, item in items.items():
            target = (item or "").lower().split()
            if not target or doc_id == 7 or (len(target) < 5 and words != target):
                continue
            for start in range(max(len(words) - len(target), 0) + 1):
                a, b = runs(words[start : start + len(target)]), runs(target)
                alike = sum((a & b).values()) / sum((a | b).values())
                if alike >= 0.8 and alike > want.get((doc_id, item_id), (0, 0))[0]:
                    want[doc_id, item_id] = (alike, start)
    got = {(r["doc_id"], r["item_id"]): (r["similarity"], r["first_word"]) for r in out}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert decontamination.find_leaks(documents(rows), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(documents([]), benchmark).count() == 0


def test_quotes_that_lack_an_items_first_or_last_words_are_found(spark, documents):
    items = [(i, prose(2000 + i, 40)) for i in range(60)]
    # 32 of 36 runs are left, and the window has 4 others: a similarity of exactly 0.8.
    cut = {i: item.split()[4:] for i, item in items} | {100 + i: item.split()[:-4] for i, item in items}
    rows = [(i, " ".join([prose(3000 + i, 30), *words, prose(4000 + i, 30)])) for i, words in cut.items()]
    out = decontamination.find_leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in out} == {(i, i % 100) for i in cut}
    assert {r["similarity"] for r in out} == {0.8}


def test_quotes_in_another_order_are_found(spark, documents):
    items = [(i, prose(5000 + i, 60)) for i in range(20)]
    swapped = {i: item.split()[30:] + item.split()[:30] for i, item in items}
    rows = [(i, " ".join([prose(6000 + i, 50), *words, prose(7000 + i, 50)])) for i, words in swapped.items()]
    out = decontamination.find_leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    # 52 of 56 runs are left, and 4 lie across the new seam.
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in out} == {(i, i, 50) for i in swapped}
    assert {r["similarity"] for r in out} == {52 / 60}


def test_licence_places_and_labels(documents):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = odd_rows() + [
        (20, f"{notice} MIT-License; cc/BY cc byé {notice}"),
        (21, "Released under the GNU General Public License, version 3"),
        (22, "SPDX-License-Identifier: Apache-2.0"),
        (23, "mit licenses and a cc. By the way, the permit license"),
        (24, "Available under CC BY-NC-SA 4.0 or the BSD license"),
    ]
    out = {r["doc_id"]: r for r in licenses.scan(documents(rows)).collect()}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (i, label)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        r = out[doc_id]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
    assert out[20]["labels"] == "apache,apache-2.0,cc-by,mit"
    assert out[21]["labels"] == "gpl,gpl-3.0"
    assert (out[22]["labels"], out[22]["score"]) == ("apache-2.0", 1.0)
    # The longer notice hides the plain name inside it.
    assert out[24]["labels"] == "bsd,cc-by,cc-by-nc-sa"
    assert (out[1]["labels"], out[1]["score"]) == ("", 0.0)
    assert licenses.scan(documents([])).count() == 0


MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so"""
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution."""
NOTICES = [
    ("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\""),
    ("agpl-3.0", "// SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("agpl-3.0", "it under the terms of the GNU Affero General Public License as published by\n# the Free Software Foundation, either version 3 of the License"),
    ("apache-1.1", "SPDX-License-Identifier: Apache-1.1"),
    ("apache-2.0", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license"),
    ("artistic", "the Copyright Holder maintains some semblance of artistic control over the development of the package"),
    ("artistic-2.0", "This license establishes the terms under which a given free software Package may be copied, modified, distributed, and/or redistributed."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("bsd-2-clause", BSD_TERMS + "\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"),
    ("bsd-3-clause", BSD_TERMS + "\n * Neither the name of the copyright holder nor the names of its contributors may be used"),
    ("bsd-4-clause", BSD_TERMS + "\n3. All advertising materials mentioning features or use of this software must display"),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("bsl-1.0", "SPDX-License-Identifier: BSL-1.0"),
    ("cc-attribution", "You must give appropriate credit, provide a link to the license, and indicate if changes were made."),
    ("cc-by-4.0", "see https://creativecommons.org/licenses/by/4.0/"),
    ("cc-by-sa-4.0", "see https://creativecommons.org/licenses/by-sa/4.0/"),
    ("cc0-1.0", "The person who associated a work with this deed has dedicated the work to the public domain"),
    ("cddl-1.0", "subject to the terms of the Common Development and Distribution License"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("epl-2.0", "SPDX-License-Identifier: EPL-2.0"),
    ("eupl-1.2", "Licensed under the EUPL v1.2"),
    ("gfdl", 'The purpose of this License is to make a manual, textbook, or other functional and useful document "free"'),
    ("gpl,gpl-2.0", "it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License"),
    ("gpl-3.0", "This program is free software under the GPLv3."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("isc", "SPDX-License-Identifier: ISC"),
    ("lgpl-2.1", "SPDX-License-Identifier: LGPL-2.1-only"),
    ("lgpl-2.1", "You may use it under LGPLv2.1."),
    ("gpl,lgpl-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", MIT_GRANT + ", subject to the following conditions:"),
    ("mit-0", MIT_GRANT + '.\n\nTHE SOFTWARE IS PROVIDED "AS IS"'),
    ("apache-2.0,mit", "SPDX-License-Identifier: Apache-2.0 OR MIT"),
    ("mpl-1.1", "are subject to the Mozilla Public License Version 1.1"),
    ("mpl-2.0", "If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("mpl-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("ms-pl", "This license governs use of the accompanying software. If you use the software, you accept this license."),
    ("ofl-1.1", "The goals of the Open Font License (OFL) are to stimulate worldwide development of collaborative font projects"),
    ("python-2.0", "PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license to reproduce"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("zlib", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software."),
    ("", "Er kam mit dem Hund or mit der Katze, and mit 2 Kindern. The general idea of a font is redistribution."),
]


def test_each_licence_is_known_by_identifier_short_name_or_wording(documents):
    out = {r["doc_id"]: r for r in licenses.scan(documents([(i, text) for i, (_, text) in enumerate(NOTICES)])).collect()}
    assert [(out[i]["labels"], text) for i, (_, text) in enumerate(NOTICES)] == NOTICES
    assert all((out[i]["score"] > 0) == (label != "") for i, (label, _) in enumerate(NOTICES))
