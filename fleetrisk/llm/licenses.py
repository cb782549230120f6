"""Licence scan: ordered signature rules over normalised words, in built-in expressions only."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases whose every place is reported, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Rules are (label, keyword, pattern of words). A text without the keyword is not searched.
# A licence's full names, and short names that mean nothing else.
NAMES = [
    ("agpl-3.0", "affero", "(?:gnu )?affero general public licen[cs]e(?: version)? (?:v ?)?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl(?: version)? (?:v ?)?3(?: 0)?(?: only| or later)?"),
    ("agpl-3.0", "agplv3", "(?:gnu )?agplv3"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache-1.1", "apache", "apache(?: software)? licen[cs]e(?: version)? (?:v ?)?1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: licen[cs]e)?(?: version)? (?:v ?)?2(?: 0)?"),
    ("apache-2.0", "asl", "asl (?:v ?)?2(?: 0)?"),
    ("artistic-2.0", "artistic", "(?:the )?artistic licen[cs]e(?: version)? (?:v ?)?2(?: 0)?"),
    ("artistic", "artistic", "(?:the )?artistic licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd(?: licen[cs]e)?|bsd 2 clause(?: licen[cs]e)?|simplified bsd licen[cs]e"),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd(?: licen[cs]e)?|bsd 3 clause(?: licen[cs]e)?|new bsd licen[cs]e"),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e"),
    ("bsl-1.0", "boost", "boost software licen[cs]e(?: version)?(?: (?:v ?)?1 0)?"),
    ("cc-by-3.0", "cc", "cc by(?: version)? 3 0"),
    ("cc-by-4.0", "cc", "cc by(?: version)? 4 0"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [34] 0)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [34] 0)?"),
    ("cc-by-nd", "cc", "cc by nd(?: [34] 0)?"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-attribution", "commons", "creative commons attribution(?: [1-4] 0)?(?: international| unported)?(?: licen[cs]e)?"),
    ("cc-attribution-nc", "commons", "creative commons attribution non ?commercial(?: [1-4] 0)?(?: licen[cs]e)?"),
    ("cc-attribution-sa", "commons", "creative commons attribution share ?alike(?: [1-4] 0)?(?: licen[cs]e)?"),
    ("cddl-1.0", "cddl", "cddl(?: version)?(?: (?:v ?)?1 0)?"),
    ("cddl-1.0", "development", "common development and distribution licen[cs]e(?: version)?(?: (?:v ?)?1 0)?"),
    ("epl-1.0", "eclipse", "eclipse public licen[cs]e(?: version)?(?: (?:v ?)?1 0)?"),
    ("epl-2.0", "eclipse", "eclipse public licen[cs]e(?: version)? (?:v ?)?2(?: 0)?"),
    ("eupl-1.2", "eupl", "eupl(?: version)?(?: (?:v ?)?1 2)?"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?: version)?(?: (?:v ?)?1 2)?"),
    ("gfdl", "documentation", "gnu free documentation licen[cs]e(?: version 1 [1-3])?"),
    ("gpl-2.0", "general", "(?:gnu )?general public licen[cs]e(?: version)? (?:v ?)?2(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public licen[cs]e(?: version)? (?:v ?)?3(?: 0)?"),
    ("gpl-2.0", "general", "version 2 of the gnu general public licen[cs]e"),
    ("gpl-3.0", "general", "version 3 of the gnu general public licen[cs]e"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: version)? (?:v ?)?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: version)? (?:v ?)?3(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("isc", "isc", "isc licen[cs]e"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version)? (?:v ?)?2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version)? (?:v ?)?3(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version)? (?:v ?)?2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl(?: version)? (?:v ?)?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "(?:gnu )?lgplv3"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("mit", "mit", "(?:the )?mit(?: x11)? licen[cs]e"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e(?: version)? (?:v ?)?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e(?: version)?(?: (?:v ?)?2 0)?"),
    ("mpl-1.1", "mpl", "mpl(?: version)? (?:v ?)?1 1"),
    ("mpl-2.0", "mpl", "mpl(?: version)? (?:v ?)?2(?: 0)?"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ofl-1.1", "sil", "sil open font licen[cs]e(?: version)?(?: (?:v ?)?1 1)?"),
    ("python-2.0", "python", "python software foundation licen[cs]e(?: version 2)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
]

# SPDX identifiers. Some are everyday words, so they count only where a licence is being named.
IDENTIFIERS = [
    ("0bsd", "0bsd", "0bsd"),
    ("agpl-3.0", "agpl", "agpl 3 0(?: only| or later)?"),
    ("apache-1.1", "apache", "apache 1 1"),
    ("apache-2.0", "apache", "apache 2 0"),
    ("artistic", "artistic", "artistic 1 0(?: perl| cl8)?"),
    ("artistic-2.0", "artistic", "artistic 2 0"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "bsd 4 clause"),
    ("bsl-1.0", "bsl", "bsl 1 0"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    ("cc-by-nc-nd", "cc", "cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc", "cc by nc sa [1-4] [05]"),
    ("cc-by-nd", "cc", "cc by nd [1-4] [05]"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc0-1.0", "cc0", "cc0 1 0"),
    ("cddl-1.0", "cddl", "cddl 1 0"),
    ("epl-1.0", "epl", "epl 1 0"),
    ("epl-2.0", "epl", "epl 2 0"),
    ("eupl-1.2", "eupl", "eupl 1 2"),
    ("gfdl", "gfdl", "gfdl 1 [1-3](?: only| or later)?"),
    ("gpl-2.0", "gpl", "gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "gpl", "gpl 3 0(?: only| or later)?"),
    ("isc", "isc", "isc"),
    ("lgpl-2.1", "lgpl", "lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", "lgpl 3 0(?: only| or later)?"),
    ("mit", "mit", "mit"),
    ("mit-0", "mit", "mit 0"),
    ("mpl-1.1", "mpl", "mpl 1 1"),
    ("mpl-2.0", "mpl", "mpl 2 0"),
    ("ms-pl", "ms", "ms pl"),
    ("ofl-1.1", "ofl", "ofl 1 1"),
    ("python-2.0", "python", "python 2 0"),
    ("python-2.0", "psf", "psf 2 0"),
    ("unlicense", "unlicense", "unlicense"),
    ("zlib", "zlib", "zlib"),
]

# Sentences of the licences themselves and of the notices that they ask for. Where licences begin
# alike, the pattern runs on to what sets them apart, and the longest match counts.
BSD_GRANT = "redistribution and use in source and binary forms"
MIT_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
ISC_GRANT = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
CC_CREDIT = "you must give appropriate credit provide a link to the licen[cs]e and indicate if changes were made"
PUBLISHED = "as published by the free software foundation(?: either)? version"
SENTENCES = [
    ("0bsd", "fee", f"{ISC_GRANT} the software is provided"),
    ("agpl-3.0", "affero", f"gnu affero general public license {PUBLISHED} 3"),
    ("agpl-3.0", "affero", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("apache-1.1", "redistribution", f"{BSD_GRANT}(?: [^ ]++){{20,120}}? the end user documentation included with the redistribution"),
    ("apache-2.0", "irrevocable", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("artistic", "semblance", "the copyright holder maintains some semblance of artistic control"),
    ("artistic-2.0", "redistributed", "the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("bsd", "redistribution", f"{BSD_GRANT} with or without modification are permitted"),
    ("bsd-2-clause", "redistribution", f"{BSD_GRANT}(?: [^ ]++){{20,90}}? provided with the distribution this software is provided"),
    ("bsd-3-clause", "redistribution", f"{BSD_GRANT}(?: [^ ]++){{20,120}}? provided with the distribution(?: [^ ]++)? neither the names?"),
    ("bsd-4-clause", "redistribution", f"{BSD_GRANT}(?: [^ ]++){{20,120}}? all advertising materials mentioning features or use of this software"),
    ("bsl-1.0", "accompanying", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("cc-attribution", "credit", CC_CREDIT),
    ("cc-attribution-nc", "credit", f"{CC_CREDIT}(?: [^ ]++){{0,60}}? you may not use the material for commercial purposes"),
    ("cc-attribution-sa", "credit", f"{CC_CREDIT}(?: [^ ]++){{0,60}}? you must distribute your contributions under the same licen[cs]e as the original"),
    ("cc-by-3.0", "creativecommons", "creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "creativecommons", "creativecommons org licenses by 4 0"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1-3] [05]"),
    ("cc-by-nc-4.0", "creativecommons", "creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [12] [05]"),
    ("cc-by-sa-3.0", "creativecommons", "creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", "creativecommons", "creativecommons org licenses by sa 4 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc0-1.0", "deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cddl-1.0", "developer", "third party intellectual property claims the initial developer hereby grants you a world wide royalty free"),
    ("epl-2.0", "eclipse", "eclipse public license(?: [^ ]++){100,900}? secondary license means either the gnu general public license"),
    ("gfdl", "textbook", "the purpose of this license is to make a manual textbook or other functional and useful document free"),
    ("gpl-2.0", "general", f"gnu general public license {PUBLISHED} 2"),
    ("gpl-2.0", "general", "designed to take away your freedom to share and change it by contrast the gnu general public license is intended"),
    ("gpl-3.0", "general", f"gnu general public license {PUBLISHED} 3"),
    ("gpl-3.0", "general", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("isc", "fee", f"{ISC_GRANT} provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl-2.1", "lesser", f"gnu lesser general public license {PUBLISHED} 2 1"),
    ("lgpl-2.1", "lesser", "the lesser general public license applies to some specially designated software packages"),
    ("lgpl-3.0", "lesser", f"gnu lesser general public license {PUBLISHED} 3"),
    ("lgpl-3.0", "lesser", "gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("mit", "obtaining", MIT_GRANT),
    ("mit-0", "obtaining", f"{MIT_GRANT}(?: [^ ]++){{20,50}}? to whom the software is furnished to do so the software is provided"),
    ("mpl-1.1", "developer", "the initial developer hereby grants you a world wide royalty free non exclusive license subject to third party"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("ms-pl", "accompanying", "this license governs use of the accompanying software if you use the software you accept this license"),
    ("ofl-1.1", "font", "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects"),
    ("python-2.0", "psf", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
]

# What may stand before a name, and how sure that makes a notice.
TERMS = "(?:an? |the )?(?:terms of (?:the )?)?"
LEADS = {
    f"(?:licen[cs]ed|released|distributed) under {TERMS}": 0.95,
    f"available under {TERMS}": 0.9,
    f"(?:subject to|governed by) {TERMS}": 0.85,
}
# An identifier follows the SPDX tag at once, or other identifiers and an "and" or "or".
TAGGED = "(?<= spdx licen[cs]e identifier (?:[a-z0-9 ]{{2,80}} (?:and|or) )?(?:{0}))"

LETTERS_OR_DIGITS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
START, END = "\u0001", "\u0002"  # control characters never occur between normalised words


def _rules() -> list[dict]:
    """All rules, the surer first; of two that match in the same place, the earlier counts."""
    rules = [(label, keyword, f"(?:{name})(?= ){TAGGED.format(name)}", 1.0) for label, keyword, name in IDENTIFIERS]
    rules += [(*sentence, 0.95) for sentence in SENTENCES]
    for lead, sure in LEADS.items():
        rules += [(label, keyword, f"{lead}(?:{name})", sure) for label, keyword, name in NAMES + IDENTIFIERS]
    rules += [(label, keyword, f"licen[cs]e (?:{name})", 0.8) for label, keyword, name in IDENTIFIERS]
    rules += [(*name, 0.6) for name in NAMES]
    return [
        {"rank": rank, "keyword": keyword, "pattern": f"(?<= )(?:{pattern})(?= )", "label": label, "sure": sure}
        for rank, (label, keyword, pattern, sure) in enumerate(rules)
    ]


def _as_column(rules: list[dict]) -> Column:
    return F.from_json(
        F.lit(json.dumps(rules)),
        "array<struct<rank int, keyword string, pattern string, label string, sure double>>",
    )


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _marked(words: Column, rule: Column) -> Column:
    """A rule and the words of the text, with a mark before and after each match."""
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(f"{START}$0{END}")), " ")
    return F.struct(rule.alias("rule"), marked.alias("marked"))


def _hits(marked_rule: Column) -> Column:
    """Where one rule matches: its first and last word."""
    rule, marked = marked_rule["rule"], marked_rule["marked"]
    places = F.sequence(F.lit(0), F.size(marked) - 1)
    starts = F.filter(places, lambda i: F.startswith(marked[i], F.lit(START)))
    ends = F.filter(places, lambda i: F.endswith(marked[i], F.lit(END)))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"),
            (-end).alias("before_end"),
            rule["rank"].alias("rank"),
            rule["label"].alias("label"),
            rule["sure"].alias("sure"),
        ),
    )


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the licence notices that its text holds.

    Words are runs of letters and digits, lower-cased. ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` tell of the places of the four base phrases.
    ``labels`` adds what the signature rules find. A rule runs only on texts that have
    its keyword. Of overlapping detections, one that lies within another is dropped;
    of two in the same place, the earlier rule stays. ``score`` is that of the surest
    detection left, 0.5 if only base phrases are found, and 0 without any.

    A null text counts as empty. Each row is scanned on its own, without a shuffle, so
    repeated rows give repeated results.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    signatures = _rules()
    keywords = sorted({rule["keyword"] for rule in signatures} | {p.split()[0] for p in PHRASES})
    lowered = docs.select(
        F.col(key).alias("doc_id"),
        F.regexp_count(content, F.lit(LETTERS_OR_DIGITS)).cast("long").alias("n_words"),
        F.lower(content).alias("lowered"),
    )
    hinted = F.lit(False)
    for word in keywords:
        hinted = hinted | F.contains("lowered", F.lit(word))
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace("lowered", BETWEEN_WORDS, " ")), F.lit(" "))
    # Without a keyword there is nothing to find, and the words are not needed.
    words = lowered.select("doc_id", "n_words", F.when(hinted, spaced).otherwise(F.lit(" ")).alias("words"))

    firsts, lasts, counts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        parts = F.split("words", f"(?<= ){phrase}(?= )", -1)
        there = F.contains("words", F.lit(f" {phrase} "))
        counts.append(F.when(there, F.size(parts) - 1).otherwise(0))
        firsts.append(F.when(there, _spaces(parts[0]) - 1))
        lasts.append(F.when(there, F.col("n_words") - _spaces(F.element_at(parts, -1)) - phrase.count(" ")))
        labels.append(F.when(there, F.lit(label)))
    found = F.filter(
        F.array(*map(F.lit, keywords)), lambda word: F.contains("words", F.concat(F.lit(" "), word, F.lit(" ")))
    )
    based = words.select(
        "doc_id",
        "n_words",
        "words",
        sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base"),
        found.alias("found"),
    )
    rules = F.filter(
        _as_column(signatures),
        lambda rule: F.array_contains(F.col("found"), rule["keyword"]) & F.rlike(F.col("words"), rule["pattern"]),
    )
    marked = F.transform(rules, lambda rule: _marked(F.col("words"), rule))
    hits = F.array_sort(F.flatten(F.transform(marked, _hits)))
    # Sorted by start, the longest first: a hit lies within an earlier one if it does not end later.
    kept = F.aggregate(
        "hits",
        F.struct(
            F.lit(-1).alias("end"), F.lit(0.0).alias("sure"), F.array().cast("array<string>").alias("labels")
        ),
        lambda kept, hit: F.when(-hit["before_end"] <= kept["end"], kept).otherwise(
            F.struct(
                (-hit["before_end"]).alias("end"),
                F.greatest(kept["sure"], hit["sure"]).alias("sure"),
                F.array_union(kept["labels"], F.array(hit["label"])).alias("labels"),
            )
        ),
    )
    scanned = based.withColumn("hits", F.when(F.size("found") > 0, hits).otherwise(F.array())).withColumn("kept", kept)
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "kept.labels")), ",").alias("labels"),
        F.greatest("kept.sure", F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
