"""Find licences by their sentences.

Texts are normalised and searched for known licence sentences, wherever their
lines break; the identifiers found, in order, are matched against licence rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = {"gpl": "general public license", "lgpl": "lesser general public license", "agpl": "affero general public license"}
_CC = {
    "by": "attribution",
    "by-sa": "attribution sharealike",
    "by-nc": "attribution noncommercial",
    "by-nd": "attribution noderivatives",
    "by-nc-sa": "attribution noncommercial sharealike",
    "by-nc-nd": "attribution noncommercial noderivatives",
}
#: GNU licences by kind and version, with the date in the title of their texts.
_GNU_TITLES = {
    ("gpl", "2"): "june 1991",
    ("gpl", "3"): "29 june 2007",
    ("lgpl", "2.1"): "february 1999",
    ("lgpl", "3"): "29 june 2007",
    ("agpl", "3"): "19 november 2007",
}
_LATER = ["or later", "or any later version", "or at your option any later version"]


def _versions(names: list[str], version: str) -> list[str]:
    """Ways to write a licence's name with its version, in normal form."""
    v = version.replace(".", " ")
    forms = [f"{name} {mark}{v}" for name in names for mark in ("", "v", "v ", "version ")]
    return forms + [f"{form} license" for form in forms] + [f"{name}v{v}" for name in names]


def _notices() -> dict[str, tuple[str, list[str]]]:
    """Licences and the names that notices give them, by sentence identifier."""
    found = {
        "mit-notice": ("MIT", ["mit license", "mit", "expat license"]),
        "isc-notice": ("ISC", ["isc license", "isc"]),
        "apache2-notice": ("Apache-2.0", [n for v in ("2.0", "2") for n in _versions(["apache license", "apache software license", "apache"], v)]),
        "mpl2-notice": ("MPL-2.0", [n for v in ("2.0", "2") for n in _versions(["mozilla public license", "mpl"], v)]),
        "cc0-notice": ("CC0-1.0", ["cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero v1 0 universal"]),
    }
    for clauses, words in ((2, ["2", "two", "simplified"]), (3, ["3", "three", "new", "modified", "revised"])):
        names = [f"bsd {clauses} clause", f"bsd {clauses} clause license"]
        names += [f"{w} clause bsd license" if w in ("2", "3", "two", "three") else f"{w} bsd license" for w in words]
        found[f"bsd{clauses}-notice"] = (f"BSD-{clauses}-Clause", names)
    for kind, words in _CC.items():
        for version in ("3.0", "4.0"):
            names = [f"cc {kind.replace('-', ' ')}", f"creative commons {words}"]
            key = f"cc-{kind}{version[0]}-notice"
            found[key] = (f"CC-{kind.upper()}-{version}", [f"{n}{i}" for n in _versions(names, version) for i in ("", " international license")])
    for kind, version in _GNU_TITLES:
        names = [f"gnu {_GNU[kind]}", f"gnu {kind}", kind, _GNU[kind]]
        forms = [n for v in {version, f"{version[0]}.0" if len(version) == 1 else version} for n in _versions(names, v)]
        forms += [f"version {version.replace('.', ' ')} of the {name}" for name in names]
        licence = f"{kind.upper()}-{version if '.' in version else version + '.0'}"
        found[f"{kind}{version}-notice"] = (f"{licence}-only", [f"{n}{only}" for n in forms for only in ("", " only")])
        found[f"{kind}{version}-later-notice"] = (f"{licence}-or-later", [f"{n} {later}" for n in forms for later in _LATER])
    return found


def _gnu_sentences() -> dict[str, tuple[str | None, list[str]]]:
    """Grants and titles of the GNU licences, by sentence identifier.  The
    sample notices at the end of the licence texts grant nothing."""
    found = {}
    for (kind, version), date in _GNU_TITLES.items():
        v = version.replace(".", " ")
        licence = f"{kind.upper()}-{version if '.' in version else version + '.0'}"
        use = f"redistribute it and or modify it under the terms of the gnu {_GNU[kind]}"
        free = f"{use} as published by the free software foundation"
        later = f"{free} either version {v} of the license or at your option any later version"
        samples = [f"name of author this {what} is free software you can {later}" for what in ("program", "library")]
        found[f"{kind}{version}-sample"] = (None, samples)
        found[f"{kind}{version}-free"] = (f"{licence}-or-later", [later])
        only = [f"{free} version {v} of the license", f"{free} version {v}", f"{use} version {v} as published by the free software foundation"]
        found[f"{kind}{version}-only"] = (f"{licence}-only", only)
        found[f"{kind}{version}-title"] = (f"{licence}-only", [f"gnu {_GNU[kind]} version {v} {date}"])
    return found


NOTICES = _notices()
GNU_SENTENCES = _gnu_sentences()

#: Known sentences of licence texts and notices, in normal form, by identifier.
SENTENCES = {
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "mit-keep": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software"
    ],
    "apache2-use": ["you may not use this file except in compliance with the license"],
    "gpl-no-warranty": [
        "this program is distributed in the hope that it will be useful but without any warranty without even the "
        "implied warranty of merchantability or fitness for a particular purpose"
    ],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ],
    "bsd-source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer"
    ],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution"
    ],
    "bsd-names": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
        "the name of the copyright holder may not be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ],
    "bsd-advertising": [
        "all advertising materials mentioning features or use of this software must display the following acknowledgement"
    ],
    "isc-grant": [
        f"permission to use copy modify and {distribute} this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
        for distribute in ("or distribute", "distribute")
    ],
    "apache2-title": ["apache license version 2 0 january 2004"],
    "mpl2-subject": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    **{name: sentences for name, (_, sentences) in GNU_SENTENCES.items()},
    **{name: [f"licensed under {title}" for title in titles] for name, (_, titles) in NOTICES.items()},
}

#: Licences and the sentences that make them, in order; others may stand between.
#: A rule that holds another rule's sentences comes before it.
RULES = [
    ("MIT", ["mit-grant", "mit-keep"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache2-title"]),
    ("MPL-2.0", ["mpl2-subject"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    *((licence, [name]) for name, (licence, _) in (GNU_SENTENCES | NOTICES).items() if licence),
]

#: Every known sentence holds one of these words.
CUE = r"(?i)licen[sc]e|permission|copyright|redistribut|warranty|advertising|(released|distributed|available|published|provided)\s"

#: What is written in many ways, and its normal form: first in the text itself, then among its bare words.
RAW_FORMS = [(r"(?im)(?:^\W*licen[sc]e|spdx-license-identifier)\s*:\s*", " licensed under "), (r"(?<=\d)\+", " or later ")]
WORD_FORMS = [
    (" licence(?= )", " license"),
    (
        "(?<! with a work) (?:licensed|released|distributed|available|published|provided)(?: [^ ]+){0,2}? under (?:either of )?(?:the )?"
        "(?:terms (?:and conditions )?of )?(?:the |an? )?",
        " licensed under ",
    ),
    (" neither the names? of (?:[^ ]+ ){1,15}?nor the names? of (?:its|their|the|any) contributors", " neither the name of the copyright holder nor the names of its contributors"),
    (" the names? of (?:[^ ]+ ){1,15}?may not be used to endorse", " the name of the copyright holder may not be used to endorse"),
]


def _sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences in a text, by their place in it."""
    known = {sentence: name for name, sentences in SENTENCES.items() for sentence in sentences}
    names = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    for pattern, form in RAW_FORMS:
        text = F.regexp_replace(text, pattern, form)
    normal = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for pattern, form in WORD_FORMS:
        normal = F.regexp_replace(normal, pattern, form)
    ends = {}  # by the first two words, so that few sentences are tried at a place
    for sentence in sorted(known, key=len, reverse=True):
        start = " ".join(sentence.split()[:2])
        ends.setdefault(start, []).append(sentence.removeprefix(start))
    any_known = "|".join(f"{start}(?:{'|'.join(rest)})" for start, rest in ends.items())
    found = F.regexp_extract_all(normal, F.lit(rf"(?<! not| no longer| with a work) ({any_known})(?= )"), F.lit(1))
    return F.transform(found, lambda sentence: F.element_at(names, sentence))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, licences, sentences`` for every row of ``docs``.

    ``sentences`` lists the known sentences in text order.  Case, punctuation
    and line breaks do not matter.  Texts without a licence, NULL and empty
    ones have empty lists.
    """
    text = F.col("text")
    none = F.array().cast("array<string>")
    ids = docs.select("doc_id", F.when(text.rlike(CUE), _sentence_ids(text)).otherwise(none).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    matches, seen = [], []
    for licence, rule in RULES:
        held = sequence.rlike(".*".join(f" {name} " for name in rule))
        for longer, other in seen:
            if set(rule) < set(other):
                held = held & ~longer
        seen.append((held, rule))
        matches.append(F.when(held, F.lit(licence)))
    licences = F.when(F.size("sentences") > 0, F.array_distinct(F.array_compact(F.array(*matches)))).otherwise(none)
    return ids.select("doc_id", licences.alias("licences"), "sentences")


#: Notices that fill a line of their own, with the licence that each grants.
NOTICE_LINES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}


def licence_lines(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, line, licence`` for every line (counted from 1) that is one of the
    ``notices`` and nothing else.  Case and white space around it do not matter.
    NULL texts have no lines."""
    known = {notice.lower(): licence for notice, licence in (NOTICE_LINES if notices is None else notices).items()}
    table = F.create_map(*[F.lit(text) for pair in known.items() for text in pair])
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "content"))
    notice = F.lower(F.btrim("content", F.lit(" \t\r\f\v")))
    found = lines.select("doc_id", (F.col("at") + 1).cast("long").alias("line"), table[notice].alias("licence"))
    return found.where("licence IS NOT NULL")
