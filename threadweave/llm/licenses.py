"""Licence notices in texts, recognised by their sentences.

A text is cut into sentences, each sentence is normalised and looked up among the
sentences that licences are known by, and the sequence of identifiers is compared
with the licence rules in order. Sentences may be wrapped over several lines, and a
known sentence may have a gap where notices put names of their own.

``SPDX-License-Identifier`` tags are read as expressions: each licence that one names
is reported.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licences that a short identifier in a source file's head may name.
SHORT_NAMES = ["MIT", "MIT-0", "Apache-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later",
               "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only",
               "AGPL-3.0-or-later", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "ISC", "MPL-2.0", "EPL-2.0",
               "BSL-1.0", "Zlib", "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0"]
# Short identifiers of the GNU licences as they were written earlier: "GPL-2.0" and "GPL-2.0+".
OLD_NAMES = {name.replace(ending, old): name for name in SHORT_NAMES
             for ending, old in (("-only", ""), ("-or-later", "+")) if name.endswith(ending)}

# GNU licences: short name, full name, version and the date in the head of the full text.
GNU = [("GPL-2.0", "General Public License", "2", "June 1991"),
       ("GPL-3.0", "General Public License", "3", "29 June 2007"),
       ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
       ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
       ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007")]


def _gnu_sentences() -> dict[str, str]:
    """Notices for any later version (``later``) and for one version (``only``), and the head of the text."""
    found = {}
    for short, name, version, date in GNU:
        terms = f"you can redistribute it and/or modify it under the terms of the GNU {name}"
        by = "as published by the Free Software Foundation"
        found |= {f"{short}-later": f"{terms} {by}, either version {version} of the License, or (at your option) any "
                                    "later version.",
                  f"{short}-only": f"{terms} {by}; version {version} of the License.",
                  f"{short}-only-short": f"{terms} {by}; version {version}.",
                  f"{short}-only-first": f"{terms}, version {version}, {by}.",
                  f"{short}-text": f"GNU {name}, Version {version}, {date}"}
    return found


# Sentences of public licences and of usual notices, by identifier. A star stands for
# up to twelve words.
SENTENCES = {
    "mit-title": "The MIT License",
    "mit-short-title": "MIT License",
    "mit-release": "Released under the MIT License.",
    "mit-notice": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-named-notice": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-text": "Apache License, Version 2.0, January 2004",
    "gpl-3-work": "This work is licensed under the GNU General Public License, version 3.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the "
                       "following acknowledgement:",
    "bsd-names": "Neither the name of * may be used to endorse or promote products derived from this software without "
                 "specific prior written permission.",
    "bsd-plain-names": "Neither * nor the names of * may be used to endorse or promote products derived from this "
                       "software without specific prior written permission.",
    "bsd-no-name": "The name of * may not be used to endorse or promote products derived from this software without "
                   "specific prior written permission.",
    "bsd-no-names": "The names of * may not be used to endorse or promote products derived from this software without "
                    "specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    **_gnu_sentences(),
}

_BSD = ["bsd-grant", "bsd-source", "bsd-binary"]
_BSD_NAMES = ["bsd-names", "bsd-plain-names", "bsd-no-name", "bsd-no-names"]

# Licence rules in the order in which they are tried at each sentence.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-title"]),
    ("MIT", ["mit-short-title"]),
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache-named-notice", "apache-use", "apache-copy"]),
    ("Apache-2.0", ["apache-named-notice"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-text"]),
    ("GPL-3.0", ["gpl-3-work"]),
    *((f"{short}-or-later", [f"{short}-later"]) for short, *_ in GNU),
    *((f"{short}-only", [f"{short}-{form}"]) for short, *_ in GNU for form in ("only", "only-short", "only-first")),
    *((short, [f"{short}-text"]) for short, *_ in GNU),
    *(("BSD-4-Clause", [*_BSD, "bsd-advertising", names]) for names in _BSD_NAMES),
    ("BSD-4-Clause", [*_BSD, "bsd-advertising"]),
    *(("BSD-3-Clause", [*_BSD, names]) for names in _BSD_NAMES),
    ("BSD-2-Clause", _BSD),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    *((name, [name]) for name in SHORT_NAMES),
]

_BREAK = re.compile(r"\n|(?<=[.!?:;])\s")
_WORD = re.compile(r"[^\W_]+")
_TAG = re.compile(r"SPDX-License-Identifier:", re.IGNORECASE)
_TERM = re.compile(r"[\w.+-]*[\w+]")
_SHORT = {name.lower(): name for name in SHORT_NAMES} | {old.lower(): name for old, name in OLD_NAMES.items()}
GAP, GAP_WORDS, END = "*", 12, ""


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def expression_names(expression: str) -> list[str]:
    """Known licences that a short-identifier expression names, such as
    ``(MIT OR Apache-2.0) AND ISC``. It ends where no operator follows."""
    terms = _TERM.findall(expression)
    names = []
    for at in range(0, len(terms), 2):
        if at == 0 or terms[at - 1] != "WITH":  # WITH names an exception
            names.append(_SHORT.get(terms[at].lower()))
        if terms[at + 1:at + 2] not in (["AND"], ["OR"], ["WITH"]):
            break
    return [name for name in names if name]


class LicenceRules:
    """Known sentences and the rules over their identifiers.

    Case, punctuation and white space do not tell sentences apart, so each sequence
    of words has one identifier; a second one is refused."""

    def __init__(self, sentences: dict[str, str], rules: list[tuple[str, list[str]]]):
        self.rules = rules
        self.start: dict = {}  # a tree: the next word, or a gap, leads on; END has the identifier
        for name, sentence in sentences.items():
            node = self.start
            for word in re.findall(r"[^\W_]+|\*", sentence.lower()):
                node = node.setdefault(word, {})
            if node.setdefault(END, name) != name:
                raise ValueError(f"{name} and {node[END]} are the same sentence")

    def _longest(self, pieces: list[str], at: int) -> tuple[int, str] | None:
        """The longest known sentence that begins with a piece: the piece after it, and its identifier."""
        # Places in the tree, each with the number of words that the gap before it may still take.
        places, match = [(self.start, 0)], None
        for end in range(at, len(pieces)):
            for word in _words(pieces[end]):
                after = []
                for node, left in places:
                    if word in node:
                        after.append((node[word], 0))
                        if GAP in node[word]:
                            after.append((node[word][GAP], GAP_WORDS))
                    if left:
                        after.append((node, left - 1))
                places = after
                if not places:
                    return match
            names = [node[END] for node, _ in places if END in node]
            if names:
                match = end + 1, names[0]
        return match

    def sentence_ids(self, text: str) -> list[tuple[int, str]]:
        """(number of the piece of text, identifier) of every known sentence. A licence
        named by a tag has its short name as identifier."""
        pieces = _BREAK.split(text)
        found = []
        at = 0
        while at < len(pieces):
            tag = _TAG.search(pieces[at]) if ":" in pieces[at] else None
            if tag:
                named = pieces[at][tag.end():] or "".join(pieces[at + 1:at + 2])
                found += [(at, name) for name in expression_names(named)]
            opening = _WORD.search(pieces[at])
            match = self._longest(pieces, at) if opening and opening[0].lower() in self.start else None
            if match:
                found.append((at, match[1]))
                at = match[0]
            else:
                at += 1
        return found

    def scan(self, text: str) -> list[tuple[str, int]]:
        """(licence, number of the piece of text) of every rule that matches. The
        sentences of a match are used up."""
        ids = self.sentence_ids(text)
        names = [name for _, name in ids]
        found, at = [], 0
        while at < len(ids):
            for licence, rule in self.rules:
                if names[at:at + len(rule)] == rule:
                    found.append((licence, ids[at][0]))
                    at += len(rule)
                    break
            else:
                at += 1
        return found


@functools.lru_cache(maxsize=1)
def default_rules() -> LicenceRules:
    return LicenceRules(SENTENCES, RULES)


def licences_of(text: Column) -> Column:
    """Array of (licence, piece) of each text, in the order of the text.

    ``piece`` is the number of the line or sentence where the notice starts. Null
    and empty texts have an empty array."""
    @F.arrow_udf("array<struct<licence:string,piece:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        rules = default_rules()
        return pa.array([[{"licence": n, "piece": at} for n, at in rules.scan(t.as_py() or "")] for t in texts],
                        pa.list_(pa.struct([("licence", pa.string()), ("piece", pa.int32())])))

    return scan(text)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, licences, notices), one row for each row of ``docs``: the distinct
    licences in alphabetical order, and all notices with their places."""
    return (docs.select(F.col(id_col), licences_of(F.col(text_col)).alias("notices"))
            .select(id_col, F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices"))
