"""Licence recognition by known sentences and ordered rules."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.common import small_batches, text_rows

# Known licence sentences, normalised: lower case, words and numbers only. ``*`` stands for up to six words.
SENTENCES = {
    "apache-2": ["licensed under the apache license version 2 0", "licensed under the apache license version 2 0 the license", "spdx license identifier apache 2 0"],
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at *"],
    "mit-name": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license", "the mit license mit", "mit license", "spdx license identifier mit"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "gpl-3": ["this work is licensed under the gnu general public license version 3", "licensed under the gnu general public license version 3", "spdx license identifier gpl 3 0 only", "gnu general public license version 3 29 june 2007"],
    "gpl-2": ["licensed under the gnu general public license version 2", "spdx license identifier gpl 2 0 only", "gnu general public license version 2 june 1991"],
    "gpl-free": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "gpl-warranty": ["this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-name": ["neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "cc-by-nc": ["licensed under cc by nc 4 0", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"],
    "cc-by": ["licensed under cc by 4 0", "this work is licensed under a creative commons attribution 4 0 international license"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "apache-title": ["apache license version 2 0 january 2004", "apache license version 2 0 january 2004 http www apache org licenses"],
    "lgpl-2.1-title": ["gnu lesser general public license version 2 1 february 1999"],
    "lgpl-3-title": ["gnu lesser general public license version 3 29 june 2007"],
    "agpl-3-title": ["gnu affero general public license version 3 19 november 2007"],
    "isc-name": ["isc license", "the isc license", "isc license isc", "the isc license isc"],
    "isc-grant": [f"permission to use copy modify {also}distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies" for also in ("and ", "and or ")],
    "cc0-title": ["cc0 1 0 universal", "creative commons legal code cc0 1 0 universal"],
    "cc0-waiver": ["to the extent possible under law * has waived all copyright and related or neighboring rights to *"],
    "cc-by-title": ["attribution 4 0 international", "creative commons attribution 4 0 international public license"],
    "cc-by-sa-title": ["attribution sharealike 4 0 international", "creative commons attribution sharealike 4 0 international public license"],
    "cc-by-nc-title": ["attribution noncommercial 4 0 international", "creative commons attribution noncommercial 4 0 international public license"],
}


def _gnu(name: str, version: str) -> str:
    return rf"(?:the )?(?:gnu )?(?:{name})(?: license)?(?: l?a?gpl)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?{version}(?: of the (?:gnu )?(?:{name}|license))?"


GPL, LGPL, AGPL = "general public license|gpl", "(?:lesser|library) general public license|lgpl", "affero general public license|agpl"
LATER = r" (?:or )?(?:at your option )?(?:any )?(?:later|newer)(?: versions?)?"
GNU = {f"{title}-{number}": _gnu(name, version) for title, name, numbers in [("GPL", GPL, {"2.0": "2(?: 0)?", "3.0": "3(?: 0)?"}), ("LGPL", LGPL, {"2.1": "2 1", "2.0": "2(?: 0)?", "3.0": "3(?: 0)?"}), ("AGPL", AGPL, {"3.0": "3(?: 0)?"})] for number, version in numbers.items()}
CC = {"": "", "-SA": " (?:sa|share ?alike)", "-ND": " (?:nd|no ?deriv(?:ative)?s?)", "-NC": " (?:nc|non ?commercial)", "-NC-SA": " (?:nc|non ?commercial) (?:sa|share ?alike)", "-NC-ND": " (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?)"}

# Licences by the names that follow "licensed under" and the like; the first that fits counts.
NAMES = {
    **{f"{title}-or-later": form + LATER for title, form in GNU.items()},
    **{title: form + "(?: only)?" for title, form in GNU.items()},
    "Apache-2.0": r"apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?(?: license)?",
    "MIT": r"(?:mit|expat)(?: license)?",
    "BSD-3-Clause": r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|new bsd|modified bsd)(?: license)?",
    "BSD-2-Clause": r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)(?: license)?",
    "ISC": r"isc(?: license)?",
    "MPL-2.0": r"(?:mozilla public license|mpl)(?: version)? ?(?:v ?)?2(?: 0)?",
    "CC0-1.0": r"(?:creative commons )?(?:cc0|cc zero|zero)(?: (?:v ?)?1 0)?(?: universal)?",
    **{f"CC-BY{kind}-{v[0]}.{v[-1]}": rf"(?:creative commons|cc) (?:by|attribution){form} (?:v ?)?{v}" for kind, form in CC.items() for v in ("4 0", "3 0", "2 5", "2 0")},
}

# Licences by the sentences they consist of, in order; earlier rules win over later ones that they contain.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache-2", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-2"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-3.0", ["gpl-3"]),
    ("GPL-2.0", ["gpl-2"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("MPL-2.0", ["mpl-2"]),
    ("Apache-2.0", ["apache-title"]),
    ("LGPL-2.1", ["lgpl-2.1-title"]),
    ("LGPL-3.0", ["lgpl-3-title"]),
    ("AGPL-3.0", ["agpl-3-title"]),
    ("ISC", ["isc-name"]),
    ("ISC", ["isc-grant"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC-BY-4.0", ["cc-by-title"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-title"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-title"]),
    *[(title, [title]) for title in NAMES],
]

# Words that put something under the licences named next, whatever the subject before them.
GRANT = re.compile(r"(?<![a-z0-9])(?:(?:licen[sc]ed|released|distributed|published|available|provided|modify\W+it|redistributed)\W+under|spdx\W+license\W+identifier)(?![a-z0-9])", re.I | re.A)
DENIED = re.compile(r"\b(?:not|never|no longer)(?: \w+)?\W*$", re.I)
TITLES = list(NAMES)
NEXT_NAME = re.compile(r"(?:(?:the|a|an|terms|conditions|and|or|of|either|both|with) )*(?:" + "|".join(f"({form})" for form in NAMES.values()) + r")(?= |$)")
NAME_REACH = 400
LONGEST_NAME = 150
# Other things that start like a short licence name, such as a publisher.
OTHER_NAME = re.compile(r"\W*(?:the\W+)?(?:mit|isc|expat|zero)[^\S\n]+(?!licen[sc]e|and\b|or\b|with\b|terms\b|see\b|v?\d)[a-z]", re.I)

# Marks that start the lines of a comment.
LINE_MARK = re.compile(r"^[^\S\n]*(?://+|#+|--+|;+|%+|dnl\b|REM\b)", re.M)
STAR = re.compile(r"^[^\S\n]*\*+", re.M)

# A sentence ends at an end mark before white space, or at an empty line or list mark.
BREAK = re.compile(r"[.!?][\"')\]]*(?=\s)|:(?=[^\S\n]*\n)|\n\s*\n|\n\s*(?:[-*]|\d+\.|\(?[a-z]\))\s")
WORD = re.compile(r"[a-z0-9]+")


def without_comment_marks(text: str) -> str:
    """The text with blanks for the marks that start comment lines; all else keeps its place.

    A star is such a mark only between ``/*`` and ``*/``; elsewhere it starts a list item.
    """
    text = LINE_MARK.sub(lambda m: " " * len(m[0]), text)
    parts, at = [], 0
    while (start := text.find("/*", at)) >= 0 and (end := text.find("*/", start + 2)) >= 0:
        parts += [text[at:start], "  ", STAR.sub(lambda m: " " * len(m[0]), text[start + 2 : end]), "  "]
        at = end + 2
    return "".join([*parts, text[at:]])


def named_licences(text: str) -> list[tuple[str, int]]:
    """(licence, offset) of the licences that the text says something is under."""
    found = []
    for grant in GRANT.finditer(text):
        if DENIED.search(text[max(0, grant.start() - 30) : grant.start()]) or OTHER_NAME.match(text, grant.end()):
            continue
        found += [(name, grant.start()) for name in next_names(text, grant.end())]
    return found


def next_names(text: str, start: int) -> list[str]:
    """Licences named one after another from ``start`` on, however many."""
    reach = NAME_REACH
    while True:
        form = " ".join(WORD.findall(text[start : start + reach].lower().replace("licence", "license")))
        names, at = [], 0
        while name := NEXT_NAME.match(form, at):
            names.append(TITLES[next(i for i, part in enumerate(name.groups()) if part)])
            at = name.end() + 1
        if at + LONGEST_NAME < len(form) or start + reach >= len(text):
            return names
        reach *= 2  # the names may go on behind the part read


class SentenceRules:
    """Finds licences in texts from known sentences and the rules over them."""

    def __init__(self, sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES):
        self.exact = {form: name for name, forms in sentences.items() for form in forms if "*" not in form}
        self.open = [(re.compile(re.escape(form).replace(r"\*", r"\w+(?: \w+){0,5}")), name) for name, forms in sentences.items() for form in forms if "*" in form]
        self.openings = {form.split(" ")[0] for forms in sentences.values() for form in forms}
        self.rules = rules

    def known(self, text: str) -> list[tuple[str, int]]:
        """(sentence name, offset) of the known sentences, in order. Line breaks inside a sentence don't matter.

        Where no known sentence is, licences named after "licensed under" and the like count.
        """
        text = without_comment_marks(text)
        found, spans, start = [], [], 0
        ends = [(m.start(), m.end()) for m in BREAK.finditer(text)] + [(len(text), len(text))]
        for end, after in ends:
            for offset, part in self._lines(text, start, end):
                if name := self._name(part):
                    found.append((name, offset))
                    spans.append((offset, offset + len(part)))
            start = after
        named = [(name, at) for name, at in named_licences(text) if not any(low <= at < high for low, high in spans)]
        return sorted(found + named, key=lambda f: f[1])

    def _lines(self, text: str, start: int, end: int):
        """A sentence as a whole; if it isn't known, its lines, as titles and tags have no end mark."""
        sentence = text[start:end]
        if "\n" not in sentence.strip() or self._name(sentence):
            yield start, sentence
            return
        for line in sentence.split("\n"):
            yield start, line
            start += len(line) + 1

    def _name(self, sentence: str) -> str | None:
        lowered = sentence.lower()
        first = WORD.search(lowered)
        if not first or first[0] not in self.openings:
            return None
        form = " ".join(WORD.findall(lowered))
        return self.exact.get(form) or next((name for pattern, name in self.open if pattern.fullmatch(form)), None)

    def match(self, text: str) -> tuple[list[str], list[str], list[int]]:
        """Licences in the text, its known sentences and their offsets.

        A rule matches where its sentences follow each other; the first rule
        that fits takes them, and the search goes on after it.
        """
        known = self.known(text)
        names = [name for name, _ in known]
        licences, at = [], 0
        while at < len(names):
            licence, size = next(((title, len(rule)) for title, rule in self.rules if names[at : at + len(rule)] == rule), (None, 1))
            if licence and licence not in licences:
                licences.append(licence)
            at += size
        return licences, names, [offset for _, offset in known]


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentences, offsets) of every document.

    ``licences`` lists each recognised licence once, in order; ``sentences`` and
    ``offsets`` the known sentences and where they start, in characters. All are
    empty for a text without any, or a null text. Other columns are ignored.
    """

    def run(batches):
        scanner = SentenceRules()
        for batch in small_batches(batches):
            found = [scanner.match(text or "") for text in batch.column(1).to_pylist()]
            lists = [pa.array([f[i] for f in found], pa.list_(kind)) for i, kind in enumerate((pa.string(), pa.string(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["doc_id", "licences", "sentences", "offsets"])

    schema = "doc_id long, licences array<string>, sentences array<string>, offsets array<int>"
    return text_rows(docs).mapInArrow(run, schema)
