"""Licence scanning: known licence sentences, and rules over their order.

A licence text or notice is a short run of fixed sentences. Each known sentence
has an identifier; a text is reduced to the identifiers of the sentences it
holds, in order, and ordered rules say which runs of identifiers name which
licence. Case, punctuation, line breaks and quotes do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier. ``<holder>`` stands for one to HOLDER_WORDS words.
SENTENCES = {
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-project": "This project is licensed under the MIT License",
    "permission-free": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "notice-included": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-2": "Licensed under the Apache License, Version 2.0",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "gpl-3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-2-work": "This work is licensed under the GNU General Public License, version 2",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "bsd-forms": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of <holder> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "library-hope": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-nd-4": "Licensed under CC BY-ND 4.0",
    "cc0": "Released under CC0 1.0",
    "all-rights": "All rights reserved",
}

#: Licence and the run of sentence identifiers that states it. The longest run wins.
RULES = [
    ("MIT", ["permission-free", "notice-included", "as-is"]),
    ("MIT", ["permission-free", "notice-included"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-project"]),
    ("ISC", ["isc-permission"]),
    ("Apache-2.0", ["apache-2-header", "apache-compliance"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2"]),
    ("GPL-3.0-only", ["gpl-3-work"]),
    ("GPL-2.0-only", ["gpl-2-work"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("BSD-3-Clause", ["bsd-forms", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-forms", "bsd-source", "bsd-binary"]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
]

#: GNU notices that differ only in the licence's name and version, and in what they call the work.
_GNU = [("GPL-2.0-or-later", "General", "2"), ("LGPL-2.0-or-later", "Library General", "2"), ("LGPL-2.1-or-later", "Lesser General", "2.1"),
        ("LGPL-3.0-or-later", "Lesser General", "3"), ("AGPL-3.0-or-later", "Affero General", "3")]
for _licence, _kind, _version in _GNU:
    for _work, _hope in (("program", "gpl-hope"), ("library", "library-hope")):
        _name = f"{_licence.lower()}-{_work}"
        SENTENCES[_name] = (f"This {_work} is free software; you can redistribute it and/or modify it under the terms of the GNU {_kind} Public License "
                            f"as published by the Free Software Foundation; either version {_version} of the License, or (at your option) any later version")
        RULES += [(_licence, [_name, _hope]), (_licence, [_name])]

HOLDER_WORDS = 20

_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
#: What stands before a sentence: an end mark, another divider, or a line break.
_BREAK = re.compile(r"[^\w\s]|\n")


class SentenceRules:
    """Finds known sentences in a text and reads licences off their order."""

    def __init__(self, sentences: dict[str, str], rules: list[tuple[str, list[str]]]):
        parts = {name: [tuple(_WORD.findall(part)) for part in s.lower().split("<holder>")] for name, s in sentences.items()}
        self.known = {p[0]: name for name, p in parts.items() if len(p) == 1}
        #: Sentences that name a holder: the words before and after it.
        self.open = {name: p for name, p in parts.items() if len(p) == 2}
        self.lengths: dict[str, list[int]] = {}
        for words in self.known:
            self.lengths.setdefault(words[0], []).append(len(words))
        for lengths in self.lengths.values():
            lengths.sort(reverse=True)
        self.rules = sorted(rules, key=lambda rule: -len(rule[1]))
        # No sentence can occur where its longest word does not.
        self.rare = sorted({max(sum(p, ()), key=len) for p in parts.values()}, key=len)
        self.firsts = {p[0][0] for p in parts.values()}
        self.longest = max(sum(map(len, p)) + HOLDER_WORDS * (len(p) - 1) for p in parts.values())

    def _starting(self, words: list[str]) -> Iterator[tuple[str, int]]:
        """Known sentences that ``words`` begin with, and their length in words."""
        for n in self.lengths.get(words[0], []):
            if n <= len(words) and (name := self.known.get(tuple(words[:n]))):
                yield name, n
        for name, (before, after) in self.open.items():
            if tuple(words[:len(before)]) == before:
                for end in range(len(before) + 1 + len(after), len(before) + HOLDER_WORDS + len(after) + 1):
                    if tuple(words[end - len(after):end]) == after:
                        yield name, end
                        break

    def sentences(self, text: str) -> list[tuple[str, int, int]]:
        """Identifier, start and end of each known sentence, in order and without overlap."""
        low = text.lower()
        if len(low) != len(text):
            low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        if not any(word in low for word in self.rare):
            return []
        places = [(m[0], m.start(), m.end()) for m in _WORD.finditer(low)]
        found, i = [], 0
        while i < len(places):
            word, start, _ = places[i]
            step = 1
            if word in self.firsts and (i == 0 or _BREAK.search(low, places[i - 1][2], start)):
                for name, n in self._starting([w for w, _, _ in places[i:i + self.longest]]):
                    end = places[i + n - 1][2]
                    after = places[i + n][1] if i + n < len(places) else len(low)
                    gap = low[end:after]
                    if after == len(low) or "\n" in gap or gap.strip():
                        found.append((name, start, end))
                        step = n
                        break
            i += step
        return found

    def licenses(self, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Licence, start and end of each run of sentences that a rule names; longest rules first."""
        names, out, i = [name for name, _, _ in found], [], 0
        while i < len(names):
            step = 1
            for licence, run in self.rules:
                if names[i:i + len(run)] == run:
                    out.append((licence, found[i][1], found[i + len(run) - 1][2]))
                    step = len(run)
                    break
            i += step
        return out


def scan_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Licences stated in every whole text.

    Returns one row per document: ``doc_id``, ``licenses`` (distinct, sorted),
    ``sentences`` (identifiers in order) and ``matches`` (licence, start, end in
    characters). Texts that are missing, empty or state no licence get empty
    lists. Rows stay as they are, repeated or without an id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SentenceRules(sentences, rules)
        match = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [scanner.sentences(t.as_py() or "") for t in batch.column(1)]
            named = [scanner.licenses(f) for f in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([sorted({x[0] for x in n}) for n in named], pa.list_(pa.string())),
                pa.array([[x[0] for x in f] for f in found], pa.list_(pa.string())),
                pa.array([[dict(zip(("license", "start", "end"), x)) for x in n] for n in named], match),
            ], names=["doc_id", "licenses", "sentences", "matches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, licenses array<string>, sentences array<string>, "
             "matches array<struct<license: string, start: int, end: int>>")
