"""License texts and notices in documents, found by patience alignment.

Where words of a document and of a template meet, both are aligned: words that
occur once on either side are anchors, the longest run of anchors in the same
order is kept, and the gaps between them are aligned in the same way.  The share
of the template that is aligned is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_COVERAGE = 0.8
#: Templates with fewer words than this must be there in full.
SHORT = 15
_SEED = 3
_WORD = re.compile(r"[^\W_]+")

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""



def _gnu(what: str, name: str, version: str) -> str:
    """The notice that the GNU licenses share but for their names and versions."""
    return f"""This {what} is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""


#: What tells licenses with the same notice apart; it has to be there word by word.
_TELLING = re.compile(r"GNU (?:\w+ )?General Public License|version [\d.]+ of")

#: License texts without their variable parts, the notices that stand for them, and short references.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
{_AS_IS}""", "under the MIT License"),
    "ISC": ("""Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.""", "under the ISC License"),
    "BSD-2-Clause": (_BSD,),
    "BSD-3-Clause": (f"""{_BSD} Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.""",),
    "Apache-2.0": ("""Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""", "under the Apache License, Version 2.0"),
    "GPL-2.0": (_gnu("program", "General Public License", "2"),
                "under the GNU General Public License, version 2"),
    "GPL-3.0": (_gnu("program", "General Public License", "3"),
                "under the GNU General Public License, version 3"),
    "LGPL-2.0": (_gnu("library", "Library General Public License", "2"),
                 "under the GNU Library General Public License, version 2"),
    "LGPL-2.1": (_gnu("library", "Lesser General Public License", "2.1"),
                 "under the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (_gnu("program", "Lesser General Public License", "3"),
                 "under the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": (_gnu("program", "Affero General Public License", "3"),
                 "under the GNU Affero General Public License, version 3"),
    "MPL-2.0": ("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/.""", "under the Mozilla Public License, version 2.0"),
    "Unlicense": ("""This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",),
    "Zlib": ("""This software is provided 'as-is', without any express or implied warranty. In no event will
the authors be held liable for any damages arising from the use of this software. Permission is granted to
anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:""", "under the zlib License"),
    "BSL-1.0": ("""Permission is hereby granted, free of charge, to any person or organization obtaining a copy
of the software and accompanying documentation covered by this license (the "Software") to use, reproduce,
display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and
to permit third-parties to whom the Software is furnished to do so, all subject to the following:""",
                "under the Boost Software License, Version 1.0"),
    "EPL-2.0": ("""This program and the accompanying materials are made available under the terms of the Eclipse
Public License 2.0 which is available at""", "under the Eclipse Public License 2.0",
                "under the Eclipse Public License v. 2.0"),
    "CC0-1.0": ("""To the extent possible under law, the author(s) have dedicated all copyright and related and
neighboring rights to this software to the public domain worldwide. This software is distributed without any
warranty.""", "under CC0 1.0", "CC0 1.0 Universal License"),
    "CC-BY-4.0": ("under CC BY 4.0", "under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("under CC BY-SA 4.0",
                     "under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("under CC BY-NC 4.0",
                     "under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("under CC BY-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("under CC BY-NC-SA 4.0",),
    "CC-BY-NC-ND-4.0": ("under CC BY-NC-ND 4.0",),
}

#: What people call licenses for short.
SHORT_NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT",), "ISC": ("ISC",), "BSD-2-Clause": ("BSD-2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD-3-Clause", "BSD 3-Clause", "3-Clause BSD"), "Apache-2.0": ("Apache 2.0", "Apache-2", "Apache v2"),
    "GPL-2.0": ("GPLv2", "GPL v2", "GPL-2.0"), "GPL-3.0": ("GPLv3", "GPL v3", "GPL-3.0"),
    "LGPL-2.1": ("LGPLv2.1", "LGPL v2.1", "LGPL-2.1"), "LGPL-3.0": ("LGPLv3", "LGPL v3", "LGPL-3.0"),
    "AGPL-3.0": ("AGPLv3", "AGPL v3", "AGPL-3.0"), "MPL-2.0": ("MPL 2.0", "MPLv2"), "EPL-2.0": ("EPL 2.0", "EPLv2"),
    "BSL-1.0": ("BSL-1.0",), "CC0-1.0": ("CC0",), "Unlicense": ("Unlicense",), "Zlib": ("zlib",),
}
for _license, _names in SHORT_NAMES.items():
    TEMPLATES[_license] += tuple(form.format(n) for n in _names for form in (
        "licensed under {}", "licensed under the {}", "released under {}", "under the {} license", "License: {}"))
    TEMPLATES[_license] += tuple(f"under {n}" for n in _names if _license.startswith(("GPL", "LGPL", "AGPL")))

FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def longest_increasing(values: Sequence[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    back = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        if pile == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[pile], piles[pile] = value, i
        back[i] = piles[pile - 1] if pile else -1
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, in order on both sides."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at_b = {w: j for j, w in enumerate(b[b0:b1], b0) if once_b[w] == 1}
        shared = [(i, at_b[w]) for i, w in enumerate(a[a0:a1], a0) if once_a[w] == 1 and w in at_b]
        anchors = [shared[k] for k in longest_increasing([j for _, j in shared])]
        found += anchors
        for (i, j), (i2, j2) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)], strict=True):
            if anchors and i + 1 < i2 and j + 1 < j2:
                gaps.append((i + 1, i2, j + 1, j2))
    return sorted(found)


class Match(NamedTuple):
    matched: int
    license: str
    coverage: float
    first: int
    last: int


class Scanner:
    """Templates as words, with the runs of three words (two in the shortest) that lead to them."""

    def __init__(self, templates: Mapping[str, Sequence[str]] = TEMPLATES):
        every = {**templates}
        for name in templates:
            every[name] = [*templates[name], f"SPDX-License-Identifier: {name}"]
        self.templates = [(name, [w.lower() for w in _WORD.findall(text)])
                          for name, texts in every.items() for text in texts]
        self.telling = [[(len(_WORD.findall(text[:m.start()])), len(_WORD.findall(text[:m.end()])))
                         for m in _TELLING.finditer(text)] for texts in every.values() for text in texts]
        self.seeds: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        for t, (_, words) in enumerate(self.templates):
            size = min(_SEED, len(words))
            for k in range(len(words) - size + 1):
                self.seeds[tuple(words[k:k + size])].append((t, k))

    def _told(self, t: int, pairs: list[tuple[int, int]]) -> bool:
        """Whether the telling words of template ``t`` are aligned, with no others between them."""
        at = {j: i for i, j in pairs}
        return all(first in at and at.get(j) == at[first] + j - first
                   for first, end in self.telling[t] for j in range(first, end))

    def scan(self, text: str) -> list[dict]:
        """Licenses in ``text`` by place; of overlapping ones the one with most aligned words."""
        spans = [(m.start(), m.end()) for m in _WORD.finditer(text)]
        words = [text[s:e].lower() for s, e in spans]
        origins: dict[int, list[int]] = defaultdict(list)
        for size in (_SEED - 1, _SEED):
            for i in range(len(words) - size + 1):
                for t, k in self.seeds.get(tuple(words[i:i + size]), ()):
                    origins[t].append(i - k)
        matches = []
        for t, starts in origins.items():
            name, template = self.templates[t]
            slack, done = len(template) // 4 + 2, None
            for start in sorted(set(starts)):
                if done is not None and start <= done + slack:
                    continue  # the window around ``done`` has it
                done = start
                low = max(0, start - (slack if len(template) >= SHORT else 0))
                pairs = align(words[low:start + len(template) + 2 * slack], template)
                coverage = len(pairs) / len(template)
                if coverage >= (LEAST_COVERAGE if len(template) >= SHORT else 1.0) and self._told(t, pairs):
                    matches.append(Match(len(pairs), name, coverage, low + pairs[0][0],
                                         low + pairs[-1][0]))
        chosen: list[Match] = []
        for m in sorted(matches, key=lambda m: (-m.matched, m.last - m.first, m.license)):
            if all(m.last < c.first or m.first > c.last for c in chosen):
                chosen.append(m)
        return [{"license": m.license, "coverage": m.coverage, "start": spans[m.first][0],
                 "end": spans[m.last][1]} for m in sorted(chosen, key=lambda m: m.first)]


def templates_of(table: DataFrame) -> dict[str, tuple[str, ...]]:
    """Own templates from a table with the columns ``license`` and ``text``, a row for each text."""
    rows = table.where("license IS NOT NULL AND text IS NOT NULL").distinct().orderBy("license", "text").collect()
    return {name: tuple(r["text"] for r in rows if r["license"] == name) for name in {r["license"] for r in rows}}


#: Every template has one of these.
_HINT = r"(?i)licen[sc]e|released under|permission|redistribut|free software|public domain|\bunder (a\b|cc|[al]?gpl)"


def find_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  hint: str = _HINT) -> DataFrame:
    """``docs`` with ``licenses``: name, coverage and place (code points, end exclusive) of each.

    Only texts that match ``hint`` are aligned; give one that fits own templates.
    A null or empty text has no licenses, repeated rows have the same ones, and a
    column of ``docs`` named ``licenses`` is replaced.
    """
    kept = docs.drop("licenses")
    schema = T.StructType([*kept.schema.fields, T.StructField("licenses", FOUND)])
    arrow = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        for rows in batches:
            texts = rows.column("text").fill_null("")
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(pc.match_substring_regex(texts, hint).to_numpy(False)):
                found[i] = scanner.scan(texts[int(i)].as_py())
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, arrow)],
                                             [*rows.schema.names, "licenses"])

    return kept.mapInArrow(run, schema)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or contains, with their places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_licenses(docs)
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
