from __future__ import annotations

import random
from itertools import combinations

from brute_text import ODD_TEXTS

from strata.llm import licenses as li

MIT = li.TEMPLATES["MIT"][0]


def test_longest_increasing_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        values = [rng.randrange(9) for _ in range(rng.randrange(9))]
        got = [values[i] for i in li.longest_increasing(values)]
        assert got == sorted(set(got))
        assert not any(list(c) == sorted(set(c)) for c in combinations(values, len(got) + 1))


def test_alignment_pairs_equal_words_in_order():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice("abcdefgh") for _ in range(rng.randrange(12))] for _ in range(2))
        pairs = li.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:], strict=False))
    assert li.align("x the cat sat the end".split(), "the cat and the end".split()) == [
        (1, 0), (2, 1), (4, 3), (5, 4)]


def _names(text: str) -> list[str]:
    return [m["license"] for m in li.Scanner().scan(text)]


def test_texts_and_references():
    changed = MIT.replace("free of charge", "for free").replace("Software", "Program", 2)
    text = f"é Copyright 2001 Somebody. {changed}\nSee also: Licensed under CC BY-NC 4.0."
    found = li.Scanner().scan(text)
    assert [m["license"] for m in found] == ["MIT", "CC-BY-NC-4.0"]
    assert 0.9 < found[0]["coverage"] < 1
    assert text[found[0]["start"]:].startswith("Permission is")
    assert text[found[1]["start"]:found[1]["end"]] == "under CC BY-NC 4.0"
    assert _names("Released under the MIT License. Licensed under the Apache License, Version 2.0.") == [
        "MIT", "Apache-2.0"]
    assert _names("This work is licensed under the GNU General Public License, version 3.") == ["GPL-3.0"]
    assert _names("# SPDX-License-Identifier: BSD-3-Clause") == ["BSD-3-Clause"]
    assert _names(li.TEMPLATES["BSD-3-Clause"][0]) == ["BSD-3-Clause"]
    assert _names(li.TEMPLATES["BSD-2-Clause"][0] + " Something else follows.") == ["BSD-2-Clause"]
    assert _names("The driver's license was issued under the seat, and permission is needed.") == []
    assert _names(" ".join([MIT] * 3)) == ["MIT"] * 3


def test_short_forms():
    for text, name in [("Code is licensed under MIT.", "MIT"), ("License: MIT", "MIT"), ("free under GPLv3!", "GPL-3.0"),
                       ("released under Apache 2.0", "Apache-2.0"), ("under the BSD 3-Clause License", "BSD-3-Clause"),
                       ("Licensed under the Boost Software License, Version 1.0.", "BSL-1.0"),
                       ("dedicated under CC0 1.0", "CC0-1.0"), ("It is licensed under LGPL-2.1 now", "LGPL-2.1")]:
        assert _names(text) == [name], text
    assert _names("The MIT license office moved; a license under review is no license.") == []


def test_own_templates(spark):
    table = spark.createDataFrame([("House", "for use in this house alone"), ("House", None), (None, "x"),
                                   ("House", "see the rules of the house")], "license string, text string")
    own = li.templates_of(table)
    assert own == {"House": ("for use in this house alone", "see the rules of the house")}
    docs = spark.createDataFrame([("Given for use in this house alone.",)], "text string")
    assert [x["license"] for x in li.find_licenses(docs, own, "house").first()["licenses"]] == ["House"]


def test_notices_that_differ_in_a_few_words():
    notice = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation; either version {} of the License, or (at your "
              "option) any later version.")
    for name, *parts in [("GPL-2.0", "program", "General Public License", "2"),
                         ("GPL-3.0", "program", "General Public License", "3"),
                         ("LGPL-2.0", "library", "Library General Public License", "2"),
                         ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
                         ("LGPL-3.0", "library", "Lesser General Public License", "3"),
                         ("AGPL-3.0", "program", "Affero General Public License", "3")]:
        assert _names(f"Copyright. {notice.format(*parts)} More.") == [name]
    assert _names(notice.format("program", "General Public License", "7")) == []


def test_every_template_is_found_in_its_own_text(spark):
    rows = [(name, text) for name, texts in li.TEMPLATES.items() for text in texts]
    docs = spark.createDataFrame([(n, f"Some words. {t} More.") for n, t in rows],
                                 "name string, text string")
    for row in li.find_licenses(docs).collect():
        assert [x["license"] for x in row["licenses"]] == [row["name"]]


def test_odd_rows(spark, odd_docs):
    rows = li.find_licenses(odd_docs.withColumnRenamed("kept", "licenses")).collect()
    assert [r["licenses"] for r in rows] == [[]] * (len(ODD_TEXTS) + 1)
    assert li.find_licenses(odd_docs.limit(0)).collect() == []
