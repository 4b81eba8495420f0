"""Odd texts, and plain versions of word-level measures to compare with."""

from __future__ import annotations

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


#: Odd texts, made up for the tests: nothing, blanks, ties, non-Latin letters, repeats.
ODD_TEXTS = [None, "", " \n\t ", "word", "a b c d e", "a b c d e", "ä ö  x\x0bq",
             "one two three four five one two three four five", "x\n\nx\nx y\nx\n",
             "日本語 テキスト 日本語", "\n", "a" * 3000 + " " + "b " * 3000, "### $$$ | %% &"]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = words(folded)
    if not found:
        return set()
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))}


def quality(text: str | None) -> dict[str, int]:
    found = words(text)
    runs = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    covered = {i + k for i in range(len(found) - 4) if runs[tuple(found[i:i + 5])] > 1
               for k in range(5)}
    filled = [line for line in (text or "").split("\n") if words(line)]
    return {"n_words": len(found), "word_chars": sum(map(len, found)),
            "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"),
            "n_dup_lines": len(filled) - len(set(filled)), "n_repeat_words": len(covered)}
