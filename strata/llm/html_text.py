"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped to one line per block.  Lines that the markup declares to be
something else (menus, adverts, forms, comments), or that are mostly links, count
as empty.  Text lengths are summed over a sliding window of lines; the main text
lies between the points where the sums surge from nothing and dive back.  Where a
page marks articles, their lines weigh more and all others less.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3
#: A surge of no more characters than this is a stray line.  Lines in marked articles weigh more by
#: this factor, so that any surges, and others on such pages less.
LEAST = 60

#: A quote opens a value only after an equals sign, and a tag that isn't closed ends where the next one
#: begins.  Nothing is matched again in another way, so the time follows the length of the page.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object)\b" + _ATTRIBUTES
    + r"(?:(?<=/)>|>.*?(?:</(?P=raw)\s*+>|\Z))"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*+)(?P<attributes>" + _ATTRIBUTES + r")(?:>|(?=<)|\Z)"
    r"|<[!?/][^<>]*+(?:>|(?=<)|\Z)", re.IGNORECASE | re.DOTALL)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
                    "q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that hold others and are tracked until they are closed.
_HOLDERS = frozenset("html body div section article main nav header footer aside form ul ol dl "
                     "table figure dialog details menu search fieldset button a span".split())
_NOT_TEXT = frozenset("nav footer aside form dialog menu search fieldset button head".split())
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)\b
                        (?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I | re.X)
#: Words in class, id and role that tell what else than the article an element holds.
_OTHER = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs banner sidebar complementary contentinfo footer "
    "masthead promo alert popup modal overlay newsletter subscribe signup login search share sharing social "
    "related recommended widget pagination pager toolbar".split())
#: Those of elements that are never the page itself, however much they hold.
_NEVER = frozenset("sponsor cookie cookies consent gdpr notice replies respond hidden".split())
#: Names with these parts tell of adverts and readers' comments whatever else they say, unless they deny it.
_TELLING = frozenset("ad ads adsbygoogle advert adverts advertisement advertisements sponsored comment comments "
                     "disqus discussion discussions".split())
_DENYING = frozenset("no not non without free has with open closed enabled disabled".split())
#: Words that such names may have besides; with any others they tell something else, as no-sidebar does.
_BESIDES = frozenset(
    "site page main top bottom left right global primary secondary section area box block container wrapper "
    "wrap inner outer bar list item items link links button buttons icons form posts articles stories text "
    "title header head body slot unit".split())
_RIGHTS = re.compile(r"(?:©|\(c\)|copyright\b)|\ball rights reserved\b", re.I)


class Line(NamedTuple):
    """A block's text, how much of it is links, whether it can't be main text, and whether an article holds it.

    While a page is read, ``other`` is the number of the innermost element that speaks against main text.
    """

    text: str
    linked: int
    other: int | bool
    article: bool


def _named(value: str) -> int:
    """Whether one of the names in ``value`` tells of other content: 2 if that is never the page itself."""
    found = 0
    for name in value.lower().split():
        parts = {p.rstrip("0123456789") for p in re.split("[-_]+", name)} - {""}
        if parts & _TELLING and not parts & _DENYING:
            return 2
        if parts <= _OTHER | _NEVER | _BESIDES:
            found = max(found, 2 if parts & _NEVER else 1 if parts & _OTHER else 0)
    return found


def _is_other(name: str, attributes: str) -> int:
    """Whether an element holds other content: 1 if it may yet wrap the page, 2 if not."""
    found = 0 if name not in _NOT_TEXT else 1 if name in ("form", "fieldset") else 2
    if not attributes or name in ("html", "body", "article", "main"):
        return 2 if attributes and name == "article" and "comment" in attributes.lower() else found
    for key, *values in _ATTRIBUTE.findall(attributes):
        value, key = "".join(values), key.lower()
        if (key == "hidden" or key == "aria-hidden" and value.lower() == "true"
                or key == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return 2
        if key in ("class", "id", "role") and name not in _INLINE:
            found = max(found, _named(value))
    return found


def _without_wrappers(found: list[Line], outer: list[int], never: list[bool]) -> list[Line]:
    """``found`` with ``other`` settled: elements that hold most of the page's text don't count.

    They only can where no article stands outside of them.  Elements are numbered from
    1 in their order; ``outer`` has the one around each, and ``never`` whether it or one
    around it is surely not the page itself.
    """
    counts = [False] * len(outer)  # whether lines in this element are other content
    held, total = [0] * len(outer), 0
    if not any(x.article and not x.other for x in found):
        for x in found:
            if not never[x.other]:
                # what an article holds counts for more than anything else on the page
                size = (len(x.text) - min(x.linked, len(x.text))) * (1000 if x.article else 1)
                total += size
                held[x.other] += size
        for i in range(len(outer) - 1, 0, -1):
            held[outer[i]] += held[i]
    for i in range(1, len(outer)):
        counts[i] = never[i] or counts[outer[i]] or 2 * held[i] <= total
    return [x._replace(other=counts[x.other]) for x in found]


def lines(html: str) -> list[Line]:
    """The page's blocks in order, without markup; markup left open ends with what holds it."""
    found: list[Line] = []
    pieces: list[str] = []
    linked = at = 0
    outer, never = [0], [False]
    holders: list[tuple[str, int, bool]] = [("", 0, False)]  # name, other, article
    opened: Counter[str] = Counter()

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw)
            pieces.append(text)
            if opened["a"]:
                linked += len(text.strip())

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Line(text, linked, holders[-1][1], holders[-1][2]))
        pieces.clear()
        linked = 0

    def opening(name: str) -> int:
        """The place of the element that ``</name>`` closes, or 0; inline ones end with their block."""
        place = len(holders) - 1 if opened[name] else 0
        while place and holders[place][0] != name:
            place = 0 if name in _INLINE and holders[place][0] not in _INLINE else place - 1
        return place

    for m in _MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
            continue
        if name not in _INLINE:
            end_block()
        if name not in _HOLDERS:
            continue
        if m["close"]:
            if place := opening(name):
                if holders[place][1] != holders[place - 1][1]:
                    end_block()
                opened.subtract(h[0] for h in holders[place:])
                del holders[place:]
        elif not m["attributes"].endswith("/"):
            _, other, article = holders[-1]
            sure = 2 if name == "header" and not article else _is_other(name, m["attributes"])
            if sure:
                end_block()
                outer.append(other)
                never.append(never[other] or sure == 2)
                other = len(outer) - 1
            holders.append((name, other, article or name in ("article", "main")))
            opened[name] += 1
    add(html[at:])
    end_block()
    return _without_wrappers(found, outer, never)


def between_surge_and_dive(lengths: list[int], least: int, window: int = WINDOW) -> list[bool]:
    """Which lines lie where sums over ``window`` lines rise from zero to above ``least``.

    Where none do, the highest surge is all there is, and its lines count.
    """
    totals = [0, *accumulate(lengths)]
    sums = [totals[min(i + window, len(lengths))] - totals[i] for i in range(len(lengths))]
    keep, start = [False] * len(lengths), 0
    least = min(least, max(sums, default=0) - 1)
    while start < len(sums):
        end = start
        while end < len(sums) and sums[end] > 0:
            end += 1
        if end > start and max(sums[start:end]) > least:
            keep[start:end] = [True] * (end - start)
        start = max(end, start + 1)
    return keep


def main_text(html: str | None) -> str:
    """The page's main text, a line per block; empty if it has none."""
    found = lines(html or "")
    marked = any(x.article and not x.other for x in found)

    def length(x: Line) -> int:
        if x.other:
            return 0
        if x.article:
            return len(x.text) * (LEAST + 1)
        if 2 * x.linked > len(x.text) or _RIGHTS.match(x.text):
            return 0
        return len(x.text) // LEAST if marked else len(x.text)

    lengths = [length(x) for x in found]
    keep = between_surge_and_dive(lengths, LEAST)
    return "\n".join(x.text for x, n, k in zip(found, lengths, keep, strict=True) if n and k)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    A null or empty page, or one without main text, has an empty text.  Repeated
    rows get equal texts.  A column of ``pages`` named ``text`` is replaced.
    """
    kept = pages.drop("text")
    schema = T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = pa.array([main_text(page.as_py()) for page in rows.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "text"])

    return kept.mapInArrow(run, schema)


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
