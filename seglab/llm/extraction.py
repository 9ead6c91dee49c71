"""Main text of web pages by wrappers that are inferred for each host.

A wrapper is a union-free regular expression over a page's blocks. It starts as one page's
block stream; aligning it with further pages of the host turns blocks that only some have
into optional ones, runs of like blocks into repeated groups, and texts that differ into
slots. The wrapper's content blocks then say what to take from each page of the host. Where
some pages mark their main text as an article, the wrapper also learns from them what stands
beside it on the others.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm.common import saved

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>", re.I | re.S)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Open elements that a start tag closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements that never hold main text, and words in a class, id or role that mark such parts.
ASIDE_TAGS = frozenset("aside button dialog footer form head menu nav select".split())
ASIDE_MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice popup promo promotion "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
MAIN_TAGS = frozenset(["article", "main"])
LONGEST_GROUP = 6

Block = tuple[str, str]  # kind of block, text
#: (kind, whether some pages lack it, whether it repeats, checksum of its text or None if texts differ, whether several pages have that text)
Token = tuple[str, bool, bool, int | None, bool]


def page_blocks(page: str) -> list[Block]:
    """Blocks with text in page order. A kind is the block's place, then its innermost elements.

    Places are ``-`` in a menu or the like, ``+`` in an article, ``~`` outside the article of
    a page that has one, and ``?`` elsewhere.
    """
    blocks: list[Block] = []
    opened: list[tuple[str, str]] = []  # tag, place
    held: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            tags = [tag for tag, _ in opened if tag in BLOCKS][-3:]
            blocks.append(((opened[-1][1] if opened else "?") + ">".join(tags), text))

    at = 0
    for m in MARKUP.finditer(page):
        held.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        if not tag or tag in VOID and tag != "hr":
            continue
        if tag in BLOCKS:
            end_block()
        if m["close"]:
            if any(tag == t for t, _ in opened):
                while opened.pop()[0] != tag:
                    pass
            continue
        if tag == "hr":
            continue
        if tag in BLOCKS and any(t == "p" for t, _ in opened):
            while opened.pop()[0] != "p":
                pass
        while opened and opened[-1][0] in CLOSES.get(tag, ()):
            opened.pop()
        place = opened[-1][1] if opened else "?"
        words = {w for x in MARKS.findall(m["attributes"]) for w in re.split(r"[^a-z]+", x.lower())}
        if tag in ASIDE_TAGS or words & ASIDE_MARKS and tag not in ("html", "body") or tag == "header" and place != "+":
            place = "-"
        elif tag in MAIN_TAGS and place == "?":
            place = "+"
        opened.append((tag, place))
    held.append(page[at:])
    end_block()
    if any(kind[0] == "+" for kind, _ in blocks):
        return [("~" + kind[1:] if kind[0] == "?" else kind, text) for kind, text in blocks]
    return blocks


def _join(a: Token, b: Token) -> Token:
    """One repeated token for two of the same kind."""
    return a[0], a[1] or b[1], True, a[3] if a[3] == b[3] else None, a[4] or b[4]


def _fold(tokens: list[Token]) -> list[Token]:
    """Turn neighbouring repetitions of the same run of blocks into one repeated group."""
    for size in range(1, LONGEST_GROUP + 1):
        folded: list[Token] = []
        for token in tokens:
            folded.append(token)
            last, before = folded[-size:], folded[-2 * size:-size]
            if [t[0] for t in last] == [t[0] for t in before]:
                folded[-2 * size:] = [_join(a, b) for a, b in zip(before, last, strict=True)]
        tokens = folded
    return tokens


def _gather(tokens: list[Token]) -> list[Token]:
    """Let each kind stand once among the optional blocks between two that all pages have.

    So a wrapper stays short however many pages it covers.
    """
    gathered: list[Token] = []
    places: dict[str, int] = {}
    for token in tokens:
        if not token[1]:
            places.clear()
        elif (at := places.setdefault(token[0], len(gathered))) < len(gathered):
            gathered[at] = _join(gathered[at], token)
            continue
        gathered.append(token)
    return gathered


def align(wrapper: list[Token], other: list[Token]) -> list[Token]:
    """The wrapper that also covers ``other``: mismatches become optional blocks or slots."""
    if [t[0] for t in wrapper] == [t[0] for t in other]:
        steps = [("equal", 0, len(wrapper), 0, len(other))]
    else:
        steps = SequenceMatcher(None, [t[0] for t in wrapper], [t[0] for t in other], autojunk=False).get_opcodes()
    merged: list[Token] = []
    for step, a, a_end, b, b_end in steps:
        if step == "equal":
            merged += [(x[0], x[1] or y[1], x[2] or y[2], x[3] if x[3] == y[3] else None, x[3] == y[3])
                       for x, y in zip(wrapper[a:a_end], other[b:b_end], strict=True)]
        else:
            merged += [(kind, True, *rest) for kind, _, *rest in wrapper[a:a_end] + other[b:b_end]]
    return _fold(_gather(merged))


def page_tokens(blocks: list[Block]) -> list[Token]:
    return _fold([(kind, False, False, zlib.crc32(text.encode("utf-8", "replace")), False) for kind, text in blocks])


def content_kinds(wrapper: list[Token]) -> list[str]:
    """Kinds of blocks that hold main text: those in articles, and for pages without one, slots.

    Slots are blocks outside menus whose text differs between pages, and optional ones whose
    text no other page has. Those that other pages have beside an article don't count, unless
    there are no others. Without any slots, all blocks outside menus count.
    """
    beside = {t[0][1:] for t in wrapper if t[0][0] == "~"}
    loose = [t for t in wrapper if t[0][0] == "?"]
    slots = [t for t in loose if t[3] is None or t[1] and not t[4]]
    chosen = [t for t in slots if t[0][1:] not in beside] or slots or loose
    return sorted({t[0] for t in wrapper if t[0][0] == "+"} | {t[0] for t in chosen})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host, with the wrapper of all its pages as JSON: ``host, wrapper``.

    Pages are aligned within their partitions first, so a host's wrappers, not its pages,
    meet in one task, and those of large hosts in two steps.
    """
    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list[Token]] = {}

        def emit() -> pd.DataFrame:
            rows = pd.DataFrame({"host": pd.Series(list(wrappers), dtype=object),
                                 "wrapper": pd.Series([json.dumps(w) for w in wrappers.values()], dtype=object)})
            wrappers.clear()
            return rows

        for batch in batches:
            for host, page in zip(batch["host"], batch["html"], strict=True):
                tokens = page_tokens(page_blocks(page or ""))
                wrappers[host] = align(wrappers[host], tokens) if host in wrappers else tokens
                if len(wrappers) > 10_000:
                    yield emit()
        yield emit()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        merged: list[Token] | None = None
        for text in sorted(group["wrapper"]):
            tokens = [tuple(t) for t in json.loads(text)]
            merged = tokens if merged is None else align(merged, tokens)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(merged)]}, dtype=object)

    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInPandas(start, schema)
    halfway = parts.groupBy("host", F.pmod(F.spark_partition_id(), F.lit(64)).alias("part")).applyInPandas(merge, schema)
    return halfway.groupBy("host").applyInPandas(merge, schema)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space in a block is one blank, and blocks are
    joined by line ends. Null pages and pages without main text give an empty text. Pages
    without a host in their address share one wrapper.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]+)", 1), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))

    def content(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: content_kinds([tuple(t) for t in json.loads(w)]))

    kinds = saved(infer_wrappers(hosted).select("host", F.pandas_udf(content, "array<string>")("wrapper").alias("kinds")),
                  "page-wrappers")

    def main_text(page: str | None, wanted: list[str]) -> str:
        return "\n".join(text for kind, text in page_blocks(page or "") if kind in wanted)

    def take(texts: pd.Series, kinds: pd.Series) -> pd.Series:
        return pd.Series([main_text(*x) for x in zip(texts, kinds, strict=True)], dtype=object)

    return hosted.join(kinds, "host", "left").select(
        "page_id", "url", F.pandas_udf(take, "string")("html", "kinds").alias("text"))
