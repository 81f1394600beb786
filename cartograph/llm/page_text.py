"""Main text of web pages by consensus over each host's pages.

Pages of one host share a template.  Every page votes for the container that holds its running text
and headings, named by its path of tags and classes with digits generalised.  The host's winning path
then decides what is extracted from all of its pages; a page with text outside it falls back on its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.plans.common import store_in_run
from cartograph.sources.tables import read_table

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
# Text stands directly in these; what holds them is the container.
_LEAF = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt td th pre blockquote figcaption summary".split())
_HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_UNWANTED_TAG = frozenset("head nav footer aside form button select dialog menu".split()) | _RAW
_UNWANTED_ROLE = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
_UNWANTED_WORD = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo sidebar
    menu nav navbar navigation breadcrumb breadcrumbs footer cookie cookies consent gdpr notice popup modal overlay
    newsletter subscribe signup comment comments disqus respond share sharing social related recommended widget
    pagination pager""".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}}
_LIST = frozenset("ul ol dl table".split())
_WHOLE = re.compile(r"(?:.*?/)(?:article|main)\b[^/]*")
_SHARE = 0.8  # of a page's text, from which an article or main element is all of its main text


class Block(NamedTuple):
    """A stretch of text between block tags: its container's path, the text and how much of it is links (none in headings)."""

    path: str
    text: str
    linked: int


class _Open(NamedTuple):
    tag: str
    path: str
    wanted: bool


def _label(tag: str, named: dict[str, str]) -> str:
    name = re.sub(r"\d+", "#", named.get("class", "").split(" ")[0])
    return f"{tag}.{name}" if name else tag


def _is_wanted(tag: str, named: dict[str, str], path: str) -> bool:
    if tag in _UNWANTED_TAG or named.get("role", "").lower() in _UNWANTED_ROLE:
        return False
    inside = "/article" in path or "/main" in path
    names = set(re.split(r"[^a-z]+", f"{named.get('class', '')} {named.get('id', '')}".lower()))
    if not inside and (tag == "header" or "header" in names and tag not in ("article", "main", "body", "html")):
        return False
    return tag in ("html", "body", "article", "main") or not names & _UNWANTED_WORD


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, without those in menus, notices, forms, comments and the like."""
    blocks: list[Block] = []
    stack = [_Open("", "", True)]
    pieces: list[str] = []
    linked, at = 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            holder = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in _BLOCK), 0)
            heading = False
            while holder > 0 and stack[holder].tag in _LEAF:
                heading |= stack[holder].tag in _HEADING
                holder -= 1
            blocks.append(Block(stack[holder].path, text, 0 if heading else min(linked, len(text))))
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and stack[-1].wanted:
            pieces.append(text)
            if any(o.tag == "a" for o in stack[-3:]):
                linked += len(text)

    while found := _TOKEN.search(html, at):
        take(html[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in _BLOCK:
            flush()
        elif tag == "br":
            take(" ")
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in _VOID:
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _BLOCK:
            closed = _CLOSED_BY.get(tag, {"p"})
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in closed:
                    del stack[i:]
                    break
                if stack[i].tag in _LIST or stack[i].tag in _BLOCK and stack[i].tag not in _LEAF:
                    break
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(found[3])} if found[3] else {}
        above = stack[-1]
        path = f"{above.path}/{_label(tag, named)}" if tag in _BLOCK else above.path
        stack.append(_Open(tag, path, above.wanted and _is_wanted(tag, named, above.path)))
    take(html[at:] if not html[at:].startswith("<") else "")
    flush()
    return blocks


def _weight(block: Block) -> int:
    return max(len(block.text) - 2 * block.linked, 0) + 1


def _is_under(block: Block, path: str) -> bool:
    return block.path == path or block.path.startswith(f"{path}/")


def _running(blocks: list[Block]) -> list[Block]:
    """Blocks that are not mostly links; all of them on a page of links."""
    return [b for b in blocks if 2 * b.linked < len(b.text)] or blocks


def holds_main_text(blocks: list[Block], path: str) -> bool:
    """Whether ``path`` holds all running text, or most of the text if it is an article or main element."""
    if _WHOLE.fullmatch(path):
        return sum(_weight(b) for b in blocks if _is_under(b, path)) >= _SHARE * sum(map(_weight, blocks))
    return all(_is_under(b, path) for b in _running(blocks))


def best_container(blocks: list[Block]) -> str | None:
    """Path of the container of the page's main text; None for a page without text.

    That is an article or main element with most of the text, else the smallest container that holds all
    running text and headings.
    """
    if not blocks:
        return None
    wholes = sorted({found[0] for b in blocks if (found := _WHOLE.match(b.path))})
    if whole := next((path for path in wholes if holds_main_text(blocks, path)), None):
        return whole
    shared = []
    for parts in zip(*(b.path.split("/") for b in _running(blocks)), strict=False):
        if len(set(parts)) > 1:
            break
        shared.append(parts[0])
    return "/".join(shared)


def text_under(blocks: list[Block], path: str) -> str:
    """Text of the blocks inside ``path``, one per line."""
    return "\n".join(b.text for b in blocks if _is_under(b, path))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that most pages of a host vote for; ties go to the first by name."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_container(page_blocks(h.as_py() or "")) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])

    votes = (pages.select("host", "html").where("host is not null").mapInArrow(vote, "host string, path string")
             .where("path is not null").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")))
    return votes.groupBy("host").agg(F.min(F.struct(-F.col("votes"), F.col("path").alias("path"))).alias("first")).select(
        "host", "first.path")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty page, or one without main text, gives an empty text.  A page without a host is
    judged alone.  Repeated rows are kept.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
                        F.when(host != "", host).alias("host"))
    winners = store_in_run(pages.sparkSession, host_paths(rows), "page-text", "paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch.column(2), batch.column(3), strict=True):
                blocks, shared = page_blocks(html.as_py()), path.as_py()
                if blocks and (shared is None or not holds_main_text(blocks, shared)):
                    shared = best_container(blocks)
                texts.append(text_under(blocks, shared) if blocks else "")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    found = rows.join(winners, "host", "left").select("page_id", "url", "html", "path")
    return found.mapInArrow(extract, "page_id long, url string, text string").select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page in the pages table."""
    return extract_text(read_table(spark, tables_dir, "pages"))
