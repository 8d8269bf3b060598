"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of texts, each with the tags around it. Streams of one host are aligned one after the other into a
wrapper, a regular expression without unions: text that stays the same from page to page is template, text that varies
becomes a slot, runs of slots are one repeated slot, and what only some pages have is optional. The element that holds
nearly all of a host's varying text is its article. Each page's text is then read from the slots of that element, or of
the article that the page itself marks, without navigation, advertising, forms and comments beside or within it.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.staging import read_table, stage

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements that divide a page into regions, and the other ones that begin and end a block of text.
REGIONS = frozenset("body main article section div nav header footer aside form table ul ol dl figure".split())
BLOCKS = REGIONS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr td th caption figcaption address hr html head".split())
#: Regions that stand beside an article, by element and by the words in their class, id or role. Words such as
#: ``has-sidebar`` tell of another region.
ASIDE = frozenset("nav header footer aside form head button select".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?<!has[_-])(?<!no[_-])(?<!with[_-])(?<!without[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*"
    r"|breadcrumbs?|sidebar|side|footer|header|comments?"
    r"|respon[ds]\w*|replies|disqus|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|login|share|sharing"
    r"|social|related|recommend\w*|widget|search|copyright|contentinfo|complementary|navigation)(?=$|[\s_-])"
    r"(?![_-](?:of|for|on|in|to|from|and|the)[_-])", re.I)
#: Blocks that end where another one begins. Like all blocks, they are regions only if their names tell of surroundings.
OPEN_ENDED = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Text is template if it stays the same on so many pages, and on most of those that have its place.
TEMPLATE_PAGES = 3
#: The article of a host holds at least this share of the text that varies from page to page.
ARTICLE_SHARE = 0.8
#: A task keeps the wrappers of so many hosts before it hands them on.
HOSTS = 2_000


class Element(NamedTuple):
    """A dividing element: its name, its name with the classes that other pages share, and where it begins."""

    name: str
    place: str
    aside: bool
    at: int


def element(name: str, attributes: str, at: int, in_article: bool = False) -> Element:
    """Ids and words with digits differ from page to page, so they aren't part of the place.

    A header within an article is the article's own.
    """
    marks = [(m[0][:2].lower() == "id", m[1].strip("\"'")) for m in NAMED.finditer(attributes)]
    shared = () if name in ("body", "main", "article") else sorted(
        {w for is_id, words in marks if not is_id for w in words.split() if not re.search(r"\d", w)})
    own = re.compile(r"\bheader\b|(?<=[_-])header", re.I) if in_article else re.compile(r"(?!)")
    aside = name in ASIDE and not own.fullmatch(name) or any(ASIDE_WORDS.search(own.sub("", words)) for _, words in marks)
    return Element(name, " ".join((name, *shared)), aside, at)


def text_blocks(html: str) -> list[tuple[tuple[Element, ...], str]]:
    """(elements around it, clean text) for each block of text outside scripts, styles, titles and comments.

    Unclosed elements end with the one around them.
    """
    path: list[Element] = []
    out: list[tuple[tuple[Element, ...], str]] = []
    held: list[str] = []
    at = 0

    def end_block() -> None:
        if text := " ".join(unescape("".join(held)).split()):
            out.append((tuple(path), text))
        held.clear()

    for m in TOKEN.finditer(html):
        if m.start() > at:
            held.append(html[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name in BLOCKS or name in ASIDE:
            end_block()
        elif name == "br":
            held.append(" ")
        if name in BLOCKS and path and (path[-1].name in OPEN_ENDED or path[-1].name == name and name not in REGIONS):
            path.pop()
            if m[2] and name not in REGIONS:
                continue
        if m[2]:
            if any(name == e.name for e in path):
                while path.pop().name != name:
                    pass
        elif (name in BLOCKS or name in ASIDE) and not m[4].endswith("/"):
            new = element(name, m[4], m.start(), any(e.name == "article" for e in path))
            if name in REGIONS or name in ASIDE or new.aside:
                path.append(new)
    held.append(html[at:])
    end_block()
    return out


def part_of(path: tuple[Element, ...], text: str) -> tuple[str, str]:
    """A text's place and a checksum of it, as wrappers hold them."""
    return "\n".join(e.place for e in path), blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def aligned(a: list, b: list) -> list:
    """The wrapper that matches all pages of both. Parts are (place, checksum, pages, characters); a slot has no checksum."""
    out: list = []

    def put(place: str, text: str, pages: int, size: int) -> None:
        if text or not out or tuple(out[-1][:2]) != (place, ""):
            out.append((place, text, pages, size))
        else:
            out[-1] = (place, "", 0, out[-1][3] + size)

    bare = lambda parts: [tuple(p[:2]) for p in parts]
    for kind, i, j, k, m in SequenceMatcher(None, bare(a), bare(b), autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(a[i:j], b[k:m], strict=True):
                put(x[0], x[1], x[2] + y[2], x[3] + y[3])
        else:
            varied = dict.fromkeys({p[0] for p in a[i:j]} & {p[0] for p in b[k:m]}, 0)
            for place, _, _, size in (*a[i:j], *b[k:m]):
                if place in varied:
                    varied[place] += size
            for place, text, pages, size in (*a[i:j], *b[k:m]):
                if place not in varied:
                    put(place, text, pages, size)
                elif varied[place] is not None:
                    put(place, "", 0, varied[place])
                    varied[place] = None
    return out


def article_place(varying: Counter) -> str:
    """The innermost place that holds ``ARTICLE_SHARE`` of the varying characters, which ``varying`` counts by place.

    Places named like surroundings don't count. Without text elsewhere it is the whole page.
    """
    held: Counter = Counter()
    for place, size in varying.items():
        parts = place.split("\n")
        if not any(p.split(" ")[0] in ASIDE or ASIDE_WORDS.search(p) for p in parts):
            held.update({"\n".join(parts[:k]): size for k in range(len(parts) + 1)})
    return max((p for p, n in held.items() if n and n >= ARTICLE_SHARE * held[""]), key=lambda p: (p.count("\n"), len(p)), default="")


def host_of(url):
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, template) from all rows of ``pages`` (host, html): the place of a host's article, and the texts that its
    pages repeat, as JSON.

    Each task aligns the pages that it reads. Only its wrappers are sent on, and are aligned in groups before the last
    alignment, so a host of any size is spread over all tasks.
    """
    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[list, Counter]] = {}

        def handed_on() -> pa.RecordBatch:
            rows = [pa.array(list(known), pa.string()), pa.array([json.dumps(x) for x in known.values()], pa.string())]
            known.clear()
            return pa.RecordBatch.from_arrays(rows, ["host", "wrapper"])

        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                page = [(*part_of(path, text), 1, len(text)) for path, text in text_blocks(html.as_py() or "")]
                wrapper, places = known.get(host, (None, Counter()))
                places.update({p[0] for p in page})
                known[host] = page if wrapper is None else aligned(wrapper, page), places
                if len(known) >= HOSTS:
                    yield handed_on()
        yield handed_on()

    def joined(rows: pa.Table) -> tuple[list, Counter]:
        wrapper, places = None, Counter()
        for parts, counts in map(json.loads, sorted(rows["wrapper"].to_pylist(), key=lambda x: (len(x), x))):
            wrapper = parts if wrapper is None else aligned(wrapper, parts)
            places.update(counts)
        return wrapper or [], places

    def grouped(rows: pa.Table) -> pa.Table:
        return pa.table({"host": rows["host"][:1], "wrapper": [json.dumps(joined(rows))]})

    def inferred(rows: pa.Table) -> pa.Table:
        wrapper, places = joined(rows)
        template = {(place, text) for place, text, n, _ in wrapper if text and n >= TEMPLATE_PAGES and 2 * n > places[place]}
        varying: Counter = Counter()
        for place, text, _, size in wrapper:
            varying[place] += size if (place, text) not in template else 0
        article = article_place(varying) if max(places.values(), default=0) >= TEMPLATE_PAGES else ""
        return pa.table({"host": rows["host"][:1], "template": [json.dumps([article, sorted(template)])]})

    parts = pages.select("host", "html").mapInArrow(streamed, "host string, wrapper string")
    return parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInArrow(
        lambda key, rows: grouped(rows), "host string, wrapper string").groupBy("host").applyInArrow(
        inferred, "host string, template string")


@lru_cache(256)
def _parts(template: str) -> tuple[str, frozenset[tuple[str, str]]]:
    article, texts = json.loads(template)
    return article, frozenset(map(tuple, texts))


def article_text(html: str, template: str = '["", []]') -> str:
    """The text of a page's article, with an empty line between its blocks.

    An element named like surroundings is left out, unless it encloses the article; without an article element, unless
    it holds most of the page's text. An article element is read whole. On other pages the host's article is read, or all
    of a page without it; template text is left out, unless it makes up most of what was read, as on a host of copies.
    """
    blocks = text_blocks(html)
    size = lambda some: sum(len(text) for _, text in some)
    held: Counter = Counter()
    for path, text in blocks:
        for e in path:
            held[e] += len(text)
    within = lambda path: next((k for k, e in enumerate(path) if e.name in ("article", "main")), None)
    spared: set[Element] = set()
    beside = lambda path: any(e.aside and e not in spared for e in path)
    free = size(b for b in blocks if not beside(b[0]))
    articles = {path[:k + 1] for path, _ in blocks if (k := within(path)) is not None}
    if articles:
        largest = max(articles, key=lambda path: (not beside(path), held[path[-1]]))
        if not beside(largest) or held[largest[-1]] > free:
            spared.update(largest)
    if not any(within(path) is not None and not beside(path) for path, _ in blocks):
        spared.update(e for e, n in held.items() if 2 * n > size(blocks) and e.name not in ASIDE - {"form"})
    rest = [b for b in blocks if not beside(b[0])]
    inside = [b for b in rest if within(b[0]) is not None]
    place, known = _parts(template)
    if not inside and place:
        rest = [b for b in rest if f"{part_of(*b)[0]}\n".startswith(f"{place}\n")] or rest
    marked = lambda path: any(e.name == "article" for e in path)
    slots = [b for b in inside or rest if marked(b[0]) or part_of(*b) not in known]
    if not inside and slots:  # elements that hold nothing but template
        varied = {path for path, _ in slots}
        rest = [b for b in rest if b[0] in varied]
    whole = inside or rest
    return "\n\n".join(text for _, text in (slots if 2 * size(slots) >= size(whole) else whole))


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html). A null or empty page has an empty text.

    Pages without a readable host share one wrapper. Repeated rows are read once each.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    found = stage(wrappers(pages), "page-wrappers")
    kind = pages.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(html.as_py() or "", template or '["", []]') for html, template in zip(
                batch.column("html"), batch.column("template").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.join(found, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        read, f"page_id {kind}, url string, text string")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page and its length."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
