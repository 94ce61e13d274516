"""The main text of web pages, found with a style tree of each site.

All pages of a host are merged into one tree: elements with the same path of
tags and classes are one node.  A node's importance comes from two entropies
over the pages that have it.  Presentation counts for the node if the pages fill
it in different ways (here: with different numbers of blocks).  Content counts
for it if its texts differ from page to page.  Menus and notices look and read
alike everywhere, so both are near 0; articles are near 1.  Blocks under nodes
of low importance are removed from every page of the host.  Copies of a page
count as one page, or else a copied article would look like a notice.

A site with few pages shows little, and texts that many articles quote would
look like notices.  So markup that states its purpose comes first: navigation,
forms, footers, adverts and reader comments go, and the rest of an ``article``
or ``main`` element stays.  Only whole class, id and role names count, and never
those of elements that hold an article: ``no-sidebar`` on a page's body says
nothing about its text.  Elements inside an article with such a word in a longer
name, as in ``article-header`` or ``share-buttons``, are left to the style tree.

Null and empty pages have an empty text.  Pages without a host are one site.
Every input row gives one output row, repeated rows included.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.url_rules import url_host

MIN_IMPORTANCE = 0.3
MIN_PAGES = 5
#: Weight of content against presentation.
CONTENT_WEIGHT = 0.9
HOST_SHARES = 64

#: Quotes hold an attribute's value only right after "=", and if what follows them can follow a value.
#: All other quotes are strays, so that one apostrophe doesn't swallow the text after it.
ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>])|[^\s>"'][^\s>]*+)?+|["'])*+"""
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})>|<[!?/][^>]*+>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not text.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "object"}
#: Elements that never hold the article, and names that mark such elements.
ASIDE_TAGS = {"head", "title", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "header"}
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice popup promo related search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget complementary".split()
)
#: Names of adverts within a line of text.
ADVERT_NAMES = set("ad ads advert adverts advertisement promo sponsor sponsored".split())
MAIN_TAGS = {"article", "main"}
#: Elements that hold the article whatever their names are, and so do those around them.
HOLDER_TAGS = MAIN_TAGS | {"html", "body"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "col", "embed", "area", "base", "track"}
#: Elements inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements that end an open element of the same kind.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: The style tree decides on UNKNOWN elements and on DOUBTFUL ones, which are parts of an article.
UNKNOWN, MAIN, ASIDE, DOUBTFUL = range(4)


@lru_cache(10_000)
def _named(names: str) -> int:
    """What class, id and role names say: ASIDE for a whole name on the list, DOUBTFUL for a word within one."""
    if not ASIDE_NAMES.isdisjoint(names.split()):
        return ASIDE
    return UNKNOWN if ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)) else DOUBTFUL


def _role(tag: str, named: int, outer: int) -> int:
    """The purpose of an element whose names say ``named``, within one of purpose ``outer``."""
    within = outer in (MAIN, DOUBTFUL)
    if ASIDE in (outer, named) or (tag in ASIDE_TAGS and not (tag == "header" and within)):
        return ASIDE
    if within:
        return DOUBTFUL if DOUBTFUL in (outer, named) else MAIN
    return MAIN if tag in MAIN_TAGS else UNKNOWN


def _names(attributes: str) -> tuple[str, str]:
    """The attributes that name an element, in order, and the names in them."""
    found = list(NAMES.finditer(attributes)) if "=" in attributes else []
    return " ".join(sorted(m[0].lower() for m in found)), " ".join(m[1] or m[2] or m[3] or "" for m in found).lower()


def _node(outer: int, element: str) -> int:
    """The number of a node in the style tree: a hash of its own element and of those around it."""
    return xxhash.xxh3_64_intdigest(f"{outer}/{element}") - (1 << 63)


def page_blocks(page: str) -> list[tuple[int, int, str]]:
    """(node, purpose, text) of each block of text, in page order."""
    blocks: list[tuple[int, int, str]] = []
    # Tag, node and number of each open element; tag, names' meaning and outer element of all elements.
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    elements: list[tuple[str, int, int]] = [("", UNKNOWN, 0)]
    open_tags: Counter[str] = Counter()
    holders = {0}
    line: list[str] = []
    # An advert within a line: its tag, how many such tags are open in it, and the depth of the element around it.
    advert: tuple[str, int, int] | None = None

    def end_block() -> None:
        if line:
            if text := " ".join(html.unescape("".join(line)).split()):
                blocks.append((stack[-1][1], stack[-1][2], text))
            line.clear()

    def close(depth: int) -> None:
        open_tags.subtract(tag for tag, _, _ in stack[depth:])
        del stack[depth:]

    # No tag ends after the last ">".
    at, last = 0, page.rfind(">") + 1
    while at < len(page):
        token = TOKEN.search(page, at, last)
        if not advert:
            line.append(page[at : token.start() if token else len(page)])
        if token is None:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            if token[0].startswith("<!--") and not token[0].endswith("-->"):
                break
            continue
        if tag in RAW:
            if not token[1]:
                end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
                at = end.start() if end else len(page)
            continue
        if tag in INLINE:
            if advert:
                if tag == advert[0]:
                    n_open = advert[1] + (-1 if token[1] else 1)
                    advert = (tag, n_open, advert[2]) if n_open else None
            elif tag == "br":
                line.append(" ")
            elif not token[1] and tag not in VOID and not ADVERT_NAMES.isdisjoint(_names(token[3])[1].split()):
                advert = (tag, 1, len(stack))
            continue
        end_block()
        if tag in VOID:
            continue
        if open_tags[tag] and (token[1] or tag in SELF_CLOSING):
            # Lists and tables hold their own items, so an item doesn't close one outside.
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
                if not token[1] and stack[depth][0] in ("ul", "ol", "table", "dl"):
                    break
        if advert and len(stack) < advert[2]:
            advert = None
        if not token[1]:
            if tag == "body":
                close(1)
            attributes, names = _names(token[3])
            number = len(elements)
            # An article within an article is a comment on it or the like, so what is around it may still be an aside.
            if tag in HOLDER_TAGS and not (tag == "article" and open_tags["article"]):
                holders.add(number)
                for _, _, outer in reversed(stack):
                    if outer in holders:
                        break
                    holders.add(outer)
            elements.append((tag, _named(names) if names else UNKNOWN, stack[-1][2]))
            stack.append((tag, _node(stack[-1][1], f"{tag} {attributes}"), number))
            open_tags[tag] += 1
    end_block()
    purposes = [UNKNOWN]
    for number, (tag, named, outer) in enumerate(elements[1:], 1):
        purposes.append(_role(tag, UNKNOWN if number in holders else named, purposes[outer]))
    return [(node, purposes[number], text) for node, number, text in blocks]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each page its blocks; ``alike`` is the number of a page's blocks that the style tree has under the same node."""
    block = pa.struct([("node", pa.int64()), ("purpose", pa.int8()), ("alike", pa.int64()), ("text", pa.string())])
    for batch in batches:
        out = []
        for page in batch.column("html"):
            blocks = page_blocks(page.as_py() or "")
            alike = Counter(node for node, purpose, _ in blocks if purpose in (UNKNOWN, DOUBTFUL))
            out.append([{"node": n, "purpose": p, "alike": alike[n], "text": t} for n, p, t in blocks])
        yield pa.record_batch([*batch.columns[:3], pa.array(out, pa.list_(block))], ["page_id", "url", "host", "blocks"])


def node_importance(parsed: DataFrame) -> DataFrame:
    """(host, node, importance) of the nodes without a stated purpose that enough pages of a host share."""
    style = lambda b: F.struct(b["node"].alias("node"), F.lit(True).alias("style"), b["alike"].alias("value"))
    content = lambda b: F.struct(b["node"].alias("node"), F.lit(False).alias("style"), F.xxhash64(b["text"]).alias("value"))
    decided = F.filter("blocks", lambda b: b["purpose"].isin(UNKNOWN, DOUBTFUL))
    # Adverts and comments may differ between copies of a page, so they don't tell pages apart.
    page = F.xxhash64(F.filter("blocks", lambda b: b["purpose"] != ASIDE)).alias("page")
    features = parsed.select("host", page, F.explode(F.concat(F.transform(decided, style), F.transform(decided, content))).alias("f"))
    features = features.select("host", "page", "f.*").distinct()
    counted = features.groupBy("host", "node", "style", "value").count()
    n, style = F.col("count"), F.col("style")
    summed = counted.groupBy("host", "node").agg(
        F.sum(F.when(style, n)).alias("pages"),
        F.sum(F.when(style, n * F.log(n))).alias("style_sum"),
        F.avg(F.when(~style, F.log(n))).alias("text_entropy"),
    )
    pages = F.col("pages")
    presentation = (F.log(pages) - F.col("style_sum") / pages) / F.log(pages)
    content = 1 - F.least(F.col("text_entropy") / F.log(pages), F.lit(1.0))
    importance = CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * presentation
    return summed.where(pages >= MIN_PAGES).select("host", "node", importance.alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of each page, its blocks parted by blank lines."""
    kind = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, url string, host string, blocks array<struct<node:long,purpose:tinyint,alike:long,text:string>>"
    parsed = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), "html").mapInArrow(_parse, schema)
    noise = node_importance(parsed).where(F.col("importance") < MIN_IMPORTANCE).groupBy("host").agg(F.collect_set("node").alias("noise"))
    # One host may hold a large part of all pages: its pages are spread over several keys, its short list is copied to each.
    spread = parsed.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_SHARES)).cast("int"))
    copied = noise.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))))
    marked = spread.join(copied, ["host", "share"], "left")
    noisy = F.coalesce("noise", F.array().cast("array<long>"))
    stays = F.filter("blocks", lambda b: (b["purpose"] == MAIN) | (b["purpose"].isin(UNKNOWN, DOUBTFUL) & ~F.array_contains(noisy, b["node"])))
    text = F.array_join(F.transform(stays, lambda b: b["text"]), "\n\n")
    return marked.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
