"""Main text of web pages, with each site's template removed.

Pages of one host share menus, notices and footers.  Every element subtree is
hashed, the hashes are counted per host in Spark, and subtrees that recur on many
pages of their host are deleted.  Elements that are never article text go by
their tag or by what their class, id or role says, so pages of a host seen only
once are cleaned as well.  All other text is kept.  Where a page marks its article,
that decides about headers: those inside hold the title, others are furniture.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.staging import staged, text_version
from candela.sources.tables import read_table

MIN_PAGES = 5

# Attributes as browsers read them: a quote opens a value only behind an equals sign.
ATTRIBUTES = r"""(?:[\s/]++|=?+[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))?+)*+"""
TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES}=*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
NAMING = frozenset(("class", "id", "role"))
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title")}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
# Elements that mark the article; a header in one belongs to the text.
MARKS = frozenset(("article", "main"))
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# Whole class, id and role names of page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer header menu nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Words that only say what part of a page a name is for, as in "site-footer" or "comment-list".
PARTS_OF_PAGES = frozenset("area bar block body bottom box container content entry global group inner item items left list main outer page panel right section site thread top wrap wrapper".split())
# Elements that hold or head the text, whatever they are named.
NEVER_FURNITURE = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
# An opening tag on the left closes an open element on the right.
CLOSES = {"p": ("p",), "li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
BLOCKS_END_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())

# Elements that can be template; single paragraphs and words also recur in articles.
CONTAINERS = frozenset("div dl fieldset ol section table ul".split())

SUBTREES = "host string, version long, content long, subtree long"
TEXTS = "page_id long, url string, text string, n_chars long"


@dataclass
class Element:
    tag: str
    furniture: bool = False
    parts: list[str | Element] = field(default_factory=list)
    subtree: int = 0


def _is_furniture(name: str) -> bool:
    words = {word for word in re.split("[-_]+", name) if word} - PARTS_OF_PAGES
    return bool(words) and words <= FURNITURE


def _names_furniture(attributes: str) -> bool:
    named = [a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes) if name.lower() in NAMING]
    return any(map(_is_furniture, " ".join(named).lower().split()))


def parse(page: str) -> Element:
    """The element tree of ``page``; unclosed and stray tags are tolerated."""
    root = Element("")
    stack, at = [root], 0
    while found := TOKEN.search(page, at):
        if found.start() > at:
            stack[-1].parts.append(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        ended = CLOSES.get(tag, ("p",) if tag in BLOCKS_END_P else ())
        while stack[-1].tag in ended:
            stack.pop()
        element = Element(tag, tag not in NEVER_FURNITURE and _names_furniture(attributes))
        stack[-1].parts.append(element)
        if tag in RAW:
            end = RAW[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(element)
    stack[-1].parts.append(page[at:])
    return root


def hash_subtrees(element: Element) -> list[int]:
    """Hash every subtree that holds text, in the tree itself; returns the hashes of containers.

    Furniture is passed over, as it goes anyway and can differ from page to page.
    What stands inside a marked article is text, even if it recurs.
    """
    hashes: list[int] = []
    order, open_elements = [], [(element, False)]
    while open_elements:
        order.append(open_elements.pop())
        each, marked = order[-1]
        marked = marked or each.tag in MARKS
        open_elements += [(p, marked) for p in each.parts if isinstance(p, Element) and not (p.furniture or p.tag in DROPPED)]
    for each, marked in reversed(order):
        inside = [part.strip() if isinstance(part, str) else part.subtree and str(part.subtree) for part in each.parts]
        if inside := [part for part in inside if part]:
            each.subtree = xxhash.xxh3_64_intdigest("\0".join([each.tag, *inside])) - (1 << 63) or 1
            if each.tag in CONTAINERS and not marked:
                hashes.append(each.subtree)
    return hashes


def main_text(root: Element, template: frozenset[int]) -> str:
    """All text of a hashed tree but page furniture and the subtrees in ``template``."""
    pieces: list[str] = []
    queue: list[tuple[str | Element, bool]] = [(root, False)]
    while queue:
        part, marked = queue.pop()
        if isinstance(part, str):
            pieces.append(html.unescape(part))
        elif not (part.furniture or part.tag in DROPPED or not marked and (part.subtree in template or part.tag == "header")):
            marked = marked or part.tag in MARKS
            edge = [] if part.tag in INLINE else [" "]
            queue += [(each, marked) for each in (*edge, *reversed(part.parts), *edge)]
    return " ".join("".join(pieces).split())


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _page_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        contents = np.zeros(batch.num_rows, np.int64)
        for row, page in enumerate(batch.column(2)):
            root = parse(page.as_py())
            subtrees = set(hash_subtrees(root))
            contents[row] = root.subtree
            rows += [row] * len(subtrees)
            found += subtrees
        held = pa.array(rows, pa.int64())
        columns = [batch.column(0).take(held), batch.column(1).take(held), pa.array(contents).take(held), pa.array(found, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "version", "content", "subtree"])


def _page_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, template in zip(batch.column(2), batch.column(3).to_pylist()):
            root = parse(page.as_py())
            hash_subtrees(root)
            texts.append(main_text(root, frozenset(template or ())))
        columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])


def page_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """The template subtrees on each page that has any: host, version, template.

    A subtree belongs to the template when at least ``min_pages`` pages of the host
    with different contents hold it, however many pages the host has.  Copies of one
    page count once, also where their menus and ads differ.
    """
    subtrees = pages.select("host", "version", "html").mapInArrow(_page_subtrees, SUBTREES).distinct()
    subtrees = staged(subtrees, "page-subtrees")
    counts = subtrees.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n"))
    found = subtrees.join(counts.where(F.col("n") >= min_pages), ["host", "subtree"])
    return found.groupBy("host", "version").agg(F.collect_set("subtree").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space becomes single spaces, and
    blocks are joined by a space.  Null and empty pages have an empty text.

    Returns page_id, url, text, n_chars.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        _host(F.col("url")).alias("host"),
        text_version(F.col("html")).alias("version"),
    )
    templates = staged(page_templates(rows), "page-templates")
    return rows.join(templates, ["host", "version"], "left").select("page_id", "url", "html", "template").mapInArrow(_page_texts, TEXTS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_text(read_table(spark, data_dir, "pages"))
