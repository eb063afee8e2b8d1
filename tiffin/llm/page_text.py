"""Main texts of web pages by wrapper induction.

The block trees of a host's pages are aligned by simple tree matching into one wrapper.
Texts that stand in the same place of a wrapper on many different pages are part of the
host's template; what varies from page to page is content.
"""

from __future__ import annotations

import pickle
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tiffin.llm.page_trees import Node, Shape, Slot, how_many, parse_page, runs, text_hash
from tiffin.llm.url_rules import url_host
from tiffin.session import materialize

#: A text is template if at least this many different pages, and this share of them, have it in one place.
TEMPLATE_PAGES, TEMPLATE_SHARE = 8, 0.8
#: Wrappers of a host that are merged in one task before the last merge.
MERGED_APART = 64

#: Elements that never belong to an article, and words in class, id and role names that mark others.
ASIDE_TAGS = frozenset("head nav footer aside form menu dialog button fieldset".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices "
    "popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: The words of names; one such as has-sidebar or no-comments tells of an element's layout and counts as a whole.
_NAME = re.compile(r"(?<![^\s#])(?:has|no|with|without)-\S+|[a-z]+")
#: Words that only say how a thing is laid out: share-buttons is about sharing, share-price is not.
LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box button buttons column container content entry footer form group header icons "
    "inline inner item items left link links list main page panel post posts right row section site slot story thread top "
    "unit wrap wrapper".split())


def is_aside(node: Node, inside: str) -> bool:
    """Whether a node is a menu, header, footer, sidebar, notice, advert, form or comment.

    ``inside`` is the kind of element that is being read: article, main or none. Within an
    article, names count only if they say nothing else, and ids, which headings have for
    links to them, do not count.
    """
    if node.label in ASIDE_TAGS or node.label == "header" and not inside:
        return True
    if not node.names or node.label == "body":
        return False
    names = node.names.split()
    if any(name[0] == "<" and name[1:] in ASIDE_TAGS for name in names):
        return True
    if inside != "article":
        return not ASIDE_NAMES.isdisjoint(_NAME.findall(node.names))
    words = [set(_NAME.findall(name)) for name in names if name[0] not in "#<"]
    return any(not ASIDE_NAMES.isdisjoint(w) and w <= ASIDE_NAMES | LAYOUT_NAMES for w in words)


def _around_content(root: Node) -> set[int]:
    """The ids of the elements that enclose the page's content and so are no asides, whatever their names.

    These are the main element and those around it, and those around the longest article if
    it is longer than all text outside asides; a teaser in a sidebar is not.
    """
    longest: dict[str, tuple[int, tuple]] = {"article": (0, ()), "main": (0, ())}
    outside = 0

    def measure(node: Node, path: tuple, in_aside: bool) -> int:
        nonlocal outside
        if node.label == "#text":
            outside += 0 if in_aside else len(node.text)
            return len(node.text)
        aside, path = is_aside(node, ""), (*path, id(node))
        size = sum([measure(child, path, in_aside or aside) for child in node.children])
        if (node.label == "main" or node.label == "article" and not aside) and size > longest[node.label][0]:
            longest[node.label] = size, path
        return size

    measure(root, (), False)
    size, path = longest["article"]
    return {*longest["main"][1], *(path if size > outside else ())}


def _articles(node: Node, label: str, around: set[int]) -> list[Node]:
    """The outermost elements of a kind outside asides."""
    if node.label == label:
        return [node]
    return [found for child in node.children if child.children and (id(child) in around or not is_aside(child, ""))
            for found in _articles(child, label, around)]


def page_blocks(root: Node, wrapper: Slot | None = None) -> list[str]:
    """The blocks of a page's main text in page order, without those that its wrapper knows as template."""
    template: set[int] = set()

    def compare(nodes: list[Node], slot: Slot) -> None:
        for node in nodes:
            if node.label == "#text":
                if text_hash(node.text) in slot.texts:
                    template.add(id(node))
                continue
            groups = runs(node)
            for place, (_, members) in zip(slot.find([Shape.of(kind, group) for kind, group in groups]), groups):
                if place is not None:
                    compare(members, place)

    if wrapper is not None:
        compare([root], wrapper)
    blocks: list[str] = []

    def read(node: Node, inside: str) -> None:
        if node.label == "#text":
            if id(node) not in template:
                blocks.append(node.text)
        elif id(node) in around or not is_aside(node, inside):
            for child in node.children:
                read(child, inside)

    around = _around_content(root)
    mains = _articles(root, "article", around) or _articles(root, "main", around)
    for main in mains or [root]:
        for child in main.children:
            read(child, main.label if mains else "")
    return blocks


def _template_only(slot: Slot) -> bool:
    """Keep only the template texts of a wrapper; whether there are any."""
    pages = how_many(slot.pages)
    slot.texts = {text: [] for text, marks in slot.texts.items()
                  if how_many(marks) >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * pages)}
    slot.pages = []
    return any([_template_only(child) for child in slot.slots]) or bool(slot.texts)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One row (host, wrapper) for every host whose ``pages`` (host, html) share template texts.

    All pages count. Every task aligns the pages it reads, host by host, and the partial
    wrappers are then merged in two steps. Pages with the same main text count as one.
    """

    def align(batches):
        wrappers: dict[str, Slot] = {}
        for batch in batches:
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
                root = parse_page(source.as_py())
                longest = max(page_blocks(root), key=len, default=None)
                if longest is not None:
                    mark = hash_mark(longest)
                    wrappers.setdefault(host, Slot("html ")).add([root], mark)
        hosts = list(wrappers)
        yield pa.RecordBatch.from_pydict({
            "host": pa.array(hosts, pa.string()),
            "wrapper": pa.array([pickle.dumps(wrappers[host]) for host in hosts], pa.binary())})

    def merge(last: bool):
        def merged(rows: pd.DataFrame) -> pd.DataFrame:
            whole = pickle.loads(rows["wrapper"].iloc[0])
            for data in rows["wrapper"].iloc[1:]:
                whole.merge(pickle.loads(data))
            if last and not _template_only(whole):
                return rows.iloc[:0][["host", "wrapper"]]
            return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [pickle.dumps(whole)]})
        return merged

    schema = "host string, wrapper binary"
    partial = pages.select("host", "html").mapInArrow(align, schema).withColumn(
        "part", F.pmod(F.xxhash64("wrapper"), F.lit(MERGED_APART)))
    partial = partial.groupBy("host", "part").applyInPandas(merge(False), schema)
    return partial.groupBy("host").applyInPandas(merge(True), schema)


def hash_mark(text: str) -> int:
    """A page's mark: a number spread evenly over 64 bits."""
    return text_hash(text) * 0x9E3779B97F4A7C15 % (1 << 64) ^ text_hash(text) >> 32


def extract_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html), as page_id, url, text and n_chars.

    A page's articles are read if it has any, else its main element, else its body; menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments never
    are, nor texts that belong to the template of the page's host. Blocks are joined by
    line breaks. An element that encloses the page's article is read whatever its name. A null or empty page, or one without content, has an empty text.
    """
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    wrappers = materialize(induce_wrappers(hosted), "wrappers")

    def extract(batches):
        known: dict[str | None, Slot] = {}
        for batch in batches:
            texts = []
            for source, host, data in zip(*(batch.column(i) for i in (2, 3, 4))):
                host = host.as_py()
                if data.is_valid and host not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[host] = pickle.loads(data.as_py())
                texts.append("\n".join(page_blocks(parse_page(source.as_py()), known.get(host))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)["page_id"]
    return hosted.join(wrappers, "host", "left").select("page_id", "url", "html", "host", "wrapper").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint")
