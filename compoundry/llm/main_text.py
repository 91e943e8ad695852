"""Main text of web pages by wrapper induction: trees of the pages of a host are aligned by simple tree matching."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.frames import picked, table, tidy
from compoundry.llm.tree_matching import Forest, Tree
from compoundry.llm.url_rules import host_and_path
from compoundry.session import materialize

TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>|[^>]*+>)|[!?/][^>]*+(?:>|\Z))", re.S
)
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?")
WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
DIGITS = re.compile(r"\d+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {t: re.compile(rf"</{t}\b", re.I) for t in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp")}
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that make up running text, as bare text (the empty name) does.
FLOW = {"", *"blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th tr".split()}
#: An element that the start of another one of its kind ends, up to the nearest container.
ENDED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "menu", "dl", "table", "select", "article", "section", "div", "body"}
#: Elements that are not the article, unless they hold it.
ASIDE_TAGS = set("nav header footer aside form menu button select dialog head search svg canvas object audio video label input".split())
#: So are elements with a class, id or role made up of these words ...
ASIDE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: ... and, beside them, of words for places and parts of a page.
PLACE_WORDS = set(
    "area bar block body bottom box btn column container content entry form global group holder icons inner item items left links list main outer "
    "page panel post posts primary right row secondary section site slot sticky the thread top unit wrap wrapper".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Open(NamedTuple):
    """An open element: its innermost block node, its innermost mark, and whether it lies in an article."""

    tag: str
    node: int
    mark: int
    article: bool


class Block(NamedTuple):
    """Text between two block boundaries: its node in the tree, its pieces (mark, text), and the text under each mark, white space evened out."""

    node: int
    article: bool
    pieces: list[tuple[int, str]]
    slots: list[tuple[int, str]]


def slots_of(pieces: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """(mark, text) of the text under each mark, white space evened out, unless there is none."""
    own: dict[int, list[str]] = {}
    for mark, text in pieces:
        own.setdefault(mark, []).append(text)
    return [(mark, text) for mark, texts in own.items() if (text := " ".join("".join(texts).split()))]


class Page(NamedTuple):
    """A parsed page: its texts, the mark around each mark, and its tree of block elements and texts in page order.

    A mark is an element that by its tag or names is not the article; 0 stands for none.
    A node's label is its tag with its classes, digits aside; that of a text is empty.
    """

    blocks: list[Block]
    marks: list[int]
    labels: list[str]
    parents: list[int]


def is_aside(tag: str, names: list[str]) -> bool:
    """Whether an element with these names is one beside the article."""
    if tag in ASIDE_TAGS:
        return True
    for name in names:
        words = {w.lower() for w in WORDS.findall(name)}
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLACE_WORDS:
            return True
    return False


def parsed(html: str) -> Page:
    """The tree and texts of a page. Unclosed and stray tags are mended; scripts, styles and comments are left out."""
    stack, opened, marks = [Open("html", 0, 0, False)], Counter(), [0]
    labels, parents = ["html"], [0]
    blocks, pieces, at = [], [], 0

    def end_block() -> None:
        nonlocal pieces
        if pieces and (slots := slots_of(pieces)):
            blocks.append(Block(len(labels), stack[-1].article, pieces, slots))
            labels.append("")
            parents.append(stack[-1].node)
        pieces = []

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1].tag in BLOCKS:
                end_block()
            opened[stack.pop().tag] -= 1

    while True:
        m = TAG.search(html, at)
        if text := html[at : m.start() if m else len(html)]:
            pieces.append((stack[-1].mark, " " if text.isspace() else unescape(text)))
        if not m:
            end_block()
            return Page(blocks, marks, labels, parents)
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if opened[tag]:
                depth = len(stack) - 1
                while stack[depth].tag != tag:
                    depth -= 1
                close(depth)
            continue
        if tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in ("html", "body"):
            continue
        if tag == "br":
            pieces.append((stack[-1].mark, " "))
            continue
        ends = {"p"} if tag in BLOCKS else set()
        ends |= ENDED_BY.get(tag, set())
        if any(opened[t] for t in ends):
            depth = len(stack)
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ends:
                    depth = i
                    ends = ends - {"p"} if stack[i].tag == "p" else ends
                elif stack[i].tag in CONTAINERS:
                    break
            close(depth)
        up = stack[-1]
        node, mark, article = up.node, up.mark, up.article
        given = {k.lower(): a or b or c for k, a, b, c in reversed(ATTRIBUTE.findall(m[3]))} if "=" in m[3] else {}
        classes = given.get("class", "").split()
        names = classes if tag in HEADINGS else [*classes, given.get("id", ""), given.get("role", "")]
        if tag in ("article", "main"):
            article = article or not mark or not is_aside("", names)
        elif is_aside(tag, names) and not (article and tag == "header" and not is_aside("", names)):
            marks.append(mark)
            mark = len(marks) - 1
        if tag in BLOCKS:
            end_block()
            node = len(labels)
            labels.append(" ".join([tag, *[DIGITS.sub("0", c) for c in classes]]))
            parents.append(up.node)
        if tag not in VOID and not m[3].endswith("/>"):
            stack.append(Open(tag, node, mark, article))
            opened[tag] += 1


def holders(slots: list[tuple[int, bool, int]], marks: list[int]) -> set[int]:
    """Marks that stay, from (mark, in an article, length) of a page's varying texts: those around the article.

    Such an element holds most of the text. If there is an article outside, it must hold or lie in one too.
    """
    sizes, articles = [0] * len(marks), [0] * len(marks)
    for mark, article, n in slots:
        sizes[mark] += n
        articles[mark] += n * article
    outside = articles[0]
    for k in range(len(marks) - 1, 0, -1):
        sizes[marks[k]] += sizes[k]
        articles[marks[k]] += articles[k]
    kept = {0}
    for k in range(1, len(marks)):
        if marks[k] in kept and 2 * sizes[k] > sizes[0] and (articles[k] or not outside):
            kept.add(k)
    return kept


def content(page: Page, template: set[int] | frozenset[int] = frozenset()) -> str:
    """The page's texts, one to a line, without the nodes ``template`` and without marked elements beside or in the article."""
    slots = [(m, b.article, len(t)) for b in page.blocks if b.node not in template for m, t in b.slots]
    kept = holders(slots, page.marks)
    lines = []
    for b in page.blocks:
        if b.node not in template:
            own = b.slots if len(b.slots) == 1 else slots_of([(0, t) for m, t in b.pieces if m in kept])
            lines += [t for m, t in own if m in kept]
    return "\n".join(lines)


def main_text(html: str | None) -> str:
    """The main text of a page that has no other page to be aligned with."""
    return content(parsed(html or ""))


def longest_texts(page: Page) -> set[str]:
    """The four longest texts of a page's article, or of the page if it has none, digits aside."""
    slots = [(b, m, t) for b in page.blocks for m, t in b.slots]
    kept = holders([(m, b.article, len(t)) for b, m, t in slots], page.marks)
    texts = {(b.article, DIGITS.sub("", t)) for b, m, t in slots if m in kept}
    inside = any(article for article, _ in texts)
    return set(sorted((t for article, t in texts if article == inside), key=lambda t: (-len(t), t))[:4])


def constant_nodes(page: Page, tree: Tree, same: np.ndarray, seen: np.ndarray) -> set[int]:
    """The nodes that are template, from how many aligned pages have each node (``seen``) and have it unchanged (``same``).

    A whole subtree that stays the same on at least half of the pages that have it is template.
    But headings, paragraphs and other running text stay if text beside them varies, inside an
    article or on a page without one: articles share headings too.
    """
    constant = (same > 0) & (2 * same >= seen)
    flow = [label.split(" ")[0] in FLOW for label in page.labels]
    inside = {b.node for b in page.blocks if b.article}
    for b in page.blocks:
        if b.article:
            i = b.node
            while (i := page.parents[i]) not in inside and i:
                inside.add(i)
    varied = {page.parents[i] for i in range(1, len(flow)) if flow[i] and not constant[i]}
    out: set[int] = set()
    for i in range(1, len(flow)):
        up = page.parents[i]
        if up in out or constant[i] and not (flow[i] and (flow[up] or up in varied) and (i in inside or not inside)):
            out.add(i)
    return out


def texts_of(pages: list[str | None], partners: int = 4) -> list[str]:
    """Main texts of pages of one host: each is aligned with the next ``partners`` pages, in a circle, that aren't copies of it."""
    forest, known = Forest(), [parsed(html or "") for html in pages]
    trees = [forest.tree(p.labels, p.parents, {b.node: "\n".join(t for _, t in b.slots) for b in p.blocks}) for p in known]
    longest = [longest_texts(p) for p in known]
    out = []
    for i, (page, tree) in enumerate(zip(known, trees)):
        same, seen, left = [0] * (len(tree.end) + 1), [0] * (len(tree.end) + 1), partners
        for j in [*range(i + 1, len(known)), *range(i)]:
            if not left:
                break
            if 2 * len(longest[i] & longest[j]) > min(len(longest[i]), len(longest[j])) or not longest[i] or not longest[j]:
                continue
            left -= 1
            for a, b, n in forest.aligned(tree, trees[j]):
                seen[a] += 1
                seen[a + n] -= 1
                if tree.whole[a] == trees[j].whole[b]:
                    same[a] += 1
                    same[a + n] -= 1
        out.append(content(page, constant_nodes(page, tree, np.cumsum(same), np.cumsum(seen))))
    return out


def alike(pages: DataFrame, rows: int = 16, size: int = 8 << 20) -> DataFrame:
    """``pages`` (host, html and others) with ``cell``: pages of a host and, if enough have it, of one layout.

    A layout is the set of classes of a page's larger elements, digits aside. Hosts and layouts
    of any size are dealt into cells of about ``rows`` pages or ``size`` characters.
    """
    classes = F.regexp_extract_all("html", F.lit(r"(?i)<(?:div|section|table|ul|form)\s[^<>]*?class\s*=\s*[\"']?([^\"'<>]+)"), 1)
    names = F.array_sort(F.array_distinct(F.transform(classes, lambda c: F.regexp_replace(c, r"\d+", "0"))))
    placed = pages.withColumn("layout", F.coalesce(F.xxhash64(names), F.lit(0)))
    counts = materialize(placed.groupBy("host", "layout").agg(F.count("*").alias("n"), F.sum(F.length("html")).alias("chars")), "page-layouts")
    common = F.when(F.col("n") >= rows, F.col("layout"))
    groups = counts.groupBy("host", common.alias("group")).agg(F.sum("n").alias("n"), F.sum("chars").alias("chars"))
    parts = F.greatest(F.ceil(F.col("n") / rows), F.ceil(F.coalesce("chars", F.lit(0)) / size))
    large = groups.where(parts > 1).select("host", F.coalesce("group", F.lit(0)).alias("group"), parts.alias("parts"))
    known = counts.select("host", "layout", F.coalesce(common, F.lit(0)).alias("group")).join(large, ["host", "group"])
    part = F.pmod(F.xxhash64("id", "url", "html"), F.coalesce("parts", F.lit(1)))
    return placed.join(materialize(known, "page-groups"), ["host", "layout"], "left").withColumn("cell", F.xxhash64("host", "group", part))


def extracted(pages: DataFrame, id_col: str, url_col: str, html_col: str, rows: int = 16, size: int = 8 << 20) -> DataFrame:
    """(id, url, text) of every row of ``pages``: the main text, empty if there is none.

    The trees of pages of a host are aligned node by node. Subtrees that stay the same from
    page to page are template and go. So do menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments, known by their elements and names, unless they hold
    the article. All other text stays, in page order: character references decoded, white
    space inside a block one space, blocks joined by a line feed. Null and empty pages have
    empty text; null addresses count as one more host; repeated rows and null ids come back
    as given; other columns are ignored.

    Pages are aligned in cells of one host (see ``alike``), so a host of any size is spread over
    many tasks, and a task holds at most ``4 * rows`` pages or about ``4 * size`` characters at a time.
    """
    src = picked(pages, id=id_col, url=url_col, html=html_col).withColumn("host", F.coalesce(host_and_path(F.col("url"))[0], F.lit("")))
    dealt = alike(src, rows, size).select("id", "url", "html", "cell", F.xxhash64("html", "url").alias("place"))
    kind = src.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Scalar, pa.Scalar, str | None]]:
        for b in batches:
            yield from zip(b.column("cell").to_pylist(), b.column("id"), b.column("url"), (h.as_py() for h in b.column("html")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(own: list[tuple]) -> pa.RecordBatch:
            ids, urls = (pa.array([r[k].as_py() for r in own], own[0][k].type) for k in (1, 2))
            return pa.RecordBatch.from_arrays([ids, urls, pa.array(texts_of([r[3] for r in own]), pa.string())], ["id", "url", "text"])

        for _, cell in groupby(whole(batches), key=lambda r: r[0]):
            own, held = [], 0
            for r in cell:
                own.append(r)
                held += len(r[3] or "")
                if len(own) >= 4 * rows or held >= 4 * size:
                    yield results(own)
                    own, held = [], 0
            if own:
                yield results(own)

    ordered = dealt.repartition("cell").sortWithinPartitions("cell", "place", "id")
    return ordered.select("id", "url", "html", "cell").mapInArrow(tidy(run), f"id {kind}, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    found = extracted(table(spark, root, "pages"), "page_id", "url", "html")
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
