"""Main text of web pages by wrapper induction.

Pages of one host share a template. A few pages of each host are aligned by simple tree
matching: text that is the same everywhere belongs to the template, text that differs to slots. An
article that holds most of the varying text is the host's content slot; without one, everything
outside of menus and the like is content. Names such as "sidebar" in an element's class are only
hints: where most of a host's varying text stands in such elements, they don't count. The wrapper
learned this way, one small row per host, is then applied to every page of the host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.session import broadcast_if_small, reliable_checkpoint

# Pages of each host that its wrapper is learned from, at most.
PAGES_PER_HOST = 8
SEED = 9
# Shorter texts that stay the same among others that vary are labels, as in tables.
LABEL_WORDS = 3
# Characters of all templates together that may be sent to every task.
BROADCAST_CHARS = 50_000_000

RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "template", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
CONTAINERS = {"article", "body", "center", "div", "html", "main", "section", "table", "tbody",
              "td", "tr"}
BLOCKS = CONTAINERS | {
    "address", "aside", "blockquote", "dd", "details", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "li",
    "nav", "ol", "p", "pre", "summary", "tfoot", "th", "thead", "ul"}
LANDMARKS = {"article", "main"}
# Elements that aren't part of an article, and words of class, id or role that hint at it.
ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav",
              "select"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs",
    "consent", "cookie", "cookies", "footer", "header", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "widget"}
COMMENT_WORDS = {"comment", "comments", "disqus"}
# Names with one of these, such as "no-sidebar", tell how a page is laid out.
LAYOUT_WORDS = {"closed", "has", "no", "off", "open", "with", "without"}
# How surely a text is beside the article.
CONTENT, HINTED, BESIDE = 0, 1, 2
# Hints count if the text without them is at least this share of the text with them.
LEAST_SHARE = 0.25
# Opening one of these closes an open element of the same family.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table"}
DEEPEST_PATH = 40

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LANDMARK = re.compile(r"<(?:article|main)[\s>]", re.I)
_IN_LANDMARK = re.compile(r"/(?:article|main)\b")
_RAW_END = {tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in RAW}


class Piece(NamedTuple):
    """A run of text: the path of its element, whether that is beside the article, and the number
    of its block."""

    path: str
    aside: int
    block: int
    text: str


class _Open(NamedTuple):
    tag: str
    path: str
    aside: int


def read_pieces(html: str) -> Iterator[Piece]:
    """The texts of a page in order. Reads malformed pages as browsers do in the common cases:
    paragraphs, items and cells may lack their end tags, stray end tags are ignored."""
    stack = [_Open("", "", CONTENT)]
    at, block = 0, 0
    while at < len(html):
        mark = html.find("<", at)
        if mark < 0:
            mark = len(html)
        if mark > at:
            yield Piece(stack[-1].path, stack[-1].aside, block, html[at:mark])
        if mark == len(html):
            return
        if html.startswith("<!--", mark):
            end = html.find("-->", mark + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        tag = _TAG.match(html, mark)
        if tag is None:
            if html[mark + 1:mark + 2] in ("!", "?", "/"):
                end = html.find(">", mark)
                at = end + 1 if end >= 0 else len(html)
            else:
                yield Piece(stack[-1].path, stack[-1].aside, block, "<")
                at = mark + 1
            continue
        at = tag.end()
        name = tag[2].lower()
        block += name in BLOCKS
        if tag[1]:
            _close(stack, name)
        elif name in RAW:
            end = _RAW_END[name].search(html, at)
            at = html.find(">", end.start()) + 1 or len(html) if end else len(html)
        elif name == "br":
            yield Piece(stack[-1].path, stack[-1].aside, block, " ")
        elif name not in VOID:
            _open(stack, name, tag[3])


def _close(stack: list[_Open], name: str) -> None:
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag == name:
            del stack[i:]
            return
        if name not in BLOCKS and stack[i].tag in BLOCKS:
            return


def _open(stack: list[_Open], name: str, attributes: str) -> None:
    closes = SIBLINGS.get(name, set())
    for i in range(len(stack) - 1, 0, -1):
        tag = stack[i].tag
        if tag in closes or tag == "p" and name in BLOCKS:
            del stack[i:]
        elif tag in LISTS or tag in CONTAINERS and not closes:
            break
    marks = " ".join(next(filter(None, m), "") for m in _MARKS.findall(attributes)).lower()
    above = stack[-1]
    path = above.path
    if path.count("/") < DEEPEST_PATH:
        path += f"/{name}" + (f".{marks.split()[0]}" if marks.split() else "")
    # An article counts also where its surroundings carry a hint, but not within comments.
    aside = CONTENT if name in LANDMARKS and above.aside == HINTED else above.aside
    if name == "header" and _IN_LANDMARK.search(above.path):
        pass  # the article's own headline
    elif name in ASIDE_TAGS:
        aside = BESIDE
    elif name not in ("html", "body", *LANDMARKS):
        aside = max(aside, _hint(marks))
    stack.append(_Open(name, path, aside))


def _hint(marks: str) -> int:
    """What the names in class, id and role say about an element."""
    found = CONTENT
    for mark in marks.split():
        words = set(re.split(r"[^a-z]+", mark))
        if not words & LAYOUT_WORDS:
            found = max(found, BESIDE if words & COMMENT_WORDS else
                        HINTED if words & ASIDE_WORDS else CONTENT)
    return found


def _placed(path: str, text: str) -> str:
    return f"{path}\n{' '.join(text.split())}"


class Node:
    """A node of a page's tree in which siblings of the same kind are one."""

    def __init__(self, path: str):
        self.path, self.text, self.children = path, "", {}

    def chars(self, varying: set[str]) -> float:
        """Text below the node; constant text counts little."""
        own = len(self.text) * (1.0 if self.path in varying else 0.05)
        return own + sum(c.chars(varying) for c in self.children.values())


def hints_count(pages: list[str]) -> bool:
    """Whether elements whose names hint at it really are beside the article. Only text that
    differs between the pages tells, and only that of articles where there are any."""
    articles = any(_LANDMARK.search(html) for html in pages)
    found = [[(p.aside, _placed(p.path, p.text), len(p.text)) for p in read_pieces(html)
              if p.aside < BESIDE and (not articles or _IN_LANDMARK.search(p.path))]
             for html in pages]
    same = (set.intersection(*[{placed for _, placed, _ in f} for f in found])
            if len(found) > 1 else set())
    chars = [0, 0]
    for pieces in found:
        for aside, placed, length in pieces:
            chars[aside] += length * (placed not in same)
    return chars[CONTENT] >= LEAST_SHARE * chars[HINTED]


def page_tree(html: str, most: int = CONTENT) -> Node:
    root = Node("")
    for piece in read_pieces(html):
        if piece.aside > most or not piece.text.strip():
            continue
        node, path = root, ""
        for step in piece.path.split("/")[1:]:
            path += f"/{step}"
            node = node.children.setdefault(step, Node(path))
        node.text += " ".join(piece.text.split()) + "\n"
    return root


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most nodes that two trees with equal roots have in common in
    the same order and under matched parents, and those pairs."""
    left, right = list(a.children.items()), list(b.children.items())
    best = [[(0, None)] * (len(right) + 1) for _ in range(len(left) + 1)]
    pairs = {}
    for i, (key, x) in enumerate(left):
        for j, (other, y) in enumerate(right):
            best[i + 1][j + 1] = max((best[i][j + 1][0], "up"), (best[i + 1][j][0], "back"))
            if key == other:
                size, pairs[i, j] = match_trees(x, y)
                if best[i][j][0] + size > best[i + 1][j + 1][0]:
                    best[i + 1][j + 1] = (best[i][j][0] + size, "match")
    matched, i, j = [(a, b)], len(left), len(right)
    while i and j:
        step = best[i][j][1]
        if step == "match":
            matched += pairs[i - 1, j - 1]
        i, j = i - (step != "back"), j - (step != "up")
    return best[-1][-1][0] + 1, matched


class Wrapper(NamedTuple):
    """``slot``: path of the article, empty if the whole page may hold content; ``template``:
    texts that are the same on all pages, each after its path; ``most``: how surely a text may
    seem to be beside the article and still count."""

    slot: str
    template: list[str]
    most: int = CONTENT


def induce(pages: list[str]) -> Wrapper:
    """The wrapper of pages that share a template."""
    most = CONTENT if hints_count(pages) else HINTED
    trees = [page_tree(html, most) for html in pages]
    first = max(trees, key=lambda t: t.chars(set()))
    varying, matched, texts = set(), {}, {}
    for tree in trees:
        if tree is not first:
            for mine, other in match_trees(first, tree)[1]:
                matched[mine.path] = matched.get(mine.path, 0) + 1
                lines = texts.setdefault(mine.path, set(mine.text.splitlines()))
                lines.intersection_update(other.text.splitlines())
                if mine.text != other.text:
                    varying.add(mine.path)
    constant = {_placed(p, text) for p, times in matched.items()
                if times == len(trees) - 1 >= 2 for text in texts[p]
                if p not in varying or len(text.split()) >= LABEL_WORDS}
    node = first
    while node.children:
        step, heaviest = max(node.children.items(), key=lambda c: c[1].chars(varying))
        if (step.partition(".")[0] not in CONTAINERS
                or heaviest.chars(varying) < 0.6 * node.chars(varying)):
            break
        node = heaviest
        if step.partition(".")[0] in LANDMARKS:
            inside = [t for t in constant if t.startswith((f"{node.path}/", f"{node.path}\n"))]
            # Articles that are mostly the same are copies, not a template.
            copies = sum(map(len, inside)) > 0.5 * node.chars(set(matched))
            return Wrapper(node.path, [] if copies else sorted(inside), most)
    return Wrapper("", sorted(constant) if varying else [], most)


def extract(html: str | None, slot: str | None, template: frozenset[str] = frozenset(),
            most: int | None = None) -> str:
    """The text of the page's content slot, one line per block, without blocks that hold only
    text of the template. A page without that slot gives its articles, or else everything outside
    of menus, forms and the like."""
    pieces = [p for p in read_pieces(html or "") if p.aside <= (most or CONTENT)]
    inside = [p for p in pieces if slot is not None and f"{p.path}/".startswith(f"{slot}/")]
    if template:
        own = {p.block for p in inside
               if p.text.strip() and _placed(p.path, p.text) not in template}
        inside = [p for p in inside if p.block in own]
    if not any(p.text.strip() for p in inside):
        inside = [p for p in pieces if _IN_LANDMARK.search(p.path)] or pieces
    blocks: dict[int, list[str]] = {}
    for p in inside:
        blocks.setdefault(p.block, []).append(p.text)
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks.values())
    return "\n".join(line for line in lines if line)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))


def learn_wrappers(pages: DataFrame, pages_per_host: int = PAGES_PER_HOST) -> DataFrame:
    """host, slot, template and most: one row per host of ``pages`` (url, html).

    Each host's pages are the ones with the smallest hashes under several seeds, found by an
    aggregate, so that a host of any size gives a few pages and no task sees all of it.
    """
    marked = pages.select(host(F.col("url")).alias("host"), F.xxhash64("html").alias("content"),
                          "html").filter(F.col("html").isNotNull())
    drawn = marked.groupBy("host").agg(F.array(*[
        F.min(F.struct(F.xxhash64(F.lit(SEED + i), "content").alias("draw"), "content"))
        for i in range(pages_per_host)]).alias("_drawn"))
    chosen = reliable_checkpoint(drawn.select(
        "host", F.explode(F.array_distinct(F.col("_drawn.content"))).alias("content")))

    def wrapper(group: pd.DataFrame) -> pd.DataFrame:
        found = induce(sorted(set(group["html"])))
        return pd.DataFrame({"host": [group["host"].iloc[0]], "slot": [found.slot],
                             "template": [found.template], "most": [found.most]})

    return (marked.join(broadcast_if_small(chosen), ["host", "content"])
            .dropDuplicates(["host", "content"]).groupBy("host")
            .applyInPandas(wrapper, "host string, slot string, template array<string>, most int"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of each in ``text`` (an existing column is replaced).

    A null or empty page has an empty text. Pages without a url form a host of their own.
    """

    @F.pandas_udf("string")
    def apply(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for html, slot, template, most in batches:
            yield pd.Series([extract(h, s, frozenset(() if t is None else t), int(m or 0))
                             for h, s, t, m in zip(html, slot, template, most)], dtype=object)

    # One row per host, which may hold a long template.
    wrappers = reliable_checkpoint(learn_wrappers(pages).select(
        F.col("host").alias("_host"), F.struct("slot", "template", "most").alias("_wrapper")))
    chars = wrappers.agg(F.sum(F.length(F.array_join("_wrapper.template", "")))).first()[0] or 0
    if chars <= BROADCAST_CHARS:
        wrappers = broadcast_if_small(wrappers)
    found = lambda field: F.col(f"_wrapper.{field}")
    return (pages.drop("text").join(wrappers, host(F.col("url")) == F.col("_host"), "left")
            .withColumn("text", apply("html", found("slot"), found("template"),
                                      F.coalesce(found("most"), F.lit(CONTENT))))
            .select(*[c for c in pages.columns if c != "text"], "text"))
