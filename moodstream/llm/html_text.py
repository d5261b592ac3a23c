"""Main text of web pages by tree scoring.

The page is read into a light tree. Each paragraph earns points for its length
and its commas; its parent gets all of them, the grandparent half, and so on up.
Points are discounted by the share of text that stands in links. The container
with the most points wins, and siblings that hold prose of their own are kept
with it. Parts that never belong to an article (menus, site headers and footers,
sidebars, notices, adverts, forms, scripts, reader comments) are left out
wherever they stand. Where only a class or id says so, an element that holds the
page's article, or most of its prose, is kept all the same. Sections that stand apart
are joined under their common ancestor. Reading takes time in proportion to the page,
however broken its markup is.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quotes count only after an equals sign, and only if they are closed. In a page that ends with ">", every tag that
#: begins is thus also read to an end, so that no part is searched for it again and again.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title|select)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attrs>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?/][^>]*+>", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new block of text.
BLOCK = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset
 figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table
 tbody td tfoot th thead tr ul""".split())
#: Elements that are never part of an article.
LEFT_OUT = frozenset("nav footer aside form head button dialog menu input object embed".split())
#: Words in a class, id or role that mark parts around an article.
AROUND = frozenset("""ad ads advert adverts advertisement advertising advertisements banner banners breadcrumb breadcrumbs
 comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
 notices pagination pager popup promo promoted promotion related recommended replies respond rail search share sharing
 sidebar signup social sponsor sponsored subscribe toolbar widget widgets complementary contentinfo alert""".split())
#: Those among them that mark what readers wrote and links to other pages, which may be articles of their own.
NOT_THE_ARTICLE = frozenset("comment comments disqus recommended related replies respond".split())
#: Elements whose start tag ends an open paragraph.
ENDS_P = BLOCK - {"br", "body", "html", "caption", "tbody", "td", "tfoot", "th", "thead", "tr"}
#: Start tags that end an open element of the same group.
SAME_LEVEL = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
SIBLING_SHARE = 0.2


class Node:
    """An element: its parent, whether it is left out, and if only by its name; its points, and its text and link lengths.

    `block` is the innermost block that holds it, itself included, `inside` says whether an article does, and `inline`
    counts the elements that are open in a block, by kind, up to the next block.
    """

    __slots__ = ("kind", "parent", "out", "points", "chars", "linked", "children", "names", "block", "inside", "inline")

    def __init__(self, kind: str, parent: Node | None, out: bool = False, names: frozenset[str] = frozenset()):
        self.kind, self.parent, self.out, self.names = kind, parent, out, names
        self.points = self.chars = self.linked = 0
        self.children: list[Node | str | None] = []
        self.block: Node = self if parent is None or kind in BLOCK else parent.block
        self.inside = kind in ("article", "main") or parent is not None and parent.inside
        self.inline: Counter[str] = Counter()


def is_hidden(kind: str, attrs: str, inside_article: bool) -> bool:
    """Whether an element is never part of the article, by its kind or because it isn't shown."""
    if kind in LEFT_OUT or (kind == "header" and not inside_article):
        return True
    if "hidden" not in attrs.lower() and "style" not in attrs.lower() or kind in ("html", "body", "article", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attrs):
        value, name = "".join(values), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" and kind != "a":
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
    return False


def names_around(kind: str, attrs: str) -> frozenset[str]:
    """The words in a class, id or role by which an element is a part around the article."""
    if "=" not in attrs or kind in ("html", "body", "article", "main") and "comment" not in attrs.lower():
        return frozenset()
    return frozenset(part.lower() for name, *values in ATTRIBUTE.findall(attrs) if name.lower() in ("class", "id", "role")
                     for part in NAME_PARTS.findall("".join(values))) & AROUND


def parse(html: str) -> Node:
    """The tree of a page. Texts are strings among the children; None stands for the edge of a block."""
    root = node = Node("", None)
    blocks: Counter[str] = Counter()  # open ones, by kind
    at = 0

    def leave(last: Node) -> Node:
        """Close the open elements up to this one; each is closed once, so this takes no longer than opening them."""
        up = node
        while True:
            (blocks if up.kind in BLOCK else up.block.inline)[up.kind] -= 1
            if up is last:
                return up.parent
            up = up.parent

    for tag in MARKUP.finditer(html + ">"):
        if tag.start() > at:
            node.children.append(html[at:tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        kind, attrs = tag["name"].lower(), tag["attrs"]
        if kind in BLOCK:
            node.children.append(None)
        if tag["end"]:
            if (blocks if kind in BLOCK else node.block.inline)[kind] > 0:
                up = node
                while up.kind != kind:
                    up = up.parent
                node = leave(up)
                if kind in BLOCK:
                    node.children.append(None)
            continue
        if kind in VOID:
            continue
        if node.kind == "head":  # only page data stands in a head; anything else ends it
            node = leave(node)
        if node.block.kind in SAME_LEVEL.get(kind, ()) or node.block.kind == "p" and kind in ENDS_P:
            node = leave(node.block)
        hidden = is_hidden(kind, attrs, node.inside)
        child = Node(kind, node, node.out or hidden)
        if not child.out:
            child.names = names_around(kind, attrs)
        node.children.append(child)
        if not attrs.endswith("/") or kind in BLOCK:
            (blocks if kind in BLOCK else node.block.inline)[kind] += 1
            node = child
    if at < len(html):
        node.children.append(html[at:])
    return root


def walk(root: Node):
    """All kept nodes, parents first; no recursion, as pages may nest thousands of levels."""
    stack = [root]
    while stack:
        node = stack.pop()
        if not node.out:
            yield node
            stack += [c for c in reversed(node.children) if isinstance(c, Node)]


def leave_out_named(root: Node) -> None:
    """Leave out the elements that are named as parts around the article, but not those that hold it.

    The article is the longest <article> or <main> that isn't a reader's comment or a link to another page. On a page
    without one, a named element stays if it holds most of the prose.
    """
    nodes = list(walk(root))
    if not any(n.names for n in nodes):
        return
    prose, around = {id(n): 0 for n in nodes}, {id(n): 0 for n in nodes}  # all prose, and that in named elements
    for node in reversed(nodes):
        own = 0 if node.kind == "a" else sum(len(c.strip()) for c in node.children if isinstance(c, str))
        below = [id(c) for c in node.children if isinstance(c, Node) and not c.out]
        prose[id(node)] = own + (0 if node.kind == "a" else sum(prose[c] for c in below))
        around[id(node)] = prose[id(node)] if node.names else sum(around[c] for c in below)
    plain = prose[id(root)] - around[id(root)]
    others: set[int] = set()
    for node in nodes:
        if node.names & NOT_THE_ARTICLE or node.parent is not None and id(node.parent) in others:
            others.add(id(node))
    holders: set[int] = set()
    for kind in ("article", "main"):
        found = [n for n in nodes if n.kind == kind and not n.names]
        # A wrapper may be named after the comments that it holds besides the article.
        up = max([n for n in found if id(n) not in others] or found, key=lambda n: prose[id(n)], default=None)
        while up is not None:
            holders.add(id(up))
            up = up.parent
    for node in nodes:
        if node.parent is not None and node.parent.out:
            node.out = True
        elif node.names and id(node) not in holders:
            node.out = bool(holders) or 2 * prose[id(node)] <= prose[id(root)] or 4 * plain >= prose[id(node)]


def score(root: Node) -> list[Node]:
    """Fill in lengths and points; returns the kept nodes, parents first."""
    nodes = list(walk(root))
    for node in reversed(nodes):
        own = [c for c in node.children if isinstance(c, str)]
        chars = sum(len(c.strip()) for c in own)
        node.chars += chars
        if node.kind == "a":
            node.linked = node.chars
        if chars and node.parent is not None:
            commas = sum(c.count(",") for c in own)
            gain, up, share = 1 + commas + min(chars / 100, 3), node.parent if node.kind not in ("div", "td") else node, 1.0
            while up is not None and share > 0.1:
                up.points += gain * share
                up, share = up.parent, share / 2
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
    return nodes


def worth(node: Node) -> float:
    return node.points * (1 - node.linked / node.chars) if node.chars else 0.0


def texts_of(node: Node) -> list[str]:
    """The blocks of text below a node in page order, white space evened out."""
    blocks, run, stack = [], [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            run.append(item)
        elif item is None:
            blocks.append("".join(run))
            run = []
        elif not item.out:
            stack += reversed(item.children)
    blocks.append("".join(run))
    return [t for t in (" ".join(unescape(b).split()) for b in blocks) if t]


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none."""
    if not html:
        return ""
    root = parse(html)
    leave_out_named(root)
    nodes = score(root)
    best = max(nodes, key=worth)
    if not best.chars:
        return ""
    up: Node | None = best
    while up is not None:  # an element that says it holds the article settles where the article ends
        if up.kind in ("article", "main"):
            best = up
        up = up.parent
    if best.kind in ("article", "main") or best.parent is None:
        return " ".join(texts_of(best))
    least = SIBLING_SHARE * worth(best)
    strongest = {id(n): worth(n) for n in nodes}
    for node in reversed(nodes):
        if node.parent is not None:
            strongest[id(node.parent)] = max(strongest[id(node.parent)], strongest[id(node)])
    up = best
    while up.parent is not None:  # other strong containers may stand apart, below a common ancestor
        if any(isinstance(c, Node) and not c.out and c is not up and strongest[id(c)] >= least for c in up.parent.children):
            best = up
        up = up.parent
    kept = []
    for child in best.parent.children:
        if isinstance(child, Node) and not child.out and (
                child is best or strongest[id(child)] >= least or child.chars and child.linked < 0.25 * child.chars):
            kept += texts_of(child)
    return " ".join(kept)


def extract_main_text(df: DataFrame, html: str | Column = "html", into: str = "text") -> DataFrame:
    """Add a string column `into` with the main text of each page.

    Every row is kept. A null or empty page, or one without an article, gives an empty text. Nothing of the
    article is shortened; malformed markup is read as browsers do where that is simple.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    column = F.col(html) if isinstance(html, str) else html
    return df.withColumn(into, extract(column.cast("string")))
