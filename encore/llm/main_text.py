"""Extract the main text of web pages by composite text density.

Every element gets a density: its characters per tag, raised or lowered by how much of
its text and how many of its tags are links.  An element's score is the sum of its
children's densities, so the element that holds many text-rich blocks side by side
scores highest.  The lowest density on the way from the body to that element then says
how dense text must be to count as content elsewhere on the page.  (Sun, Song and Liao,
"DOM based content extraction via text density", SIGIR 2011.)

Elements that by their name, role or class hold menus, adverts, comments and the like
are left out before densities are taken.  Formatting elements such as ``b`` aren't nodes of
their own: they say nothing about layout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, elements whose content isn't markup, and tags with quoted attribute values.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript|xmp)\b(?>[^>]*)>?.*?(?:</(?P=raw)(?=[\s/>])(?>[^>]*)>?|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?>(?:\"[^\"]*\"|'[^']*'|[^>])*))(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

#: Elements that start a line of their own; all others stand inside a line of text.
BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)

#: Elements that never hold the main text.
LEFT_OUT = frozenset(
    "head nav header footer aside form button select option dialog menu menuitem template svg math canvas object "
    "embed applet audio video map frameset".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())

#: Words in class names and ids of blocks that aren't part of an article.
SIDE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside ad ads adv advert adverts "
    "advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "pagination pager widget toolbar skip comment comments disqus respond reply replies".split()
)
REMARKS = frozenset("comment comments disqus respond reply replies".split())
#: With one of these in it, a class name describes the layout, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has with without no".split())

#: Elements closed by the start of one of their kind, unless the element that holds the group comes first.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th"}
GROUPS = frozenset("ul ol menu dl table".split())


@dataclass(slots=True, eq=False)
class Node:
    """A block element, with counts of everything inside it."""

    name: str
    parent: Node | None = None
    skipped: bool = False
    children: list[Node | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    score: float = 0.0

    def blocks(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node) and not c.skipped]

    def above(self) -> Iterator[Node]:
        """The node and what contains it, from the inside out."""
        node = self
        while node is not None:
            yield node
            node = node.parent


def is_side_block(name: str, attributes: str, node: Node) -> bool:
    """Whether an element inside ``node`` is a menu, an advert, a comment or the like.

    An article's own header holds its headline, so it counts as text.
    """
    if name in LEFT_OUT and not (name == "header" and any(n.name == "article" for n in node.above())):
        return True
    if not attributes.strip(" /"):
        return False
    values = {key.lower(): value.strip("\"'") for key, value in ATTRIBUTE.findall(attributes)}
    if "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", ""), re.IGNORECASE):
        return True
    if values.get("role", "").lower() in ROLES:
        return True
    side = REMARKS if name in ("article", "main") else SIDE_WORDS
    for label in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", label).lower()))
        if words & side and not words & LAYOUT_WORDS:
            return True
    return False


def parse(html: str) -> Node:
    """The page's blocks as a tree with their texts; side blocks stay empty and are marked."""
    root = node = Node("body")
    link: Node | None = None  # the block in which a link is open
    place = 0
    for token in TOKEN.finditer(html.replace("\0", "") + "<!>"):
        text = unescape(html[place : token.start()])
        place = token.end()
        if text and not node.skipped:
            node.children.append(text)
            node.chars += len(text.strip())
            if link is not None:
                node.link_chars += len(text.strip())
        name = (token["name"] or "").lower()
        if name == "a":
            link = None if token["close"] else node
            node.link_tags += link is not None
        elif name == "br":
            node.children.append(" ")
        elif name not in BLOCKS and name not in LEFT_OUT:
            continue
        elif token["close"]:
            if any(n.name == name for n in node.above()) and name != root.name:
                closed = None
                while closed is None or closed.name != name:
                    closed, node = node, node.parent
                    link = None if link is closed else link
        else:
            if node.name == "p" and name in BLOCKS:
                node = node.parent
            ends = SIBLINGS.get(name, "").split()
            for open_node in node.above() if ends else ():
                if open_node.name in ends:
                    node = open_node.parent
                if open_node.name in ends or open_node.name in GROUPS:
                    break
            child = Node(name, node, node.skipped or is_side_block(name, token["attributes"], node))
            node.children.append(child)
            if name not in ("hr", "embed"):
                node = child
    return root


def composite_density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag, weighted by how little of the text and how few of the tags are links."""
    if not chars:
        return 0.0
    tags, link_tags, links = max(1, tags), max(1, link_tags), max(1, link_chars)
    base = log(chars / max(1, chars - link_chars) * links + link_share * chars + e)
    return chars / tags * max(0.0, log(chars / links * tags / link_tags, base))


def weigh(root: Node) -> list[Node]:
    """Fill in totals, densities and scores from the leaves up; all nodes in page order of their levels."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.blocks())
    own = [(n.chars, 0, n.link_chars, n.link_tags) for n in nodes]
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.tags += node.tags + 1
        node.parent.link_chars += node.link_chars
        node.parent.link_tags += node.link_tags
    share = root.link_chars / max(1, root.chars)
    for node, text in zip(nodes, own):
        node.density = composite_density(node.chars, node.tags, node.link_chars, node.link_tags, share)
        node.score = composite_density(*text, share)  # text of its own counts as one more child
    for node in nodes[1:]:
        node.parent.score += node.density
    return nodes


def content(root: Node) -> list[Node]:
    """The subtree with the highest score, or all of the article it belongs to.

    Without an article element, blocks beside the path from the body to that subtree
    count too if they are as dense as the least dense block on the path; so do headings before it.
    """
    best = max(weigh(root), key=lambda n: n.score)
    path = list(best.above())
    for node in path:
        if node.name in ("article", "main"):
            return [node]
    threshold = min(n.density for n in path)
    kept = [best]
    for node, parent in zip(path, path[1:]):
        blocks = parent.blocks()
        at = next(i for i, block in enumerate(blocks) if block is node)
        headings = [b for b in blocks[:at] if b.density >= threshold or re.fullmatch("h[1-6]", b.name)]
        kept = headings + kept + [b for b in blocks[at + 1 :] if b.density >= threshold]
    return kept


def text_of(node: Node) -> str:
    """The text below a node: one line per block, white space as single spaces."""
    pieces: list[str] = []
    stack: list[Node | str] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            pieces.append(item)
        elif not item.skipped:
            stack.append("\0")
            stack.extend(reversed(item.children))
            pieces.append("\0")
        elif item.name in BLOCKS:
            pieces.append("\0")
    lines = (" ".join(line.split()) for line in "".join(pieces).split("\0"))
    return "\n".join(filter(None, lines))


def main_text(html: str | None) -> str:
    """The article of a page as text, "" if it has none."""
    if not html:
        return ""
    return "\n".join(filter(None, map(text_of, content(parse(html)))))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "main_text"])


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The main text of every page, as the input row in the struct ``row`` and ``main_text``.

    Blocks become lines; character references are decoded and white space inside a block is one
    space.  A null or empty page, or one without an article, gives an empty text.  Repeated rows
    are handled one by one.  A page is read as a whole, however long it is.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")
    rows = pages.select(columns, F.col(f"`{html}`").alias("html"))
    return rows.mapInArrow(_extract, f"row {rows.schema['row'].dataType.simpleString()}, main_text string")


def run_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    pages = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return pages.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
