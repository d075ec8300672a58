"""Main text of web pages by composite text density.

Menus, adverts and other parts that markup names as such are left out.  Every
remaining node of the page's tree gets a density: its characters per tag, less
where much of the text is links.  The node whose children have the largest sum
of densities lies in the article, and the least density from there up to the body
is the threshold of dense text.  Density grows with length, so it finds the
article but does not judge its parts: the outermost article or main element around
the densest node is kept whole, with its headings, short sections and lists.
Without one, it is the outermost element below the body that holds all dense text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?A-Za-z][^>]*+>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAMES = (
    "ads? adverts? advertisement sponsor(?:ed)? promo banner menu nav(?:bar|igation)? breadcrumbs? side-?bar footer masthead cookies? consent notice "
    "alert popup modal newsletter subscribe share social related comments? complementary contentinfo"
).replace(" ", "|")
#: Names of parts that are left out; outside an article also as a part of a name, as in ``top-menu``.
SKIPPED_NAMES = re.compile(rf"(?:^|[\s_-])(?:{NAMES})(?:$|[\s_-])", re.I)
WHOLE_NAMES = re.compile(rf"(?:^|\s)(?:{NAMES})(?:$|\s)", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Their content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
SKIPPED = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CELLS = {"td", "th", "caption", "colgroup"}
GROUPS = {"thead", "tbody", "tfoot"}
#: An opening tag ends these open elements, up to the nearest element that may hold both.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "rt": {"rt", "rp"}, "rp": {"rt", "rp"}}
ENDS |= {"td": CELLS, "th": CELLS, "tr": CELLS | {"tr"}} | dict.fromkeys(GROUPS, CELLS | {"tr"} | GROUPS)
HOLDERS = {"ul", "ol", "dl", "menu", "table", "select", "button"}


class Node:
    __slots__ = ("tag", "parent", "open", "items", "chars", "link_chars", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent, self.items = tag, parent, []
        above = parent.open if parent else frozenset()
        self.open = above if tag in above else above | {tag}  # the tags of this element and all around it
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


def after_start(at: Node, tag: str) -> Node:
    """The element that holds a new ``tag``, once the open elements that it ends are closed."""
    if at.tag == "head":
        return at.parent
    ends, node, ended = ENDS.get(tag, ()), at, None
    if at.open.isdisjoint(ends) and not (tag in BLOCKS and "p" in at.open):
        return at
    while node and node.tag not in HOLDERS:
        if node.tag in ends or tag in BLOCKS and node.tag == "p":
            ended = node
        elif node.tag in BLOCKS and node.tag not in ("div", "address") and "td" not in ends:
            break
        node = node.parent
    return ended.parent if ended and ended.parent else at


def after_end(at: Node, tag: str) -> Node:
    """The element that is open after the end tag ``tag``; one that fits no open element changes nothing."""
    node, block = at, None
    if tag not in at.open:
        return at
    while node and node.tag != tag:
        if node.tag == "table" or node.tag in CELLS and "td" not in ENDS.get(tag, ()) and tag != "table":
            return at
        block = node if node.tag in BLOCKS else block
        node = node.parent
    if not node or not node.parent:
        return at
    if tag in BLOCKS or tag in SKIPPED or not block:
        return node.parent
    # a block opened in an inline element outlives it
    if block.parent.items and block.parent.items[-1] is block:
        node.parent.items.append(block.parent.items.pop())
    block.parent = node.parent
    return at


def parse(page: str) -> Node:
    """The tree of a page; unclosed and stray tags are tolerated.

    Skipped elements know their parent, so that they end like all others, but
    are not among its items.
    """
    root = at = Node("html", None)
    end, last = 0, page.rfind(">") + 1  # no tag ends after this
    while True:
        found = TOKEN.search(page, end, last)
        if found and found.end() == last < len(page) and found[0].startswith("<!--") and not found[0].endswith("-->"):
            page = page[:last]  # an open comment reaches to the end
        text = page[end : found.start() if found else len(page)]
        if text:
            if at.tag == "head" and text.strip():
                at = at.parent
            at.items.append(html.unescape(text))
        if not found:
            return root
        end, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            at = after_end(at, tag)
            continue
        if tag in RAW and not found[3].endswith("/"):
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, end)
            end = close.end() if close else len(page)
            continue
        if tag in VOID:
            at.items.append(" ")
            continue
        if tag == "svg" and found[3].endswith("/"):
            continue
        at = after_start(at, tag)
        names = " ".join(n.strip("\"'") for n in NAMED.findall(found[3]))
        inside = not at.open.isdisjoint(("article", "main"))
        named = (WHOLE_NAMES if inside else SKIPPED_NAMES).search(names) and not (inside and tag in HEADINGS)
        child = Node(tag, at)
        if tag not in ("html", "body", "article", "main") and (tag in SKIPPED or tag == "header" and not inside or named):
            at.items.append(" " if tag in BLOCKS else "")
        else:
            at.items.append(child)
        at = child


def measure(root: Node) -> list[Node]:
    """Fill in each node's counts, density and the sum of its children's densities; returns them, parents first."""
    nodes = [root]
    for node in nodes:
        nodes += [x for x in node.items if isinstance(x, Node)]
    for node in reversed(nodes):
        for item in node.items:
            if isinstance(item, str):
                node.chars += len("".join(item.split()))
            else:
                node.chars += item.chars
                node.link_chars += item.link_chars
                node.tags += item.tags + 1
                node.link_tags += item.link_tags + (item.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    share = root.link_chars / max(1, root.chars)
    for node in reversed(nodes):
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            ratio = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * max(0.0, math.log(ratio + 1)) / base
        node.total = sum(x.density for x in node.items if isinstance(x, Node)) or node.density
    return nodes


def lists_links(node: Node) -> bool:
    """Whether a block is several links and little else."""
    return node.tag in BLOCKS and node.link_tags > 1 and 2 * node.link_chars > node.chars


def blocks(node: Node, kept: set[int]) -> Iterator[str]:
    """Text of the kept nodes below ``node`` in page order, one string for each block."""
    parts: list[str] = []
    stack: list[tuple[object, bool]] = [(node, id(node) in kept)]
    while stack:
        item, inside = stack.pop()
        if isinstance(item, str):
            parts += [item] if inside else []
            continue
        if item is None or item.tag in BLOCKS:
            yield " ".join("".join(parts).split())
            parts = []
        if item is not None:
            if item.tag in BLOCKS:
                stack.append((None, inside))
            stack += [(x, inside or isinstance(x, Node) and id(x) in kept) for x in reversed(item.items)]
    yield " ".join("".join(parts).split())


def least_density(way: list[Node]) -> float:
    """The threshold of dense text: the least density on the way from the densest part up to the body."""
    return min((node.density for node in way if node.tag != "html"), default=way[0].density)


def text_holder(nodes: list[Node], way: list[Node]) -> int:
    """The place on ``way``, from the densest part to the root, of the element to keep whole where no markup names the article.

    It is the outermost element below the body that holds all dense text, or
    else the body.
    """
    threshold, places = least_density(way), {id(node): k for k, node in enumerate(way)}
    highest, under = 0, {}
    for node in nodes:  # parents first
        under[id(node)] = places.get(id(node), under.get(id(node.parent), len(way) - 1))
        if id(node) not in places and node.tag in BLOCKS and node.density >= threshold and 2 * node.link_chars <= node.chars:
            highest = max(highest, under[id(node)])
    inner = [k for k, node in enumerate(way) if node.tag not in ("html", "body")]
    return max(highest, inner[-1] if inner else 0)


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    root = parse(page or "")
    nodes = measure(root)
    best = max(nodes, key=lambda n: n.total)
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    marked = [k for k, node in enumerate(way) if node.tag in ("article", "main")]
    holder = marked[-1] if marked else text_holder(nodes, way)
    if not marked:  # lists of links beside the densest part are no text of the page
        for inner, node in zip(way, way[1 : holder + 1]):
            node.items = [x for x in node.items if x is inner or isinstance(x, str) or not lists_links(x)]
    way = way[holder:]
    kept, path, threshold = {id(way[0])}, set(map(id, way)), least_density(way)
    for node in nodes:  # beside the way to the article, other articles, the title and dense parts are text as well
        beside = node.parent and id(node.parent) in path and id(node) not in path
        if node.tag in ("article", "h1") and not lists_links(node) or marked and beside and node.density >= threshold and 2 * node.link_chars <= node.chars:
            kept.add(id(node))
    return "\n".join(b for b in blocks(root, kept) if b)


def extract_text(df: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars``; a null or empty page has an empty text.  Columns of these names are replaced."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return df.withColumn("text", extract(F.col(page))).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
