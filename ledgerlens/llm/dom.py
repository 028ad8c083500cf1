"""Block trees of web pages, and their alignment by simple tree matching."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|</?([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|</?([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL)
KIND = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul caption".split())
#: Elements whose content is not text of the page, up to their end tag.
HIDDEN = frozenset("iframe noscript object script select style svg template textarea title button".split())
#: Elements around the main text.
ASIDES = frozenset("aside dialog footer form menu nav search".split())
#: Words in a class, id or role that mark menus, notices, adverts, sidebars and comments.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal "
    "nav navbar navigation newsletter notice popup promo related reply replies share sharing sidebar social sponsored subscribe widget".split())
MAIN = frozenset(["article", "main"])
#: A start tag that ends an open element of these kinds, as end tags may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements inside which such an end does not reach outward.
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.IGNORECASE) for tag in HIDDEN}


HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Levels of a tree. Elements nested deeper become children of the last level, so their text stays in order.
MAX_DEPTH = 150


class Node:
    """A block element, or a block of text if ``text`` is set.

    ``aside`` tells by its kind that an element surrounds the main text, ``named``
    that only the words of its class, id or role say so.
    """

    __slots__ = ("label", "children", "text", "aside", "main", "named", "up", "shape")

    def __init__(self, label: str, up: Node | None, aside: bool = False, main: bool = False, named: bool = False, text: str | None = None) -> None:
        self.label, self.up, self.aside, self.main, self.named, self.text = label, up, aside, main, named, text
        self.children: list[Node] = []
        self.shape = 0


@lru_cache(maxsize=20_000)
def _names(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's class, id and role, and whether they mark it as surrounding the main text.

    One word of a class or role does, but all words of an id must, as headings and
    sections are often named for what they are about.
    """
    found = [(kind.lower(), value.strip("\"'").lower()) for kind, value in KIND.findall(attributes)]
    named = False
    if tag not in HEADINGS and tag != "body":
        for kind, value in found:
            words = {w for w in re.split(r"[^a-z]+", value) if w}
            named |= bool(words) and words <= ASIDE_WORDS if kind == "id" else not words.isdisjoint(ASIDE_WORDS)
    return " ".join(value for _, value in found), named


def parse(page: str) -> Node:
    """The tree of a page's blocks; markup inside a block is dropped and character references are decoded."""
    root = Node("", None)
    open_nodes, pieces, at = [root], [], 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            top = open_nodes[-1]
            open_nodes[:MAX_DEPTH][-1].children.append(Node("#", top, top.aside, top.main, text=text))

    def close(labels: set[str] | frozenset[str], scope: set[str] | frozenset[str]) -> None:
        for i in range(len(open_nodes) - 1, 0, -1):
            tag = open_nodes[i].label.partition(".")[0]
            if tag in labels:
                del open_nodes[i:]
                return
            if tag in scope:
                return

    while match := TAG.search(page, at):
        pieces.append(page[at : match.start()])
        at = match.end()
        tag = (match[1] or match[3] or "").lower()
        if not tag:
            continue
        if page[match.start() + 1] == "/":
            if tag in BLOCKS:
                flush()
                close({tag}, frozenset())
        elif tag in HIDDEN:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            flush()
            close({"p"}, BLOCKS - {"p"})
            if tag in CLOSES:
                close(CLOSES[tag], SCOPES[tag])
            parent = open_nodes[-1]
            names, named = _names(tag, match[2] or match[4] or "")
            main = parent.main or tag in MAIN
            aside = parent.aside or tag in ASIDES or tag == "header" and not main
            node = Node(f"{tag}.{names}" if names else tag, parent, aside, main, named)
            open_nodes[:MAX_DEPTH][-1].children.append(node)
            if tag != "hr":
                open_nodes.append(node)
    pieces.append(page[at:])
    flush()
    return root


def main_blocks(root: Node) -> list[Node]:
    """The text blocks that may belong to the main text, in page order.

    An article or main element holds it, if there is one. Words in a class, id or
    role count only for what they can mean: they never drop an element around the
    first article nor, on a page without one, around most of the text.
    """
    blocks = text_blocks(root)
    inside = [b for b in blocks if b.main and not b.aside]
    spared: set[int] = set()
    if inside:
        node = inside[0].up
        while node:
            if not node.main or node.label.partition(".")[0] in MAIN:
                spared.add(id(node))
            node = node.up
    else:
        sizes: Counter[int] = Counter()
        for block in blocks:
            node = block.up
            while node:
                if node.named:
                    sizes[id(node)] += len(block.text)
                node = node.up
        total = sum(len(b.text) for b in blocks)
        spared = {key for key, size in sizes.items() if 2 * size > total}
    dropped: dict[int, bool] = {}

    def is_dropped(node: Node | None) -> bool:
        path = []
        while node and id(node) not in dropped:
            path.append(node)
            node = node.up
        state = dropped[id(node)] if node else False
        for node in reversed(path):
            state = state or node.named and id(node) not in spared
            dropped[id(node)] = state
        return state

    return [b for b in (inside or blocks) if not b.aside and not is_dropped(b.up)]


def skeleton(node: Node) -> list:
    """The labels of a tree as nested lists."""
    return [node.label, [skeleton(child) for child in node.children]]


class Wrapper:
    """A skeleton with the number of nodes and a hash of the labels of each subtree."""

    __slots__ = ("label", "children", "size", "shape")

    def __init__(self, label: str, children: list) -> None:
        self.label, self.children = label, [Wrapper(*child) for child in children]
        self.size = 1 + sum(child.size for child in self.children)
        self.shape = hash((label, *[child.shape for child in self.children]))


def shape(node: Node) -> int:
    """Set and return the hash of a subtree's labels; equal to that of an equal wrapper."""
    node.shape = hash((node.label, *[shape(child) for child in node.children]))
    return node.shape


def align(node: Node, wrapper: Wrapper, slots: dict[int, int], number: int = 0) -> None:
    """Match a page's tree with a wrapper's: ``slots`` gets the wrapper's number for each matched text block.

    Roots must have equal labels; children are matched in order so that the most
    nodes agree. :func:`shape` must have seen the tree.
    """
    starts, at = [], number + 1
    for child in wrapper.children:
        starts.append(at)
        at += child.size
    if node.text is not None:
        slots[id(node)] = number
    for i, j in _matched_children(node.children, wrapper.children):
        align(node.children[i], wrapper.children[j], slots, starts[j])


def _matched_children(nodes: list[Node], wrappers: list[Wrapper]) -> list[tuple[int, int]]:
    """Pairs of children in the best ordered matching.

    Children that agree in full at either end are paired at once, which leaves
    the best total as it is; a table of best totals decides on the rest.
    """
    start, last, other = 0, len(nodes), len(wrappers)
    out = []
    while start < min(last, other) and nodes[start].shape == wrappers[start].shape:
        out.append((start, start))
        start += 1
    while last > start and other > start and nodes[last - 1].shape == wrappers[other - 1].shape:
        last, other = last - 1, other - 1
        out.append((last, other))
    rows, columns = nodes[start:last], wrappers[start:other]
    if not rows or not columns:
        return out
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    gains = [[matching(r, c) for c in columns] for r in rows]
    for i in range(len(rows)):
        for j in range(len(columns)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gains[i][j])
    i, j = len(rows), len(columns)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.append((start + i, start + j))
    return out


def matching(node: Node, wrapper: Wrapper) -> int:
    """Nodes in the largest matching of two trees that keeps order and ancestry."""
    if node.label != wrapper.label:
        return 0
    if node.shape == wrapper.shape:
        return wrapper.size
    best = [0] * (len(wrapper.children) + 1)
    for child in node.children:
        row = [0]
        for j, other in enumerate(wrapper.children):
            row.append(max(row[j], best[j + 1], best[j] + matching(child, other)))
        best = row
    return best[-1] + 1


def text_blocks(node: Node) -> list[Node]:
    """The text blocks of a tree in page order."""
    if node.text is not None:
        return [node]
    return [block for child in node.children for block in text_blocks(child)]
