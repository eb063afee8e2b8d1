"""Trees of the blocks of an HTML page, and wrappers that align the trees of many pages."""

from __future__ import annotations

import html
import re
import zlib
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*(?:>|\Z)|[^<]+|<""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_RAW_TEXT = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "select", "title", "object"}
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q s samp small source "
    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that end an open element of the kinds named.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
_SCOPES = frozenset("ul ol dl table html".split())
#: The texts of deeper elements lie side by side in the element at this depth. Each keeps its own element's
#: kind, and its names tell the elements around it (see ``parse_page``).
DEEPEST = 100


class Node(NamedTuple):
    """An element (label and children) or a piece of text (label ``#text``)."""

    label: str
    names: str
    children: list
    text: str = ""


def parse_page(source: str | None) -> Node:
    """The tree of a page's blocks; inline markup only adds to the text of its block.

    An element's names are its classes and role, its id after a ``#``, and, below the deepest
    level of the tree, the kinds and names of those around it, each kind after a ``<``.
    """
    root = Node("html", "", [])
    stack, pieces = [root], []
    source, at = source or "", 0

    def end_text() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                found = Node("#text", "", [], text)
                if len(stack) <= DEEPEST:
                    stack[-1].children.append(found)
                else:
                    stack[DEEPEST - 1].children.append(Node(stack[-1].label, stack[-1].names, [found]))

    def close(kinds: tuple[str, ...], scope: frozenset = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].label in kinds:
                end_text()
                del stack[depth:]
                return
            if stack[depth].label in scope:
                return

    while found := _TOKEN.match(source, at):
        at = found.end()
        name = found[2]
        if name is None:
            if found[0][0] != "<" or found[0] == "<":
                pieces.append(found[0])
            continue
        name = name.lower()
        if name == "br":
            pieces.append(" ")
        elif found[1]:
            if name not in _INLINE:
                close((name,))
        elif name in _RAW_TEXT:
            end = re.compile(rf"</{name}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name not in _INLINE and name != "html":
            end_text()
            if name in _ENDS:
                close(_ENDS[name], _SCOPES)
            elif stack[-1].label == "p":
                stack.pop()
            if name not in _VOID:
                names = " ".join("#" * (key.lower() == "id") + value.strip("\"'") for key, value in _ATTRIBUTE.findall(found[3]))
                if len(stack) > DEEPEST:
                    names = f"{names} <{stack[-1].label} {stack[-1].names}"
                node = Node(name, names.lower(), [])
                if len(stack) < DEEPEST:
                    stack[-1].children.append(node)
                stack.append(node)
    end_text()
    return root


def text_hash(text: str) -> int:
    data = text.encode(errors="replace")
    return zlib.crc32(data) << 32 | zlib.crc32(data[::-1])


def runs(node: Node) -> list[tuple[str, list[Node]]]:
    """The children of a node, with neighbours of the same kind taken together."""
    found: list[tuple[str, list[Node]]] = []
    for child in node.children:
        kind = f"{child.label} {child.names}"
        if found and found[-1][0] == kind:
            found[-1][1].append(child)
        else:
            found.append((kind, [child]))
    return found


class Slot:
    """A node that aligned pages share: ``pages`` holds its smallest page marks, and ``texts`` those of each text."""

    MARKS, TEXTS = 16, 48

    def __init__(self, kind: str):
        self.kind, self.slots, self.pages, self.texts = kind, [], [], {}

    def __reduce__(self):
        return _slot, (self.kind, self.slots, self.pages, self.texts)

    def add(self, nodes: list[Node], mark: int) -> None:
        """Align the children of ``nodes`` with this slot's own, and count their texts under the page's mark."""
        self.pages = _smallest(self.pages, [mark])
        for node in nodes:
            if node.label == "#text":
                self._count(text_hash(node.text), [mark])
                continue
            groups = runs(node)
            for place, (_, members) in zip(self.align([Shape.of(kind, group) for kind, group in groups]), groups):
                place.add(members, mark)

    def merge(self, other: Slot) -> None:
        self.pages = _smallest(self.pages, other.pages)
        for text, marks in other.texts.items():
            self._count(text, marks)
        for place, slot in zip(self.align(other.slots), other.slots):
            place.merge(slot)

    def _count(self, text: int, marks: list[int]) -> None:
        self.texts[text] = _smallest(self.texts.get(text, []), marks)
        if len(self.texts) > 2 * self.TEXTS:
            kept = sorted(self.texts, key=lambda t: (-len(self.texts[t]), self.texts[t]))[:self.TEXTS]
            self.texts = {t: self.texts[t] for t in kept}

    def align(self, shapes: list) -> list[Slot]:
        """The own slot of each shape; a shape that matches none gets a new one in its place."""
        if [slot.kind for slot in self.slots] == [shape.kind for shape in shapes]:
            return list(self.slots)
        pairs = match_children(self.slots, shapes)
        merged, places, at = [], [], 0
        for j, shape in enumerate(shapes):
            if j in pairs:
                merged += self.slots[at:pairs[j] + 1]
                at = pairs[j] + 1
            else:
                merged.append(Slot(shape.kind))
            places.append(merged[-1])
        self.slots = merged + self.slots[at:]
        return places


    def find(self, shapes: list) -> list[Slot | None]:
        """The own slot of each shape, if it has one."""
        if [slot.kind for slot in self.slots] == [shape.kind for shape in shapes]:
            return list(self.slots)
        pairs = match_children(self.slots, shapes)
        return [self.slots[pairs[j]] if j in pairs else None for j in range(len(shapes))]


def _slot(kind: str, slots: list, pages: list, texts: dict) -> Slot:
    slot = Slot(kind)
    slot.slots, slot.pages, slot.texts = slots, pages, texts
    return slot


class Shape(NamedTuple):
    """The kinds of a group of nodes and of what they hold, for matching alone."""

    kind: str
    slots: list

    @classmethod
    def of(cls, kind: str, nodes: list[Node]) -> Shape:
        return cls(kind, [cls.of(k, group) for k, group in runs(nodes[0])] if kind[0] != "#" else [])


def matched_nodes(one, other) -> int:
    """Simple tree matching: the most nodes that two trees share in the same order and nesting."""
    if one.kind != other.kind:
        return 0
    row = [0] * (len(other.slots) + 1)
    for a in one.slots:
        before, row = row, [0]
        for j, b in enumerate(other.slots):
            row.append(max(before[j + 1], row[j], before[j] + matched_nodes(a, b)))
    return 1 + row[-1]


def match_children(ours: list, theirs: list) -> dict[int, int]:
    """For children of ``theirs`` the child of ``ours`` that the best matching pairs them with."""
    size = [[matched_nodes(a, b) for b in theirs] for a in ours]
    best = [[0] * (len(theirs) + 1)]
    for i in range(len(ours)):
        row = [0]
        for j in range(len(theirs)):
            row.append(max(best[i][j + 1], row[j], best[i][j] + size[i][j]))
        best.append(row)
    pairs, i, j = {}, len(ours), len(theirs)
    while i and j:
        if size[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + size[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs[j] = i
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return pairs


def _smallest(one: list[int], other: list[int]) -> list[int]:
    return sorted({*one, *other})[:Slot.MARKS]


def how_many(marks: list[int]) -> float:
    """About how many different marks there were, from the smallest of them (uniform in 64 bits)."""
    return len(marks) if len(marks) < Slot.MARKS else (len(marks) - 1) * 2.0 ** 64 / max(marks[-1], 1)
