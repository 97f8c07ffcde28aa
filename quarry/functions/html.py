"""A small, forgiving HTML reader for stored pages.

Builds an element tree with the standard library parser (character
references decoded, unclosed tags tolerated) and answers the few lookups the
page jobs need: elements by tag and class, their text, link targets, and
table cells. It is a per-page helper called from Arrow-batched UDFs.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find_all(self, tag: str, cls: str | None = None):
        return [e for e in self.iter() if e.tag == tag and (cls is None or cls in e.classes())]

    def find(self, tag: str, cls: str | None = None):
        for e in self.iter():
            if e.tag == tag and (cls is None or cls in e.classes()):
                return e
        return None

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in ("script", "style"):
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in _VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Element(tag, {k: (v or "") for k, v in attrs}, self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str | None) -> Element | None:
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def first_text(root: Element | None, tag: str, cls: str | None = None) -> str | None:
    """Stripped text of the first ``tag`` (with class ``cls``), or None when absent."""
    if root is None:
        return None
    e = root.find(tag, cls)
    return None if e is None else e.text().strip()


def links(root: Element | None, base_url: str) -> list[str]:
    """Every ``a href`` resolved against ``base_url`` by the standard relative-reference rules."""
    if root is None:
        return []
    return [urljoin(base_url, a.attrs["href"]) for a in root.find_all("a") if "href" in a.attrs]


def _owning_table(node: Element) -> Element | None:
    p = node.parent
    while p is not None and p.tag != "table":
        p = p.parent
    return p


def table_cells(root: Element | None) -> list[tuple]:
    """(table_class, row, col, text) for every th/td of every table; rows and cells counted from 1."""
    if root is None:
        return []
    out = []
    for table in root.find_all("table"):
        cls = table.attrs.get("class")
        rows = [tr for tr in table.find_all("tr") if _owning_table(tr) is table]
        for r, tr in enumerate(rows, start=1):
            cells = [c for c in tr.iter() if isinstance(c, Element) and c.tag in ("th", "td")
                     and c is not tr and _owning_table(c) is table and _row_of(c) is tr]
            for k, cell in enumerate(cells, start=1):
                out.append((cls, r, k, cell.text().strip()))
    return out


def _row_of(node: Element) -> Element | None:
    p = node.parent
    while p is not None and p.tag != "tr":
        p = p.parent
    return p
