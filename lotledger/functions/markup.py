"""A small tolerant HTML reader for captured pages.

Spark's xpath functions need well-formed XML, and captured pages are not
(entities such as &micro;, unclosed cells, truncated bodies). This module
tokenises a page with the standard library's html.parser into a light tree
and answers the few questions the extractors ask: elements by tag, id or
class, table rows and cells, first text node, direct text. It runs inside
Arrow-batched tasks (mapInArrow); every rule applied to the raw strings it
returns is a Spark Column expression.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def has_class(self, name):
        return name in self.classes()

    def iter(self):
        """All descendant elements, in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find_all(self, tag=None, cls=None, id=None):
        for node in self.iter():
            if tag is not None and node.tag != tag:
                continue
            if cls is not None and not node.has_class(cls):
                continue
            if id is not None and node.attrs.get("id") != id:
                continue
            yield node

    def find(self, tag=None, cls=None, id=None):
        return next(self.find_all(tag, cls, id), None)

    def child_elements(self, tag=None):
        return [c for c in self.children if isinstance(c, Element) and (tag is None or c.tag == tag)]

    def texts(self):
        """All descendant text nodes, in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def first_text(self):
        """First descendant text node, untrimmed; None when there is none."""
        return next(self.texts(), None)

    def direct_texts(self):
        return [c for c in self.children if isinstance(c, str)]

    def text(self):
        return "".join(self.texts())


class _TreeBuilder(HTMLParser):
    # Opening one of these closes an open element of the same family first,
    # as browsers do for unclosed cells, rows and paragraphs.
    _IMPLIED = {"td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
                "tr": ({"tr"}, {"table", "thead", "tbody", "tfoot"}),
                "li": ({"li"}, {"ul", "ol"}), "p": ({"p"}, {"div", "td", "th", "body"}),
                "option": ({"option"}, {"select"})}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        rule = self._IMPLIED.get(tag)
        if rule:
            closes, stops = rule
            node = self.current
            while node is not self.root and node.tag not in stops:
                if node.tag in closes:
                    self.current = node.parent
                    break
                node = node.parent
        element = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(element)
        if tag not in VOID_TAGS:
            self.current = element

    def handle_startendtag(self, tag, attrs):
        element = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(element)

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root:
            if node.tag == tag:
                self.current = node.parent
                return
            node = node.parent

    def handle_data(self, data):
        if data:
            children = self.current.children
            if children and isinstance(children[-1], str):
                children[-1] += data
            else:
                children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def table_rows(table: Element) -> list[Element]:
    """Rows of a table (direct or inside thead/tbody/tfoot), not of nested tables."""
    rows = []

    def walk(node):
        for child in node.child_elements():
            if child.tag == "tr":
                rows.append(child)
            elif child.tag in ("thead", "tbody", "tfoot"):
                walk(child)

    walk(table)
    return rows


def cells(row: Element) -> list[Element]:
    return [c for c in row.child_elements() if c.tag in ("td", "th")]


def cell_first_text(row_cells: list[Element], index: int) -> str | None:
    """First text node of the 1-based cell, None when missing or empty."""
    if index - 1 < len(row_cells):
        return row_cells[index - 1].first_text()
    return None
