"""A small element tree for stored HTML pages, built with the standard library's parser.

Pages are not well-formed XML: tags may be upper-case and closing tags of
cells, rows, paragraphs and list items may be omitted. The builder lowercases
names (``html.parser`` does), implies the omitted end tags the way browsers
do for the common cases, ignores stray end tags, and keeps text nodes in
document order with entities decoded. It is a per-page helper run inside
Spark tasks; it holds one page at a time. Elements refer to their parents
weakly, so a tree is freed as soon as its root is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from weakref import ref

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> first.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table ul dd dt".split()
)
# For a start tag: the open tags it implicitly ends, and the tags that bound the search.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
}


class Element:
    __slots__ = ("tag", "attrs", "children", "_parent", "__weakref__")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self._parent = ref(parent) if parent is not None else None

    @property
    def parent(self) -> "Element | None":
        """The element around this one, as long as the tree's root is held."""
        return self._parent() if self._parent is not None else None

    def elements(self) -> Iterator["Element"]:
        """Child elements in order."""
        return (c for c in self.children if isinstance(c, Element))

    def descendants(self) -> Iterator["Element"]:
        """Descendant elements in document order (pre-order), not including self."""
        stack = list(reversed(list(self.elements())))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed(list(el.elements())))

    def text(self) -> str:
        """All text nodes below, concatenated in document order."""
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def first_text(self) -> str | None:
        """The first text node that is a direct child, or None."""
        return next((c for c in self.children if isinstance(c, str)), None)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.after_comment = False

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _find_open(self, names, bounds) -> int | None:
        """Stack index of the outermost open element in ``names`` inside the nearest bound."""
        found = None
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in bounds:
                break
            if tag in names:
                found = i
        return found

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._find_open({"p"}, {"button", "table", "td", "th", "html"})
            if i is not None:
                self._close_to(i)
        if tag in IMPLIED_END:
            names, bounds = IMPLIED_END[tag]
            i = self._find_open(names, bounds)
            if i is not None:
                self._close_to(i)
        parent = self.stack[-1]
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        # As in browsers, a trailing slash does not close a non-void element.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        # The parser may hand one run of text over in several pieces.
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not self.after_comment:
            children[-1] += data
        elif data:
            children.append(data)
        self.after_comment = False

    def handle_comment(self, data):
        self.after_comment = True


def parse_html(html: str) -> Element:
    """Parse a page into an element tree rooted at a document node."""
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def first(nodes: Iterator[Element], tag: str, cls: str | None = None, **attrs: str) -> Element | None:
    """The first element of ``nodes`` with the tag, class and attribute values."""
    for el in nodes:
        if el.tag != tag or (cls is not None and not el.has_class(cls)):
            continue
        if all(el.attrs.get(k.replace("_", "-")) == v for k, v in attrs.items()):
            return el
    return None
