"""Per-page HTML extraction, run inside ``mapInArrow`` tasks.

Python's ``html.parser`` only tokenizes, and slowly: plain markup is cut into tokens by one pattern, tags
that repeat are read once, and only what the pattern doesn't know goes through the parser's own loop. A small
tree builder applies the HTML5 rules that
matter for the site's markup: void elements, a ``<p>`` closed by the next block element, an
``<li>`` closed by the next ``<li>``, end tags that close their open descendants, and unknown
end tags ignored. Script and style bodies stay text, so card markup inside them is not a card.
Class selectors match whole class tokens.

Only raw values are taken here; every cleaning rule runs afterwards as Spark expressions.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param "
    "source track wbr".split()
)
"""Elements that never have children."""

CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
    "summary table ul li dd dt listing xmp plaintext".split()
)
"""Start tags that close an open ``<p>`` (HTML5 "close a p element")."""

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template button".split())
"""Elements that stop the search for an open element to close."""

SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button caption "
    "center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form "
    "frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input li link "
    "listing main marquee menu meta nav noembed noframes noscript object ol p param plaintext "
    "pre script section select source style summary table tbody td template textarea tfoot th "
    "thead title tr track ul wbr xmp".split()
)
"""HTML5 "special" elements: an end tag of another name does not close past them."""


_SPACE = r"[ \t\n\r\f]"
_ATTRIBUTE = _SPACE + r"""+[a-zA-Z_:][-.:\w]*(?:=(?:"[^"]*"|'[^']*'|[^\s"'=<>`/]+))?"""
PLAIN = re.compile(
    rf"([^<]*)(?:</([a-zA-Z][a-zA-Z0-9]*){_SPACE}*>|(<([a-zA-Z][a-zA-Z0-9]*)(?:{_ATTRIBUTE})*{_SPACE}*/?>)"
    r"|(<!--(?!-?>)[^-]*(?:-[^-]+)*-->)|<!(?i:doctype)[^>]*>)", re.ASCII)
"""Text and the end tag, start tag, comment or document type behind it, where every parser agrees on its end."""


QUOTED = re.compile(rf"""<([a-zA-Z][a-zA-Z0-9]*)((?:{_SPACE}+[a-zA-Z_:][-.:\w]*="[^"]*")*){_SPACE}*(/?)>""", re.ASCII)
PAIR = re.compile(r"""([a-zA-Z_:][-.:\w]*)="([^"]*)\"""", re.ASCII)
"""A start tag whose attributes all have values in double quotes, and such an attribute."""


class _TagReader(HTMLParser):
    """Reads single start tags."""

    def handle_starttag(self, tag, attrs):
        self.found = tag, attrs, False

    def handle_startendtag(self, tag, attrs):
        self.found = tag, attrs, True


def _attributes(attrs: list) -> tuple:
    """Attributes by name, the first of each, and the class tokens."""
    named = {k: (v if v is not None else "") for k, v in reversed(attrs)}
    return named, frozenset(named.get("class", "").split())


def read_tag(markup: str) -> tuple:
    """Name, attributes and classes of a start tag, and whether it closes itself."""
    if plain := QUOTED.fullmatch(markup):
        tag, pairs, closed = plain.groups()
        tag, attrs = tag.lower(), [(name.lower(), unescape(value)) for name, value in PAIR.findall(pairs)]
    else:
        reader = _TagReader()
        reader.feed(markup)
        tag, attrs, closed = reader.found
    return tag, *_attributes(attrs), bool(closed)


class Node:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict, classes: frozenset, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = classes
        self.children: list = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes")
    """Elements whose content is text, whatever markup it looks like."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, frozenset(), None)
        self.stack = [self.root]
        self.open_paragraphs = 0
        self.after_comment = False

    def read(self, html: str) -> None:
        """Build the tree of a whole page."""
        at, match, tags = 0, PLAIN.match, {}
        while token := match(html, at):
            text, end, start, name, comment = token.groups()
            if start and name.lower() in self.CDATA_CONTENT_ELEMENTS:
                closed = re.compile(rf"[^<]*</{name}{_SPACE}*>", re.IGNORECASE | re.ASCII).match(html, token.end())
                if not closed:
                    break
                self.feed(html[at:closed.end()])
                at = closed.end()
                continue
            if text:
                self._append_text(unescape(text) if "&" in text else text)
            if end:
                if end == self.stack[-1].tag and end not in ("html", "body", "head"):
                    self.open_paragraphs -= self.stack.pop().tag == "p"
                else:
                    self.handle_endtag(end.lower())
            elif start:
                if start not in tags:
                    tags[start] = read_tag(start)
                tag, attrs, classes, closes = tags[start]
                self._open(tag, attrs, classes)
                if closes:
                    self._close_itself(tag)
            elif comment:
                self.after_comment = True
            at = token.end()
        self.feed(html[at:])
        self.close()

    def _cut(self, i: int) -> None:
        """Close the open elements from the ``i``-th on."""
        while len(self.stack) > i:
            self.open_paragraphs -= self.stack.pop().tag == "p"

    def _append_text(self, text: str) -> None:
        if not text:
            return
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str) and not self.after_comment:
            kids[-1] += text
        else:
            kids.append(text)
        self.after_comment = False

    def _close_p(self) -> None:
        if not self.open_paragraphs:
            return
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            tag = stack[i].tag
            if tag == "p":
                self._cut(i)
                return
            if tag in SCOPE_BOUNDARY:
                return

    def _close_li(self, names: frozenset) -> None:
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            tag = stack[i].tag
            if tag in names:
                self._cut(i)
                return
            if tag in SPECIAL and tag not in ("address", "div", "p"):
                return

    def handle_starttag(self, tag, attrs):
        self._open(tag, *_attributes(attrs))

    def _open(self, tag: str, attrs: dict, classes: frozenset) -> None:
        if tag == "li":
            self._close_li(frozenset(("li",)))
        elif tag in ("dd", "dt"):
            self._close_li(frozenset(("dd", "dt")))
        if tag in CLOSES_P:
            self._close_p()
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        parent = self.stack[-1]
        node = Node(tag, attrs, classes, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)
            self.open_paragraphs += tag == "p"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self._close_itself(tag)

    def _close_itself(self, tag: str) -> None:
        if tag not in VOID and self.stack[-1].tag == tag:
            self._cut(len(self.stack) - 1)

    def handle_endtag(self, tag):
        if tag in ("html", "body", "head"):
            return
        if tag == "br":
            self.handle_starttag("br", [])
            return
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            t = stack[i].tag
            if t == tag:
                self._cut(i)
                return
            if t in SCOPE_BOUNDARY or (t in SPECIAL and tag not in SPECIAL):
                return

    def handle_data(self, data):
        self._append_text(data)

    def handle_comment(self, data):
        """A comment is a node of its own, so the text after it is a new one."""
        self.after_comment = True

    def parse_marked_section(self, i, report=1):
        """Outside foreign content, ``<![`` starts a comment up to the next ``>``."""
        return self.parse_bogus_comment(i)


def parse(html: str | None) -> Node:
    """Build the element tree of one page."""
    builder = _TreeBuilder()
    if html:
        builder.read(html)
    return builder.root


def descendants(node: Node) -> list:
    """Elements and texts below ``node`` in document order. What a ``template`` holds isn't part
    of the page. Pages can nest deeper than Python may recurse, so this walks with a stack."""
    found, ahead = [], node.children[::-1]
    while ahead:
        child = ahead.pop()
        found.append(child)
        if child.__class__ is Node and child.children and child.tag != "template":
            ahead += child.children[::-1]
    return found


def iter_elements(node: Node) -> list:
    """Descendant elements of ``node`` in document order."""
    return [child for child in descendants(node) if child.__class__ is Node]


def first_by_class(node: Node) -> dict:
    """The first descendant of each class."""
    found: dict = {}
    for element in iter_elements(node):
        for cls in element.classes:
            found.setdefault(cls, element)
    return found


def find_all(node: Node, cls: str) -> list:
    return [e for e in iter_elements(node) if cls in e.classes]


def find_first(node: Node, cls: str) -> Node | None:
    for e in iter_elements(node):
        if cls in e.classes:
            return e
    return None


def find_nested(node: Node, outer, inner) -> list:
    """Elements matching ``inner`` that have an ancestor matching ``outer`` below ``node``
    (the CSS descendant combinator), in document order."""
    within = {id(node): False}
    out = []
    for element in iter_elements(node):
        inside = within[id(element.parent)]
        if inside and inner(element):
            out.append(element)
        within[id(element)] = inside or outer(element)
    return out


def first_text(node: Node | None) -> str | None:
    """The first direct text child (CSS ``::text`` then first)."""
    if node is None:
        return None
    for c in node.children:
        if isinstance(c, str):
            return c
    return None


def text_nodes(node: Node) -> list:
    """All descendant text nodes in document order."""
    return [child for child in descendants(node) if isinstance(child, str)]


def last_text(node: Node | None) -> str | None:
    if node is None:
        return None
    texts = text_nodes(node)
    return texts[-1] if texts else None


def _is_tag(name):
    return lambda e: e.tag == name


def _has_class(cls):
    return lambda e: cls in e.classes


def card_values(card: Node, pos: int) -> dict:
    """The raw values of one ``.aditem`` card."""
    parts = first_by_class(card)
    left = parts.get("aditem-main--top--left")
    right = parts.get("aditem-main--top--right")
    middle = parts.get("aditem-main--middle")
    bottom = parts.get("aditem-main--bottom")
    name = href = description = price = None
    if middle is not None:
        anchors = find_nested(middle, _is_tag("h2"), _is_tag("a"))
        if anchors:
            name = first_text(anchors[0])
            href = anchors[0].attrs.get("href")
        texts = first_by_class(middle)
        description = first_text(texts.get("aditem-main--middle--description"))
        price = first_text(texts.get("aditem-main--middle--price"))
    tags: list = []
    shop = None
    if bottom is not None:
        for tag in find_nested(bottom, _has_class("text-module-end"), _has_class("simpletag")):
            tags.extend(c for c in tag.children if isinstance(c, str))
        shops = find_nested(bottom, _has_class("text-module-oneline"), _is_tag("a"))
        if shops:
            shop = shops[0].attrs.get("href")
    image = parts.get("imagebox")
    icons = first_by_class(right) if right is not None else {}
    return {
        "card_pos": pos,
        "name": name,
        "href": href,
        "description": description,
        "price_text": price,
        "location_text": last_text(left),
        "posted_text": last_text(right),
        "tags": tags,
        "image_link": image.attrs.get("data-imgsrc") if image is not None else None,
        "shop_href": shop,
        "top_ad": "icon-feature-topad" in icons,
        "highlight_ad": "icon-feature-highlight" in icons,
    }


def result_page(root: Node) -> tuple:
    """Cards of a result page, and the href of its next-page link (or None)."""
    cards = [card_values(c, i + 1) for i, c in enumerate(find_all(root, "aditem"))]
    nxt = find_first(root, "pagination-next")
    href = nxt.attrs.get("href") if nxt is not None else None
    return cards, (href or None)


def _all_text(node: Node | None) -> str | None:
    if node is None:
        return None
    return "".join(text_nodes(node))


def catalog_page(root: Node) -> list:
    """Main and sub-categories of a catalogue page, in document order."""
    rows = []
    pos = 0
    mains = find_nested(root, _has_class("contentbox"), _has_class("l-container-row"))
    for row in mains:
        headline = find_first(row, "treelist-headline")
        name = count = None
        if headline is not None:
            anchors = [e for e in iter_elements(headline) if e.tag == "a"]
            name = next((t for t in (first_text(a) for a in anchors) if t is not None), None)
            lights = find_all(headline, "text-light")
            count = next((t for t in (first_text(s) for s in lights) if t is not None), None)
        pos += 1
        rows.append({"cat_pos": pos, "is_main": True, "name": name, "count_text": count,
                     "parent": None, "href": None})
        parent = name
        for li in find_nested(row, _is_tag("ul"), _is_tag("li")):
            anchors = [e for e in iter_elements(li) if e.tag == "a"]
            sub_name = next((t for t in (first_text(a) for a in anchors) if t is not None), None)
            sub_href = next((a.attrs["href"] for a in anchors if "href" in a.attrs), None)
            pos += 1
            rows.append({
                "cat_pos": pos,
                "is_main": False,
                "name": sub_name,
                "count_text": _all_text(find_first(li, "text-light")),
                "parent": parent,
                "href": sub_href,
            })
    return rows


def parse_page(kind: str | None, html: str | None) -> dict:
    """Everything extraction needs from one archived page, in one parse."""
    root = parse(html)
    if kind == "catalog":
        return {"n_cards": None, "next_href": None, "cards": None, "categories": catalog_page(root)}
    cards, nxt = result_page(root)
    return {"n_cards": len(cards), "next_href": nxt, "cards": cards, "categories": None}


PAGE_FIELDS = ("fetch_id", "url", "kind", "crawl_timestamp", "fetched_at", "lane_url", "page_no")


def arrow_schema():
    """Arrow schema of ``parse_batches`` output (the parsed-page table)."""
    import pyarrow as pa

    card = pa.struct([
        ("card_pos", pa.int32()), ("name", pa.string()), ("href", pa.string()),
        ("description", pa.string()), ("price_text", pa.string()), ("location_text", pa.string()),
        ("posted_text", pa.string()), ("tags", pa.list_(pa.string())), ("image_link", pa.string()),
        ("shop_href", pa.string()), ("top_ad", pa.bool_()), ("highlight_ad", pa.bool_()),
    ])
    cat = pa.struct([
        ("cat_pos", pa.int32()), ("is_main", pa.bool_()), ("name", pa.string()),
        ("count_text", pa.string()), ("parent", pa.string()), ("href", pa.string()),
    ])
    return pa.schema([
        ("fetch_id", pa.int64()), ("url", pa.string()), ("kind", pa.string()),
        ("crawl_timestamp", pa.int64()), ("fetched_at", pa.int64()), ("lane_url", pa.string()),
        ("page_no", pa.int32()), ("n_cards", pa.int32()), ("next_href", pa.string()),
        ("cards", pa.list_(card)), ("categories", pa.list_(cat)),
    ])


def parse_batches(batches):
    """``mapInArrow`` body: each input batch of pages becomes a batch of parsed pages."""
    import pyarrow as pa

    schema = arrow_schema()
    for batch in batches:
        cols = batch.to_pydict()
        rows = []
        for i in range(batch.num_rows):
            row = {f: cols[f][i] for f in PAGE_FIELDS}
            row.update(parse_page(cols["kind"][i], cols["html"][i]))
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
