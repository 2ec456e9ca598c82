"""A small HTML tree for captured portal pages, and the per-page primitives.

Pages are parsed with the standard library's ``html.parser`` into a light tree,
repaired as a browser would for the parts that matter here: entities decoded,
void elements closed, an implied ``<tbody>`` around table rows, open cells and
rows closed by the next one. Each page yields only compact fields (card texts,
pager texts, table headers and cell texts); all rules that combine them run as
Spark column expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr", "keygen",
}
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "dd", "div", "dl", "dt",
    "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: End tags that may close an open table cell.
TABLE_PARTS = {"td", "th", "tr", "tbody", "thead", "tfoot", "table"}
#: Start tags that end an open paragraph.
CLOSES_PARAGRAPH = BLOCK - TABLE_PARTS - {"body", "html"}
SKIP_TEXT = {"script", "style", "head", "title", "template"}


class Node:
    """An element; it does not know its parent, so that a page's memory is free as soon as
    its tree is dropped."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs=None):
        self.tag = tag
        self.attrs = attrs or {}
        self.children = []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def has_class(self, name):
        return name in (self.attrs.get("class") or "") and name in self.classes()


class Page(Node):
    """The root of a page, which also lists all its elements in document order."""

    __slots__ = ("inside",)


class _TreeBuilder(HTMLParser):
    """Builds the tree in time proportional to the page: where each tag is open is kept at
    hand, so no tag has to search the elements that a broken page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Page("#root")
        self.root.inside = []
        self.stack = [self.root]
        #: for each tag, where its open elements are on the stack
        self.places = defaultdict(list)

    def _open(self, tag, attrs):
        node = Node(tag, attrs)
        self.root.inside.append(node)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.stack))
            self.stack.append(node)
        return node

    def _innermost(self, tags):
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _close_from(self, place):
        while len(self.stack) > place:
            self.places[self.stack.pop().tag].pop()

    def _close_to(self, tags, stop):
        """Closes the innermost open element of these tags, unless one of ``stop`` lies inside it."""
        place = self._innermost(tags)
        if place > self._innermost(stop):
            self._close_from(place)

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        if tag in ("td", "th"):
            self._close_to(("td", "th"), stop=("tr", "table"))
            if self.stack[-1].tag in ("table", "tbody", "thead", "tfoot"):
                self.handle_starttag("tr", [])
        elif tag == "tr":
            self._close_to(("tr",), stop=("table",))
            if self.stack[-1].tag == "table":
                self._open("tbody", {})
        elif tag in ("tbody", "thead", "tfoot"):
            self._close_to(("tbody", "thead", "tfoot"), stop=("table",))
        elif tag in CLOSES_PARAGRAPH:
            self._close_to(("p",), stop=("td", "th", "table", "button"))
            if tag == "li":
                self._close_to(("li",), stop=("ul", "ol"))
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        node = self._open(tag, attrs)
        if self.stack[-1] is node:
            self._close_from(len(self.stack) - 1)

    def handle_endtag(self, tag):
        """Closes the open element of that name; one outside the current cell stays open,
        unless it is part of the table itself."""
        place = self._innermost((tag,))
        if place and (tag in TABLE_PARTS or place > self._innermost(("td", "th"))):
            self._close_from(place)

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def updatepos(self, i, j):
        """Passes over the count of lines, which nothing here reads."""
        return j


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def elements(node: Node):
    """Descendant elements in document order."""
    return iter(node.inside) if isinstance(node, Page) else _walk(node)


def _walk(node: Node):
    stack = [c for c in reversed(node.children) if isinstance(c, Node)]
    while stack:
        n = stack.pop()
        yield n
        if n.children:
            stack += [c for c in reversed(n.children) if isinstance(c, Node)]


def find(node: Node, tag=None, cls=None, id_=None, attr=None):
    for n in elements(node):
        if (tag is None or n.tag == tag) and (cls is None or n.has_class(cls)) and (
            id_ is None or n.attrs.get("id") == id_
        ) and (attr is None or attr in n.attrs):
            return n
    return None


def find_all(node: Node, tag=None, cls=None):
    return [n for n in elements(node) if (tag is None or n.tag == tag) and (cls is None or n.has_class(cls))]


def _strings(node: Node):
    """Text fragments in document order; works at any nesting depth."""
    stack = node.children[::-1]
    while stack:
        c = stack.pop()
        if isinstance(c, str):
            yield c
        elif c.tag not in ("script", "style", "template"):
            stack.extend(reversed(c.children))


def text_content(node: Node) -> str:
    """All descendant text, concatenated."""
    return "".join(_strings(node))


def stripped_text(node: Node) -> str:
    """Each text fragment stripped, empty ones dropped, joined with no separator."""
    return "".join(s.strip() for s in _strings(node) if s.strip())


def rendered_text(node: Node) -> str:
    """Text as a browser renders it: runs of ASCII whitespace collapse to one space,
    also across elements, and vanish beside line breaks. Each ``<br>`` breaks the line;
    a block element stands on lines of its own. No-break spaces stay."""
    text, block_edge = "", object()
    stack = node.children[::-1]
    edge = False
    while stack:
        c = stack.pop()
        if c is block_edge:
            edge = True
        elif isinstance(c, str):
            piece = re.sub("[ \t\n\r\f]+", " ", c)
            if edge and piece.strip(" "):
                text = text.rstrip(" ")
                text += "\n" if text and not text.endswith("\n") else ""
                edge = False
            text += piece.lstrip(" ") if not text or text[-1] in " \n" else piece
        elif c.tag == "br":
            text, edge = text.rstrip(" ") + "\n", False
        elif c.tag in BLOCK:
            edge = True
            stack += [block_edge, *reversed(c.children)]
        elif c.tag not in SKIP_TEXT:
            stack.extend(reversed(c.children))
    return text.strip(" \n")


def _first_text_sibling_after(node: Node, root: Node) -> str:
    siblings = next(n.children for n in (root, *elements(root)) if any(c is node for c in n.children))
    idx = next(i for i, c in enumerate(siblings) if c is node)
    for c in siblings[idx + 1:]:
        if isinstance(c, str):
            return c.strip()
    return ""


def _card_fields(card: Node, pos: int) -> dict:
    bid_id, href = "", None
    for header in find_all(card, cls="block_header"):
        link = next((a for a in find_all(header, tag="a") if a.has_class("bid_no_hover")), None)
        if link is not None:
            bid_id = text_content(link).strip()
            href = link.attrs.get("href")
            break
    title = ""
    for body in find_all(card, cls="card-body"):
        link = find(body, tag="a", attr="data-content")
        if link is not None:
            content = (link.attrs.get("data-content") or "").strip()
            title = content if content else rendered_text(link).strip()
            break
    quantity = ""
    strong = next((s for s in find_all(card, tag="strong") if "Quantity" in text_content(s)), None)
    if strong is not None:
        quantity = _first_text_sibling_after(strong, card)
    buyer = ""
    col = find(card, cls="col-md-5")
    if col is not None:
        buyer = rendered_text(col).replace("Department Name And Address:", "", 1).strip()

    def span_text(cls):
        span = next((s for s in find_all(card, tag="span") if s.has_class(cls)), None)
        return text_content(span).strip() if span is not None else ""

    return {
        "card_pos": pos, "bid_id": bid_id, "href": href, "title": title, "quantity": quantity,
        "buyer": buyer, "start_date": span_text("start_date"), "end_date": span_text("end_date"),
    }


def _cards(root: Node) -> list[Node]:
    seen, cards = set(), []
    for box in elements(root):
        if box.attrs.get("id") == "bidCard":
            for n in elements(box):
                if n.has_class("card") and id(n) not in seen:
                    seen.add(id(n))
                    cards.append(n)
    order = {id(n): i for i, n in enumerate(elements(root))}
    return sorted(cards, key=lambda n: order[id(n)])


def _pager(root: Node) -> dict:
    pager = find(root, cls="pagination2")
    if pager is None:
        return {"has_pager": False, "current_text": None, "page_links": [], "has_span_next": False,
                "has_a_next": False}
    current = next(
        (s for s in find_all(pager, tag="span")
         if s.has_class("current") and not s.has_class("prev") and not s.has_class("next")),
        None,
    )
    return {
        "has_pager": True,
        "current_text": None if current is None else rendered_text(current).strip(),
        "page_links": [rendered_text(a).strip() for a in find_all(pager, tag="a") if a.has_class("page-link")],
        "has_span_next": any(s.has_class("next") for s in find_all(pager, tag="span")),
        "has_a_next": any(a.has_class("next") for a in find_all(pager, tag="a")),
    }


def _challenge(root: Node) -> bool:
    for n in elements(root):
        if n.attrs.get("id") == "challenge-running":
            return True
        if n.tag == "iframe":
            src = n.attrs.get("src") or ""
            if "captcha" in src or "turnstile" in src:
                return True
    return False


def _vendor_table(root: Node):
    for panel_id in ("collapseThree", "collapseTwo", "collapseOne"):
        panel = find(root, id_=panel_id)
        if panel is not None:
            table = find(panel, tag="table")
            if table is not None:
                return panel_id, table
    for table in find_all(root, tag="table"):
        heads = [stripped_text(th).lower() for th in find_all(table, tag="th")]
        if any("seller" in h or "vendor" in h for h in heads):
            return "header", table
    return None, None


def _cell(td: Node) -> dict:
    cid = next((s for s in find_all(td, tag="span") if s.has_class("cid")), None)
    span = find(td, tag="span")
    span_first = None
    if span is not None:
        first = span.children[0] if span.children else None
        span_first = first.strip() if isinstance(first, str) else stripped_text(span)
    price = next((s for s in find_all(td, tag="span") if s.has_class("bid_price")), None)
    return {
        "text": stripped_text(td),
        "cid": None if cid is None else stripped_text(cid),
        "span_first": span_first,
        "bid_price": None if price is None else stripped_text(price),
    }


def _result_date(root: Node) -> str:
    for tag in ("div", "span"):
        el = next((n for n in find_all(root, tag=tag) if n.has_class("result_date")), None)
        if el is not None:
            return stripped_text(el)
    return ""


def _body_text_lower(root: Node) -> str:
    body = find(root, tag="body") or root
    return text_content(body).lower()


def is_challenge(html: str) -> bool:
    """Whether a page is a bot challenge (challenge element or captcha iframe)."""
    return _challenge(parse(html))


def parse_page(kind: str, html: str) -> dict:
    """The compact fields of one page; listing fields for listings, table fields
    for detail pages, the challenge flag for both."""
    root = parse(html)
    out = {"challenge": _challenge(root)}
    if kind == "listing":
        cards = _cards(root)
        out.update(
            n_cards=len(cards),
            cards=[_card_fields(c, i) for i, c in enumerate(cards)],
            mentions_awarded="awarded" in _body_text_lower(root),
            **_pager(root),
        )
    elif kind == "detail":
        panel, table = _vendor_table(root)
        out["result_date"] = _result_date(root)
        if table is not None:
            tbody = find(table, tag="tbody")
            rows = []
            if tbody is not None:
                rows = [[_cell(td) for td in find_all(tr, tag="td")] for tr in find_all(tbody, tag="tr")]
            out.update(
                panel=panel,
                headers=[stripped_text(th) for th in find_all(table, tag="th")],
                rows=rows,
            )
    return out


def parse_arrow_batches(batches, schema, markers, at_once=256):
    """Replaces the ``html`` of Arrow batches of captures by the fields in ``schema``.

    ``markers`` are lower-case texts that show a bid. A page that fails to parse gives a
    row with ``error`` set instead of failing the task. The fields of ``at_once`` pages are
    held as Python objects at a time, however large the batches are.
    """
    import pyarrow as pa

    for batch in (b.slice(start, at_once) for b in batches for start in range(0, b.num_rows, at_once)):
        rows = []
        for kind, html in zip(batch.column("kind").to_pylist(), batch.column("html")):
            html = html.as_py()
            row = {"failed": not html, "has_bid_content": False, "challenge": False}
            if html:
                lower = html.lower()
                row["has_bid_content"] = any(marker in lower for marker in markers)
                try:
                    row.update(parse_page(kind, html))
                except Exception as exc:
                    row["error"] = f"{type(exc).__name__}: {exc}"
            rows.append(row)
        kept = batch.drop_columns(["html"])
        fields = pa.RecordBatch.from_pylist(rows, schema=schema)
        yield pa.RecordBatch.from_arrays([*kept.columns, *fields.columns], [*kept.schema.names, *schema.names])
