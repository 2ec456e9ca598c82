"""Reading damaged and deeply nested pages; the pages are made up for the tests."""

from tenderlens.functions import html_pages
from tenderlens.functions.html_pages import find, parse, parse_page, rendered_text
from tests.test_pages import PAGER_NEXT, card, listing


def rendered(html):
    return rendered_text(find(parse(html), tag="div"))


def test_deeply_nested_pages_keep_their_cards():
    deep = "<i>" * 3000 + "Quantity" + "</i>" * 3000
    page = parse_page("listing", listing([card("B/1", "/bid/1", extra=deep)], PAGER_NEXT + "<p>" * 3000))
    assert [c["bid_id"] for c in page["cards"]] == ["B/1"] and page["mentions_awarded"]


def test_rendered_text():
    assert rendered("<div> a <b> b</b>\n c d </div>") == "a b c d"
    assert rendered("<div>a<br><br> b<p>c</p>d</div>") == "a\n\nb\nc\nd"


def test_stray_end_tag_in_a_cell_keeps_the_table():
    html = (
        '<div id="collapseThree"><table><tr><th>Seller</th></tr>'
        "<tr><td>Acme</div></td></tr><tr><td>Beta</td></tr></table></div>"
    )
    rows = parse_page("detail", html)["rows"]
    assert [cell["text"] for row in rows for cell in row] == ["Acme", "Beta"]


def test_a_page_lists_its_elements_without_a_walk(monkeypatch):
    page = parse("<div><p>a<p>b<table><tr><td>c<br></div><td>d</table></div><i>e</i>")
    walked = list(html_pages.elements(find(page, tag="div")))
    monkeypatch.delattr(html_pages, "_walk", raising=False)
    div, *inside, last = html_pages.elements(page)
    assert (div.tag, last.tag) == ("div", "i") and inside == walked
