"""Extraction of cards, next links and categories from hand-written pages."""

import random

from adtrail.functions import html
from adtrail.functions.html import parse_page

# A result page with one card, made up for the test (invented listing, place and shop).
CARD = """
<article class="aditem">
  <div class="imagebox" data-imgsrc="https://img.example/1.jpg"></div>
  <div class="aditem-main--top--left"><i></i> 01067 Dresden</div>
  <div class="aditem-main--top--right"><i class="icon-feature-highlight"></i> Heute, 14:34</div>
  <div class="aditem-main--middle">
    <h2><a href="/ad/1">Tisch &amp; Stuhl</a></h2>
    <p class="aditem-main--middle--description">Gut erhalten...</p>
    <p class="aditem-main--middle--price">1.250 € VB</p>
  </div>
  <div class="aditem-main--bottom">
    <p class="text-module-end"><span class="simpletag">Versand möglich</span></p>
    <p class="text-module-oneline"><a href="/pro/7">Shop</a></p>
  </div>
</article>
<a class="pagination-next" href="/tische/seite:2/c1"></a>
"""


def test_result_page_card_values():
    page = parse_page("results", CARD)
    assert page["n_cards"] == 1
    assert page["next_href"] == "/tische/seite:2/c1"
    c = page["cards"][0]
    assert c["card_pos"] == 1
    assert c["name"] == "Tisch & Stuhl"
    assert c["href"] == "/ad/1"
    assert c["description"] == "Gut erhalten..."
    assert c["price_text"] == "1.250 € VB"
    assert c["location_text"] == " 01067 Dresden"
    assert c["posted_text"] == " Heute, 14:34"
    assert c["tags"] == ["Versand möglich"]
    assert c["image_link"] == "https://img.example/1.jpg"
    assert c["shop_href"] == "/pro/7"
    assert c["highlight_ad"] is True and c["top_ad"] is False


def test_top_ad_blank_date_no_price_no_image():
    html = """<article class="aditem"><div class="imagebox"></div>
    <div class="aditem-main--top--left"> 10115 Mitte</div>
    <div class="aditem-main--top--right"><i class="icon-feature-topad"></i> </div>
    <div class="aditem-main--middle"><h2><a href="/ad/2">X</a></h2>
    <p class="aditem-main--middle--description">d</p></div>
    <div class="aditem-main--bottom"><p class="text-module-end"></p></div></article>"""
    c = parse_page("results", html)["cards"][0]
    assert c["top_ad"] is True
    assert c["posted_text"] == " "
    assert c["price_text"] is None
    assert c["image_link"] is None
    assert c["tags"] == []
    assert c["shop_href"] is None


def test_br_cuts_description_and_unclosed_paragraph():
    html = """<article class="aditem"><div class="aditem-main--middle"><h2><a href="/a">N</a></h2>
    <p class="aditem-main--middle--description">Wohnung<br>benutzt
    <p class="aditem-main--middle--price">8 €</p></div></article>"""
    c = parse_page("results", html)["cards"][0]
    assert c["description"] == "Wohnung"
    assert c["price_text"] == "8 €"


def test_unclosed_description_does_not_swallow_price():
    html = """<article class="aditem"><div class="aditem-main--middle"><h2><a href="/a">N</a></h2>
    <p class="aditem-main--middle--description">Text<p class="aditem-main--middle--price">5 €</div></article>"""
    c = parse_page("results", html)["cards"][0]
    assert c["description"] == "Text"
    assert c["price_text"] == "5 €"


def test_missing_region_gives_nulls():
    html = """<article class="aditem"><div class="aditem-main--middle"><h2><a href="/a">N</a></h2></div></article>"""
    c = parse_page("results", html)["cards"][0]
    assert c["location_text"] is None
    assert c["posted_text"] is None
    assert c["description"] is None
    assert c["top_ad"] is False


def test_card_markup_inside_script_is_not_a_card():
    html = """<script>var t = '<article class="aditem"><h2><a href="/x">x</a></h2></article>';</script>
    <article class="aditem"><div class="aditem-main--middle"><h2><a href="/a">A</a></h2></div></article>"""
    page = parse_page("results", html)
    assert page["n_cards"] == 1
    assert page["cards"][0]["href"] == "/a"


def test_class_tokens_match_whole_words():
    html = """<div class="aditem-main"><div class="aditemx"></div></div>"""
    assert parse_page("results", html)["n_cards"] == 0


def test_empty_page_and_missing_next_link():
    page = parse_page("results", "<html><body><ul></ul><div class='pagination'></div></body></html>")
    assert page["n_cards"] == 0 and page["cards"] == []
    assert page["next_href"] is None
    assert parse_page("results", '<a class="pagination-next" href="">n</a>')["next_href"] is None


def test_tags_keep_case_and_blanks():
    html = """<article class="aditem"><div class="aditem-main--bottom"><p class="text-module-end">
    <span class="simpletag"> Gesuch</span><span class="simpletag">VERSAND MÖGLICH</span></p>
    <p class="text-module-oneline"><a href="">s</a></p></div></article>"""
    c = parse_page("results", html)["cards"][0]
    assert c["tags"] == [" Gesuch", "VERSAND MÖGLICH"]
    assert c["shop_href"] == ""


# A catalogue page made up for the test: invented categories and counts.
CATALOG = """
<div class="contentbox">
  <div class="l-container-row">
    <h2 class="treelist-headline"><a> Haus, Hof </a><span class="text-light">(1.234)</span></h2>
    <ul>
      <li><a href="/tische/c1">Tische</a><span class="text-light">(1.200)</span></li>
      <li><a href="/misc/c2">Misc</a><span class="text-light">(34)</span>
    </ul>
  </div>
  <div class="l-container-row">
    <h2 class="treelist-headline"><a>Technik</a><span class="text-light">(5)</span></h2>
    <ul><li><a href="/misc/c3">Misc</a><span class="text-light">(5)</span></li></ul>
  </div>
</div>
"""


def test_catalog_rows_in_document_order():
    rows = parse_page("catalog", CATALOG)["categories"]
    assert [(r["cat_pos"], r["is_main"], r["name"], r["count_text"], r["parent"], r["href"]) for r in rows] == [
        (1, True, " Haus, Hof ", "(1.234)", None, None),
        (2, False, "Tische", "(1.200)", " Haus, Hof ", "/tische/c1"),
        (3, False, "Misc", "(34)", " Haus, Hof ", "/misc/c2"),
        (4, True, "Technik", "(5)", None, None),
        (5, False, "Misc", "(5)", "Technik", "/misc/c3"),
    ]


def test_catalog_count_reads_text_not_attributes():
    html = """<div class="contentbox"><div class="l-container-row"><h2 class="treelist-headline"><a>M</a></h2>
    <ul><li><a href="/s/c9">S</a><span class="text-light" data-x="99">(7)</span></li></ul></div></div>"""
    rows = parse_page("catalog", html)["categories"]
    assert rows[0]["count_text"] is None
    assert rows[1]["count_text"] == "(7)"


def test_text_after_a_comment_is_a_node_of_its_own():
    """Made-up markup, as in the tests below."""
    root = html.parse('<p class="x">Text<!-- ad --> mehr</p>')
    assert html.first_text(html.find_first(root, "x")) == "Text"


def test_card_markup_in_text_elements_and_templates_is_no_card():
    card = '<article class="aditem"></article>'
    page = "".join(f"<{t}>{card}</{t}>" for t in ("textarea", "title", "iframe", "xmp", "template")) + card
    assert html.parse_page("results", page)["n_cards"] == 1


def test_deep_and_malformed_pages_are_read():
    page = "<div>" * 5000 + '<![1 x]><div class="aditem"><div class="aditem-main--top--left">12345 Ort</div></div>'
    assert html.parse_page("results", page)["cards"][0]["location_text"] == "12345 Ort"


def test_plain_markup_is_read_as_the_parser_reads_it():
    """Random markup, made up for the test, gives the same tree whether plain tags are read at once or all
    goes through the parser's own loop."""
    parts = ["<p>", "</p>", '<p class="x y">', "<div class='a'>", "</div>", "<li>", "</li>", "<br/>", "</br>", "<!-- c -->", "<!-->", "<!-- a--b -->",
             "<script>", "</script>", "if(a<b)", "<title>", "</title>", "T &amp; x", "&amp", "text", "<", "<a href=foo/>", "<a href='x>y'>", '<a b=c"d>',
             "</a>", "<h1>", "<h2>", "<table>", "<td>", "</table>", "<![CDATA[x]]>", "<!DOCTYPE html>", "</p x>", "<a x=1 x=2>", '<A HREF="&lt;x">', "<b"]

    def tree(node):
        return node.tag, node.attrs, node.classes, [c if isinstance(c, str) else tree(c) for c in node.children]

    draw = random.Random(5)
    for _ in range(3000):
        page = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        builder = html._TreeBuilder()
        builder.feed(page)
        builder.close()
        assert tree(html.parse(page)) == tree(builder.root), page


def test_plain_tags_need_no_parser(monkeypatch):
    def refuse(*_):
        raise AssertionError("a plain tag went through the parser's own loop")

    monkeypatch.setattr(html.HTMLParser, "parse_starttag", refuse)
    assert parse_page("results", CARD)["cards"][0]["name"] == "Tisch & Stuhl"
