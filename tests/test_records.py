"""Tests for HTML record extraction. All markup, well-formed or malformed, is synthetic."""

import random
from html.parser import HTMLParser

import pytest

from tallyhouse.operators.records import extract_records, extract_records_leniently
from tallyhouse.plans.ingest.jobs import extract_records_any_markup
from tallyhouse.plans.rentals import listings
from tallyhouse.sources.tables import read_table, create_literal_df
from tests.support import assert_same_rows, collect_rows, run_sql

ITEM_SELECTOR = "div.item"
FIELD_SELECTORS = {"name": "span.name", "note": "p"}

PARAMETRIZE_EXTRACTORS = pytest.mark.parametrize(
    "extract", [extract_records, extract_records_leniently]
)


def item(inner):
    return f'<div class="item">{inner}</div>'


def name(inner):
    return f'<span class="name">{inner}</span>'


def assert_extracted_records(
    spark, extract, cases, container=ITEM_SELECTOR, fields=FIELD_SELECTORS
):
    pages_df = create_literal_df(spark, enumerate(cases), "page int, html string")
    actual = {html: [] for html in cases}
    for page_index, _, *field_values in sorted(
        collect_rows(extract(pages_df, container, fields))
    ):
        actual[list(cases)[page_index]].append(tuple(field_values))
    assert actual == cases


@PARAMETRIZE_EXTRACTORS
def test_extracts_records_from_well_formed_html(spark, extract):
    single_record = [("a", None)]
    assert_extracted_records(
        spark,
        extract,
        {
            None: [],
            "": [],
            item(name("a") + name("b") + "<p>c</p>")
            + item(""): [("a", "c"), (None, None)],
            "<DIV Class = 'x\nitem'><SPAN id=1 class=name>a</SPAN ></DIV>": single_record,
            '<div class="items"></div><div class="Item"></div><divx class="item"></divx>': [],
            '<div data-class="item" title=" class=item "></div><div class=x class=item></div>': [],
            f'<div title="1 > 0" class="item" alt=">">{name("a")}</div>': single_record,
            item(f"<img alt='{name('no')} <!--'>" + name("a")): single_record,
            f"<!-- {item('')} --><script>'{item('')}<!--'</script>{item(name('a'))}<!--": single_record,
            item(
                name("<!-- x -->a<script>1 < 2</SCRIPT><style>b {}</style>")
            ): single_record,
            item("<div><div>x</div></div>" + name("<span><b>a</b></span> b")): [
                ("a b", None)
            ],
            item(name("&nbsp; 1 < 2 &amp;lt; &#x20AC;&apos;&copy &bogus; \n")): [
                ("1 < 2 &lt; €'© &bogus;", None)
            ],
            item(name(" \xa0") + "<pre>no</pre><p> </p>"): [(None, None)],
        },
    )


@PARAMETRIZE_EXTRACTORS
def test_long_pages_are_not_truncated(spark, extract):
    filler = "<b class='x'>word</b> " * 50_000
    page = filler + item(filler + name("a") + f"<p>{filler}</p>") + "<a " * 20_000
    assert_extracted_records(
        spark, extract, {page: [("a", " ".join(["word"] * 50_000))]}
    )


@pytest.mark.parametrize("depth", [5, 6, 50, 500])
def test_deeply_nested_fields_and_cards_are_not_truncated(spark, depth):
    def nest_in_tags(selector, text):
        tag = selector.partition(".")[0]
        return f"<{tag}>" * depth + text + f"</{tag}>" * depth

    def build_element(selector, inner):
        tag, css_class = selector.split(".")
        return f'<{tag} class="{css_class}">{inner}</{tag}>'

    text_parts = {
        "title": ("Flat", " A&amp;B 1"),
        "price": ("1,", "750 per month"),
        "room": ("1", "2"),
    }
    fields = [
        (listings.CARD_FIELD_SELECTORS[field], *parts)
        for field, parts in text_parts.items()
    ]
    flat_card = "".join(
        build_element(selector, prefix + suffix) for selector, prefix, suffix in fields
    )
    nested_card = "".join(
        build_element(selector, nest_in_tags(selector, prefix) + suffix)
        for selector, prefix, suffix in fields
    )
    html_pages = [
        "".join(
            build_element(listings.CARD_SELECTOR, card)
            for card in (flat_card, middle_card, flat_card)
        )
        for middle_card in (
            nested_card,
            nest_in_tags(listings.CARD_SELECTOR, "") + flat_card,
            flat_card,
        )
    ]
    pages_df = create_literal_df(
        spark, enumerate(html_pages), "page_id long, html string"
    )
    cards_df = listings.extract_cards(pages_df)
    parsed_df = listings.parse_cards(cards_df).select(
        "card_no", "title", "monthly_price_euro", "room"
    )
    assert_same_rows(
        parsed_df, [(card_no, "Flat A&B 1", 1750, 12) for card_no in (1, 2, 3)] * 3
    )


@PARAMETRIZE_EXTRACTORS
def test_fuzzed_html_does_not_raise(spark, extract):
    rng = random.Random(0)
    tokens = [
        *"<>\"'=& ",
        "<!--",
        "-->",
        "<![",
        "<?",
        "</",
        "<script>",
        "</script>",
        "&#xD800;",
    ]
    tokens += ["&#99999999999;", "<p>"]
    tokens += ["<div class=item>", "</div>", "<span class=name>", "</span>"]
    fuzzed_pages = [("".join(rng.choices(tokens, k=30)),) for _ in range(2000)]
    fuzzed_pages.append((item(name("&#" + "9" * 5000 + ";")),))
    assert collect_rows(
        extract(
            create_literal_df(spark, fuzzed_pages, "html string"),
            ITEM_SELECTOR,
            FIELD_SELECTORS,
        )
    )


def generate_well_formed_html(rng, depth):
    leaves = ["a", " b\n", "&amp;", "1 < 2", "$1\\", "<br>"]
    leaves += ["<!--</div>-->", "<style></span></style>"]
    attributes = [
        "",
        " class=name",
        " CLASS='x name'",
        ' class="name-x"',
        ' a="</span>" class="y"',
    ]
    parts = []
    for _ in range(rng.randrange(4)):
        tag = rng.choice(["span", "SPAN", "div", "b", None]) if depth else None
        inner = generate_well_formed_html(rng, depth - 1) if tag else rng.choice(leaves)
        parts.append(
            f"<{tag}{rng.choice(attributes)}>{inner}</{tag}>" if tag else inner
        )
    return "".join(parts)


def test_extractors_agree_on_random_well_formed_html(spark):
    rng = random.Random(0)
    html_pages = [
        "".join(
            wrap(generate_well_formed_html(rng, 9)) for wrap in (str, item, item, str)
        )
        for _ in range(500)
    ]
    pages_df = create_literal_df(spark, enumerate(html_pages), "page int, html string")
    fields = {"name": "span.name", "same": "span.x", "block": "div.y", "bold": "b"}
    lenient_df = extract_records_leniently(pages_df, ITEM_SELECTOR, fields)
    assert lenient_df.dropna().count() > 20
    assert_same_rows(extract_records(pages_df, ITEM_SELECTOR, fields), lenient_df)


@pytest.mark.parametrize("selector", ["", ".item", "div.a.b", "ul > li", "#id"])
def test_rejects_unsupported_selectors(spark, selector):
    with pytest.raises(ValueError, match="selector"):
        extract_records(
            create_literal_df(spark, [], "html string"), selector, FIELD_SELECTORS
        )


def test_unclosed_record_ends_at_next_record(spark):
    page = '<div class="item">' + name("a") + item("<p>b</p>")
    assert_extracted_records(spark, extract_records, {page: [("a", None), (None, "b")]})


def test_lenient_extraction_handles_malformed_html(spark):
    assert_extracted_records(
        spark,
        extract_records_leniently,
        {
            item("<p><b>one<br><p>two"): [(None, "one")],
            item('<span class="name">a') + "outside": [("a", None)],
            item("</b></p>" + name("a</i>b")): [("ab", None)],
            item(item(name("a")) + "<p>b"): [("a", "b"), ("a", None)],
            '<div class="item"><p>cut off': [(None, "cut off")],
        },
    )


def test_lenient_extraction_implicitly_closes_list_items_and_table_cells(spark):
    fields = {"first": "td", "price": "td.price"}
    table_html = "<table><tr><td>a<td class=price>1<tr><td>b</table>after"
    expected = [("a", "1"), ("b", None)]
    assert_extracted_records(
        spark, extract_records_leniently, {table_html: expected}, "tr", fields
    )
    list_html = "<nav><ul><li>a<ul><li>b</ul>c<li>d</ul></nav>"
    assert_extracted_records(
        spark,
        extract_records_leniently,
        {list_html: [("abc",)]},
        "nav",
        {"first": "li"},
    )


def test_lenient_extraction_infers_body_and_closes_mismatched_headings(spark):
    cases = {
        "<html><h1>Hi</h1><p>text": [("Hi", "text")],
        "<body><h1>Hi</h2><p>text": [("Hi", "text")],
        "<head><title>No</title><h1>Hi<h2>there</h2>": [("Hi", None)],
        "only text": [(None, None)],
        "<html><head><title>No</title></head>\n</html>": [],
        "": [],
    }
    assert_extracted_records(
        spark, extract_records_leniently, cases, "body", {"heading": "h1", "lead": "p"}
    )


class CardParser(HTMLParser):
    """Reference parser for rental listing cards, built on the standard library's HTMLParser."""

    def __init__(self, page):
        super().__init__()
        self.cards, self.card, self.field = [], None, None
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        selectors = [
            f"{tag}.{css_class}" for css_class in dict(attrs).get("class", "").split()
        ]
        if listings.CARD_SELECTOR in selectors:
            self.card = {}
            self.cards.append(self.card)
        for field in listings.CARD_FIELD_SELECTORS.values():
            if self.card is not None and field not in self.card and field in selectors:
                self.card[field], self.field = "", field

    def handle_endtag(self, tag):
        if self.field and self.field.startswith(f"{tag}."):
            self.field = None
        if listings.CARD_SELECTOR.startswith(f"{tag}."):
            self.card = None

    def handle_data(self, data):
        if self.field:
            self.card[self.field] += data


@PARAMETRIZE_EXTRACTORS
def test_listing_extraction_matches_reference_parser(spark, small_dir, extract):
    pages_df = read_table(spark, small_dir, "listing_pages").select("page_id", "html")
    fields = listings.CARD_FIELD_SELECTORS.values()
    expected = [
        (page_id, card_no, *(card.get(field, "").strip() or None for field in fields))
        for page_id, html in collect_rows(pages_df)
        for card_no, card in enumerate(CardParser(html or "").cards, 1)
    ]
    assert_same_rows(
        extract(pages_df, listings.CARD_SELECTOR, listings.CARD_FIELD_SELECTORS),
        expected,
    )


def test_lead_paragraphs_match_reference_query(spark, small_dir):
    expected = run_sql(
        small_dir,
        r"""
        SELECT page_id,
               regexp_extract(html, '(?s)<article>.*?<p>(?:<b>)?(.*?)<(/p|br)>', 1)
                   .replace('&quot;', '"').replace('&amp;', '&').trim() AS lead_paragraph
        FROM pages
        """,
    )
    outlines_df = extract_records_any_markup(spark, small_dir)
    assert_same_rows(outlines_df.select("page_id", "lead_paragraph"), expected)
