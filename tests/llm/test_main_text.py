"""Tests that main-text extraction recovers the exact article text. All pages are synthetic."""

import html
import random

import pytest

from tallyhouse.llm import page_templates
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.page_templates import deduce_templates, locate_classes
from tallyhouse.llm.page_tokens import ROOT_ROLE
from tallyhouse.sources.tables import create_literal_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.llm.sites import build_pages, generate_site_design
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"

SEMANTIC_LAYOUT = """<!DOCTYPE html><html><head><title>{title}</title><script>var p = "</p>";</script>
<body class="has-sidebar"><header><h1>The Site</h1></header><nav><ul>{links}</ul></nav>
<div class="cookie-notice">{other}</div><main><article class="post post-{n}000">
<header><h1>{title}</h1><p>{other}</p></header>{body}<div class="ad">{other}</div></article>
<section id="comments">{comments}</section></main><aside><p>{other}</aside>
<form><label>Mail</label><input></form><footer>&copy; {other}</footer>"""

# The next two layouts have no semantic markup, so the article can only be found by comparing pages.
OPAQUE_CLASS_LAYOUT = """<div class="k1"><ul>{links}</ul></div><div class="k2">We value your visit.</div>
<div class="k3"><div class="k4"><h1>{title}</h1>{body}<p>Pass this on to a friend.</p>
<div class="k8">{rotating}</div>{comments}</div><div class="k5"><p>{other}</p></div></div>
<div class="k6"><p>All rights reserved, in every form and for ever, by those who hold them.</div>"""

TABLE_LAYOUT = """<table><tr><td>{links}<td><h1>{title}</h1>{body}<td><p>{other}</table>
<div>Made with care.</div>"""

COMMENT_TEMPLATE = "<div class=k7><p>{}</p><div class=k9>Answer</div></div>"


def build_site(host, layout, num_pages):
    rng = random.Random(host)
    notices = [prose(rng, 12) for _ in range(2)]
    for n in range(num_pages):
        title = prose(rng, 5)
        paragraphs = [
            prose(rng, rng.randint(15, 60), "cc") for _ in range(rng.randint(2, 5))
        ]
        paragraphs += ["a line that many <authors> quote & keep"] * (n % 3 == 0)
        comments = (prose(rng, 40) for _ in range(n % 4))
        markup = layout.format(
            n=n,
            title=title,
            body="".join(
                f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs
            ),
            links="".join(f"<li><a href='/{k}'>{prose(rng, 2)}</a>" for k in range(5)),
            comments="".join(map(COMMENT_TEMPLATE.format, comments)),
            other=prose(rng, 10),
            rotating=rng.choice(notices),
        )
        yield f"https://{host}/{n}", markup, "\n".join([title, *paragraphs])


def assert_extracted(spark, cases):
    cases = list(cases)
    pages_df = create_literal_df(
        spark,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df.coalesce(3))
    ).select("page_id", "text")
    assert_same_rows(
        result_df, [(page_id, text) for page_id, (*_, text) in enumerate(cases)]
    )


@pytest.mark.parametrize("broadcast_bytes", [page_templates.MAX_BROADCAST_BYTES, 0])
def test_extracts_articles_from_each_layout(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(page_templates, "MAX_BROADCAST_BYTES", broadcast_bytes)
    sites = [
        ("a.test", SEMANTIC_LAYOUT, 12),
        ("b.test", OPAQUE_CLASS_LAYOUT, 30),
        ("c.test", TABLE_LAYOUT, 8),
    ]
    sites.append(("d.test", SEMANTIC_LAYOUT, 1))
    assert_extracted(spark, (page for site in sites for page in build_site(*site)))


def test_exact_match_rate_on_random_site_designs(spark):
    rng = random.Random(1)
    designs = {f"site{n}.test": generate_site_design(rng) for n in range(80)}
    rows = [
        (design.naming, *page)
        for host, design in designs.items()
        for page in build_pages(host, design)
    ]
    pages_df = create_literal_df(
        spark, rows, "naming string, url string, html string, article string"
    )
    result_df = extract_main_text(pages_df).selectExpr(
        "naming", "int(text = article) AS exact"
    )
    match_rates = dict(collect_rows(result_df.groupBy("naming").avg("exact")))
    assert match_rates["elements"] == match_rates["words"] == 1
    assert match_rates["codes"] > 0.97
    assert match_rates["none"] > 0.85


def test_duplicate_pages_on_one_host_keep_article_text(spark):
    assert_extracted(spark, list(build_site("copies.test", SEMANTIC_LAYOUT, 1)) * 5)


def test_template_nests_comment_class_under_page_class(spark):
    rows = [
        (0, url, page) for url, page, _ in build_site("b.test", OPAQUE_CLASS_LAYOUT, 30)
    ]
    ((host, classes, _),) = collect_rows(
        deduce_templates(create_literal_df(spark, rows, PAGE_SCHEMA))
    )
    (page_class,) = (
        token_class for token_class in classes if token_class["parent"] is None
    )
    (comment_class,) = (
        token_class
        for token_class in classes
        if token_class["repeats"] and token_class["fixed"]
    )
    assert (host, page_class["id"], len(page_class["fixed"])) == (
        "b.test",
        ROOT_ROLE,
        3,
    )
    assert (comment_class["parent"], len(comment_class["tokens"])) == (ROOT_ROLE, 7)


def test_locate_classes_flags_out_of_order_or_gap_spanning_classes():
    classes = ["ABC", "de", "fg", "hi"]
    membership = {
        token: (c[0], position, len(c))
        for c in classes
        for position, token in enumerate(c)
    }
    assert set(locate_classes("AdexdefBgihC", membership)) == {
        ("A", None, None, False),
        ("d", "A", 1, False),
        ("f", "A", 1, True),
        ("h", "A", 2, True),
    }


def test_handles_edge_cases_and_malformed_html(spark):
    long_text = prose(random.Random(0), 100_000)
    cases = {
        None: "",
        "": "",
        "just  text": "just text",
        "<nav><a href=/>Home</a></nav><footer>Bye</footer>": "",
        "<p>a &amp;lt; b&#33; &eacute;\n\t<b>bo</b>ld<br>on<p>1 < 2": "a &lt; b! é bold on\n1 < 2",
        "<article>one<br> <br>two<ul><li>x<li>y</ul>three": "one\ntwo\nx\ny\nthree",
        "<h1>Hi</h2><P TITLE='a>b'>text<!-- <p>no</p> --><script>'<p>no'": "Hi\ntext",
        "<p>seen<span hidden>not</span><svg><text>not</text></svg> too<button>not</button>": (
            "seen too"
        ),
        "<p style='display: none'>not</p><p><a href=/>all a link</a><p>text": "all a link\ntext",
        "<form><div class='page sidebar-left'><h1>In</h1><p>a wrapper</div></form>": (
            "In\na wrapper"
        ),
        "<div>" * 3000 + "deep" + "<b>" * 3000: "deep",
        "<div>x" * 20_000: "\n".join("x" * 20_000),
        "<p>&#" + "9" * 6000 + ";": "\ufffd",
        f"<article><p>{long_text}</article>": long_text,
    }
    urls = [None, "not a url", *(f"http://host{n}.test/" for n in range(len(cases)))]
    assert_extracted(spark, ((url, *case) for url, case in zip(urls, cases.items())))


def test_empty_input_returns_no_rows(spark):
    assert_extracted(spark, [])
