"""Synthetic websites in varied layouts, with the expected article text for each page."""

import html
import random
from collections.abc import Iterator
from typing import NamedTuple

from tests.llm.corpus import prose

_SECTION_TAGS = {
    "menu": "nav",
    "header": "header",
    "content": "article",
    "sidebar": "aside",
    "footer": "footer",
}


class SiteDesign(NamedTuple):
    """Layout options shared by all pages of a site."""

    naming: str
    paragraphs: str
    headline: str
    comments: str
    sidebar: str
    advert: str
    pages: int


def generate_site_design(rng: random.Random) -> SiteDesign:
    """Generate a random site design.

    Sites without semantic tags or class names get enough pages for template detection.
    """
    naming = rng.choice(["elements", "words", "codes", "none"])
    return SiteDesign(
        naming,
        rng.choice(["p", "p", "rich", "rich", "div", "br"]),
        rng.choice(["inside", "inside", "before"]),
        rng.choice(["none", "plain", "headed", "signed"]),
        rng.choice(["none", "fixed", "teasers"]),
        rng.choice(["none", "outside", "inside"]),
        rng.choice([1, 2, 8, 25] if naming in ("elements", "words") else [12, 25]),
    )


def _generate_article_blocks(
    rng: random.Random, style: str
) -> Iterator[tuple[str, list[str]]]:
    """Yield the HTML and the expected text lines of each article block."""
    for _ in range(rng.randint(2, 7)):
        start = prose(rng, rng.randint(1, 50), "cc")
        link = prose(rng, 2)
        end = prose(rng, 9)
        inner_html = f"{start} &amp;\n <a href=/x>{link}</a> <i>{end}</i>"
        tag = "p" if style == "rich" else style
        text = f"{start} & {link} {end}"
        yield (
            f"{inner_html}<br><br>" if tag == "br" else f"<{tag}>{inner_html}</{tag}>"
        ), [text]
        if style == "rich":
            a, b = prose(rng, 3), prose(rng, 6)
            yield rng.choice(
                [
                    (f"<h2>{a}</h2>", [a]),
                    (f"<ul><li>{a}<li>{b}</ul>", [a, b]),
                    (f"<blockquote><p>{b}</p></blockquote>", [b]),
                    (f"<pre><code>{a}\n  {b}</code></pre>", [f"{a} {b}"]),
                    (f"<table><tr><td>{a}<tr><td>{b}</table>", [a, b]),
                    ("", []),
                ]
            )


def build_pages(host: str, design: SiteDesign) -> Iterator[tuple[str, str, str]]:
    """Yield the URL, HTML and expected article text for every page of a site."""
    rng = random.Random(host)
    cookie_notice, about, legal, *adverts = (
        prose(rng, rng.randint(12, 60)) for _ in range(6)
    )
    links = "".join(f"<li><a href=/{n}>{prose(rng, 2)}</a></li>" for n in range(6))

    def render_section(name: str, inner_html: str) -> str:
        if design.naming == "elements" and name in _SECTION_TAGS:
            return f"<{_SECTION_TAGS[name]}>{inner_html}</{_SECTION_TAGS[name]}>"
        if design.naming == "codes":
            name = "".join(random.Random(host + name).choices("qxzkw", k=6))
        return f"<div{f' class={name}' * (design.naming != 'none')}>{inner_html}</div>"

    def render_comment() -> str:
        byline = f"<p><b>{prose(rng, 2)}</b> wrote:</p>" * (design.comments == "signed")
        return render_section(
            "comment", f"{byline}<p>{prose(rng, rng.randint(5, 90))}</p>"
        )

    def render_teaser() -> str:
        return render_section(
            "item", f"<h3><a href=/t>{prose(rng, 5)}</a></h3><p>{prose(rng, 20)}</p>"
        )

    for page_number in range(design.pages):
        title = prose(rng, 6, "bb")
        blocks, texts = map(
            list, zip(*_generate_article_blocks(rng, design.paragraphs))
        )
        advert = render_section("ad", f"<p>{rng.choice(adverts)}</p>")
        if design.advert == "inside":
            blocks.insert(rng.randint(1, len(blocks)), advert)
        headline = f"<h1>{html.escape(title)}</h1>"
        outer_headline, inner_headline = (
            (headline, "") if design.headline == "before" else ("", headline)
        )
        comments = "<h3>What others say</h3>" * (design.comments == "headed")
        comments += "".join(
            render_comment() for _ in range(rng.choice([0, 1, 2, 3, 9]))
        )
        main_column = outer_headline + render_section(
            "content", inner_headline + "".join(blocks)
        )
        main_column += render_section("comments", comments) * (
            design.comments != "none"
        )
        sidebar = (
            f"<p>{about}</p>"
            if design.sidebar == "fixed"
            else render_teaser() + render_teaser() + render_teaser()
        )
        parts = [
            f"<html><head><title>{title}</title></head><body>",
            render_section(
                "header", f"<p>{host}</p>" + render_section("menu", f"<ul>{links}</ul>")
            ),
            render_section("cookie", f"<p>{cookie_notice}</p><button>Fine</button>"),
            advert * (design.advert == "outside"),
            render_section(
                "page",
                render_section("column", main_column)
                + render_section("sidebar", sidebar) * (design.sidebar != "none"),
            ),
            "<form><p>Get our letter</p><input></form>",
            render_section(
                "footer", f"<p>{legal}</p><p>Updated on day {rng.randint(1, 999)}</p>"
            ),
        ]
        yield f"https://{host}/{page_number}", "".join(parts), "\n".join(
            [title, *sum(texts, [])]
        )
