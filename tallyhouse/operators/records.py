"""Extract one row per repeated element from stored HTML pages, without a shuffle.

Containers and fields are matched by selectors such as ``li`` or ``div.price``.

``extract_records`` is the fast path, for templated pages whose records and fields have end tags.
``extract_records_leniently`` tracks open elements as a browser does, so it tolerates missing or
unmatched end tags. Both support arbitrary nesting depth.
"""

import itertools
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass, replace
from operator import attrgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import markup
from tallyhouse.functions.markup import decode_entities
from tallyhouse.functions.text import strip

_TAG_PATTERN = re.compile(f"({markup.TAG_PATTERN})", re.ASCII)
_TAG_NAME_PATTERN = re.compile(r"<(/?)([^\s/>]+)", re.ASCII)

# HTML elements with no visible text, which are never pushed onto the open element stack.
_NON_TEXT_TAGS = frozenset(
    "area base br col embed hr img input link meta script source style track wbr".split()
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, {"td", "th"}),
    "body": ({"head"}, set()),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "option": ({"option"}, {"datalist", "select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# HTML elements whose start tag closes an open paragraph.
_PARAGRAPH_CLOSING_TAGS = frozenset(
    """address article aside blockquote dd details div dl dt fieldset figure footer form h1 h2 h3 h4
    h5 h6 header hr li main menu nav ol p pre section table ul""".split()
)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements allowed before the body. Any other element, or text outside these, starts the body.
_PRE_BODY_TAGS = frozenset("head html noscript template title".split())

_RECORDS_ARROW_TYPE = pa.list_(pa.list_(pa.string()))


def _explode_records(
    pages: DataFrame,
    passthrough_cols: Sequence[str],
    records: Column,
    fields: Sequence[str],
    number: str,
) -> DataFrame:
    """Explode each page's nested ``records`` array into a row per record and a column per field."""
    exploded_df = pages.select(
        *passthrough_cols, F.posexplode(records).alias("_place", "_fields")
    )
    records_df = exploded_df.select(
        *passthrough_cols,
        F.expr("_place + 1").alias(number),
        *(strip(F.get("_fields", idx)).alias(name) for idx, name in enumerate(fields)),
    )
    return records_df.replace("", None, subset=list(fields))


@dataclass
class _Element:
    """An HTML element's name, start tag and the indices of its first and last text tokens."""

    name: str
    tag: str
    first: int
    last: int


def _parse_elements(tokens: Sequence[str]) -> list[_Element]:
    """Parse alternating text and tag tokens into a list of elements in document order."""
    elements = []
    open_stack = []
    open_counts = Counter()

    def close_element(
        token_idx: int, names: Set[str], scope_boundaries: Set[str] = frozenset()
    ) -> None:
        """Close the innermost in-scope open element in ``names``, and its open descendants."""
        if not any(open_counts[name] for name in names):
            return
        for depth in reversed(range(len(open_stack))):
            if open_stack[depth].name in scope_boundaries:
                return
            if open_stack[depth].name in names:
                break
        for element in open_stack[depth:]:
            element.last = token_idx - 1
            open_counts[element.name] -= 1
        del open_stack[depth:]

    for token_idx in range(1, len(tokens), 2):
        closing_slash, name = _TAG_NAME_PATTERN.match(
            tokens[token_idx].lower()
        ).groups()
        if closing_slash:
            close_element(token_idx, _HEADING_TAGS if name in _HEADING_TAGS else {name})
            continue
        if (
            name in _HEADING_TAGS
            and open_stack
            and open_stack[-1].name in _HEADING_TAGS
        ):
            close_element(token_idx, _HEADING_TAGS)
        if name in _PARAGRAPH_CLOSING_TAGS:
            close_element(token_idx, {"p"})
        if name in _IMPLICIT_CLOSE_RULES:
            close_element(token_idx, *_IMPLICIT_CLOSE_RULES[name])
        if name[0].isalpha() and name not in _NON_TEXT_TAGS:
            elements.append(
                _Element(name, tokens[token_idx], token_idx + 1, len(tokens) - 1)
            )
            open_stack.append(elements[-1])
            open_counts[name] += 1
    return _add_implicit_body(elements, tokens)


def _add_implicit_body(
    elements: list[_Element], tokens: Sequence[str]
) -> list[_Element]:
    """Insert a body element if the page has content but omits the optional ``<body>`` tag."""
    if any(element.name == "body" for element in elements):
        return elements
    pre_body = list(
        itertools.takewhile(lambda element: element.name in _PRE_BODY_TAGS, elements)
    )
    body_elements = elements[len(pre_body) :]
    max_body_start = body_elements[0].first - 2 if body_elements else len(tokens)
    head_content_ends = [
        element.last + 2 for element in pre_body if element.name not in ("html", "head")
    ]
    body_start = min(max(head_content_ends, default=0), max_body_start)
    if not body_elements and not "".join(tokens[body_start::2]).strip():
        return elements
    return [
        *pre_body,
        _Element("body", "<body>", body_start, len(tokens) - 1),
        *body_elements,
    ]


def _parse_paired_elements(tokens: Sequence[str]) -> list[_Element]:
    """Parse tokens into a list of elements, closing each only at its matching end tag."""
    elements, open_by_name = [], defaultdict(list)
    for token_idx in range(1, len(tokens), 2):
        closing_slash, name = _TAG_NAME_PATTERN.match(
            tokens[token_idx].lower()
        ).groups()
        if not closing_slash:
            elements.append(
                _Element(name, tokens[token_idx], token_idx + 1, len(tokens) - 1)
            )
            open_by_name[name].append(elements[-1])
        elif open_by_name[name]:
            open_by_name[name].pop().last = token_idx - 1
    return elements


def _extract_page_records(
    html: str, selectors: Sequence[re.Pattern], lenient: bool
) -> list[list[str]]:
    """Return the field values of each container in a page. ``selectors[0]`` matches containers."""
    tokens = _TAG_PATTERN.split(html.replace("\x00", ""))
    elements = _parse_elements(tokens) if lenient else _parse_paired_elements(tokens)
    records, *field_matches = (
        [e for e in elements if selector.match(e.tag)] for selector in selectors
    )
    if not lenient:
        ends = [*(record.first - 2 for record in records[1:]), len(tokens)]
        records = [
            replace(record, last=min(record.last, end))
            for record, end in zip(records, ends)
        ]

    def get_first_match_text(record: _Element, candidates: Sequence[_Element]) -> str:
        idx = bisect_right(candidates, record.first, key=attrgetter("first"))
        if idx == len(candidates) or candidates[idx].first > record.last:
            return ""
        text_tokens = tokens[
            candidates[idx].first : min(candidates[idx].last, record.last) + 1 : 2
        ]
        return decode_entities("".join(text_tokens))

    return [
        [get_first_match_text(record, candidates) for candidates in field_matches]
        for record in records
    ]


def _compile_selectors(container: str, fields: Mapping[str, str]) -> list[re.Pattern]:
    return [
        re.compile(markup.start_tag_pattern(selector), re.ASCII)
        for selector in (container, *fields.values())
    ]


def extract_records(
    pages: DataFrame,
    container: str,
    fields: Mapping[str, str],
    number: str = "record_no",
) -> DataFrame:
    """Return one row per container in the ``html`` column, numbered from 1 within its page.

    Each field is the text of the first element in the container that matches its selector, or null
    if that is missing or empty. The other columns of ``pages`` pass through. Comments and scripts
    are ignored. Pages are scanned in the JVM. The Python UDF receives only values that may contain
    HTML entities, which Spark cannot decode natively, and pages that the scan failed to parse.
    """
    selectors = _compile_selectors(container, fields)

    @F.arrow_udf("array<array<string>>")
    def decode_or_parse(
        encoded_records: pa.Array, unparsed_pages: pa.Array
    ) -> pa.Array:
        values = encoded_records.values.values
        decoded_values = pa.array(
            map(decode_entities, values.drop_null().to_pylist()), values.type
        )
        values = pc.replace_with_mask(values, values.is_valid(), decoded_values)
        decoded_records = pa.ListArray.from_arrays(
            encoded_records.offsets,
            pa.ListArray.from_arrays(encoded_records.values.offsets, values),
        )
        fallback_records = [
            html and _extract_page_records(html, selectors, lenient=False)
            for html in unparsed_pages.tolist()
        ]
        return pc.coalesce(
            pa.array(fallback_records, _RECORDS_ARROW_TYPE),
            decoded_records.cast(_RECORDS_ARROW_TYPE),
        )

    passthrough_cols = [name for name in pages.columns if name != "html"]
    field_html = F.transform(
        "_found",
        lambda record: markup.extract_first_elements(record, list(fields.values())),
    )
    scan_failed = markup.ran_to_end(F.col("_found")) | F.exists(
        "_contents", markup.ran_to_end
    )
    field_texts = F.transform(
        "_contents", lambda record: F.transform(record, markup.without_tags)
    )
    encoded_texts_sql = "transform(_texts, own -> transform(own, one -> if(contains(one, '&'), one, null)))"
    parsed_df = (
        pages.withColumn(
            "_found", markup.extract_all_elements(pages["html"], container)
        )
        .withColumn("_contents", field_html)
        .withColumn("_texts", F.when(~scan_failed, field_texts))
        .withColumn(
            "_rest",
            decode_or_parse(
                F.expr(encoded_texts_sql), F.expr("if(_texts IS NULL, html, null)")
            ),
        )
    )
    records = F.zip_with("_rest", "_texts", lambda a, b: F.zip_with(a, b, F.nvl))
    return _explode_records(
        parsed_df, passthrough_cols, F.coalesce(records, "_rest"), list(fields), number
    )


def extract_records_leniently(
    pages: DataFrame,
    container: str,
    fields: Mapping[str, str],
    number: str = "record_no",
) -> DataFrame:
    """Extract records like ``extract_records``, but tolerate malformed HTML.

    An unclosed element ends with its parent, or where the next paragraph, item or cell begins.
    A nested record gets its own row and also counts as part of the enclosing record.
    """
    selectors = _compile_selectors(container, fields)

    @F.arrow_udf("array<array<string>>")
    def parse_records(html_batch: pa.Array) -> pa.Array:
        records = [
            _extract_page_records(html.as_py() or "", selectors, lenient=True)
            for html in html_batch
        ]
        return pa.array(records, _RECORDS_ARROW_TYPE)

    passthrough_cols = [name for name in pages.columns if name != "html"]
    return _explode_records(
        pages, passthrough_cols, parse_records("html"), list(fields), number
    )
