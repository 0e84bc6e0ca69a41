"""Extract HTML elements with regular expressions that run in the JVM.

A selector is a tag name, as in ``li``, or a tag name and one of the element's classes, as in
``div.price``. Tag names are case-insensitive; classes are case-sensitive and match as whole words.

The patterns scan a page tag by tag, so markup inside a comment, script or attribute value is never
mistaken for an element. The quantifiers are possessive, so the scan does not backtrack and stack
depth does not grow with page length.

The patterns support only a limited nesting depth. Beyond it, a match consumes the rest of the
input. ``ran_to_end`` detects this so that the caller can fall back to another parser.
"""

import html
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum supported depth of same-name tags nested inside a selected element.
_MAX_NESTING_DEPTH = 5
_END_SENTINEL = "\x01"

_SELECTOR_PATTERN = re.compile(r"[a-zA-Z][\w:-]*(\.[^\s.]+)?")
_QUOTED_VALUE_PATTERN = r"""(?:"[^"]*"|'[^']*')"""

# Matches the rest of a tag, ignoring any '>' inside a quoted attribute value.
_TAG_END_PATTERN = rf"(?>[^>=]*(?:=\s*{_QUOTED_VALUE_PATTERN}?[^>=]*)*+>?)"

# Matches the attributes that precede a tag's class attribute.
_BEFORE_CLASS_PATTERN = rf"(?:[\s/]+|(?!(?i:class)\s*=)[^\s/>=]+(?:\s*=\s*(?:{_QUOTED_VALUE_PATTERN}|[^\s>]*))?)*+"

# Browsers drop NUL characters from a page, so NUL is safe to use as a delimiter in results.
_SEPARATOR = "\x00"


def _tag_name_pattern(tag: str) -> str:
    return rf"(?i:{re.escape(tag)})(?=[\s/>])"


def _element_pattern(tag: str) -> str:
    return rf"{_tag_name_pattern(tag)}(?:.*?</{_tag_name_pattern(tag)}[^>]*>?|.*)"


# Matches markup with no visible text: a tag, a declaration, or an entire comment, script or style
# sheet. If it is unclosed, the match extends to the end of the page.
TAG_PATTERN = (
    rf"<(?s:!--(?:.*?-->|.*)|{_element_pattern('script')}|{_element_pattern('style')}"
    rf"|/?[a-zA-Z]{_TAG_END_PATTERN}|[!?][^>]*>?)"
)


def _get_selector_tag(selector: str) -> str:
    if not _SELECTOR_PATTERN.fullmatch(selector):
        raise ValueError(f"A selector is 'tag' or 'tag.class', not {selector!r}")
    return selector.partition(".")[0]


def start_tag_pattern(selector: str) -> str:
    """Build a Java- and Python-compatible regex for the beginning of a selector's start tag."""
    tag_open = f"<{_tag_name_pattern(_get_selector_tag(selector))}"
    class_name = re.escape(selector.partition(".")[2])
    if not class_name:
        return tag_open
    value_patterns = [rf"{class_name}(?=[\s>])"]
    for quote in "\"'":
        other_classes = rf"(?:(?!{class_name}[\s{quote}])[^\s{quote}]*\s)*+"
        value_patterns.append(
            rf"{quote}{other_classes}{class_name}(?:\s[^{quote}]*)?{quote}"
        )
    return rf"{tag_open}{_BEFORE_CLASS_PATTERN}(?i:class)\s*=\s*(?:{'|'.join(value_patterns)})"


def _skip_while_pattern(condition: str, tag_pattern: str = TAG_PATTERN) -> str:
    """Build a regex that consumes text and tags while ``condition`` matches at each tag."""
    return rf"(?>[^<]*(?:{condition}(?:{tag_pattern}|<)[^<]*)*+)"


def _content_pattern(tag: str, stop: str | None = None) -> str:
    """Build a regex for an element's content, up to its end tag or a tag matching ``stop``."""
    name = _tag_name_pattern(tag)
    not_at_end = f"(?!</{name})" + (f"(?!{stop})" if stop else "")
    content = _skip_while_pattern(not_at_end, f"<{name}(?s:.*)|{TAG_PATTERN}")
    for _ in range(_MAX_NESTING_DEPTH):
        content = _skip_while_pattern(
            not_at_end,
            f"<{name}{_TAG_END_PATTERN}{content}(?:</{name}{_TAG_END_PATTERN})?|{TAG_PATTERN}",
        )
    return content


def extract_all_elements(markup: Column, selector: str) -> Column:
    """Return the inner HTML of every matching element. An unclosed one ends at the next match."""
    start_tag = start_tag_pattern(selector)
    pattern = rf"\G{_skip_while_pattern(f'(?!{start_tag})')}{start_tag}{_TAG_END_PATTERN}({_content_pattern(_get_selector_tag(selector), start_tag)})"
    return F.regexp_extract_all(
        F.concat(markup, F.lit(_END_SENTINEL)), F.lit(pattern), 1
    )


def extract_first_elements(markup: Column, selectors: Sequence[str]) -> Column:
    """Return the inner HTML of each selector's first match, or '' if there is none.

    All selectors are matched in a single scan, which takes half the time of one scan per selector.
    """
    captures = []
    for index, selector in enumerate(selectors):
        content = _content_pattern(_get_selector_tag(selector))
        element = f"{start_tag_pattern(selector)}{_TAG_END_PATTERN}(?<content{index}>{content})"
        # An empty group with a negative lookahead on its own backreference can match only once.
        captures.append(rf"(?=(?<seen{index}>(?!\k<seen{index}>)(?={element}))|)")
    tag_names = "|".join(
        sorted(
            {_tag_name_pattern(_get_selector_tag(selector)) for selector in selectors}
        )
    )
    pattern = r"\A" + _skip_while_pattern(
        f"(?>(?=<(?:{tag_names})){''.join(captures)}|)"
    )
    replacement = _SEPARATOR.join(
        f"${{content{index}}}" for index in range(len(selectors))
    )
    terminated_markup = F.concat(
        F.replace(markup, F.lit(_SEPARATOR)), F.lit(_END_SENTINEL)
    )
    return F.split(
        F.regexp_replace(terminated_markup, pattern, replacement), _SEPARATOR
    )


def ran_to_end(contents: Column) -> Column:
    """Check whether any extracted element is unreliable: unclosed or nested too deeply."""
    return F.exists(contents, lambda content: content.endswith(_END_SENTINEL))


def without_tags(markup: Column) -> Column:
    """Remove tags, comments, scripts and style sheets."""
    return F.regexp_replace(markup, TAG_PATTERN, "")


def decode_entities(text: str) -> str:
    """Decode HTML entities such as '&amp;' and '&#8364;'."""
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight significant digits,
        # which is still outside the Unicode range.
        return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
