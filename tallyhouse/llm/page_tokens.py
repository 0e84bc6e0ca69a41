"""Tokenize an HTML page into a sequence of block start, block end and text tokens.

Each token is hashed with its role, the path of tags and classes leading to it, so the same text
produces different tokens in a menu and in an article. Malformed markup is tolerated.
"""

import re
from collections import Counter, defaultdict
from typing import NamedTuple

from xxhash import xxh64_intdigest

from tallyhouse.functions.markup import decode_entities

ROOT_ROLE = 0

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address caption dd details dl dt fieldset figcaption figure hgroup li ol summary tfoot th"
        " thead ul".split()
    )
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Maps a start tag to the elements it implicitly closes and the containers that limit its scope.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("td", "th", "tr"), ("table",)),
    "tbody": (("caption", "tr", "thead", "tbody"), ("table",)),
}

# Class, id and role keywords that commonly mark the boilerplate around an article.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|dialog|disqus|foot(?:er)?|gdpr|header|masthead|menu(?:bar)?|modal"
    r"|nav(?:bar|igation)?|newsletter|notices?|pager|pagination|popup|promo(?:tion)?s?"
    r"|recommended|related|repl(?:y|ies)|respond|shar(?:e|ing)|side-?bar|signup|social"
    r"|sponsor(?:ed|s)?|subscribe|toolbar|topbar|widgets?)(?![a-z])"
)
# Class names that encode state or a page-specific id, and so do not identify the element's role.
_VOLATILE_NAME_PATTERN = re.compile(r"^(?:has|with|no|is|tag|category)[-_]|[-_]\d{3,}$")
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Role(NamedTuple):
    """A node in the page layout. ``numbered`` nodes are unnamed and identified by sibling index."""

    parent: int | None
    tag: str
    name: str = ""
    numbered: bool = False


class TextBlock(NamedTuple):
    """A block of text. ``linked`` is the number of its characters that are inside links."""

    token: int
    role: int
    content: str
    linked: int


class _OpenElement(NamedTuple):
    tag: str
    role: int
    block: int
    linked: bool
    unseen: bool


def _hash_token(text: str, role: int) -> int:
    return xxh64_intdigest(text.encode(), role) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's stable class, role and id names, and whether it is hidden."""
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return "", False
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = [
        name
        for name in attrs.get("class", "").split()
        if not _VOLATILE_NAME_PATTERN.search(name)
    ]
    names += [attrs.get("role", ""), attrs.get("id", "").rstrip("0123456789")]
    hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return " ".join(names).strip(), hidden


class TokenizedPage:
    """A parsed page: its ``tokens`` in document order, ``texts``, and ``roles`` (parents first).

    A block's start token is its role and its end token is the role's bitwise complement. A single
    ``<br>`` is treated as whitespace; two in a row end the current text block.
    """

    def __init__(self, markup: str) -> None:
        self.tokens = [ROOT_ROLE]
        self.texts = []
        self.roles = {ROOT_ROLE: Role(None, "body")}
        self._stack = [_OpenElement("body", ROOT_ROLE, 0, False, False)]
        self._depths = defaultdict(list)
        self._parts = []
        self._linked = 0
        self._after_break = False
        self._siblings = [Counter()]

        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > position:
                self._read(markup[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag in ("br", "hr"):
                if tag == "hr" or self._after_break:
                    self._end_text()
                self._parts.append(" ")
                self._after_break = True
            elif closing:
                self._close(tag)
            elif tag in _BLOCK_TAGS or not attributes.endswith("/") or tag == "a":
                self._open(tag, attributes)
        self._read(markup[position:])
        self._close_from(1)
        self._end_text()
        self.tokens.append(~ROOT_ROLE)

    def _read(self, raw_text: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(text := decode_entities(raw_text))
            self._linked += len(text.strip()) if self._stack[-1].linked else 0
            self._after_break &= text.isspace()

    def _end_text(self) -> None:
        if self._parts and (content := " ".join("".join(self._parts).split())):
            role = self._stack[-1].role
            text = TextBlock(
                _hash_token(content, role),
                role,
                content,
                min(self._linked, len(content)),
            )
            self.tokens.append(text.token)
            self.texts.append(text)
        self._parts, self._linked = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        name, hidden = _parse_attributes(attributes)
        stack = self._stack
        if tag in _BLOCK_TAGS:
            self._imply_ends(tag)
        _, role, block_depth, in_link, parent_hidden = stack[-1]
        if tag in _BLOCK_TAGS:
            self._end_text()
            ordinal = 0
            if not name and tag in ("div", "table", "td"):
                self._siblings[-1][tag] += 1
                ordinal = self._siblings[-1][tag]
            parent = role
            role = _hash_token(f"\n{tag} {ordinal} {name}", role)
            block_depth = len(stack)
            self.roles.setdefault(role, Role(parent, tag, name, ordinal > 0))
            self.tokens.append(role)
            self._siblings.append(Counter())
        elif (
            tag in _NON_TEXT_TAGS
            or BOILERPLATE_NAME_PATTERN.search(name)
            and not self._depths["code"]
        ):
            hidden = True
        self._depths[tag].append(len(stack))
        stack.append(
            _OpenElement(
                tag, role, block_depth, in_link or tag == "a", parent_hidden or hidden
            )
        )

    def _imply_ends(self, tag: str) -> None:
        block_depth = self._stack[-1].block
        if (
            self._stack[block_depth].tag == "p"
            or self._stack[block_depth].tag in HEADING_TAGS
        ):
            self._close_from(block_depth)
        if tag in _IMPLIED_END_TAGS:
            closable_depths, container_depths = (
                [depth for name in names for depth in self._depths[name][-1:]]
                for names in _IMPLIED_END_TAGS[tag]
            )
            if in_scope := [
                depth
                for depth in closable_depths
                if depth > max(container_depths, default=0)
            ]:
                self._close_from(min(in_scope))

    def _close(self, tag: str) -> None:
        block_depth = self._stack[-1].block
        if tag in HEADING_TAGS and self._stack[block_depth].tag in HEADING_TAGS:
            self._close_from(block_depth)
        elif depths := self._depths[tag]:
            if depths[-1] >= block_depth or tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS:
                self._close_from(depths[-1])
        elif tag == "p":
            self._end_text()

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_text()
                self.tokens.append(~self._stack[-1].role)
                self._siblings.pop()
            self._depths[self._stack.pop().tag].pop()
