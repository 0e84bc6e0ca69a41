"""Main content extraction: the article is the text in the main slot of the host's page template.

The template identifies static text, nested classes that are record lists (such as user comments),
and the amount of distinct text in each slot across the host. When several slots vary, such as an
article and an advert, element names help to distinguish them. If a host has too few pages for a
template, only the page's own statistics are used: no text is static, and every role is a slot.
"""

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import unwrap_row, wrap_row
from tallyhouse.llm.page_templates import (
    MIN_PAGE_SHARE,
    deduce_templates,
    extract_host,
    join_by_host,
)
from tallyhouse.llm.page_tokens import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_NAME_PATTERN,
    PROSE_TAGS,
    ROOT_ROLE,
    TokenizedPage,
)
from tallyhouse.llm.texts import text_or_empty

# Slots with a higher fraction of characters inside links are treated as menus.
_MENU_LINK_DENSITY = 0.8
# Slots with lower text diversity, relative to the article, are treated as rotating notices.
_ROTATING_TEXT_DIVERSITY = 0.3
# Weight multiplier for containers that include the headline or an article or main element.
_CONTENT_MARKER_WEIGHT = 4
_STATIC_TEXT_WEIGHT = 1e-3
# Exponent of the current page's text length in a slot's weight; the rest comes from the host mean.
_CURRENT_PAGE_WEIGHT = 0.25
_SIGNATURE_TAG_COUNT = 6
_CONTENT_MARKERS = frozenset(("article", "h1", "main"))


class _HostTemplate:
    """A host's template, indexed for lookups."""

    def __init__(self, classes: list[dict] | None, slots: list[dict] | None) -> None:
        page_counts = {eq_class["id"]: eq_class["pages"] for eq_class in classes or ()}
        self.fixed = {
            token for eq_class in classes or () for token in eq_class["fixed"]
        }
        list_classes = [
            eq_class
            for eq_class in classes or ()
            if eq_class["repeats"] and eq_class["parent"] in page_counts
        ]
        self.records = {
            eq_class["id"] for eq_class in list_classes if eq_class["fixed"]
        }
        # Exclude article content: paragraphs are always present, and figures share a gap with them.
        lists_per_gap = Counter(
            (eq_class["parent"], eq_class["gap"]) for eq_class in list_classes
        )
        self.optional_lists = {
            eq_class["id"]
            for eq_class in list_classes
            if eq_class["pages"] < page_counts[eq_class["parent"]]
            and lists_per_gap[eq_class["parent"], eq_class["gap"]] < 2
        }
        self.slots = {slot["role"]: slot for slot in slots or ()}
        top_slot = max(
            self.slots.values(), key=lambda slot: slot["fresh"], default=None
        )
        self.most_fresh = top_slot["fresh"] if top_slot else 0
        self.variety = top_slot["fresh"] / top_slot["chars"] if top_slot else 0


class _PageLayout:
    """A page aligned with its host's template."""

    def __init__(self, page: TokenizedPage, template: _HostTemplate) -> None:
        self.page = page
        self.roles = page.roles
        self.template = template
        self.children, self.tags = defaultdict(list), {}
        for role, node in reversed(page.roles.items()):
            self.children[node.parent].append(role)
            descendant_tags = (self.tags[child] for child in self.children[role])
            self.tags[role] = {node.tag}.union(*descendant_tags)

        self.chars = Counter()
        self.linked = Counter()
        self.filled = Counter()
        for text in page.texts:
            weight = _STATIC_TEXT_WEIGHT if text.token in template.fixed else 1
            self.chars[text.role] += len(text.content)
            self.linked[text.role] += text.linked
            self.filled[text.role] += weight * (len(text.content) - text.linked)

    def _with_descendants(self, role_values: Counter) -> Counter:
        totals = role_values.copy()
        for role, node in reversed(self.roles.items()):
            totals[node.parent] += totals[role]
        return totals

    def _under(self, roots: set[int]) -> set[int]:
        subtree_roles = set(roots)
        for role, node in self.roles.items():
            if node.parent in subtree_roles:
                subtree_roles.add(role)
        return subtree_roles

    def _is_record(self, role: int) -> bool:
        is_container = self.roles[role].tag in ("div", "article") and bool(
            self.children[role]
        )
        return role in self.template.records or (
            is_container and role in self.template.optional_lists
        )

    def _furniture(self) -> set[int]:
        """Return the roles within records and boilerplate elements, excluding article wrappers."""
        totals = self._with_descendants(self.filled)
        roots = set()
        headers = set()
        for role, (_, tag, name, _) in self.roles.items():
            boilerplate_hints = {
                *BOILERPLATE_NAME_PATTERN.findall(name),
                *BOILERPLATE_TAGS & {tag},
            }
            subtree_tags = self.tags[role]
            wraps_article = (
                "main" in subtree_tags
                or {"h1", "p"} <= subtree_tags
                and 2 * totals[role] > totals[ROOT_ROLE]
            )
            if (boilerplate_hints or self._is_record(role)) and not wraps_article:
                (headers if boilerplate_hints == {"header"} else roots).add(role)
        article_roles = self._under(
            {r for r, node in self.roles.items() if node.tag in ("article", "main")}
        )
        headlines = {role for role in article_roles if self.roles[role].tag == "h1"}
        return self._under(roots) | self._under(headers) - headlines

    def _usual(self, metric: str, page_values: Counter) -> Counter:
        """Return a metric's host mean per slot, or the page's value for slots not in the template."""
        slots = self.template.slots
        return Counter(
            {r: slots[r][metric] if r in slots else page_values[r] for r in self.chars}
        )

    def _menus_and_notices(self) -> set[int]:
        chars, link_chars = self._usual("chars", self.chars), self._usual(
            "linked", self.linked
        )
        menus = {
            role
            for role in chars
            if link_chars[role] > _MENU_LINK_DENSITY * chars[role]
        }
        chars, distinct_chars = map(
            self._with_descendants, (chars, self._usual("fresh", self.chars))
        )
        notices = {
            role
            for role, (_, tag, name, _) in self.roles.items()
            if tag == "div" or tag == "p" and name
            if distinct_chars[role]
            < _ROTATING_TEXT_DIVERSITY * self.template.variety * chars[role]
            if distinct_chars[role]
            < _ROTATING_TEXT_DIVERSITY * self.template.most_fresh
            if not _CONTENT_MARKERS & self.tags[role]
        }
        return {
            role for role in menus if self.roles[role].tag not in PROSE_TAGS
        } | self._under(notices)

    def _weights(self) -> dict[int, float]:
        """Weight slots by distinct text length, discounting those on fewer pages than the headline."""
        slots = self.template.slots
        host_means = self._usual("fresh", self.filled)
        headline_page_counts = [
            slots[r]["pages"]
            for r in host_means
            if r in slots and self.roles[r].tag == "h1"
        ]
        for role in host_means if headline_page_counts else ():
            coverage = (
                slots[role]["pages"] / min(headline_page_counts)
                if role in slots
                else MIN_PAGE_SHARE
            )
            host_means[role] *= min(coverage, 1)
        return {
            r: page_chars**_CURRENT_PAGE_WEIGHT
            * host_means[r] ** (1 - _CURRENT_PAGE_WEIGHT)
            for r, page_chars in self.filled.items()
        }

    def _shape(self, role: int, totals: Counter) -> list[str]:
        """Return a container's signature: the first tags on the path to its highest-weighted text."""
        tags = [self.roles[role].tag]
        while nonempty_children := [
            child for child in self.children[role] if totals[child]
        ]:
            if (
                len(tags) == _SIGNATURE_TAG_COUNT
                or 2 * sum(map(totals.get, nonempty_children)) < totals[role]
            ):
                break
            role = max(nonempty_children, key=totals.get)
            tags.append(self.roles[role].tag)
        return tags

    def _is_one_part(
        self, container: int, siblings: list[int], totals: Counter
    ) -> bool:
        """Check whether the article continues in sibling text or similarly structured containers."""
        sibling_tags = {
            self.roles[role].tag for role in siblings if self.filled[role] >= 1
        }
        if "p" in sibling_tags or not self.roles[container].numbered:
            return "p" in sibling_tags
        if self.filled[self.roles[container].parent] >= 1:
            return True
        if "p" in self.tags[container] and not sibling_tags & PROSE_TAGS:
            return False
        signature = self._shape(container, totals)
        return any(
            self.roles[role].tag not in CONTAINER_TAGS | {"h1"}
            or self._shape(role, totals) == signature
            for role in siblings
        )

    def _main_slot(self, totals: Counter) -> int:
        """Find the main slot by descending into the dominant container without splitting the article."""

        def score_container(container: int) -> float:
            return totals[container] * (
                _CONTENT_MARKER_WEIGHT if _CONTENT_MARKERS & self.tags[container] else 1
            )

        main_role = ROOT_ROLE
        while self.roles[main_role].tag != "article":
            nonempty_children = [
                child for child in self.children[main_role] if totals[child]
            ]
            containers = [
                child
                for child in nonempty_children
                if self.roles[child].tag in CONTAINER_TAGS | BOILERPLATE_TAGS
            ]
            best = max(containers, key=score_container, default=None)
            if (
                best is None
                or score_container(best) <= totals[main_role] - totals[best]
            ):
                break
            nonempty_children.remove(best)
            if not _CONTENT_MARKERS & self.tags[best] and self._is_one_part(
                best, nonempty_children, totals
            ):
                break
            main_role = best
        return main_role

    def article(self) -> list[str]:
        """Return the main slot's text blocks, prepending the headline if it precedes the slot."""
        static_tokens = self.template.fixed
        excluded_roles = self._furniture() | self._menus_and_notices()
        weights = Counter(
            {
                role: w
                for role, w in self._weights().items()
                if role not in excluded_roles
            }
        )
        main_role = self._main_slot(self._with_descendants(weights))
        content_roles = self._under({main_role}) - excluded_roles
        texts = [text for text in self.page.texts if text.role in content_roles]

        # If a host only serves duplicates of one article, its text looks static but must be kept.
        static_chars = sum(
            len(text.content) for text in texts if text.token in static_tokens
        )
        if (
            not _CONTENT_MARKERS & self.tags[main_role]
            or static_chars <= self.template.most_fresh
        ):
            texts = [text for text in texts if text.token not in static_tokens]
        if texts and "h1" not in self.tags[main_role]:
            preceding_texts = self.page.texts[: self.page.texts.index(texts[0])]
            candidates = (
                text
                for text in preceding_texts
                if text.role not in excluded_roles and text.token not in static_tokens
            )
            texts[:0] = [
                text for text in candidates if self.roles[text.role].tag == "h1"
            ][-1:]
        return [text.content for text in texts]


def _extract_articles(
    hosts: pa.Array, markups: pa.Array, classes: pa.Array, slots: pa.Array
) -> pa.Array:
    texts = [""] * len(hosts)
    last_host = None
    template = None
    for index, host in sorted(enumerate(hosts.to_pylist()), key=lambda item: item[1]):
        if host != last_host:
            last_host = host
            template = _HostTemplate(classes[index].as_py(), slots[index].as_py())
        texts[index] = "\n".join(
            _PageLayout(TokenizedPage(markups[index].as_py()), template).article()
        )
    return pa.array(texts, pa.string())


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the article of each page (``url``, ``html``), one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and user comments are
    removed. Character references are decoded, and whitespace within a block is collapsed to single
    spaces. ``templates`` is the output of ``deduce_templates``, computed from ``pages`` by default.

    Null or empty HTML and pages without an article produce an empty string. Pages with a null URL
    are processed without a template. All rows are preserved, including duplicates, and empty input
    returns no rows. An existing ``text`` column is overwritten.
    """
    templates = deduce_templates(pages) if templates is None else templates
    joined_df = join_by_host(
        wrap_row(pages, host=extract_host(F.col("url"))), templates
    )
    text = F.arrow_udf(_extract_articles, "string")(
        "host", text_or_empty("row.html"), "classes", "slots"
    )
    return unwrap_row(joined_df.withColumn("text", text), "text")
