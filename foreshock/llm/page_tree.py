"""Parse a web page into a tree of hashed elements and extract its main text, given the site's template."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Container
from html import unescape

from xxhash import xxh3_64_intdigest

# Matches a comment, a raw text element, a declaration or a tag. Groups: (raw tag, slash, tag, attributes).
MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)|[!?][^>]*>?"""
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HINT_ATTRIBUTE_PATTERN = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects ints with thousands of digits.
DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Next to a boilerplate word, these only describe layout. Other words may indicate a topic, as in "social-history".
LAYOUT_WORDS = frozenset(
    """area bar block bottom box button buttons column container form icons inline inner item items left link links list
    outer page panel posts primary reader right secondary section signup site slot stories thread top unit user wrap
    wrapper""".split()
)
# Class names with these prefixes describe a state or a topic, as in "has-sidebar" or "tag-cookies".
QUALIFIERS = frozenset("category has is no tag with without".split())
CONTENT_WORDS = frozenset("article blog body content entry main post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LINK_DENSITY_THRESHOLD = 0.7

# Boilerplate confidence levels for an element's names: partial match, match alongside content words, and full match.
HINTED, MIXED, NAMED = 1, 2, 3

# Score multiplier for articles with an <h1>, so they outrank untitled articles up to this many times as long.
TITLE_BONUS = 3


class Element:
    """An HTML element. ``slot`` hashes its path of tags and classes; a block's ``digest`` also hashes its contents."""

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        classes, self.role, self.doubt = _classify(tag, attributes)
        self.tag = tag
        self.parent = parent
        self.is_block = tag in BLOCK_TAGS
        self.block = self if self.is_block else parent.block
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.slot = (
            _hash(f"{tag} {classes}", parent.slot if parent else 0)
            if self.is_block
            else parent.slot
        )
        self.contents: list[str] = []
        self.digest: int | None = None
        self.own_size = 0


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _classify(tag: str, attributes: str) -> tuple[str, str, int]:
    """Return an element's class names with digits removed, its inferred role and its boilerplate confidence level."""
    attrs, names = {}, []
    if (
        attributes
        and tag not in ("html", "body")
        and HINT_ATTRIBUTE_PATTERN.search(attributes)
    ):
        attrs = {
            name.lower(): "".join(values)
            for name, *values in ATTRIBUTE_PATTERN.findall(attributes)
        }
        raw_names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        ).split()
        tokenized_names = (
            [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
            for name in raw_names
        )
        names = [
            set(words)
            for words in tokenized_names
            if words and words[0] not in QUALIFIERS
        ]

    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        role = "furniture"
    elif tag == "main" or attrs.get("role") == "main":
        role = "main"
    elif tag == "article" or attrs.get("role") == "article":
        role = "article"
    elif tag == "header" or any(
        "header" in words and not words & CONTENT_WORDS for words in names
    ):
        role = "header"
    else:
        role = "content" if any(words <= CONTENT_WORDS for words in names) else ""
    classes = (
        " ".join(NAME_WORD_PATTERN.findall(attrs["class"])) if "class" in attrs else ""
    )
    return (
        classes,
        role,
        NAMED if tag == "form" else 0 if role == "main" else _boilerplate_level(names),
    )


def _boilerplate_level(names: list[set[str]]) -> int:
    matches = [words for words in names if words & BOILERPLATE_WORDS]
    if not any(
        words <= BOILERPLATE_WORDS | LAYOUT_WORDS | CONTENT_WORDS for words in matches
    ):
        return HINTED if matches else 0
    return MIXED if any(words & CONTENT_WORDS for words in names) else NAMED


class Page:
    """A page's elements and text runs in document order. Parsing accepts any string and takes linear time."""

    def __init__(self, html: str) -> None:
        self._current = self.root = Element("html", "", None)
        self.elements, self.runs = [self.root], []
        self._open: dict[str, list[Element]] = defaultdict(list)
        parts = MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, bool(slash))
            self._add_text(text)
        while self._current is not self.root:
            self._close(self._current)

    def _add_text(self, text: str) -> None:
        if text:
            text = (
                unescape(DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.runs.append((self._current, text))
            if stripped := text.strip():
                self._current.own_size += len(stripped)
                self._current.block.contents.append(stripped)

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in BLOCK_TAGS:
            self.runs.append((None, " "))
        if is_end_tag:
            if self._open[tag] and (
                tag in BLOCK_TAGS or self._open[tag][-1].block is self._current.block
            ):
                self._close(self._open[tag][-1])
        elif tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            while tag in BLOCK_TAGS and self._current.block.tag in (
                "p",
                *IMPLICIT_CLOSE_RULES.get(tag, ()),
            ):
                self._close(self._current.block)
            self._current = Element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            closed, self._current = (
                self._open[self._current.tag].pop(),
                self._current.parent,
            )
            if closed.contents:
                closed.digest = _hash("\0".join(closed.contents), closed.slot)
                self._current.block.contents.append(str(closed.digest))

    def subtrees(self) -> list[tuple[int, int]]:
        """Return the distinct (slot, digest) pairs of blocks that contain text."""
        return list(
            {
                (element.slot, element.digest)
                for element in self.elements
                if element.digest is not None
            }
        )

    def main_text(
        self, recurring: Container[int] = (), site_wide: Container[int] = ()
    ) -> tuple[str, int, int]:
        """Return the article text and the character counts removed as template and as remaining boilerplate.

        ``recurring`` subtrees are removed outside article elements. Inside them, only ``site_wide`` subtrees are
        removed, unless they make up most of the article text: such a page is a near-duplicate, not an empty page.
        """
        in_article = self._below(
            {element for element in self.elements if element.role == "article"}
        )
        article_template = self._below(
            {element for element in in_article if element.digest in site_wide}
        )
        template = self._below(
            {
                elem
                for elem in self.elements
                if elem.digest in recurring and elem not in in_article
            }
        )
        if 2 * _total_size(article_template) <= _total_size(in_article):
            template |= article_template

        removed = template | self._furniture(template)
        content_root = self._region(removed)
        retained = self._below({content_root}) - removed
        if content_root.role != "article":
            retained -= self._link_blocks(retained)
        text = "".join(
            text
            for element, text in self.runs
            if element is None or element in retained
        )
        return (
            " ".join(text.split()),
            _total_size(template),
            _total_size(self.elements) - _total_size(template) - _total_size(retained),
        )

    def _below(self, selected: set[Element]) -> set[Element]:
        for element in self.elements if selected else ():
            if element.parent in selected:
                selected.add(element)
        return selected

    def _prose(self, removed: set[Element]) -> dict[Element | None, int]:
        """Return the text length of each subtree, excluding ``removed`` elements and link text outside headings."""
        text_len: dict[Element | None, int] = defaultdict(int)
        for element in reversed(self.elements):
            if element not in removed:
                text_len[element] += (
                    0
                    if element.in_link and element.block.tag not in HEADINGS
                    else element.own_size
                )
                text_len[element.parent] += text_len[element]
        return text_len

    def _above(self, selected: set[Element]) -> set[Element]:
        for element in reversed(self.elements) if selected else ():
            if element in selected and element.parent:
                selected.add(element.parent)
        return selected

    def _furniture(self, template: set[Element]) -> set[Element]:
        """Return the elements whose markup identifies them as boilerplate, along with their descendants.

        Name matches never remove an element that contains the title and most of the text. Articles and their ancestors
        require a ``NAMED`` match, and ``HINTED`` matches are ignored inside content containers.
        """
        text_len = self._prose(template)
        title_ancestors = self._above(
            {elem for elem in self.elements if elem.role == "main" or elem.tag == "h1"}
        )
        article_ancestors = self._above(
            {elem for elem in self.elements if elem.role == "article"}
        )
        content = self._below(
            {
                elem
                for elem in self.elements
                if elem.role in ("article", "main", "content")
            }
        )

        def is_boilerplate(element: Element) -> bool:
            if element.role == "furniture" or (
                element.role == "header" and element not in content
            ):
                return True
            if not element.doubt or (
                element in title_ancestors
                and 2 * text_len[element] > text_len[self.root]
            ):
                return False
            return element.doubt > (
                MIXED
                if element in article_ancestors
                else HINTED if element in content else 0
            )

        return self._below(set(filter(is_boilerplate, self.elements)))

    def _region(self, removed: set[Element]) -> Element:
        """Return the top-scoring article (first on ties), or else the container of the titles and most of the text."""
        text_len = self._prose(removed)
        titles = [elem for elem in self.elements if elem.tag == "h1" and text_len[elem]]
        if articles := [
            elem for elem in self.elements if elem.role == "article" and text_len[elem]
        ]:
            title_ancestors = self._above(set(titles))
            best = max(
                articles,
                key=lambda elem: text_len[elem]
                * (TITLE_BONUS if elem in title_ancestors else 1),
            )
            if (
                best in title_ancestors
                or not titles
                or TITLE_BONUS * text_len[best] > text_len[self.root]
            ):
                return best
        element = self._around(titles, text_len)
        max_title_len = max(map(text_len.get, titles), default=0)
        while element.parent:
            is_candidate = (
                element.role in ("main", "content")
                or 2 * text_len[element] > text_len[self.root]
            )
            if is_candidate and text_len[element] > max_title_len:
                return element
            element = element.parent
        thresholds = {"main": 0, "content": text_len[self.root] / 2}
        return next(
            (
                elem
                for elem in self.elements
                if text_len[elem] > thresholds.get(elem.role, math.inf)
            ),
            self.root,
        )

    def _around(
        self, titles: list[Element], text_len: dict[Element | None, int]
    ) -> Element:
        """Return the main element if it contains a title, or else the lowest common ancestor of the titles.

        Titles without sibling text, such as logos, are skipped. If that leaves none, the last title is used.
        """
        title_ancestors = self._above(set(titles))
        if main := next(
            (
                elem
                for elem in self.elements
                if elem.role == "main" and elem in title_ancestors
            ),
            None,
        ):
            return main
        content_titles = [
            title for title in titles if text_len[title.parent] > text_len[title]
        ] or titles[-1:]
        common_ancestors = self._above(set(content_titles[:1])) & self._above(
            set(content_titles[-1:])
        )
        return next(
            (
                element
                for element in reversed(self.elements)
                if element in common_ancestors
            ),
            self.root,
        )

    def _link_blocks(self, retained: set[Element]) -> set[Element]:
        """Return the elements of blocks with high link density, typically menus without semantic markup."""
        excess: dict[Element, float] = defaultdict(float)
        for element in retained:
            excess[element.block] += element.own_size * (
                element.in_link - LINK_DENSITY_THRESHOLD
            )
        return {
            element
            for element in retained
            if excess[element.block] > 0.01 and element.block.tag not in HEADINGS
        }


def _total_size(elements: set[Element] | list[Element]) -> int:
    return sum(element.own_size for element in elements)
