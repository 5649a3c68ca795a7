"""Convert the standard library's HTML parser events into lines of text, without building a DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = {"article", "main", "section", "div", "td", "center", "form"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | set(
        "p ul ol li dl dt dd table tr th caption blockquote pre figure figcaption address hr details summary body".split()
    )
)
INVISIBLE_TAGS = set(
    "title script style noscript template svg canvas iframe object video audio select textarea button".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead banner
    footer contentinfo copyright sidebar aside complementary widget related recommended share sharing social
    cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login search
    ad ads advert adverts advertisement advertising promo sponsor sponsored comment comments replies disqus""".split()
)
# Classes such as "has-sidebar" or "category-social" describe an element's contents or topic, not its role.
DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|topic)[-_]\S*|(?<![^\s_-])(?:has|with|without|no)[-_]\S*"
)


class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    def __init__(
        self, tag: str, css_class: str, parent: Element | None, first_line: int
    ) -> None:
        self.tag = tag
        self.style = css_class
        self.parent = parent
        self.first = self.end = first_line
        self.invisible = bool(parent and parent.invisible)
        self.block = self if tag in BLOCK_TAGS or parent is None else parent.block
        self.furniture = self.has_headline = False


class Line(NamedTuple):
    """The text of one block, with its link character count and the number of start tags since the previous line."""

    text: str
    linked: int
    tags: int
    block: Element


class LineParser(HTMLParser):
    """Collects ``lines`` and ``elements`` in document order. The first element is the document root."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", "", None, 0)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._text, self._linked, self._tags = [], 0, 0
        # Truncate long numeric character references: the parser can't convert ones with thousands of digits.
        self.feed(
            re.sub(
                r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*",
                r"&#\1",
                html.removeprefix("\N{BYTE ORDER MARK}"),
            )
        )
        self.close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            block_tag = self._open[-1].block.tag
            if (
                block_tag == "p"
                or block_tag in HEADING_TAGS
                or (block_tag == tag and tag in ("li", "dt", "dd", "td", "th"))
            ):
                self._close(block_tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self._text.append(" ")
        self._tags += 1
        attributes = {name: value or "" for name, value in attrs}
        is_named_anchor = (
            tag == "a" and "name" in attributes and "href" not in attributes
        )
        if tag in VOID_TAGS or tag in ("html", "head", "body") or is_named_anchor:
            return

        element = Element(
            tag, attributes.get("class", ""), self._open[-1], len(self.lines)
        )
        # In a code block, a class such as "comment" is syntax highlighting, not boilerplate.
        in_code_block = self._open_tags["pre"] or self._open_tags["code"]
        element.furniture = tag in BOILERPLATE_TAGS or bool(
            attributes and not in_code_block and _has_boilerplate_name(tag, attributes)
        )
        element.has_headline = tag in ("h1", "main")
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        element.invisible |= (
            is_hidden
            or tag in INVISIBLE_TAGS
            or (element.furniture and tag not in BLOCK_TAGS)
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].invisible:
            self._text.append(data)
            if self._open_tags["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        while self._open_tags[tag]:
            element = self._open.pop()
            element.end = len(self.lines)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.lines.append(
                Line(text, self._linked, self._tags, self._open[-1].block)
            )
            self._tags = 0
        self._text, self._linked = [], 0


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    def split_words(value: str) -> set[str]:
        return {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)}

    words = split_words(
        DESCRIPTIVE_CLASS_PATTERN.sub("", attributes.get("class", ""))
        + " "
        + attributes.get("role", "")
    )
    id_words = split_words(attributes.get("id", ""))
    # A heading's id is usually a slug of its text, as in "related-work".
    if tag not in HEADING_TAGS or id_words <= BOILERPLATE_WORDS:
        words |= id_words
    return not words.isdisjoint(BOILERPLATE_WORDS)
