"""Split an HTML page into text blocks, each linked to its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard: inline elements, void elements, elements whose content
# is never rendered as text and, for optional end tags, the elements that each start tag closes.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role, that label an element as boilerplate or article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer "
    "discussion foot footer gdpr header legal login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "trending widget".split()
)
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# A class with one of these prefixes describes a state or a topic, as in "has-sidebar".
_QUALIFIERS = frozenset("category has is no tag with without".split())

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

FURNITURE, UNMARKED, ARTICLE = -1, 0, 1


@dataclass(slots=True, eq=False)
class Element:
    """A block-level HTML element.

    ``mark`` is the label derived from its own tag and attributes: ``FURNITURE`` (boilerplate),
    ``ARTICLE`` or ``UNMARKED``. ``prose`` counts the non-link characters in all blocks within it.
    """

    tag: str
    parent: Element | None = None
    mark: int = UNMARKED
    prose: int = 0


@dataclass(slots=True)
class Block:
    """The text between two rendered line breaks, with its innermost enclosing block element."""

    text: str
    link_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks and block elements in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, but the standard library parser may reject it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.prose += element.prose
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._inner = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._unseen_tag, self._unseen_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            self._unseen_depth
            and tag == self._unseen_tag
            and (tag == "p" or tag in _IMPLIED_END_TAGS)
        ):
            self._unseen_depth = 0
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen_tag
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
        elif tag in _IGNORED_TAGS or (attrs and _is_hidden(dict(attrs))):
            self._unseen_tag, self._unseen_depth = tag, 1
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in dict(attrs)
        else:
            self.end_block()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._inner.tag == implied_end_tag:
                    self._leave(implied_end_tag)
            attr_values = [
                value
                for name, value in attrs
                if value and name in ("class", "id", "role")
            ]
            self._inner = Element(
                tag, self._inner, _classify_element(tag, " ".join(attr_values))
            )
            self.elements.append(self._inner)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_depth and tag == self._unseen_tag:
            self._unseen_depth -= 1
        elif self._unseen_depth and tag not in ("article", "main", "body", "head"):
            return
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._unseen_depth, self._in_link = 0, self._in_link and tag not in (
                "li",
                "nav",
                "td",
            )
            self.end_block()
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._pieces.append(data)
            self._link_chars += self._in_link and len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(text, link_chars, self._inner))
            self._inner.prose += len(text) - link_chars
        self._pieces, self._link_chars = [], 0

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while True:
            closed, self._inner = self._inner, self._inner.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _classify_element(tag: str, attr_values: str) -> int:
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if tag in ("html", "body"):
        return UNMARKED
    words = set()
    for name in attr_values.split():
        parts = [part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
        if parts and parts[0] not in _QUALIFIERS:
            words.update(parts)
    if words & _BOILERPLATE_NAMES:
        return FURNITURE
    return ARTICLE if tag in _ARTICLE_TAGS or words & _ARTICLE_NAMES else UNMARKED
