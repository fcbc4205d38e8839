"""Parse HTML into text blocks annotated with structural metadata from the markup."""

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Block zones: unmarked (PAGE), marked as main content (CONTENT) or as boilerplate (FURNITURE).
# An EDGE is an empty marker block at the start or end of the main content.
PAGE = "page"
CONTENT = "content"
FURNITURE = "furniture"
EDGE = "edge"
# ``depth`` counts a block's enclosing block elements, and ``shared_depth`` those shared with the
# previous block. ``parent_kind`` is null unless the markup identifies the parent's container type.
BLOCKS_TYPE = """array<struct<
    zone string, text string, n_link_chars int, tag string,
    parent int, parent_kind string, depth int, shared_depth int>>"""

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_CONTENT_TAGS = set(
    """aside audio button canvas dialog footer form header iframe menu nav noscript object script
    select style svg template textarea title video""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "a": {"a"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= {
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
_CONTENT_NAME = re.compile(
    r"(article|entry|post|story)[-_]*(body|content|text)|article|main"
)
# Names such as "has-sidebar" describe the surrounding page, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"(^|[-_])(has|no|with|without|tag|category)[-_]")
# A form, or an element with a name like "content-sidebar-wrap", may wrap the whole page. Treat it
# as a wrapper if it contains an h1, most of the non-link text, and at least this many characters.
_MIN_WRAPPER_CHARS = 200
_NON_WRAPPER_TAGS = _NON_CONTENT_TAGS - {"form"}


class _Element(NamedTuple):
    tag: str
    zone: str
    number: int
    # Zone inherited by nested headings, so that those in an article's header remain content.
    heading_zone: str
    kind: str | None = None
    # For boilerplate that may be a page wrapper: the h1 and non-link character counts before it.
    preceded_by: tuple[int, int] | None = None


class _BlockParser(HTMLParser):
    def __init__(self, known_wrappers: Container[int] = ()) -> None:
        super().__init__()
        self.blocks: list[tuple] = []
        self._known_wrappers = known_wrappers
        self._headlined_chars: dict[int, int] = {}
        self._open = [_Element("", PAGE, 0, PAGE)]
        self._open_blocks = [self._open[0]] * 2
        self._depths: Counter[str] = Counter()
        self._numbers = count(1)
        self._text: list[str] = []
        self._n_link_chars = self._shared_depth = self._n_headlines = (
            self._n_plain_chars
        ) = 0

    def _add(self, *fields: object) -> None:
        self.blocks.append((*fields, len(self._open_blocks), self._shared_depth))
        self._shared_depth = len(self._open_blocks)

    def _mark(self, *zones: str) -> None:
        for zone in zones:
            self._add(zone, "", 0, "", 0, None)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            parent, element = self._open_blocks[-2:]
            self._add(
                element.zone,
                text,
                self._n_link_chars,
                element.tag,
                parent.number,
                parent.kind,
            )
        self._text, self._n_link_chars = [], 0

    def _describe(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        element_id = next(self._numbers)
        attr_text = " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        names = [] if tag in ("html", "body") else attr_text.split()
        filtered_names = " ".join(
            name for name in names if not _DESCRIPTIVE_NAME.search(name)
        )
        words = {
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", filtered_names)
        }
        boilerplate_hints = (words & _BOILERPLATE_WORDS) | ({tag} & _NON_CONTENT_TAGS)
        if "hidden" in attributes or re.search(
            "display: *none", attributes.get("style") or ""
        ):
            boilerplate_hints.add("hidden")
        if element_id in self._known_wrappers:
            boilerplate_hints.clear()
        is_content = tag in _BLOCK_TAGS and any(
            _CONTENT_NAME.fullmatch(x.lower()) for x in (tag, *names)
        )
        if boilerplate_hints:
            zone = FURNITURE
        elif is_content and (parent.zone != FURNITURE or tag == "main"):
            zone = CONTENT
        else:
            zone = parent.heading_zone if tag in ("h1", "h2") else parent.zone
        heading_zone = (
            parent.heading_zone if boilerplate_hints <= {"header"} else FURNITURE
        )
        heading_zone = CONTENT if CONTENT in (zone, heading_zone) else zone
        kind = attributes.get("class") or (tag if tag == "section" else None)
        is_wrapper_candidate = (
            boilerplate_hints
            and "hidden" not in boilerplate_hints
            and tag not in _NON_WRAPPER_TAGS
        )
        start_counts = (
            (self._n_headlines, self._n_plain_chars) if is_wrapper_candidate else None
        )
        return _Element(tag, zone, element_id, heading_zone, kind, start_counts)

    def _close_innermost(self) -> str:
        element, parent = self._open[-1], self._open[-2]
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
            self._shared_depth = min(self._shared_depth, len(self._open_blocks))
            if element.zone == CONTENT != parent.heading_zone:
                self._mark(EDGE, FURNITURE)
        if element.preceded_by:
            n_headlines, n_chars = element.preceded_by
            if self._n_headlines > n_headlines:
                self._headlined_chars[element.number] = self._n_plain_chars - n_chars
        self._depths[self._open.pop().tag] -= 1
        return element.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for stack in (self._open, self._open_blocks):
            while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ()):
                self.handle_endtag(stack[-1].tag)
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        element = self._describe(tag, dict(attrs))
        self._open.append(element)
        self._depths[tag] += 1
        self._n_headlines += tag == "h1"
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            if element.zone == CONTENT != parent.heading_zone:
                self._mark(FURNITURE, EDGE)
            elif (parent.zone, element.zone) == (PAGE, FURNITURE):
                self._mark(FURNITURE)

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag == "br":
            self._text.append(" ")

    def handle_data(self, data: str) -> None:
        if (
            not self._depths["a"]
            and self._open[-1].tag not in self.CDATA_CONTENT_ELEMENTS
        ):
            self._n_plain_chars += len(data.strip())
        if self._open[-1].zone != FURNITURE:
            self._text.append(data)
            if self._depths["a"]:
                self._n_link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def cut(self, html: str) -> list[tuple]:
        self.feed(html)
        # If the page is truncated mid-tag, discard the partial tag so it is not emitted as text.
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        self.close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()
        return self.blocks

    def wrappers(self) -> set[int]:
        """Return the ids of page wrapper elements that were misclassified as boilerplate."""
        min_chars = max(_MIN_WRAPPER_CHARS, self._n_plain_chars / 2)
        return {
            element_id
            for element_id, n_chars in self._headlined_chars.items()
            if n_chars >= min_chars
        }


def parse_blocks(html: str) -> list[tuple]:
    """Parse a page into ordered ``BLOCKS_TYPE`` blocks, replacing boilerplate with empty markers."""
    parser = _BlockParser()
    blocks = parser.cut(html)
    wrapper_ids = parser.wrappers()
    return _BlockParser(wrapper_ids).cut(html) if wrapper_ids else blocks
