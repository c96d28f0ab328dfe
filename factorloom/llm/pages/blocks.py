"""Split an HTML page into leaf blocks: the spans of text between block-level tags."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

CONTENT, FURNITURE = "C", "F"

# HTML elements grouped by how they are rendered.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Maps each start tag to the open sibling tags that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Tags and class, id or role keywords that indicate main content or boilerplate.
CONTENT_TAGS = ("article", "main")
CONTENT_WORDS = ("article", "content", "entry", "main", "post", "story")
BOILERPLATE_TAGS = (
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
)
BOILERPLATE_WORDS = tuple("""
    ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer
    gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python rejects integer strings with thousands of digits, and valid code points have at most seven.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element(NamedTuple):
    """An open HTML element and the context inherited from its ancestors.

    `zones` encodes the last few transitions between content and boilerplate on the path from the
    root. `block`, `words`, `number` and `container` describe the nearest block-level element: its
    tag, the nearest class, id or role keywords, its sequence number and that of its parent block.
    """

    tag: str = ""
    block: str = ""
    ancestors: frozenset[str] = frozenset()
    words: frozenset[str] = frozenset()
    zones: str = ""
    number: int = 0
    container: int = 0
    is_link: bool = False
    is_unseen: bool = False


class Block(NamedTuple):
    """A span of whitespace-normalized text with its link density and enclosing element."""

    text: str
    link_share: float
    element: Element


def _extend_zone_path(parent_zones: str, tag: str, words: frozenset[str]) -> str:
    if tag == "h1" and parent_zones == CONTENT + FURNITURE:
        return (
            CONTENT  # An article's headline is often nested in its own header element.
        )
    if tag in BOILERPLATE_TAGS or not words.isdisjoint(BOILERPLATE_WORDS):
        zone = FURNITURE
    else:
        zone = (
            CONTENT
            if tag in CONTENT_TAGS or not words.isdisjoint(CONTENT_WORDS)
            else ""
        )
    return parent_zones if parent_zones.endswith(zone) else (parent_zones + zone)[-3:]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._stack = [Element()]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0
        self._numbered = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if (
                self._open["p"]
                and tag not in ("br", "button")
                and not self._is_embedded()
            ):
                self._close("p")
            while self._stack[-1].block in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._stack[-1].block)
        if tag not in VOID_TAGS:
            self._open[tag] += 1
            self._stack.append(self._child(self._stack[-1], tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._texts.append(data)
            self._linked += len(data.strip()) if self._stack[-1].is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a new block, unless it is blank."""
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), self._stack[-1])
            )
        self._texts, self._linked = [], 0

    def _is_embedded(self) -> bool:
        return self._stack[-1].is_unseen and any(
            self._open[tag] for tag in NON_TEXT_TAGS
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _child(
        self, parent: Element, tag: str, attrs: dict[str, str | None]
    ) -> Element:
        is_link = parent.is_link or (tag == "a" and "href" in attrs)
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        is_unseen = parent.is_unseen or tag in NON_TEXT_TAGS or is_hidden
        if tag in ("html", "body"):
            return parent._replace(tag=tag)
        if tag not in BLOCK_TAGS:
            return parent._replace(tag=tag, is_link=is_link, is_unseen=is_unseen)
        attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        words = frozenset(word.lower() for word in _NAME_WORDS.findall(attr_text))
        self._numbered += 1
        return Element(
            tag=tag,
            block=tag,
            ancestors=parent.ancestors | {parent.block},
            words=words or parent.words,
            zones=_extend_zone_path(parent.zones, tag, words),
            number=self._numbered,
            container=parent.number,
            is_link=is_link,
            is_unseen=is_unseen,
        )


def extract_text_blocks(html: str | None) -> list[Block]:
    """Return a page's visible text blocks in document order, with character references decoded.

    Unclosed elements end with their parent or the page, and unmatched end tags close nothing.
    """
    parser = _BlockParser()
    parser.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks
