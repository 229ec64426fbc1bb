"""HTML parsing into an element tree and text blocks, tolerant of malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories.
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _names(
    "address blockquote caption dd dt figcaption li p pre summary"
)
CONTAINER_TAGS = _names(
    "article aside body center details dialog div dl fieldset figure footer form header hgroup "
    "html main menu nav ol section table tbody td tfoot th thead tr ul"
)
BLOCK_LEVEL_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"hr"}
VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_CONTENT_TAGS = _names(
    "aside audio button canvas dialog footer iframe label menu nav noframes noscript object script "
    "select style svg template textarea title video"
)

# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = _names(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_KEYWORDS = _names(
    "ad ads adsense adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disclaimer disqus foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget"
)

# Class/id keywords that indicate article content.
ARTICLE_KEYWORDS = _names("article body content entry main post story text")

# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": (_names("li"), _names("menu ol ul")),
    "dd": (_names("dd dt"), _names("dl")),
    "dt": (_names("dd dt"), _names("dl")),
    "td": (_names("td th"), _names("table")),
    "th": (_names("td th"), _names("table")),
    "tr": (_names("tr"), _names("table")),
}

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_TAG_PATTERN = re.compile(r"<(?:[!?/]|[A-Za-z])[^<>]*\Z")


@dataclass(eq=False)
class Element:
    """A DOM tree node. The fields from ``length`` onward are populated during scoring."""

    tag: str
    parent: Element | None = None
    never_text: bool = False
    furniture: bool = False
    promising: bool = False
    classes: str = ""
    length: int = 0
    link_length: int = 0
    points: float = 0.0
    own_points: float = 0.0
    kept: bool = False


@dataclass(frozen=True)
class Block:
    """A run of text between block-level tags, with its innermost enclosing block-level element."""

    element: Element
    text: str
    link_length: int


class Page(HTMLParser):
    """A parsed page with its ``elements`` and text ``blocks``, both in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._open = [self.elements[0]]
        self._open_blocks = [self.elements[0]]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._after_break = False
        # HTMLParser rejects unknown marked sections, which browsers treat as comments.
        self.feed(
            _TRUNCATED_TAG_PATTERN.sub("", html.removeprefix("\ufeff")).replace(
                "<![", "<!-["
            )
        )
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_LEVEL_TAGS or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        self._end_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        if tag not in VOID_TAGS and (tag != "a" or "href" in attributes):
            element = self._describe(tag, attributes)
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in BLOCK_LEVEL_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_LEVEL_TAGS:
                self._end_block()
                self._open_blocks.pop()
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].never_text:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"]:
                self._link_length += len(data.strip())

    def _end_implied(self, tag: str) -> None:
        if tag in BLOCK_LEVEL_TAGS:
            self.handle_endtag("p")
        if tag == "a":
            self.handle_endtag("a")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            open_tags = (element.tag for element in reversed(self._open))
            nearest_tag = next(
                (
                    name
                    for name in open_tags
                    if name in tags_to_close or name in scope_tags
                ),
                None,
            )
            if nearest_tag in tags_to_close:
                self.handle_endtag(nearest_tag)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_length = min(self._link_length, len(text))
                self.blocks.append(Block(self._open_blocks[-1], text, link_length))
            self._pieces, self._link_length = [], 0

    def _describe(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        keywords = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _STATE_CLASS_PATTERN.sub("", class_and_id)
            )
        }
        if tag in HEADING_TAGS or self._open_tags["pre"] or self._open_tags["code"]:
            # These classes and ids come from heading text or syntax highlighting, not page layout.
            keywords.clear()
        role = attributes.get("role")
        is_page_header = (
            tag == "header" or "header" in keywords
        ) and not self._open_tags["article"]
        is_boilerplate = tag not in ("html", "body", "main") and (
            tag == "form"
            or is_page_header
            or role in BOILERPLATE_ROLES
            or bool(keywords & BOILERPLATE_KEYWORDS)
        )
        is_hidden = (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        is_inline_boilerplate = is_boilerplate and tag not in BLOCK_LEVEL_TAGS
        skip_text = (
            parent.never_text
            or tag in NON_CONTENT_TAGS
            or is_hidden
            or is_inline_boilerplate
        )
        has_content_hint = (
            tag in ("article", "main")
            or role == "main"
            or bool(keywords & ARTICLE_KEYWORDS)
        )
        return Element(
            tag,
            parent,
            skip_text,
            is_boilerplate,
            has_content_hint,
            attributes.get("class", ""),
        )
