"""Parsing of HTML pages into flat lists of text blocks and their classification features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their role in a page. Any other tag is a block boundary.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rb rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "button iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "td", "th"}

# Keywords in class, id or role attributes that indicate an element's purpose.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_ARTICLE_WORDS = 40
"""Minimum number of non-link words for an element to count as an article wrapper."""


@dataclass
class _Furniture:
    """An element marked as boilerplate (menu, ad, comment, etc.), with stats on its contents."""

    outer: "_Furniture | None"
    heads_content: bool
    """Whether this is an article header rather than the page header."""
    may_wrap: bool
    """Whether this is a form or is marked only by class, id or role. Both can wrap whole pages."""
    words: int = 0
    has_headline: bool = False

    def wraps(self, page_words: int) -> bool:
        """Return whether this wraps the article despite its marker, e.g. `content-sidebar-wrap`."""
        has_enough_words = self.words >= max(_ARTICLE_WORDS, page_words / 2)
        return self.may_wrap and self.has_headline and has_enough_words


class _Element(NamedTuple):
    tag: str
    furniture: _Furniture | None = None
    """The innermost boilerplate element among this element and its ancestors."""
    content: int = 0
    """The highest content score on this element or an ancestor: keyword 1, `main` 2, `article` 3."""
    unseen: bool = False


class Block(NamedTuple):
    """The text between two block boundaries."""

    text: str
    words: int
    link_density: float
    element: _Element


class BlockFeatures(NamedTuple):
    """The classifier's input features for a block."""

    words: int
    link_density: float
    words_before: int
    link_density_before: float
    words_after: int
    link_density_after: float
    is_heading: bool
    is_paragraph: bool
    markup_hint: int
    """-1 in boilerplate or outside the page's highest-scoring content, 1 inside it, otherwise 0."""


def page_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return each visible block's text and features in page order. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    # Text in `main` or `article` already locates the content, so no boilerplate can be a wrapper.
    has_semantic_content = any(
        block.element.content > 1 and not block.element.furniture for block in blocks
    )

    def is_boilerplate(block: Block) -> bool:
        boilerplate = block.element.furniture
        return boilerplate is not None and (
            has_semantic_content or not boilerplate.wraps(parser.words)
        )

    max_score = max(
        (block.element.content for block in blocks if not is_boilerplate(block)),
        default=0,
    )
    sentinel = Block("", 0, 0.0, _Element(""))

    def extract_features(
        prev_block: Block, block: Block, next_block: Block
    ) -> BlockFeatures:
        tag = block.element.tag
        content_score = block.element.content
        return BlockFeatures(
            words=block.words,
            link_density=block.link_density,
            words_before=prev_block.words,
            link_density_before=prev_block.link_density,
            words_after=next_block.words,
            link_density_after=next_block.link_density,
            is_heading=tag in {"h1", "h2", "h3", "h4", "h5", "h6"},
            is_paragraph=tag in {"p", "blockquote", "pre"},
            markup_hint=(
                -1
                if is_boilerplate(block) or content_score < max_score
                else min(max_score, 1)
            ),
        )

    windows = zip([sentinel, *blocks], blocks, [*blocks[1:], sentinel], strict=False)
    return [(window[1].text, extract_features(*window)) for window in windows]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.words = 0
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._parts = []
        self._linked_parts = []
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = "href" in dict(attrs)
        elif tag == "br":
            self.handle_data(" ")
        if tag in _INLINE_TAGS:
            return
        if tag not in _HIDDEN_TAGS and not self._open[-1].unseen:
            self._end_block()
        innermost = self._open[-1].tag
        if (
            innermost == "p"
            and tag not in _HIDDEN_TAGS
            or {innermost, tag} <= _IMPLICITLY_CLOSED_TAGS
        ):
            self.handle_endtag(innermost)
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if not self._open_tags[tag]:
            return
        if not self._open[-1].unseen:
            self._end_block()
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._in_link:
                self._linked_parts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...]>` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()

    def _close_innermost(self) -> str:
        tag, boilerplate, *_ = self._open.pop()
        self._open_tags[tag] -= 1
        outer = self._open[-1].furniture
        if boilerplate and outer and boilerplate.outer is outer:
            outer.words += boilerplate.words
            outer.has_headline |= boilerplate.has_headline
        return tag

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        if tag in {"html", "body"}:
            return parent._replace(tag=tag)
        labels = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        names = {
            tag,
            *(
                word.lower()
                for word in _NAME_TOKEN_PATTERN.findall(
                    _MODIFIER_PATTERN.sub("", labels)
                )
            ),
        }
        markers = names & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
        # `main` counts as content even when nested in boilerplate.
        boilerplate = None if tag == "main" else parent.furniture
        # The headline in an article header is content, unlike the bylines and buttons next to it.
        while tag == "h1" and boilerplate and boilerplate.heads_content:
            boilerplate = boilerplate.outer
        if markers:
            is_article_header = markers == {"header"} and parent.content > 0
            boilerplate = _Furniture(
                boilerplate,
                is_article_header,
                tag == "form" or tag not in _BOILERPLATE_TAGS,
            )
        content_score = {"article": 3, "main": 2}.get(
            tag, int(bool(names & _CONTENT_NAMES))
        )
        style = (attributes.get("style") or "").replace(" ", "")
        is_hidden = (
            tag in _HIDDEN_TAGS or "hidden" in attributes or "display:none" in style
        )
        return _Element(
            tag,
            boilerplate,
            max(parent.content, content_score),
            parent.unseen or is_hidden,
        )

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            element = self._open[-1]
            link_word_count = min(len(" ".join(self._linked_parts).split()), len(words))
            self.blocks.append(
                Block(
                    " ".join(words), len(words), link_word_count / len(words), element
                )
            )
            self.words += len(words) - link_word_count
            if element.furniture:
                element.furniture.words += len(words) - link_word_count
                element.furniture.has_headline |= element.tag == "h1"
        self._parts, self._linked_parts = [], []
