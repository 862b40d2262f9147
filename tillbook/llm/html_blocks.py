"""Segment a web page into a flat list of text blocks and compute features for each block.

Parsing takes a single pass and runs in linear time, even on malformed HTML.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Matches comments, elements whose content is not rendered as text, tags, and declarations. As in a
# browser, an unclosed construct extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        .*?(?:</(?P=unseen)(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Modifier names such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{32,};?")

# Element categories, following the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())
_NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre section ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies discussion foot footer gdpr masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# How strongly a tag name or attribute keyword indicates article content.
_ARTICLE_RANKS = {
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
    "content": 1,
    "main": 1,
}
# Article markup is ignored unless it covers at least this fraction of the page's text.
_MIN_ARTICLE_SHARE = 0.1


class BlockFeatures(NamedTuple):
    """Classifier input features for a text block."""

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    is_heading: bool
    is_prose: bool
    # Whether the block is inside a boilerplate element, such as a menu, ad or comment.
    in_furniture: bool
    # 1 inside the page's article markup, -1 outside it, and 0 if the page has none.
    in_article: int
    # Same encoding, for the smallest element that contains the headline and some body text.
    under_headline: int
    # Word count of the block's container, relative to the container with the most words.
    container_share: float
    # Same ratio, grouped by DOM depth, since each paragraph may have its own wrapper element.
    depth_share: float
    # 1 after the headline, -1 before it, and 0 for the headline itself or if there is none.
    after_headline: int
    # Link-heavy blocks and <hr> tags between this block and the headline (fallback: longest block).
    links_between: int
    rules_between: int


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None" = None
    is_link: bool = False
    is_hidden: bool = False
    is_furniture: bool = False
    article_rank: int = 0
    holds_headline: bool = False
    holds_article: bool = False
    under_headline: bool = False
    container: "_Element | None" = None
    depth: int = 0
    plain_words: int = 0


class _Block(NamedTuple):
    text: str
    words: int
    plain_words: int
    element: _Element
    rules_before: int


def extract_text_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return (text, features) per block in order, with entities decoded and whitespace normalized."""
    page = _ParsedPage(_OVERLONG_CHARREF_PATTERN.sub("�", html))
    if not page.blocks:
        return []
    headline, has_headline_region = page.settle_regions()
    candidates = [block for block in page.blocks if not block.element.is_furniture]
    words_by_container = Counter()
    words_by_depth = Counter()
    words_by_rank = Counter()
    for block in candidates:
        words_by_container[block.element.container] += block.plain_words
        words_by_depth[block.element.container.depth] += block.plain_words
        words_by_rank[block.element.article_rank] += block.plain_words
    min_article_words = _MIN_ARTICLE_SHARE * words_by_rank.total()
    best_rank = max(
        (rank for rank, words in words_by_rank.items() if words >= min_article_words),
        default=0,
    )
    max_container_words, max_depth_words = (
        max([1, *counts.values()]) for counts in (words_by_container, words_by_depth)
    )

    block_stats = [
        (block.words, 1 - block.plain_words / block.words) for block in page.blocks
    ]
    padded_stats = [(0, 0.0), *block_stats, (0, 0.0)]
    links_before = [0, *accumulate(density > 0.5 for _, density in block_stats)]
    headline_index = next(
        (i for i, block in enumerate(page.blocks) if block.element is headline), None
    )
    reference_index = (
        block_stats.index(max(block_stats))
        if headline_index is None
        else headline_index
    )
    blocks_with_features = []
    for index, (text, _, _, element, rules_before) in enumerate(page.blocks):
        features = BlockFeatures(
            *block_stats[index],
            *padded_stats[index],
            *padded_stats[index + 2],
            is_heading=element.name in _HEADING_TAGS,
            is_prose=element.name in _PROSE_TAGS,
            in_furniture=element.is_furniture,
            in_article=bool(best_rank)
            * (1 if element.article_rank == best_rank else -1),
            under_headline=has_headline_region * (1 if element.under_headline else -1),
            container_share=words_by_container[element.container] / max_container_words,
            depth_share=words_by_depth[element.container.depth] / max_depth_words,
            after_headline=(
                0
                if headline_index is None
                else (index > headline_index) - (index < headline_index)
            ),
            links_between=abs(links_before[index] - links_before[reference_index]),
            rules_between=abs(rules_before - page.blocks[reference_index].rules_before),
        )
        blocks_with_features.append((text, features))
    return blocks_with_features


class _ParsedPage:
    """A page parsed into ``elements`` (parents before children) and text ``blocks``."""

    def __init__(self, html: str) -> None:
        self.elements, self.blocks = [_Element("")], []
        self._current = self.elements[0]
        self._open = Counter()
        self._text = []
        self._link_text = []
        self._rules = 0
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._close(markup["name"].lower())
            elif markup["name"]:
                self._start(markup["name"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def settle_regions(self) -> tuple[_Element | None, bool]:
        """Propagate region flags from elements to their descendants.

        Returns the headline element and whether the region containing it and its body text is
        narrower than the whole page.
        """
        root, *descendants = self.elements
        for element in reversed(descendants):
            element.parent.plain_words += element.plain_words
            element.parent.holds_headline |= element.holds_headline
            element.parent.holds_article |= element.holds_article
        root.container = root
        for element in descendants:
            # An element containing the headline and most of the text is not boilerplate. Some sites
            # wrap the whole page in a form; without a headline, detect this by its article markup.
            has_main_content = (
                element.holds_headline
                or element.name == "form"
                and element.holds_article
            )
            wraps_page = has_main_content and 2 * element.plain_words > root.plain_words
            element.is_furniture &= not wraps_page or element.name == "header"
            element.is_furniture |= element.parent.is_furniture
            is_container = (
                element.name not in _PROSE_TAGS and element.name not in _INLINE_TAGS
            )
            element.container = element if is_container else element.parent.container

        headlines = [
            e
            for e in descendants
            if e.name == "h1" and e.plain_words and not e.is_furniture
        ]
        if not headlines:
            return None, False
        region = headline = max(
            headlines, key=lambda h1: (h1.article_rank, h1.plain_words)
        )
        while region.parent and region.plain_words <= 2 * headline.plain_words:
            region = region.parent
        region.under_headline = True
        for element in descendants:
            element.under_headline |= element.parent.under_headline
        return headline, region.name not in ("", "html", "body")

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._current.is_hidden:
            self._text.append(text := unescape(raw_text))
            if self._current.is_link:
                self._link_text.append(text)

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            return self._add_text(" ")
        if tag not in _INLINE_TAGS:
            self._end_block()
        self._rules += tag == "hr"
        if self._open["p"] and tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._current.name == tag:
            self._close(tag)
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attribute_text.endswith("/")
        ):
            element = _build_element(tag, attribute_text, self._current)
            self.elements.append(element)
            self._current = element
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        while self._open[tag]:
            element = self._current
            if element.name not in _INLINE_TAGS:
                self._end_block()
            self._current = element.parent
            self._open[element.name] -= 1
            if element.name == tag:
                break

    def _end_block(self) -> None:
        if not self._text:
            return
        if words := "".join(self._text).split():
            plain_words = max(len(words) - len(" ".join(self._link_text).split()), 0)
            block_element = (
                self._current.container
                if self._current.name in _INLINE_TAGS
                else self._current
            )
            block_element.plain_words += plain_words
            text = " ".join(words)
            self.blocks.append(
                _Block(text, len(words), plain_words, block_element, self._rules)
            )
        self._text, self._link_text = [], []


def _build_element(tag: str, attribute_text: str, parent: _Element) -> _Element:
    attributes = {
        key.lower(): value for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    keywords = set()
    if attributes and tag not in ("html", "body"):
        names = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
        )
        keywords = {
            word.lower()
            for word in _NAME_PART_PATTERN.findall(
                _MODIFIER_NAME_PATTERN.sub("", names)
            )
        }
    article_rank = max(
        parent.article_rank, *[_ARTICLE_RANKS.get(w, 0) for w in (tag, *keywords)]
    )
    is_page_header = (tag == "header" or "header" in keywords) and not article_rank
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return _Element(
        tag,
        parent,
        is_link=parent.is_link or (tag == "a" and "href" in attributes),
        is_hidden=parent.is_hidden or is_hidden or tag in _NON_TEXT_TAGS,
        is_furniture=tag in _BOILERPLATE_TAGS
        or is_page_header
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS),
        article_rank=article_rank,
        depth=parent.depth + 1,
        holds_headline=tag in ("h1", "main"),
        holds_article=article_rank > parent.article_rank,
        container=parent.container if parent.name in _INLINE_TAGS else parent,
    )
