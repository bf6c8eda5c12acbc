"""Parse a web page into a flat list of text blocks."""

import html
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# Matches a comment, a raw text element, a tag, or a declaration. Unterminated constructs match to
# the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""
      <!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_LANDMARK_TAGS = frozenset("aside button dialog footer header menu nav".split())
_PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split()
)
_LAYOUT_TAGS = frozenset(
    """address article body caption center details div fieldset form html legend main section
    summary table tbody td tfoot th thead tr""".split()
)
_BLOCK_TAGS = _LANDMARK_TAGS | _PROSE_TAGS | _LAYOUT_TAGS
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords that identify page regions in class, id, role and itemprop attributes.
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_ADVERT_NAMES = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar
    header masthead banner footer foot contentinfo copyright sidebar side aside complementary widget
    related recommended share sharing social cookie cookies consent gdpr notice alert popup modal
    dialog newsletter subscribe signup login form comment comments reply replies respond""".split()
)
_MAIN_CONTENT_NAMES = frozenset("article content entry main post story".split())

_NO_MARK, _MAIN_MARK, _ARTICLE_MARK = range(3)
_MIN_BODY_WORDS = 25


class Block(NamedTuple):
    """A run of text between two block-level tags, with features derived from the markup.

    ``in_furniture`` flags boilerplate. ``mark`` is the content level (1 in the main content, 2 in
    an article), and ``mark_deficit`` is how far it falls below the level selected for the page.
    ``away_from_headline`` flags blocks outside a large container that holds the headline.
    ``container_percent`` is the text size of the block's container relative to the largest content
    container.
    """

    text: str
    words: int
    link_density: float
    in_furniture: bool
    mark: int
    mark_deficit: int
    is_headline: bool
    away_from_headline: bool
    container_percent: int


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    container: object = None
    mark: int = _NO_MARK
    furniture: bool = False
    heads_article: bool = False
    hidden: bool = False
    linked: bool = False
    holds_headline: bool = False
    plain_words: float = 0


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    """Return lowercase tokens from the naming attributes, ignoring modifiers like "has-sidebar"."""
    raw_names = " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
    return set(map(str.lower, _NAME_PART.findall(_MODIFIER.sub("", raw_names))))


def _build_element(tag: str, raw_attributes: str, parent: _Element) -> _Element:
    """Build an element from its tag, its attributes and the state inherited from ``parent``."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    names = (
        _extract_name_tokens(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    element = _Element(tag, parent, parent.block, parent.container, parent.mark)
    element.linked = parent.linked or (tag == "a" and "href" in attributes)
    element.hidden = (
        parent.hidden
        or tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )
    if tag in _BLOCK_TAGS or names & _ADVERT_NAMES:
        element.block = element
        element.holds_headline = tag in ("h1", "main")
        element.furniture = (
            tag in _LANDMARK_TAGS or tag == "form" or bool(names & _BOILERPLATE_NAMES)
        )
        element.heads_article = parent.mark > _NO_MARK and "header" in {tag, *names}
        if tag == "article":
            element.mark = _ARTICLE_MARK
        elif tag == "main" or names & _MAIN_CONTENT_NAMES:
            element.mark = max(parent.mark, _MAIN_MARK)
        if tag not in _PROSE_TAGS:
            # Sibling sections and siblings with the same class continue one text, so group them.
            shares_container = tag == "section" or "class" in attributes
            element.container = (
                (parent, tag, attributes.get("class")) if shares_container else element
            )
    return element


class _PageParser:
    """A single-pass HTML parser that tolerates unclosed and unmatched tags, as browsers do."""

    def __init__(self, markup: str) -> None:
        self._current = _Element("")
        self._current.block = self._current
        self._open: defaultdict[str, list[_Element]] = defaultdict(list)
        self._runs: list[str] = []
        self._linked_characters = 0
        self.elements = [self._current]
        self.blocks: list[_TextRun] = []
        offset = 0
        for match in _MARKUP.finditer(markup):
            self._add_text(markup[offset : match.start()])
            offset = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(markup[offset:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if not raw_text or self._current.hidden:
            return
        # Truncate numeric character references: eight digits already exceed the Unicode range,
        # and Python rejects integer strings with thousands of digits.
        text = (
            html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._runs.append(text)
        if self._current.linked:
            self._linked_characters += sum(map(len, text.split()))

    def _end_block(self) -> None:
        if words := "".join(self._runs).split():
            text = " ".join(words)
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            self.blocks.append(
                _TextRun(text, len(words), link_density, self._current.block)
            )
        self._runs, self._linked_characters = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "button" and self._current.block.tag == "p":
            self._end("p")
        while self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._current.block.tag)
        element = _build_element(tag, attributes, self._current)
        if element.block is element:
            self._end_block()
        if tag == "br":
            self._add_text(" ")
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._current = element
            self._open[tag].append(element)
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        if not self._open[tag]:
            self._add_text(" " if tag in _BLOCK_TAGS or tag == "br" else "")
            return
        element = self._open[tag][-1]
        if element.block is element:
            self._end_block()
        elif element.block is not self._current.block:
            return
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent


def _count_non_link_words(block: _TextRun) -> float:
    return block.words * (1 - block.link_density)


def _propagate_boilerplate(page: _PageParser) -> None:
    """Propagate the boilerplate flag to descendants, except from wrappers of the main content.

    Some sites wrap the whole page in a form, or in a layout element named like "sidebar-left".
    The headline in an article's own header is not treated as boilerplate.
    """
    root, *elements = page.elements
    for block in page.blocks:
        block.element.plain_words += _count_non_link_words(block)
    for element in reversed(elements):
        element.parent.plain_words += element.plain_words
        element.parent.holds_headline |= element.holds_headline
    for element in elements:
        is_large = element.plain_words >= max(_MIN_BODY_WORDS, root.plain_words / 2)
        wraps_content = (
            is_large and element.holds_headline and element.tag not in _LANDMARK_TAGS
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not wraps_content
        )
        if element.parent.furniture:
            element.heads_article = element.parent.heads_article
        if element.heads_article and element.tag == "h1":
            element.furniture = False


def _select_content_level(candidates: list[_TextRun]) -> int:
    """Return the highest content level covering over 25% of the text, or the headline and article.

    Teasers and bylines often have content markup even on pages whose main text does not.
    """
    for level, min_words in ((_ARTICLE_MARK, 0), (_MAIN_MARK, _MIN_BODY_WORDS)):
        level_blocks = [block for block in candidates if block.element.mark >= level]
        word_count = sum(map(_count_non_link_words, level_blocks))
        has_headline_and_body = word_count >= min_words and any(
            block.element.tag == "h1" for block in level_blocks
        )
        if (
            has_headline_and_body
            or word_count > sum(map(_count_non_link_words, candidates)) / 4
        ):
            return level
    return _NO_MARK


def _find_elements_outside_headline_scope(
    page: _PageParser, candidates: list[_TextRun]
) -> set[_Element]:
    """Return the elements outside all containers that hold a headline and at least 25% of the text.

    The result is empty if there is no such container.
    """
    min_words = max(_MIN_BODY_WORDS, sum(map(_count_non_link_words, candidates)) / 4)
    headline_parents = (
        block.element.parent for block in candidates if block.element.tag == "h1"
    )
    in_scope = {
        element for element in headline_parents if element.plain_words >= min_words
    }
    for element in page.elements:
        if element.parent in in_scope:
            in_scope.add(element)
    return set(page.elements) - in_scope if in_scope else set()


def extract_text_blocks(markup: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    page = _PageParser(markup.removeprefix("\N{BYTE ORDER MARK}"))
    _propagate_boilerplate(page)
    candidates = [block for block in page.blocks if not block.element.furniture]
    content_level = _select_content_level(candidates)
    container_sizes: Counter[object] = Counter()
    for block in candidates:
        container_sizes[block.element.container] += _count_non_link_words(block)
    content_elements = (
        block.element for block in candidates if block.element.mark >= content_level
    )
    max_size = (
        max(
            (container_sizes[element.container] for element in content_elements),
            default=0,
        )
        or 1
    )
    outside_headline_scope = _find_elements_outside_headline_scope(page, candidates)
    return [
        Block(
            text,
            word_count,
            link_density,
            element.furniture,
            min(element.mark, content_level),
            max(content_level - element.mark, 0),
            element.tag == "h1",
            element in outside_headline_scope,
            min(100, math.ceil(100 * container_sizes[element.container] / max_size)),
        )
        for text, word_count, link_density, element in page.blocks
    ]
