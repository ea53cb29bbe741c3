"""Parse HTML into a flat list of text blocks with shallow features (Kohlschütter, Fankhauser and Nejdl 2010)."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "content_mark",
    "container_share",
    "is_wrapped",
)

# Tag categories: layout containers, block-level elements, void elements, and elements whose text is ignored.
_CONTAINERS = frozenset(
    "article aside center dialog div footer form header main nav section td".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _CONTAINERS.union(
    _HEADINGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre".split(),
    "body html summary table tbody tfoot th thead tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# End tags of raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# Open blocks that each start tag implicitly closes. Any block-level start tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that commonly indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Matches a comment, declaration or tag, even if truncated at the end of the page, so no text is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Topic or state classes, such as `tag-social` or `has-sidebar`, do not describe the element's role.
_MODIFIER_PATTERN = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)-\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises an error when parsing integers with thousands of digits. Eight digits already exceed any code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_blocks(html: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return the text and `FEATURES` of each block in a page, in document order.

    `content_mark` is 1 inside the page's marked main content, -1 outside it or in marked boilerplate, and otherwise
    0. `container_share` is the fraction of the page's non-link words that are in the block's layout container,
    and `is_wrapped` indicates that this container is not the document root.
    """
    blocks = _BlockParser().read(html)
    candidates = [block for block in blocks if not block.element.in_furniture]
    total_words = sum(block.unlinked_words for block in candidates) or 1
    block_counts = Counter(block.element.container for block in blocks)
    container_words = Counter()
    rank_words = Counter()

    def resolve_container(element: _Element) -> int:
        """Return the container id, treating a single-block container as a paragraph of its parent."""
        return (
            element.container
            if block_counts[element.container] > 1
            else element.outer_container
        )

    for block in candidates:
        container_words[resolve_container(block.element)] += block.unlinked_words
        rank_words[block.element.content_rank] += block.unlinked_words
    # Teasers also use article markup. Treat a content rank as a teaser if it has little text, a link and no h1.
    ranks_with_h1 = {
        block.element.content_rank
        for block in candidates
        if block.element.block_tag == "h1"
    }
    ranks_with_links = {
        block.element.content_rank for block in candidates if block.link_density
    }
    teaser_ranks = {
        rank
        for rank in ranks_with_links - ranks_with_h1
        if rank_words[rank] < total_words / 4
    }
    main_rank = max(rank_words.keys() - teaser_ranks, default=0)

    def get_context_features(element: _Element) -> tuple[float, ...]:
        content_mark = (
            -1
            if element.in_furniture or element.content_rank < main_rank
            else min(main_rank, 1)
        )
        container = resolve_container(element)
        return (
            element.block_tag in _HEADINGS,
            content_mark,
            container_words[container] / total_words,
            container > 0,
        )

    text_stats = [
        (0.0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0.0, 0.0),
    ]
    features = [
        (*current, *previous, *following, *get_context_features(block.element))
        for block, previous, current, following in zip(
            blocks, text_stats, text_stats[1:], text_stats[2:]
        )
    ]
    return [block.text for block in blocks], features


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and the state it inherits from its ancestors."""

    tag: str
    parent: _Element | None = None
    block_tag: str = ""
    container: int = 0
    outer_container: int = 0
    is_unseen: bool = False
    in_link: bool = False
    content_rank: int = 0
    in_furniture: bool = False
    holds_landmark: bool = False
    words: float = 0.0


@dataclass(slots=True)
class _Block:
    text: str
    words: float
    link_density: float
    element: _Element

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


class _BlockParser:
    """Parser for a single page. Tracks open elements without building a DOM tree."""

    def __init__(self) -> None:
        self._blocks: list[_Block] = []
        self._current = _Element("")
        self._elements: list[_Element] = []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._has_landmark = False

    def read(self, html: str) -> list[_Block]:
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            (slash, tag, attributes), pos = markup.groups(""), markup.end()
            tag = tag.lower()
            if slash:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()
        self._settle_furniture()
        return self._blocks

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS or tag == "br":
            self._end_block()
        while tag in _BLOCKS and (
            self._current.block_tag == "p"
            or self._current.block_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._current.block_tag)
        if tag == "a":
            self._close(tag)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag in _IGNORED_TAGS
        ):
            parsed_attributes = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            self._current = self._element(tag, parsed_attributes)
            self._elements.append(self._current)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _add_text(self, raw: str) -> None:
        if raw and not self._current.is_unseen:
            self._parts.append(
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            if self._current.in_link:
                self._linked_chars += len(" ".join(self._parts[-1].split()))

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags, exempting page wrappers (elements with a landmark and most of the text)."""
        total_words = sum(block.unlinked_words for block in self._blocks)
        for element in reversed(self._elements):
            element.parent.words += element.words
            element.parent.holds_landmark |= element.holds_landmark
        for element in self._elements:
            wraps_page = element.holds_landmark and element.words > total_words / 2
            element.in_furniture = element.parent.in_furniture or (
                element.in_furniture and not wraps_page
            )

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent, keywords = self._current, ()
        if attributes and tag in _BLOCKS and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            keywords = {
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _MODIFIER_PATTERN.sub("", attribute_text)
                )
            }
        rank = (
            2
            if tag == "article"
            else int(tag == "main" or not _CONTENT_WORDS.isdisjoint(keywords))
        )
        is_site_header = (tag == "header" or "header" in keywords) and not (
            rank or parent.content_rank
        )
        # Articles after the first landmark are often comments or teasers.
        is_landmark = tag in ("h1", "main") or (
            tag == "article" and not self._has_landmark
        )
        self._has_landmark |= is_landmark
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        return _Element(
            tag,
            parent,
            block_tag=tag if tag in _BLOCKS or is_hidden else parent.block_tag,
            container=(
                len(self._elements) + 1 if tag in _CONTAINERS else parent.container
            ),
            outer_container=(
                parent.container if tag in _CONTAINERS else parent.outer_container
            ),
            is_unseen=parent.is_unseen or is_hidden,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            content_rank=max(parent.content_rank, rank),
            in_furniture=tag in _BOILERPLATE_TAGS
            or is_site_header
            or not _BOILERPLATE_WORDS.isdisjoint(keywords),
            holds_landmark=is_landmark,
        )

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            # Languages written without spaces would otherwise count as one word per block.
            word_count = max(len(words), len(text) / 12)
            self._blocks.append(
                _Block(
                    text,
                    word_count,
                    min(self._linked_chars / len(text), 1.0),
                    self._current,
                )
            )
            self._current.words += self._blocks[-1].unlinked_words
        self._parts, self._linked_chars = [], 0
