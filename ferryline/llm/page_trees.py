"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from collections.abc import Container, Iterable
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

TEXT, INSET = "#text", "#inset"

# Matches a tag, comment or declaration, even if truncated at the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Used to truncate numeric character references, since Python rejects integer strings with
# thousands of digits. Eight digits are already outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements have no content. Document-level tags are represented by the root node.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# Elements whose text is not part of the readable page content.
_SKIPPED_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object select svg template"
    " video".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements implicitly closed by each block start tag, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*_HEADING_TAGS, "p"], _HEADING_TAGS),
}
# Keywords in class names, ids and roles that suggest boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog disclaimer discussion disqus foot footer gdpr header legal login masthead menu modal"
    " nav navbar navigation newsletter notice overlay pager pagination popup promo rail"
    " recommended related replies reply responses search share sharing side sidebar signup social"
    " sponsor sponsored subscribe teaser toolbar topbar trending widget".split()
)
# Boilerplate keywords that can also describe the overall page layout, as in "sidebar-right".
_PAGE_CHROME_WORDS = set(
    "aside footer header menu nav navbar rail side sidebar topbar".split()
)
_CONTENT_WORDS = set("article body content entry main post prose story text".split())
# Positional and structural keywords, which do not weaken a boilerplate hint in the same name.
_LAYOUT_WORDS = set(
    "area bar block bottom box buttons col column container form global inner left links list page"
    " panel posts primary right secondary section site slot top unit wrap wrapper".split()
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# State classes such as "has-sidebar" describe an element's context, not the element itself.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class AttributeHints(NamedTuple):
    """Hints derived from an element's attributes. In ``words``, id tokens are prefixed with ``#``.

    ``plain_hint`` is set if a class, id or role name has a boilerplate keyword and otherwise only
    layout or content keywords. ``may_name_layout`` is set if all of the element's boilerplate
    keywords refer to page chrome.
    """

    name: str = ""
    words: frozenset[str] = frozenset()
    hidden: bool = False
    content_hint: bool = False
    class_hint: bool = False
    id_hint: bool = False
    plain_hint: bool = False
    may_name_layout: bool = False


@dataclass
class Node:
    """An element or text block. Its subtree spans from its own index to ``end`` (exclusive).

    An *inset* is an inline span whose markup suggests boilerplate, stored as a separate node after
    its text block. For a block with insets, ``pieces`` lists the text fragments in order, each with
    the offset from the block to the fragment's node.
    """

    tag: str
    parent: int
    depth: int
    end: int = 0
    looks: AttributeHints = AttributeHints()
    has_control: bool = False
    text: str = ""
    link_chars: int = 0
    pieces: tuple[tuple[int, str], ...] = ()

    def text_with(self, inset_offsets: Container[int]) -> str:
        """Return the block's text, including the insets at the given offsets from this node."""
        if not self.pieces:
            return self.text
        return _join_and_normalize_whitespace(
            text
            for offset, text in self.pieces
            if not offset or offset in inset_offsets
        )


class _OpenElement(NamedTuple):
    """A parser stack entry: an open element, its nearest block, and the state its text inherits."""

    tag: str
    node: int
    block_place: int
    unread: bool = False
    linked: bool = False
    hinted: AttributeHints | None = None


def parse_page_tree(html: str) -> list[Node]:
    """Parse HTML in linear time and return the root and all nodes with text, in document order.

    Character references are decoded and whitespace within a block is collapsed to single spaces.
    A single ``<br>`` counts as whitespace; two in a row start a new block.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if slash:
            builder.end_tag(tag)
        elif tag:
            builder.start_tag(tag, attributes)
            if tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag in _SKIPPED_TAGS and attributes.endswith("/"):
                builder.end_tag(tag)
    builder.add_text(html[pos:])
    builder.close_from(0)
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", -1, 0)]
        self._stack = [_OpenElement("", 0, 0)]
        self._places: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._parts: list[tuple[AttributeHints | None, str, int]] = []
        self._after_break = False

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._stack[-1].node].has_control = True
        if tag in _BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                block := self._stack[self._stack[-1].block_place]
            ).tag in tags_to_close:
                self.close_from(block.block_place)
            self._open(tag, attributes)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block(self._stack[-1].node)
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        elif not (
            tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or tag in _RAW_TEXT_END_PATTERNS
        ):
            if tag == "a":
                self.end_tag(tag)
            self._open(tag, attributes)

    def end_tag(self, tag: str) -> None:
        """Close an element. Ignore unmatched end tags and inline ones that would close a block."""
        if stack_indices := self._places.get(tag):
            if (
                tag in _BLOCK_TAGS
                or tag in _SKIPPED_TAGS
                or stack_indices[-1] > self._stack[-1].block_place
            ):
                self.close_from(stack_indices[-1])

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.unread:
            return
        has_text = bool(text) and not text.isspace()
        self._after_break &= not has_text
        decoded = (
            unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
        )
        self._parts.append(
            (element.hinted, decoded, has_text * element.linked * len(text))
        )

    def close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            element = self._stack.pop()
            self._places[element.tag].pop()
            if element.block_place == len(self._stack) and not element.unread:
                self._end_block(element.node)
                node = self.nodes[element.node]
                node.end = len(self.nodes)
                if element.node:
                    self.nodes[node.parent].has_control |= node.has_control
                    if node.end == element.node + 1:
                        self.nodes.pop()

    def _open(self, tag: str, attributes: str) -> None:
        _, node_index, block_stack_index, is_skipped, in_link, boilerplate_hints = (
            self._stack[-1]
        )
        hints = _parse_attribute_hints(attributes) if attributes else AttributeHints()
        is_skipped = is_skipped or hints.hidden or tag in _SKIPPED_TAGS
        boilerplate_hints = boilerplate_hints or (
            hints if hints.class_hint or hints.id_hint else None
        )
        if tag in _BLOCK_TAGS:
            block_stack_index = len(self._stack)
            if not is_skipped:
                self._end_block(node_index)
                self.nodes.append(
                    Node(
                        tag,
                        node_index,
                        self.nodes[node_index].depth + 1,
                        0,
                        boilerplate_hints or hints,
                    )
                )
                node_index = len(self.nodes) - 1
                boilerplate_hints = None
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                node_index,
                block_stack_index,
                is_skipped,
                in_link or tag == "a",
                boilerplate_hints,
            )
        )

    def _end_block(self, parent: int) -> None:
        if not self._parts:
            return
        parts, self._parts, block_index = self._parts, [], len(self.nodes)
        unhinted_parts = [part for part in parts if not part[0]]
        if not self._add_leaf(TEXT, parent, unhinted_parts):
            self._add_leaf(TEXT, parent, parts)
        elif len(unhinted_parts) < len(parts):
            pieces = []
            for hints, group in groupby(parts, itemgetter(0)):
                group = list(group)
                is_inset = bool(hints) and self._add_leaf(INSET, parent, group)
                offset = is_inset * (len(self.nodes) - 1 - block_index)
                pieces += [(offset, text) for _, text, _ in group]
            self.nodes[block_index].pieces = tuple(pieces)

    def _add_leaf(
        self, tag: str, parent: int, parts: list[tuple[AttributeHints | None, str, int]]
    ) -> bool:
        if text := _join_and_normalize_whitespace([text for _, text, _ in parts]):
            hints, _, link_lengths = zip(*parts, strict=True)
            leaf = Node(tag, parent, self.nodes[parent].depth + 1, len(self.nodes) + 1)
            leaf.text, leaf.link_chars = text, min(sum(link_lengths), len(text))
            leaf.looks = next(filter(None, hints), leaf.looks)
            self.nodes.append(leaf)
        return bool(text)


def _join_and_normalize_whitespace(texts: Iterable[str]) -> str:
    return " ".join("".join(texts).split())


def _parse_attribute_hints(attributes: str) -> AttributeHints:
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    if values.keys().isdisjoint(("class", "id", "role")):
        return AttributeHints(hidden=hidden)
    classes = _tokenize_attribute(values, "class") + _tokenize_attribute(values, "role")
    ids = _tokenize_attribute(values, "id")
    class_words = set().union(*classes)
    id_words = set().union(*ids)
    return AttributeHints(
        values.get("class", ""),
        frozenset([*class_words, *(f"#{word}" for word in id_words)]),
        hidden,
        content_hint=bool((class_words | id_words) & _CONTENT_WORDS),
        class_hint=bool(class_words & _BOILERPLATE_WORDS),
        id_hint=bool(id_words & _BOILERPLATE_WORDS),
        plain_hint=any(
            words & _BOILERPLATE_WORDS
            and not words - _BOILERPLATE_WORDS - _CONTENT_WORDS - _LAYOUT_WORDS
            for words in classes + ids
        ),
        may_name_layout=(class_words | id_words) & _BOILERPLATE_WORDS
        <= _PAGE_CHROME_WORDS,
    )


def _tokenize_attribute(values: dict[str, str], key: str) -> list[set[str]]:
    """Split each name in an attribute into a set of lowercase words, ignoring state classes."""
    names = _STATE_CLASS_PATTERN.sub("", values.get(key, "")).split()
    return [set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) for name in names]
