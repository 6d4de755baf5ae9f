"""Parse HTML into a sequence of text blocks and build feature vectors from their text and ancestor paths.

Parsing takes a single linear pass and tolerates unclosed and unmatched tags, as browsers do.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np

# Elements that start a new text block, void elements, and elements whose content is never rendered as text.
_BLOCK_TAGS = (
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header label legend li main menu nav ol p pre section summary table td th "
    "tr ul"
).split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in tags, classes, ids and roles that hint at which page region an element represents.
HINTS = {
    "content": "article body content entry main post story text prose",
    "header": "header masthead topbar logo",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tags",
    "footer": "footer contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget related recommended popular trending share social byline meta",
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup banner disclaimer paywall",
    "advert": "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo",
    "form": "form button search newsletter subscribe signup login",
    "comments": "comment comments reply replies respond discussion disqus",
}
_HINT_BITS = {
    word: 1 << i for i, words in enumerate(HINTS.values()) for word in words.split()
}
_CONTENT, _HEADER = 1, 2
_TAG_BITS = {tag: 1 << i for i, tag in enumerate(_BLOCK_TAGS)}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.S,
)
_RAW_END_PATTERNS = {tag: re.compile(rf"</{tag}\b", re.I) for tag in _RAW_TAGS}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]++|[A-Z]++")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")

_PATH_BYTES = (2 * len(_BLOCK_TAGS) + 2 * len(HINTS) + 7) // 8
_WORD_SLOTS = 64
_SHAPE_WIDTH = 12
VECTOR_WIDTH = 8 * _PATH_BYTES + _WORD_SLOTS + _SHAPE_WIDTH


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with inherited bitmasks: the ``tags`` and ``hints`` on its path, and its ``nearest_hints``."""

    tag: str = ""
    parent: "Element | None" = None
    tags: int = 0
    hints: int = 0
    nearest_hints: int = 0
    depth: int = 0
    hinted: "Element | None" = None
    plain_chars: int = 0


@dataclass(slots=True)
class Block:
    """A span of whitespace-normalized text and its innermost enclosing block element."""

    text: str
    link_share: float
    element: Element

    def is_marked_as_article(self) -> bool:
        """Return whether the block is inside an ``article``, has no boilerplate hints and has low link density."""
        boilerplate_hints = self.element.hints & ~(
            _CONTENT | _HEADER if self.element.tag == "h1" else _CONTENT
        )
        return (
            bool(self.element.tags & _TAG_BITS["article"])
            and not boilerplate_hints
            and self.link_share < 0.8
        )


def read_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in document order, with character references decoded."""
    parser, offset = _BlockParser(), 0
    while match := _MARKUP.search(html, offset):
        parser.add_text(html[offset : match.start()])
        offset, (closing_slash, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _RAW_END_PATTERNS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_END_PATTERNS[tag].search(html, offset)
            offset = end_match.start() if end_match else len(html)
    parser.add_text(html[offset:])
    return parser.finish()


def block_vectors(pages: list[list[Block]]) -> np.ndarray:
    """Build one feature row per block across all pages: tag path, hashed words, and shape and position features."""
    paths = []
    word_hashes = []
    word_counts = []
    shapes = []
    for blocks in pages:
        page_chars = 1 + sum(map(_count_non_link_chars, blocks))
        chars_before = 0
        previous = Element()
        for block in blocks:
            element = block.element
            words = block.text.lower().encode().split()
            hints = element.hints << len(HINTS) | element.nearest_hints
            path = (hints << len(_TAG_BITS) | element.tags) << len(
                _TAG_BITS
            ) | _TAG_BITS.get(element.tag, 0)
            paths.append(path.to_bytes(_PATH_BYTES))
            word_hashes += map(crc32, words)
            word_counts.append(len(words))
            shapes.append(_shape_features(block, previous, chars_before, page_chars))
            chars_before = chars_before + _count_non_link_chars(block)
            previous = element
    flat_indices = (
        np.repeat(np.arange(len(word_counts)) * _WORD_SLOTS, word_counts)
        + np.array(word_hashes, np.int64) % _WORD_SLOTS
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(word_counts) * _WORD_SLOTS
    ).reshape(-1, _WORD_SLOTS)
    feature_groups = (
        np.unpackbits(np.frombuffer(b"".join(paths), np.uint8)).reshape(
            -1, 8 * _PATH_BYTES
        ),
        bucket_counts / (np.reshape(word_counts, (-1, 1)) + 4),
        np.reshape(shapes, (-1, _SHAPE_WIDTH)),
    )
    return np.hstack(feature_groups, dtype=np.float32)


def _count_non_link_chars(block: Block) -> int:
    return round(len(block.text) * (1 - block.link_share))


def _shape_features(
    block: Block, previous: Element, chars_before: int, page_chars: int
) -> tuple:
    element = block.element
    parent = element.parent or element
    previous_parent = previous.parent or previous
    return (
        len(block.text).bit_length() / 4 - 1.5,
        block.link_share,
        block.text[-1] in ".!?",
        "©" in block.text,
        chars_before / page_chars,
        element.plain_chars / page_chars,
        parent.plain_chars / page_chars,
        (parent.parent or parent).plain_chars / page_chars,
        element.hinted.plain_chars / page_chars if element.hinted else 0,
        parent is previous_parent,
        parent.parent is previous_parent or parent is previous_parent.parent,
        max(-3, min(element.depth - previous.depth, 3)) / 3,
    )


class _BlockParser:
    """Tracks open elements on a stack of ``(tag, block element, in_link, is_hidden)`` entries."""

    def __init__(self):
        self._stack = [("", Element(), False, False)]
        self._open = Counter()
        self._blocks = []
        self._pieces = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        _, _, in_link, is_hidden = self._stack[-1]
        if text and not is_hidden:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _TAG_BITS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _TAG_BITS
            and tag != "a"
        ):
            return
        while tag in _TAG_BITS and (inner_tag := self._stack[-1][1].tag) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close(inner_tag)
        _, element, in_link, is_hidden = self._stack[-1]
        parsed_attrs = (
            {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
            if attributes
            else {}
        )
        is_hidden = (
            is_hidden
            or tag in _NON_TEXT_TAGS
            or "hidden" in parsed_attrs
            or bool(_HIDDEN_STYLE.search(parsed_attrs.get("style", "")))
        )
        if tag in _TAG_BITS:
            element = _create_child(element, tag, parsed_attrs)
        self._stack.append(
            (
                tag,
                element,
                in_link or tag == "a",
                is_hidden and tag not in ("html", "body"),
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _TAG_BITS:
            self._end_block()
        while self._open[tag] and self._pop() != tag:
            pass

    def finish(self) -> list[Block]:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        return self._blocks

    def _pop(self) -> str:
        tag, element, _, _ = self._stack[-1]
        if tag in _TAG_BITS:
            self._end_block()
            element.parent.plain_chars += element.plain_chars
        self._stack.pop()
        self._open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).lstrip("\ufeff").split()):
            block = Block(
                text, min(self._link_chars / len(text), 1.0), self._stack[-1][1]
            )
            block.element.plain_chars += _count_non_link_chars(block)
            self._blocks.append(block)
        self._pieces, self._link_chars = [], 0


def _create_child(parent: Element, tag: str, attributes: dict[str, str]) -> Element:
    hints = 0
    if tag != "body":
        names = (
            " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        for word in (tag, *_NAME_WORD.findall(names)):
            hints |= _HINT_BITS.get(word.lower(), 0)
    child = Element(
        tag,
        parent,
        parent.tags | _TAG_BITS[tag],
        parent.hints | hints,
        hints or parent.nearest_hints,
    )
    child.depth, child.hinted = parent.depth + 1, (
        child if hints & ~_CONTENT else parent.hinted
    )
    return child
