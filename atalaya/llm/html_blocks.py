"""Fault-tolerant HTML parser that splits a page into text blocks inside nested containers."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# Text is treated as navigation if its ratio of non-link characters is below this threshold.
MIN_NON_LINK_RATIO = 0.2

# Layout elements.
_CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
# Other elements that start a new text block.
_PROSE_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table th tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BREAK_TAGS = {"body", "br", "head", "hr", "html"}
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form label menu nav object select svg video".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies disqus footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply respond share sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Modifiers like "has-sidebar" or "tag-social" describe an element's state or topic, not its type.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>iframe|noscript|script|style|template|textarea|title)(?![\w-]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>
        .*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    |(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python's int() raises on strings with thousands of digits, which would break html.unescape.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False, slots=True)
class Container:
    """A layout element. Its ``role`` is a hash of its path from the root."""

    role: int
    parent: "Container | None" = None
    tag: str = ""
    classes: str = ""
    position: int = 0
    is_anonymous: bool = False
    is_chrome: bool = False
    article: "Container | None" = None
    children: Counter = field(default_factory=Counter)


@dataclass(eq=False, slots=True)
class TextBlock:
    """A block of text. Its ``role`` is a hash of its container's role, its tag and the text."""

    role: int
    parent: Container
    tag: str
    text: str
    position: int
    unlinked: int

    @property
    def is_prose(self) -> bool:
        """Whether the ratio of non-link characters is at least ``MIN_NON_LINK_RATIO``."""
        return self.unlinked >= MIN_NON_LINK_RATIO * len(self.text)


def parse_page(page_html: str, host: str) -> tuple[list[Container], list[TextBlock]]:
    """Parse a page into containers (root first) and text blocks, both in document order."""
    parser, offset = _PageParser(host), 0
    for match in _MARKUP_PATTERN.finditer(page_html):
        if match.start() > offset:
            parser.add_text(page_html[offset : match.start()])
        offset = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page_html[offset:])
    parser.end_block()
    return parser.containers, parser.blocks


def _hash_role(parent_role: int, key: str) -> int:
    return xxh3_64_intdigest(key.encode(), parent_role) >> 1


def _parse_attributes(tag: str, attributes: str) -> tuple[str, list[str], bool]:
    """Return an element's classes, its page-independent keywords and whether it is hidden."""
    if not attributes:
        return "", [], False
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are link anchors generated from the heading text.
    keyword_attrs = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    )
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(name, "") for name in keyword_attrs)
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    keywords = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)]
    return attrs.get("class", ""), keywords, is_hidden


class _PageParser:
    def __init__(self, host: str) -> None:
        self.containers = [Container(_hash_role(0, host))]
        self.blocks = []
        # Stack of open elements: (tag, container for its text, whether its text is suppressed).
        self._open = [("", self.containers[0], False)]
        self._open_tags = Counter()
        # Articles in which non-heading text has been seen.
        self._begun: set[Container] = set()
        self._parts = []
        self._linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if not self._open[-1][2]:
            if "&" in text:
                text = html.unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._parts.append(text)
            self._linked += len(text) * self._in_link

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            tag, parent, _ = self._open[-1]
            role = _hash_role(parent.role, f"{tag}>{text}")
            non_link_chars = max(len(text) - self._linked, 0)
            block = TextBlock(role, parent, tag, text, self._position(), non_link_chars)
            # Prose directly inside an anonymous <div> or <td> is a paragraph of its parent.
            is_paragraph = (
                parent.is_anonymous and tag in ("div", "td") and block.is_prose
            )
            if is_paragraph and parent.parent is not self.containers[0]:
                block.parent = parent.parent
            if parent.article and tag not in _HEADING_TAGS:
                self._begun.add(parent.article)
            self.blocks.append(block)
        self._parts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self.end_block()
        if tag in _BREAK_TAGS or tag in _VOID_TAGS:
            return
        classes, keywords, is_hidden = _parse_attributes(tag, attributes)
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            if tag == "p":
                self._pop_through("p")
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        _, parent, is_suppressed = self._open[-1]
        is_page_header = parent.article is None and (
            tag == "header" or "header" in keywords
        )
        # An <article> nested in another article's body is treated as a comment or teaser.
        is_aside = tag in _BOILERPLATE_TAGS or (
            tag == "article" and parent.article in self._begun
        )
        is_boilerplate = (
            is_page_header or is_aside or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        self._in_link |= tag == "a" and "href" in attributes.lower()
        # Track inline elements only if they suppress text or are nested in a same-tag one that does.
        should_track = (
            is_boilerplate or is_hidden or self._open_tags[tag]
        ) and not attributes.endswith("/")
        if tag in _CONTAINER_TAGS:
            child = self._child(parent, tag, " ".join(keywords))
            child.classes, child.is_anonymous, child.is_chrome = (
                classes,
                not keywords,
                is_boilerplate,
            )
            self._push(tag, child, is_suppressed or is_hidden)
        elif is_block or should_track:
            self._push(tag, parent, is_suppressed or is_hidden or is_boilerplate)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_block()
        self._in_link &= tag != "a" and tag not in _CONTAINER_TAGS
        self._pop_through(tag)

    def _child(self, parent: Container, tag: str, keywords: str) -> Container:
        parent.children[tag, keywords] += 1
        role = _hash_role(
            parent.role, f"<{tag} {keywords} {parent.children[tag, keywords]}"
        )
        container = Container(
            role, parent, tag, position=self._position(), article=parent.article
        )
        if tag == "article":
            container.article = container
        self.containers.append(container)
        return container

    def _position(self) -> int:
        return len(self.containers) + len(self.blocks)

    def _push(self, tag: str, container: Container, is_suppressed: bool) -> None:
        self._open.append((tag, container, is_suppressed))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _pop_through(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
