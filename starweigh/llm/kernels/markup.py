"""Parse HTML, including malformed markup, into a tree of block elements and text blocks."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

CONTAINER_TAGS = frozenset(
    "article center details div fieldset form main section table tbody td tr".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
PROSE_TAGS = SUBHEADING_TAGS | {"blockquote", "p", "pre"}
ARTICLE_PART_TAGS = PROSE_TAGS | {"dl", "figure", "ol", "section", "table", "ul"}
# Section and table headings may be named "header" and often use their text as their id.
HEADING_TAGS = SUBHEADING_TAGS | {"th", "thead"}

_FURNITURE_TAGS = frozenset(
    "aside dialog footer form header menu nav noscript template".split()
)
_CLOSED_BY_ANY_BLOCK = SUBHEADING_TAGS | {"h1", "p"}
_OTHER_BLOCK_TAGS = frozenset(
    "address caption dd dt figcaption h1 hgroup li summary tfoot th thead".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | ARTICLE_PART_TAGS | _FURNITURE_TAGS | _OTHER_BLOCK_TAGS
_WIDGET_TAGS = frozenset(
    "audio button canvas iframe label object select svg video".split()
)
_TEXTLESS_TAGS = frozenset(
    "body embed head html img input link meta source wbr".split()
)
_LANDMARK_TAGS = frozenset("article h1 main".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or ARIA role that indicate boilerplate (page furniture) around an article.
FURNITURE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply search share sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Words that only describe an element's shape or position. "ad-slot" is clearly an advert, whereas
# "binary-search" could be a topic.
_NEUTRAL_WORDS = frozenset(
    """area article articles bar block body bottom box buttons container content entry form inline
    inner item left links list main page panel post posts reader right section site slot text thread
    title top unit user wrap wrapper""".split()
)
# Names such as "has-sidebar" describe the layout and do not mark the element as boilerplate.
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+|/\Z)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none")
_LETTERS = re.compile("[a-z]+")
_DIGITS = re.compile(r"\d+")


@dataclass(slots=True, eq=False, repr=False)
class Node:
    """A block element or a text block. Text blocks have an empty tag.

    Attributes:
        token: Hash identifying the node across pages, from its path and, for text blocks, its text.
        opened: Index of the node in document order.
        furniture: Nearest boilerplate node (menu, footer, etc.) among itself and its ancestors,
            if any.
        chars: Text length of the subtree, excluding links and boilerplate.
        place: 1-based position of an unnamed container among unnamed siblings with the same tag.
    """

    tag: str
    token: int
    parent: "Node | None"
    opened: int
    furniture: "Node | None" = None
    is_header: bool = False
    text: str = ""
    chars: int = 0
    place: int = 0
    children: list["Node"] = field(default_factory=list)


class _StartTag(NamedTuple):
    """Properties parsed from a start tag's attributes.

    ``sounds_like_furniture`` flags possible boilerplate; ``means_furniture`` flags a clear match.
    """

    names: str = ""
    means_furniture: bool = False
    sounds_like_furniture: bool = False
    is_hidden: bool = False
    is_link: bool = False
    closes_itself: bool = False


def parse(source: str) -> list[Node]:
    """Return a page's nodes in document order, root first. There is no limit on nesting depth."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes.lower())
    builder.add_text(source[position:])
    return builder.finish()


def _parse_start_tag(tag: str, attributes: str) -> _StartTag:
    if not attributes:
        return _StartTag()
    values = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    element_id = "" if tag in HEADING_TAGS else values.get("id", "")
    names = f"{values.get('class', '')} {element_id} {values.get('role', '')}".split()
    is_boilerplate = maybe_boilerplate = False
    for name in names:
        words = set(
            _LETTERS.findall(
                name.replace("header", "") if tag in HEADING_TAGS else name
            )
        )
        if words & FURNITURE_WORDS and not words & _LAYOUT_WORDS:
            maybe_boilerplate = True
            is_boilerplate |= all(
                len(word) <= 2 for word in words - FURNITURE_WORDS - _NEUTRAL_WORDS
            )
    # Strip serial numbers, except in short names such as "c1" and "c2" that differ only by digits.
    normalised_names = sorted(
        name if len(name) <= 4 else _DIGITS.sub("", name) for name in names
    )
    is_hidden = "hidden" in values or bool(
        _NOT_DISPLAYED.search(values.get("style", ""))
    )
    return _StartTag(
        " ".join(normalised_names),
        is_boilerplate,
        maybe_boilerplate,
        is_hidden,
        "href" in values,
        "/" in values,
    )


class _TreeBuilder:
    """Builds the node tree, approximating browser rules for closing elements."""

    def __init__(self) -> None:
        self.top = Node("body", 0, None, 0)
        self.nodes = [self.top]
        self.open_tags = Counter()
        self.unnamed = Counter()
        self.runs = []
        self.link_chars = 0
        self.has_unnamed_text = False
        self.in_link, self.after_break = False, False
        # Stacks of open inline tags: those that suppress text, and those marked as boilerplate.
        self.muted_by, self.named_by = [], []
        # Boilerplate candidates that may wrap the article (wrappers) or belong to it (doubtful).
        self.wrappers, self.doubtful = [], []

    def add_text(self, text: str) -> None:
        if not self.muted_by:
            self.runs.append(text := html.unescape(text))
            if not text.isspace():
                self.after_break = False
                self.has_unnamed_text |= not self.named_by
            self.link_chars += len(text) + 1 if self.in_link else 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open(tag, _parse_start_tag(tag, attributes))
        elif tag == "hr" or (tag == "br" and self.after_break):
            self._end_block()
        elif tag == "br":
            self.runs.append(" ")
            self.after_break = True
        elif (
            tag not in _TEXTLESS_TAGS
            and not (start := _parse_start_tag(tag, attributes)).closes_itself
        ):
            self.in_link |= tag == "a" and start.is_link
            if tag in _WIDGET_TAGS or tag in self.muted_by[-1:] or start.is_hidden:
                self.muted_by.append(tag)
            elif start.means_furniture or tag in self.named_by[-1:]:
                self.named_by.append(tag)

    def end_tag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if tag in self.muted_by[-1:]:
            self.muted_by.pop()
        elif tag in self.named_by[-1:]:
            self.named_by.pop()
        elif self.open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> list[Node]:
        while self.top:
            self._close()
        if self.wrappers or self.doubtful:
            self._spare_the_article()
        for node in self.nodes[1:]:
            node.furniture = node.furniture or node.parent.furniture
        for node in reversed(self.nodes[1:]):
            node.chars *= not node.furniture
            node.parent.chars += node.chars
        return self.nodes

    def _spare_the_article(self) -> None:
        """Unmark boilerplate nodes that wrap the article or appear to be article content."""
        chars = Counter()
        landmarks = defaultdict(set)
        content_landmarks = defaultdict(set)
        for node in reversed(self.nodes):
            chars[node.parent] += chars[node] + node.chars
            if node.tag in _LANDMARK_TAGS or node in landmarks:
                own_landmark = _LANDMARK_TAGS & {node.tag}
                if not node.furniture or node.tag in CONTAINER_TAGS:
                    landmarks[node.parent] |= landmarks[node] | own_landmark
                if not node.furniture:
                    content_landmarks[node.parent] |= (
                        content_landmarks[node] | own_landmark
                    )
        root = self.nodes[0]
        # If an <h1> or <article> exists outside boilerplate, treat articles inside it as comments.
        indicator_tags = (
            {"h1"} if content_landmarks[root] - {"main"} else {"h1", "article"}
        )
        for node in self.wrappers:
            has_most_text = 2 * chars[node] > chars[root]
            if "main" in landmarks[node] or (
                landmarks[node] & indicator_tags and has_most_text
            ):
                node.furniture = None

        content_nodes = set()
        for node in self.nodes if self.doubtful else ():
            if (
                node.tag in ("article", "main", "section")
                or node.parent in content_nodes
            ):
                content_nodes.add(node)
        for node in self.doubtful:
            parts = (child for child in node.children if child.tag in ARTICLE_PART_TAGS)
            has_prose = any(map(chars.get, parts)) if node.tag == "div" else chars[node]
            if has_prose and (node in content_nodes or "h1" in landmarks[node.parent]):
                node.furniture = None

    def _open(self, tag: str, start: _StartTag) -> None:
        self._end_block()
        while self.top.tag in _CLOSED_BY_ANY_BLOCK or self.top.tag in _IMPLIED_ENDS.get(
            tag, ()
        ):
            self._close()
        # A table row named "header" is treated as a page header unless it contains <th> cells.
        if (self.top.tag, tag) == ("tr", "th") and self.top.is_header:
            self.top.furniture = None
        names, sibling_position = start.names, 0
        if not names and tag in CONTAINER_TAGS:
            # Unnamed containers can only be identified by their position among siblings.
            self.unnamed[self.top, tag] += 1
            names = str(sibling_position := self.unnamed[self.top, tag])
        node = self.top = self._add(tag, f"<{tag} {names}>")
        node.place = sibling_position
        self.open_tags[tag] += 1
        if start.is_hidden:
            node.furniture = node
        elif tag in _FURNITURE_TAGS or start.means_furniture:
            node.furniture, node.is_header = node, "header" in tag + names
        elif start.sounds_like_furniture and tag not in PROSE_TAGS:
            node.furniture, node.is_header = node, "header" in names
            self.doubtful.append(node)
        if node.furniture and tag in CONTAINER_TAGS and not start.is_hidden:
            self.wrappers.append(node)

    def _close(self) -> Node:
        self._end_block()
        self.in_link, self.muted_by, self.named_by = False, [], []
        closed, self.top = self.top, self.top.parent
        self.open_tags[closed.tag] -= 1
        return closed

    def _end_block(self) -> None:
        if not self.runs:
            return
        if text := " ".join("".join(self.runs).split()):
            block = self._add("", text)
            block.text, block.chars = text, max(0, len(text) - self.link_chars)
            # To avoid dropping words mid-sentence, only mark inline boilerplate when it makes up
            # an entire text block directly inside a container.
            if not self.has_unnamed_text and self.top.tag in CONTAINER_TAGS:
                block.furniture = block
        self.runs, self.link_chars, self.has_unnamed_text, self.after_break = (
            [],
            0,
            False,
            False,
        )

    def _add(self, tag: str, name: str) -> Node:
        token = (
            xxhash.xxh64_intdigest(name.encode(errors="replace"), self.top.token) >> 1
        )
        node = Node(tag, token, self.top, len(self.nodes))
        self.top.children.append(node)
        self.nodes.append(node)
        return node
