"""HTML parsing into text blocks and layout nodes that can be matched across a site's pages.

A *node* is a container identified by its path of tags and classes. Paragraphs and headings belong
to their enclosing node, so a line is never classified separately from its article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

ARTICLE, FURNITURE = "article", "furniture"
"""Node roles inferred from markup: main content or boilerplate."""

# HTML tags grouped by how they affect text extraction.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
CONTAINERS = set("article aside dialog div footer form main menu nav section".split())
PAGE_CONTAINERS = set("header ol td ul".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
OTHER_BLOCKS = set(
    "address blockquote body caption center dd details dl dt fieldset figcaption figure hr li p"
    " pre summary table th tr".split()
)
BLOCKS = CONTAINERS | PAGE_CONTAINERS | HEADINGS | OTHER_BLOCKS

# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened in between).
IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sidebar social sponsor"
    " sponsored subscribe widget".split()
)

# Keywords that override boilerplate markers on a container of the title, as in "entry-header".
CONTENT_WORDS = set("article content entry post story".split())

MAX_POSITION = 8
"""Unnamed siblings are keyed by position up to this cap. The rest, likely a list, share a node."""

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile("[0-9]{3,}")
_OVERLONG_ENTITY = re.compile("&#[0-9]{100,}")
_STATE_PREFIXES = ("has-", "has_", "with-", "no-", "tag-", "category-")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def name_hash(name: str) -> int:
    """Return a stable hash of `name` that fits a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(name.encode(errors="replace")) >> 1


class Node:
    """A layout container in a page. `role` is inferred from the markup, or None if unknown."""

    def __init__(self, label: str, parent: Node | None, role: str | None):
        self.parent_id = parent and parent.id
        self.id = name_hash(f"{self.parent_id}/{label}")
        self.parent = parent
        self.role = role
        self.is_named = "." in label
        self.in_article = role == ARTICLE or bool(parent and parent.in_article)
        self.names_content = self.has_title = False
        self.style: list[str] = []
        self.siblings_seen: Counter[str] = Counter()


class Block(NamedTuple):
    """The text between two block boundaries. `is_link` is true if it is mostly anchor text."""

    node: Node
    text: str
    is_link: bool


class Page(NamedTuple):
    """A parsed page: its nodes (parents before children) and text blocks in document order."""

    nodes: list[Node]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    last_block: int
    is_hidden: bool


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup. Unclosed elements are closed with their parent."""
    parser = _PageParser()
    # The standard parser raises on unknown marked sections and overlong numeric entities.
    parser.feed(_OVERLONG_ENTITY.sub("&#0", html.replace("<![", "<! [")))
    parser.close()
    return Page(list(parser.nodes.values()), parser.blocks)


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Node("", None, None)
        self.nodes, self.blocks = {root.id: root}, []
        self._stack = [_OpenElement("", root, 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close_implied(tag)
            self._end_block()
        if tag in VOID:
            self.handle_data(" " if tag == "br" else "")
            return
        parent, attributes = self._stack[-1], dict(attrs)
        is_hidden = parent.is_hidden or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        node = (
            parent.node if is_hidden else self._node_for(tag, attributes, parent.node)
        )
        depth = len(self._stack)
        self._depths[tag].append(depth)
        if tag in BLOCKS:
            self._stack.append(_OpenElement(tag, node, depth, is_hidden))
        else:
            # Drop inline boilerplate so the surrounding text stays in one block.
            is_hidden = is_hidden or node is not parent.node
            self._stack.append(
                _OpenElement(tag, parent.node, parent.last_block, is_hidden)
            )

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost((tag,))
        if tag in BLOCKS:
            self._end_block()
        if depth and (
            tag in BLOCKS or tag in NON_TEXT_TAGS or depth > self._stack[-1].last_block
        ):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._depths["a"] else 0

    def close(self) -> None:
        # Unparsed input starting with "<" is a truncated tag or comment, so don't flush it as text.
        if not re.match("<[A-Za-z/!]", self.rawdata):
            super().close()
        self._stack[-1] = self._stack[-1]._replace(is_hidden=False)
        self._end_block()

    def _node_for(
        self, tag: str, attributes: dict[str, str | None], parent: Node
    ) -> Node:
        names = " ".join(
            attributes.get(key) or "" for key in ("id", "class", "role")
        ).split()
        words = _name_words(names) if names else set()
        # Classes and IDs on headings and inside code describe the text, not the page layout.
        skip_role = tag in HEADINGS or self._innermost(("pre", "code"))
        role = None if skip_role else _infer_role(tag, names, words, parent.in_article)
        if tag == "h1":
            self._mark_title(parent)
        if (role == ARTICLE and tag != "article") or (
            tag == "h1" and parent.in_article
        ):
            _clear_boilerplate_role(parent)
        label = ".".join([tag, *(_SERIAL_NUMBER.sub("", name) for name in names)])
        if tag in BLOCKS:
            parent.style.append(label)
        is_container = tag in CONTAINERS or (
            tag in PAGE_CONTAINERS and not parent.in_article
        )
        if not (role or is_container or (tag == "p" and names)):
            return parent
        if not names and not parent.in_article:
            parent.siblings_seen[tag] += 1
            label = f"{tag}:{min(parent.siblings_seen[tag], MAX_POSITION)}"
        node = Node(label, parent, role)
        is_content_header = tag == "header" and parent.names_content
        node.names_content = (
            tag == "article" or is_content_header or bool(words & CONTENT_WORDS)
        )
        return self.nodes.setdefault(node.id, node)

    def _mark_title(self, node: Node) -> None:
        """Set `has_title` on an h1's enclosing article, or else on the nearest named container."""
        container = (
            self._stack[depth].node
            if (depth := self._innermost(("article",)))
            else None
        )
        while node:
            if node.role == FURNITURE and node.names_content and not node.in_article:
                node.role = None
            if not container and (node.is_named or node.role or not node.parent):
                container = node
            node = node.parent
        container.has_title = True

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max((self._depths[tag] or [0])[-1] for tag in tags)

    def _close_implied(self, tag: str) -> None:
        top = self._stack[-1]
        if self._stack[top.last_block].tag == "p" and top.tag not in NON_TEXT_TAGS:
            self._close(top.last_block)
        if tag in IMPLICIT_CLOSE_RULES:
            item_depth, scope_depth = map(self._innermost, IMPLICIT_CLOSE_RULES[tag])
            if item_depth > scope_depth:
                self._close(item_depth)

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in BLOCKS:
                self._end_block()
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pieces and not self._stack[-1].is_hidden:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._stack[-1].node, text, 2 * self._linked > len(text))
                )
            self._pieces, self._linked = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )


def _name_words(names: list[str]) -> set[str]:
    semantic_names = (name for name in names if not name.startswith(_STATE_PREFIXES))
    return {
        word.lower() for name in semantic_names for word in _NAME_WORDS.findall(name)
    }


def _infer_role(
    tag: str, names: list[str], words: set[str], in_article: bool
) -> str | None:
    if tag in ("html", "body"):
        return None
    if tag == "main":
        return ARTICLE
    is_page_header = not in_article and (tag == "header" or "header" in words)
    if tag in BOILERPLATE_TAGS or is_page_header or words & BOILERPLATE_WORDS:
        return FURNITURE
    return ARTICLE if tag == "article" or (tag in BLOCKS and "main" in names) else None


def _clear_boilerplate_role(node: Node | None) -> None:
    """Clear the boilerplate role from ancestors of the main content, regardless of tag or name."""
    while node:
        if node.role == FURNITURE and not node.in_article:
            node.role = None
        node = node.parent
