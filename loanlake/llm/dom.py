"""HTML parsing into a tree of block elements and their text, and simple tree matching.

Inline markup only contributes text. Each block also records whether the page's markup excludes it
from the main content, as ``<nav>`` or ``class="comments"`` do.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements that hold body text. All siblings with the same label share one node.
BODY_TEXT_TAGS = frozenset("p li dt dd tr td th pre blockquote h2 h3 h4 h5 h6".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 th dt caption".split())
_BLOCK_TAGS = (
    BODY_TEXT_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address article aside center details dialog div dl fieldset figcaption figure footer form "
        "header hgroup legend main menu nav ol section summary table tbody td tfoot thead tr ul".split()
    )
)
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Keywords in a class, id or role that indicate boilerplate, and those that only describe layout.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)
_LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())
# Start tag -> (open elements that it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}
# Past these limits, elements reuse their parent's or a same-label sibling's node. No text is lost.
_MAX_DEPTH = 120
_MAX_DISTINCT_SIBLINGS = 64

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | [!?][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile(r"[a-z0-9]+")

# A label, followed by the child subtrees.
Tree = list


@dataclass(eq=False)
class Node:
    """An element node. ``latest`` maps each label to the most recent child with that label."""

    label: str
    children: list[Node] = field(default_factory=list)
    latest: dict[str, Node] = field(default_factory=dict)
    index: int = 0


class Block(NamedTuple):
    """A text block and the pre-order index of its node."""

    node: int
    text: str
    is_ruled_out: bool
    is_article_title: bool


class _Tag(NamedTuple):
    label: str
    is_furniture: bool
    is_header: bool
    is_article: bool
    is_main: bool


class _OpenElement(NamedTuple):
    name: str
    block_name: str
    node: Node
    is_furniture: bool
    is_muted: bool
    in_article: bool
    in_link: bool


def _classify_tag(name: str, attribute_text: str) -> _Tag:
    matches = _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    attributes = {key: value.strip("\"'") for key, value in matches}
    classes = attributes.get("class", "").split()
    role = attributes.get("role", "")
    words = set()
    # A heading's id is usually a slug of its text and says nothing about its purpose.
    for identifier in (
        *classes,
        role,
        "" if name in _HEADING_TAGS else attributes.get("id", ""),
    ):
        tokens = [
            token.rstrip("0123456789") for token in _WORD_PATTERN.findall(identifier)
        ]
        if _LAYOUT_KEYWORDS.isdisjoint(tokens):
            words.update(tokens)
    is_main = "main" in (name, role)
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    return _Tag(
        label=".".join(
            [name, *(re.sub(r"\d", "", identifier) for identifier in classes[:1])]
        ),
        is_furniture=name in _BOILERPLATE_TAGS
        or is_hidden
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words),
        is_header=name == "header" or "header" in words and name not in _HEADING_TAGS,
        is_article=is_main or "article" in (name, role),
        is_main=is_main,
    )


class _TreeBuilder:
    """Builds the tree from tags and text, implicitly closing unclosed elements."""

    def __init__(self) -> None:
        self.root = Node("")
        self.blocks: list[tuple[_OpenElement, str, bool]] = []
        self._open = [_OpenElement("", "", self.root, False, False, False, False)]
        # Depths of the open elements by tag name, so end tags never have to scan a deep stack.
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._is_all_links = True

    def text(self, text: str) -> None:
        current = self._open[-1]
        if not current.is_muted:
            self._pieces.append(unescape(text))
            self._is_all_links &= current.in_link or not any(
                map(str.isalnum, self._pieces[-1])
            )

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._open[-1], text, self._is_all_links))
            self._pieces, self._is_all_links = [], True

    def close(
        self, names: set[str], boundaries: frozenset[str] | set[str] = frozenset()
    ) -> None:
        depth = self._innermost(names)
        if not depth or (
            depth < len(self._open) - 1 and self._innermost(boundaries) > depth
        ):
            return
        closed = self._open[depth:]
        if any(element.name in _BLOCK_TAGS for element in closed):
            self.end_block()
        for element in closed:
            self._depths[element.name].pop()
        del self._open[depth:]

    def _innermost(self, names: frozenset[str] | set[str]) -> int:
        """Return the depth of the innermost open element whose tag is in ``names``, or 0."""
        max_depth = 0
        for name in names:
            if (depths := self._depths.get(name)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def start(self, name: str, attribute_text: str) -> None:
        if name in _BLOCK_TAGS or name == "hr":
            self.close({"p"}, _BLOCK_TAGS)
            self.end_block()
        if name in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[name])
        if name == "br":
            self.text(" ")
        is_self_closing = name not in _BLOCK_TAGS and f" {attribute_text}".endswith(
            (" /", '"/', "'/")
        )
        if name not in _NO_CONTENT_TAGS and not is_self_closing:
            self._enter(name, _classify_tag(name, attribute_text))

    def _enter(self, name: str, tag: _Tag) -> None:
        """Open an element. Inline boilerplate text is dropped so it does not split its block."""
        parent = self._open[-1]
        is_flagged = tag.is_furniture or (tag.is_header and not parent.in_article)
        is_boilerplate = (parent.is_furniture or is_flagged) and not tag.is_main
        node = parent.node
        skip_text = parent.is_muted or (is_flagged and name not in _BLOCK_TAGS)
        if name in _BLOCK_TAGS and len(self._open) < _MAX_DEPTH:
            siblings = node.children
            can_reuse_node = (
                name in BODY_TEXT_TAGS or len(siblings) >= _MAX_DISTINCT_SIBLINGS
            )
            if not (can_reuse_node and tag.label in node.latest):
                siblings.append(Node(tag.label))
                node.latest[tag.label] = siblings[-1]
            node = node.latest[tag.label]
        in_article = parent.in_article or tag.is_article
        in_link = parent.in_link or name == "a"
        block_name = name if name in _BLOCK_TAGS else parent.block_name
        self._depths.setdefault(name, []).append(len(self._open))
        self._open.append(
            _OpenElement(
                name, block_name, node, is_boilerplate, skip_text, in_article, in_link
            )
        )


def _as_tree(node: Node, preorder: list[Node]) -> Tree:
    node.index = len(preorder)
    preorder.append(node)
    return [node.label, *(_as_tree(child, preorder) for child in node.children)]


def parse(html: str) -> tuple[Tree, list[Block]]:
    """Parse a page into its tree and its text blocks in document order.

    Blocks marked up as boilerplate get ``is_ruled_out``. If the page has an article with text, so
    does everything outside it; otherwise, link-only blocks do.
    """
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.text(parts[0])
    for is_end_tag, name, attribute_text, text in zip(
        *(parts[group::5] for group in (2, 3, 4, 5))
    ):
        if is_end_tag:
            builder.close({name.lower()})
        elif name:
            builder.start(name.lower(), attribute_text)
        if text:
            builder.text(text)
    builder.end_block()

    tree, blocks = _as_tree(builder.root, []), []
    has_article = any(
        element.in_article and not element.is_furniture
        for element, *_ in builder.blocks
    )
    for element, text, is_link_only in builder.blocks:
        is_non_content = not element.in_article if has_article else is_link_only
        is_title = element.in_article and element.block_name in _HEADING_TAGS
        blocks.append(
            Block(
                element.node.index,
                text,
                element.is_furniture or is_non_content,
                is_title,
            )
        )
    return tree, blocks


def get_tag_name(label: str) -> str:
    return label.partition(".")[0]


def match_trees(left: Tree, right: Tree) -> tuple[int, dict]:
    """Match as many nodes as possible, preserving depth and order (simple tree matching; Yang, 1991).

    Returns the number of matched nodes and a mapping from the index of each matched child of
    ``left`` to the index of its match in ``right`` and the equivalent mapping for their children.
    """
    if left[0] != right[0]:
        return 0, {}
    scores = [[0] * len(right) for _ in left]
    child_matches = {}
    for row in range(1, len(left)):
        for column in range(1, len(right)):
            n_matched, matches = match_trees(left[row], right[column])
            if n_matched:
                child_matches[row, column] = matches
            match_score = scores[row - 1][column - 1] + n_matched
            scores[row][column] = max(
                scores[row - 1][column], scores[row][column - 1], match_score
            )

    matches = {}
    row = len(left) - 1
    column = len(right) - 1
    while row and column:
        if scores[row][column] == scores[row - 1][column]:
            row -= 1
        elif scores[row][column] == scores[row][column - 1]:
            column -= 1
        else:
            matches[row] = column, child_matches[row, column]
            row, column = row - 1, column - 1
    return scores[-1][-1] + 1, matches


def slots(page: Tree, layout: Tree) -> list[str]:
    """Return each page node's path in the host's layout, in pre-order.

    An unmatched node is identified by its parent's path and its own label, without a position. So
    is body text, whose position among its siblings varies from article to article.
    """
    paths = []

    def visit(tree: Tree, path: str, matches: dict) -> None:
        paths.append(path)
        for index, child in enumerate(tree[1:], start=1):
            layout_index, child_matches = matches.get(index, ("", {}))
            position = "" if get_tag_name(child[0]) in BODY_TEXT_TAGS else layout_index
            visit(child, f"{path}/{child[0]}:{position}", child_matches)

    visit(page, "", match_trees(page, layout)[1])
    return paths
