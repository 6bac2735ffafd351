"""Extract a page's main content by selecting the template slots that make up the article."""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa

from starweigh.llm.kernels.markup import (
    ARTICLE_PART_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Node,
)
from starweigh.llm.kernels.templates import (
    TokenRole,
    find_invalid_classes,
    load_template,
    path_from_root,
    read_page,
)

# Score multiplier for subtrees that contain the headline or an <article> or <main> element.
_HEADLINE_WEIGHT = 4
# Paragraphs count as article content if they hold at least this fraction of an element's text.
_PROSE_SHARE = 0.2
_BOX_TAGS = frozenset("article div section".split())


def extract_main_texts(sources: pa.Array, templates: pa.Array) -> pa.Array:
    """Extract the main text of each page using its template, which may be null."""
    encoded = templates.fill_null("{}").dictionary_encode()
    texts = [""] * len(sources)
    loaded_index = None
    template = {}
    for index, row in sorted(
        (index, row) for row, index in enumerate(encoded.indices.to_pylist())
    ):
        if index != loaded_index:
            loaded_index = index
            template = load_template(encoded.dictionary[index].as_py())
        blocks = _Page(read_page(sources[row]), template).article()
        texts[row] = "\n\n".join(block.text for block in blocks)
    return pa.array(texts, pa.string())


class _Page:
    """A parsed page whose nodes are assigned roles from the valid classes of its template."""

    def __init__(self, nodes: list[Node], template: dict[int, TokenRole]) -> None:
        matched = {
            node: template[node.token] for node in nodes if node.token in template
        }
        invalid = find_invalid_classes(matched.values())
        self.nodes = nodes
        self.roles = {
            node: role for node, role in matched.items() if role.group not in invalid
        }
        self.fixed = {node for node, role in self.roles.items() if role.is_fixed_text}
        titles = [node for node in nodes if node.text and node.parent.tag == "h1"]
        titles = [title for title in titles if title not in self.fixed]
        self.own_headers = self._own_headers(titles)
        self.headlines = list(filter(self._is_readable, titles))

    def article(self) -> list[Node]:
        """Return the text blocks of the main content in document order."""
        main = self._main_slot()
        included = {main, *self._further_slots(main)}
        excluded = self._appendages(main)
        for node in self.nodes:
            if node.parent in included and node not in excluded:
                included.add(node)
        blocks = [node for node in self.nodes if node.text and node in included]
        blocks = [
            node
            for node in blocks
            if self._is_readable(node) and not _is_menu_item(node)
        ]
        # Text shared by only a subset of articles, however large, still counts as content.
        n_articles = self.roles[main].support if main in self.roles else 0
        boilerplate = {
            block for block in self.fixed if self.roles[block].support >= n_articles
        }
        while blocks and blocks[-1] in boilerplate:
            blocks.pop()
        blocks = [
            node
            for node in blocks
            if node not in boilerplate or node.parent.tag in HEADING_TAGS
        ]
        if blocks and not any(block.parent.tag == "h1" for block in blocks):
            blocks[:0] = [
                block for block in self.headlines if block.opened < main.opened
            ][-1:]
        return blocks

    def _own_headers(self, titles: list[Node]) -> set[Node]:
        """Return the headers that are children of an article or whose h1 is a template slot."""
        headers = {
            title.furniture for title in titles if title.parent in self.roles
        } - {None}
        headers.update(node for node in self.nodes[1:] if node.parent.tag == "article")
        return {
            node for node in headers if node.is_header and not node.parent.furniture
        }

    def _is_readable(self, block: Node) -> bool:
        """Check if a block is outside page chrome, or is a heading or lead in the article header."""
        if block.furniture in self.own_headers:
            return block.parent.tag == "h1" or block.parent.tag in PROSE_TAGS
        return not block.furniture

    def _main_slot(self) -> Node:
        """Find the main slot by descending while one container holds most of the variable text.

        Template elements are scored by their average slot text length across pages, so a short
        article is still found next to a long comment. Other nodes use their length on this page.
        """
        landmarks = [
            node
            for node in self.nodes
            if node.tag in ("article", "main") and node.chars
        ]
        boosted = _with_ancestors(self.headlines + landmarks)

        def score_node(node: Node) -> float:
            if node.furniture or node in self.fixed:
                return 0
            chars = self.roles[node].slot_chars if node in self.roles else node.chars
            return (
                chars * _HEADLINE_WEIGHT
                if node in boosted and node.tag != "h1"
                else chars
            )

        node = self.nodes[0]
        while node.children and node.tag != "article":
            scores = {child: score_node(child) for child in node.children}
            best, total = max(scores, key=scores.get), sum(scores.values())
            n_same_token = sum(child.token == best.token for child in node.children)
            prose_score = sum(
                scores[c] for c in scores if c.tag in PROSE_TAGS or c.text
            )
            is_container = best.tag in CONTAINER_TAGS and (
                best.tag == "article"
                or len(best.children) > 1
                or any(c.tag for c in best.children)
            )
            if not is_container or n_same_token > 1 or scores[best] <= total / 2:
                break
            if prose_score >= _PROSE_SHARE * total:
                break
            node = best
        return node

    def _further_slots(self, main: Node) -> Iterator[Node]:
        """Yield the other parts of an article with no wrapper element, such as a lead or sections.

        These are siblings with variable prose along the path to the main slot, once that path has
        diverged from the headline or entered <main>. Sibling sections qualify at any depth.
        """
        if main.tag == "article":
            return
        headline_paths = _with_ancestors(self.headlines)
        in_content = False
        for node, child in pairwise(path_from_root(main)):
            in_content |= node.tag == "main" or (
                node in headline_paths and child not in headline_paths
            )
            body_shapes = None
            for sibling in node.children:
                if sibling is child or not (
                    in_content or sibling.tag == child.tag == "section"
                ):
                    continue
                if sibling in self.own_headers or self._is_prose(sibling):
                    yield sibling
                elif shapes := self._shapes(sibling):
                    body_shapes = body_shapes or self._shapes(child)
                    if shapes & body_shapes:
                        yield sibling

    def _appendages(self, main: Node) -> set[Node]:
        """Return the template elements in the main slot that trail the article text."""
        paragraphs = [
            block.parent for block in self._varying(main) if block.parent.tag == "p"
        ]
        if main not in self.roles or not paragraphs:
            return set()
        repeating_paragraphs = (
            p for p in paragraphs if p in self.roles and self.roles[p].repeats
        )
        body = next(repeating_paragraphs, self.nodes[-1])
        trailing, stack = set(), list(main.children)
        while stack and (node := stack.pop()).opened > paragraphs[0].opened:
            if self._is_record(node) or (
                node.opened > body.opened and self._is_box(node, main)
            ):
                trailing.add(node)
            elif node.tag in _BOX_TAGS:
                stack += node.children
            elif any(self._varying(node)):
                break
        return trailing

    def _is_record(self, node: Node) -> bool:
        """Check if a node is a repeated record with a variable label and text, such as a comment."""
        role = self.roles.get(node)
        if not role or node.tag not in _BOX_TAGS or not (role.repeats or node.place):
            return False
        label, *rest = list(self._varying(node)) or [None]
        is_plain = all(block.parent.tag in _BOX_TAGS | {"p"} for block in rest)
        is_labelled = any(block.parent.token != label.parent.token for block in rest)
        return is_plain and is_labelled and label.parent.tag in _BOX_TAGS

    def _is_box(self, node: Node, main: Node) -> bool:
        """Check if an element is in every article and holds only bare text or nested paragraphs."""
        role = self.roles.get(node)
        if not role or node.parent is not main or role.group != self.roles[main].group:
            return False
        tags = {
            descendant.tag for descendant in self._inside(node) if not descendant.text
        }
        paragraphs = (child for child in node.children if child.tag == "p")
        has_paragraphs = node.tag == "p" or any(map(self._is_prose, paragraphs))
        has_heading = any(
            block.parent.tag in HEADING_TAGS for block in self._varying(node)
        )
        return (
            tags <= _BOX_TAGS | HEADING_TAGS | {"p"}
            and not has_paragraphs
            and not has_heading
        )

    def _is_prose(self, node: Node) -> bool:
        """Check if a node's variable text is marked up as article content.

        Excludes bare text in a container (e.g. adverts) and paragraphs in records (e.g. comments).
        """
        is_part = node.text or node.tag in ARTICLE_PART_TAGS
        parts = (child for child in node.children if child.tag in ARTICLE_PART_TAGS)
        return any(any(self._varying(part)) for part in ([node] if is_part else parts))

    def _shapes(self, root: Node) -> set[int]:
        """Return hashes of the tag paths from ``root`` to each of its variable text blocks."""
        path_hashes = {}
        for node in self._inside(root):
            path_hashes[node] = (
                0 if node is root else hash((path_hashes[node.parent], node.tag))
            )
        return {path_hash for node, path_hash in path_hashes.items() if node.text}

    def _varying(self, root: Node) -> Iterator[Node]:
        return (node for node in self._inside(root) if node.text)

    def _inside(self, root: Node) -> Iterator[Node]:
        """Traverse a subtree in document order, skipping page chrome, links and fixed text."""
        stack = [root]
        while stack:
            if (node := stack.pop()).chars and node not in self.fixed:
                yield node
                stack += reversed(node.children)


def _with_ancestors(nodes: list[Node]) -> set[Node]:
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def _is_menu_item(block: Node) -> bool:
    """Check if a block and the rest of its enclosing container consist only of links."""
    element = block.parent
    container = element if element.tag in CONTAINER_TAGS else element.parent or element
    return not container.chars and not block.furniture and element.tag != "h1"
