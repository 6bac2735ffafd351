"""Per-page steps of template induction: extract tokens and nest their classes into a template."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash

from starweigh.llm.kernels.arrays import block_slices
from starweigh.llm.kernels.markup import Node, parse

TEXT, ELEMENT, ARTICLE = range(3)

_TOKEN_FIELDS = ("token", "parent", "kind", "times", "position", "chars")
_TOKENS_TYPE = pa.list_(pa.struct(dict.fromkeys(_TOKEN_FIELDS, pa.int64())))
OUTLINE_SCHEMA = (
    "host bigint, page bigint, layout bigint, skeleton bigint, content bigint, "
    f"tokens array<struct<{', '.join(f'{name}: bigint' for name in _TOKEN_FIELDS)}>>"
)

_BLOCK_BYTES = 2**21


class TokenRole(NamedTuple):
    """Template metadata for a token and its equivalence class (``group``)."""

    group: int
    index: int
    group_size: int
    support: int
    is_fixed_text: bool
    slot_chars: float
    repeats: bool = False


def read_page(source: pa.Scalar) -> list[Node]:
    """Parse binary HTML into nodes, tolerating nulls and invalid UTF-8."""
    return parse((source.as_py() or b"").decode(errors="replace"))


def path_from_root(node: Node) -> list[Node]:
    """Return the path from the root to ``node``, inclusive."""
    path = [node]
    while node := node.parent:
        path.append(node)
    return path[::-1]


def outline_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each (host, page, html) row to ``OUTLINE_SCHEMA``: its distinct tokens and three digests.

    ``layout`` hashes the path to the headline, ``skeleton`` the host and all of the page's markup,
    and ``content`` the text outside links and page chrome.
    """
    for batch in batches:
        for rows in block_slices(batch["html"], _BLOCK_BYTES):
            block = batch[rows]
            outlines = map(
                _build_outline, block["host"].to_pylist(), map(read_page, block["html"])
            )
            layout, skeleton, content, tokens = zip(*outlines, strict=True)
            digests = {"layout": layout, "skeleton": skeleton, "content": content}
            yield pa.record_batch(
                {
                    "host": block["host"],
                    "page": block["page"],
                    **{
                        name: pa.array(values, pa.int64())
                        for name, values in digests.items()
                    },
                    "tokens": pa.array(tokens, _TOKENS_TYPE),
                }
            )


def _build_outline(host: int, nodes: list[Node]) -> tuple[int, int, int, list[tuple]]:
    by_token = defaultdict(list)
    for node in nodes:
        by_token[node.token].append(node)
    # Omit names from the layout: they can vary between pages and already yield different tokens.
    headline = next(
        (node for node in nodes if node.tag == "h1" and not node.furniture), nodes[0]
    )
    layout = _digest([(node.tag, node.place) for node in path_from_root(headline)])
    skeleton = _digest(
        [host, layout, *sorted({node.token for node in nodes if node.tag})]
    )
    content = _digest([node.token for node in nodes if node.text and node.chars])
    return layout, skeleton, content, list(map(_token_row, by_token.values()))


def _digest(values: list) -> int:
    return xxhash.xxh64_intdigest(repr(values).encode()) >> 1


def _token_row(nodes: list[Node]) -> tuple:
    first = nodes[0]
    kind = (
        TEXT if first.text else ARTICLE if first.tag in ("article", "body") else ELEMENT
    )
    parent = first.parent.token if first.parent else None
    return (
        first.token,
        parent,
        kind,
        len(nodes),
        first.opened,
        sum(node.chars for node in nodes),
    )


def build_template(classes: list[dict]) -> str:
    """Nest a page's token classes and compute the text length of the slots between their tokens.

    Return a JSON object that maps each token to its ``TokenRole``.
    """
    tokens = _sort_tokens_topologically(classes)

    def count_remaining_chars(excluded: Counter) -> Counter:
        """Return each token's character count minus the ``excluded`` counts of its descendants."""
        removed = Counter()
        for token_id, token in reversed(tokens.items()):
            removed[token["parent"]] += removed[token_id] + excluded[token_id]
        return Counter(
            {
                token_id: token["chars"] - removed[token_id]
                for token_id, token in tokens.items()
            }
        )

    fixed = Counter(
        {
            token_id: tokens[token_id]["chars"]
            for token_id in _find_boilerplate_tokens(tokens)
        }
    )
    # An article with no slot text is the same article duplicated on every page, not boilerplate.
    chars, duplicated = count_remaining_chars(fixed), set()
    for token_id, token in tokens.items():
        if token["parent"] in duplicated or (
            token["kind"] == ARTICLE and not chars[token_id]
        ):
            duplicated.add(token_id)
            del fixed[token_id]

    # A multi-token class that repeats within pages is a list of records, such as comments.
    # Weight the whole list as a single record.
    chars, excess = count_remaining_chars(fixed), Counter()
    for token_id, token in reversed(tokens.items()):
        chars[token_id] -= excess[token_id]
        if token["index"] == 0 and token["size"] > 1:
            excess[token_id] += chars[token_id] * (1 - token["pages"] / token["times"])
        excess[token["parent"]] += excess[token_id]

    def build_role(token_id: int, token: dict) -> TokenRole:
        class_info = (token[key] for key in ("group", "index", "size", "pages"))
        slot_chars = round(chars[token_id] / token["times"], 1)
        return TokenRole(
            *class_info, token_id in fixed, slot_chars, token["times"] > token["pages"]
        )

    return json.dumps(
        {token_id: build_role(token_id, token) for token_id, token in tokens.items()}
    )


def load_template(template: str) -> dict[int, TokenRole]:
    """Deserialize the token roles produced by ``build_template``."""
    return {
        int(token): TokenRole(*role) for token, role in json.loads(template).items()
    }


def _sort_tokens_topologically(classes: list[dict]) -> dict[int, dict]:
    children = defaultdict(list)
    for group, token_class in enumerate(classes):
        class_info = {"group": group, "size": len(token_class["tokens"]), **token_class}
        for index, token in enumerate(token_class["tokens"]):
            children[token["parent"]].append({**token, **class_info, "index": index})
    ordered = children[None]
    for token in ordered:
        ordered += children.pop(token["token"], ())
    return {token["token"]: token for token in ordered}


def _find_boilerplate_tokens(tokens: dict[int, dict]) -> Iterator[int]:
    """Yield the text tokens that belong to the template rather than to a duplicated article.

    Boilerplate is either the only text in its element or the smaller part of a slot. In the latter
    case, it must appear on every page that has the slot.
    """
    variable, constant = Counter(), Counter()
    for token_id, token in tokens.items():
        variable[token_id] += token["chars"]
        variable[token["parent"]] -= token["chars"]
        constant[token["parent"]] += token["chars"] * (token["kind"] == TEXT)
    text_tokens = [token for token in tokens.values() if token["kind"] == TEXT]
    shared_articles = {
        token["group"]
        for token in text_tokens
        if variable[token["parent"]]
        and token["pages"] < tokens[token["parent"]]["pages"]
    }
    for token in text_tokens:
        n_variable = variable[token["parent"]]
        if token["group"] not in shared_articles and (
            not n_variable or constant[token["parent"]] < n_variable
        ):
            yield token["token"]


def find_invalid_classes(roles: Iterable[TokenRole]) -> set[int]:
    """Return the classes whose tokens are out of order or improperly nested on a page.

    When two classes interleave, the one supported by fewer pages is marked invalid.
    """
    invalid, stack = set(), []
    for role in roles:
        if role.index:
            expected = (role.group, role.index - 1)
            depths = [depth for depth, last in enumerate(stack) if last[:2] == expected]
            if not depths:
                invalid.add(role.group)
                continue
            for interleaved in stack[depths[-1] + 1 :]:
                least_supported = min(
                    interleaved, role, key=lambda r: (r.support, r.group_size)
                )
                invalid.add(least_supported.group)
            del stack[depths[-1]]
        if role.index + 1 < role.group_size:
            stack.append(role)
    return invalid | {role.group for role in stack}
