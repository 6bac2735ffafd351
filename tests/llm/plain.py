"""Pure-Python reference implementations of Merkle trees and spelling groups."""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: Sequence) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def _build_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's proof: its (left, right) sibling hashes at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, (parent, index) in zip(
            proofs, (divmod(pos, fan_out) for pos in positions), strict=True
        ):
            proof.append((groups[parent][:index], groups[parent][index + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def merkle_tree(rows: list[tuple], fan_out: int = 8) -> tuple[str, list[tuple]]:
    """Build a Merkle tree over (doc_id, source, lang, n_chars, text) rows.

    Return the root hash and a (row, subroot, proof) tuple for each row.
    """
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        _build_tree(list(map(leaf_of, rows_by_lang[lang])), fan_out) for lang in langs
    ]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in subtrees], fan_out)
    return root, [
        (row, subroot, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(
            langs, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(rows_by_lang[lang], proofs, strict=True)
    ]


def compute_root_from_proof(node: str, proof: list[tuple]) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(*left_siblings, node, *right_siblings)
    return node


def is_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    prefix_len = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return shorter[prefix_len:] == longer[prefix_len + 1 :]


def spelling_groups(counts: Mapping[str, int], ratio: float = 10) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) rows by comparing all pairs of words."""
    neighbors = {
        word: [other for other in counts if is_one_edit(word, other)] for word in counts
    }
    forms = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        if candidates and counts[best] >= ratio * counts[word]:
            forms[word] = best

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]
