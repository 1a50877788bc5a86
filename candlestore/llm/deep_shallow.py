"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders suffixes with short common prefixes. Suffixes still tied at the shallow depth are inserted
into a blind trie, which needs only one full comparison per suffix regardless of common prefix length.
"""

from __future__ import annotations

from collections.abc import Sequence

SHALLOW_DEPTH = 48
_KEY_BYTES = 16


def sort_suffixes(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indexes that sort the suffixes in ascending byte order."""
    order = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow_depth:
            order += _blind_sort(suffixes, group)
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(group, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += [(greater, depth), (equal, depth + _KEY_BYTES), (less, depth)]
    return order


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8


class _Branch:
    """An internal trie node, storing only the depth where its suffixes diverge and one child per branching byte."""

    __slots__ = ("children", "depth")

    def __init__(self, depth: int, children: dict):
        self.depth, self.children = depth, children


def _blind_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    """Sort the group by building a blind trie and traversing it in order. Each leaf lists indexes of equal suffixes."""
    root = {b"": [group[0]]}
    for index in group[1:]:
        suffix = suffixes[index]
        # Compare only the branching bytes. The resulting leaf has the longest common prefix with this suffix.
        node = root[b""]
        while isinstance(node, _Branch):
            node = node.children.get(suffix[node.depth : node.depth + 1]) or next(
                iter(node.children.values())
            )
        best_match = suffixes[node[0]]
        if best_match == suffix:
            node.append(index)
            continue
        depth = common_prefix_length(suffix, best_match)
        siblings, byte = root, b""
        while isinstance(node := siblings[byte], _Branch) and node.depth < depth:
            siblings, byte = node.children, suffix[node.depth : node.depth + 1]
        if not (isinstance(node, _Branch) and node.depth == depth):
            node = siblings[byte] = _Branch(
                depth, {best_match[depth : depth + 1]: node}
            )
        node.children[suffix[depth : depth + 1]] = [index]

    order, stack = [], [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            order += node
    return order
