"""BK-trees over 64-bit integers, signed or not, under the Hamming distance."""

from __future__ import annotations

from collections.abc import Iterable

BITS_64 = (1 << 64) - 1  # without it, a difference of two signs would count as a negative number


class BKTree:
    """Distinct integers; each child hangs on the edge of its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node, children = self.root
        while distance := ((node ^ value) & BITS_64).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            node, children = children[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """The tree's values at most ``radius`` bits from ``value``.

        By the triangle inequality such values lie below edges that differ from
        the parent's distance by at most the radius; no other edge is followed.
        """
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            node, children = open_nodes.pop()
            distance = ((node ^ value) & BITS_64).bit_count()
            if distance <= radius:
                found.append(node)
            if children:
                low, high = distance - radius, distance + radius
                open_nodes += [child for edge, child in children.items() if low <= edge <= high]
        return found


def nearest_roots(values: Iterable[int], radius: int) -> dict[int, int]:
    """Links each value to the smallest value that it reaches in steps of at most ``radius`` bits."""
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values:
        if value in parent:
            continue
        parent[value] = value
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
        tree.add(value)
    return {value: top(value) for value in parent}
