"""Best-fit-decreasing bin packing over a histogram of group sizes.

Best fit assigns as many equal-sized groups as possible to the tightest shard before moving to the next. The packing
therefore depends only on the count of each size, and can be stored as a few ranges per size for any number of groups.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

# One counter per shard, mapping group size to the number of groups assigned.
Plan = list[Counter[int]]


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Pack groups into shards of the given capacity using best-fit decreasing. Oversized groups get their own shard."""
    plan, free_space_tree = [], FreeSpaceTree()
    for size in sorted(histogram, reverse=True):
        n_remaining = histogram[size]
        while n_remaining:
            free_space, shard = free_space_tree.pop_tightest(size) or (
                capacity,
                len(plan),
            )
            if shard == len(plan):
                plan.append(Counter())
            n_assigned = max(1, min(n_remaining, free_space // size))
            plan[shard][size] += n_assigned
            n_remaining -= n_assigned
            free_space_tree.add((free_space - n_assigned * size, shard))
    return plan


def even_shards(histogram: Mapping[int, int], n_shards: int) -> Plan:
    """Search for a minimal capacity at which best-fit decreasing needs at most ``n_shards``, then rebalance the plan.

    Groups larger than an even share get their own shards and do not increase the capacity of the others.
    """
    remaining_size = _shard_size(histogram)
    remaining_shards = n_shards
    for size in sorted(histogram, reverse=True):
        if size * remaining_shards > remaining_size:
            remaining_size = remaining_size - size * histogram[size]
            remaining_shards = remaining_shards - histogram[size]
    lower_bound = (remaining_size - 1) // remaining_shards
    step = 1
    while len(plan := best_fit_decreasing(histogram, lower_bound + step)) > n_shards:
        lower_bound, step = lower_bound + step, 2 * step
    while step := step // 2:
        if (
            len(candidate_plan := best_fit_decreasing(histogram, lower_bound + step))
            > n_shards
        ):
            lower_bound += step
        else:
            plan = candidate_plan
    return _rebalance_shards(plan + [Counter() for _ in range(n_shards - len(plan))])


def _rebalance_shards(plan: Plan) -> Plan:
    """Move small groups to the least loaded shard while that reduces skew, as best fit underfills its last shards."""
    by_load = sorted((_shard_size(counts), shard) for shard, counts in enumerate(plan))
    while len(by_load) > 1:
        (min_load, target), (max_load, source) = by_load[0], by_load.pop()
        size = min(plan[source], default=0)
        # The minimum load never decreases, so a shard with no movable group need not be revisited.
        if max_load - size > min_load:
            plan[target][size] += 1
            plan[source][size] -= 1
            if not plan[source][size]:
                del plan[source][size]
            del by_load[0]
            insort(by_load, (min_load + size, target))
            insort(by_load, (max_load - size, source))
    return plan


def _shard_size(counts: Mapping[int, int]) -> int:
    return sum(size * count for size, count in counts.items())


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    children: list[_Node | None]
    height: int = 1


class FreeSpaceTree:
    """An AVL tree keyed by (free space, shard) that finds the best-fit shard for a size in logarithmic time."""

    def __init__(self) -> None:
        self.root: _Node | None = None

    def add(self, key: tuple[int, int]) -> None:
        self.root = _inserted(self.root, key)

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least free space that fits ``size``. Ties go to the lowest shard id."""
        node, best = self.root, None
        while node:
            best = node.key if node.key[0] >= size else best
            node = node.children[node.key[0] < size]
        if best:
            self.root = _remove_node(self.root, best)
        return best


def _inserted(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _Node(key, [None, None])
    node.children[key > node.key] = _inserted(node.children[key > node.key], key)
    return _rebalance_node(node)


def _remove_node(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key == node.key:
        left, successor = node.children
        if not left or not successor:
            return left or successor
        while successor.children[0]:
            successor = successor.children[0]
        key = node.key = successor.key
    node.children[key >= node.key] = _remove_node(node.children[key >= node.key], key)
    return _rebalance_node(node)


def _rebalance_node(node: _Node) -> _Node:
    left_height, right_height = map(_height, node.children)
    node.height = 1 + max(left_height, right_height)
    if abs(left_height - right_height) < 2:
        return node
    heavy_side = right_height > left_height
    child = node.children[heavy_side]
    if _height(child.children[not heavy_side]) > _height(child.children[heavy_side]):
        node.children[heavy_side] = _rotate(child, not heavy_side)
    return _rotate(node, heavy_side)


def _rotate(node: _Node, side: bool) -> _Node:
    """Rotate the subtree so that the child on ``side`` becomes its root."""
    child = node.children[side]
    node.children[side], child.children[not side] = child.children[not side], node
    for rotated_node in (node, child):
        rotated_node.height = 1 + max(map(_height, rotated_node.children))
    return child


def _height(node: _Node | None) -> int:
    return node.height if node else 0
