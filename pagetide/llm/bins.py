"""Best-fit-decreasing bin packing on a histogram of sizes.

Items of equal size are interchangeable, and the best-fit bin for one of them remains the best fit
until it is full. The packing can therefore be computed per distinct size rather than per item.
The number of distinct sizes is less than the square root of twice the total size.
"""

from collections.abc import Sequence
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]

# Relative tolerance of the binary search for the minimum capacity.
_PRECISION = 1e-5


class BinAssignment(NamedTuple):
    """An assignment of `count` equal-sized items, starting at index `first`, to one bin."""

    size: int
    first: int
    count: int
    bin: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[BinAssignment]:
    """Pack (size, count) items in descending size order, each into the fullest bin that fits it.

    Ties go to the bin that was opened first. An item that exceeds the capacity gets its own bin.
    """
    assignments, open_bins, num_bins = [], None, 0
    for size, count in sorted(histogram, reverse=True):
        num_assigned = 0
        while num_assigned < count:
            best_fit = _ceiling(open_bins, (size, 0))
            if best_fit:
                open_bins = _remove(open_bins, best_fit)
            else:
                best_fit = (max(capacity, size), num_bins)
                num_bins = num_bins + 1
            free_space, bin_id = best_fit
            num_items = min(count - num_assigned, free_space // size if size else count)
            assignments.append(BinAssignment(size, num_assigned, num_items, bin_id))
            open_bins = _insert(open_bins, (free_space - num_items * size, bin_id))
            num_assigned += num_items
    return assignments


def find_min_capacity(histogram: Histogram, max_bins: int) -> int:
    """Binary search for the approximate minimum capacity that needs at most `max_bins` bins."""

    def is_feasible(capacity: int) -> bool:
        return all(
            assignment.bin < max_bins
            for assignment in best_fit_decreasing(histogram, capacity)
        )

    low = _ideal_bin_load(histogram, max_bins) - 1
    tolerance = step = max(1, int(low * _PRECISION))
    while not is_feasible(low + step):
        low, step = low + step, 2 * step
    high = low + step
    while high - low > tolerance:
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid, high)
    return high


def _ideal_bin_load(histogram: Histogram, num_bins: int) -> int:
    """Return the load per bin of a perfect packing, after giving oversized items their own bins."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * num_bins <= total_size or count >= num_bins:
            break
        total_size = total_size - size * count
        num_bins = num_bins - count
    return max(1, -(-total_size // num_bins))


class _Node(NamedTuple):
    """A node in an AVL tree of open bins, keyed by (remaining capacity, bin id)."""

    left: "_Node | None"
    key: tuple[int, int]
    right: "_Node | None"
    height: int


def _ceiling(node: _Node | None, key: tuple[int, int]) -> tuple[int, int] | None:
    candidate = None
    while node:
        candidate, node = (
            (node.key, node.left) if node.key >= key else (candidate, node.right)
        )
    return candidate


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if not node:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _remove(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key < node.key:
        return _rebalance(_remove(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _remove(node.right, key))
    if not node.right:
        return node.left
    successor = _ceiling(node.right, key)
    return _rebalance(node.left, successor, _remove(node.right, successor))


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _rotate_left(left)
        return _rotate_right(_make_node(left, key, right))
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _rotate_right(right)
        return _rotate_left(_make_node(left, key, right))
    return _make_node(left, key, right)


def _rotate_left(node: _Node) -> _Node:
    return _make_node(
        _make_node(node.left, node.key, node.right.left),
        node.right.key,
        node.right.right,
    )


def _rotate_right(node: _Node) -> _Node:
    return _make_node(
        node.left.left, node.left.key, _make_node(node.left.right, node.key, node.right)
    )


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
