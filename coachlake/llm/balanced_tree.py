"""An AVL tree that supports removing the smallest key greater than or equal to a bound."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class BalancedTree:
    """A sorted collection of keys with O(log n) `add` and `pop_ceiling`."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _insert(self._root, key)

    def pop_ceiling(self, bound: Any) -> Any | None:
        """Remove and return the smallest key that is at least `bound`, or None if there is none."""
        node, ceiling = self._root, None
        while node:
            node, ceiling = (
                (node.left, node.key) if node.key >= bound else (node.right, ceiling)
            )
        if ceiling is not None:
            self._root = _delete(self._root, ceiling)
        return ceiling


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, max(_height(left), _height(right)) + 1)


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Build a balanced node, rotating if needed. Subtree heights must differ by at most two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: Any) -> _Node:
    if not node:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _delete(node: _Node, key: Any) -> _Node | None:
    if key < node.key:
        return _rebalance(_delete(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _delete(node.right, key))
    if not (successor := node.right):
        return node.left
    while successor.left:
        successor = successor.left
    return _rebalance(node.left, successor.key, _delete(node.right, successor.key))
