"""A HAT-trie for counting paths (sequences of word ids) in batches.

Based on Askitis and Sinha, "HAT-trie: A Cache-conscious Trie-based Data Structure for Strings" (2007), with words in
place of characters. Each leaf is a fixed-capacity hash container covering a range of ids. A full container bursts: its
range is split, and any id frequent enough to fill a container gets its own node, which partitions its paths by the
next word. The trie therefore only grows deep under frequent words.
"""

from collections.abc import Iterator

import numpy as np

from morrowatt.llm.hashing import HASH_BASE, mix64
from morrowatt.llm.ragged import group_by

PathCounts = tuple[np.ndarray, np.ndarray]


class Container:
    """A hash table with linear probing and a maximum load factor of 0.5. A count of 0 marks an empty slot."""

    def __init__(self, width: int, capacity: int):
        n_slots = 2 << (capacity - 1).bit_length()
        self.size, self.capacity = 0, capacity
        self._paths = np.zeros((width, n_slots), np.int32)
        self._counts = np.zeros(n_slots, np.int64)

    def add(self, paths: np.ndarray, counts: np.ndarray) -> PathCounts:
        """Add counts for ``paths`` (one path per column) and return the entries that did not fit."""
        pending = np.arange(len(counts))
        mask = len(self._counts) - 1
        slots = _hash_paths(paths) & mask
        slot_owners = np.empty(len(self._counts), np.int64)
        while len(pending):
            # When several paths collide on an empty slot, only one is inserted.
            candidates = np.flatnonzero(self._counts[slots] == 0)
            slot_owners[slots[candidates]] = candidates
            to_insert = candidates[slot_owners[slots[candidates]] == candidates]
            if self.size + len(to_insert) > self.capacity:
                break
            self.size += len(to_insert)
            matched = np.ones(len(pending), bool)
            for stored_ids, incoming_ids in zip(
                self._paths, paths.take(pending, axis=1)
            ):
                stored_ids[slots[to_insert]] = incoming_ids[to_insert]
                matched &= stored_ids[slots] == incoming_ids
            np.add.at(self._counts, slots[matched], counts[pending[matched]])
            pending = pending[~matched]
            slots = slots[~matched] + 1 & mask
        return paths.take(pending, axis=1), counts[pending]

    def entries(self) -> Iterator[PathCounts]:
        occupied = np.flatnonzero(self._counts)
        yield self._paths.take(occupied, axis=1), self._counts[occupied]


class Node:
    """Partitions paths by their word id at ``depth``. Child ``i`` covers ids from ``bounds[i]`` up to the next bound."""

    def __init__(self, width: int, capacity: int, depth: int = 0):
        self._width = width
        self._capacity = capacity
        self._depth = depth
        self._bounds: list[int] = [0]
        self._children: list[Node | Container] = [self._container()]

    @property
    def size(self) -> int:
        """The number of distinct paths."""
        return sum(child.size for child in self._children)

    def add(self, paths: np.ndarray, counts: np.ndarray) -> None:
        """Add ``counts[i]`` to the count of the path in column ``i``."""
        range_ids = np.searchsorted(self._bounds, paths[self._depth], "right") - 1
        child_indices, groups = group_by(range_ids, np.arange(len(counts)))
        # Iterate in reverse because a burst shifts the indices of later children.
        for child_idx, path_indices in reversed(
            list(zip(child_indices.tolist(), groups))
        ):
            overflow = self._children[child_idx].add(
                paths.take(path_indices, axis=1), counts[path_indices]
            )
            if overflow and len(overflow[1]):
                self._burst(child_idx, overflow)

    def entries(self) -> Iterator[PathCounts]:
        for child in self._children:
            yield from child.entries()

    def evict_largest(self) -> PathCounts:
        """Remove the largest subtree and return its distinct paths and their counts."""
        child_idx = int(np.argmax([child.size for child in self._children]))
        subtree, self._children[child_idx] = (
            self._children[child_idx],
            self._container(),
        )
        return concat_counts(list(subtree.entries()))

    def _container(self) -> Container:
        return Container(self._width, self._capacity)

    def _burst(self, child_idx: int, overflow: PathCounts) -> None:
        """Split a container into half-full containers, creating a node for each id too frequent to share one."""
        paths, counts = concat_counts([*self._children[child_idx].entries(), overflow])
        ids, sizes = np.unique(paths[self._depth], return_counts=True)
        half_capacity = max(self._capacity // 2, 1)
        split_points = ids[1:][np.diff((sizes.cumsum() - 1) // half_capacity) > 0]
        frequent_ids = (
            ids[sizes > half_capacity] if self._depth + 1 < self._width else ids[:0]
        )
        upper_bound = self._bounds[child_idx + 1 : child_idx + 2]
        bounds = np.setdiff1d(
            np.concatenate(
                [
                    [self._bounds[child_idx]],
                    split_points,
                    frequent_ids,
                    frequent_ids + 1,
                ]
            ),
            upper_bound,
        ).tolist()
        self._bounds[child_idx : child_idx + 1] = bounds
        self._children[child_idx : child_idx + 1] = [
            (
                Node(self._width, self._capacity, self._depth + 1)
                if low in frequent_ids
                else self._container()
            )
            for low in bounds
        ]
        self.add(paths, counts)


def concat_counts(parts: list[PathCounts]) -> PathCounts:
    return np.concatenate([paths for paths, _ in parts], axis=1), np.concatenate(
        [counts for _, counts in parts]
    )


def _hash_paths(paths: np.ndarray) -> np.ndarray:
    hashes = np.zeros(paths.shape[1], np.uint64)
    for ids in paths:
        hashes += ids.view(np.uint32)
        hashes *= HASH_BASE
    return mix64(hashes).view(np.int64)
