"""A double-array trie over byte strings (Aoe, 1989)."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

ROOT = 0
ABSENT = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie in which state s transitions on byte b to t = `base[s]` + b if `check[t]` equals s.

    `value[t]` holds the value of the key ending at t, or ABSENT. The arrays are padded to cover any
    byte from any state, so traversal needs no bounds checks.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth-first, giving each state the next base where its children fit."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" * 256 + bytes(512))
        # Where the free-slot search resumes for single-child and multi-child states, respectively.
        search_starts = [0, 0]
        queue = deque([(ROOT, 0, sorted(entries))] if entries else [])
        while queue:
            state, depth, keys = queue.popleft()
            if len(keys[0]) == depth:
                value[state], keys = entries[keys[0]], keys[1:]
            if not keys:
                continue
            children = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            first_byte, is_branching = keys[0][depth], len(children) > 1
            slot = occupied.index(0, search_starts[is_branching])
            while any(occupied[slot - first_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            search_starts[is_branching], base[state] = slot, slot - first_byte
            occupied.extend(bytes(max(0, slot + 768 - len(occupied))))
            for byte, group in children.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                queue.append((child, depth + 1, group))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, ABSENT), to_dense(value, ABSENT))
