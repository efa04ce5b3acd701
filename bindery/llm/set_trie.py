"""A prefix tree of ordered sets for batched Jaccard similarity search."""

import itertools
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_MAX_CELLS_PER_BATCH = 2**25


class _Node(NamedTuple):
    """A path-compressed trie node, with bounds on the sets in its subtree for pruning."""

    tokens: np.ndarray
    ending_here: list[int]
    children: list["_Node"]
    longest_rest: int
    smallest_size: int


class SetTrie:
    """An index of sets, each given as a non-empty array of tokens in ascending order.

    A set's size may exceed its token count: the omitted elements are unique to that set.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        self.alphabet, codes = np.unique(np.concatenate(sets), return_inverse=True)
        paths = np.split(codes, np.cumsum([len(tokens) for tokens in sets])[:-1])
        sorted_ids = sorted(
            range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )
        roots: list[_Node] = []
        stack = [(roots, sorted_ids, 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            first = paths[set_ids[0]]
            last = paths[set_ids[-1]]
            min_length = min(len(first), len(last))
            prefix_length = depth + int(
                np.argmax(
                    np.append(first[depth:min_length] != last[depth:min_length], True)
                )
            )
            terminal_ids = [
                set_id for set_id in set_ids if len(paths[set_id]) == prefix_length
            ]
            max_length = max(len(paths[set_id]) for set_id in set_ids)
            node = _Node(
                first[depth:prefix_length],
                terminal_ids,
                [],
                max_length - prefix_length,
                int(sizes[set_ids].min()),
            )
            siblings.append(node)
            for _, child_ids in itertools.groupby(
                set_ids[len(terminal_ids) :],
                lambda set_id: paths[set_id][prefix_length],
            ):
                stack.append((node.children, list(child_ids), prefix_length))
        self.root = roots[0]

    def search(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set_id, probe_ids)`` with similarity at least ``threshold``. Each match is yielded once."""
        batch_size = max(_MAX_CELLS_PER_BATCH // len(self.alphabet), 1)
        for start in range(0, len(probes), batch_size):
            batch_slice = slice(start, start + batch_size)
            for set_id, probe_ids in self._traverse(
                probes[batch_slice], sizes[batch_slice], threshold
            ):
                yield set_id, probe_ids + start

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Search depth-first, counting the overlap with a prefix once for all sets that share it.

        A subtree is pruned for a probe when either has too few tokens left to reach the threshold.
        """
        alphabet_size = len(self.alphabet)
        tokens = np.concatenate(probes)
        probe_ids = np.repeat(np.arange(len(probes)), [len(probe) for probe in probes])
        codes = np.minimum(np.searchsorted(self.alphabet, tokens), alphabet_size - 1)
        is_known = self.alphabet[codes] == tokens
        probe_ids = probe_ids[is_known]
        codes = codes[is_known]
        membership = np.zeros((alphabet_size, len(probes)), np.uint8)
        membership[codes, probe_ids] = 1
        probe_token_keys = probe_ids * alphabet_size + codes
        ends = np.cumsum(np.bincount(probe_ids, minlength=len(probes)))
        min_overlap_ratio = threshold / (1 + threshold)

        def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
            return (
                overlap * min_overlap_ratio.denominator
                >= total_size * min_overlap_ratio.numerator
            )

        stack = [(self.root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.tokens):
                overlap = (
                    overlap
                    + membership[node.tokens].sum(axis=0, dtype=np.int32)[active]
                )
                num_remaining = ends[active] - np.searchsorted(
                    probe_token_keys, active * alphabet_size + node.tokens[-1], "right"
                )
                max_overlap = overlap + np.minimum(num_remaining, node.longest_rest)
                can_match = meets_threshold(
                    max_overlap, sizes[active] + node.smallest_size
                )
                active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for set_id in node.ending_here:
                    yield set_id, active[
                        meets_threshold(overlap, sizes[active] + self.sizes[set_id])
                    ]
                stack.extend((child, active, overlap) for child in node.children)
