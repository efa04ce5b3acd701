"""Apply BPE merges as a streaming transducer with bounded lookahead.

Later input can change a token only through a chain of merges of increasing rank, each extending one token
further to the left (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The longest such
chain gives a lookahead that suffices for any input: a token that far from the end of the buffer is final.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from bindery.llm import arrays

_NO_MERGE = np.iinfo(np.uint32).max
_LANES = 2**13


class MergeTransducer:
    """Encode words of base symbols as tokens. Merges are ``(left, right, result)``, highest priority first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.lookahead, max_token_length = compute_lookahead(merges)
        self.buffer_size = 4 * (self.lookahead + max_token_length)
        left, right, self.results = np.array(merges, np.int64).reshape(-1, 3).T
        self.ranks = pd.Index(_pair_keys(left, right))

    def run(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word and return the flattened tokens with per-word offsets.

        Words are processed in vectorised batches, one lane per word. At each step a lane fills its buffer,
        applies the merges, emits the stable tokens and resumes from the first unstable one. Working memory
        is therefore constant and time is linear, regardless of word length.
        """
        emitted = np.full(len(symbols), -1, np.int32)
        for batch_start in range(0, len(offsets) - 1, _LANES):
            batch_offsets = offsets[batch_start : batch_start + _LANES + 1]
            cursors = batch_offsets[:-1]
            ends = batch_offsets[1:]
            while (is_active := cursors < ends).any():
                cursors = cursors[is_active]
                ends = ends[is_active]
                cursors = self._step(symbols, cursors, ends, emitted)
        starts = np.flatnonzero(emitted >= 0)
        return emitted[starts], np.searchsorted(starts, offsets)

    def _step(
        self,
        symbols: np.ndarray,
        cursors: np.ndarray,
        ends: np.ndarray,
        emitted: np.ndarray,
    ) -> np.ndarray:
        """Write the stable tokens to ``emitted`` at their start positions, and return the new cursors."""
        sizes = np.minimum(ends - cursors, self.buffer_size)
        buffer_offsets = arrays.lengths_to_offsets(sizes)
        positions = arrays.concat_ranges(cursors, sizes)
        lanes = arrays.parent_indices(buffer_offsets)
        tokens = self._merge(symbols[positions].astype(np.int64), lanes)
        is_safe_boundary = (tokens >= 0) & (
            positions <= (cursors + sizes - self.lookahead)[lanes]
        )
        last_safe_boundary = np.maximum.reduceat(
            np.where(is_safe_boundary, positions, 0), buffer_offsets[:-1]
        )
        cursors = np.where(cursors + sizes == ends, ends, last_safe_boundary)
        is_stable = positions < cursors[lanes]
        emitted[positions[is_stable]] = tokens[is_stable]
        return cursors

    def _merge(self, symbols: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        """Fully merge each lane's buffer. Return each token at its start position, with -1 elsewhere."""
        tokens = np.full(len(symbols), -1)
        positions = np.arange(len(symbols))
        while len(symbols):
            offsets = arrays.find_run_offsets(lanes)
            ranks = self.ranks.get_indexer(
                _pair_keys(symbols, np.roll(symbols, -1))
            ).astype(np.uint32)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            tokens[positions[~is_active]] = symbols[~is_active]
            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            # When pairs overlap, as in "aaaa", merge only every other pair.
            run_lengths = np.diff(
                arrays.find_run_offsets(merge_indices - np.arange(len(merge_indices)))
            )
            merge_indices = merge_indices[arrays.concat_ranges(0, run_lengths) & 1 == 0]
            symbols[merge_indices] = self.results[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            lanes = lanes[remaining]
            positions = positions[remaining]
        return tokens


def compute_lookahead(merges: Sequence[tuple[int, int, int]]) -> tuple[int, int]:
    """Return the required lookahead and the maximum token length, both in symbols.

    The lookahead is the length of the longest buffer suffix that later input could tokenize differently.
    ``lookahead[token]`` is that length for suffixes starting with the token, given the merges so far. A
    merge extends the suffix that starts with its right token by prepending its left token.
    """
    pending_tokens = {result for _, _, result in merges}
    length: dict[int, int] = {}
    lookahead: dict[int, int] = {}
    for left, right, result in merges:
        if (
            left in pending_tokens
            or right in pending_tokens
            or result not in pending_tokens
        ):
            raise ValueError(
                "Each merge must make a new token, of tokens that earlier merges have made"
            )
        pending_tokens.remove(result)
        length[result] = length.get(left, 1) + length.get(right, 1)
        lookahead[result] = lookahead[left] = max(
            lookahead.get(left, 0), length.get(left, 1) + lookahead.get(right, 0)
        )
    return max(lookahead.values(), default=0), max(length.values(), default=1)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a unique key for each pair, bit-mixed to distribute evenly in a hash table."""
    return arrays.mix_hashes((left << 32 | right).view(np.uint64))
