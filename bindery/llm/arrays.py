"""Flat array representation of text batches for vectorized word-level operations.

Lists are stored flattened, with ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``bounds`` are per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum a count or flag, given per vocabulary entry, over the words of each text."""
        return list_sums(np.asarray(vocab_values)[self.codes], self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle fingerprints and offsets, padding shorter non-empty texts."""
        pad_lengths = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], pad_lengths), 0)
        return window_fingerprints(
            padded, lengths_to_offsets(self.counts + pad_lengths), width
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null text yields no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    empty = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty),
        offsets - np.searchsorted(empty, offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return the frequency of each element's value, in input order."""
    order = np.argsort(values)
    run_lengths = np.diff(find_run_offsets(values[order]))
    counts = np.empty(len(values), np.int32)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    mixed = hashes.astype(np.uint64, copy=False) * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_fingerprints(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit fingerprints of each list's sliding windows of ``width`` hashes, and their offsets."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
        current_width += step
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return mix_hashes(hashes[concat_ranges(offsets[:-1], counts)]), lengths_to_offsets(
        counts
    )


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the raw bytes of each list as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def join_lists(values: pa.Array, offsets: np.ndarray, separator: str = "") -> pa.Array:
    """Join the strings or binary values of each list with ``separator``."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, values),
        pa.scalar(separator, values.type),
    )
