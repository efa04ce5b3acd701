"""Brute-force reference implementations of the operators, for ``{doc_id: text}`` inputs."""

import hashlib
import itertools
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def deduplicate_substrings(texts, window_size):
    """Return each document's words, excluding those covered by a repeat of an earlier n-gram."""
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        doc_words, removed_positions = words(texts[doc_id]), set()
        for start, ngram in enumerate(windows(doc_words, window_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        retained_words[doc_id] = [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]
    return retained_words


def similarity_components(texts, width, threshold):
    """Return ``(doc_id, n_shingles, component_id, n_links)`` by comparing all pairs that share a shingle."""
    inverted_index, sizes = defaultdict(list), {}
    for doc_id in sorted(texts):
        doc_words = words(lower(texts[doc_id]))
        shingles = (
            set(windows(doc_words, min(width, len(doc_words)))) if doc_words else set()
        )
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap >= min_jaccard * (sizes[a] + sizes[b] - overlap)
    ]

    component_ids = {doc_id: doc_id for doc_id in texts}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    degrees = Counter(itertools.chain.from_iterable(edges))
    return [
        (doc_id, sizes[doc_id], component_ids[doc_id], degrees[doc_id])
        for doc_id in texts
    ]


def base_quality_metrics(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for the text."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(doc_words, 3))
    repeated = {
        pos + k
        for pos, ngram in enumerate(windows(doc_words, 3))
        if ngram_counts[ngram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
