"""Byte-level BPE tokenizers loaded from ``tokenizers`` JSON files.

Two variants are supported: lossless tokenizers, and those that lowercase, drop whitespace and add an
end-of-word suffix. They differ in how text is pre-tokenized into pieces, but use the same merge transducer.
"""

import codecs
import json
import re
import string
from abc import ABC, abstractmethod
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from bindery.llm import arrays
from bindery.llm.merges import MergeTransducer

ID_TYPE = np.dtype("<u4")

# The split pattern implied by a lossless tokenizer's ByteLevel pre-tokenizer.
_LOSSLESS_PIECE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOSSLESS_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}

# The normalisation and pre-tokenization steps that a config with an end-of-word suffix must declare.
_WORD_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PIECE},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Byte-level vocabularies map visible bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_CHAR = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_CHAR)}
_END_OF_CYRILLIC = 0x500
_PLAIN_PUNCTUATION = string.punctuation.replace("'", "")


class Decoder:
    """Incremental decoder from token ids to text. Buffers partial UTF-8 characters until they are complete."""

    def __init__(self, id_to_bytes: dict[int, bytes], separator: bytes = b""):
        self._spellings = np.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)], object
        )
        self._separator = separator
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._lead = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode ``ids`` and return the newly completed text. Out-of-vocabulary ids are skipped."""
        token_bytes = self._spellings[ids[ids < len(self._spellings)]].tolist()
        if not token_bytes:
            return ""
        prefix, self._lead = self._lead, self._separator
        return self._utf8.decode(prefix + self._separator.join(token_bytes))

    def finish(self) -> str:
        """Flush the decoder, emitting U+FFFD for an incomplete character, and reset it for the next text."""
        self._lead = b""
        return self._utf8.decode(b"", final=True)


class Tokenizer(ABC):
    """Produces the same ids as the ``tokenizers`` library without added special tokens or truncation."""

    def __init__(
        self,
        config: dict,
        split_pattern: str,
        normalizer: normalizers.Normalizer | None = None,
    ):
        model = config["model"]
        vocabulary = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.ids = vocabulary | self.special_ids
        self.transducer = MergeTransducer(
            [
                (vocabulary[a], vocabulary[b], vocabulary[a + b])
                for a, b in model["merges"]
            ]
        )
        self._inner_symbols = np.array(
            [vocabulary[char] for char in _BYTE_TO_CHAR], np.int32
        )
        self._last_symbols = np.array(
            [vocabulary[char + self.word_end] for char in _BYTE_TO_CHAR]
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self.special_ids)) or '(?!)'})"
        )
        self._normalize = normalizer.normalize_str if normalizer else str
        self._splitter = pre_tokenizers.Split(
            Regex(split_pattern), "removed", invert=True
        )

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of token ids. BPE merges run once per distinct piece."""

    def decoder(self, readable: bool) -> Decoder:
        """Return a decoder that matches the library's output or, if ``readable``, gives the normalised text."""
        return Decoder(
            {token_id: self._spell(token) for token, token_id in self.ids.items()}
        )

    def _spell(self, token: str) -> bytes:
        if token in self.special_ids:
            return token.encode() + b" " * bool(self.word_end)
        chars = token.removesuffix(self.word_end)
        return bytes(map(_CHAR_TO_BYTE.get, chars)) + b" " * (chars != token)

    def _split(self, text: str) -> list[str]:
        pieces = []
        for part in self._special.split(text):
            if part in self.special_ids:
                pieces.append(part)
            else:
                pieces.extend(
                    piece
                    for piece, _ in self._splitter.pre_tokenize_str(
                        self._normalize(part)
                    )
                )
        return pieces

    def _encode_lists(self, pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
        dict_encoded = pieces.dictionary_encode()
        return arrays.join_lists(
            self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices),
            offsets,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(pieces)
        symbols = self._inner_symbols[data]
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_indices] = self._last_symbols[data[last_indices]]
        tokens, token_offsets = self.transducer.run(symbols, offsets)
        special_ids = pa.array(
            [np.array(n, ID_TYPE).tobytes() for n in self.special_ids.values()],
            pa.binary(),
        )
        special_matches = special_ids.take(
            pc.index_in(pieces, pa.array(list(self.special_ids), pa.string()))
        )
        return pc.coalesce(
            special_matches, arrays.as_binary(tokens.astype(ID_TYPE), token_offsets)
        )


class _LosslessTokenizer(Tokenizer):
    """Preserves every byte, so decoding reproduces the original text exactly."""

    def __init__(self, config: dict):
        super().__init__(config, _LOSSLESS_PIECE)

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = pa.array(
            map(self._split, texts.fill_null("").to_pylist()),
            pa.large_list(pa.string()),
        )
        return self._encode_lists(pieces.flatten(), pieces.offsets.to_numpy())


class _WordEndTokenizer(Tokenizer):
    """Lowercases and drops whitespace, so each distinct word is pre-tokenized only once."""

    def __init__(self, config: dict):
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        super().__init__(config, _WORD_PIECE, normalizer)
        letters = [
            letter for letter in map(chr, range(_END_OF_CYRILLIC)) if letter.isalpha()
        ]
        lowercase_pairs = zip(letters, pc.utf8_lower(letters).to_pylist())
        self._plain_letters = "".join(
            char for char, lower in lowercase_pairs if self._normalize(char) == lower
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words = arrays.split_words(texts)
        encoded_words = self._encode_lists(
            *self._pieces(words.vocabulary.cast(pa.string()))
        )
        return arrays.join_lists(encoded_words.take(words.codes), words.bounds)

    def decoder(self, readable: bool) -> Decoder:
        """Unless ``readable``, decode to space-separated tokens, as the library does with no decoder set."""
        if readable:
            return super().decoder(readable)
        return Decoder(
            {token_id: token.encode() for token, token_id in self.ids.items()},
            separator=b" ",
        )

    def _pieces(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize words into normalised, possibly empty pieces and return them with per-word offsets.

        Most words are plain letters followed by punctuation, which are split on a vectorised Arrow fast path.
        """
        letters = pc.utf8_rtrim(words, _PLAIN_PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, self._plain_letters)
        combined_lengths = pc.add(pc.binary_length(letters), pc.binary_length(suffixes))
        is_plain = np.asarray(pc.equal(combined_lengths, pc.binary_length(words)))
        plain = np.flatnonzero(is_plain)
        fallback = np.flatnonzero(~is_plain)
        splits = pa.array(
            map(self._split, words.take(fallback).to_pylist()), pa.list_(pa.string())
        )
        pieces = pa.concat_arrays(
            [pc.utf8_lower(letters.take(plain)), suffixes.take(plain), splits.flatten()]
        )
        word_indices = np.concatenate(
            [plain, plain, np.repeat(fallback, np.diff(splits.offsets))]
        )
        counts = np.bincount(word_indices, minlength=len(words))
        return pieces.take(
            np.argsort(word_indices, kind="stable")
        ), arrays.lengths_to_offsets(counts)


@lru_cache(maxsize=1)
def tokenizer_for(definition: str) -> Tokenizer:
    """Build a tokenizer from its JSON definition. The most recent one is cached per process."""
    config = json.loads(definition)
    normalizer, pre_tokenizer, decoder = (
        config[step] or {} for step in ("normalizer", "pre_tokenizer", "decoder")
    )
    if config["model"].get("end_of_word_suffix"):
        tokenizer_cls = _WordEndTokenizer
        steps = (
            normalizer.get("normalizers"),
            pre_tokenizer.get("pretokenizers"),
            decoder,
        )
        has_supported_steps = steps == (_WORD_NORMALIZERS, _WORD_PRE_TOKENIZERS, {})
    else:
        tokenizer_cls = _LosslessTokenizer
        has_standard_pre_tokenizer = (
            _LOSSLESS_PRE_TOKENIZER.items() <= pre_tokenizer.items()
        )
        has_supported_steps = (
            has_standard_pre_tokenizer
            and not normalizer
            and decoder.get("type") == "ByteLevel"
        )
    if not (has_supported_steps and _has_supported_options(config)):
        raise ValueError(
            "Only byte-level BPE is supported, either lossless or lower-casing with word ends"
        )
    return tokenizer_cls(config)


def _has_supported_options(config: dict) -> bool:
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    return (
        not any(config["model"].get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )
