"""Tests for the BPE merge transducer, tokenizer and decoder."""

import itertools
import json
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bindery.llm import bpe
from bindery.llm.arrays import lengths_to_offsets
from bindery.llm.merges import MergeTransducer, compute_lookahead
from bindery.llm.tokenizer import ID_TYPE, tokenizer_for
from tests.helpers import collect_rows
from tests.llm.documents import EDGE_CASE_TEXTS, create_documents_df, edge_case_corpus


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return tokenizer_for(Path(tokenizer_path).read_text())


def encode(tokenizer, texts):
    return [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in tokenizer.encode(pa.array(texts)).to_pylist()
    ]


def assert_same_ids(tokenizer, library_tokenizer, texts):
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode(tokenizer, texts) == [encoding.ids for encoding in expected]


def merge_in_rank_order(merges, word):
    for left, right, merged_id in merges:
        merged = []
        for symbol in word:
            merged.append(symbol)
            if merged[-2:] == [left, right]:
                merged[-2:] = [merged_id]
        word = merged
    return word


def transduce(merges, words):
    symbols = np.array([symbol for word in words for symbol in word], np.int32)
    tokens, offsets = MergeTransducer(merges).run(
        symbols, lengths_to_offsets(list(map(len, words)))
    )
    return [tokens[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@pytest.mark.parametrize("seed", range(40))
def test_transducer_matches_reference_for_words_longer_than_buffer(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 2 + seed % 12:
        pairs.setdefault(
            (rng.randrange(3 + len(pairs)), rng.randrange(3 + len(pairs))),
            3 + len(pairs),
        )
    merges = [(*pair, merged_id) for pair, merged_id in pairs.items()]
    words = [
        rng.choices(range(3), weights=(5, 2, 1), k=length)
        for length in (0, 1, 7, 900, 2000)
    ]
    assert transduce(merges, words) == [
        merge_in_rank_order(merges, word) for word in words
    ]


def test_lookahead_covers_chain_where_first_token_depends_on_last_symbol():
    merges = [(symbol, symbol + 1, 100 + symbol) for symbol in reversed(range(30))]
    assert compute_lookahead(merges) == (30, 2)
    words = [[99] * shift + list(range(31)) * 9 for shift in range(40)]
    assert transduce(merges, words) == [
        merge_in_rank_order(merges, word) for word in words
    ]


def test_rejects_merge_with_forward_token_reference():
    with pytest.raises(ValueError, match="earlier merges"):
        MergeTransducer([(3, 0, 4), (0, 1, 3)])


def test_encoding_matches_library_across_unicode_scripts(tokenizer, library_tokenizer):
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        f"{char} A{char}b {char}. e{char}"
        for char in chars[:0x3000] + chars[0x3000::37]
    ]
    assert_same_ids(tokenizer, library_tokenizer, texts)


def test_encoding_matches_library_for_long_text_without_whitespace(
    tokenizer, library_tokenizer
):
    rng = random.Random(0)
    texts = [
        "a" * 50_001,
        "=" * 9_999,
        "ha" * 7_000,
        "".join(rng.choices("etaoinshrdluéß語", k=30_000)),
    ]
    assert_same_ids(tokenizer, library_tokenizer, texts)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(max_size=4) | st.sampled_from([*"'stE .1́", "<|endoftext|>", "'re"])
    ).map("".join)
)
def test_encoding_matches_library_for_arbitrary_text(
    tokenizer, library_tokenizer, text
):
    assert_same_ids(tokenizer, library_tokenizer, [text])


def test_decoder_buffers_incomplete_utf8_sequence(tokenizer):
    [ids] = encode(tokenizer, ["Über 𓀀鬱"])
    decoder = tokenizer.decoder(readable=True)
    parts = [decoder.feed(np.array([token])) for token in ids]
    assert "" in parts
    assert "".join(parts) + decoder.finish() == "über 𓀀鬱 "
    assert (decoder.feed(np.array(ids[:-1] + [10**6])) + decoder.finish()).endswith(
        "𓀀�"
    )


def test_encode_then_decode_matches_round_trip(spark, tokenizer_path):
    docs = create_documents_df(spark, [*EDGE_CASE_TEXTS, "Hello, World!"])
    decoded_rows = collect_rows(
        bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path, readable=True)
    )
    assert decoded_rows == collect_rows(
        bpe.round_trip(docs, tokenizer_path, readable=True)
    )
    assert {text: decoded for _, text, _, _, decoded in decoded_rows}[
        "Hello, World!"
    ] == "hello , world ! "


def test_lossless_vocabulary_matches_library_ids_and_round_trips(spark, tokenizer_path):
    path = str(Path(tokenizer_path).with_name("byte_bpe_50k.json"))
    reference = Tokenizer.from_file(path)
    texts = [*edge_case_corpus().values(), " " * 5000 + "-" * 5001]
    results = collect_rows(
        bpe.round_trip(create_documents_df(spark, texts), path).select(
            "text", "ids", "decoded"
        )
    )
    assert len(results) == len(texts)
    for text, ids, decoded in results:
        assert decoded == (text or "")
        assert (
            np.frombuffer(ids, ID_TYPE).tolist()
            == reference.encode(decoded, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_rejects_unsupported_tokenizer_config(spark, tokenizer_path, tmp_path, name):
    config = json.loads(Path(tokenizer_path).with_name(name).read_text())
    (tmp_path / name).write_text(json.dumps(config | {"normalizer": {"type": "NFKD"}}))
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        bpe.encode(create_documents_df(spark, []), str(tmp_path / name))
