"""Test the BPE encoder against the tokenizers library and a naive reference implementation."""

import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedwell.llm import bpe, queries
from feedwell.llm.corpus import VOCABULARY_FILE, load_default_vocabulary
from tests.llm.corpora import EDGE_CASE_DOCS, column, create_corpus_df, prose, sha256
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    *" \n\t'.1aé中😀\x00\x1c\x85\xa0\u2003",
    " ",
    "s",
    "ll",
    "the",
    "<|",
    "<|endoftext|>",
]
tricky_text = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(tricky_text | st.text(), min_size=1, max_size=10))
def test_encoding_matches_tokenizers_library(library, vocabulary, texts):
    expected = [
        pack_token_ids(library.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert vocabulary.encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_naive_bpe_on_random_merge_tables(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    ids = {token: n for n, token in enumerate({*tokens, *ByteLevel.alphabet()})}
    encoder = bpe.Vocabulary.of(ids, merges, {}).encoder
    for length in range(1, 60):
        parts = rng.choices("ab", k=length)
        while candidates := [
            (merges.index(p), pos)
            for pos, p in enumerate(pairwise(parts))
            if p in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        assert encoder.tokens("".join(parts)) == [ids[part] for part in parts]


def test_vocabulary_without_merges_yields_single_byte_tokens():
    ids = {char: n for n, char in enumerate(ByteLevel.alphabet())}
    assert bpe.Vocabulary.of(ids, [], {}).encoder.tokens("aab") == [
        ids["a"],
        ids["a"],
        ids["b"],
    ]


def test_cache_eviction_does_not_change_token_ids(library, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 20)
    monkeypatch.setattr(bpe, "_REMEMBERED_PAIRS", 20)
    for text in (prose(n, lang=lang) for n, lang in enumerate(["aa", "bb"] * 5)):
        expected = pack_token_ids(library.encode(text, add_special_tokens=False).ids)
        assert vocabulary.encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_token_digests_match_tokenizers_library_on_edge_cases(
    spark, odd_corpus, library
):
    expected = []
    for doc_id, text, _ in EDGE_CASE_DOCS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(decoded))
        )
    assert_same_rows(queries.token_digests(spark, odd_corpus), expected)


@pytest.mark.parametrize("is_packed", [False, True])
def test_encode_decode_round_trip(spark, vocabulary, is_packed):
    encoded = bpe.encode(
        create_corpus_df(spark, ["né 😀<|endoftext|>", "", None]), vocabulary, is_packed
    )
    assert column(bpe.decode(encoded, vocabulary), "decoded") == [
        "né 😀<|endoftext|>",
        "",
        "",
    ]


def test_decoding_invalid_ids_matches_tokenizers_library(spark, vocabulary, library):
    malformed_ids = [*library.encode("a😀").ids[:-1], 999_999, 64]
    df = create_corpus_df(spark, [""] * 3, ids=[malformed_ids, [None, -1, 64], None])
    assert column(bpe.decode(df, vocabulary), "decoded") == [
        library.decode(malformed_ids),
        "a",
        "",
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
