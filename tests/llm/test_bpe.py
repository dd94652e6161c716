"""Tests for speculative byte-pair encoding against a reference BPE and the tokenizers library."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import bpe, jobs
from candlemill.llm.merges import MergeTable
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


def reference_bpe_merge(symbols, merges):
    symbols, ranks = list(symbols), {
        (a, b): rank for rank, (a, b, _) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(itertools.pairwise(symbols))
        if pair in ranks
    ]:
        rank, position = min(candidates)
        symbols[position : position + 2] = [merges[rank][2]]
    return symbols


@pytest.mark.parametrize("seed", range(8))
def test_compatibility_and_encoding_on_random_vocabularies(seed):
    rng = random.Random(seed)
    token_symbols = [(0,), (1,)]
    merges = []
    while len(merges) < 25:
        left, right = (rng.randrange(len(token_symbols)) for _ in range(2))
        if (
            merged := token_symbols[left] + token_symbols[right]
        ) not in token_symbols and len(merged) < 7:
            merges.append((left, right, len(token_symbols)))
            token_symbols.append(merged)
    table = MergeTable(np.array(merges), len(token_symbols))

    reachable = [
        token
        for token, symbols in enumerate(token_symbols)
        if reference_bpe_merge(symbols, merges) == [token]
    ]
    pairs = list(itertools.product(reachable, repeat=2))
    assert table.compatible(*np.array(pairs).T).tolist() == [
        reference_bpe_merge(token_symbols[a] + token_symbols[b], merges) == [a, b]
        for a, b in pairs
    ]
    texts = [rng.choices((0, 1), (3, 1), k=length) for length in range(1, 130)]
    tokens, counts = table.encode(
        np.concatenate(texts).astype(np.int32), np.arange(1, 130)
    )
    actual = [ids.tolist() for ids in np.split(tokens, np.cumsum(counts)[:-1])]
    assert actual == [reference_bpe_merge(text, merges) for text in texts]


def test_merges_only_words_with_incompatible_pairs(monkeypatch):
    table = MergeTable(np.array([(1, 2, 3), (0, 1, 4)]), 5)
    merge_calls = []
    original_merge = table.merge
    monkeypatch.setattr(
        table,
        "merge",
        lambda *args: merge_calls.append(args[0].tolist()) or original_merge(*args),
    )
    tokens, _ = table.encode(np.array([0, 1, 0, 0, 1, 2], np.int32), np.array([3, 3]))
    assert tokens.tolist() == [4, 0, 0, 3] and merge_calls == [[0, 1, 2]]


def test_encoding_matches_tokenizers_across_code_points(vocabulary, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, 0x110000, 211),
    ]
    words = split_words(
        " ".join(
            f"a{chr(code_point)}'S{chr(code_point)}1" for code_point in code_points
        )
    )
    expected = library.encode_batch(words, add_special_tokens=False)
    assert vocabulary.encode_words(words).to_pylist() == [
        encoding.ids for encoding in expected
    ]


TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|EndOfText|>",
    "'ll",
    "ΟΔΟΣ",
    "é",
    "\xa0",
    " ",
]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=6), max_size=10).map(
        "".join
    )
)
def test_encoding_matches_tokenizers_on_arbitrary_text(vocabulary, library, text):
    actual = vocabulary.encode_words(split_words(text)).flatten().to_pylist()
    assert actual == library.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_match_tokenizers_on_edge_cases(spark, vocabulary, library):
    long_word = "".join(random.Random(1).choices("abcdefghijklmnop", k=60_000))
    texts = [
        None,
        "",
        " \n",
        "It's 42!",
        "It's 42!",
        "a<|endoftext|>b",
        long_word,
        "so long " * 400_000,
    ]
    encoded_df = bpe.encode(documents(spark, zip([None, *range(7)], texts)), vocabulary)
    actual = collect_by_doc_id(
        bpe.decode(encoded_df, vocabulary, ["doc_id", "ids"]), "ids", "decoded"
    )
    for doc_id, text in zip([None, *range(7)], texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id] == (ids, library.decode(ids, skip_special_tokens=False))


def test_handles_unknown_token_ids_and_empty_input(spark, vocabulary, library):
    df = spark.createDataFrame(
        [(1, None), (2, [320, None, -7, 99_999, 49_407])], "doc_id long, x array<int>"
    )
    decoded_df = bpe.decode(
        with_conflicting_columns(df).withColumn("ids", df.x), vocabulary
    )
    assert collect_by_doc_id(decoded_df, "decoded") == {
        1: "",
        2: library.decode([320, 49_407], False),
    }
    assert bpe.encode(documents(spark, []), vocabulary, with_decoded=True).count() == 0


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_digests_match_tokenizers_on_sample_corpus(spark, sample, library):
    expected = {}
    for row in read_parquet_rows(sample):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected[row["doc_id"]] = len(ids), *(
            hashlib.sha256(t.encode()).hexdigest() for t in texts
        )
    digests_df = jobs.compute_token_digests(spark, sample)
    assert (
        collect_by_doc_id(digests_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
