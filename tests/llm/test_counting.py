"""Tests for word splitting, packet serialization and corpus-wide counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm import counting, packets
from candlemill.llm.components import connected_components
from candlemill.llm.corpus import with_doc_key, sparse_join, with_membership
from candlemill.llm.jaccard import _compute_prefixes
from candlemill.llm.text import Words, iter_blocks
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    lowercase_ascii,
    generate_words,
    split_words,
)
from tests.support import override_spark_conf, values


@given(
    st.lists(
        st.none() | st.text("aAZ[@é\x00\x1c\x85 \t\n\x0b\r", max_size=40), min_size=1
    )
)
def test_words_and_hashes_match_reference(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], fold_case=True)
    expected = [
        word.encode() for text in texts for word in split_words(lowercase_ascii(text))
    ]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 3)))
def test_packets_round_trip(rows):
    records = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(packets.unpack(packets.pack(records)), records)


def test_iter_blocks_does_not_split_rows():
    texts = ["a" * 5000, None, *["b"] * 5000, "c" * 100_000, ""]
    blocks = list(iter_blocks([pa.record_batch({"text": texts})], size=4096))
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
    assert max(map(len, blocks)) <= 2048


def test_counts_are_correct_with_multistage_shuffle_and_skewed_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(packets, "FAN_BITS", 3)
    monkeypatch.setattr(counting, "ENTRIES_PER_BUCKET", 40)
    word_sets = [{"everywhere", *generate_words(seed, 12, 900)} for seed in range(300)]
    doc_freq = Counter(word for words in word_sets for word in words)
    docs = documents(spark, enumerate(map(" ".join, word_sets))).select(
        "doc_id", "text"
    )
    prefixes_df = _compute_prefixes(docs, 1, 1)
    assert values(prefixes_df, "doc_id", "size", "commonness") == [
        (
            doc_id,
            len(words),
            sum(doc_freq[word] for word in words if doc_freq[word] > 1) / len(words),
        )
        for doc_id, words in enumerate(word_sets)
    ]


def test_doc_key_is_assigned_to_one_row_per_id(spark):
    rows = [(1, "a"), (1, "a"), (2, "c"), (2, "b"), (None, "d"), (None, "d"), (3, None)]
    actual = Counter(map(tuple, with_doc_key(documents(spark, rows)).collect()))
    unique_rows = [(1, 1, "a"), (2, 2, "b"), (None, 2, "c"), (3, 3, None)]
    assert actual == Counter([*unique_rows, (None, None, "d"), (None, None, "d")])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sparse_join_matches_regular_join(spark, how):
    large_df = spark.range(5000).select(
        F.nullif(F.col("id") % 3000, F.lit(7)).alias("key"), "id"
    )
    small_df = spark.range(0, 4000, 7).select(
        F.col("id").alias("key"), F.lit("partner").alias("note")
    )
    assert Counter(sparse_join(large_df, small_df, ["key"], how).collect()) == Counter(
        large_df.join(small_df, "key", how).collect()
    )


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_membership_is_exact_with_and_without_broadcast(spark, limit):
    ids = [None, -65, -64, -1, 0, 63, 64, 127, 2**62]
    members_df = documents(
        spark, [(doc_id,) for doc_id in (None, -64, -1, 63, 63, 2**62, 5)]
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        docs = documents(spark, zip(ids)).select("doc_id", "text")
        actual = collect_by_doc_id(
            with_membership(docs, members_df, "chosen"), "chosen"
        )
    assert actual == {doc_id: doc_id in (-64, -1, 63, 2**62) for doc_id in ids}


def test_connected_components_on_permuted_path_star_and_self_loop(spark):
    path = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (-5, -5),
        (71, 70),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 400), 999], 100),
        71: 70,
    }
