"""Tests for cross-entropy difference against two reference trigram models and held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm import jobs, vocabulary
from candlemill.llm.cross_entropy import cross_entropy_difference
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    lowercase_ascii,
    generate_words,
    read_parquet_rows,
    split_words,
)


def reference_losses(texts, target, vocabulary_size, prior):
    doc_words = {
        doc_id: split_words(lowercase_ascii(text)) for doc_id, text in texts.items()
    }
    doc_freq = Counter(word for words in doc_words.values() for word in set(words))
    target_counts = Counter(
        word for doc_id in target for word in doc_words[doc_id] if doc_freq[word] > 1
    )
    count_cutoff = max(
        [1, *sorted(target_counts.values(), reverse=True)[vocabulary_size:]]
    )
    vocab = {word for word, count in target_counts.items() if count > count_cutoff}
    trigrams = {}
    for doc_id, words in doc_words.items():
        tokens = [
            "<s>",
            "<s>",
            *(word if word in vocab else "<unk>" for word in words),
            "</s>",
        ]
        trigrams[doc_id] = list(zip(tokens, tokens[1:], tokens[2:]))

    def compute_loss(doc_id, train_ids):
        train_grams = [gram for train_id in train_ids for gram in trigrams[train_id]]
        other_grams = [
            gram
            for train_id in train_ids
            if train_id != doc_id
            for gram in trigrams[train_id]
        ]
        num_target_tokens = sum(len(trigrams[target_id]) for target_id in target)
        scale = num_target_tokens / len(train_grams)
        bits = 0
        unigram_counts = Counter(g[2] for g in train_grams)
        bigram_contexts = Counter(g[1] for g in train_grams)
        bigram_counts = Counter(g[1:] for g in other_grams)
        trigram_contexts = Counter(g[:2] for g in other_grams)
        trigram_counts = Counter(other_grams)
        for u, v, w in trigrams[doc_id]:
            p = (unigram_counts[w] * scale + 1) / (num_target_tokens + len(vocab) + 2)
            p = (bigram_counts[v, w] * scale + prior * p) / (
                bigram_contexts[v] * scale + prior
            )
            bits -= math.log2(
                (trigram_counts[u, v, w] * scale + prior * p)
                / (trigram_contexts[u, v] * scale + prior)
            )
        return bits / len(trigrams[doc_id])

    return {
        doc_id: (
            len(trigrams[doc_id]),
            compute_loss(doc_id, target),
            compute_loss(doc_id, texts),
        )
        for doc_id in texts
    }


def test_losses_match_reference_models(spark):
    texts = {
        doc_id: " ".join(generate_words(doc_id, 40, 8 if doc_id < 10 else 30))
        for doc_id in range(30)
    }
    texts |= {
        30: None,
        31: "",
        32: texts[3].upper(),
        33: "w1 w2 " * 10_000,
        -4: "unheard of",
    }
    rows = [*texts.items(), (5, texts[5]), (None, "w1 w2")]
    docs = documents(spark, rows).withColumn(
        "is_target", F.when(F.col("doc_id") < 10, True)
    )
    scores_df = cross_entropy_difference(docs, vocabulary_size=6, prior=3.0)
    actual = collect_by_doc_id(
        scores_df, "n_tokens", "target_loss", "background_loss", "score"
    )
    assert actual.pop(None) == (None,) * 4
    expected = reference_losses(
        texts, [doc_id for doc_id in texts if doc_id < 10], 6, 3.0
    )
    assert actual == {
        doc_id: pytest.approx(
            (num_tokens, target, background, target - background), abs=1e-6
        )
        for doc_id, (num_tokens, target, background) in expected.items()
    }


def test_large_vocabulary_preserves_all_word_counts(spark):
    words = [f"w{i}" for i in range(140_000)]
    texts = {1: " ".join(words), 2: " ".join(words[::-1]), 3: "w7 w8 w9", 4: "x7 x8 x9"}
    docs = documents(spark, texts.items()).withColumn("is_target", F.col("doc_id") < 3)
    actual = collect_by_doc_id(
        cross_entropy_difference(docs), "n_tokens", "target_loss", "background_loss"
    )
    expected = reference_losses(texts, [1, 2], len(words), 500.0)
    assert actual == {
        doc_id: pytest.approx(losses, abs=1e-6) for doc_id, losses in expected.items()
    }
    assert actual[3] != actual[4]


def test_high_quality_documents_score_lower_than_low_quality(spark, sample):
    scores = collect_by_doc_id(jobs.score_target_similarity(spark, sample), "score")
    assert len(scores) == len(read_parquet_rows(sample))
    labels = read_parquet_rows(sample, "labels")
    # High-quality but toxic documents are excluded from the target set, as are low-quality ones.
    high_quality_scores = np.array(
        [scores[row["doc_id"]] for row in labels if row["quality"] and row["toxic"]]
    )
    low_quality_scores = np.array(
        [scores[row["doc_id"]] for row in labels if not row["quality"]]
    )
    assert np.mean(high_quality_scores[:, None] < low_quality_scores) > 0.85


def test_handles_empty_target_set_and_empty_input(spark):
    docs = documents(spark, [(1, "a b a"), (2, "a b")]).withColumn(
        "is_target", F.lit(False)
    )
    assert collect_by_doc_id(cross_entropy_difference(docs), "score") == {1: 0, 2: 0}
    assert cross_entropy_difference(docs.limit(0)).count() == 0


def test_word_lookups_are_materialized_before_text_shuffle(spark, monkeypatch):
    original_settle, plans = vocabulary.settle, {}

    def capture_plan(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return original_settle(df, label)

    monkeypatch.setattr(vocabulary, "settle", capture_plan)
    docs = documents(spark, [(1, "a b a"), (2, "a b")]).withColumn(
        "is_target", F.lit(True)
    )
    corpus = vocabulary.encode_corpus(docs.select("doc_id", "text", "is_target"))
    texts = collect_by_doc_id(corpus.texts, "text")
    word_ids = {
        doc_id: np.frombuffer(text, corpus.dtype).tolist()
        for doc_id, text in texts.items()
    }
    assert word_ids == {1: [4, 5, 4], 2: [4, 5]}
    assert plans["word-ids"].count("Join") == 1
