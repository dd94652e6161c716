"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import jaccard, jobs
from candlemill.llm.jaccard import drop_near_duplicates, jaccard_join
from candlemill.llm.shingles import (
    bitmap_signatures,
    symmetric_difference_sizes,
    shingle_sets,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    lowercase_ascii,
    generate_words,
    read_parquet_rows,
    split_words,
)


def reference_shingles(text, width):
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_similarity_join(texts, width, threshold_pct):
    sets = {doc_id: reference_shingles(text, width) for doc_id, text in texts.items()}
    components, link_counts = {doc_id: {doc_id} for doc_id in sets}, Counter()
    for (a, left), (b, right) in itertools.combinations(sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                link_counts.update((a, b))
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    return {
        doc_id: (len(sets[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in sets
    }


def make_near_duplicate_corpus():
    """Build a corpus of near-duplicate clusters, a transitive chain, threshold ties and edge cases."""
    rng, texts = random.Random(5), []
    for seed, n_copies, max_edits in ((1, 70, 2), (2, 40, 4), (3, 3, 1)):
        for _ in range(n_copies):
            words = generate_words(seed, 60 + rng.randrange(6))
            for _ in range(rng.randrange(max_edits + 1)):
                words[rng.randrange(60)] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    texts += [
        " ".join(generate_words(4, 400)[step : 50 + 6 * step]) for step in range(25)
    ]
    texts += [" ".join(generate_words(5, n_words)) for n_words in (17, 21)]
    texts += [" ".join(generate_words(6, n_words)) for n_words in (17, 22)]
    texts += [" ".join(generate_words(seed, rng.randrange(9), 3)) for seed in range(40)]
    texts += [" ".join(generate_words(7, n_words)) for n_words in (30_000, 33_000)]
    texts += [None, "", " \n", "Alone", "ALONE\t", "É", "é"]
    doc_ids = rng.sample(range(-1000, 1000), len(texts))
    return dict(zip(doc_ids, texts))


@settings(deadline=None)
@given(st.lists(st.text("abAB  ", max_size=40), min_size=2, max_size=7))
def test_signature_hamming_distance_never_exceeds_symmetric_difference(texts):
    sets = [reference_shingles(text, 2) for text in texts]
    shingles, sizes = shingle_sets(pa.array(texts), 2)
    left, right = np.triu_indices(len(texts), 1)
    diff_sizes = symmetric_difference_sizes(shingles, sizes, left, right)
    assert diff_sizes.tolist() == [len(sets[a] ^ sets[b]) for a, b in zip(left, right)]
    signatures = bitmap_signatures(shingles, sizes, 1)[:, 0]
    assert (np.bitwise_count(signatures[left] ^ signatures[right]) <= diff_sizes).all()


def test_components_and_link_counts_match_reference(spark):
    texts = make_near_duplicate_corpus()
    result = jaccard_join(documents(spark, [*texts.items(), (None, "Alone")]), 2, 0.8)
    actual = collect_by_doc_id(result, "n_shingles", "component_id", "n_links")
    assert actual == reference_similarity_join(texts, 2, 80) | {
        None: (None, None, None)
    }


@pytest.mark.parametrize("count_links", [True, False])
def test_handles_groups_larger_than_one_tile(spark, monkeypatch, count_links):
    monkeypatch.setattr(jaccard, "SLICE_MEMBERS", 8)
    monkeypatch.setattr(jaccard, "RARE_USES", 5)
    texts = make_near_duplicate_corpus()
    result = jaccard_join(documents(spark, texts.items()), 2, 0.8, count_links)
    expected = {
        doc_id: row[: 2 + count_links]
        for doc_id, row in reference_similarity_join(texts, 2, 80).items()
    }
    assert collect_by_doc_id(result, *result.columns[1:]) == expected


def test_keeps_one_document_per_component(spark):
    text = " ".join(generate_words(1, 100))
    rows = [
        (2, text, "en"),
        (2, text, "en"),
        (3, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), keep=["lang", "component_id"]
    )
    assert collect_by_doc_id(deduped_df, "lang", "component_id") == {
        2: ("en", "clash"),
        **dict.fromkeys((4, 5, None), (None, "clash")),
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_sample_corpus_components_match_reference(spark, sample):
    expected = reference_similarity_join(
        {row["doc_id"]: row["text"] for row in read_parquet_rows(sample)}, 4, 85
    )
    actual = collect_by_doc_id(
        jobs.near_duplicate_components(spark, sample), "n_shingles", "component_id"
    )
    assert actual == {doc_id: row[:2] for doc_id, row in expected.items()}
