"""Tests for substring deduplication against a reference that indexes every sliding window."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from candlemill.llm import jobs, substrings
from candlemill.llm.substrings import remove_repeated_substrings, find_repeated_spans
from candlemill.llm.suffix_trees import choose_prefixes
from candlemill.llm.text import Words, iter_blocks
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_words,
    read_parquet_rows,
    split_words,
)
from tests.support import values


def reference_substring_dedup(texts, width):
    first_doc_by_window, result = {}, {}
    for doc_id in sorted(texts):
        words, removed_indices = split_words(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + width))
        result[doc_id] = (
            len(words),
            len(removed_indices),
            [w for i, w in enumerate(words) if i not in removed_indices],
        )
    return result


@pytest.mark.parametrize(("group_words", "bits"), [(1_000_000, 32), (400, 8)])
def test_dedup_matches_reference_across_group_and_fingerprint_sizes(
    spark, monkeypatch, group_words, bits
):
    monkeypatch.setattr(substrings, "fingerprint_bits", lambda _: bits)
    rng = random.Random(2)
    texts = {
        i * 10**15: " ".join(generate_words(i, rng.randrange(60), 7))
        for i in range(-30, 30)
    }
    texts |= {i: f"own{i} the same four words w{i % 9} w{i % 11}" for i in range(1, 90)}
    texts |= {
        100: None,
        101: "",
        102: "la " * 9,
        103: "la\t" * 30_000,
        104: "THE same four words",
    }
    result = remove_repeated_substrings(documents(spark, texts.items()), 4, group_words)
    rows_by_id = collect_by_doc_id(result, "n_words", "n_removed", "text")
    actual = {
        doc_id: (n_words, n_removed, split_words(text))
        for doc_id, (n_words, n_removed, text) in rows_by_id.items()
    }
    assert actual == reference_substring_dedup(texts, 4)


def test_spans_are_maximal_and_report_earliest_source(spark):
    passage = " ".join(generate_words(1, 70))
    rows = [
        (3, f"a {passage} b"),
        (5, f"c d {passage}"),
        (9, f"{passage} b"),
        (1, "x " * 200),
    ]
    spans = find_repeated_spans(documents(spark, rows))
    assert values(spans, *spans.columns) == [(5, 2, 70, 3), (9, 0, 71, 3)]


def test_spans_in_edited_excerpts_are_maximal_and_report_earliest_source(spark):
    rng = random.Random(5)
    original_words = generate_words(1, 400)
    words_by_doc = {}
    for doc_id in range(60):
        start = rng.randrange(350)
        words_by_doc[doc_id] = original_words[start : start + rng.randrange(5, 200)]
        for _ in range(rng.randrange(4)):
            words_by_doc[doc_id][
                rng.randrange(len(words_by_doc[doc_id]))
            ] = f"edit{rng.randrange(3)}"
    first_doc_by_window, expected = {}, []
    for doc_id, words in words_by_doc.items():
        windows = (tuple(words[i : i + 13]) for i in range(len(words) - 12))
        source_ids = [
            first_doc_by_window.setdefault(window, doc_id) for window in windows
        ]
        for source_id, run in groupby(range(len(source_ids)), source_ids.__getitem__):
            starts = list(run)
            if source_id < doc_id:
                expected.append((doc_id, starts[0], len(starts) + 12, source_id))
    rows = [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
    spans = find_repeated_spans(documents(spark, rows), 13)
    assert values(spans, *spans.columns) == expected


def test_limits_shuffled_fingerprints_and_suffixes_for_exact_repeat(spark, monkeypatch):
    shared_passage = " ".join(generate_words(0, 2000))
    rows = [(doc_id, " ".join(generate_words(doc_id, 2000))) for doc_id in range(1, 21)]
    rows += [
        (21, f"a b c {shared_passage} d e f"),
        (22, f"u v w {shared_passage} x y z"),
    ]
    real_shared_entries = substrings.shared_entries
    real_maximal_repeats = substrings.maximal_repeats
    shuffle_counts = Counter()

    def spy_shared_entries(texts, entries_fn, *args):
        for block in iter_blocks(texts.toArrow().to_batches()):
            shuffle_counts["fingerprints"] += entries_fn(block).shape[1]
        return real_shared_entries(texts, entries_fn, *args)

    def spy_maximal_repeats(passages, *args):
        shuffle_counts["suffixes"] += sum(
            n_words - 12 for n_words in values(passages, "n_words")
        )
        return real_maximal_repeats(passages, *args)

    monkeypatch.setattr(substrings, "shared_entries", spy_shared_entries)
    monkeypatch.setattr(substrings, "maximal_repeats", spy_maximal_repeats)
    spans = find_repeated_spans(documents(spark, rows), 13)
    assert values(spans, *spans.columns) == [(22, 3, 2000, 21)]
    assert shuffle_counts["fingerprints"] < 44_000 * 0.4
    assert shuffle_counts["suffixes"] < 100


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b c\ty \n"),
        (2, " x\n\na  b c\ty \n"),
        (2, "a b c"),
    ]
    rows += [(None, "a b c"), (3, None), (4, "é a b c", "fr")]
    result = remove_repeated_substrings(
        documents(spark, rows), 3, keep=["lang", "spans", "n_words"]
    )
    assert result.columns == ["doc_id", "text", "n_words", "n_removed", "lang", "spans"]
    assert Counter(row[:5] for row in result.collect()) == Counter(
        [
            (1, "a b c", 3, 0, None),
            (2, " x\n\ny \n", 5, 3, None),
            (2, "a b c", 3, 0, None),
            (None, "a b c", 3, 0, None),
            (3, None, 0, 0, None),
            (4, "é ", 4, 3, "fr"),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_extends_frequent_prefixes_until_partitions_fit_size_limit(spark):
    texts = [
        " ".join(f"of the {word}" for word in generate_words(seed, 20))
        for seed in range(30)
    ]
    passages = spark.createDataFrame(pa.table({"text": texts, "first_doc": range(30)}))
    partitioner = choose_prefixes(passages, depth=6, most_suffixes=25)
    assert list(map(len, partitioner.frequent)) == [2, 1]
    words = Words(pa.array(texts))
    assert (
        max(
            Counter(
                partitioner.descend(words.hashes(), words.windows(6)[0])[0]
            ).values()
        )
        <= 25
    )


def test_sample_corpus_digests_match_reference(spark, sample):
    expected = reference_substring_dedup(
        {row["doc_id"]: row["text"] for row in read_parquet_rows(sample)}, 13
    )
    assert collect_by_doc_id(
        jobs.substring_removals(spark, sample), "n_words", "n_removed", "kept_sha256"
    ) == {
        doc_id: (
            n_words,
            n_removed,
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, (n_words, n_removed, retained_words) in expected.items()
    }
