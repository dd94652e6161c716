"""Tests for content-defined line chunking and deduplication against a sequential reference."""

import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from candlemill.llm import jobs
from candlemill.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    capture_executed_plans,
    generate_words,
    read_parquet_rows,
    split_words,
)


def reference_chunks(lines, window, radius):
    line_hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        window_hash = 0
        for lag in range(min(window, i + 1)):
            window_hash ^= (
                line_hashes[i - lag] << lag | line_hashes[i - lag] >> 64 - lag
            ) % 2**64
        rolling_hashes.append(window_hash - (window_hash >> 63 << 64))
    boundaries = [
        i + 1
        for i in range(radius, len(lines) - radius - 1)
        if rolling_hashes[i] < min(rolling_hashes[i - radius : i])
        and rolling_hashes[i] <= min(rolling_hashes[i + 1 : i + radius + 1])
    ]
    return [
        tuple(lines[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def reference_windows(lines):
    nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
    spans = [
        (first, last + 1) for first, last in zip(nonblank_indices, nonblank_indices[1:])
    ]
    return spans and [(0, spans[0][1]), *spans, (spans[-1][0], len(lines))]


def reference_line_dedup(texts, window=2, radius=1):
    chunk_ends, window_ends, result = {}, {}, {}
    for doc_id in sorted(texts):
        lines, removed_indices = (texts[doc_id] or "").split("\n"), set()
        boundaries = accumulate(
            map(len, reference_chunks(lines, window, radius)), initial=0
        )
        for first_seen_ends, spans in (
            (chunk_ends, pairwise(boundaries)),
            (window_ends, reference_windows(lines)),
        ):
            for start, end in spans:
                span_lines = tuple(lines[start:end])
                is_duplicate = first_seen_ends.setdefault(
                    span_lines, (doc_id, end)
                ) <= (doc_id, start)
                if (
                    is_duplicate
                    and sum(bool(split_words(line)) for line in span_lines) >= 2
                ):
                    removed_indices.update(range(start, end))
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        result[doc_id] = texts[doc_id] and "\n".join(retained_lines), len(
            removed_indices
        )
    return result


@pytest.mark.parametrize(("window", "radius"), [(2, 1), (3, 2)])
def test_chunk_dedup_matches_reference(spark, window, radius):
    rng = random.Random(1)
    line_pool = ["", " ", "one", "One", "one\r", "two é"]
    texts = {
        doc_id: "\n".join(rng.choices(line_pool, k=doc_id % 30))
        for doc_id in range(120)
    }
    texts |= {200 + i: "header\nfooter" for i in range(300)}
    texts |= {
        -1: None,
        -2: "\n".join(generate_words(1, 60_000, 40)),
        -3: "same\n" * 50,
        -4: "\n\n\n",
    }
    result = remove_repeated_chunks(documents(spark, texts.items()), window, radius)
    assert collect_by_doc_id(result, "text", "n_removed_lines") == reference_line_dedup(
        texts, window, radius
    )


def test_fully_removes_repeated_passages_and_runs_regardless_of_context(spark):
    texts = {
        -3: "\n".join(["same"] * 181),
        -2: "\n\na\n\nb\n\nc\n\n",
        -1: "\n\na\n\nb\n\nc\n\n",
    }
    expected = {-3: ("same\nsame", 1), -2: (texts[-2], 0), -1: ("", 1)}
    for doc_id in range(0, 80, 2):
        passage = ("\n" if doc_id % 4 else "\n\n").join(
            generate_words(doc_id, 2 + doc_id % 7, 10**9)
        )
        texts |= {i: f"top {i}\n{passage}\nend {i}" for i in (doc_id, doc_id + 1)}
        expected |= {
            doc_id: (texts[doc_id], 0),
            doc_id + 1: (f"top {doc_id + 1}\nend {doc_id + 1}", 1),
        }
    result = remove_repeated_chunks(documents(spark, texts.items()))
    assert collect_by_doc_id(result, "text", "n_removed_chunks") == expected


def test_chunk_boundaries_are_shift_resistant(spark):
    passage = generate_words(2, 60, 10**9)
    rows = [
        (shift, "\n".join([*generate_words(10 + shift, shift), *passage]))
        for shift in range(8)
    ]
    chunk_counts = (
        split_line_chunks(documents(spark, rows)).groupBy("chunk", "n_lines").count()
    )
    assert chunk_counts.where("count = 8").agg(F.sum("n_lines")).first()[0] >= 52
    assert chunk_counts.agg(F.min("n_lines")).first()[0] == 2


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: F.lit(1) if str(cols) == "('chunk',)" else xxhash64(*cols),
    )
    result = remove_repeated_chunks(
        documents(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nb")])
    )
    assert collect_by_doc_id(result, "text") == {1: "a\nb", 2: "a\nB", 3: ""}


def test_handles_duplicate_rows_nulls_and_empty_input(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "a\nb"), (2, "a\nb"), (3, ""), (4, None)]
    result = remove_repeated_chunks(documents(spark, rows), keep=["lines", "n_lines"])
    assert Counter(map(tuple, result.collect())) == Counter(
        [
            (1, "a\nb", 2, 0, 0, "clash"),
            (None, "a\nb", 2, 0, 0, "clash"),
            (2, "", 2, 2, 1, "clash"),
            (3, "", 0, 0, 0, "clash"),
            (4, None, 0, 0, 0, "clash"),
        ]
    )
    assert remove_repeated_chunks(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_without_python_udfs(spark, sample):
    actual = {}
    plans = capture_executed_plans(
        spark,
        lambda: actual.update(
            collect_by_doc_id(
                jobs.deduplicate_lines(spark, sample), "text", "n_removed_lines"
            )
        ),
    )
    assert actual == reference_line_dedup(
        {row["doc_id"]: row["text"] for row in read_parquet_rows(sample)}
    )
    assert "Generate" in plans and not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|RDD", plans
    )
