"""Tests for the line-labelling CRF against enumeration and quality scores against held-out labels."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlemill.llm import jobs
from candlemill.llm.corpus import read
from candlemill.llm.crf import ChainCrf
from candlemill.llm.quality import fit_quality_model, score_quality
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    read_parquet_rows,
    make_documents_table,
)


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_quality_model(
        read(spark, sample, "documents"), read(spark, sample, "labels")
    )


@pytest.fixture(scope="module")
def scores(spark, sample):
    return collect_by_doc_id(
        jobs.score_document_quality(spark, sample), "held_out", "score", "predicted"
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(3)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = np.array([1, 6, 2, 4])
    features = rng.normal(size=(lengths.sum(), 3))
    expected = []
    for emission_scores in np.split(features @ crf.weights, np.cumsum(lengths)[:-1]):
        labels = np.array(list(itertools.product((0, 1), repeat=len(emission_scores))))
        transition_scores = crf.transitions[labels[:, :-1], labels[:, 1:]].sum(axis=1)
        weights = np.exp(labels @ emission_scores + transition_scores)
        expected += list(weights @ labels / weights.sum())
    assert crf.marginals(features, lengths) == pytest.approx(expected)


def test_fitted_crf_outperforms_per_position_baseline():
    rng = np.random.default_rng(4)
    labels = np.cumsum(rng.random(4000) < 0.05) % 2
    features = np.column_stack((labels - 0.5 + rng.normal(size=4000), np.ones(4000)))
    lengths = np.full(50, 40)
    crf = ChainCrf.fit(features[:2000], labels[:2000], lengths)
    crf_accuracy = np.mean(
        (crf.marginals(features[2000:], lengths) > 0.5) == labels[2000:]
    )
    assert crf_accuracy > np.mean((features[2000:, 0] > 0) == labels[2000:]) + 0.1


def test_classifies_held_out_documents_accurately(sample, scores):
    assert len(scores) == len(read_parquet_rows(sample))
    held_out_rows = [
        row for row in read_parquet_rows(sample, "labels") if scores[row["doc_id"]][0]
    ]
    for label in (0, 1):
        is_correct = [
            scores[row["doc_id"]][2] == label
            for row in held_out_rows
            if row["quality"] == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, sample, scores, tmp_path
):
    labels = [
        {**row, "quality": 1 - row["quality"]} if scores[row["doc_id"]][0] else row
        for row in read_parquet_rows(sample, "labels")
    ]
    texts = [
        (row["doc_id"], row["text"]) for row in reversed(read_parquet_rows(sample))
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(make_documents_table(texts), tmp_path / "documents.parquet")
    rescored_df = jobs.score_document_quality(spark, str(tmp_path))
    assert collect_by_doc_id(rescored_df, "held_out", "score", "predicted") == scores


def test_partially_corrupted_document_score_is_weighted_by_line_length(
    spark, sample, scores, model
):
    text = next(
        row["text"]
        for row in read_parquet_rows(sample)
        if scores[row["doc_id"]][1] > 0.99
    )
    clean_line = max(text.split("\n"), key=len)
    # Deliberately corrupted for this test.
    corrupted_line = " ".join(f"{word}$$$" for word in clean_line.split())
    lines = [clean_line] * 5 + [corrupted_line] * 5
    row = score_quality(documents(spark, [(1, "\n".join(lines))]), model).first()
    assert [round(score) for score in row.line_scores] == [1] * 5 + [0] * 5
    lengths = [len(line.replace(" ", "").encode()) for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_all_edge_case_rows(spark, model):
    long_text = "A line of a very long text.\n" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (None, "Word."),
        (4, long_text),
        (5, "Word."),
        (5, "Word."),
    ]
    result = score_quality(documents(spark, rows), model, keep=["doc_id", "score"])
    assert result.columns == ["doc_id", "score", "line_scores"]
    actual = [row.score for row in result.select("score").collect()]
    assert actual[:3] == [0, 0, 0] and actual[3] == actual[5] == actual[6]
    assert all(0 <= score <= 1 for score in actual)


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = documents(spark, [(1, "One.\nTwo."), (2, "Three.")])
    labels = spark.createDataFrame(
        [(1, None), (None, 1), (9, 0)], "doc_id long, quality int"
    )
    model = fit_quality_model(docs, labels)
    assert collect_by_doc_id(score_quality(docs, model), "score") == {1: 0.5, 2: 0.5}
    assert score_quality(documents(spark, []), model).count() == 0
