"""Tests for each stage of the corpus pipeline, including edge cases and empty input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from candlemill.llm.corpus import DOCUMENT_COLUMNS, settle
from tests.llm.support import (
    documents,
    read_parquet_rows,
    make_documents_table,
    with_conflicting_columns,
    split_words,
)

ORIGINAL, COPY, NEAR_COPY, FOREIGN, DIGITS, NULL, LONG = range(1000, 1007)


@pytest.fixture(scope="module")
def stages(spark, small_sample):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rows = [tuple(row.values()) for row in read_parquet_rows(small_sample)]
    english_words = [
        w for row in rows if row[2] == "en" for w in split_words(row[1]) if w.isalpha()
    ][::-1]
    text = "\n".join(
        " ".join(english_words[start : start + 40]) for start in range(0, 400, 40)
    )
    rows += [
        (ORIGINAL, text),
        (ORIGINAL, text),
        (COPY, text, "en", "src0"),
        (NEAR_COPY, text.replace("\n", " ") + " the end", "en", "src1"),
        (FOREIGN, "ξένο κείμενο χωρίς γνωστή γλώσσα"),
        (DIGITS, "12 34 !!"),
        (NULL, None, "en", "src0"),
        (LONG, " ".join(english_words[1::2] * 10), "en", "src2"),
        (None, " ".join(english_words[::7][:200])),
    ]
    docs = documents(spark, rows)
    rows_by_stage = {"input": docs.select(*DOCUMENT_COLUMNS).collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, with_conflicting_columns(docs), small_sample), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_intermediate_stages_preserve_document_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert tuple(stages[name][0].asDict()) == DOCUMENT_COLUMNS
    assert all(
        row.n_chars == len(row.text)
        for row in stages["line_dedup"] + stages["mix_sources"]
    )


def test_language_filter_drops_only_unidentified_documents(stages):
    dropped_ids = ids(stages["input"]) - ids(stages["language_id"])
    assert {FOREIGN, DIGITS, NULL} <= set(dropped_ids) and len(dropped_ids) <= 5
    assert {row.lang for row in stages["language_id"] if row.doc_id == ORIGINAL} == {
        "en"
    }


def test_dedup_removes_duplicates_and_preserves_original(stages):
    assert [
        ids(stages["line_dedup"])[doc_id] for doc_id in (ORIGINAL, COPY, NEAR_COPY)
    ] == [1, 0, 1]
    assert [
        ids(stages["jaccard_dedup"])[doc_id] for doc_id in (ORIGINAL, NEAR_COPY, None)
    ] == [1, 0, 1]
    texts = {
        row.text
        for row in stages["input"] + stages["jaccard_dedup"]
        if row.doc_id == ORIGINAL
    }
    assert len(texts) == 1


def test_mix_upsamples_words_by_50_percent_and_is_fully_encoded(stages):
    n_input_words = sum(
        len(split_words(row.text))
        for row in stages["jaccard_dedup"]
        if row.doc_id is not None
    )
    n_mixed_words = sum(len(split_words(row.text)) for row in stages["mix_sources"])
    assert n_mixed_words == pytest.approx(1.5 * n_input_words, abs=11)
    assert ids(stages["bpe_encode"]) == ids(stages["mix_sources"])
    assert all(row.n_tokens == len(row.ids) > 0 for row in stages["bpe_encode"])


def test_language_filter_keeps_texts_with_letters_in_unlabelled_corpus(spark):
    docs = documents(spark, [(1, "words"), (2, "123"), (3, None)])
    assert ids(corpus_pipeline.filter_languages(spark, docs, "").collect()) == {1: 1}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
