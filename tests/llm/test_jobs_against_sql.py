"""Tests for corpus jobs against their SQL equivalents, with injected nulls and shuffle loss."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlemill.llm import jobs
from candlemill.statements import load_statement
from tests.llm.support import read_parquet_rows, make_documents_table
from tests.support import assert_same_rows, simulate_shuffle_loss, run_sql


@pytest.fixture(scope="module")
def corpus(small_sample, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(small_sample)}
    texts |= {
        3: None,
        4: None,
        5: "",
        6: "Two words",
        7: "two  WORDS",
        8: texts[9].upper(),
    }
    pq.write_table(
        make_documents_table(texts.items()), corpus_dir / "documents.parquet"
    )
    vectors = read_parquet_rows(small_sample, "embeddings")
    vectors[100]["embedding"] = None
    vectors[200]["embedding"][5] = None
    vectors[1]["embedding"][0] = math.inf
    pq.write_table(pa.Table.from_pylist(vectors), corpus_dir / "embeddings.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name", ["exact_duplicates", "near_duplicate_components"])
def test_job_matches_sql(spark, corpus, name):
    assert_same_rows(
        getattr(jobs, name)(spark, corpus), run_sql(corpus, load_statement(name))
    )


@pytest.mark.parametrize("name", ["nearest_embeddings", "substring_removals"])
def test_job_matches_sql_after_shuffle_loss(spark, corpus, name):
    with simulate_shuffle_loss(spark) as shuffle_losses:
        result = getattr(jobs, name)(spark, corpus).toArrow()
    assert_same_rows(result, run_sql(corpus, load_statement(name)))
    assert shuffle_losses
