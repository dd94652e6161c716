"""Tests for top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from candlemill.llm import jobs
from candlemill.llm.search import quantize, top_inner_products
from tests.llm.support import read_parquet_rows, with_conflicting_columns
from tests.support import values

COLUMNS = ("query_id", "rank", "vec_id", "score")


def reference_search(items, queries, k, exclude_self=True):
    results = []
    for query_id, query_vector in sorted(queries.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query_vector, vector))
            for vec_id, vector in items.items()
        }
        scores = {
            vec_id: max(min(score, 2**63 - 1), 1 - 2**63)
            for vec_id, score in scores.items()
        }
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in scores.items()
            if vec_id != query_id or not exclude_self
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    )


def test_handles_varying_norms_ties_and_skew_across_blocks(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 12)) * 0.7 ** np.arange(12)
    matrix *= rng.lognormal(3, 1, (3000, 1))
    matrix[::3] = matrix[0]
    items = dict(enumerate(matrix.astype(int).tolist()))
    queries = {vec_id: items[vec_id] for vec_id in range(0, 3000, 20)} | {
        5000: [0] * 12,
        5001: [1] * 20,
    }
    result = top_inner_products(
        make_vectors_df(spark, items.items()),
        make_vectors_df(spark, queries.items()),
        7,
        block_values=1200,
    )
    assert values(result, *COLUMNS) == reference_search(items, queries, 7)


@pytest.mark.parametrize("exclude", [True, False])
def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark, exclude):
    valid_vectors = {
        1: [2**31, 1],
        2: [2**31, 2],
        3: [2**31, 3],
        4: [],
        5: [-3],
        6: [0, 0, 9],
    }
    valid_vectors |= {9: [2**40], 10: [-(2**50), 2**50], 11: [2**50, 2**50 + 1]}
    invalid_rows = [(7, None), (8, [1, None]), (None, [1, 1]), (5, [-3]), (5, [4])]
    vectors_df = make_vectors_df(spark, [*valid_vectors.items(), *invalid_rows])
    k = 10 if exclude else 2
    result = top_inner_products(vectors_df, vectors_df, k, exclude)
    assert values(result, *COLUMNS) == reference_search(
        valid_vectors, valid_vectors, k, exclude
    )


def test_empty_items_or_queries_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(empty_df, vectors_df).count()
        == top_inner_products(vectors_df, empty_df).count()
        == 0
    )


def test_quantize_floors_and_nulls_non_finite_or_overflowing_values(spark):
    row = [[0.5, -0.0001, math.nan, -math.inf, None, 3e38]]
    df = spark.createDataFrame([row], "v array<float>")
    assert df.select(quantize("v")).first()[0] == [512, -1, None, None, None, None]


def test_sample_nearest_neighbours_match_reference(spark, sample):
    rows = read_parquet_rows(sample, "embeddings")
    items = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    queries = {vec_id: vector for vec_id, vector in items.items() if vec_id % 100 == 0}
    result = jobs.nearest_embeddings(spark, sample)
    assert values(result, *COLUMNS) == reference_search(items, queries, 10)
