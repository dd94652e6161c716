"""Tests for resolving duplicate document IDs without shuffling the rest of the corpus."""

from collections import Counter

import pytest

from candlemill.llm.corpus import with_doc_key
from tests.llm.support import CONFLICTING_COLUMNS, documents
from tests.support import override_spark_conf, count_shuffled_rows


def test_duplicate_id_does_not_shuffle_other_documents(spark):
    docs = documents(spark, [*((n, f"text {n}") for n in range(5000)), (7, "another")])
    # Duplicate detection shuffles each ID twice; shuffling the text would add a third row per ID.
    assert count_shuffled_rows(spark, lambda: with_doc_key(docs)) < 2 * 5000 + 100


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_assigns_doc_key_to_min_text_with_skewed_ids(spark, broadcast_limit):
    unique_rows = [(n, f"text {n}") for n in range(10, 610)]
    skewed_rows = [(-1, f"rival {n:03}") for n in range(300)]
    edge_cases = [(2, None), (2, ""), (None, "no id"), (None, "no id")]
    docs = documents(
        spark,
        [
            *unique_rows,
            *skewed_rows,
            *edge_cases,
            skewed_rows[0],
            skewed_rows[1],
            edge_cases[0],
        ],
    )
    with override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = with_doc_key(docs, CONFLICTING_COLUMNS).collect()
    keyed_rows = {*unique_rows, skewed_rows[0], edge_cases[0]}
    expected = [
        (row[0] if row in keyed_rows else None, *row)
        for row in unique_rows + skewed_rows + edge_cases
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert {value for row in actual for value in row[3:]} == {"clash"}
