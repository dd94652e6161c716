"""Tests for streaming exact deduplication against an in-memory reference implementation."""

import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candlemill.llm import jobs
from candlemill.llm.exact_dedup import Deduplicator, deduplicate
from candlemill.sources.warehouse import Transaction
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    lowercase_ascii,
    read_parquet_rows,
    make_documents_table,
)

OUTCOME_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_outcomes(rows, select_keep_id):
    ids_by_text = defaultdict(list)
    outcomes = Counter()
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for doc_ids in ids_by_text.values():
        keep_id = select_keep_id(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        outcomes.update(
            (doc_id, keep_id, len(doc_ids), i == doc_ids.index(keep_id))
            for i, doc_id in enumerate(doc_ids)
        )
    return outcomes


def collect_outcomes(decisions_df):
    return Counter(map(tuple, decisions_df.select(*OUTCOME_COLUMNS).collect()))


def write_documents(path, rows):
    table = make_documents_table(rows)
    for name in [*CONFLICTING_COLUMNS, "_metadata"]:
        table = table.append_column(name, pa.array(["clash"] * len(table), pa.string()))
    path.parent.mkdir(exist_ok=True)
    pq.write_table(table, path, row_group_size=50)


def test_matches_reference_on_sample_corpus_with_edge_cases(spark, sample, tmp_path):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(sample)]
    long_text = "x" * 3_000_000
    edge_cases = [
        None,
        "",
        " ",
        "Élan Vital",
        "Élan vital",
        "élan vital",
        "K",
        "K",
        "k",
        long_text,
        f"{long_text}y",
    ]
    rows += [*enumerate(edge_cases, 5000), *((6000 + n, "Hot") for n in range(2000))]
    rows += [
        (None, "hot"),
        (None, "lonely"),
        (9000, "twice"),
        (9000, "twice"),
        (9000, "other"),
    ]
    write_documents(tmp_path / "documents.parquet", rows)
    decisions_df = jobs.exact_duplicates(spark, str(tmp_path))
    assert collect_outcomes(decisions_df) == reference_outcomes(
        [(doc_id, lowercase_ascii(text)) for doc_id, text in rows], max
    )
    assert collect_by_doc_id(decisions_df.filter("doc_id < 9000"), "text_sha256") == {
        doc_id: hashlib.sha256(lowercase_ascii(text).encode()).hexdigest()
        for doc_id, text in rows[:-5]
    }


def test_recovers_state_after_restart_and_crash_with_hash_collisions(
    spark, tmp_path, monkeypatch
):
    first_batch = [(5, "aa"), (6, "bb"), (7, "aa"), (8, "ccc")]
    second_batch = [(1, "bb"), (2, "aa"), (3, "dd"), (9, "ccc"), (10, "eeee")]
    landing_dir = tmp_path / "landing zone"
    deduplicator = Deduplicator(
        spark,
        str(landing_dir),
        str(tmp_path / "state"),
        digest=lambda text: F.length(text).cast("string"),
    )
    write_documents(landing_dir / "b.parquet", first_batch)
    deduplicator.start().awaitTermination()
    assert collect_outcomes(deduplicator.decisions()) == reference_outcomes(
        first_batch, min
    )

    write_documents(landing_dir / "a.parquet", second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "append", None)
        deduplicator.start().awaitTermination()
    query = deduplicator.start()
    query.awaitTermination()
    assert collect_outcomes(deduplicator.decisions()) == reference_outcomes(
        first_batch + second_batch, min
    )
    assert collect_by_doc_id(deduplicator.survivors(), "text") == {
        1: "bb",
        2: "aa",
        3: "dd",
        8: "ccc",
        10: "eeee",
    }
    state_operator = query.lastProgress["stateOperators"][0]
    assert any(name.startswith("rocksdb") for name in state_operator["customMetrics"])


def test_handles_empty_input(spark, tmp_path):
    write_documents(tmp_path / "none.parquet", [])
    assert deduplicate(spark, str(tmp_path / "none.parquet")).decisions().count() == 0
