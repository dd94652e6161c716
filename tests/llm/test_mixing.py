"""Tests for mix targets against an iterative reallocation reference, and for schedule balance."""

import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from candlemill.llm import jobs
from candlemill.llm.mixing import mix_sources, weights_by_name
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    capture_executed_plans,
    generate_words,
    read_parquet_rows,
    split_words,
)
from tests.support import values


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_usage(usage_df, rows):
    actual = collect_by_doc_id(usage_df, "size", "source_size", "target", "taken")
    sizes, sampled_counts = Counter(), Counter()
    for doc_id, text, _, source in rows:
        sizes[source] += len(split_words(text))
        sampled_counts[source] += actual[doc_id][3]
    targets = reference_targets(sizes)
    for doc_id, text, _, source in rows:
        n_words = len(split_words(text))
        assert actual[doc_id][:3] == (
            n_words,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= actual[doc_id][3] <= 2 * n_words
    assert all(abs(sampled_counts[source] - targets[source]) <= 0.5 for source in sizes)


def make_edge_case_rows():
    sources = ["hot"] * 6 + ["Z", "null", None, "", "é", "\U0001f600", "￮"]
    rows = [
        (n, " ".join(generate_words(n, n % 23)), None, sources[n % 13])
        for n in range(400)
    ]
    return [
        *rows,
        (400, None, None, "blank"),
        (401, " long\n text" * 20_000, None, "one"),
    ]


def test_sample_corpus_usage_matches_reference_without_python_udfs(spark, sample):
    rows = [tuple(row.values())[:4] for row in read_parquet_rows(sample)]
    plans = capture_executed_plans(
        spark, lambda: assert_usage(jobs.compute_mix_usage(spark, sample), rows)
    )
    assert "Window" in plans and not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|RDD", plans
    )


def test_edge_case_mix_matches_usage_and_is_deterministic(spark):
    rows = make_edge_case_rows()
    mix = jobs.build_training_mix(
        documents(spark, [*rows, rows[5], (None, "no id", None, "hot")]), ("size",)
    )
    assert_usage(mix.usage(), rows)
    sampled_counts = Counter()
    texts = {row[0]: row[1] for row in rows}
    for row in mix.texts().collect():
        assert texts[row.doc_id].startswith(row.text) and row["size"] == "clash"
        sampled_counts[row.doc_id] += len(split_words(row.text))
    assert sampled_counts == Counter(collect_by_doc_id(mix.usage(), "taken"))

    rerun_schedule = jobs.build_training_mix(
        documents(spark, rows[::-1]).repartition(5)
    ).schedule
    assert values(rerun_schedule, *rerun_schedule.columns) == values(
        mix.schedule, *rerun_schedule.columns
    )


def test_blocks_have_equal_size_and_schedule_prefixes_approximate_weights(spark):
    rows = [
        (n, " ".join(generate_words(n, 1 + n % 40)), None, "abcd"[n % 4])
        for n in range(2000)
    ]
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    mix = mix_sources(
        documents(spark, rows), weights_by_name(weights), 0.3, block_words=16
    )
    slot_sizes, source_by_slot = Counter(), {}
    schedule_rows = values(
        mix.schedule, "slot", "position", "source", "n_words", "doc_id"
    )
    for slot, position, source, n_words, _ in schedule_rows:
        assert (
            position == slot_sizes[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        slot_sizes[slot] += n_words
    assert (
        max(slot_sizes.values()) == 16
        and sum(n_words < 16 for n_words in slot_sizes.values()) <= 3
    )
    block_counts = Counter()
    for n_blocks, source in enumerate(source_by_slot.values(), 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - n_blocks * weights.get(name, 0)) < 4
            for name in "abcd"
        )
    scheduled_ids = [doc_id for *_, source, _, doc_id in schedule_rows if source == "a"]
    assert scheduled_ids != sorted(scheduled_ids)


def test_texts_follow_schedule_and_shards_preserve_source_proportions(spark):
    rows = [
        (n, " ".join(generate_words(n, 1 + n % 20)), None, "ab"[n // 1000])
        for n in range(2000)
    ]
    weights = weights_by_name({"a": 3, "b": 1})
    mix = mix_sources(documents(spark, rows), weights, most_epochs=2, block_words=16)
    schedule_rows = values(mix.schedule, "slot", "position", "doc_id", "epoch")
    texts = (
        mix.texts(shard_words=1000)
        .withColumn("shard", F.spark_partition_id())
        .collect()
    )
    assert [(row.doc_id, row.epoch) for row in texts] == list(
        dict.fromkeys(entry[2:] for entry in schedule_rows)
    )

    word_counts = Counter()
    for row in texts:
        word_counts[row.shard, row.source] += len(split_words(row.text))
    shards = {shard for shard, _ in word_counts}
    assert len(shards) >= 21
    for shard in shards:
        total = word_counts[shard, "a"] + word_counts[shard, "b"]
        assert total < 1100 and abs(word_counts[shard, "a"] - 0.75 * total) < 4 * 16


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", None, "a")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = jobs.build_training_mix(documents(spark, rows))
    assert collect_by_doc_id(mix.usage(), "target", "taken") == {
        row[0]: (0, 0) for row in rows
    }
    assert mix.texts().count() == 0
