"""Tests for estimates and models with no SQL equivalent, using brute force and held-out data."""

import random
import statistics
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from candlemill.operators import models, monitoring, research
from candlemill.plans.monitoring.jobs import estimate_run_durations
from candlemill.plans.quality.jobs import approx_feed_coverage
from candlemill.plans.research import jobs
from candlemill.statements import expand_includes
from candlemill.tables import DAILY_PRICES
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    history,
    collect_records,
    run_sql,
    values,
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, sample, tmp_path_factory):
    if request.param == "sample":
        return sample
    path = str(tmp_path_factory.mktemp(request.param))
    {"odd": write_edge_case_tables, "empty": write_empty_tables}[request.param](path)
    return path


def get_sorted_values_by_group(folder, keys, column, relation):
    """Return each group's non-null values in ascending order."""
    query = f"SELECT {keys}, list({column}) FROM {relation} WHERE {column} IS NOT NULL GROUP BY ALL"
    rows = (
        tuple(row.values())
        for row in run_sql(folder, expand_includes(query)).to_pylist()
    )
    return {row[:-1]: sorted(row[-1]) for row in rows}


def assert_quantiles(row, sorted_values, quantiles, tolerance):
    for name, probability in quantiles.items():
        ranks = [
            rank
            for rank, value in enumerate(sorted_values, start=1)
            if value == row[name]
        ]
        rank_error = min(abs(rank - probability * len(sorted_values)) for rank in ranks)
        assert rank_error <= tolerance * len(sorted_values) + 1


def test_return_quantiles_are_within_rank_tolerance(spark, folder):
    relation = "${bars_with_returns} JOIN stocks USING (stock_id)"
    expected = get_sorted_values_by_group(
        folder, "sector, year(price_date)", "return_pct", relation
    )
    for row in collect_records(jobs.approx_return_quantiles(spark, folder)):
        sorted_values = expected.pop((row["sector"], row["price_year"]))
        assert row["return_count"] == len(sorted_values)
        assert_quantiles(row, sorted_values, research.RETURN_QUANTILES, 0.001)
    assert not expected


def test_duration_quantiles_are_within_rank_tolerance(spark, folder):
    expected = get_sorted_values_by_group(
        folder, "job_name, transformation_name", "duration_seconds", "etl_execution_log"
    )
    for row in collect_records(estimate_run_durations(spark, folder)):
        sorted_values = expected.pop((row["job_name"], row["transformation_name"]))
        assert (row["run_count"], row["max_seconds"]) == (
            len(sorted_values),
            sorted_values[-1],
        )
        assert_quantiles(row, sorted_values, monitoring.DURATION_QUANTILES, 0.005)
    assert not expected


def test_feed_coverage_is_within_five_percent(spark, folder):
    exact_rows = run_sql(
        folder,
        "SELECT extraction_timestamp::DATE AS day, list({s: stock_id, d: price_date}) AS bars "
        "FROM raw_prices GROUP BY ALL ORDER BY day",
    ).to_pylist()
    approx_rows = collect_records(
        approx_feed_coverage(spark, folder).orderBy("extraction_date")
    )
    cumulative_bars = set()
    for row, exact in zip(approx_rows, exact_rows, strict=True):
        bars = {(bar["s"], bar["d"]) for bar in exact["bars"] if bar["d"] is not None}
        cumulative_bars |= bars
        counts = [
            len({bar["s"] for bar in exact["bars"]}),
            len(bars),
            len(cumulative_bars),
        ]
        assert (row["extraction_date"], row["row_count"]) == (
            exact["day"],
            len(exact["bars"]),
        )
        assert list(row.values())[2:] == pytest.approx(counts, rel=0.05, abs=2)


def reference_sigma_clip(returns, iterations=0):
    mean = statistics.fmean(returns)
    stddev = statistics.stdev(returns)
    inliers = [value for value in returns if abs(value - mean) <= 3 * stddev]
    return (
        (len(inliers), iterations, stddev)
        if inliers == returns
        else reference_sigma_clip(inliers, iterations + 1)
    )


def test_sigma_clipping_matches_reference_implementation(spark, folder):
    returns = get_sorted_values_by_group(
        folder, "stock_id", "return_pct", "${bars_with_returns}"
    )
    expected = {key: group for key, group in returns.items() if len(group) >= 2}
    for row in collect_records(jobs.clipped_volatility(spark, folder)):
        group = expected.pop((row["stock_id"],))
        inlier_count, iterations, stddev = reference_sigma_clip(group)
        expected_stats = [
            len(group),
            inlier_count,
            iterations,
            statistics.stdev(group),
            stddev,
        ]
        assert list(row.values())[1:] == pytest.approx(expected_stats, rel=1e-9)
    assert not expected


def test_sigma_clipping_iterates_until_convergence(spark):
    closes = [100] * 12
    for exponent in range(12):
        closes += [100 + 0.0001 * 10**exponent, 0, 100]
    (row,) = collect_records(
        research.compute_clipped_volatility(
            make_df(spark, DAILY_PRICES, history(1, closes))
        )
    )
    returns = [
        (curr - prev) / prev * 100 for prev, curr in pairwise(closes) if prev > 0
    ]
    assert (row["kept_count"], row["rounds"]) == reference_sigma_clip(returns)[:2]
    assert row["rounds"] >= 5


def test_risk_clustering_converges_and_reduces_variance(spark, sample):
    profiles = jobs.cluster_risk_profiles(spark, sample).toArrow().to_pandas()
    features, labels = (
        profiles[list(models.RISK_FEATURES)].to_numpy(),
        profiles["cluster_id"].to_numpy(),
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((features - centroids[labels]) ** 2).sum() <= 0.7 * (features**2).sum()


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_cluster_count_matches_distinct_price_histories(spark, kinds):
    bars = [
        bar
        for n in range(12)
        for bar in history(n, [100, 101 + min(n, kinds - 1)] * 11)
    ]
    clusters = values(
        models.cluster_risk_profiles(make_df(spark, DAILY_PRICES, bars)), "cluster_id"
    )
    assert len(set(clusters)) == kinds


def make_trending_bars():
    """Return price series whose direction tends to persist, giving the model a learnable signal."""
    rng, bars = random.Random(5), []
    for stock_id in range(12):
        closes, direction = [100.0], 1
        for _ in range(199):
            direction *= 1 if rng.random() < 0.7 else -1
            closes.append(round(closes[-1] + direction * rng.uniform(0.1, 0.5), 2))
        bars += history(stock_id, closes)
    return bars


def compute_roc_auc(scored_df):
    labelled = scored_df.dropna().toArrow().to_pandas()
    n_pos = labelled["went_up"].sum()
    n_neg = (~labelled["went_up"]).sum()
    return (
        labelled["prob_up"].rank()[labelled["went_up"]].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def test_direction_model_learns_without_lookahead_bias(spark):
    bars = make_trending_bars()
    scored_df = models.predict_next_direction(
        make_df(spark, DAILY_PRICES, bars), day(150)
    )
    assert compute_roc_auc(scored_df) > 0.62

    altered_bars = [
        bar | {"close_price": 1} if bar["price_date"] > day(150) else bar
        for bar in bars
    ]
    rescored_df = models.predict_next_direction(
        make_df(spark, DAILY_PRICES, altered_bars), day(150)
    )
    first_day_filter = f"price_date = '{day(150)}'"
    assert_same_rows(
        *(df.where(first_day_filter).drop("went_up") for df in (scored_df, rescored_df))
    )


def test_probability_defaults_to_half_without_training_data(spark):
    prices_df = make_df(spark, DAILY_PRICES, history(1, range(1, 37)))
    scored_df = models.predict_next_direction(prices_df, date(2000, 1, 1))
    assert values(scored_df, "prob_up", "went_up") == [
        (0.5, True),
        (0.5, True),
        (0.5, None),
    ]


@pytest.mark.parametrize("closes", [range(1, 61), [5] * 60])
def test_single_class_training_data_yields_valid_probabilities(spark, closes):
    scored_df = models.predict_next_direction(
        make_df(spark, DAILY_PRICES, history(1, closes)), day(50)
    )
    assert [0 <= probability <= 1 for probability in values(scored_df, "prob_up")] == [
        True
    ] * 10


def test_all_bars_after_warmup_and_training_cutoff_are_scored(spark, folder):
    scored_df = jobs.predict_next_direction(spark, folder)
    labels_query = """
        SELECT stock_id, price_date,
            lead(close_price) OVER (PARTITION BY stock_id ORDER BY t) > close_price AS went_up
        FROM ${bars_with_returns} QUALIFY t >= 34 AND price_date >= DATE '2025-04-01'
    """
    assert_same_rows(
        scored_df.drop("prob_up"), run_sql(folder, expand_includes(labels_query))
    )
    assert all(0 <= probability <= 1 for probability in values(scored_df, "prob_up"))
    if scored_df.dropna().count() >= 4000:
        assert compute_roc_auc(scored_df) >= 0.52
