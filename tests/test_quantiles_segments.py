"""Exact quantile selection, segmentation laws and k-means against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.operators import quantiles, segments


def _interp(values, q):
    v = sorted(values)
    n = len(v)
    h = q * (n - 1)
    i = math.floor(h)
    return v[i] if i == n - 1 else v[i] + (h - i) * (v[i + 1] - v[i])


@pytest.mark.parametrize("max_rows", [10**6, 64])
def test_exact_quantiles_match_brute_force(spark, max_rows):
    rng = np.random.default_rng(5)
    values = list(rng.normal(100, 40, 500).round(2)) + [100.0] * 50
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(4)
    n, got = quantiles.exact_quantiles(df, "x", [0.0, 0.33, 0.66, 1.0], max_selection_rows=max_rows)
    assert n == len(values)
    for q, g in zip([0.0, 0.33, 0.66, 1.0], got):
        assert g == pytest.approx(_interp(values, q), rel=1e-12)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=200))
def test_quantiles_property(spark, ints):
    df = spark.createDataFrame([(float(v),) for v in ints], "x double")
    _, got = quantiles.exact_quantiles(df, "x", [0.33, 0.66], max_selection_rows=64)
    assert got[0] == pytest.approx(_interp(ints, 0.33))
    assert got[1] == pytest.approx(_interp(ints, 0.66))


def test_segments_with_equal_cut_points(spark):
    totals = spark.createDataFrame([(i, float(v)) for i, v in enumerate([10, 20, 20, 20, 30])], "user_id long, total_amount double")
    cuts = segments.spend_cutpoints(totals)
    assert cuts.cuts == (20.0, 20.0)
    labels = sorted(r.segment for r in segments.label_segments(totals, cuts).collect())
    assert labels == ["high_spenders"] + ["low_spenders"] * 4


def test_one_user_is_low(spark):
    totals = spark.createDataFrame([(1, 5.0)], "user_id long, total_amount double")
    cuts = segments.spend_cutpoints(totals)
    assert [r.segment for r in segments.label_segments(totals, cuts).collect()] == ["low_spenders"]


def test_segment_never_falls_as_spend_rises(spark, medium_dir):
    from basketry.plans.queries import user_segments

    rank = {"low_spenders": 0, "medium_spenders": 1, "high_spenders": 2}
    rows = sorted((r.total_amount, rank[r.segment]) for r in user_segments(spark, medium_dir).collect())
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))


def test_approx_cut_points_within_rank_error(spark, medium_dir):
    from basketry.plans.queries import approx_spend_cut_points, enriched_lines

    totals = [r.total_amount for r in segments.user_totals(enriched_lines(spark, medium_dir)).collect()]
    n = len(totals)
    row = approx_spend_cut_points(spark, medium_dir).collect()[0]
    assert row.users == n
    for q, v in [(0.33, row.low_cut), (0.66, row.high_cut)]:
        assert sum(t < v for t in totals) <= (q + 0.01) * n
        assert sum(t <= v for t in totals) >= (q - 0.01) * n


def _lloyd(values, k=3):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    centers = [v[((n - 1) * j) // (k - 1)] for j in range(k)]
    assign = None
    while True:
        d = np.abs(np.asarray(values)[:, None] - np.asarray(centers)[None, :])
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            return new, centers
        assign = new
        centers = [np.asarray(values)[assign == j].mean() if (assign == j).any() else centers[j] for j in range(k)]


def test_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    values = list(np.concatenate([rng.normal(10, 2, 60), rng.normal(50, 5, 40), rng.normal(200, 20, 20)]).round(2))
    totals = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "user_id long, total_amount double")
    out, fit = segments.kmeans_1d(totals, "total_amount", 3)
    expect_assign, expect_centers = _lloyd(values)
    got = {r.user_id: (r.cluster, r.center) for r in out.collect()}
    for i in range(len(values)):
        assert got[i][0] == expect_assign[i]
        assert got[i][1] == pytest.approx(expect_centers[expect_assign[i]])


def test_kmeans_query_matches_brute_force_on_tables(spark, medium_dir):
    from basketry.plans.queries import enriched_lines, kmeans_spend_segments

    totals = {r.user_id: r.total_amount for r in segments.user_totals(enriched_lines(spark, medium_dir)).collect()}
    users = sorted(totals)
    values = [totals[u] for u in users]
    expect_assign, expect_centers = _lloyd(values)
    got = {r.user_id: (r.cluster, r.center) for r in kmeans_spend_segments(spark, medium_dir).collect()}
    assert len(got) == len(users)
    for i, u in enumerate(users):
        assert got[u][0] == expect_assign[i]
        assert got[u][1] == pytest.approx(expect_centers[expect_assign[i]], rel=1e-9)


@pytest.mark.parametrize("bits", [1, 3, 15])
def test_kmeans_splits_blocks_exactly(spark, monkeypatch, bits):
    monkeypatch.setattr(segments, "SPLIT_BITS", bits)
    rng = np.random.default_rng(5)
    # Many equal totals, one far outlier and a missing total.
    values = [*rng.lognormal(3, 1, 300).round(1), *[20.0] * 150, -5.0, 90_000.0]
    totals = spark.createDataFrame([*enumerate(map(float, values)), (-1, None)], "user_id long, total_amount double")
    out, fit = segments.kmeans_1d(totals, "total_amount", 3)
    expect_assign, expect_centers = _lloyd(values)
    assert {r.user_id: r.cluster for r in out.collect()} == dict(enumerate(expect_assign))
    assert fit.centers == pytest.approx(expect_centers)


def test_kmeans_without_totals(spark):
    out, fit = segments.kmeans_1d(spark.createDataFrame([(1, None)], "user_id long, total_amount double"))
    assert (out.count(), fit.sizes) == (0, ())
