"""Operators without reference SQL, checked against brute-force versions, laws and round trips."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodstream.operators import clustering, profiles, sentences, stats
from moodstream.plans import posts as post_jobs
from moodstream.plans import sentiment


def test_polynomial_fit_matches_numpy(spark):
    rng = np.random.default_rng(4)
    rows = []
    for series, coef in [("a", (1.0, -2.0, 0.5)), ("b", (3.0, 0.0, -1.0))]:
        xs = rng.uniform(-5, 5, 200)
        ys = coef[0] + coef[1] * xs + coef[2] * xs ** 2 + rng.normal(0, 0.1, 200)
        rows += [(series, float(x), float(y)) for x, y in zip(xs, ys)]
    # a series with too few distinct x for a quadratic gives no coefficients
    rows += [("flat", 1.0, 2.0), ("flat", 1.0, 3.0), ("flat", 2.0, 3.0)]
    df = spark.createDataFrame(rows, "series string, x double, y double")
    got = {(r.series, r.power): r.coefficient for r in stats.regress_polynomial(df, 2).collect()}
    for series in ["a", "b"]:
        xs = np.array([r[1] for r in rows if r[0] == series])
        ys = np.array([r[2] for r in rows if r[0] == series])
        expected = np.polynomial.polynomial.polyfit(xs, ys, 2)
        np.testing.assert_allclose([got[(series, k)] for k in range(3)], expected, rtol=1e-8, atol=1e-8)
    assert not any(s == "flat" for s, _ in got)


def _blobs(spark, seed=2):
    rng = random.Random(seed)
    centers = [(0, 0), (10, 10), (-10, 8), (12, -9)]
    rows = [(i, cx + rng.gauss(0, 0.7), cy + rng.gauss(0, 0.7))
            for i, (cx, cy) in enumerate([c for c in centers for _ in range(60)])]
    return spark.createDataFrame(rows, "point_id long, x double, y double"), rows


def _check_centroids_are_means(assigned, rows):
    members = {}
    for r in assigned:
        members.setdefault(r.cluster, []).append(r)
    by_id = {r[0]: r for r in rows}
    for cluster, pts in members.items():
        mx = sum(by_id[p.point_id][1] for p in pts) / len(pts)
        my = sum(by_id[p.point_id][2] for p in pts) / len(pts)
        assert math.isclose(pts[0].cx, mx, abs_tol=1e-6) and math.isclose(pts[0].cy, my, abs_tol=1e-6)
    return members


def test_kmeans_reaches_a_fixed_point(spark):
    df, rows = _blobs(spark)
    assigned = clustering.kmeans(df, 4).collect()
    assert len(assigned) == len(rows)
    members = _check_centroids_are_means(assigned, rows)
    assert len(members) == 4
    centroids = {c: (pts[0].cx, pts[0].cy) for c, pts in members.items()}
    by_id = {r[0]: r for r in rows}
    for r in assigned:
        x, y = by_id[r.point_id][1], by_id[r.point_id][2]
        nearest = min(centroids, key=lambda c: (centroids[c][0] - x) ** 2 + (centroids[c][1] - y) ** 2)
        assert nearest == r.cluster


def test_bisecting_kmeans_gives_k_clusters_at_their_means(spark):
    df, rows = _blobs(spark, seed=5)
    assigned = clustering.bisecting_kmeans(df, 4).collect()
    assert len(assigned) == len(rows)
    assert len(_check_centroids_are_means(assigned, rows)) == 4


def _python_polarity(score):
    if score is None or score <= 0:
        return 0
    if score < 2:
        return -1
    if score < 3:
        return 0
    return 1 if score < 5 else 0


def test_sentence_aggregates_equal_a_python_version(spark):
    # made-up post texts for the test
    texts = ["I love this. It is bad and sad!", "", "no words here...", "Great great day!! Awful night.",
             "tie one. tie two.", "bad. bad. good good good good", "visit http://x.co/a.b now. ok"]
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, text string")
    sent = {}
    for r in sentences.sentence_rows(df, "line_id").collect():
        sent.setdefault(r.line_id, []).append(r)
    scored = {r.line_id: r for r in sentences.with_sentence_scores(df).collect()}
    for line_id in range(len(texts)):
        ss = sorted(sent.get(line_id, []), key=lambda s: s.pos)
        total = sum(s.length for s in ss)
        weighted = sum(s.cls * s.length for s in ss) / total if total else None
        assert scored[line_id].weighted_polarity == _python_polarity(weighted)
        longest = max(ss, key=lambda s: (s.length, -s.pos)) if ss else None
        assert scored[line_id].longest_polarity == (_python_polarity(float(longest.cls)) if longest else 0)
        assert scored[line_id].longest_sentence == (longest.sentence if longest else None)
    first = sorted(sent[0], key=lambda s: s.pos)
    assert [(s.sentence, s.cls) for s in first] == [("I love this.", 3), ("It is bad and sad!", 0)]


def test_sketches_stay_within_their_error_bounds(spark, sf001):
    parsed = post_jobs.parse_posts(spark, sf001)
    exact = {r.bucket: r.n for r in profiles.with_bucket(parsed.filter(F.col("lang").isNotNull()
                                                                       & F.col("user_id").isNotNull()))
             .groupBy("bucket").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.bucket: r.authors for r in profiles.distinct_authors_approx(parsed).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[b] - exact[b]) <= max(2, 0.05 * exact[b]) for b in exact)
    followers = {}
    for r in profiles.with_bucket(parsed.filter(F.col("lang").isNotNull() & F.col("followers").isNotNull())) \
            .select("bucket", "followers").collect():
        followers.setdefault(r.bucket, []).append(r.followers)
    for r in profiles.follower_quantiles_approx(parsed).collect():
        values = sorted(followers[r.bucket])
        below = sum(v < r.followers for v in values) / len(values)
        at_most = sum(v <= r.followers for v in values) / len(values)
        assert below - 0.01 <= r.q <= at_most + 0.01


def test_naive_bayes_model_round_trip_predicts_the_same(spark, sf0001, tmp_dir):
    stops = sentiment.stop_words(spark, sf0001)
    before = sentiment.predictions(spark, sf0001, sentiment.fit_naive_bayes(spark, sf0001, stops), stops)
    after = sentiment.naive_bayes_roundtrip(spark, sf0001, f"{tmp_dir}/nb")
    assert before.count() > 0
    assert Counter(map(tuple, before.collect())) == Counter(map(tuple, after.collect()))


def test_bisecting_splits_the_widest_cluster_first(spark):
    # Two far pairs of points; the right pair lies wider apart, so it is split before the left one.
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 100.0, 0.0), (4, 100.0, 6.0), (5, 100.0, 6.0)],
                               "point_id int, x double, y double")
    steps: dict[int, dict[int, set]] = {}
    for r in clustering.bisecting_kmeans(df, 9, step_by_step=True).collect():
        steps.setdefault(r.step, {}).setdefault(r.cluster, set()).add(r.point_id)
    groups = {step: sorted(map(sorted, found.values())) for step, found in steps.items()}
    assert groups == {1: [[1, 2, 3, 4, 5]], 2: [[1, 2], [3, 4, 5]], 3: [[1, 2], [3], [4, 5]], 4: [[1], [2], [3], [4, 5]]}


def test_kmeans_ends_where_no_point_changes_sides(spark):
    df = spark.range(3000).selectExpr("id AS point_id", "cast(id % 997 AS double) AS x", "cast(id * 7 % 31 AS double) AS y")
    rows = df.join(clustering.kmeans(df, 7), "point_id").collect()
    centers = {(r.cx, r.cy) for r in rows}
    assert len(centers) == 7
    for r in rows:
        near = min((r.x - a)**2 + (r.y - b)**2 for a, b in centers)
        assert (r.x - r.cx)**2 + (r.y - r.cy)**2 <= near + 1e-9


def test_a_pass_of_kmeans_sorts_no_points_and_names_no_centroid(spark, capsys):
    df = spark.range(90).selectExpr("0 AS cluster", "cast(id % 9 AS double) AS x", "cast(id % 10 AS double) AS y")
    plans = []
    for centers in ([(1.5, 2.25), (7.125, 8.0)], [(1.75, 2.0), (7.0, 8.5)]):
        means = clustering.cluster_means(df, {0: centers}, {0: [(0.0, 0.0), (9.0, 9.0)]})
        assert len(means.collect()) == 2
        means.explain()
        plans.append(capsys.readouterr().out)
    for plan in plans:
        assert "HashAggregate" in plan and "Sort" not in plan
        assert "7.125" not in plan and "8.5" not in plan
