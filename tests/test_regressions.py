"""Regressions far from zero, where sums about zero lose their digits."""

import numpy as np
import pytest

from moodstream.operators import stats

SECONDS = 1.7e9


@pytest.fixture(scope="module")
def far(spark):
    x = SECONDS + np.arange(0, 5000, 7.0)
    noise = np.random.default_rng(1).normal(0, 1, len(x))
    curves = {"line": 0.37 * (x - SECONDS) + 4 + noise, "log": 2 * np.log(x) + 1, "exp": np.exp(1e-3 * (x - SECONDS)),
              "curve": 3 + 0.5 * (x - SECONDS) - 2e-3 * (x - SECONDS) ** 2 + noise}
    rows = [(i, name, float(a), float(b)) for name, y in curves.items() for i, (a, b) in enumerate(zip(x, y, strict=True))]
    rows += [(0, "still", SECONDS, 1.0), (1, "still", SECONDS, 2.0), (2, "still", SECONDS, 4.0)]
    return spark.createDataFrame(rows, "point_id long, series string, x double, y double").cache(), x, curves


def fit(df):
    return {r["series"]: (r["a"], r["b"]) for r in df.collect()}


def test_a_line_far_from_zero(far):
    rows, x, curves = far
    found = fit(stats.regress_linear(rows))
    slope, level = np.polyfit(x - SECONDS, curves["line"], 1)
    assert found["line"][0] == pytest.approx(slope, rel=1e-7)
    assert found["line"][0] * SECONDS + found["line"][1] == pytest.approx(level, abs=1e-4)
    assert found["still"] == (None, None)


def test_logarithm_and_exponential_far_from_zero(far):
    rows, *_ = far
    found = fit(stats.regress_logarithmic(rows))
    assert found["log"][0] == pytest.approx(2, rel=1e-4) and found["still"] == (None, None)
    found = fit(stats.regress_exponential(rows.selectExpr("point_id", "series", "x", "y").filter("series in ('exp', 'still')")))
    assert found["exp"][1] == pytest.approx(1e-3, rel=1e-7) and found["still"] == (None, None)


def test_a_parabola_far_from_zero(far):
    rows, x, curves = far
    found = {(r["series"], r["power"]): r["coefficient"] for r in stats.regress_polynomial(rows).collect()}
    assert ("still", 0) not in found
    expected = np.polyfit(x - x.mean(), curves["curve"], 2)
    assert found["curve", 2] == pytest.approx(expected[0], rel=1e-7)
    assert found["curve", 1] + 2 * found["curve", 2] * x.mean() == pytest.approx(expected[1], rel=1e-5)


def test_a_polynomial_is_moved_exactly():
    # 2 + 3u + 4u^2 with u = (x - 10) / 2
    assert stats.polynomial_about_zero(np.array([2.0, 3.0, 4.0]), 10.0, 2.0) == [87.0, -18.5, 1.0]
