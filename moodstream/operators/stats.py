"""Grouped statistics for charts: summaries, exact quantiles, regressions, histograms.

Every statistic is per group (``series`` by default) and is computed from
sums that aggregate partially inside each task, so a group holding most of
the rows never lands whole in one task. Exact quantiles number each group in
sorted ranges (see ``number_within_groups``) instead of collecting its values.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.operators.count_windows import number_within_groups

# A number: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent. Checked after trimming white space.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_or_null(text: Column) -> Column:
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(F.regexp_like(trimmed, F.lit(NUMBER_TEXT)), trimmed.cast("double"))


def numeric_rows(points: DataFrame, id_col: str = "point_id", group_col: str = "series") -> DataFrame:
    """Rows whose x and y are both numbers, typed as doubles."""
    return (points.select(id_col, group_col, number_or_null(F.col("x")).alias("x"),
                          number_or_null(F.col("y")).alias("y"))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))


def summary_stats(rows: DataFrame, value: str = "y", group_col: str = "series") -> DataFrame:
    v = F.col(value)
    return rows.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"), F.max(v).alias("max"), F.min(v).alias("min"), F.sum(v).alias("sum"),
        F.avg(v).alias("mean"), F.var_samp(v).alias("variance"), F.stddev_samp(v).alias("stddev"))


def quantiles(rows: DataFrame, ps: tuple[float, ...] = (0.25, 0.5, 0.75), value: str = "y",
              group_col: str = "series", id_col: str = "point_id") -> DataFrame:
    """Exact linearly interpolated quantiles (h = (n - 1) p + 1) per group.

    Rows are ranked within their group; only the rows at ranks floor(h) and
    floor(h) + 1 are kept, and each quantile is one small grouped aggregate.
    """
    ranked = number_within_groups(rows.select(group_col, value, id_col), [group_col], [value, id_col],
                                  seq_col="_rank", count_col="_group_n")
    picks = []
    for p in ps:
        h = (F.col("_group_n") - 1) * F.lit(p) + 1
        lo = F.floor(h)
        picks.append(F.when((F.col("_rank") == lo) | (F.col("_rank") == lo + 1),
                            F.struct(F.lit(p).alias("p"), (F.col("_rank") - lo).alias("upper"),
                                     (h - lo).alias("frac"))))
    hits = (ranked.select(group_col, value, F.explode(F.filter(F.array(*picks), lambda x: x.isNotNull())).alias("_q"))
            .select(group_col, value, "_q.*"))
    agg = hits.groupBy(group_col, "p").agg(
        F.max(F.when(F.col("upper") == 0, F.col(value))).alias("_lo"),
        F.max(F.when(F.col("upper") == 1, F.col(value))).alias("_hi"),
        F.max("frac").alias("_frac"))
    val = F.when((F.col("_frac") == 0) | F.col("_hi").isNull(), F.col("_lo")) \
        .otherwise(F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
    return agg.select(group_col, F.col("p").cast("double").alias("p"), val.alias("value"))


def _line(rows: DataFrame, x: Column, slope: str, intercept: str, group_col: str) -> DataFrame:
    """Least-squares line of y over x per group, from moments about the mean, which stay exact far from zero."""
    fit = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"), F.regr_slope(F.col("y"), x).alias("_slope"),
                                      F.avg("y").alias("_y"), F.avg(x).alias("_x"))
    fit = fit.withColumn(slope, F.col("_slope")).withColumn(intercept, F.col("_y") - F.col("_slope") * F.col("_x"))
    return fit.select(group_col, "n", "a", "b")


def regress_linear(rows: DataFrame, group_col: str = "series") -> DataFrame:
    """y = a x + b; a and b are null when x doesn't vary."""
    return _line(rows, F.col("x"), "a", "b", group_col)


def regress_origin(rows: DataFrame, group_col: str = "series") -> DataFrame:
    x, y = F.col("x"), F.col("y")
    g = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"), F.sum(x * y).alias("sxy"),
                                    F.sum(x * x).alias("sxx"))
    return g.select(group_col, "n", F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx")).alias("a"))


def regress_exponential(rows: DataFrame, group_col: str = "series") -> DataFrame:
    """y = a e^(b x) from least squares of ln y weighted by y (rows with y > 0).

    x is taken from its weighted mean, found in a first pass: sums of squares about zero would lose all their digits
    when x is large against its spread.
    """
    positive = rows.filter(F.col("y") > 0)
    y, logs, x = F.col("y"), F.log("y"), F.col("x") - F.col("_centre")
    centres = positive.groupBy(group_col).agg((F.sum(F.col("x") * y) / F.sum(y)).alias("_centre"))
    sums = positive.join(centres, group_col).groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"), F.first("_centre").alias("_centre"), F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"),
        F.sum(x * x * y).alias("sxxy"), F.sum(y * logs).alias("syl"), F.sum(x * y * logs).alias("sxyl"), (F.min("x") < F.max("x")).alias("varies"))
    sy, sxy, sxxy, syl, sxyl = (F.col(c) for c in ("sy", "sxy", "sxxy", "syl", "sxyl"))
    d = sy * sxxy - sxy * sxy
    b = F.when(F.col("varies") & (d != 0), (sy * sxyl - sxy * syl) / d)
    return sums.select(group_col, "n", F.exp((sxxy * syl - sxy * sxyl) / F.when(b.isNotNull(), d) - b * F.col("_centre")).alias("a"), b.alias("b"))


def regress_logarithmic(rows: DataFrame, group_col: str = "series") -> DataFrame:
    """y = b + a ln x (rows with x > 0); a and b are null when x doesn't vary."""
    return _line(rows.filter(F.col("x") > 0), F.log("x"), "a", "b", group_col)


def polynomial_about_zero(coefficients: np.ndarray, centre: float, scale: float) -> list[float]:
    """Coefficients in x of a polynomial in (x - centre) / scale.

    Worked out in fractions: far from zero the terms are huge and nearly cancel.
    """
    out = [Fraction(0)] * len(coefficients)
    for power, c in enumerate(coefficients):
        c = Fraction(float(c)) / Fraction(scale) ** power
        for k in range(power + 1):
            out[k] += c * math.comb(power, k) * Fraction(-centre) ** (power - k)
    return [float(c) for c in out]


def _solve_normal_equations(order: int, group_col: str):
    def solve(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                moments = np.array([[row[f"s{i + j}"] for j in range(order + 1)] for i in range(order + 1)], dtype=float)
                if row["distinct_x"] <= order or np.linalg.matrix_rank(moments) < order + 1:
                    continue
                fitted = np.linalg.solve(moments, np.array([row[f"sy{i}"] for i in range(order + 1)], dtype=float))
                found = polynomial_about_zero(fitted, row["_centre"], row["_scale"])
                out.extend((row[group_col], k, c) for k, c in enumerate(found))
            yield pd.DataFrame(out, columns=[group_col, "power", "coefficient"])
    return solve


def regress_polynomial(rows: DataFrame, order: int = 2, group_col: str = "series") -> DataFrame:
    """Least-squares polynomial coefficients c0..c_order per group; none without a unique solution.

    A first pass finds each group's mean and spread of x. The power sums of the second pass are those of x about the
    mean in units of the spread, so they are near 1 whatever the size of x. Each group's small system is then
    solved with NumPy inside a task (one row per group).
    """
    scales = rows.groupBy(group_col).agg(F.avg("x").alias("_centre"), F.stddev_pop("x").alias("_scale")).filter("_scale > 0")
    u = (F.col("x") - F.col("_centre")) / F.col("_scale")
    sums = [F.avg(F.pow(u, F.lit(k))).alias(f"s{k}") for k in range(2 * order + 1)]
    sums += [F.avg(F.pow(u, F.lit(k)) * F.col("y")).alias(f"sy{k}") for k in range(order + 1)]
    g = rows.join(scales, group_col).groupBy(group_col, "_centre", "_scale").agg(F.count_distinct("x").alias("distinct_x"), *sums)
    schema = f"{group_col} string, power int, coefficient double"
    return g.mapInPandas(_solve_normal_equations(order, group_col), schema)


def bin_count(n: Column, rule: str = "squareRoot", iqr: Column | None = None, sd: Column | None = None,
              span: Column | None = None) -> Column:
    """Target number of bins by rule."""
    if rule == "squareRoot":
        return F.least(F.lit(50), F.ceil(F.sqrt(n)))
    if rule == "sturges":
        return F.ceil(F.log2(n)) + 1
    if rule == "scott":
        return F.ceil(span / (F.lit(3.5) * sd * F.pow(n, F.lit(-1.0 / 3))))
    if rule == "freedmanDiaconis":
        return F.ceil(span / (F.lit(2.0) * iqr * F.pow(n, F.lit(-1.0 / 3))))
    raise ValueError(f"unknown bin rule {rule}")


def nice_step(span: Column, bins: Column) -> Column:
    """span / bins snapped to 1, 2, 5 or 10 times a power of ten (cuts at sqrt 2, 10, 50)."""
    r = span / bins
    e = F.floor(F.log10(r))
    base = F.pow(F.lit(10.0), e)
    f = r / base
    mult = (F.when(f < math.sqrt(2), F.lit(1.0)).when(f < math.sqrt(10), F.lit(2.0))
            .when(f < math.sqrt(50), F.lit(5.0)).otherwise(F.lit(10.0)))
    return base * mult


def histogram(rows: DataFrame, value: str = "y", group_col: str = "series", rule: str = "squareRoot") -> DataFrame:
    """Per-group histogram with rounded edges; empty bins between the extremes included."""
    v = F.col(value)
    extra = []
    if rule in ("scott",):
        extra.append(F.stddev_samp(v).alias("_sd"))
    if rule == "freedmanDiaconis":
        extra.append((F.percentile_approx(v, 0.75, 10000) - F.percentile_approx(v, 0.25, 10000)).alias("_iqr"))
    stats = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"), F.min(v).alias("_min"),
                                        F.max(v).alias("_max"), *extra)
    span = F.col("_max") - F.col("_min")
    bins = bin_count(F.col("_n"), rule, F.col("_iqr") if rule == "freedmanDiaconis" else None,
                     F.col("_sd") if rule == "scott" else None, span)
    stats = stats.withColumn("_step", F.when(span > 0, nice_step(span, bins)))
    keyed = rows.join(stats.select(group_col, "_step"), group_col) \
        .withColumn("_k", F.floor(v / F.col("_step")))
    counts = keyed.groupBy(group_col, "_k").agg(F.count(F.lit(1)).alias("n"))
    ks = stats.filter(F.col("_step").isNotNull()).select(
        group_col, "_step", F.explode(F.sequence(F.floor(F.col("_min") / F.col("_step")),
                                                 F.floor(F.col("_max") / F.col("_step")))).alias("_k"))
    binned = (ks.join(counts, [group_col, "_k"], "left")
              .select(group_col, (F.col("_k") * F.col("_step")).alias("lo"),
                      ((F.col("_k") + 1) * F.col("_step")).alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).alias("n")))
    flat = stats.filter(F.col("_step").isNull()).select(group_col, F.col("_min").alias("lo"),
                                                        F.col("_min").alias("hi"), F.col("_n").alias("n"))
    return binned.unionByName(flat)
