"""Count windows and range numbering against a plain buffer simulation."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodstream.operators import count_windows as cw


def simulate(n_records, size, slide):
    """Windows fired by a count window: every `slide` records, the last `size` records."""
    out, buffer = [], []
    for n in range(1, n_records + 1):
        buffer.append(n)
        buffer = buffer[-size:]
        if n % slide == 0:
            out.append(list(buffer))
    return out


def windows_from_spark(spark, n_records, size, slide):
    df = spark.createDataFrame([(i,) for i in range(1, n_records + 1)], "seq long")
    rows = df.select("seq", F.explode(cw.window_ids(F.col("seq"), n_records, size, slide)).alias("w")).collect()
    by_window = {}
    for r in rows:
        by_window.setdefault(r.w, []).append(r.seq)
    return [sorted(by_window[k]) for k in sorted(by_window)]


@pytest.mark.parametrize("n,size,slide,expected", [
    (79, 100, 80, []),
    (250, 100, 80, [(1, 80), (61, 160), (141, 240)]),
    (100, 10, 30, [(21, 30), (51, 60), (81, 90)]),
])
def test_boundary_windows(spark, n, size, slide, expected):
    got = windows_from_spark(spark, n, size, slide)
    assert [(w[0], w[-1]) for w in got] == expected
    assert got == simulate(n, size, slide)


@settings(max_examples=15, deadline=None)
@given(n=st.integers(0, 400), size=st.integers(1, 60), slide=st.integers(1, 60))
def test_windows_match_buffer(spark, n, size, slide):
    assert windows_from_spark(spark, n, size, slide) == simulate(n, size, slide)


def test_range_numbering_equals_row_number(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    rows = [(i, base + dt.timedelta(seconds=rng.randint(0, 5000))) for i in range(3000)]
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp")
    numbered, n = cw.number_in_order(df, ["received_at", "line_id"], ranges=30)
    got = {r.line_id: r.seq for r in numbered.collect()}
    expected = {lid: k + 1 for k, (lid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert n == 3000 and got == expected


def test_group_numbering_with_many_ranges(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("abc"), rng.random() * 100) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g string, y double")
    numbered = cw.number_within_groups(df, ["g"], ["y", "id"], count_col="n", ranges=40)
    got = {r.id: (r.seq, r.n) for r in numbered.collect()}
    for g in "abc":
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        for k, r in enumerate(members):
            assert got[r[0]] == (k + 1, len(members))


def test_burst_of_arrivals_is_spread_over_ranges(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    spread = [base + dt.timedelta(seconds=rng.randint(0, 10 * 86400)) for _ in range(2000)]
    burst = [base + dt.timedelta(days=4, microseconds=rng.randint(0, 999_999)) for _ in range(1000)]
    rows = list(enumerate(spread + burst))
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp")
    numbered, n = cw.number_in_order(df, ["received_at", "line_id"], ranges=30)
    got = {r.line_id: r.seq for r in numbered.collect()}
    expected = {lid: k + 1 for k, (lid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert n == 3000 and got == expected


def test_hot_group_with_heavy_tail_is_split_evenly(spark):
    rng = random.Random(8)
    # one group holds most rows, with values spread over six orders of magnitude
    rows = [(i, "hot", 10 ** rng.uniform(0, 6)) for i in range(3000)] + \
           [(3000 + i, rng.choice("abc"), rng.random()) for i in range(300)] + [(4000, "hot", 5.0), (4001, "hot", 5.0)]
    df = spark.createDataFrame(rows, "id long, g string, y double")
    numbered = cw.number_within_groups(df, ["g"], ["y", "id"], count_col="n", ranges=33)
    got = {r.id: (r.seq, r.n) for r in numbered.collect()}
    for g in ["hot", "a", "b", "c"]:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        assert [got[r[0]] for r in members] == [(k + 1, len(members)) for k in range(len(members))]


def test_one_time_on_half_the_rows_still_gives_even_tasks(spark):
    same, other = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 1)
    rows = [(i, same if i % 2 else other + dt.timedelta(seconds=i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp").repartition(8)
    placed = cw.sort_into_ranges(df, ["received_at", "line_id"], ranges=20)
    sizes = [r["count"] for r in placed.groupBy(F.shiftright("_at", cw.ROW_BITS)).count().collect()]
    assert len(sizes) > 10 and max(sizes) <= 3 * 4000 / 20
    numbered, _ = cw.number_in_order(df, ["received_at", "line_id"], ranges=20)
    got = {r.line_id: r.seq for r in numbered.collect()}
    assert got == {i: k + 1 for k, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}


def test_null_groups_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, None, 5), (2, None, 4), (3, "a", 1), (4, "a", None)], "id long, g string, y int")
    assert {r.id: r.seq for r in cw.number_within_groups(df, ["g"], ["y", "id"]).collect()} == {1: 2, 2: 1, 3: 1}
    assert cw.number_in_order(df.filter("id > 9"), ["y", "id"])[1] == 0
