"""The trend chart against a plain replay of the counts. All counts are made up for the tests."""

import datetime as dt
import random

from moodstream.operators import feed
from moodstream.plans import dashboard

UTC = dt.timezone.utc


def test_every_tick_has_all_totals_over_several_days(spark):
    r, start = random.Random(3), int(dt.datetime(2026, 3, 1, 23, 59, 50, tzinfo=UTC).timestamp())
    seconds = sorted({start + 2 * r.randint(0, 60) for _ in range(20)} | {start, start + 2 * 86_400 + 8})
    rows = [(m, dt.datetime.fromtimestamp(s, UTC), r.randint(0, 3), r.randint(0, 3)) for s in seconds for m in feed.METHODS if r.random() < 0.7]
    counts = spark.createDataFrame(rows, "method string, tick timestamp, _p long, _n long")
    found = sorted(map(tuple, feed.trend_chart(counts).collect()))
    total, expected = dict.fromkeys([(m, k) for m in feed.METHODS for k in (2, 3)], 0), []
    by_tick = {}
    for row in rows:
        by_tick.setdefault(int(row[1].timestamp()), []).append(row)
    for s in range(min(by_tick), max(by_tick) + 1, 2):
        for row in by_tick.get(s, []):
            total[row[0], 2] += row[2]
            total[row[0], 3] += row[3]
        at = dt.datetime.fromtimestamp(s, UTC)
        expected.append((f"{at.hour}:{at.minute}:{at.second}", *total.values()))
    assert [row[1:] for row in found] == expected
    assert feed.trend_chart(counts.filter("_p > 9")).count() == 0


def test_the_last_tick_equals_the_totals(spark, sf0001):
    last = max(dashboard.trend_chart(spark, sf0001).collect())
    totals = {r["method"]: (r["positive"], r["negative"]) for r in dashboard.sentiment_totals(spark, sf0001).collect()}
    assert tuple(last[2:]) == (*totals["nlp"], *totals["nb"], *totals["dl"])
