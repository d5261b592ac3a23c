"""Jobs over a stream whose posts come late, repeatedly and with differing copies. All posts are made up for the tests."""

import datetime as dt
import json
import random
import tempfile
from itertools import groupby

import pytest

from moodstream.operators import profiles
from moodstream.plans import posts
from moodstream.streaming import account_history, jobs

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
SCHEMA = "line_id long, received_at timestamp, topic string, value string"
TIERS = {150: "200", 700: "800", 900: "2k"}


@pytest.fixture(scope="module")
def lines():
    """(line_id, received_at, topic, value) and the plain facts of each line."""
    r, rows, facts = random.Random(12), [], []
    for line in range(240):
        post, arrived = r.randint(1, 120), START + dt.timedelta(seconds=line)
        created, user, followers = START + dt.timedelta(hours=r.randint(0, 9)), r.choice((1, 1, 2, 3, None)), r.choice((*TIERS, 150))
        lang = r.choice(("en", "fr", None))
        value = {"id": post, "created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"), "text": "made up", "lang": lang}
        value |= {"user": {"id": user, "screen_name": f"n{line}", "followers_count": followers}} if user else {}
        rows.append((line, arrived, "posts_raw", json.dumps(value)))
        facts.append((post, line, user, followers, created, lang))
    return rows, facts


def replay(spark, rows, job, seed):
    """Run a job over the lines in another order, four files in three runs, the last one without new input."""
    rows = random.Random(seed).sample(rows, len(rows)) if seed else rows
    folder, root = tempfile.mkdtemp(prefix="lines-"), tempfile.mkdtemp(prefix="job-")
    settings = jobs.StreamSettings(checkpoint=f"{root}/checkpoint", output=f"{root}/output", available_now=True)
    for parts in ((0, 1), (2,), ()):
        for k in parts:
            spark.createDataFrame(rows[80 * k:80 * k + 80], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/post_lines.parquet")
        jobs.run(job(jobs.raw_lines_stream(spark, folder, max_files_per_trigger=1), settings), settings)
    return settings


def first_copies(facts):
    first = {}
    for fact in facts:
        first.setdefault(fact[0], fact)
    return first.values()


@pytest.mark.parametrize("seed", [0, 5])
def test_tier_history(spark, lines, seed):
    rows, facts = lines
    settings = replay(spark, rows, account_history.keep_tier_history, seed)
    expected = set()
    for user in (1, 2, 3):
        own = sorted((created, post, TIERS[n]) for post, _, u, n, created, _ in first_copies(facts) if u == user)
        runs = [list(run) for _, run in groupby(own, key=lambda x: x[2])]
        for k, run in enumerate(runs):
            ends = runs[k + 1][0][0] if k + 1 < len(runs) else None
            expected.add((user, k + 1, run[0][2], run[0][0].replace(tzinfo=None), ends and ends.replace(tzinfo=None), len(run)))
    found = account_history.read_tier_history(spark, settings).selectExpr("user_id", "version", "tier", "date_format(valid_from, 'HH')", "date_format(valid_to, 'HH')", "posts")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(
        str((u, v, t, f"{a:%H}", b and f"{b:%H}", n)) for u, v, t, a, b, n in expected)


def test_hourly_volume_takes_the_first_copy_by_arrival(spark, lines):
    rows, facts = lines
    settings = replay(spark, rows, jobs.hourly_language_volume, 7)
    expected = {}
    for *_, created, lang in first_copies(facts):
        if lang:
            expected[created.hour, lang] = expected.get((created.hour, lang), 0) + 1
    found = jobs.read_hourly_volume(spark, settings).selectExpr("hour(hour)", "bucket", "posts").collect()
    assert {(h, b): n for h, b, n in found} == expected


def test_account_profiles_take_the_state_of_the_latest_copy(spark, lines, tmp_dir):
    rows, _ = lines
    settings = replay(spark, rows, jobs.account_profiles, 9)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/post_lines.parquet")
    found = profiles.profile_columns(jobs.read_latest_version(spark, f"{settings.output}/accounts"))
    assert sorted(map(str, found.collect())) == sorted(map(str, posts.account_profiles(spark, tmp_dir).collect()))
