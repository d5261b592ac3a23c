"""Deletions hold whatever the order and the batches. All posts and notices are made up for the tests."""

import datetime as dt
import json
import random
import tempfile

import pytest

from moodstream.operators import parsing
from moodstream.plans import live
from moodstream.sources.tables import read_post_lines
from moodstream.streaming import jobs, stored_posts

START = dt.datetime(2026, 3, 1)
SCHEMA = "line_id long, received_at timestamp, topic string, value string"


def post(i, text, user=7):
    return json.dumps({"id": i, "created_at": "Sun Mar 01 03:45:13 +0000 2026", "text": text} | ({"user": {"id": user}} if user else {}))


def notice(i):
    return json.dumps({"delete": {"status": {"id": i, "user_id": 3}}})


LINES = [post(1, "stays"), notice(2), post(2, "deleted before it came"), post(3, "deleted later"), notice(3), post(3, "a late copy"),
         post(1, "second copy"), notice(99), post(4, "no user", None), notice(3), '{"delete": {"status": {"id": "4"}}}', notice(4) + " junk",
         'delete {"delete":', post(5, "please delete this")]
KEPT = {(1, 0, 7, "stays"), (4, 8, None, "no user"), (5, 13, 7, "please delete this")}


@pytest.mark.parametrize("seed", [0, 1])
def test_any_split_and_order_and_a_restart_give_the_same_table(spark, seed):
    rows = [(i, START + dt.timedelta(seconds=i), "posts_raw", v) for i, v in enumerate(LINES)]
    if seed:
        random.Random(seed).shuffle(rows)
    folder, root = tempfile.mkdtemp(prefix="posts-"), tempfile.mkdtemp(prefix="job-")
    settings = jobs.StreamSettings(checkpoint=f"{root}/checkpoint", output=f"{root}/output", available_now=True)
    for first, last in [(0, 3), (3, 5)]:  # the second run goes on from the first one's checkpoint
        for k in range(first, last):
            spark.createDataFrame(rows[3 * k:3 * k + 3], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/post_lines.parquet")
        jobs.run(stored_posts.keep_stored_posts(jobs.raw_lines_stream(spark, folder, max_files_per_trigger=1), settings), settings)
    assert {tuple(r) for r in stored_posts.read_stored_posts(spark, settings).collect()} == KEPT


def test_the_replayed_table_equals_a_batch_join(spark, sf0001):
    lines = read_post_lines(spark, sf0001)
    posts = parsing.parse_posts(lines)
    first = parsing.dedupe_posts(parsing.parse_posts(lines, keep=["received_at"])).select("line_id")
    expected = posts.join(first, "line_id").join(parsing.deletion_notices(lines), "id", "left_anti").select("id", "line_id", "user_id", "text")
    assert sorted(map(tuple, live.honour_deletions(spark, sf0001).collect())) == sorted(map(tuple, expected.collect()))


def test_copies_that_come_after_the_deletion_are_not_stored(spark):
    folder, root = tempfile.mkdtemp(prefix="posts-"), tempfile.mkdtemp(prefix="job-")
    settings = jobs.StreamSettings(checkpoint=f"{root}/checkpoint", output=f"{root}/output", available_now=True)
    for i, line in enumerate([notice(2), post(2, "deleted before it came"), post(1, "stays")]):
        spark.createDataFrame([(i, START, "posts_raw", line)], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/post_lines.parquet")
        jobs.run(stored_posts.keep_stored_posts(jobs.raw_lines_stream(spark, folder), settings), settings)
    assert [r.text for r in spark.read.parquet(f"{settings.output}/posts").collect()] == ["stays"]
