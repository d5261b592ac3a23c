"""Streaming jobs equal their batch counterparts, also across batches and after a restart."""

import os
import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from moodstream.plans import dashboard, live, posts
from moodstream.sources.tables import read_post_lines
from moodstream.streaming import jobs
from tests.compare import as_multiset


def rows(df):
    return as_multiset(df.collect())


def test_stream_trend_equals_batch_trend(spark, sf0001):
    streamed = live.stream_trend(spark, sf0001)
    batch = dashboard.sentiment_trend(spark, sf0001)
    assert streamed.columns == batch.columns
    assert rows(streamed) == rows(batch)
    assert streamed.count() > 0


def _arrival_parts(spark, source_folder, parts):
    """post_lines cut into `parts` consecutive slices of arrival order."""
    lines = read_post_lines(spark, source_folder)
    ordered = lines.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "line_id")))
    return [ordered.filter(F.col("_part") == k).drop("_part") for k in range(1, parts + 1)]


def test_stream_profile_across_batches_and_restart(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="moodstream-split-")
    table = os.path.join(folder, "post_lines.parquet")
    parts = _arrival_parts(spark, sf0001, 4)
    root = tempfile.mkdtemp(prefix="moodstream-profile-")
    settings = jobs.StreamSettings(checkpoint=f"{root}/checkpoint", output=f"{root}/output", available_now=True)
    # The first run sees two files, one per micro-batch; the second run resumes
    # from the checkpoint after two more files have arrived.
    for first, last in [(0, 2), (2, 4)]:
        for part in parts[first:last]:
            part.coalesce(1).write.mode("append").parquet(table)
        stream = jobs.raw_lines_stream(spark, folder, max_files_per_trigger=1)
        jobs.run(jobs.stream_profile(stream, settings), settings)
    out = jobs.read_rows(spark, f"{settings.output}/windows")
    assert out.select("batch").distinct().count() == 4
    lang = out.filter(F.col("branch") == "lang").select("window_id", "bucket", "n")
    fans = out.filter(F.col("branch") == "fans").select("window_id", "bucket", "n")
    assert rows(lang) == rows(posts.language_mix(spark, sf0001))
    assert rows(fans) == rows(posts.follower_mix(spark, sf0001).select("window_id", "tier", "n"))


def test_ingest_keeps_every_line(spark, sf0001):
    stored = live.ingest_raw_lines(spark, sf0001)
    assert rows(stored) == rows(read_post_lines(spark, sf0001).select("line_id", "received_at", "topic", "value"))


def test_hourly_volume_on_the_stream_survives_a_restart(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="moodstream-split-")
    table = os.path.join(folder, "post_lines.parquet")
    parts = _arrival_parts(spark, sf0001, 3)
    root = tempfile.mkdtemp(prefix="moodstream-volume-")
    settings = jobs.StreamSettings(checkpoint=f"{root}/checkpoint", output=f"{root}/output", available_now=True)
    for first, last in [(0, 2), (2, 3)]:
        for part in parts[first:last]:
            part.coalesce(1).write.mode("append").parquet(table)
        stream = jobs.raw_lines_stream(spark, folder, max_files_per_trigger=1)
        jobs.run(jobs.hourly_language_volume(stream, settings), settings)
    streamed = jobs.read_hourly_volume(spark, settings)
    assert rows(streamed) == rows(posts.hourly_language_volume(spark, sf0001))


@pytest.mark.parametrize("name", ["relay_scored_feed", "relay_sequence_feed", "language_rollup"])
def test_result_stream_relays_equal_batch_jobs(spark, sf0001, name):
    streamed = getattr(live, name)(spark, sf0001)
    batch = getattr(dashboard, name)(spark, sf0001)
    assert sorted(streamed.columns) == sorted(batch.columns)
    assert rows(streamed.select(*batch.columns)) == rows(batch)
    assert batch.count() > 0


def test_dedupe_on_the_stream_updates_rather_than_adds(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="moodstream-split-")
    table = os.path.join(folder, "post_lines.parquet")
    parts = _arrival_parts(spark, sf0001, 3)
    root = tempfile.mkdtemp(prefix="moodstream-dedupe-")
    settings = jobs.StreamSettings(checkpoint=f"{root}/checkpoint", output=f"{root}/output", available_now=True)
    for first, last in [(0, 2), (2, 3)]:
        for part in parts[first:last]:
            part.coalesce(1).write.mode("append").parquet(table)
        stream = jobs.raw_lines_stream(spark, folder, max_files_per_trigger=1)
        jobs.run(jobs.dedupe_posts(stream, settings), settings)
    streamed = jobs.read_latest_changes(spark, f"{settings.output}/changes", "id").select(
        "id", "line_id", "received_at", "created_at", "copies")
    batch = posts.dedupe_posts(spark, sf0001)
    assert rows(streamed) == rows(batch)
    assert batch.filter(F.col("copies") > 1).count() > 0


def test_account_table_upserts_across_batches_and_reruns(spark, sf0001):
    from moodstream.operators import profiles
    folder = tempfile.mkdtemp(prefix="moodstream-split-")
    table = os.path.join(folder, "post_lines.parquet")
    parts = _arrival_parts(spark, sf0001, 3)
    root = tempfile.mkdtemp(prefix="moodstream-accounts-")
    settings = jobs.StreamSettings(checkpoint=f"{root}/checkpoint", output=f"{root}/output", available_now=True)
    # the third run has no new input and must change nothing
    for first, last in [(0, 2), (2, 3), (3, 3)]:
        for part in parts[first:last]:
            part.coalesce(1).write.mode("append").parquet(table)
        stream = jobs.raw_lines_stream(spark, folder, max_files_per_trigger=1)
        jobs.run(jobs.account_profiles(stream, settings), settings)
    accounts = profiles.profile_columns(jobs.read_latest_version(spark, f"{settings.output}/accounts"))
    assert rows(accounts) == rows(posts.account_profiles(spark, sf0001))
    assert spark.read.parquet(f"{settings.output}/accounts").select("version").distinct().count() == 3


def test_older_post_never_overwrites_newer_state(spark):
    import datetime as dt
    from moodstream.operators import profiles
    schema = ("id long, user_id long, created_at timestamp, received_at timestamp, line_id long, "
              "screen_name string, image_url string, followers int")
    t = dt.datetime(2026, 3, 5)
    newer = spark.createDataFrame([(1, 7, t, t, 1, "new_name", "img", 900)], schema)
    older = spark.createDataFrame([(2, 7, t - dt.timedelta(days=2), t + dt.timedelta(hours=1), 2, "old_name",
                                    "img", 10)], schema)
    table = profiles.merge_profiles(profiles.merge_profiles(None, profiles.profile_updates(newer)),
                                    profiles.profile_updates(older))
    row = profiles.profile_columns(table).first()
    assert (row.screen_name, row.followers, row.tier, row.posts) == ("new_name", 900, "2k", 2)
    assert row.first_seen == t - dt.timedelta(days=2) and row.last_seen == t


def test_last_trend_tick_equals_the_totals(spark, sf0001):
    trend = live.stream_trend(spark, sf0001).collect()
    last = {}
    for r in sorted(trend, key=lambda r: r.tick):
        last[r.method] = (r.positive, r.negative)
    totals = {r.method: (r.positive, r.negative) for r in dashboard.sentiment_totals(spark, sf0001).collect()}
    assert last and all(last[m] == totals[m] for m in last)


def test_a_large_topic_is_stored_by_several_tasks_in_arrival_order(spark, sf0001, tmp_dir):
    settings = jobs.StreamSettings(checkpoint=f"{tmp_dir}/checkpoint", output=f"{tmp_dir}/output", available_now=True)
    jobs.run(jobs.ingest_raw_lines(jobs.raw_lines_stream(spark, sf0001), settings, lines_per_file=100), settings)
    stored = spark.read.parquet(f"{settings.output}/store").select(F.input_file_name().alias("file"), "topic", "received_at", "line_id")
    files = {}
    for r in stored.collect():
        files.setdefault(r.file, []).append(tuple(r)[1:])
    in_order = [row for name in sorted(files) for row in files[name]]
    assert in_order == sorted(in_order) and len(in_order) == read_post_lines(spark, sf0001).count()
    assert max(map(len, files.values())) < 200
