"""The live jobs run over a stored table: the table is replayed as a stream.

Each function starts the streaming job with an available-now trigger over the
table folder, waits until the input is drained, and returns the rows the job
wrote. Checkpoints and outputs go to a fresh folder under the shared
checkpoint root, so the same call can be repeated safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators import profiles
from moodstream.plans import reviews, sentiment
from moodstream.session import work_path
from moodstream.sources.tables import read_word_vectors
from moodstream.streaming import account_history, jobs, stored_posts


def replay_settings(spark: SparkSession, name: str) -> jobs.StreamSettings:
    root = work_path(spark, name)
    return jobs.StreamSettings(checkpoint=f"{root}/checkpoint", output=f"{root}/output", available_now=True)


def stream_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    stops = sentiment.stop_words(spark, folder)
    model = sentiment.fit_naive_bayes(spark, folder, stops)
    settings = replay_settings(spark, "stream-sentiment")
    jobs.run(jobs.stream_sentiment(jobs.raw_lines_stream(spark, folder), model, stops, settings), settings)
    return jobs.read_rows(spark, f"{settings.output}/rows").drop("batch")


def stream_profile(spark: SparkSession, folder: str) -> DataFrame:
    settings = replay_settings(spark, "stream-profile")
    jobs.run(jobs.stream_profile(jobs.raw_lines_stream(spark, folder), settings), settings)
    return jobs.read_rows(spark, f"{settings.output}/windows").select("branch", "window_id", "bucket", "n")


def stream_sequence_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = reviews.fit_sequence_model(spark, folder)
    settings = replay_settings(spark, "stream-sequence")
    query = jobs.stream_sequence_sentiment(jobs.raw_lines_stream(spark, folder), read_word_vectors(spark, folder),
                                           model, settings)
    jobs.run(query, settings)
    return jobs.read_rows(spark, f"{settings.output}/rows").drop("batch")


def stream_geo_archive(spark: SparkSession, folder: str) -> DataFrame:
    settings = replay_settings(spark, "stream-geo")
    jobs.run(jobs.stream_geo_archive(jobs.raw_lines_stream(spark, folder), settings), settings)
    return jobs.read_rows(spark, f"{settings.output}/rows").drop("batch")


def ingest_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    settings = replay_settings(spark, "raw-store")
    jobs.run(jobs.ingest_raw_lines(jobs.raw_lines_stream(spark, folder), settings), settings)
    return jobs.read_rows(spark, f"{settings.output}/store").select("line_id", "received_at", "topic", "value")


def account_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The account table upserted from the replayed raw stream."""
    settings = replay_settings(spark, "account-profiles")
    jobs.run(jobs.account_profiles(jobs.raw_lines_stream(spark, folder), settings), settings)
    return profiles.profile_columns(jobs.read_latest_version(spark, f"{settings.output}/accounts"))


def account_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's follower tiers over time, kept on the replayed raw stream."""
    settings = replay_settings(spark, "tier-history")
    jobs.run(account_history.keep_tier_history(jobs.raw_lines_stream(spark, folder), settings), settings)
    return account_history.read_tier_history(spark, settings)


def honour_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored posts after the replayed raw stream, without those that a deletion notice names."""
    settings = replay_settings(spark, "stored-posts")
    jobs.run(stored_posts.keep_stored_posts(jobs.raw_lines_stream(spark, folder), settings), settings)
    return stored_posts.read_stored_posts(spark, settings)


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id with its first arrival and copy count, kept on the replayed raw stream."""
    settings = replay_settings(spark, "dedupe-posts")
    jobs.run(jobs.dedupe_posts(jobs.raw_lines_stream(spark, folder), settings), settings)
    return jobs.read_latest_changes(spark, f"{settings.output}/changes", "id").select(
        "id", "line_id", "received_at", "created_at", "copies")


def hourly_language_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per creation hour and language bucket, counted on the replayed raw stream."""
    settings = replay_settings(spark, "hourly-volume")
    jobs.run(jobs.hourly_language_volume(jobs.raw_lines_stream(spark, folder), settings), settings)
    return jobs.read_hourly_volume(spark, settings)


def relay_scored_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded scored-topic rows, relayed from the replayed result stream (rejects quarantined)."""
    settings = replay_settings(spark, "relay-scored")
    jobs.run(jobs.relay_scored_feed(jobs.result_messages_stream(spark, folder), settings), settings)
    return jobs.read_rows(spark, f"{settings.output}/rows").drop("batch")


def relay_sequence_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded sequence-topic rows, relayed from the replayed result stream (rejects quarantined)."""
    settings = replay_settings(spark, "relay-sequence")
    jobs.run(jobs.relay_sequence_feed(jobs.result_messages_stream(spark, folder), settings), settings)
    return jobs.read_rows(spark, f"{settings.output}/rows").drop("batch")


def language_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Language-mix messages folded into five languages, on the replayed result stream."""
    settings = replay_settings(spark, "language-rollup")
    jobs.run(jobs.language_rollup(jobs.result_messages_stream(spark, folder), settings), settings)
    return jobs.read_rows(spark, f"{settings.output}/rollup")


def stream_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Running sentiment totals per method and 2-second tick, kept as streaming state."""
    settings = replay_settings(spark, "stream-trend")
    jobs.run(jobs.stream_trend(jobs.result_messages_stream(spark, folder), settings), settings)
    return jobs.read_rows(spark, f"{settings.output}/trend").select("method", "tick", "positive", "negative")


# Largest difference allowed between the sequence model's probabilities before and after a reload.
ROUNDTRIP_TOLERANCE = 1e-6


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload both models; return held-out Naive Bayes predictions of the reloaded model.

    The sequence model is saved with its optimiser state and reloaded; its
    test-review probabilities before and after are compared with one join
    and aggregate, and a difference above ``ROUNDTRIP_TOLERANCE`` (or a
    review scored on one side only) fails the job.
    """
    before, after = reviews.sequence_model_roundtrip(spark, folder)
    b, a = F.col("before"), F.col("after")
    paired = before.select("path", F.col("p_positive").alias("before")).join(
        after.select("path", F.col("p_positive").alias("after")), "path", "full")
    check = paired.agg(F.max(F.when(a == b, F.lit(0.0)).otherwise(F.abs(a - b))).alias("worst"),
                       F.count_if(a.isNull() | b.isNull()).alias("unpaired")).first()
    if check["unpaired"] or (check["worst"] is not None and not check["worst"] <= ROUNDTRIP_TOLERANCE):
        raise ValueError(f"reloaded sequence model differs: {check.asDict()}")
    return sentiment.naive_bayes_roundtrip(spark, folder)
