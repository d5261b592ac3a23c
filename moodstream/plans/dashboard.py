"""Batch jobs of the web tier over the stored result topics (``result_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.operators import feed
from moodstream.sources.tables import read_result_messages


def relay_scored_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed.decode_scored_feed(read_result_messages(spark, folder))


def relay_sequence_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed.decode_sequence_feed(read_result_messages(spark, folder))


def merged_feed(spark: SparkSession, folder: str) -> DataFrame:
    messages = read_result_messages(spark, folder)
    return feed.merged_feed(feed.decode_scored_feed(messages), feed.decode_sequence_feed(messages))


def recent_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed.recent_feed(merged_feed(spark, folder))


def post_detail(spark: SparkSession, folder: str) -> DataFrame:
    return feed.post_detail(merged_feed(spark, folder))


def feed_labels(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_labels(merged_feed(spark, folder))


def geo_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return feed.geo_sentiment(relay_scored_feed(spark, folder))


def language_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return feed.language_rollup(read_result_messages(spark, folder))


def follower_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return feed.follower_rollup(read_result_messages(spark, folder))


def sentiment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return feed.sentiment_totals(merged_feed(spark, folder))


def sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    return feed.sentiment_trend(merged_feed(spark, folder))


def trend_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Data of the trend chart: one row for every two seconds, with all methods' totals."""
    return feed.trend_chart(feed.tick_counts(merged_feed(spark, folder)))


def latest_per_tick(spark: SparkSession, folder: str) -> DataFrame:
    return feed.latest_per_tick(read_result_messages(spark, folder))


def recent_windows(spark: SparkSession, folder: str) -> DataFrame:
    return feed.recent_windows(language_rollup(spark, folder))
