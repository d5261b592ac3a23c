"""Batch jobs of grouped chart statistics over ``metric_points`` and post locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators import clustering, profiles, stats
from moodstream.plans.posts import parse_posts
from moodstream.sources.tables import read_metric_points

BLOBS_SERIES = "blobs"


def numeric_rows(spark: SparkSession, folder: str) -> DataFrame:
    return stats.numeric_rows(read_metric_points(spark, folder))


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.summary_stats(numeric_rows(spark, folder))


def quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.quantiles(numeric_rows(spark, folder))


def regress_linear(spark: SparkSession, folder: str) -> DataFrame:
    return stats.regress_linear(numeric_rows(spark, folder))


def regress_origin(spark: SparkSession, folder: str) -> DataFrame:
    return stats.regress_origin(numeric_rows(spark, folder))


def regress_exponential(spark: SparkSession, folder: str) -> DataFrame:
    return stats.regress_exponential(numeric_rows(spark, folder))


def regress_logarithmic(spark: SparkSession, folder: str) -> DataFrame:
    return stats.regress_logarithmic(numeric_rows(spark, folder))


def regress_polynomial(spark: SparkSession, folder: str, order: int = 2) -> DataFrame:
    return stats.regress_polynomial(numeric_rows(spark, folder), order)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.histogram(numeric_rows(spark, folder))


def kmeans(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    blobs = numeric_rows(spark, folder).filter(F.col("series") == BLOBS_SERIES)
    return clustering.kmeans(blobs, k)


def bisecting_kmeans(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    blobs = numeric_rows(spark, folder).filter(F.col("series") == BLOBS_SERIES)
    return clustering.bisecting_kmeans(blobs, k)


def location_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    located = profiles.post_locations(parse_posts(spark, folder)).select(
        "line_id", F.col("lat").alias("x"), F.col("lon").alias("y"))
    return clustering.kmeans(located, k, id_col="line_id", names=("cluster", "c_lat", "c_lon"))
