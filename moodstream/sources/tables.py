"""Readers for the service's stored tables.

A *table folder* holds one Parquet dataset per table, named ``{table}.parquet``.
Readers select only the columns a job needs, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POST_LINES = "post_lines"
LABELED_POSTS = "labeled_posts"
REVIEW_FILES = "review_files"
WORD_VECTORS = "word_vectors"
STOP_WORDS = "stop_words"
TRACK_TERMS = "track_terms"
RESULT_MESSAGES = "result_messages"
METRIC_POINTS = "metric_points"

# Declared schemas of the stored tables; streaming reads need them up front.
POST_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])

RESULT_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read one stored table, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POST_LINES, "line_id", "received_at", "topic", "value")


def read_result_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RESULT_MESSAGES, "msg_id", "topic", "received_at", "value")


def read_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STOP_WORDS, "word")


def read_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WORD_VECTORS, "word", "vector")


def read_track_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRACK_TERMS, "term", "added_at")


def read_labeled_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LABELED_POSTS)


def read_review_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVIEW_FILES, "path", "text")


def read_metric_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRIC_POINTS, "point_id", "series", "x", "y")


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of appended Parquet files.

    A table stored as a folder of files is streamed file by file. A table
    stored as one file is streamed from its parent folder, filtered to that
    file's name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
