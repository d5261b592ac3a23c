"""File formats of the offline jobs: labelled CSV, review folders, word lists, outputs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of the headerless labelled-post CSV.
LABELED_CSV_SCHEMA = T.StructType([
    T.StructField("polarity", T.IntegerType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("status", T.StringType()),
])

# reviews/{train,test}/{pos,neg}/NAME.txt, NAME without '/'.
REVIEW_PATH = r"(?:^|/)reviews/(train|test)/(pos|neg)/([^/]+)\.txt$"

STOP_WORDS_LIMIT = 100_000


# A null is nothing between two commas and an empty text is two quotes. Every
# other character of a text, white space and line breaks included, is kept.
LABELED_CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n",
                       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
# What the reader takes an absent value for, before it turns it into a null. It
# also does so with a text like this, so it is a code point that no text may hold.
ABSENT = "\uffff"


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless quoted CSV of (polarity, id, date, query, user, status), and the subset of files in ``subset=`` folders."""
    return spark.read.schema(LABELED_CSV_SCHEMA).options(**LABELED_CSV_OPTIONS, nullValue=ABSENT, emptyValue="").csv(path)


def write_labeled_csv(df: DataFrame, path: str) -> None:
    """Write labelled posts as headerless CSV; with a column ``subset``, each subset gets a folder of its own."""
    names = [f.name for f in LABELED_CSV_SCHEMA.fields]
    subset = [c for c in df.columns if c == "subset"]
    writer = df.select(*names, *subset).write.mode("overwrite").options(**LABELED_CSV_OPTIONS, nullValue="", emptyValue='""')
    (writer.partitionBy(*subset) if subset else writer).csv(path)


def review_documents(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Labelled review files: split and label from the path; unlabelled files left out."""
    path = F.col(path_col)
    return (files.filter(F.regexp_like(path, F.lit(REVIEW_PATH)))
            .select(path.alias("path"), F.regexp_extract(path, REVIEW_PATH, 1).alias("split"),
                    F.regexp_extract(path, REVIEW_PATH, 2).alias("label"), F.col(text_col).alias("text")))


def read_review_dirs(spark: SparkSession, root: str) -> DataFrame:
    """Read a review folder tree, one row per file with its whole content."""
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .text(root).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
    return review_documents(files)


def collect_word_list(words: DataFrame, col: str = "word", limit: int = STOP_WORDS_LIMIT) -> list[str]:
    """A small word list (stop words) as a Python list, with its size checked."""
    n = words.count()
    if n > limit:
        raise ValueError(f"word list has {n} entries; at most {limit} are inlined into expressions")
    return sorted({r[0] for r in words.select(col).collect() if r[0] is not None})


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Append gzip tab-separated rows with header Actual, Predicted, Text; text untrimmed."""
    (predictions.select(F.col("actual").alias("Actual"), F.col("predicted").alias("Predicted"),
                        F.col("text").alias("Text"))
     .write.mode("append").option("sep", "\t").option("header", "true").option("compression", "gzip")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").option("escape", '"')
     .csv(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema("Actual double, Predicted double, Text string").option("sep", "\t")
            .option("header", "true").option("escape", '"').option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def write_accuracy(figure: DataFrame, path: str, run_time: _dt.datetime | None = None) -> None:
    """Overwrite the one accuracy figure, stamped with the run time."""
    when = run_time or _dt.datetime.now(_dt.timezone.utc)
    (figure.select(F.lit(when).cast("timestamp").alias("run_at"), "rows", "correct", "accuracy")
     .coalesce(1).write.mode("overwrite").parquet(path))


def write_classified(rows: DataFrame, path: str) -> None:
    """Tab-separated geo posts with header ID, ScreenName, Text, Sentiment, Latitude, Longitude."""
    (rows.select(F.col("id").alias("ID"), F.col("name").alias("ScreenName"), F.col("text").alias("Text"),
                 F.col("sentiment").alias("Sentiment"), F.col("lat").alias("Latitude"),
                 F.col("lon").alias("Longitude"))
     .write.mode("overwrite").option("sep", "\t").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
