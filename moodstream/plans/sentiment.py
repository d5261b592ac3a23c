"""Batch sentiment jobs: tokens, Naive Bayes training and scoring, sentence scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.polarity import polarity_from_label
from moodstream.functions.text import strip_newlines, word_tokens
from moodstream.operators import naive_bayes as nb
from moodstream.operators import sentences
from moodstream.operators.parsing import first_arrivals
from moodstream.operators.profiles import dense_tier_counts, with_bucket, with_tier
from moodstream.plans.posts import parse_posts, posts
from moodstream.session import checkpoint_root, work_path
from moodstream.sources.files import (collect_word_list, read_labeled_csv, write_accuracy, write_labeled_csv,
                                      write_predictions)
from moodstream.sources.tables import read_labeled_posts, read_stop_words


def stop_words(spark: SparkSession, folder: str) -> list[str]:
    return collect_word_list(read_stop_words(spark, folder))


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    stops = stop_words(spark, folder)
    return parse_posts(spark, folder).select("line_id", word_tokens(F.col("text"), stops).alias("tokens"))


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return nb.term_rows(post_tokens(spark, folder), "tokens", ["line_id"])


def labeled_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the labelled corpus as headerless CSV, the form it is published in, and read it back: subset, label and text."""
    path = work_path(spark, "labeled-csv")
    write_labeled_csv(read_labeled_posts(spark, folder), path)
    return read_labeled_csv(spark, path).select("subset", "polarity", "status")


def training_rows(spark: SparkSession, folder: str, subset: str, stops: list[str]) -> DataFrame:
    labeled = labeled_csv(spark, folder).filter(F.col("subset") == subset)
    return labeled.select(F.col("polarity").alias("label"), F.col("status"),
                          word_tokens(F.col("status"), stops).alias("tokens"))


# Saved models of this application, keyed by table folder and stop words: the
# jobs of one session that score with the same model train it once.
_SAVED_MODELS: dict[tuple, nb.NaiveBayesModel] = {}


def fit_naive_bayes(spark: SparkSession, folder: str, stops: list[str] | None = None) -> nb.NaiveBayesModel:
    """Train on the 'train' rows, save under the shared work folder and return the saved model.

    Scoring jobs read the saved weight table, so their plans do not carry the
    training lineage; within one application the model is trained once per
    table folder and stop-word list.
    """
    stops = stop_words(spark, folder) if stops is None else stops
    key = (spark.sparkContext.applicationId, folder, tuple(stops))
    if key not in _SAVED_MODELS:
        path = work_path(spark, "naive-bayes-model")
        nb.save(nb.train(training_rows(spark, folder, "train", stops).select("label", "tokens")), path)
        _SAVED_MODELS[key] = nb.load(spark, path)
    return _SAVED_MODELS[key]


def train_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    return fit_naive_bayes(spark, folder).table()


def tune_naive_bayes(spark: SparkSession, folder: str, smoothings: tuple[float, ...] = (0.1, 0.5, 1.0, 2.0, 10.0), folds: int = 5,
                     output: str | None = None) -> DataFrame:
    """Choose the smoothing by cross-validation, and save the model of all training rows with the best one.

    The corpus is counted once, per fold; the scores and the final model all come from those counts. ``output`` is the
    folder of the model, by default a fresh one under the shared work folder.
    """
    stops = stop_words(spark, folder)
    rows = read_labeled_posts(spark, folder).filter(F.col("subset") == "train").select(
        F.pmod("tweet_id", F.lit(folds)).cast("int").alias("fold"), F.col("polarity").alias("label"), word_tokens(F.col("status"), stops).alias("tokens"))
    path = work_path(spark, "naive-bayes-counts")
    nb.feature_counts(rows, ["fold", "label"]).write.parquet(path)
    counts = spark.read.parquet(path)
    # One row per smoothing and fold.
    found = nb.cross_validate(rows, counts, list(smoothings)).collect()
    right = {s: sum(r["correct"] for r in found if r["smoothing"] == s) for s in smoothings}
    best = min(smoothings, key=lambda s: (-right[s], s))
    if found:
        docs = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        whole = counts.groupBy("label", "feature").agg(F.sum("count_cf").alias("count_cf"))
        nb.save(nb.from_counts(whole, docs, smoothing=best), output or work_path(spark, "naive-bayes-model"))
    return spark.createDataFrame([(*r, 100.0 * r["correct"] / r["rows"], r["smoothing"] == best) for r in found],
                                 "smoothing double, fold int, rows long, correct long, accuracy double, best boolean")


def predictions(spark: SparkSession, folder: str, model: nb.NaiveBayesModel, stops: list[str]) -> DataFrame:
    """Held-out rows as (actual, predicted, text)."""
    test = training_rows(spark, folder, "test", stops)
    scored = nb.predict(model, test.select("label", "status", "tokens"))
    return scored.select(F.col("label").cast("double").alias("actual"),
                         F.col("predicted").cast("double").alias("predicted"),
                         strip_newlines(F.col("status")).alias("text"))


def heldout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out (actual, predicted, text) rows of the trained model, without writing them."""
    stops = stop_words(spark, folder)
    return predictions(spark, folder, fit_naive_bayes(spark, folder, stops), stops)


def validate_naive_bayes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Predict the held-out rows and append them as gzip tab-separated text under ``output``.

    ``output`` is by default one folder under the shared work folder, to which every run adds its files.
    """
    rows = heldout_predictions(spark, folder)
    write_predictions(rows, output or f"{checkpoint_root(spark)}/naive-bayes-predictions")
    return rows


def naive_bayes_accuracy(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Held-out accuracy, written over the one stored figure (stamped with the run time) and read back."""
    path = output or f"{checkpoint_root(spark)}/naive-bayes-accuracy"
    write_accuracy(nb.accuracy(heldout_predictions(spark, folder)), path)
    return spark.read.parquet(path).select("rows", "correct", "accuracy")


def nb_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return nb.confusion(heldout_predictions(spark, folder))


def nb_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per label of the held-out predictions, and the accuracy."""
    return nb.classification_report(heldout_predictions(spark, folder))


def naive_bayes_roundtrip(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Held-out predictions from the model after saving and reloading it."""
    stops = stop_words(spark, folder)
    path = model_dir or work_path(spark, "naive-bayes-model")
    nb.save(fit_naive_bayes(spark, folder, stops), path)
    return predictions(spark, folder, nb.load(spark, path), stops)


def score_posts(model: nb.NaiveBayesModel, post_rows: DataFrame, stops: list[str],
                keep: list[str]) -> DataFrame:
    """Naive Bayes label and polarity of each post row (newlines deleted first)."""
    docs = post_rows.select(*keep, word_tokens(strip_newlines(F.col("text")), stops).alias("tokens"))
    return (nb.predict(model, docs, label_out="label")
            .withColumn("polarity", polarity_from_label(F.col("label"))))


def english(post_rows: DataFrame) -> DataFrame:
    """Posts whose language and profile language are both exactly 'en'."""
    return post_rows.filter((F.col("lang") == "en") & (F.col("user_lang") == "en"))


def score_posts_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    stops = stop_words(spark, folder)
    model = fit_naive_bayes(spark, folder, stops)
    return score_posts(model, english(parse_posts(spark, folder)), stops, ["line_id"]) \
        .select("line_id", F.col("label").cast("int"), "polarity")


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    stops = stop_words(spark, folder)
    model = fit_naive_bayes(spark, folder, stops)
    firsts = first_arrivals(posts(spark, folder)).filter(F.col("lang").isNotNull())
    scored = score_posts(model, with_bucket(firsts), stops, ["bucket"])
    return scored.groupBy("bucket").agg(F.count_if(F.col("polarity") == 1).alias("positive"),
                                        F.count_if(F.col("polarity") == 0).alias("neutral"),
                                        F.count_if(F.col("polarity") == -1).alias("negative"))


def sentiment_by_follower_tier(spark: SparkSession, folder: str) -> DataFrame:
    stops = stop_words(spark, folder)
    model = fit_naive_bayes(spark, folder, stops)
    scored = score_posts(model, with_tier(english(parse_posts(spark, folder))), stops, ["tier_index"])
    return dense_tier_counts(scored, [], {"positive": F.col("polarity") == 1,
                                          "neutral": F.col("polarity") == 0,
                                          "negative": F.col("polarity") == -1})


def sentence_sentiments(spark: SparkSession, folder: str) -> DataFrame:
    return sentences.sentence_rows(parse_posts(spark, folder), "line_id")


def weighted_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    scored = sentences.with_sentence_scores(parse_posts(spark, folder).select("line_id", "text"))
    return scored.select("line_id", F.size("sentences").alias("sentences"), F.col("weighted_score").alias("score"),
                         F.col("weighted_polarity").alias("polarity"))


def longest_sentence_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    scored = sentences.with_sentence_scores(parse_posts(spark, folder).select("line_id", "text"))
    return scored.select("line_id", F.col("longest_sentence").alias("sentence"),
                         F.col("longest_polarity").alias("polarity"))
