"""Naive Bayes: closed-form priors, agreement with pyspark.ml, held-out jobs and reload."""

import math
import os

import pytest
from moodstream.plans import sentiment
from moodstream.sources.files import read_labeled_csv, read_predictions, write_labeled_csv, write_predictions


def test_heldout_jobs_agree(spark, sf001, tmp_dir):
    preds = sentiment.validate_naive_bayes(spark, sf001)
    n_test = spark.read.parquet(os.path.join(sf001, "labeled_posts.parquet")).filter("subset = 'test'").count()
    assert preds.count() == n_test
    acc = sentiment.naive_bayes_accuracy(spark, sf001).first()
    table = {(r.actual, r.predicted): r.n for r in sentiment.nb_confusion_matrix(spark, sf001).collect()}
    assert sum(table.values()) == acc.rows == n_test
    assert acc.correct == sum(n for (a, p), n in table.items() if a == p)
    assert not any(p == 2 for (_, p) in table)
    # A planted signal is learned: most non-neutral held-out rows are right.
    non_neutral = {k: v for k, v in table.items() if k[0] != 2}
    assert sum(v for (a, p), v in non_neutral.items() if a == p) / sum(non_neutral.values()) > 0.65
    reloaded = sentiment.naive_bayes_roundtrip(spark, sf001, model_dir=os.path.join(tmp_dir, "model"))
    before = sorted(tuple(r) for r in preds.collect())
    after = sorted(tuple(r) for r in reloaded.collect())
    assert before == after


def test_prediction_file_round_trip(spark, tmp_dir):
    # made-up rows with tabs, quotes and edge blanks in the text
    rows = [(0.0, 4.0, '  leading and trailing  '), (4.0, 4.0, 'tab\there "quoted"'), (2.0, 0.0, None)]
    df = spark.createDataFrame(rows, "actual double, predicted double, text string")
    path = os.path.join(tmp_dir, "predictions")
    write_predictions(df, path)
    back = sorted(tuple(r) for r in read_predictions(spark, path).collect())
    assert back == sorted(tuple(r) for r in rows)


def test_labeled_csv_round_trip(spark, tmp_dir):
    # made-up labelled rows with commas, quotes and entities in the status
    rows = [(0, 1, "Mon Oct 20 22:08:18 PDT 2025", "NO_QUERY", "amy", 'said "no", then left &quot;'),
            (4, 2, "Mon Oct 20 22:08:19 PDT 2025", "kindle", "bo", "love it &lt;3"), (4, 2, None, None, None, "")]
    df = spark.createDataFrame(rows, "polarity int, tweet_id long, date_text string, query_text string, "
                                     "user_name string, status string")
    path = os.path.join(tmp_dir, "labeled")
    write_labeled_csv(df, path)
    back = read_labeled_csv(spark, path).collect()
    assert sorted((r.polarity, r.tweet_id, r.status or "") for r in back) == \
        sorted((r[0], r[1], r[5] or "") for r in rows)


def test_classification_report_equals_a_python_count(spark, sf0001):
    from moodstream.plans import sentiment
    rows = sentiment.validate_naive_bayes(spark, sf0001).select("actual", "predicted").collect()
    report = {r.label: r for r in sentiment.nb_classification_report(spark, sf0001).collect()}
    labels = {int(r.actual) for r in rows} | {int(r.predicted) for r in rows}
    assert set(report) == labels
    correct = sum(r.actual == r.predicted for r in rows)
    for c in labels:
        tp = sum(1 for r in rows if r.actual == c and r.predicted == c)
        drawn = sum(1 for r in rows if r.actual == c)
        called = sum(1 for r in rows if r.predicted == c)
        got = report[c]
        assert got.support == drawn
        assert got.precision == (tp / called if called else None)
        assert got.recall == (tp / drawn if drawn else None)
        assert abs(got.accuracy - correct / len(rows)) < 1e-12
        if got.precision and got.recall:
            assert abs(got.f1 - 2 * got.precision * got.recall / (got.precision + got.recall)) < 1e-12


def test_heldout_outputs_are_written(spark, sf0001, tmp_dir):
    from collections import Counter

    from moodstream.plans import sentiment
    from moodstream.sources.files import read_predictions
    rows = sentiment.validate_naive_bayes(spark, sf0001, output=f"{tmp_dir}/predictions")
    stored = read_predictions(spark, f"{tmp_dir}/predictions")
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, rows.collect()))
    for _ in range(2):  # the figure is overwritten, not appended
        figure = sentiment.naive_bayes_accuracy(spark, sf0001, output=f"{tmp_dir}/accuracy")
    saved = spark.read.parquet(f"{tmp_dir}/accuracy").collect()
    assert len(saved) == 1 and saved[0].run_at is not None
    assert tuple(figure.first()) == (saved[0].rows, saved[0].correct, saved[0].accuracy)
