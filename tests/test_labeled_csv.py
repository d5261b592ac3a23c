"""The labelled corpus comes back from headerless CSV character for character. All posts are made up for the test."""

import tempfile

from moodstream.plans import sentiment
from moodstream.sources.tables import read_labeled_posts

TEXTS = [None, "", " ", "  both ends  ", 'say "hi", then', '"', '""', "\\", 'ends in \\"', "line\nbreak", "carriage\r\nreturn", "lone\rreturn", "tab\t",
         "a,b,,c", "#hash", "&quot;&lt;3", "é 日本 \U0001F600", "null", "\\N", "NaN", "\x00nul", "﻿mark", "'", ","]


def test_every_text_survives(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(4, i, "Mon Oct 20 22:08:18 PDT 2025", "NO_QUERY", "someone", t, ("train", "test")[i % 2]) for i, t in enumerate(TEXTS + TEXTS[:3])]
    spark.createDataFrame(rows, "polarity int, tweet_id long, date_text string, query_text string, user_name string, status string, subset string") \
        .write.parquet(f"{folder}/labeled_posts.parquet")
    found = sentiment.labeled_csv(spark, folder).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((r[6], r[0], r[5])) for r in rows)


def test_the_stored_corpus_survives(spark, sf001):
    before = read_labeled_posts(spark, sf001).select("subset", "polarity", "status")
    after = sentiment.labeled_csv(spark, sf001)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty() and after.columns == before.columns
