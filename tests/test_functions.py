"""Column expressions on small made-up inputs, including the odd cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodstream.functions import posts, text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_language_bucket(spark):
    cases = {"en-gb": "en", "zh-tw": "zh", "jpn": "ja", "spa": "es", "por": "pt", "pol": "pt", "de": "ot",
             "und": "ot", "EN": "ot", "e": "ot", None: None, "ar": "ar", "ko": "ko", "fr": "fr", "jp": "ja"}
    rows = one_col(spark, list(cases)).select("v", posts.language_bucket(F.col("v")).alias("b")).collect()
    assert {r.v: r.b for r in rows} == cases


def test_follower_tiers(spark):
    cases = {-1: "200", 0: "200", 200: "200", 201: "800", 800: "800", 801: "2k", 2000: "2k", 2001: "5k",
             5000: "5k", 5001: "20k", 20000: "20k", 20001: "100k", 100000: "100k", 100001: "1kk",
             1000000: "1kk", 1000001: "1kk+", None: None}
    rows = one_col(spark, list(cases), "int").select(
        "v", posts.follower_tier(F.col("v")).alias("t"), posts.follower_tier_index(F.col("v")).alias("i")).collect()
    assert {r.v: r.t for r in rows} == cases
    assert {r.v: r.i for r in rows}[1000001] == 8 and {r.v: r.i for r in rows}[None] is None


def test_resolve_location(spark):
    ring = [[10.0, 20.0], [10.0, 22.0], [14.0, 22.0], [14.0, 20.0]]
    df = spark.createDataFrame([
        (1, None, None, [ring]),
        (2, None, None, [ring + [[10.0, 20.0]]]),
        (3, 5.0, 6.0, [ring]),
        (4, None, None, None),
        (5, None, None, [[]]),
        (6, -1.0, -1.0, None),
    ], "k int, lat double, lon double, bbox array<array<array<double>>>")
    got = {r.k: (r.loc.lat, r.loc.lon) if r.loc else None for r in df.select(
        "k", posts.resolve_location(F.col("lat"), F.col("lon"), F.col("bbox")).alias("loc")).collect()}
    assert got[1] == (21.0, 12.0)
    assert got[2] == pytest.approx((20.8, 11.6))
    assert got[3] == (5.0, 6.0)
    assert got[4] is None and got[5] is None
    assert got[6] == (-1.0, -1.0)


def test_text_preview(spark):
    short, exact = "a" * 49, "b" * 50
    rows = one_col(spark, [short, exact, None]).select(
        "v", text.text_preview(F.col("v"), F.lit("E")).alias("p")).collect()
    got = {r.v: r.p for r in rows}
    assert got[short] == "E " + short
    assert got[exact] == "E " + exact + ".."
    assert got[None] == "E "


def test_word_tokens(spark):
    cases = {
        "RT @amy: Great match! #football https://t.co/Ab1": ["great", "match"],
        "a smart move": ["smamove"],
        "good\nday": ["goodday"],
        "This is not good": ["good"],
        "see http://x.io/p?q=hello now": ["see", "q", "hello"],
        "café Kindle2 snake_case": ["caf"],
        "I can't wait": ["wait"],
        "@only #tags": [],
    }
    stops = ["a", "i", "is", "not", "this", "can", "t", "now", "the"]
    rows = one_col(spark, list(cases)).select("v", text.word_tokens(F.col("v"), stops).alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


def test_hashed_features(spark):
    expected = {"hello": 165160, "world": 443870, "good": 899864, "bad": 620926, "love": 972912}
    rows = one_col(spark, list(expected)).select("v", text.hashed_feature(F.col("v")).alias("f")).collect()
    assert {r.v: r.f for r in rows} == expected


def test_embedding_tokens(spark):
    rows = one_col(spark, ["Hello, World! <br /><br />it's 2 good", "  ", "a 123 b"]).select(
        "v", text.embedding_tokens(F.col("v")).alias("t")).collect()
    got = {r.v: r.t for r in rows}
    assert got["Hello, World! <br /><br />it's 2 good"] == ["hello", "world", "<br", "><br", ">its", "", "good"]
    assert got["  "] == []
    assert got["a 123 b"] == ["a", "", "b"]


def test_replace_escaped_breaks(spark):
    cases = {"a\\nb\\rc": "a[ ]b[ ]c", "real\nline": "real\nline", "x\\\\ny": "x\\[ ]y", "\\N": "\\N"}
    rows = one_col(spark, list(cases)).select("v", text.replace_escaped_breaks(F.col("v")).alias("r")).collect()
    assert {r.v: r.r for r in rows} == cases


def test_unescape_html_once(spark):
    rows = one_col(spark, ["a &amp; b", "&amp;lt;", "&lt;3 &quot;hi&quot; &gt;"]).select(
        "v", text.unescape_html(F.col("v")).alias("u")).collect()
    assert {r.v: r.u for r in rows} == {"a &amp; b": "a & b", "&amp;lt;": "&lt;", "&lt;3 &quot;hi&quot; &gt;": '<3 "hi" >'}


def test_created_at_reads_offset(spark):
    rows = one_col(spark, ["Sun Mar 01 03:45:13 +0000 2026", "Sun Mar 01 03:45:13 +0530 2026",
                           "2026-03-01 03:45:13", "Sun Mar 01 03:45:13 2026", None]).select(
        "v", posts.parse_created_at(F.col("v")).alias("t")).collect()
    got = {r.v: r.t for r in rows}
    assert got["Sun Mar 01 03:45:13 +0000 2026"] == dt.datetime(2026, 3, 1, 3, 45, 13)
    assert got["Sun Mar 01 03:45:13 +0530 2026"] == dt.datetime(2026, 2, 28, 22, 15, 13)
    assert got["2026-03-01 03:45:13"] is None and got["Sun Mar 01 03:45:13 2026"] is None


def test_post_date_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 3, 45, 13),)], "t timestamp")
    assert df.select(posts.post_date_text(F.col("t"))).first()[0] == "Sun Mar 01 03:45:13 +0000 2026"
