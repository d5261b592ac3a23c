"""Raw line parsing: every line is a post or a reject with one reason."""

import datetime as dt
import json

from pyspark.sql import functions as F

from moodstream.operators import parsing

# Made-up raw stream lines: a good post and one line for each way a line can be bad.
POST = {"created_at": "Mon Apr 01 13:09:52 +0000 2019", "id": 1, "text": "Great &amp; fun!",
        "lang": "en", "user": {"id": 7, "screen_name": "user_1", "lang": "en", "followers_count": 201,
                               "profile_image_url": "http://example.com/1_normal.jpg"},
        "coordinates": {"coordinates": [114.25, 22.5]}}


def lines(spark, values):
    return spark.createDataFrame([(i, dt.datetime(2026, 3, 1, 0, 0, i), "t", v) for i, v in enumerate(values)],
                                 "line_id long, received_at timestamp, topic string, value string")


def test_reasons_and_split(spark):
    cut = json.dumps(POST)[:60]
    no_followers = dict(POST, id=9, user={"id": 8, "screen_name": "x", "lang": None})
    extended = dict(POST, id=10, text="cut…", extended_tweet={"full_text": "the whole text"})
    values = [json.dumps(POST), "", " \t\r\n", "\n", "420", cut, "prose here", "[1, 2]",
              '{"limit":{"track":5}}', json.dumps(dict(POST, id="12")), json.dumps({"id": 3, "text": "x"}),
              json.dumps(dict(POST, id=4, created_at="2019-04-01")), json.dumps({k: v for k, v in POST.items()
                                                                                  if k != "text"} | {"id": 5}),
              json.dumps(no_followers), json.dumps(extended), json.dumps(dict(POST, id=11, user=None))]
    df = lines(spark, values)
    posts, rejects = parsing.split_lines(df)
    reasons = {r.line_id: r.reason for r in rejects.collect()}
    assert reasons == {1: "blank", 2: "blank", 3: "blank", 4: "not_json", 5: "not_json", 6: "not_json",
                       7: "not_json", 8: "no_id", 9: "no_id", 10: "no_created_at", 11: "no_created_at",
                       12: "no_text"}
    kept = {r.line_id: r for r in posts.collect()}
    assert set(kept) | set(reasons) == set(range(len(values))) and not set(kept) & set(reasons)
    first = kept[0]
    assert first.text == "Great & fun!" and first.lat == 22.5 and first.lon == 114.25
    assert first.followers == 201 and first.user_id == 7
    assert kept[13].followers == -1
    assert kept[14].text == "the whole text"
    assert kept[15].user_id is None and kept[15].followers is None and kept[15].screen_name is None


def test_dedupe_keeps_first_arrival(spark):
    v = json.dumps(POST)
    df = spark.createDataFrame([(5, dt.datetime(2026, 3, 1, 1), "t", v), (2, dt.datetime(2026, 3, 1, 2), "t", v),
                                (9, dt.datetime(2026, 3, 1, 1), "t", v)],
                               "line_id long, received_at timestamp, topic string, value string")
    out = parsing.dedupe_posts(parsing.parse_posts(df, keep=["received_at"])).collect()
    assert len(out) == 1 and out[0].line_id == 5 and out[0].copies == 3


def test_no_line_fails_the_job(spark):
    junk = ["{", "}", "{\"id\": 1, \"text\": [1, 2], \"created_at\": 5}", "\u0000", "{\"id\": 1e400}", "null"]
    posts, rejects = parsing.split_lines(lines(spark, junk))
    assert posts.count() + rejects.count() == len(junk)
    assert rejects.filter(F.col("reason").isNull()).count() == 0


def test_variant_shape_becomes_a_struct_type(spark):
    from pyspark.sql import functions as F

    from moodstream.plans.posts import variant_shape_to_ddl
    shape = ("OBJECT<a b: STRING, geo: OBJECT<coordinates: ARRAY<DECIMAL(9,6)>, type: STRING>, "
             "id: BIGINT, tags: ARRAY<OBJECT<x: BOOLEAN>>>")
    ddl = variant_shape_to_ddl(shape)
    assert ddl == ("STRUCT<`a b`: STRING, `geo`: STRUCT<`coordinates`: ARRAY<DOUBLE>, `type`: STRING>, "
                   "`id`: BIGINT, `tags`: ARRAY<STRUCT<`x`: BOOLEAN>>>")
    row = spark.createDataFrame([('{"a b": "v", "geo": {"coordinates": [1.5, 2.25]}, "id": 7}',)], "value string") \
        .select(F.from_json("value", ddl).alias("j")).first()["j"]
    assert row["a b"] == "v" and row["geo"]["coordinates"] == [1.5, 2.25] and row["id"] == 7


def test_rejects_land_in_the_quarantine_table(spark, sf0001, tmp_dir):
    from moodstream.operators import parsing
    from moodstream.plans import posts
    from moodstream.sources.tables import read_post_lines
    got = posts.reject_lines(spark, sf0001, quarantine=f"{tmp_dir}/quarantine")
    expected = parsing.reject_lines(read_post_lines(spark, sf0001))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.count() > 0 and got.columns == ["line_id", "reason", "value"]


def test_only_one_whole_json_object_is_a_post(spark):
    post = '{"id": 1, "created_at": "Sun Mar 01 03:45:13 +0000 2026", "text": "made up for the test"'
    good = [post + "}", f" {post}}}\n", post + ', "user": {"id": "no number"}}']
    bad = [post, post + "} junk", post + "}" + post + "}", post + "}, {}", post + "}]", post + "}]}", post + ', "x": NaN}',
           post.replace('"', "'") + "}", post + ',"x": "line\nbreak"}', "[" + post + "}]"]
    lines = spark.createDataFrame(list(enumerate(good + bad)), "line_id long, value string")
    assert {r.line_id for r in parsing.parse_posts(lines).collect()} == set(range(len(good)))
    assert {r.reason for r in parsing.reject_lines(lines).collect()} == {"not_json"}
