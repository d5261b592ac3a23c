"""Raw stream lines to flat posts, with a quarantine for everything else.

One ``from_json`` pass with a declared schema parses each line. A line either
becomes a post row or a rejected row with the first reason that applies, so
the two outputs split the input exactly and a bad line never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream.functions.posts import parse_created_at
from moodstream.functions.text import unescape_html

USER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("profile_image_url", T.StringType()),
])

# The fields of a post object that the jobs use. Type mismatches null only
# the field concerned (partial results), never the whole line.
POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("lang", T.StringType()),
    T.StructField("user", USER_SCHEMA),
    T.StructField("coordinates", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("place", T.StructType([
        T.StructField("bounding_box", T.StructType([
            T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))]))])),
    T.StructField("_corrupt", T.StringType()),
])
# Only what the JSON standard allows counts as JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", **STRICT_JSON}
DELETION_SCHEMA = "delete struct<status struct<id bigint>>"

POST_COLUMNS = ["line_id", "id", "created_at", "text", "lang", "user_id", "screen_name",
                "user_lang", "image_url", "followers", "lat", "lon", "bbox"]

REJECT_REASONS = ["blank", "not_json", "no_id", "no_created_at", "no_text"]


def with_computed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    The value comes out of a one-row generator, so the optimizer cannot push
    later predicates below it and inline a costly parse into every reference.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def is_one_object(value: Column, parsed_cleanly: Column | None = None) -> Column:
    """Whether a text is exactly one JSON object.

    Parsers stop at the end of the first value, so the text is also read as the first of two array elements: anything
    after the object changes their number. ``parsed_cleanly`` may say that the object itself is known to be sound.
    """
    braces = F.regexp_like(value, F.lit(r"^[ \t\r\n]*\{(?s:.*)\}[ \t\r\n]*$"))
    sound = F.try_parse_json(value).isNotNull()
    if parsed_cleanly is not None:
        sound = F.when(parsed_cleanly, F.lit(True)).otherwise(sound)
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    return F.coalesce(braces & sound & alone, F.lit(False))


def _classified(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Attach the parsed struct ``_p``, typed fields and the reject reason ``_reason``."""
    value = F.col(value_col)
    parsed = F.from_json(value, POST_SCHEMA, PARSE_OPTIONS)
    # Parsed once per line, not once per reference in the validity checks.
    df = with_computed_once(lines, parsed, "_p")
    p = F.col("_p")
    text = F.coalesce(p["extended_tweet"]["full_text"], p["full_text"], p["text"])
    created = parse_created_at(p["created_at"])
    blank = F.regexp_like(F.coalesce(value, F.lit("")), F.lit(r"^[ \t\r\n]*$"))
    # Lines the parser flagged (broken text, or a field of the wrong type, which
    # still yields the others) pay for a second check of the whole text.
    is_object = is_one_object(value, p["_corrupt"].isNull() & p["id"].isNotNull())
    reason = (F.when(blank, F.lit("blank"))
              .when(~is_object, F.lit("not_json"))
              .when(p["id"].isNull(), F.lit("no_id"))
              .when(created.isNull(), F.lit("no_created_at"))
              .when(text.isNull(), F.lit("no_text")))
    return df.withColumn("_text", text).withColumn("_created", created).withColumn("_reason", reason)


def _post_projection(p: Column) -> list[Column]:
    user = p["user"]
    has_user = user.isNotNull()
    point = p["coordinates"]["coordinates"]
    return [
        p["id"].alias("id"),
        F.col("_created").alias("created_at"),
        unescape_html(F.col("_text")).alias("text"),
        p["lang"].alias("lang"),
        user["id"].alias("user_id"),
        user["screen_name"].alias("screen_name"),
        user["lang"].alias("user_lang"),
        user["profile_image_url"].alias("image_url"),
        F.when(has_user, F.coalesce(user["followers_count"], F.lit(-1))).cast("int").alias("followers"),
        F.get(point, 1).alias("lat"),
        F.get(point, 0).alias("lon"),
        p["place"]["bounding_box"]["coordinates"].alias("bbox"),
    ]


def parse_posts(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid posts of raw lines, one row per line (redeliveries repeat).

    ``keep`` names extra input columns (such as ``received_at``) to carry along.
    """
    extra = [F.col(c) for c in (keep or [])]
    df = _classified(lines).filter(F.col("_reason").isNull())
    return df.select(F.col("line_id"), *_post_projection(F.col("_p")), *extra)


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid posts, each with the first reason that applies."""
    df = _classified(lines).filter(F.col("_reason").isNotNull())
    return df.select("line_id", F.col("_reason").alias("reason"), "value")


def split_lines(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both halves from one classification: (posts, rejects)."""
    classified = _classified(lines)
    extra = [F.col(c) for c in (keep or [])]
    posts = classified.filter(F.col("_reason").isNull()).select(
        F.col("line_id"), *_post_projection(F.col("_p")), *extra)
    rejects = classified.filter(F.col("_reason").isNotNull()).select(
        "line_id", F.col("_reason").alias("reason"), "value")
    return posts, rejects


def deletion_notices(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(id, and the columns to keep) of the posts that deletion notices among raw lines name."""
    named = F.from_json("value", DELETION_SCHEMA, STRICT_JSON)["delete"]["status"]["id"]
    notices = with_computed_once(lines.filter(F.col("value").contains("delete")), named, "id")
    return notices.filter(F.col("id").isNotNull() & is_one_object(F.col("value"))).select("id", *(keep or []))


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the first arrival (received_at, then line_id) and the copy count.

    ``min`` over a struct ordered by the arrival key is a plain partial
    aggregate, so a hot id is combined map-side before the shuffle.
    """
    first = F.min(F.struct("received_at", "line_id", "created_at"))
    return (posts.groupBy("id")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("id", F.col("_first.line_id").alias("line_id"),
                    F.col("_first.received_at").alias("received_at"),
                    F.col("_first.created_at").alias("created_at"), "copies"))


def first_arrivals(posts: DataFrame) -> DataFrame:
    """Keep the whole first-arriving row of each post id."""
    cols = [c for c in posts.columns if c != "id"]
    first = F.min(F.struct(F.col("received_at"), F.col("line_id"), *[F.col(c) for c in cols
                                                                      if c not in ("received_at", "line_id")]))
    return posts.groupBy("id").agg(first.alias("_f")).select("id", "_f.*")
