"""Batch jobs over the raw post stream table (``post_lines``).

Each function takes a session and a table folder and returns a DataFrame.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.text import replace_escaped_breaks as _replace_escaped_breaks
from moodstream.operators import parsing, profiles
from moodstream.session import work_path
from moodstream.sources.tables import read_post_lines, read_track_terms

ARRIVAL = ["received_at"]


def posts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid posts with their arrival time."""
    return parsing.parse_posts(read_post_lines(spark, folder), keep=ARRIVAL)


def parse_posts(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.parse_posts(read_post_lines(spark, folder))


def reject_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write the lines that are not valid posts, each with its reason, to a quarantine table and read it back.

    ``quarantine`` defaults to a fresh folder under the shared work folder.
    """
    path = quarantine or work_path(spark, "quarantine")
    parsing.reject_lines(read_post_lines(spark, folder)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.dedupe_posts(posts(spark, folder))


def first_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id, the first arrival."""
    return parsing.first_arrivals(posts(spark, folder))


def replace_escaped_breaks(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_post_lines(spark, folder)
    return lines.select("line_id", _replace_escaped_breaks(F.col("value")).alias("value"))


def read_json_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw lines with a schema inferred from every JSON object line.

    Inference is one distributed aggregate (``schema_of_variant_agg``) that
    merges the shapes of all object lines with partial aggregation, so no
    line is collected and none is skipped; the whole table is then parsed
    with the merged schema. Lines that do not fit come back with null fields
    and the raw text in ``_corrupt_record``.
    """
    lines = read_post_lines(spark, folder)
    objects = lines.filter(F.regexp_like("value", F.lit(r"^\s*\{")))
    shape = objects.select(F.schema_of_variant_agg(F.try_parse_json("value"))).first()[0]
    if not shape or not shape.startswith("OBJECT<"):
        return lines.select("line_id")
    schema = variant_shape_to_ddl(shape)
    parsed = F.from_json("value", f"{schema[:-1]}, _corrupt_record: STRING>",
                         {"columnNameOfCorruptRecord": "_corrupt_record"})
    return lines.select("line_id", parsed.alias("_j")).select("line_id", "_j.*")


def variant_shape_to_ddl(shape: str) -> str:
    """A merged variant shape (``OBJECT<name: TYPE, ...>``) as a struct type string.

    Objects become structs with quoted field names; exact decimals become
    doubles, as JSON inference reads numbers with fractions.
    """
    ddl = re.sub(r"(<|, )([^<>,:`]+): ", lambda m: f"{m.group(1)}`{m.group(2)}`: ", shape)
    ddl = ddl.replace("OBJECT<", "STRUCT<")
    return re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)


def track_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.track_keywords(parse_posts(spark, folder), read_track_terms(spark, folder))


def account_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.account_profiles(posts(spark, folder))


def top_posters(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_posters(parse_posts(spark, folder))


def hourly_language_volume(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hourly_language_volume(first_posts(spark, folder))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.language_mix(posts(spark, folder))


def follower_mix(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.follower_mix(posts(spark, folder))


def post_locations(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.post_locations(parse_posts(spark, folder))


def follower_tier_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.follower_tier_totals(parse_posts(spark, folder))


def distinct_authors_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.distinct_authors_approx(parse_posts(spark, folder))


def follower_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.follower_quantiles_approx(parse_posts(spark, folder))
