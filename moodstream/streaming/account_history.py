"""The history of each account's follower tier, corrected when posts arrive late.

A late post can lengthen a version, split it, or join its neighbours. So the
job keeps the first copy of every post, and each micro-batch works out anew the
versions of the accounts that it touches; the versions of all others are taken
over as they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.operators import parsing, profiles
from moodstream.streaming import jobs

HISTORY = "user_id bigint, version int, tier string, valid_from timestamp, valid_to timestamp, posts bigint"


def keep_tier_history(lines: DataFrame, settings: jobs.StreamSettings) -> StreamingQuery:
    """Start the job; `read_tier_history` gives the table.

    Micro-batch n writes generation n of the history from the one before, so a batch that is tried again writes the
    same table again, and a run without new lines changes nothing.
    """
    spark = lines.sparkSession
    posts = parsing.parse_posts(lines, keep=["received_at"])
    first = parsing.first_arrivals(posts.select("id", "received_at", "line_id", "user_id", "followers", "created_at"))
    write_changes = jobs._change_writer(settings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id)
        changes = spark.read.parquet(f"{settings.output}/changes").filter(F.col("batch_id") <= batch_id).drop("batch")
        # An earlier copy that arrives late may name another account, so accounts the post had before count too.
        changed = changes.filter(F.col("batch_id") == batch_id).select("id")
        touched = changes.join(changed, "id", "left_semi").filter("user_id is not null").select("user_id").distinct()
        ids = changes.join(touched, "user_id", "left_semi").select("id").distinct()
        latest = jobs.latest_changes(changes.join(ids, "id", "left_semi"), "id").join(touched, "user_id", "left_semi")
        history = profiles.tier_versions(latest)
        before = _generation(spark, settings, batch_id - 1)
        if before is not None:
            history = history.unionByName(before.join(touched, "user_id", "left_anti"))
        history.write.mode("overwrite").parquet(f"{settings.output}/history/generation={batch_id}")

    return jobs._start(first, settings, handle, "tier_history", "update")


def _generation(spark: SparkSession, settings: jobs.StreamSettings, last: int) -> DataFrame | None:
    """The newest generation up to the given one; none before the first."""
    try:
        saved = spark.read.parquet(f"{settings.output}/history")
    except AnalysisException:
        return None
    newest = saved.filter(F.col("generation") <= last).agg(F.max("generation")).first()[0]
    return None if newest is None else saved.filter(F.col("generation") == newest).drop("generation")


def read_tier_history(spark: SparkSession, settings: jobs.StreamSettings) -> DataFrame:
    """(user_id, version, tier, valid_from, valid_to, posts) as the last micro-batch left it."""
    found = _generation(spark, settings, (1 << 62))
    return spark.createDataFrame([], HISTORY) if found is None else found
