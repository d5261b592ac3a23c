"""The stored posts, kept free of deleted ones.

The raw stream repeats posts, delivers them late, and names deleted posts in
notices that may come before the post itself. Each micro-batch first adds the
ids that its notices name to a table of deletions, then stores its posts
without all that were ever deleted. A deletion is never lifted, so no later
copy brings a post back. Reading the table drops the posts that were deleted
after they had been stored, and keeps the copy of each post that arrived first.

Both tables grow by a folder per micro-batch; a retried batch replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.operators.parsing import deletion_notices, first_arrivals, parse_posts
from moodstream.streaming import jobs


def keep_stored_posts(lines: DataFrame, settings: jobs.StreamSettings) -> StreamingQuery:
    """Start the job; `read_stored_posts` gives the table.

    The table is the same however the lines are split into micro-batches, and in whatever order they come.
    """
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        deletion_notices(batch).distinct().write.mode("overwrite").parquet(f"{settings.output}/deletions/batch={batch_id}")
        deleted = jobs.read_rows(spark, f"{settings.output}/deletions").filter(F.col("batch") <= batch_id).select("id")
        posts = parse_posts(batch, keep=["received_at"]).select("id", "received_at", "line_id", "user_id", "text")
        posts.join(deleted, "id", "left_anti").write.mode("overwrite").parquet(f"{settings.output}/posts/batch={batch_id}")

    return jobs._start(lines, settings, write, "stored_posts")


def read_stored_posts(spark: SparkSession, settings: jobs.StreamSettings) -> DataFrame:
    """(id, line_id, user_id, text) of the posts that stand at present."""
    deleted = jobs.read_rows(spark, f"{settings.output}/deletions").select("id")
    posts = jobs.read_rows(spark, f"{settings.output}/posts").drop("batch").join(deleted, "id", "left_anti")
    return first_arrivals(posts).select("id", "line_id", "user_id", "text")
