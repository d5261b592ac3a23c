"""Audience profiles over parsed posts: mixes, tiers, accounts, volumes, locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.posts import (FOLLOWER_TIERS, TIER_LABELS, epoch_floor, follower_tier,
                                        follower_tier_index, language_bucket, resolve_location)
from moodstream.functions.text import keyword_words, term_words
from moodstream.operators.count_windows import (DEFAULT_SIZE, DEFAULT_SLIDE, ROW_BITS, count_windows,
                                                sort_into_ranges, window_counts)

ARRIVAL_ORDER = ["received_at", "line_id"]
TIER_COUNT = len(FOLLOWER_TIERS) + 1


def with_bucket(posts: DataFrame) -> DataFrame:
    return posts.withColumn("bucket", language_bucket(F.col("lang")))


def with_tier(posts: DataFrame) -> DataFrame:
    return (posts.withColumn("tier_index", follower_tier_index(F.col("followers")))
            .withColumn("tier", follower_tier(F.col("followers"))))


def dense_tier_counts(df: DataFrame, group_cols: list[str], count_cols: dict[str, object] | None = None,
                      weight: str | None = None) -> DataFrame:
    """Exactly one row per group and tier (zeros kept) from rows with ``tier_index``.

    Conditional counts (or sums of ``weight``) in a single aggregate, then an
    explode of eight structs: no join against a tier list and no cross product.
    """
    conds = count_cols or {"n": F.lit(True)}
    aggs = []
    for i in range(1, TIER_COUNT + 1):
        for name, cond in conds.items():
            hit = (F.col("tier_index") == i) & cond
            agg = F.count_if(hit) if weight is None else \
                F.coalesce(F.sum(F.when(hit, F.col(weight))), F.lit(0)).cast("long")
            aggs.append(agg.alias(f"_{name}_{i}"))
    grouped = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("tier_index"), F.lit(TIER_LABELS[i - 1]).alias("tier"),
                              *[F.col(f"_{name}_{i}").alias(name) for name in conds])
                     for i in range(1, TIER_COUNT + 1)])
    return grouped.select(*group_cols, F.explode(rows).alias("_t")).select(*group_cols, "_t.*")


def language_mix(posts: DataFrame, size: int = DEFAULT_SIZE, slide: int = DEFAULT_SLIDE) -> DataFrame:
    """Posts per language bucket in each count window (posts with a language)."""
    records = with_bucket(posts.filter(F.col("lang").isNotNull()))
    return window_counts(records, "bucket", ARRIVAL_ORDER, size, slide)


def follower_mix(posts: DataFrame, size: int = DEFAULT_SIZE, slide: int = DEFAULT_SLIDE) -> DataFrame:
    """Posts per follower tier in each count window of posts with a user; 8 rows per window."""
    records = with_tier(posts.filter(F.col("followers").isNotNull())).select(*ARRIVAL_ORDER, "tier_index")
    windowed, _ = count_windows(records, ARRIVAL_ORDER, size, slide)
    return dense_tier_counts(windowed, ["window_id"])


def follower_tier_totals(posts: DataFrame) -> DataFrame:
    """Posts per follower tier over the whole input; exactly eight rows."""
    return dense_tier_counts(with_tier(posts.filter(F.col("followers").isNotNull())), [])


def post_locations(posts: DataFrame) -> DataFrame:
    """Resolved location (point, else place centre) and creation time in epoch ms."""
    loc = resolve_location(F.col("lat"), F.col("lon"), F.col("bbox"))
    return (posts.select("line_id", loc.alias("_loc"), F.unix_millis("created_at").alias("created_ms"))
            .filter(F.col("_loc").isNotNull())
            .select("line_id", F.col("_loc.lat").alias("lat"), F.col("_loc.lon").alias("lon"), "created_ms"))


def track_keywords(posts: DataFrame, terms: DataFrame, broadcast_limit: int = 100_000) -> DataFrame:
    """(line, term) pairs where every word of the term is among the post's words.

    Post words join term words on equality (an equi-join, broadcast when the
    term list is under ``broadcast_limit`` words), and a match is a term
    whose every word was found.
    """
    term_rows = (terms.select("term", F.explode(F.array_distinct(term_words(F.col("term")))).alias("word"))
                 .withColumn("words", F.count(F.lit(1)).over(Window.partitionBy("term"))))
    n_words = term_rows.count()
    term_side = F.broadcast(term_rows) if n_words <= broadcast_limit else term_rows
    post_words = posts.select("line_id", "id", F.explode(keyword_words(F.col("text"))).alias("word"))
    return (post_words.join(term_side, "word")
            .groupBy("line_id", "id", "term", "words").agg(F.count(F.lit(1)).alias("_hit"))
            .filter(F.col("_hit") == F.col("words"))
            .select("line_id", "id", "term"))


def account_profiles(posts: DataFrame) -> DataFrame:
    """One profile per account: latest state, tier, distinct posts, first and last seen.

    The latest post is the greatest (created_at, received_at, line_id); ``max``
    over that struct aggregates partially, so the hot bot account is folded
    map-side.
    """
    with_user = posts.filter(F.col("user_id").isNotNull())
    latest = F.max(F.struct("created_at", "received_at", "line_id", "screen_name", "image_url", "followers"))
    return (with_user.groupBy("user_id")
            .agg(latest.alias("_l"), F.count_distinct("id").alias("posts"),
                 F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
            .select("user_id", F.col("_l.screen_name").alias("screen_name"),
                    F.col("_l.image_url").alias("image_url"), F.col("_l.followers").alias("followers"),
                    follower_tier(F.col("_l.followers")).alias("tier"), "posts", "first_seen", "last_seen"))


def fold_copies(posts: DataFrame) -> DataFrame:
    """One row per account and post id, from all copies of the post: latest state, first and last seen.

    ``new`` is whether all copies came in one micro-batch of a stream (whose time is the same for all its rows). In
    the changes that a batch writes, these are the posts that no batch before it had.
    """
    latest = F.max(F.struct("created_at", "received_at", "line_id", "screen_name", "image_url", "followers"))
    timed = posts.filter(F.col("user_id").isNotNull()).withColumn("_now", F.current_timestamp())
    return (timed.groupBy("user_id", "id")
            .agg(latest.alias("latest"), F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
                 (F.min("_now") == F.max("_now")).alias("new")))


def account_updates(folded: DataFrame) -> DataFrame:
    """Per account, from rows of ``fold_copies``: latest-state struct, new posts, first and last seen."""
    return folded.groupBy("user_id").agg(F.max("latest").alias("latest"), F.count_if("new").alias("posts"),
                                         F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def profile_updates(posts: DataFrame) -> DataFrame:
    """The account rows of a table of posts."""
    return account_updates(fold_copies(posts))


def tier_versions(posts: DataFrame) -> DataFrame:
    """Each account's follower tiers in order: a version for every run of posts with the same tier.

    ``posts`` has id, user_id, created_at and followers, one row per post. Posts are sorted into ranges by account,
    time and id, and runs are first found within a range; only these short runs are then put together per account, so
    an account with a third of all posts is no single task's work.
    """
    rows = posts.select("user_id", "created_at", "id", follower_tier(F.col("followers")).alias("tier"))
    placed = sort_into_ranges(rows, ["user_id", "created_at", "id"]).withColumn("_range", F.shiftright("_at", ROW_BITS))

    def runs(table: DataFrame, keys: list[str], n: Column) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("_at")
        starts = (~F.col("tier").eqNullSafe(F.lag("tier").over(order)) | F.lag("_at").over(order).isNull()).cast("int")
        marked = table.withColumn("_starts", starts).withColumn("version", F.sum("_starts").over(order).cast("int"))
        return marked.groupBy(*keys, "version").agg(F.min("_at").alias("_at"), F.first("tier").alias("tier"),
                                                    F.min("created_at").alias("created_at"), F.sum(n).alias("posts"))

    short = runs(placed, ["user_id", "_range"], F.lit(1)).drop("version")
    whole = runs(short, ["user_id"], F.col("posts"))
    following = F.lead("created_at").over(Window.partitionBy("user_id").orderBy("version"))
    return whole.select("user_id", "version", "tier", F.col("created_at").alias("valid_from"), following.alias("valid_to"), "posts")


def merge_profiles(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the account table ``current`` (both as ``profile_updates`` rows).

    The newer state wins by (created_at, received_at, line_id), so an older
    post never overwrites a newer one; post counts add, which is exact
    because each post id reaches the table once.
    """
    both = updates if current is None else current.select(*updates.columns).unionByName(updates)
    return both.groupBy("user_id").agg(F.max("latest").alias("latest"), F.sum("posts").alias("posts"),
                                       F.min("first_seen").alias("first_seen"),
                                       F.max("last_seen").alias("last_seen"))


def profile_columns(table: DataFrame) -> DataFrame:
    """The account table as published: state fields, tier, posts, first and last seen."""
    return table.select("user_id", F.col("latest.screen_name").alias("screen_name"),
                        F.col("latest.image_url").alias("image_url"), F.col("latest.followers").alias("followers"),
                        follower_tier(F.col("latest.followers")).alias("tier"), F.col("posts").cast("long"),
                        "first_seen", "last_seen")


def top_posters(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most distinct posts, rank 1..k (ties by user_id)."""
    counts = (posts.filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count_distinct("id").alias("posts")))
    top = counts.orderBy(F.desc("posts"), F.asc("user_id")).limit(k)
    # The window runs over the k rows left after the top-k, not over the data.
    rank = F.row_number().over(Window.orderBy(F.desc("posts"), F.asc("user_id")))
    return top.select(rank.cast("int").alias("rank"), "user_id", "posts")


def hourly_language_volume(first_posts: DataFrame) -> DataFrame:
    """Posts per creation hour (UTC) and language bucket, from one row per post id."""
    return (with_bucket(first_posts.filter(F.col("lang").isNotNull()))
            .withColumn("hour", epoch_floor(F.col("created_at"), 3600))
            .groupBy("hour", "bucket").agg(F.count(F.lit(1)).alias("posts")))


def distinct_authors_approx(posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct authors per language bucket from an HLL sketch per bucket.

    Sketches are built partially per task and merged, so the shuffle carries
    one small sketch per bucket and task rather than the author ids.
    """
    return (with_bucket(posts.filter(F.col("lang").isNotNull() & F.col("user_id").isNotNull()))
            .groupBy("bucket")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("authors")))


def follower_quantiles_approx(posts: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate follower quantiles per language bucket (values present in the data)."""
    grouped = (with_bucket(posts.filter(F.col("lang").isNotNull() & F.col("followers").isNotNull()))
               .groupBy("bucket")
               .agg(F.percentile_approx("followers", list(qs), accuracy).alias("_v")))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("followers"))
    return (grouped.select("bucket", F.explode(pairs).alias("_p"))
            .select("bucket", F.col("_p.q").alias("q"), F.col("_p.followers").cast("int").alias("followers")))
