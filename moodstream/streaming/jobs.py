"""Structured Streaming jobs over the raw post stream and the result topics.

Stateless jobs score each micro-batch with the same batch operators the
offline jobs use, inside ``foreachBatch``. Writes are keyed by batch id and
overwrite their own folder, so a retried batch replaces its earlier attempt
and a restart from the checkpoint neither loses nor doubles output.

Count windows span micro-batches: each batch numbers its records after the
count carried from the previous batch, and keeps the last ``size - 1``
records as state, stored per batch id under the checkpoint folder. Batches
must arrive in arrival order (received_at, then line_id) for the stream to
equal the batch result.
"""

from __future__ import annotations

import datetime as _dt
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.posts import original_image_url, post_date_text
from moodstream.functions.records import encode_scored, follower_mix_line, language_mix_json, location_line, \
    scored_json
from moodstream.functions.text import embedding_tokens, strip_newlines
from moodstream.operators import feed, naive_bayes, profiles, sentences, sequences
from moodstream.operators.count_windows import DEFAULT_SIZE, DEFAULT_SLIDE, number_in_order, window_ids
from moodstream.operators import parsing
from moodstream.operators.parsing import parse_posts, split_lines
from moodstream.plans.sentiment import english, score_posts
from moodstream.sources import tables
from moodstream.sources.files import write_classified

log = logging.getLogger(__name__)

BATCH_INTERVAL = "15 seconds"
RUN_MINUTES = 60
# Raw lines that one task sorts and writes, about 100 MB.
LINES_PER_FILE = 200_000


@dataclass
class StreamSettings:
    """Where a job keeps its checkpoint and outputs, and how it is triggered."""
    checkpoint: str
    output: str
    available_now: bool = False
    interval: str = BATCH_INTERVAL
    run_minutes: float = RUN_MINUTES


def raw_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw post table as a stream of appended Parquet files."""
    return tables.stream_table(spark, folder, tables.POST_LINES, tables.POST_LINES_SCHEMA, max_files_per_trigger)


def result_messages_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored result topics as a stream of appended Parquet files."""
    return tables.stream_table(spark, folder, tables.RESULT_MESSAGES, tables.RESULT_MESSAGES_SCHEMA,
                               max_files_per_trigger)


def kafka_lines_stream(spark: SparkSession, servers: str, topics: str, starting: str = "latest") -> DataFrame:
    """Raw lines from Kafka topics as (line_id, received_at, topic, value).

    ``line_id`` is made from partition and offset, and ``received_at`` is the
    broker timestamp. Needs the Spark Kafka connector on the classpath.
    """
    src = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting).load())
    return src.select((F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("line_id"),
                      F.col("timestamp").alias("received_at"), "topic", F.col("value").cast("string").alias("value"))


def publish(df: DataFrame, value_col: str, path: str) -> None:
    """Write one text message per row (the file stand-in for a topic)."""
    df.select(F.col(value_col).alias("value")).write.mode("overwrite").text(path)


def publish_kafka(df: DataFrame, value_col: str, servers: str, topic: str) -> None:
    """Write keyless string messages to a Kafka topic (at-least-once)."""
    (df.select(F.col(value_col).cast("string").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def _start(stream: DataFrame, settings: StreamSettings, handler: Callable[[DataFrame, int], None],
           name: str, mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", f"{settings.checkpoint}/{name}")
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if settings.available_now \
        else writer.trigger(processingTime=settings.interval)
    return writer.start()


def run(query: StreamingQuery, settings: StreamSettings) -> StreamingQuery:
    """Block until the input is drained (available-now) or the run length has passed, then stop."""
    if settings.available_now:
        query.awaitTermination()
    else:
        query.awaitTermination(settings.run_minutes * 60)
        query.stop()
    return query


def _non_empty(batch: DataFrame) -> bool:
    return not batch.isEmpty()


# ---------------------------------------------------------------------------------------------
# live sentiment: sentence-level and Naive Bayes scores, one delimited record per post


def scored_rows(posts: DataFrame, model: naive_bayes.NaiveBayesModel, stops: list[str], session_tz: str = "UTC"
                ) -> DataFrame:
    """English posts with both scores, in the published field layout."""
    en = english(posts).withColumn("_clean", strip_newlines(F.col("text")))
    with_nlp = sentences.with_sentence_scores(en, "_clean", prefix="_s_") \
        .withColumn("nlp", F.col("_s_weighted_polarity"))
    keep = ["line_id", "id", "screen_name", "_clean", "nlp", "lat", "lon", "image_url", "created_at"]
    scored = score_posts(model, with_nlp.select(*keep, F.col("_clean").alias("text")), stops, keep)
    return scored.select("line_id", F.col("id").cast("string").alias("id"), F.col("screen_name").alias("name"),
                         F.col("_clean").alias("text"), F.col("nlp").cast("int"), F.col("polarity").alias("nb"),
                         F.lit(0).alias("dl"), "lat", "lon", original_image_url(F.col("image_url")).alias("image"),
                         post_date_text(F.col("created_at"), session_tz).alias("date"))


def encoded(rows: DataFrame) -> DataFrame:
    return rows.withColumn("message", encode_scored(*[F.col(c) for c in
                                                      ["id", "name", "text", "nlp", "nb", "dl", "lat", "lon",
                                                       "image", "date"]]))


def stream_sentiment(lines: DataFrame, model: naive_bayes.NaiveBayesModel, stops: list[str],
                     settings: StreamSettings) -> StreamingQuery:
    """Score English posts per micro-batch; publish delimited records and keep the rows."""
    spark = lines.sparkSession
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _non_empty(batch):
            return
        rows = scored_rows(parse_posts(batch), model, stops, tz)
        ensure = encoded(rows).persist()
        try:
            ensure.drop("message").write.mode("overwrite").parquet(f"{settings.output}/rows/batch={batch_id}")
            publish(ensure.orderBy("line_id"), "message", f"{settings.output}/tweet_result/batch={batch_id}")
        finally:
            ensure.unpersist()

    # Blank lines are dropped before parsing; anything else unparsable is skipped by the parser.
    return _start(lines.filter(F.length(F.trim(F.col("value"))) > 0), settings, handle, "stream_sentiment")


# ---------------------------------------------------------------------------------------------
# live profile: count windows carried across micro-batches


def _state_path(settings: StreamSettings, branch: str, batch_id: int) -> str:
    return f"{settings.checkpoint}/window_state/{branch}/batch={batch_id}"


def _previous_state(spark: SparkSession, settings: StreamSettings, branch: str, batch_id: int
                    ) -> tuple[int, DataFrame | None]:
    """Count and carried records committed by the latest batch before ``batch_id``.

    The state of batch ``batch_id - 1`` is read directly; only when that batch
    wrote none (it was empty) are the earlier states listed.
    """
    def unpack(state: DataFrame) -> tuple[int, DataFrame]:
        count = state.agg(F.max("total")).first()[0] or 0
        return int(count), state.filter(F.col("seq").isNotNull()).select("seq", "key")

    try:
        return unpack(spark.read.parquet(_state_path(settings, branch, batch_id - 1)))
    except AnalysisException:
        pass
    root = f"{settings.checkpoint}/window_state/{branch}"
    try:
        saved = spark.read.parquet(root)
    except AnalysisException:
        return 0, None
    last = saved.filter(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
    if last is None:
        return 0, None
    return unpack(saved.filter(F.col("batch") == last).drop("batch"))


def windows_in_batch(records: DataFrame, prev_count: int, carried: DataFrame | None,
                     size: int = DEFAULT_SIZE, slide: int = DEFAULT_SLIDE) -> tuple[DataFrame, DataFrame, int]:
    """Windows completed by this batch and the state to carry.

    Returns (per-window key counts, new carried state, new total).
    """
    numbered, n = number_in_order(records.select("received_at", "line_id", "key"), ["received_at", "line_id"])
    total = prev_count + n
    fresh = numbered.select((F.col("seq") + F.lit(prev_count)).alias("seq"), "key")
    both = fresh if carried is None else carried.select("seq", "key").unionByName(fresh)
    first_new_window = prev_count // slide + 1
    windowed = (both.withColumn("window_id", F.explode(window_ids(F.col("seq"), total, size, slide)))
                .filter(F.col("window_id") >= first_new_window))
    counts = windowed.groupBy("window_id", "key").agg(F.count(F.lit(1)).alias("n"))
    keep_from = total - (size - 1)
    state = both.filter(F.col("seq") > keep_from).withColumn("total", F.lit(total).cast("long"))
    return counts, state, total


def _save_state(state: DataFrame, total: int, path: str) -> None:
    spark = state.sparkSession
    marker = spark.createDataFrame([(None, None, total)], "seq long, key string, total long")
    state.select("seq", F.col("key").cast("string"), "total").unionByName(marker).coalesce(1) \
        .write.mode("overwrite").parquet(path)


def stream_profile(lines: DataFrame, settings: StreamSettings, size: int = DEFAULT_SIZE,
                   slide: int = DEFAULT_SLIDE) -> StreamingQuery:
    """Language and follower mix over count windows, and post locations, per micro-batch."""
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _non_empty(batch):
            return
        posts = parse_posts(batch, keep=["received_at"]).persist()
        try:
            branches = {
                "lang": profiles.with_bucket(posts.filter(F.col("lang").isNotNull()))
                .select("received_at", "line_id", F.col("bucket").alias("key")),
                "fans": profiles.with_tier(posts.filter(F.col("followers").isNotNull()))
                .select("received_at", "line_id", F.col("tier_index").cast("string").alias("key")),
            }
            for branch, records in branches.items():
                prev, carried = _previous_state(spark, settings, branch, batch_id)
                counts, state, total = windows_in_batch(records, prev, carried, size, slide)
                counts = counts.persist()
                if branch == "lang":
                    rows = counts.select(F.lit("lang").alias("branch"), "window_id", F.col("key").alias("bucket"), "n")
                    per_window = counts.groupBy("window_id").agg(
                        F.collect_list("key").alias("_k"), F.collect_list("n").alias("_n"))
                    published = per_window.select("window_id", language_mix_json(F.col("_k"), F.col("_n"))
                                                  .alias("message"))
                    topic = "lang_stat"
                else:
                    dense = profiles.dense_tier_counts(counts.withColumn("tier_index", F.col("key").cast("int")),
                                                       ["window_id"], weight="n")
                    rows = dense.select(F.lit("fans").alias("branch"), "window_id", F.col("tier").alias("bucket"), "n")
                    per_window = dense.groupBy("window_id").agg(
                        F.sort_array(F.collect_list(F.struct("tier_index", "n"))).alias("_t"))
                    published = per_window.select("window_id", follower_mix_line(
                        F.transform("_t", lambda t: t["n"])).alias("message"))
                    topic = "fans_stat"
                rows.write.mode("overwrite").parquet(f"{settings.output}/windows/branch={branch}/batch={batch_id}")
                publish(published.orderBy("window_id"), "message", f"{settings.output}/{topic}/batch={batch_id}")
                counts.unpersist()
                _save_state(state, total, _state_path(settings, branch, batch_id))
            located = profiles.post_locations(posts)
            publish(located.orderBy("line_id").select(location_line(F.col("lat"), F.col("lon"), F.col("created_ms"))
                                                      .alias("message")),
                    "message", f"{settings.output}/location/batch={batch_id}")
        finally:
            posts.unpersist()

    return _start(lines, settings, handle, "stream_profile")


# ---------------------------------------------------------------------------------------------
# live sequence-model scores


def sequence_scores(posts: DataFrame, vectors: DataFrame, model, min_chars: int = 5,
                    vocabulary: tuple | None = None, dtype=sequences.SCORE_DTYPE) -> DataFrame:
    """Eligible posts with ``p_positive`` from the sequence model on the serving layout.

    With ``vocabulary`` (the broadcastable word table of
    ``sequences.vocabulary_table``) scoring is a narrow map over the posts;
    without it the tokens are joined to ``vectors`` and gathered per post.
    """
    eligible = posts.filter(F.col("user_id").isNotNull() & (F.length("text") >= min_chars))
    base = eligible.select("line_id", "id", "screen_name", "text", "lat", "lon", "created_at")
    if vocabulary is not None:
        scored = sequences.score_serving(model, base.withColumn("tokens", embedding_tokens(F.col("text"))),
                                         vocabulary, dtype=dtype)
    else:
        seqs = sequences.serving_sequences(eligible, vectors, min_chars=min_chars)
        arrays = (seqs.groupBy("line_id", "length")
                  .agg(F.sort_array(F.collect_list(F.struct("step", "vector"))).alias("_s"))
                  .select("line_id", "length", F.transform("_s", lambda s: s["step"]).alias("steps_at"),
                          F.transform("_s", lambda s: s["vector"]).alias("vectors")))
        joined = (base.join(arrays, "line_id", "left")
                  .withColumn("length", F.coalesce(F.col("length"), F.lit(sequences.MAX_STEPS)))
                  .withColumn("steps_at", F.coalesce(F.col("steps_at"), F.array().cast("array<int>")))
                  .withColumn("vectors", F.coalesce(F.col("vectors"), F.array().cast("array<array<float>>"))))
        scored = sequences.score(model, joined, layout="padded", length_col="length", dtype=dtype)
    return scored


def sequence_rows(posts: DataFrame, vectors: DataFrame, model, session_tz: str = "UTC",
                  min_chars: int = 5, vocabulary: tuple | None = None) -> DataFrame:
    """Every eligible post scored by the sequence model, in the published field layout."""
    scored = sequence_scores(posts, vectors, model, min_chars, vocabulary)
    return scored.select("line_id", F.concat(F.lit("dl4j"), F.col("id").cast("string")).alias("id"),
                         F.col("screen_name").alias("name"), "text", F.lit(0).alias("nlp"), F.lit(0).alias("nb"),
                         sequences.dl_polarity(F.col("p_positive")).alias("dl"), "lat", "lon",
                         F.lit("dl4j").alias("image"), post_date_text(F.col("created_at"), session_tz).alias("date"))


def stream_sequence_sentiment(lines: DataFrame, vectors: DataFrame, model, settings: StreamSettings
                              ) -> StreamingQuery:
    spark = lines.sparkSession
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    vocabulary = sequences.vocabulary_table(vectors, model.config.input_size)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _non_empty(batch):
            return
        posts, rejects = split_lines(batch)
        bad = rejects.count()
        if bad:
            log.warning("batch %d: skipped %d lines that are not valid posts", batch_id, bad)
        rows = sequence_rows(posts, vectors, model, tz, vocabulary=vocabulary).persist()
        try:
            rows.write.mode("overwrite").parquet(f"{settings.output}/rows/batch={batch_id}")
            msgs = rows.withColumn("message", scored_json(*[F.col(c) for c in
                                                             ["id", "name", "text", "nlp", "nb", "dl", "lat", "lon",
                                                              "image", "date"]]))
            publish(msgs.orderBy("line_id"), "message", f"{settings.output}/sequence_result/batch={batch_id}")
        finally:
            rows.unpersist()

    eligible = lines.filter(F.length(F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")) > 5)
    return _start(eligible, settings, handle, "stream_sequence_sentiment")


# ---------------------------------------------------------------------------------------------
# side job: raw archive and geo-tagged English posts as TSV


def _batch_time(spark: SparkSession, settings: StreamSettings, batch_id: int) -> str:
    """The batch's time as yyyyMMddHHmmss, fixed at its first attempt so a retry reuses it."""
    path = f"{settings.checkpoint}/batch_times/batch={batch_id}"
    try:
        return spark.read.text(path).first()[0]
    except AnalysisException:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
        spark.createDataFrame([(stamp,)], "value string").coalesce(1).write.mode("overwrite").text(path)
        return stamp


def geo_rows(posts: DataFrame) -> DataFrame:
    """English posts with an exact point, scored by their longest sentence."""
    en_point = posts.filter((F.col("lang") == "en") & (F.col("user_lang") == "en") & F.col("lat").isNotNull()
                            & F.col("lon").isNotNull())
    scored = sentences.with_sentence_scores(en_point, "text", prefix="_s_")
    return scored.select("line_id", "id", F.col("screen_name").alias("name"),
                         strip_newlines(F.col("text")).alias("text"),
                         F.col("_s_longest_polarity").alias("sentiment"), "lat", "lon")


def stream_geo_archive(lines: DataFrame, settings: StreamSettings) -> StreamingQuery:
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _non_empty(batch):
            return
        stamp = _batch_time(spark, settings, batch_id)
        batch.write.mode("overwrite").option("compression", "gzip").json(f"{settings.output}/raw/{stamp}")
        rows = geo_rows(parse_posts(batch)).persist()
        try:
            rows.write.mode("overwrite").parquet(f"{settings.output}/rows/batch={batch_id}")
            write_classified(rows, f"{settings.output}/classified/{stamp}")
        finally:
            rows.unpersist()

    return _start(lines, settings, handle, "stream_geo_archive")


# ---------------------------------------------------------------------------------------------
# ingest, hourly volume and relays


def ingest_raw_lines(lines: DataFrame, settings: StreamSettings, lines_per_file: int = LINES_PER_FILE) -> StreamingQuery:
    """Append every raw line unchanged to the raw store, sorted by arrival within each topic.

    A micro-batch of more than ``lines_per_file`` lines is cut into ranges of arrival, each written by a task of
    its own; the names of the files follow the order of the ranges.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        n = batch.count()
        if not n:
            return
        order = ["topic", "received_at", "line_id"]
        (batch.select("line_id", "received_at", "topic", "value")
         .repartitionByRange(math.ceil(n / lines_per_file), *order).sortWithinPartitions(*order)
         .write.mode("overwrite").parquet(f"{settings.output}/store/batch={batch_id}"))

    return _start(lines, settings, handle, "ingest_raw_lines")


def hourly_language_volume(lines: DataFrame, settings: StreamSettings, horizon: str | None = None
                           ) -> StreamingQuery:
    """First copies of posts on the stream, for counts per creation hour; late posts count in their own hour.

    Redeliveries may differ and may overtake each other, so the state of each
    post id is its first copy by arrival time, and each micro-batch writes the
    ids whose first copy changed. ``read_hourly_volume`` counts them. The state
    grows with the number of distinct posts (use a RocksDB state store on a
    cluster). With ``horizon`` (such as "2 days") it is bounded: only
    redeliveries within that time are dropped, and the copy read first stands.
    """
    posts = parse_posts(lines, keep=["received_at"]).select("id", "received_at", "line_id", "created_at", "lang")
    if horizon is None:
        first, mode = parsing.first_arrivals(posts), "update"
    else:
        first, mode = posts.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(["id"]), "append"
    return _start(first, settings, _change_writer(settings), "hourly_language_volume", mode)


def read_hourly_volume(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Posts per creation hour and language bucket, from what ``hourly_language_volume`` has written."""
    return profiles.hourly_language_volume(read_latest_changes(spark, f"{settings.output}/changes", "id"))


def _change_writer(settings: StreamSettings) -> Callable[[DataFrame, int], None]:
    """A handler that writes each micro-batch's changed rows into a folder of its own."""
    def handle(changes: DataFrame, batch_id: int) -> None:
        changes.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{settings.output}/changes/batch={batch_id}")

    return handle


def dedupe_posts(lines: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """One row per post id on the stream: first arrival and copy count, as streaming state.

    The aggregation keyed by id runs in update mode, so each micro-batch
    writes only the ids it touched, with their full current state; a
    redelivery in a later batch updates its id (copies) instead of adding a
    row. ``read_latest_changes`` turns the change log into the table.
    """
    table = parsing.dedupe_posts(parse_posts(lines, keep=["received_at"]))
    return _start(table, settings, _change_writer(settings), "dedupe_posts", "update")


def _table_version(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The table version written by the latest batch before ``batch_id`` (None before the first)."""
    try:
        return spark.read.parquet(f"{root}/version={batch_id - 1}")
    except AnalysisException:
        pass
    try:
        saved = spark.read.parquet(root)
    except AnalysisException:
        return None
    last = saved.filter(F.col("version") < batch_id).agg(F.max("version")).first()[0]
    return None if last is None else saved.filter(F.col("version") == last).drop("version")


def account_profiles(lines: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Upsert one profile per account from the raw stream into a versioned account table.

    Every copy of a post may bring a newer state, but the post counts once, so
    the copies of each post are folded in streaming state. Each micro-batch
    merges its accounts into the previous version and writes version
    ``batch_id``; a retried batch rebuilds the same version from the same
    predecessor, and a rerun with no new input writes nothing.
    """
    spark = lines.sparkSession
    posts = profiles.fold_copies(parse_posts(lines, keep=["received_at"]))
    root = f"{settings.output}/accounts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _non_empty(batch):
            return
        merged = profiles.merge_profiles(_table_version(spark, root, batch_id), profiles.account_updates(batch))
        merged.write.mode("overwrite").parquet(f"{root}/version={batch_id}")

    return _start(posts, settings, handle, "account_profiles", "update")


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of a versioned table."""
    saved = spark.read.parquet(root)
    last = saved.agg(F.max("version")).first()[0]
    return saved.filter(F.col("version") == last).drop("version")


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """The current rows of an update-mode change log: the latest written row of each key."""
    cols = [c for c in changes.columns if c not in (key, "batch", "batch_id")]
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return changes.groupBy(key).agg(latest.alias("_l")).select(key, "_l.*")


def read_latest_changes(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The current table of a stored change log."""
    return latest_changes(spark.read.parquet(path), key)


def relay_scored_feed(messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Decode the delimited topic per batch; quarantine rejects; relay JSON to the dashboard."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _non_empty(batch):
            return
        rows = feed.decode_scored_feed(batch).persist()
        try:
            rows.write.mode("overwrite").parquet(f"{settings.output}/rows/batch={batch_id}")
            feed.scored_feed_rejects(batch).write.mode("overwrite") \
                .parquet(f"{settings.output}/rejects/batch={batch_id}")
            msgs = rows.withColumn("message", scored_json(*[F.col(c) for c in
                                                             ["id", "name", "text", "nlp", "nb", "dl", "lat", "lon",
                                                              "image", "date"]]))
            publish(msgs.orderBy("msg_id"), "message", f"{settings.output}/dashboard/batch={batch_id}")
        finally:
            rows.unpersist()

    return _start(messages, settings, handle, "relay_scored_feed")


def relay_sequence_feed(messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _non_empty(batch):
            return
        feed.decode_sequence_feed(batch).write.mode("overwrite").parquet(f"{settings.output}/rows/batch={batch_id}")
        feed.sequence_feed_rejects(batch).write.mode("overwrite") \
            .parquet(f"{settings.output}/rejects/batch={batch_id}")

    return _start(messages, settings, handle, "relay_sequence_feed")


def language_rollup(messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Fold language-mix messages per batch; broken messages are skipped, the stream goes on."""
    rolled = feed.language_rollup(messages)
    return (rolled.writeStream.queryName("language_rollup").format("parquet")
            .option("checkpointLocation", f"{settings.checkpoint}/language_rollup")
            .trigger(**({"availableNow": True} if settings.available_now else {"processingTime": settings.interval}))
            .start(f"{settings.output}/rollup"))


def stream_trend(messages: DataFrame, settings: StreamSettings, tick_seconds: int = 2) -> StreamingQuery:
    """Sentiment totals maintained on the stream of result topics, for the trend chart.

    Per-(method, tick) counts are the streaming aggregation state, so each
    message is counted once however long the stream runs; the state grows with
    the covered time span, not with the number of messages. Each batch
    rewrites the running totals from that state.
    """
    merged = feed.merged_feed(feed.decode_scored_feed(messages), feed.decode_sequence_feed(messages))
    counts = feed.tick_counts(merged, tick_seconds)

    def handle(state: DataFrame, batch_id: int) -> None:
        feed.running_totals(state, ["method"], {"positive": "_p", "negative": "_n"}).write.mode("overwrite").parquet(f"{settings.output}/trend")

    return (counts.writeStream.queryName("stream_trend").outputMode("complete")
            .option("checkpointLocation", f"{settings.checkpoint}/stream_trend")
            .foreachBatch(handle)
            .trigger(**({"availableNow": True} if settings.available_now else {"processingTime": settings.interval}))
            .start())


def read_rows(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read back the rows a job wrote (all batches)."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)
