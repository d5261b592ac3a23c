"""Web-tier tables: decoded result topics, the live feed and the chart roll-ups.

Every operator here is a projection, a grouped aggregate or a per-group
top-k, so each works on a table and, inside ``foreachBatch``, on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.polarity import mood, mood_emoji
from moodstream.functions.posts import epoch_floor
from moodstream.functions.records import decode_scored, missing_point_to_null, scored_reject_reason
from moodstream.functions.text import text_preview
from moodstream.operators.parsing import with_computed_once

FEED_COLUMNS = ["msg_id", "received_at", "id", "name", "text", "nlp", "nb", "dl", "lat", "lon", "image", "date"]
SCORED_TOPIC = "tweet_result"
SEQUENCE_TOPIC = "sequence_result"
LANGUAGE_TOPIC = "lang_stat"
FOLLOWER_TOPIC = "fans_stat"
ROLLUP_LANGUAGES = ["en", "fr", "es", "pt"]
# Follower-mix fields (1-based) folded into each of the five display bands.
FOLLOWER_BANDS = [[1, 2], [3], [4], [5], [6, 7, 8]]
METHODS = ["nlp", "nb", "dl"]
DAY_SECONDS = 86_400
INTEGER_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def decode_scored_feed(messages: DataFrame) -> DataFrame:
    """Typed rows of the delimited scored topic; broken records give no row."""
    rec = decode_scored(F.col("value"))
    lat, lon = missing_point_to_null(F.col("_r.lat"), F.col("_r.lon"))
    decoded = with_computed_once(_topic(messages, SCORED_TOPIC).select("msg_id", "received_at", "value"), rec, "_r")
    return (decoded.filter(F.col("_r").isNotNull())
            .select("msg_id", "received_at", "_r.id", "_r.name", "_r.text", "_r.nlp", "_r.nb", "_r.dl",
                    lat.alias("lat"), lon.alias("lon"), "_r.image", "_r.date")
            .select(*FEED_COLUMNS))


def scored_feed_rejects(messages: DataFrame) -> DataFrame:
    """Quarantine rows of the scored topic: msg_id, reason, value."""
    return (_topic(messages, SCORED_TOPIC)
            .select("msg_id", scored_reject_reason(F.col("value")).alias("reason"), "value")
            .filter(F.col("reason").isNotNull()))


def _sequence_valid(v: Column) -> Column:
    id_type = F.schema_of_variant(F.variant_get(v, "$.id", "variant"))
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")) & (id_type == "STRING"),
                      F.lit(False))


def decode_sequence_feed(messages: DataFrame) -> DataFrame:
    """Typed rows of the JSON sequence-model topic; id must be a JSON string."""
    v = F.try_parse_json(F.col("value"))

    def get(path: str, dtype: str) -> Column:
        return F.try_variant_get(F.col("_v"), path, dtype)

    rows = (with_computed_once(_topic(messages, SEQUENCE_TOPIC).select("msg_id", "received_at", "value"), v, "_v")
            .filter(_sequence_valid(F.col("_v"))))
    lat, lon = missing_point_to_null(get("$.latitude", "double"), get("$.longitude", "double"))
    return rows.select("msg_id", "received_at", get("$.id", "string").alias("id"),
                       get("$.name", "string").alias("name"), get("$.text", "string").alias("text"),
                       get("$.nlpPolarity", "int").alias("nlp"), get("$.nbPolarity", "int").alias("nb"),
                       get("$.dlPolarity", "int").alias("dl"), lat.alias("lat"), lon.alias("lon"),
                       get("$.image", "string").alias("image"), get("$.date", "string").alias("date"))


def sequence_feed_rejects(messages: DataFrame) -> DataFrame:
    v = F.try_parse_json(F.col("value"))
    return (_topic(messages, SEQUENCE_TOPIC).select("msg_id", v.alias("_v"), "value")
            .filter(~_sequence_valid(F.col("_v")))
            .select("msg_id", F.when(F.col("_v").isNull(), F.lit("not_json"))
                    .otherwise(F.lit("no_string_id")).alias("reason"), "value"))


def merged_feed(scored: DataFrame, sequence: DataFrame) -> DataFrame:
    """Both feeds appended, tagged 'scored' and 'sequence'; no de-duplication."""
    cols = ["msg_id", "feed"] + FEED_COLUMNS[1:]
    return (scored.withColumn("feed", F.lit("scored")).select(*cols)
            .unionByName(sequence.withColumn("feed", F.lit("sequence")).select(*cols)))


def recent_feed(feed: DataFrame, n: int = 2000) -> DataFrame:
    """Newest ``n`` rows per feed; rank 1 is the newest.

    ``row_number() <= n`` over a per-feed window lets Spark insert a partial
    group limit before the shuffle, so each task forwards at most ``n`` rows
    per feed.
    """
    w = Window.partitionBy("feed").orderBy(F.desc("received_at"), F.desc("msg_id"))
    return (feed.select("feed", "msg_id", "received_at").withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n).select("feed", F.col("rank").cast("int"), "msg_id"))


def _minus_one_to_null(c: Column) -> Column:
    return F.when(c == -1, F.lit(None).cast("double")).otherwise(c)


def post_detail(feed: DataFrame) -> DataFrame:
    """First record per feed id; shows the sequence score for 'dl4j' images, else the other two."""
    first = F.min(F.struct("received_at", "msg_id", "name", "text", "image", "nlp", "nb", "dl", "lat", "lon"))
    g = feed.groupBy("id").agg(first.alias("_f"))
    shown = F.when(F.col("_f.image") == "dl4j", F.lit("dl")).otherwise(F.lit("nlp_nb"))
    return g.select("id", F.col("_f.msg_id").alias("msg_id"), F.col("_f.name").alias("name"),
                    F.col("_f.text").alias("text"), shown.alias("shown"),
                    F.when(shown == "nlp_nb", F.col("_f.nlp")).alias("nlp"),
                    F.when(shown == "nlp_nb", F.col("_f.nb")).alias("nb"),
                    F.when(shown == "dl", F.col("_f.dl")).alias("dl"),
                    _minus_one_to_null(F.col("_f.lat")).alias("lat"),
                    _minus_one_to_null(F.col("_f.lon")).alias("lon"))


def _method_rows(feed: DataFrame) -> DataFrame:
    """(row, method, polarity): nlp and nb for scored rows, dl for sequence rows."""
    per_method = F.when(F.col("feed") == "scored", F.array(
        F.struct(F.lit("nlp").alias("method"), F.col("nlp").alias("polarity")),
        F.struct(F.lit("nb").alias("method"), F.col("nb").alias("polarity")))).otherwise(F.array(
            F.struct(F.lit("dl").alias("method"), F.col("dl").alias("polarity"))))
    return feed.withColumn("_m", F.explode(per_method)) \
        .withColumn("method", F.col("_m.method")).withColumn("polarity", F.col("_m.polarity")).drop("_m")


def feed_labels(feed: DataFrame) -> DataFrame:
    rows = _method_rows(feed.select("msg_id", "feed", "text", "nlp", "nb", "dl"))
    m = mood(F.col("method"), F.col("polarity"))
    return (rows.withColumn("mood", m).withColumn("emoji", mood_emoji(F.col("mood")))
            .select("msg_id", "method", "polarity", "mood", "emoji",
                    text_preview(F.col("text"), F.col("emoji")).alias("preview")))


def _counted(rows: DataFrame) -> DataFrame:
    """Positive / negative flags per method: 0 is not counted for nlp and nb."""
    pos = F.coalesce(F.col("polarity") == 1, F.lit(False))
    neg = F.when(F.col("method") == "dl", ~pos).otherwise(F.coalesce(F.col("polarity") == -1, F.lit(False)))
    return rows.withColumn("_pos", pos.cast("long")).withColumn("_neg", neg.cast("long"))


def sentiment_totals(feed: DataFrame) -> DataFrame:
    counted = _counted(_method_rows(feed.select("feed", "nlp", "nb", "dl")))
    totals = counted.groupBy("method").agg(F.sum("_pos").alias("positive"), F.sum("_neg").alias("negative"))
    methods = feed.sparkSession.createDataFrame([(m,) for m in METHODS], "method string")
    # Three fixed methods; a method with no rows still reports zeros.
    return (methods.join(F.broadcast(totals), "method", "left")
            .select("method", F.coalesce("positive", F.lit(0)).alias("positive"),
                    F.coalesce("negative", F.lit(0)).alias("negative")))


def tick_counts(feed: DataFrame, tick_seconds: int = 2) -> DataFrame:
    """Positive and negative rows per method and tick of arrival time (a plain grouped sum)."""
    counted = _counted(_method_rows(feed.select("feed", "received_at", "nlp", "nb", "dl")))
    return (counted.withColumn("tick", epoch_floor(F.col("received_at"), tick_seconds))
            .groupBy("method", "tick").agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")))


def running_totals(per_tick: DataFrame, keys: list[str], totals: dict[str, str]) -> DataFrame:
    """Totals up to the end of each tick: ``totals`` maps each new column to the per-tick counts that it adds up.

    The sum has two levels, so that no task holds the whole time span: ticks are summed within their day, and a table
    with one row for each day gives what all days before it add.
    """
    dated = per_tick.withColumn("_day", F.floor(F.unix_seconds("tick") / DAY_SECONDS))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(*keys, "_day").agg(*[F.sum(c).alias(c) for c in totals.values()])
    days = days.select(*keys, "_day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before{c}") for c in totals.values()])
    today = Window.partitionBy(*keys, "_day").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    return dated.join(days, [*keys, "_day"]).select(
        *keys, "tick", *[(F.col(f"_before{c}") + F.sum(c).over(today)).alias(name) for name, c in totals.items()])


def sentiment_trend(feed: DataFrame, tick_seconds: int = 2) -> DataFrame:
    """Running totals per method, sampled at each tick in which the method's feed had rows.

    Counting is a grouped sum per (method, tick); the running sum then runs
    over ticks, whose number depends on the time span, not on the number of rows.
    """
    return running_totals(tick_counts(feed, tick_seconds), ["method"], {"positive": "_p", "negative": "_n"})


def trend_chart(per_tick: DataFrame, tick_seconds: int = 2) -> DataFrame:
    """The running totals of all methods side by side at every tick, from the per-tick counts of ``tick_counts``.

    Ticks run from the first to the last of any method without gaps; a tick without posts repeats the last totals.
    ``label`` is the time of day in UTC as the chart's axis shows it, without leading zeros.
    """
    columns = {f"{m}_{name}": (m, c) for m in METHODS for name, c in (("positive", "_p"), ("negative", "_n"))}
    counts = per_tick.groupBy("tick").agg(*[F.sum(F.when(F.col("method") == m, F.col(c)).otherwise(0)).alias(f"_{name}")
                                            for name, (m, c) in columns.items()])
    second = F.unix_seconds("tick")
    span = per_tick.agg(F.min(second).alias("_first"), F.max(second).alias("_last")).filter("_first is not null")
    # Days first, then the ticks of each day, so that a long time span is filled in many tasks.
    days = span.select("*", F.explode(F.sequence(F.floor(F.col("_first") / DAY_SECONDS), F.floor(F.col("_last") / DAY_SECONDS))).alias("_day"))
    step = F.lit(tick_seconds).cast("long")
    opens = F.ceil(F.greatest("_first", F.col("_day") * DAY_SECONDS) / step) * step
    closes = F.least("_last", (F.col("_day") + 1) * DAY_SECONDS - 1)
    ticks = days.repartition("_day").filter(opens <= closes).select(F.explode(F.sequence(opens, closes, step)).alias("_second"))
    ticks = ticks.select(F.timestamp_seconds("_second").alias("tick"))
    filled = ticks.join(counts, "tick", "left").fillna(0)
    chart = running_totals(filled, [], {name: f"_{name}" for name in columns})
    time = [F.pmod(F.floor(F.unix_seconds("tick") / unit), F.lit(size)).cast("string") for unit, size in ((3600, 24), (60, 60), (1, 60))]
    return chart.select("tick", F.concat_ws(":", *time).alias("label"), *columns)


def geo_sentiment(scored: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Rows, mean nb and mean nlp per grid cell of ``cell_degrees``."""
    located = scored.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (located.groupBy(F.floor(F.col("lat") / cell_degrees).cast("int").alias("cell_lat"),
                            F.floor(F.col("lon") / cell_degrees).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("nb").alias("mean_nb"), F.avg("nlp").alias("mean_nlp")))


def language_rollup(messages: DataFrame) -> DataFrame:
    """Fold each valid language-mix message into en, fr, es, pt and other."""
    v = F.try_parse_json(F.col("value"))
    m = F.try_variant_get(v, "$", "map<string,variant>")
    rows = _topic(messages, LANGUAGE_TOPIC).select("msg_id", "received_at", m.alias("_m"))
    ok = F.forall(F.map_values(F.col("_m")),
                  lambda x: F.schema_of_variant(x).isin(*INTEGER_VARIANT_TYPES)
                  & (F.try_variant_get(x, "$", "bigint") >= 0))
    counts = F.transform_values(F.col("_m"), lambda k, x: F.try_variant_get(x, "$", "bigint"))
    valid = rows.filter(F.col("_m").isNotNull() & F.coalesce(ok, F.lit(False))).withColumn("_c", counts)
    total = F.aggregate(F.map_values(F.col("_c")), F.lit(0).cast("long"), lambda a, x: a + x)
    named = {lang: F.coalesce(F.element_at(F.col("_c"), F.lit(lang)), F.lit(0).cast("long"))
             for lang in ROLLUP_LANGUAGES}
    other = total - sum(named.values(), F.lit(0).cast("long"))
    return valid.select("msg_id", "received_at", *[c.alias(k) for k, c in named.items()], other.alias("other"))


def _follower_fields(messages: DataFrame) -> DataFrame:
    """Valid follower-mix messages with their eight counts ``_c``."""
    parts = F.split(F.col("value"), r"\|", -1)
    ok = (F.size(parts) == 8) & F.forall(parts, lambda p: F.regexp_like(p, F.lit("^[0-9]+$")))
    counts = F.transform(parts, lambda p: p.try_cast("bigint"))
    return (_topic(messages, FOLLOWER_TOPIC)
            .select("msg_id", "received_at", F.coalesce(ok, F.lit(False)).alias("_ok"), counts.alias("_c"))
            .filter(F.col("_ok") & F.forall("_c", lambda c: c.isNotNull()))
            .drop("_ok"))


def follower_rollup(messages: DataFrame) -> DataFrame:
    """Fold each valid 8-tier follower message into 5 bands with their shares."""
    rows = _follower_fields(messages)
    total = F.aggregate(F.col("_c"), F.lit(0).cast("long"), lambda a, x: a + x)
    bands = F.array(*[F.struct(F.lit(i + 1).alias("band"),
                               sum((F.get(F.col("_c"), f - 1) for f in fields), F.lit(0).cast("long")).alias("n"))
                      for i, fields in enumerate(FOLLOWER_BANDS)])
    return (rows.select("msg_id", total.alias("_total"), F.explode(bands).alias("_b"))
            .select("msg_id", F.col("_b.band").alias("band"), F.col("_b.n").alias("n"),
                    F.when(F.col("_total") > 0, F.col("_b.n") / F.col("_total")).alias("share")))


def latest_per_tick(messages: DataFrame, tick_seconds: int = 3) -> DataFrame:
    """Newest valid language-mix and follower-mix message per tick."""
    lang = language_rollup(messages).select("msg_id", "received_at").withColumn("topic", F.lit(LANGUAGE_TOPIC))
    fans = _follower_fields(messages).select("msg_id", "received_at").withColumn("topic", F.lit(FOLLOWER_TOPIC))
    both = lang.unionByName(fans)
    return (both.groupBy("topic", epoch_floor(F.col("received_at"), tick_seconds).alias("tick"))
            .agg(F.max(F.struct("received_at", "msg_id")).alias("_l"))
            .select("topic", "tick", F.col("_l.msg_id").alias("msg_id")))


def recent_windows(rollup: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` latest language roll-ups; rank 1 is the newest."""
    top = rollup.orderBy(F.desc("received_at"), F.desc("msg_id")).limit(n)
    # The window runs over the n rows kept by the top-k, not over the data.
    rank = F.row_number().over(Window.orderBy(F.desc("received_at"), F.desc("msg_id")))
    return top.select(rank.cast("int").alias("rank"), "msg_id", "en", "fr", "es", "pt", "other")
