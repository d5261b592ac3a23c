"""Benchmark items inside long documents: MinHash containment search, then an exact check.

A short item fills only a small part of a long document, so the similarity of the
two whole texts says nothing. Containment does: the share of the item's five-word
shingles that the document holds. Items are partitioned by size. Each partition
keeps, for every item, as many of its smallest shingle hashes as the largest item
of the partition may miss, plus one. A document that contains the item therefore
always holds at least one of them. These hashes find the pairs; counting the
shingles that each pair shares settles it. An item of one to four words is a single
shingle of its own length, so documents are read in shingles of that length as well.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
#: Shingles of items that are sent to all tasks at a time: 32 MB of hashes. More items are searched in several passes.
SHINGLES_AT_ONCE = 4_000_000
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shingle_rows(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row (keys, value) for each five-word shingle of each text, with repeats.

    Words stand between ASCII white space, A-Z lower-cased. One to four words are one shingle; no words give no row.
    """
    value = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), LETTERS, LETTERS.lower())
    words = df.select(*keys, F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), "").alias("_words"))
    # The outer form keeps the optimiser from splitting each text a second time to test it for words.
    placed = words.select(*keys, "_words", F.explode_outer(F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0)))).alias("_at"))
    rolled = F.xxhash64(*[F.get("_words", F.col("_at") + k) for k in range(SHINGLE_WORDS)])
    short = F.when(F.size("_words") > 0, F.xxhash64(F.array_join("_words", " ")))
    return placed.select(*keys, F.when(F.size("_words") >= SHINGLE_WORDS, rolled).otherwise(short).alias("value"))


def short_rows(df: DataFrame, keys: list[str], text: str, lengths: list[int]) -> DataFrame:
    """One row (keys, value) for each run of so many words in each text, hashed like a text of just these words."""
    value = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), LETTERS, LETTERS.lower())
    words = df.select(*keys, F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), "").alias("_words"))
    placed = words.select(*keys, "_words", F.posexplode("_words").alias("_at", "_word"))
    runs = [F.when(F.col("_at") + n <= F.size("_words"), F.xxhash64(F.concat_ws(" ", *[F.get("_words", F.col("_at") + k) for k in range(n)])))
            for n in lengths]
    return placed.select(*keys, F.explode(F.array(*runs)).alias("value")).where("value is not null")


def signatures(values: DataFrame, containment: float) -> DataFrame:
    """Of each item's shingles (item, n_shingles, value), those of which a document that contains the item holds one."""
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))  # of the partition of items of about this size
    may_miss = F.floor(largest * (1 - containment))
    # Hashes that many items share come last, so that stock phrases don't make candidates.
    order = Window.partitionBy("item").orderBy("shared", "value")
    return (values.withColumn("shared", F.count("*").over(Window.partitionBy("value")))
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= may_miss + 1).select("item", "value"))


def find_contained(docs: DataFrame, items: DataFrame, doc_keys: list[str], text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of documents and the items that they contain: the key columns, item_id, n_shared, n_shingles, containment.

    One row for each combination of keys and item. Rows with the same keys count as one document, and rows with the same
    item id and text as one item; an id with several texts is found if any is. Null and empty texts contain nothing and
    are contained in nothing. An item of fewer than five words is contained where these words follow each other.
    """
    named = items.select(F.struct(F.col(item_id).alias("id"), F.xxhash64(item_text).alias("text")).alias("item"), item_text)
    values = shingle_rows(named, ["item"], item_text).where("value is not null").distinct()
    values = values.join(values.groupBy("item").agg(F.count("*").alias("n_shingles")), "item")
    passes = values.count() // SHINGLES_AT_ONCE + 1
    rows = shingle_rows(docs, doc_keys, text)
    words = F.size(F.array_remove(F.split(F.col(item_text).cast("string"), r"[\x20\x09-\x0D]+"), ""))
    lengths = [r[0] for r in items.select(words.alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct().collect()]
    if lengths:
        rows = rows.unionByName(short_rows(docs, doc_keys, text, sorted(lengths)))
    same_keys = lambda a, b: [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in doc_keys]

    found = None
    for number in range(passes):
        part = values.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number)
        pairs = rows.join(F.broadcast(signatures(part, containment)), "value").select(*doc_keys, "item").distinct()
        shared = rows.join(F.broadcast(part), "value").groupBy(*doc_keys, "item", "n_shingles", "value").agg(F.lit(1))
        counts = shared.groupBy(*doc_keys, "item", "n_shingles").agg(F.count("*").alias("n_shared"))
        hits = counts.alias("c").join(pairs.alias("p"), [*same_keys("c", "p"), F.col("c.item") == F.col("p.item")], "left_semi")
        hits = hits.where(F.col("n_shared") >= containment * F.col("n_shingles"))
        found = hits if found is None else found.unionByName(hits)
    best = F.max(F.struct((F.col("n_shared") / F.col("n_shingles")).alias("containment"), "n_shared", "n_shingles")).alias("best")
    return (found.groupBy(*doc_keys, F.col("item.id").alias("item_id")).agg(best)
            .select(*doc_keys, "item_id", "best.n_shared", "best.n_shingles", "best.containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that contain no item, with all their columns. Whether a row stays depends on its text alone."""
    keyed = docs.withColumn("_key", F.struct(F.xxhash64(text).alias("a"), F.hash(F.reverse(F.col(text))).alias("b")))
    found = find_contained(keyed, items, ["_key"], text=text, **options)
    return keyed.join(found.select("_key"), "_key", "left_anti").drop("_key")
