"""Near-duplicate documents by an exact similarity join over five-word shingles.

Two documents link if their shingle sets have a Jaccard similarity of 0.75 or
more. The join looks at prefixes: with all shingles in one fixed order, rare ones
first, two sets that similar must share one of the first quarter of each.

1. One pass over the texts gives each its set size, the id of its set, and a
   sketch: one bit for each counter of shingles that is odd. Two sketches never
   differ in more bits than the sets differ in shingles (Sandes et al., 2020), so
   they rule out most pairs without their texts. Documents with the same set are
   one entry from there on.
2. Each entry is posted under the shingles of its prefix. Entries that stand
   under a shingle together form a group; groups of the same members are one, so a
   passage of many shingles counts once.
3. Each entry is compared with the one that its sketch is nearest to among its
   neighbours by size. These links join most entries of a large group into one
   component, and there is at most one such pair for each entry.
4. Only pairs of a group that are still in different components, and whose
   sketches allow a link, are compared then. A pair inside one component can't
   change the result, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.components import connected_components, stored
from moodstream.llm.text_hashing import mix, shingle_sets, slices, utf8

PERCENT = 75
COUNTERS = 1 << 20
COUNTER_PARTS = 16
POSTINGS_PER_BUCKET = 2_000_000
FILTER_BITS = 1 << 26
#: A sketch has two to four bits for each shingle of its set, within these limits.
SKETCH_BITS = (1 << 9, 1 << 16)
MEMBERS_PER_BUCKET = 100_000
PAIRS_AT_ONCE = 200_000
#: How many neighbours by size the nearest sketch is looked for in.
NEIGHBOURS = 32
POSTING = np.dtype([("key", "<u8"), ("entry", "<i8")])
SURVEY = pa.schema([("h", pa.int64()), ("n_shingles", pa.int64()), ("entry", pa.int64()), ("sketch", pa.binary()),
                    ("part", pa.int32()), ("counts", pa.binary())])


def identity(own: np.ndarray) -> int | None:
    """The id of a shingle set."""
    total = np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))])
    return int(mix(total).view(np.int64)[0]) if len(own) else None


def sketch(own: np.ndarray) -> bytes:
    """For each counter, whether an odd number of the set's shingles falls to it."""
    bits = min(max(1 << (2 * len(own) - 1).bit_length(), SKETCH_BITS[0]), SKETCH_BITS[1])
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def survey(texts: DataFrame) -> DataFrame:
    """For each text its hash `h`, set size, entry and sketch; and rows with `part`, which count how common shingles are."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            data, starts = utf8(batch.column(1))
            for a, b in slices(starts):
                sets = list(shingle_sets(data, starts[a:b + 1]))
                found = np.concatenate(sets)
                total += np.bincount((found & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array([len(own) for own in sets], pa.int64()),
                    pa.array([identity(own) for own in sets], pa.int64()),
                    pa.array([sketch(own) if len(own) else None for own in sets], pa.binary()),
                    pa.nulls(b - a, pa.int32()), pa.nulls(b - a, pa.binary())], schema=SURVEY)
        parts = np.minimum(total, 65535).astype("<u2").reshape(COUNTER_PARTS, -1)
        yield pa.RecordBatch.from_arrays([*[pa.nulls(COUNTER_PARTS, f.type) for f in list(SURVEY)[:4]], pa.array(range(COUNTER_PARTS), pa.int32()),
                                          pa.array([p.tobytes() for p in parts], pa.binary())], schema=SURVEY)

    hashed = texts.select(F.xxhash64("text").alias("h"), "text")
    return hashed.mapInArrow(read, "h long, n_shingles long, entry long, sketch binary, part int, counts binary")


def shingle_levels(counted: DataFrame) -> np.ndarray:
    """How common shingles are, on a logarithmic scale, by the low bits of their hashes; one byte for each counter.

    Shingles that share a counter are taken for equally common. That only affects speed: any fixed order is right.
    """
    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "<u2").astype(np.int64) for c in parts["counts"])
        return pd.DataFrame({"part": [parts["part"].iloc[0]], "levels": [np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8).tobytes()]})

    levels = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.uint8)
    for r in counted.groupBy("part").applyInPandas(add, "part int, levels binary").collect():
        levels[r["part"]] = np.frombuffer(r["levels"], np.uint8)
    return levels.ravel()


def prefix_groups(texts: DataFrame, levels: np.ndarray, buckets: int) -> DataFrame:
    """(grp, entry): entries that share a prefix shingle with another one, by group."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column(0))
            for a, b in slices(starts):
                out = []
                for own in shingle_sets(data, starts[a:b + 1]):
                    if n := len(own):
                        level = shared.value[(own & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                        keys = np.sort((level << np.uint64(56)) | (own >> np.uint64(8)))
                        first = np.zeros(n - -(-PERCENT * n // 100) + 1, POSTING)
                        first["key"], first["entry"] = keys[:len(first)], identity(own)
                        out.append(first)
                if not out:
                    continue
                postings = np.unique(np.concatenate(out))
                bucket = (mix(postings["key"]) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                found, at = np.unique(bucket[order], return_index=True)
                blocks = [p.tobytes() for p in np.split(postings[order], at[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(blocks, pa.binary())], ["bucket", "block"])

    def group(blocks: pd.DataFrame) -> pd.DataFrame:
        postings = np.concatenate([np.frombuffer(b, POSTING) for b in blocks["block"]])
        postings = postings[np.lexsort((postings["entry"], postings["key"]))]
        new = np.ones(len(postings), bool)
        new[1:] = (postings["key"][1:] != postings["key"][:-1]) | (postings["entry"][1:] != postings["entry"][:-1])
        postings = postings[new]
        start = np.flatnonzero(np.concatenate([[True], postings["key"][1:] != postings["key"][:-1]]))
        size = np.diff(np.append(start, len(postings)))
        members = np.add.reduceat(mix(postings["entry"].view(np.uint64)), start)
        _, kept = np.unique(members[size > 1], return_index=True)  # the same members under several shingles: one group
        start, size, members = (x[size > 1][kept] for x in (start, size, members))
        rows = np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum()) if len(size) else np.zeros(0, int)
        return pd.DataFrame({"grp": np.repeat(mix(members), size).view(np.int64), "entry": postings["entry"][rows]})

    posted = texts.mapInArrow(post, "bucket int, block binary")
    return posted.groupBy("bucket").applyInPandas(group, "grp long, entry long").distinct()


def close_pairs(members: pa.Table, reach: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of entries that may link, with the number of bits in which their sketches differ.

    The pairs are of one group, in different components, of similar size, and at most `reach` places apart in the order
    of size. The sketches of such sizes are equally long, or one is twice as long and gets folded.
    """
    grp, n, entry, root = (members[c].to_numpy() for c in ("grp", "n_shingles", "entry", "root"))
    order = np.lexsort((entry, n, grp))
    grp, n, entry, root = (x[order] for x in (grp, n, entry, root))
    sketches = members["sketch"].take(pa.array(order)).to_pylist()
    length = np.array([len(s) for s in sketches])
    for short in np.unique(length):
        at = np.flatnonzero((length == short) | (length == 2 * short))
        bits = np.zeros((len(at), short // 8), np.uint64)
        for size in (short, 2 * short):
            own = np.flatnonzero(length[at] == size)
            packed = np.frombuffer(b"".join([sketches[i] for i in at[own]]), np.uint64).reshape(len(own), size // short, short // 8)
            bits[own] = np.bitwise_xor.reduce(packed, axis=1)
        place = np.cumsum(np.concatenate([[0], grp[at][1:] != grp[at][:-1]])) << 33
        end = np.searchsorted(place + n[at], place + n[at] * 100 // PERCENT, "right")
        left, step = np.flatnonzero(length[at] == short), 0
        while reach is None or step < reach:
            step += 1
            left = left[left + step < end[left]]
            if not len(left):
                break
            apart = left[root[at[left]] != root[at[left + step]]]
            for i in range(0, len(apart), PAIRS_AT_ONCE):
                a = apart[i:i + PAIRS_AT_ONCE]
                differ = np.bitwise_count(bits[a] ^ bits[a + step]).sum(axis=1, dtype=np.int64)
                x, y = at[a], at[a + step]
                near = (100 + PERCENT) * differ <= (100 - PERCENT) * (n[x] + n[y])
                yield entry[x[near]], entry[y[near]], differ[near]


def candidates(members: DataFrame, buckets: int, reach: int | None = None) -> DataFrame:
    """(a, b, differ) of the close pairs of all groups, each once; many small groups share a task."""
    def find(bucket: pa.Table) -> pa.Table:
        found = [np.stack(pairs, axis=1) for pairs in close_pairs(bucket, reach)]
        pairs = np.unique(np.concatenate([np.zeros((0, 3), np.int64), *found]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "differ": pairs[:, 2]})

    dealt = members.select(F.pmod("grp", F.lit(buckets)).alias("bucket"), "grp", "entry", "n_shingles", "sketch", "root")
    return dealt.groupBy("bucket").applyInArrow(find, "a long, b long, differ long")


def entry_texts(docs: DataFrame, entries: DataFrame, wanted: DataFrame) -> DataFrame:
    """(entry, text): one text for each wanted entry.

    A bit field of fixed size, made from the hashes of the texts to fetch, keeps most other texts from being shuffled.
    """
    chosen = stored(entries.select("entry", "h").join(wanted, "entry", "left_semi"), "entry-texts")
    place = F.pmod("h", F.lit(FILTER_BITS))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    fields = chosen.groupBy(F.bitmap_bucket_number(place + 1).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits"))
    for r in fields.toLocalIterator():
        part = np.frombuffer(r["bits"], np.uint8)
        bits[(r["k"] - 1) * len(part):r["k"] * len(part)] = part
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def may_be_wanted(hashes: pa.Array) -> pa.Array:
        at = hashes.to_numpy(zero_copy_only=False) % FILTER_BITS
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    texts = docs.select(F.xxhash64("text").alias("h"), "text").where(may_be_wanted("h"))
    return texts.join(chosen, "h").groupBy("entry").agg(F.min("text").alias("text"))


def similar(pairs: DataFrame, docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Of pairs (a, b), those whose shingle sets are similar enough, by an exact count."""
    @F.arrow_udf("boolean")
    def link(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        (x, starts), (y, others) = utf8(left), utf8(right)
        for a, b in slices(starts + others):
            for own, other in zip(shingle_sets(x, starts[a:b + 1]), shingle_sets(y, others[a:b + 1]), strict=True):
                both = len(np.intersect1d(own, other, assume_unique=True))
                out.append(100 * both >= PERCENT * (len(own) + len(other) - both))
        return pa.array(out, pa.bool_())

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("entry")).distinct()
    texts = stored(entry_texts(docs, entries, wanted), "texts")
    right = pairs.join(texts.select(F.col("entry").alias("b"), F.col("text").alias("right")), "b")
    full = right.join(texts.select(F.col("entry").alias("a"), F.col("text").alias("left")), "a")
    return full.where(link("left", "right")).select("a", "b")


def link_entries(docs: DataFrame, surveyed: DataFrame) -> DataFrame:
    """(entry, root) for the entries that link with another."""
    entries = stored(surveyed.where("entry is not null").groupBy("entry").agg(
        F.min("h").alias("h"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "entries")
    total = surveyed.agg(F.sum("n_shingles")).first()[0] or 0
    levels = shingle_levels(surveyed.where("part is not null").select("part", "counts"))
    groups = stored(prefix_groups(docs, levels, total * (100 - PERCENT) // 100 // POSTINGS_PER_BUCKET + 1), "groups")
    buckets = groups.count() // MEMBERS_PER_BUCKET + 1
    sketches = entries.select("entry", "n_shingles", "sketch")

    near = candidates(groups.withColumn("root", F.col("entry")).join(sketches, "entry"), buckets, NEIGHBOURS)
    near = stored(near.groupBy("b").agg(F.min(F.struct("differ", "a"))["a"].alias("a")).select("a", "b"), "pairs")
    links = stored(similar(near, docs, entries), "links")
    roots = connected_components(links)

    placed = groups.join(roots.withColumnRenamed("id", "entry"), "entry", "left").withColumn("root", F.coalesce("root", "entry"))
    open_groups = placed.groupBy("grp").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("grp")
    left = candidates(placed.join(open_groups, "grp", "left_semi").join(sketches, "entry"), buckets).select("a", "b").distinct()
    left = stored(left.join(near, ["a", "b"], "left_anti"), "pairs")
    return connected_components(links.unionByName(similar(left, docs, entries))).withColumnRenamed("id", "entry")


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `n_shingles` and `group`, which is the same for documents that links connect, and null without words.

    Every row is kept with its other columns. Words stand between ASCII white space, A-Z lower-cased; one to four words
    are a single shingle. Documents with equal sets are in one group, repeated rows too.
    """
    texts = docs.select(F.col(text).cast("string").alias("text")).where("text is not null")
    surveyed = stored(survey(texts), "survey")
    roots = link_entries(texts, surveyed)
    known = surveyed.where("entry is not null").select("h", "n_shingles", "entry").distinct().join(roots, "entry", "left")
    known = stored(known.select("h", "n_shingles", F.coalesce("root", "entry").alias("group")), "text-groups")
    packed = docs.select(F.struct(*docs.drop("n_shingles", "group").columns).alias("_row"), F.xxhash64(F.col(text).cast("string")).alias("h"))
    return packed.join(known, "h", "left").select("_row.*", F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles"), "group")


def keep_one_each(docs: DataFrame, order: list[str], text: str = "text") -> DataFrame:
    """One document of each group, the first by the given columns; documents without words all stay."""
    grouped = near_duplicates(docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("text")))
    alone = F.when(F.col("group").isNull(), F.monotonically_increasing_id())
    order = [*[F.col(f"_row.{c}") for c in order], F.xxhash64("text")]
    nth = F.row_number().over(Window.partitionBy("group", "_alone").orderBy(*order))
    return grouped.withColumn("_alone", alone).withColumn("_nth", nth).where("_nth = 1").select("_row.*")
