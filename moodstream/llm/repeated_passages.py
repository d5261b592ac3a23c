"""Removal of long passages that repeat anywhere in a corpus, by blockwise sorting of suffixes.

A byte goes if it lies in a string of `LENGTH` bytes that also starts elsewhere. To
find those strings, suffixes are compared by their first `LENGTH` bytes. Sorting all
of them at once would take many times the corpus, so the work is cut up:

1. A difference cover picks 12 of every 133 positions such that any two suffixes
   reach picked positions after the same, short distance (Kärkkäinen, 2007). The
   picked positions are ranked first. Where no picked position near a suffix has a
   rank in common with another one, the suffix can't repeat and is left out.
2. The other suffixes are dealt into buckets, and one bucket is sorted at a time.
   Suffixes are represented by 64-bit fingerprints of their first bytes.

Runs of suffixes between content-defined cuts are compared as wholes along with the
picked positions. Of runs that repeat, one takes part in step 2 for all of them, so
copied text costs little however often it was copied. Texts are processed in slices
of a few megabytes. A slice sends each fingerprint at most twice, so a passage that
stands in very many documents doesn't pile up in one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.components import stored
from moodstream.llm.text_hashing import mix, slices, utf8

LENGTH = 400
#: A perfect difference set: every distance modulo PERIOD is the difference of two of these.
PERIOD = 133
COVER = [1, 8, 9, 11, 25, 37, 69, 88, 94, 99, 103, 121]
RUN = 64
SLICE_BYTES = 2 << 20
#: Texts of a slice that are worked on at a time; the arrays for them take about a hundred times their bytes.
PART_BYTES = 256 << 10
BUCKET_PRINTS = 2_000_000
GRAM = 8
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
PRINTS = "bucket long, slice long, prints binary"
REPEATS = "slice long, repeated binary, first binary"
RESULT = "a long, b long, n_removed long, n_spans long, kept_sha256 string"
NO_PRINTS = np.zeros(0, np.uint64)


class Part:
    """Fingerprints of the strings in some texts; strings never reach across the end of a text."""

    def __init__(self, texts: pa.Array, length: int):
        data, starts = utf8(texts)
        self.data, self.starts, self.length = data[starts[0]:starts[-1]], starts - starts[0], length
        n = len(self.data)
        grams = np.zeros(n, np.uint64)
        for k in range(GRAM):
            grams[:n - k] |= self.data[k:].astype(np.uint64) << np.uint64(8 * k)
        grams = mix(grams + np.uint64(1))
        sizes = np.diff(self.starts)
        self.place = np.arange(n) - np.repeat(self.starts[:-1], sizes)
        left = np.repeat(sizes, sizes) - self.place
        self.can_start = left >= length
        powers = np.full(n, FACTOR, np.uint64)
        self.back = np.full(n, INVERSE, np.uint64)
        if n:
            powers[0] = self.back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * powers, dtype=np.uint64)])
        cut = self.can_start & ((grams >> np.uint64(40)) % np.uint64(RUN) == 0)
        cut |= self.can_start & (self.place == 0)
        self.run_starts = np.flatnonzero(cut)
        ends = self.starts[1:][np.searchsorted(self.starts, self.run_starts, "right") - 1] - length + 1
        self.run_ends = np.minimum(np.append(self.run_starts[1:], n), ends)

    def prints(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Fingerprints of the strings of some length (GRAM at least) at some positions."""
        value = (self.sums[at + length - GRAM + 1] - self.sums[at]) * self.back[at]
        return mix(value + np.asarray(length).astype(np.uint64))

    def runs(self) -> np.ndarray:
        """One fingerprint for each run of starts, of all bytes that the strings starting there cover."""
        return ~self.prints(self.run_starts, self.run_ends - self.run_starts + self.length - 1)

    def cover(self) -> tuple[np.ndarray, np.ndarray]:
        """Picked positions, and the fingerprints of what every string that reaches them after a short distance holds."""
        length = self.length - PERIOD + 1
        picked = np.isin(np.arange(PERIOD), COVER)[self.place % PERIOD]
        row_end = np.repeat(self.starts[1:], np.diff(self.starts))
        at = np.flatnonzero(picked & (np.arange(len(self.data)) + length <= row_end))
        return at, self.prints(at, length)

    def per_start(self, of_runs: np.ndarray) -> np.ndarray:
        """Spread a truth value of each run over its starts."""
        change = np.zeros(len(self.data) + 1, np.int64)
        np.add.at(change, self.run_starts[of_runs], 1)
        np.add.at(change, self.run_ends[of_runs], -1)
        return np.cumsum(change)[:-1] > 0

    def open_starts(self, repeated: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Starts that may repeat, but for those in repeated runs that another slice stands for."""
        at, prints = self.cover()
        change = np.zeros(len(self.data) + 1, np.int64)
        hits = at[among(prints, repeated)]
        np.add.at(change, np.maximum(hits - PERIOD + 1, 0), 1)
        np.add.at(change, hits + 1, -1)
        runs = self.runs()
        takes_part = ~among(runs, repeated) | among(runs, first)
        return np.flatnonzero(self.can_start & (np.cumsum(change)[:-1] > 0) & self.per_start(takes_part))


def send(number: int, prints: np.ndarray, buckets: int) -> pa.Table:
    """The distinct fingerprints of a slice by bucket; those that occur more than once are sent twice."""
    values, counts = np.unique(prints, return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, at = np.unique(bucket[order], return_index=True)
    blocks = [p.tobytes() for p in np.split(values[order], at[1:])] if len(found) else []
    return pa.table({"bucket": pa.array(found, pa.int64()), "slice": pa.array([number] * len(found), pa.int64()),
                     "prints": pa.array(blocks, pa.binary())})


def repeats(sent: DataFrame) -> DataFrame:
    """For each slice, its fingerprints that occur more than once in all, and those of them that it is the first to have."""
    def sort_bucket(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("slice")
        parts = [np.frombuffer(p, np.uint64) for p in blocks["prints"]]
        values, owner = np.concatenate(parts), np.repeat(blocks["slice"].to_numpy(), [len(p) for p in parts])
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        same = values[1:] == values[:-1]
        again, before = np.concatenate([same, [False]]), np.concatenate([[False], same])
        keep = again | before
        values, owner, first = values[keep], owner[keep], ~before[keep]
        order = np.argsort(owner, kind="stable")
        values, owner, first = values[order], owner[order], first[order]
        owners, at = np.unique(owner, return_index=True)
        ends = np.append(at[1:], len(owner))
        return pd.DataFrame({"slice": owners, "repeated": [values[a:b].tobytes() for a, b in zip(at, ends, strict=True)],
                             "first": [values[a:b][first[a:b]].tobytes() for a, b in zip(at, ends, strict=True)]})

    return sent.groupBy("bucket").applyInPandas(sort_bucket, REPEATS)


def joined(blocks: pa.Table, column: str) -> np.ndarray:
    """All fingerprints of a column, in ascending order."""
    return np.sort(np.concatenate([NO_PRINTS, *[np.frombuffer(b, np.uint64) for b in blocks[column].to_pylist()]]))


def among(prints: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which fingerprints are among the known ones, which are in ascending order."""
    at = np.searchsorted(known, prints)
    at[at == len(known)] = 0
    return known[at] == prints if len(known) else np.zeros(len(prints), bool)


def in_parts(texts: pa.ChunkedArray, length: int) -> Iterator[Part]:
    """The texts of a slice in their order, a few at a time. No string reaches across two texts, so nothing is lost."""
    texts = texts.combine_chunks()
    for row, end in slices(utf8(texts)[1], PART_BYTES):
        yield Part(texts.slice(row, end - row), length)


def cover_prints(texts: pa.ChunkedArray, length: int) -> np.ndarray:
    return np.concatenate([NO_PRINTS, *[p for part in in_parts(texts, length) for p in (part.cover()[1], part.runs())]])


def open_prints(texts: pa.ChunkedArray, length: int, repeated: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.concatenate([NO_PRINTS, *[part.prints(part.open_starts(repeated, first), length) for part in in_parts(texts, length)]])


def without_repeats(texts: pa.ChunkedArray, length: int, repeated: np.ndarray) -> Iterator[tuple[int, int, str]]:
    """What `cut_out` tells of each text, given the repeated fingerprints."""
    for part in in_parts(texts, length):
        starts = part.per_start(among(part.runs(), repeated))
        at = np.flatnonzero(part.can_start & ~starts) if len(repeated) else np.zeros(0, np.int64)
        starts[at[among(part.prints(at, length), repeated)]] = True
        yield from cut_out(part, starts)


def cut_out(part: Part, repeated_starts: np.ndarray) -> Iterator[tuple[int, int, str]]:
    """For each text: bytes removed, maximal removed runs, and the digest of what is left."""
    change = np.zeros(len(part.data) + 1, np.int64)
    at = np.flatnonzero(repeated_starts)
    change[at] += 1
    np.add.at(change, at + part.length, -1)
    removed = np.cumsum(change)[:-1] > 0
    for a, b in zip(part.starts[:-1].tolist(), part.starts[1:].tolist(), strict=True):
        own = removed[a:b]
        spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + bool(len(own) and own[0])
        yield int(own.sum()), spans, sha256(part.data[a:b][~own].tobytes()).hexdigest()


def remove_repeated(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Add n_bytes, n_removed, n_spans and kept_sha256 (the digest of the remaining bytes) to each document.

    Every row is kept with its other columns. A null text counts as empty. Texts shorter than `length` bytes keep all;
    of equal texts that are longer, every copy loses everything, repeated rows too. `length` must exceed PERIOD + GRAM.
    """
    if length < PERIOD + GRAM:
        raise ValueError(f"length must be {PERIOD + GRAM} or more")
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    keys = [F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b")]
    size = F.octet_length(value).cast("long")
    rows = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    long_texts = docs.select(*keys, value.alias("text")).where(F.octet_length("text") >= length)
    total = long_texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    number = F.pmod("a", F.lit(total // SLICE_BYTES + 1)).alias("slice")
    texts = stored(long_texts.groupBy("a", "b").agg(F.min("text").alias("text"), F.count("*").alias("copies")).select(number, "*"), "texts")
    buckets = total // (8 * BUCKET_PRINTS) + 1

    def rank_cover(group: pa.Table) -> pa.Table:
        return send(group["slice"][0].as_py(), cover_prints(group["text"], length), buckets)

    def send_open(group: pa.Table, known: pa.Table) -> pa.Table:
        if not len(known) or not len(group):
            return send(0, NO_PRINTS, buckets)
        found = open_prints(group["text"], length, joined(known, "repeated"), joined(known, "first"))
        return send(group["slice"][0].as_py(), found, buckets)

    def finish(group: pa.Table, known: pa.Table) -> pa.Table:
        found = list(zip(*without_repeats(group["text"], length, joined(known, "repeated")), strict=True)) or [(), (), ()]
        return pa.table({"a": group["a"], "b": group["b"], "n_removed": pa.array(found[0], pa.int64()),
                         "n_spans": pa.array(found[1], pa.int64()), "kept_sha256": pa.array(found[2], pa.string())})

    by_slice = texts.select("slice", "text")
    ranks = stored(repeats(by_slice.groupBy("slice").applyInArrow(rank_cover, PRINTS)), "ranks")
    sent = by_slice.groupBy("slice").cogroup(ranks.groupBy("slice")).applyInArrow(send_open, PRINTS)
    known = stored(ranks.unionByName(repeats(sent)), "repeats")
    single = texts.where("copies = 1").select("slice", "a", "b", "text")
    results = single.groupBy("slice").cogroup(known.select("slice", "repeated").groupBy("slice")).applyInArrow(finish, RESULT)
    nothing_left = texts.where("copies > 1").select("a", "b", F.lit(-1).cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
                                                    F.lit(sha256().hexdigest()).alias("kept_sha256"))
    found = F.struct("n_removed", "n_spans", "kept_sha256").alias("_found")
    results = stored(results.unionByName(nothing_left), "results").select(F.col("a").alias("_a"), F.col("b").alias("_b"), found)
    rows = rows.withColumn("n_bytes", size).withColumn("_a", keys[0]).withColumn("_b", keys[1]).withColumn("_sha", F.sha2(value, 256))
    n_removed = F.when(F.col("_found.n_removed") < 0, F.col("n_bytes")).otherwise(F.coalesce("_found.n_removed", F.lit(0)))
    return (rows.join(results, ["_a", "_b"], "left").withColumn("n_removed", n_removed)
            .withColumn("n_spans", F.coalesce("_found.n_spans", F.lit(0)))
            .withColumn("kept_sha256", F.coalesce("_found.kept_sha256", "_sha")).drop("_a", "_b", "_sha", "_found"))
