"""Near-duplicates by SimHash: 64-bit fingerprints that differ in at most four bits.

A fingerprint sums up the four-word shingles of a text. To find close fingerprints
without comparing all of them, the 64 bits are laid in a ring of 16 segments. If two
differ in at most 4 bits, there is a segment from which every chain of k segments
differs in at most k/4 bits (the pigeonring principle; Qin and Xiao, 2018). So for
one of the 16 starts the first 12 bits are equal, and the first 28 differ in one at most.

1. Equal fingerprints are one entry, however many texts have them.
2. Each entry is turned to all 16 starts, and entries are dealt into buckets by the
   start and the 12 bits that must be equal.
3. In a bucket, neighbours in sorted order are compared first, which joins most of a
   dense cluster. Then the 28-bit keys are looked up, as they are and with one bit
   turned, but only for entries that are still apart. Longer chains, and at last all
   64 bits, decide.
4. A bucket returns one link for each entry at most: to the first of its cluster.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.components import connected_components, stored

SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4
STARTS = 16
#: How far to shift to keep the first 7, 11, 15 and 16 segments of a turned fingerprint, and the bits that may differ there.
CHAINS = ((36, 1), (20, 2), (4, 3), (0, 4))
KEY_SHIFT, FREE_BITS = 36, 16
EQUAL_SHIFT = 52
ROWS_PER_BUCKET = 500_000
PAIRS_AT_ONCE = 2_000_000
BLOCK_BYTES = 1 << 20
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: str) -> Iterator[list[int]]:
    """XXH64 of all shingles, in blocks, so that a very long text needs little memory."""
    import xxhash

    data = text.encode().translate(LOWER)
    start, before, found = 0, [], False
    while start < len(data):
        space = SPACE.search(data, start + BLOCK_BYTES)
        end = space.start() if space else len(data)
        words = before + data[start:end].split()
        if len(words) >= SHINGLE_WORDS:
            line = b" ".join(words)
            ends = list(accumulate(len(w) + 1 for w in words))
            yield [xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip([0, *ends], ends[SHINGLE_WORDS - 1:], strict=False)]
            found = True
        before, start = words[1 - SHINGLE_WORDS:], end
    if before and not found:
        yield [xxhash.xxh64_intdigest(b" ".join(before), SEED)]


def fingerprint(text: str | None) -> int:
    """The fingerprint as a signed 64-bit integer; 0 without words."""
    ones, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text or ""):
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `fingerprint` (long) for each text: a bit is 1 if over half of the shingles' hashes have it.

    Words stand between ASCII white space, A-Z lower-cased. One to three words are a single shingle; null texts and
    texts without words have fingerprint 0. Every row is kept; a column `fingerprint` is replaced.
    """
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py()) for t in texts], pa.int64())

    return docs.withColumn("fingerprint", compute(F.col(text).cast("string")))


def clusters(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """The smallest index that links (a, b) connect each of n entries with, going on from known roots."""
    roots = np.arange(n) if roots is None else roots
    while True:
        low = np.minimum(roots[a], roots[b])
        new = roots.copy()
        for side in (a, b):
            np.minimum.at(new, roots[side], low)
        new = new[new]
        if np.array_equal(new, roots):
            return roots
        roots = new


def close(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Indices of the pairs whose chains all stay within their budgets; the last chain is the whole fingerprint."""
    differ = x ^ y
    at = np.arange(len(x))
    for shift, budget in CHAINS:
        at = at[np.bitwise_count(differ[at] >> np.uint64(shift)) <= budget]
    return at


def link_bucket(turned: np.ndarray) -> np.ndarray:
    """For each of the sorted distinct values, turned to one start, the index of the first one of its cluster."""
    n = len(turned)
    steps = np.flatnonzero(np.bitwise_count(turned[1:] ^ turned[:-1]) <= MAX_BITS)
    roots = clusters(n, steps, steps + 1)
    keys = turned >> np.uint64(KEY_SHIFT)
    distinct, run = np.unique(keys, return_inverse=True)
    for flip in [0, *(1 << k for k in range(FREE_BITS))]:
        # Each pair of keys is looked up from one side only; equal keys from both, which does no harm.
        asking = np.flatnonzero(keys & np.uint64(flip) == 0)
        wanted = keys[asking] ^ np.uint64(flip)
        target = np.minimum(np.searchsorted(distinct, wanted), len(distinct) - 1)
        hit = distinct[target] == wanted
        asking, target = asking[hit], target[hit]
        while len(asking):
            # In the order of (run, cluster), the members of a run that are in one's own cluster stand together.
            place = run * n + roots
            order = np.argsort(place, kind="stable")
            place = place[order]
            first, last = np.searchsorted(place, target * n), np.searchsorted(place, (target + 1) * n)
            own = target * n + roots[asking]
            skip, past = np.searchsorted(place, own), np.searchsorted(place, own, "right")
            others = (last - first) - (past - skip)
            now = max(int(np.searchsorted(np.cumsum(others), PAIRS_AT_ONCE)), 1)
            count = others[:now]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            before = np.repeat((skip - first)[:now], count)
            at = np.repeat(first[:now], count) + nth + np.where(nth >= before, np.repeat((past - skip)[:now], count), 0)
            a, b = np.repeat(asking[:now], count), order[at]
            found = close(turned[a], turned[b])
            roots = clusters(n, a[found], b[found], roots)
            asking, target = asking[now:], target[now:]
    return roots


def find_links(prints: DataFrame) -> DataFrame:
    """(a, b) between fingerprints that connect all that differ in at most four bits; `prints` has distinct ones."""
    buckets = prints.count() // ROWS_PER_BUCKET + 2
    turns = F.array(*[F.struct(F.lit(k).alias("start"), F.shiftleft("fingerprint", 4 * k).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 64 - 4 * k)).alias("turned")) for k in range(STARTS)])
    dealt = prints.select(F.inline(turns))
    part = F.pmod(F.xxhash64(F.shiftrightunsigned("turned", EQUAL_SHIFT)), F.lit(buckets))

    def link(bucket: pa.Table) -> pa.Table:
        start = int(bucket["start"][0].as_py())
        turned = np.unique(bucket["turned"].to_numpy().view(np.uint64))
        roots = link_bucket(turned)
        back = (turned >> np.uint64(4 * start)) | (turned << np.uint64(64 - 4 * start)) if start else turned
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": back[linked].view(np.int64), "b": back[roots[linked]].view(np.int64)})

    return dealt.withColumn("part", part).groupBy("start", "part").applyInArrow(link, "a long, b long")


def group_fingerprints(rows: DataFrame) -> DataFrame:
    """Add `group` (long), which is the same for rows whose column `fingerprint` chains of links connect.

    Two fingerprints link if they differ in at most four bits. Every row is kept; a null fingerprint has a null group.
    """
    rows = rows.drop("group")
    prints = stored(rows.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    roots = connected_components(stored(find_links(prints), "links"))
    packed = rows.select(F.struct(*rows.columns).alias("_row"), "fingerprint")
    joined = packed.join(roots.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    return joined.select("_row.*", F.coalesce("root", "fingerprint").alias("group"))
