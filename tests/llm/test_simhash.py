"""SimHash groups against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from moodstream.llm.simhash import add_fingerprints, fingerprint, group_fingerprints, link_bucket


def by_hand(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int]) -> list[int]:
    roots = list(range(len(prints)))
    for i, x in enumerate(prints):
        for j in range(i):
            if (x ^ prints[j]).bit_count() <= 4 and roots[i] != roots[j]:
                low, high = sorted((roots[i], roots[j]))
                roots = [low if r == high else r for r in roots]
    return roots


def test_fingerprints_follow_their_definition():
    r = random.Random(1)
    texts = [None, "", " \t\n", "one", "One  TWO\x0bthree", "É É é e", "a\x1cb c\xa0d e f", "word " * 300_000,
             *(" ".join(r.choices(["red", "Blue", "grün", "4", "-"], k=n)) for n in (3, 4, 5, 40))]
    for text in texts:
        assert fingerprint(text) % 2**64 == by_hand(text)


def test_groups_equal_those_of_all_pairs(spark):
    r = random.Random(2)
    prints = [0, 1, 2**63, 2**64 - 1]
    for _ in range(60):
        x = r.getrandbits(64)
        for _ in range(r.choice((1, 2, 12))):
            prints.append(x)
            for _ in range(r.randint(0, 5)):
                x ^= 1 << r.randrange(64)
    signed = [int(np.uint64(x).astype(np.int64)) for x in prints]
    rows = spark.createDataFrame([(i, x, "kept") for i, x in enumerate(signed)] + [(len(signed), None, "kept")],
                                 "id long, fingerprint long, a string").withColumn("_root", F.lit("kept"))
    found = {row["id"]: row for row in group_fingerprints(rows).collect()}
    assert len(found) == len(rows.collect()) and all(row["a"] == row["_root"] == "kept" for row in found.values())
    assert found[len(signed)]["group"] is None
    first: dict[int, int] = {}
    assert [first.setdefault(found[i]["group"], i) for i in range(len(signed))] == components(prints)


def test_a_dense_cluster_and_scattered_values_in_one_bucket():
    r = np.random.default_rng(3)
    dense = np.uint64(0x0123456789ABCDEF) ^ (np.uint64(1) << r.integers(0, 40, (3000, 6), np.uint64)).sum(axis=1, dtype=np.uint64)
    turned = np.unique(np.concatenate([dense, r.integers(0, 2**52, 3000, np.uint64)]))
    roots = link_bucket(turned)
    differ = np.bitwise_count(turned[:, None] ^ turned[None, :])
    key = np.bitwise_count((turned[:, None] ^ turned[None, :]) >> np.uint64(36))
    a, b = np.nonzero((differ <= 4) & (key <= 1))
    chained = np.bitwise_count((turned[a] ^ turned[b]) >> np.uint64(20)) <= 2
    chained &= np.bitwise_count((turned[a] ^ turned[b]) >> np.uint64(4)) <= 3
    assert (roots[a[chained]] == roots[b[chained]]).all()


def test_an_empty_table_and_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "id long, text string")
    assert {(x["fingerprint"], x["group"]) for x in group_fingerprints(add_fingerprints(docs)).collect()} == {(0, 0)}
    assert group_fingerprints(add_fingerprints(docs.where("id > 9"))).count() == 0
