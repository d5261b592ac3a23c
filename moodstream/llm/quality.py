"""A quality classifier trained on weak labels.

Simple labellers vote on each document, or abstain: counts of capitals, of symbols
and of repeated passages for junk, a word list for insults, and human reviewers
where they have seen the document. None is right every time. Expectation
maximisation over the vote patterns of all documents estimates how accurate each
labeller is (Dawid and Skene, 1979). The resulting posterior labels train a
logistic scorer over hashed byte n-grams, which then judges every document by its
text alone, whether or not a labeller had an opinion.

The scorer sees passages of a fixed size, which overlap by half and cover the whole
text. A document is as bad as its worst passage, so that its length alone says nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.llm.text_hashing import LOWER, SHINGLE_FACTORS, SHINGLE_WORDS, mix, slices, utf8, word_hashes

#: Documents whose features the scorer is trained on, at most about this many.
SAMPLE_DOCUMENTS = 5_000
#: Bytes of text in that sample, at most about this many; only documents of over 4,000 bytes on average reach it.
#: The driver needs about 15 bytes for each of them.
SAMPLE_BYTES = 20_000_000
PASSAGE = 512
BLOCK_BYTES = 1 << 20
BUCKETS = 1 << 18
NGRAM = 5
#: Standard deviations by which a feature's count must exceed chance.
TELLING = 4.0
STEP = 0.5
#: Times that the scorer is trained, each time on the passages that the one before it found worst.
CHOICES = 3
INSULTS = ("arschloch clown connard cretino disgusting dumbass dummkopf estúpido garbage idiot idiota idioten imbécile loser "
           "moron pathetic pendejo scum stupid trash worthless").split()
#: Labellers of each fault: the statistic that they read, the value up to which they vote "no", and that from which "yes".
LABELLERS = {"junk": (("capitals", 0.25, 0.5), ("symbols", 0.08, 0.15), ("repeated", 0.1, 0.4)), "toxic": (("insults", 0, 1),)}
STATISTICS = ("capitals", "symbols", "repeated", "insults")
BINS = 8
YES, NO = 1, 0

#: Features of some passages: the number of the first, the count of features of each, and the feature numbers.
Block = tuple[int, np.ndarray, np.ndarray]
#: Some of these features: the slice of their passages, the feature numbers, and the passage of each within the slice.
Picked = tuple[slice, np.ndarray, np.ndarray]

_UPPER, _LETTER, _SYMBOL = (np.zeros(256, np.int64) for _ in range(3))
_UPPER[65:91] = _LETTER[65:91] = _LETTER[97:123] = 1
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'"]] = 1


def _insult_hashes() -> np.ndarray:
    text = np.frombuffer(" ".join(INSULTS).encode(), np.uint8)
    return np.unique(word_hashes(text, np.array([0, len(text)]))[0])


INSULT_HASHES = _insult_hashes()


def describe(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """STATISTICS of some rows: shares of capitals, symbols and repeated shingles, and the number of insults."""
    part, inner = data[starts[0]:starts[-1]], starts - starts[0]

    def per_row(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return np.diff(total[inner])

    out = np.zeros((len(inner) - 1, len(STATISTICS)))
    out[:, 0] = per_row(_UPPER[part]) / np.maximum(per_row(_LETTER[part]), 1)
    out[:, 1] = per_row(_SYMBOL[part]) / np.maximum(np.diff(inner), 1)
    words, begin = word_hashes(data, starts)
    rolled = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k, factor in enumerate(SHINGLE_FACTORS):
        rolled += words[k:k + len(rolled)] * factor
    hits = np.concatenate([[0], np.cumsum(np.isin(words, INSULT_HASHES))])
    out[:, 3] = np.diff(hits[begin])
    count = np.diff(begin)
    owners = np.repeat(np.arange(len(count)), count)
    same = np.bincount(owners[1:][(words[1:] == words[:-1]) & (owners[1:] == owners[:-1])], minlength=len(count))
    whole = owners[:len(rolled)] == owners[SHINGLE_WORDS - 1:]  # not across two rows
    keys = np.sort((owners[:len(rolled)][whole].astype(np.uint64) << np.uint64(40)) | (mix(rolled[whole]) >> np.uint64(24)))
    distinct = np.bincount((keys[np.diff(keys, prepend=~keys[:1]) != 0] >> np.uint64(40)).astype(np.int64), minlength=len(count))
    shingles = count - SHINGLE_WORDS + 1
    out[:, 2] = np.where(shingles > 0, np.maximum(1 - distinct / np.maximum(shingles, 1), same / np.maximum(count, 1)), 0)
    return out


def passages(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All passages of some rows, in blocks: their bytes, the start of each in them plus the end, and the row of each.

    The last passage ends with the text, so only texts shorter than a passage give a short one; empty rows give none.
    """
    length = np.diff(starts)
    spare = np.maximum(length - PASSAGE, 0)
    number = np.where(length > 0, -(-spare // (PASSAGE // 2)) + 1, 0)
    owners = np.repeat(np.arange(len(length)), number)
    nth = np.arange(len(owners)) - np.repeat(np.cumsum(number) - number, number)
    begin = starts[owners] + np.minimum(nth * (PASSAGE // 2), spare[owners])
    end = np.minimum(begin + PASSAGE, starts[owners + 1])
    for at in range(0, len(owners), BLOCK_BYTES // PASSAGE):
        block = slice(at, at + BLOCK_BYTES // PASSAGE)
        part = np.concatenate([data[a:b] for a, b in zip(begin[block].tolist(), end[block].tolist(), strict=True)])
        yield part, np.concatenate([[0], np.cumsum(end[block] - begin[block])]), owners[block]


def features(data: np.ndarray, starts: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature numbers of all rows, one row after the other, and the row of each.

    They are hashed n-grams of lower-cased bytes, and binned statistics; with `wanted`, only those for which it holds.
    """
    part, inner = LOWER[data[starts[0]:starts[-1]]], starts - starts[0]
    value = np.zeros(max(len(part) - NGRAM + 1, 0), np.uint64)
    for k in range(NGRAM):
        value = (value << np.uint64(8)) | part[k:k + len(value)]
    grams = (mix(value) & np.uint64(BUCKETS - 1)).astype(np.int64)
    rows = np.arange(len(inner) - 1)
    owners = np.repeat(rows, np.diff(inner))
    kept = owners[:len(grams)] == owners[NGRAM - 1:]  # not across two rows
    if wanted is not None:
        kept &= wanted[grams]
    bins = np.minimum(describe(data, starts)[:, :3] * BINS, BINS - 1).astype(np.int64) + BUCKETS + BINS * np.arange(3)
    size = BUCKETS + 3 * BINS
    keys = np.sort(np.concatenate([owners[:len(grams)][kept] * size + grams[kept], (rows[:, None] * size + bins).ravel()]))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return (keys % size).astype(np.int32), (keys // size).astype(np.int32)


def estimate_accuracy(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of "yes" for each vote pattern (rows of 1, 0 or -1 for abstaining), by EM.

    Each labeller has its own rates of being right about either answer: a word list misses many insults, but is rarely
    wrong when it says "yes". The first column holds the reviewers' votes. Their rates are given and stay as they are: a
    few labellers alone don't settle who is right. Pseudo-counts keep the other rates away from 0 and 1.
    """
    prior = 0.1
    right = np.tile([0.95, 0.5], (votes.shape[1], 1))
    right[0] = 0.98, 0.95  # the reviewers, who have read the document
    posterior = np.full(len(votes), prior)
    for _ in range(rounds):
        yes, no = np.log(prior), np.log(1 - prior)
        for k in range(votes.shape[1]):
            v = votes[:, k]
            yes = yes + np.select([v == YES, v == NO], [np.log(right[k, YES]), np.log(1 - right[k, YES])], 0.0)
            no = no + np.select([v == NO, v == YES], [np.log(right[k, NO]), np.log(1 - right[k, NO])], 0.0)
        before, posterior = posterior, 1 / (1 + np.exp(np.clip(no - yes, -500, 500)))
        prior = ((posterior * counts).sum() + 1) / (counts.sum() + 10)
        for k in range(1, votes.shape[1]):
            for answer, weight in ((YES, posterior), (NO, 1 - posterior)):
                voted = (counts * weight)[votes[:, k] >= 0].sum()
                agreed = (counts * weight)[votes[:, k] == answer].sum()
                right[k, answer] = (agreed + 1) / (voted + 2)
        if np.abs(posterior - before).max() < 1e-6:
            break
    return posterior


def train_weights(blocks: list[Block], targets: np.ndarray, used: np.ndarray, rounds: int = 200,
                  penalty: float = 0.02) -> np.ndarray:
    """Weights of a logistic scorer of the passages in use for soft targets, by full-batch AdaGrad.

    Only features that are clearly more common in faulty passages get a weight, and no weight is negative: a fault
    shows by what is there, and no amount of ordinary text around it makes up for it.
    """
    weights, offset, n = np.zeros(BUCKETS + 3 * BINS), -3.0, np.count_nonzero(used)
    share = targets[used].mean()
    totals, faulty = np.zeros(len(weights)), np.zeros(len(weights))
    for first, counts, numbers in blocks:  # all features of the sample at once would take many times its memory
        own = slice(first, first + len(counts))
        totals += np.bincount(numbers, np.repeat(used[own], counts), len(weights))
        faulty += np.bincount(numbers, np.repeat(used[own] * targets[own], counts), len(weights))
    expected = totals * share
    telling = faulty - expected > TELLING * np.sqrt(expected * (1 - share) + 1)
    picked = pick(blocks, telling, used)
    found, squares, offset_squares = np.zeros(np.count_nonzero(telling)), np.full(np.count_nonzero(telling), 1e-8), 1e-8
    for _ in range(rounds):
        error = np.where(used, 1 / (1 + np.exp(-np.clip(add_up(picked, found, len(used)) + offset, -50, 50))) - targets, 0)
        slope = penalty * found
        for own, numbers, owners in picked:
            slope += np.bincount(numbers, error[own][owners], len(found))
        slope /= n
        squares += slope**2
        found = np.maximum(found - STEP * slope / np.sqrt(squares), 0)
        offset_squares += (error.sum() / n)**2
        offset -= STEP * error.sum() / n / np.sqrt(offset_squares)
    weights[telling] = found
    return weights


def pick(blocks: list[Block], telling: np.ndarray, used: np.ndarray) -> list[Picked]:
    """The telling features of the passages in use, numbered among the telling ones.

    They stay in blocks, at six bytes a feature: arrays over the whole sample would take many times its memory.
    """
    index, found = np.cumsum(telling, dtype=np.int32) - 1, []
    for first, counts, numbers in blocks:
        own = slice(first, first + len(counts))
        owners = np.repeat(np.arange(len(counts), dtype=np.int16), counts)
        kept = telling[numbers] & used[own][owners]
        found.append((own, index[numbers[kept]], owners[kept]))
    return found


def add_up(picked: list[Picked], weights: np.ndarray, passages: int) -> np.ndarray:
    """The sum of each passage's weights."""
    score = np.zeros(passages)
    for own, numbers, owners in picked:
        score[own] = np.bincount(owners, weights[numbers], own.stop - own.start)
    return score


def sample_features(texts: pa.Array) -> tuple[list[Block], np.ndarray]:
    """Features of all passages of some texts, in blocks, and the text of each passage.

    A block has the number of its first passage, the count of features of each passage, and the features.
    """
    data, starts = utf8(texts)
    blocks, owners, first = [], [np.zeros(0, np.int64)], 0
    for part, inner, rows in passages(data, starts):
        numbers, row = features(part, inner)
        blocks.append((first, np.bincount(row, minlength=len(rows)), numbers))
        owners.append(rows)
        first += len(rows)
    return blocks, np.concatenate(owners)


def train_scorer(blocks: list[Block], owners: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of the scorer, from the features and the text of each passage and a soft target for each text.

    A faulty text has a faulty passage, but nobody says which. At first all its passages count as faulty, then only the
    one that the scorer finds worst, and the others are left out (Andrews et al., 2003).
    """
    if not blocks:
        return np.zeros(BUCKETS + 3 * BINS), -10.0
    everything = used = np.ones(len(owners), bool)
    for _ in range(CHOICES):
        weights = train_weights(blocks, targets[owners], used)
        score = add_up(pick(blocks, weights > 0, everything), weights[weights > 0], len(owners))
        order = np.lexsort((score, owners))
        worst = order[np.append(np.diff(owners[order]) > 0, True)]
        used = targets[owners] < 0.5
        used[worst] = True
    # Passages with many faulty words leave little weight for each, so the cut is set anew: where the fewest
    # documents of the sample fall on the wrong side, and there in the middle of the gap.
    score, targets = score[worst], targets[owners[worst]]
    order = np.argsort(score)
    levels, last = np.unique(score[order], return_index=True)
    levels, last = np.append(levels, levels[-1] + 1), np.append(last, len(order))  # or nothing is faulty
    missed = np.concatenate([[0], np.cumsum(targets[order])])[last]
    false = np.concatenate([np.cumsum((1 - targets[order])[::-1])[::-1], [0]])[last]
    best = int(np.argmin(missed + false))
    below = levels[best - 1] if best else levels[0] - 1
    return weights, -float(levels[best] + below) / 2


@dataclass
class QualityModel:
    """Weights and offset of the scorer for each fault; about 4 MB."""

    scorers: dict[str, tuple[np.ndarray, float]]


def _statistics(column: Column) -> Column:
    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        data, starts = utf8(texts)
        found = [row for a, b in slices(starts) for row in describe(data, starts[a:b + 1]).tolist()]
        return pa.array(found, pa.list_(pa.float64()))
    return compute(column.cast("string"))


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                sample_documents: int = SAMPLE_DOCUMENTS, sample_bytes: int = SAMPLE_BYTES) -> QualityModel:
    """Fit on documents and the reviewers' labels (doc_id, quality 0/1, toxic 0/1), which may be missing or null.

    All documents take part in estimating the labellers' accuracy; only counts of vote patterns reach the driver. The
    scorer is trained on about `sample_documents` of them, with about `sample_bytes` of text at most. They are chosen by a
    hash of the text: reviewed ones first, then others.
    """
    reviews = labels.groupBy(F.col(doc_id).alias("_id")).agg(F.min("quality").alias("_quality"), F.max("toxic").alias("_toxic"))
    reviewed = {"junk": 1 - F.col("_quality"), "toxic": F.col("_toxic")}
    rows = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_h"), _statistics(F.col(text)).alias("_s"),
                       F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).alias("_bytes"))

    def vote(name: str, low: float, high: float) -> Column:
        value = F.get("_s", F.lit(STATISTICS.index(name)))
        return F.when(value >= high, YES).when(value <= low, NO).otherwise(-1)

    votes = {fault: F.array(F.coalesce(reviewed[fault].cast("int"), F.lit(-1)), *[vote(*x) for x in rules])
             for fault, rules in LABELLERS.items()}
    voted = rows.join(reviews, "_id", "left").select("_h", "_bytes", *[v.alias(fault) for fault, v in votes.items()])
    patterns = voted.groupBy(*LABELLERS).agg(F.count("*").alias("n"), F.countDistinct("_h").alias("texts"),
                                              F.sum("_bytes").alias("bytes")).collect()
    if not patterns:
        return QualityModel({fault: (np.zeros(BUCKETS + 3 * BINS), -10.0) for fault in LABELLERS})

    posteriors: dict[str, dict[tuple, float]] = {}
    for fault in LABELLERS:
        counts: dict[tuple, int] = {}
        for r in patterns:
            counts[tuple(r[fault])] = counts.get(tuple(r[fault]), 0) + r["n"]
        found = estimate_accuracy(np.array(list(counts)), np.array(list(counts.values()), float))
        posteriors[fault] = dict(zip(counts, found.tolist(), strict=True))

    # Documents that reviewers have seen are worth most; others fill the sample up, with the labellers' verdict.
    shares, documents, size = [], sample_documents, sample_bytes
    for seen in (True, False):
        own = [r for r in patterns if seen == (r["junk"][0] >= 0 or r["toxic"][0] >= 0)]
        total, length = sum(r["texts"] for r in own), sum(r["bytes"] for r in own)
        share = min(1.0, documents / max(total, 1), size / max(length, 1))
        shares.append(int(1_000_000 * share))
        documents, size = documents - share * total, size - share * length
    is_seen = F.col("_quality").isNotNull() | F.col("_toxic").isNotNull()
    drawn = F.pmod(F.xxhash64(F.lit(7), "_text"), F.lit(1_000_000))
    chosen = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("_text")).where(drawn < max(shares))
    chosen = chosen.join(reviews, "_id", "left").where(drawn < F.when(is_seen, shares[0]).otherwise(shares[1]))
    chosen = chosen.withColumn("_s", _statistics(F.col("_text")))

    sample = (chosen.select("_text", *[v.alias(fault) for fault, v in votes.items()]).where("_text != ''")
              .groupBy("_text").agg(*[F.max(fault).alias(fault) for fault in LABELLERS]).orderBy(F.xxhash64("_text"), "_text").toArrow())
    votes_cast = {fault: [tuple(v) for v in sample[fault].to_pylist()] for fault in LABELLERS}
    texts = sample["_text"]
    del sample
    blocks, owners = sample_features(texts)
    del texts
    return QualityModel({fault: train_scorer(blocks, owners, np.array([posteriors[fault].get(v, 0.0) for v in votes_cast[fault]]))
                         for fault in LABELLERS})


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_scores") -> DataFrame:
    """Add a struct column `into` (junk, toxic: probabilities; accepted: both are below a half).

    The scores are those of the text's worst passages. Every row is kept, and the same text always gets the same scores.
    Null and empty texts have no faults.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("junk double, toxic double, accepted boolean")
    def judge(texts: pa.Array) -> pa.Array:
        data, starts = utf8(texts)
        scores = np.zeros((len(texts), 2))
        weights = np.stack([shared.value.scorers[fault][0] for fault in ("junk", "toxic")], axis=1)
        offsets = np.array([shared.value.scorers[fault][1] for fault in ("junk", "toxic")])
        telling = weights.any(axis=1)
        for part, inner, owners in passages(data, starts):
            numbers, passage = features(part, inner, telling)
            for k in range(2):
                score = np.bincount(passage, weights[numbers, k], len(owners)) + offsets[k]
                np.maximum.at(scores[:, k], owners, 1 / (1 + np.exp(-np.clip(score, -50, 50))))
        return pa.StructArray.from_arrays([pa.array(scores[:, 0]), pa.array(scores[:, 1]), pa.array((scores < 0.5).all(1))],
                                          ["junk", "toxic", "accepted"])

    return docs.withColumn(into, judge(F.col(text).cast("string")))
