"""Alignment of two tokenizers: where their tokens end together, and which tokens stand for each other.

Copies are common in a corpus, so the work is done once for each distinct text:

1. Documents are grouped by their full text and counted. Each distinct text is
   encoded by both vocabularies and cut at the bytes where both have a token end.
2. Two tokens that end at the same byte are linked. Links are counted over the
   corpus, each text weighted by its number of copies.
3. The counts go back to the texts, and the measures of a text to its documents.

Of two linked tokens, one is the end of the other. So there are never more distinct
pairs than bytes in the two vocabularies (about half a million), however large the
corpus is; their counts may be collected and sent to every task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.byte_bpe import SPLIT_PATTERN
from moodstream.llm.components import stored

#: A single space between visible characters. Both vocabularies start a token there, and no token of either spans it.
CUT = re.compile(r" (?<=\S )(?=\S)")
#: A task remembers the tokens of parts until these have this many characters together.
REMEMBERED_CHARS = 2_000_000
ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Encodes texts by a byte-level BPE file (A) and a SentencePiece file (B) and aligns the tokens.

    A text is cut at the spaces between words, where both vocabularies start a token anyway. The same words come again
    and again, so each is encoded once and its tokens are remembered.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        alphabet = byte_level_alphabet()
        vocabulary = json.loads(byte_level)
        special = {t["content"] for t in vocabulary["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, name)): i for name, i in vocabulary["model"]["vocab"].items() if name not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.len_a = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.len_a[i] = len(token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.len_b = np.array([len(token) for token in self.bytes_b])
        self.pair_type = np.dtype("<u4" if len(self.len_a) * len(self.len_b) < 2**32 else "<u8")
        # The written form of a token, by what follows it: another one of its side, or the end of its side of the group.
        self.written_a, self.written_b = ([f"{i}{after}" for after in ends for i in range(len(sizes))]
                                          for sizes, ends in ((self.len_a, ",|"), (self.len_b, ",;")))
        self.known: dict[str, tuple[list[int], list[int]] | None] = {}
        self.room = REMEMBERED_CHARS

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of A and B for the text with a space before it; none if B can't give it back.

        A always can: a byte-level vocabulary has a token for each byte.
        """
        parts = CUT.split(text)
        new = list({p for p in parts if p not in self.known})
        if sum(map(len, new)) > self.room:
            self.known, self.room, new = {}, REMEMBERED_CHARS, list(set(parts))
        self.room -= sum(map(len, new))
        for part, b in zip(new, self.b.encode(new, num_threads=1), strict=True):
            part_bytes = (" " + part).encode()
            exact = b"".join([self.bytes_b[i] for i in b]) == part_bytes
            self.known[part] = (self.a.encode_ordinary(" " + part), b) if exact else None
        found = list(map(self.known.__getitem__, parts))
        if None in found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        a, b = zip(*found, strict=True)
        return np.array(list(chain.from_iterable(a)), np.int64), np.array(list(chain.from_iterable(b)), np.int64)

    def align(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Token counts, number of groups, the digest of their written form, and the linked pairs, packed as numbers."""
        a, b = self.encode(text)
        if not len(a):
            return 0, 0, 0, "", b""
        _, last_a, last_b = np.intersect1d(np.cumsum(self.len_a[a]), np.cumsum(self.len_b[b]), assume_unique=True, return_indices=True)
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a] = closes_b[last_b] = 1
        group = np.concatenate([2 * (np.cumsum(closes_a) - closes_a), 2 * (np.cumsum(closes_b) - closes_b) + 1])
        words = ([self.written_a[i] for i in (a + closes_a * len(self.len_a)).tolist()]
                 + [self.written_b[i] for i in (b + closes_b * len(self.len_b)).tolist()])
        written = "".join([words[i] for i in np.argsort(group, kind="stable").tolist()])[:-1]
        pairs = a[last_a] * len(self.len_b) + b[last_b]
        return len(a), len(b), len(last_a), sha256(written.encode()).hexdigest(), pairs.astype(self.pair_type).tobytes()


def align_batch(aligner: Aligner, texts: pa.Array) -> pa.Array:
    columns = list(zip(*[aligner.align(text.as_py()) for text in texts], strict=True)) or [()] * 5
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      ["n_a", "n_b", "n_groups", "groups_sha256", "links"])


def pair_counts(texts: DataFrame, pair_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs in order, and how often each is linked; `texts` has links and copies."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            links = [np.frombuffer(x.as_buffer(), pair_type).astype(np.int64) for x in batch.column(0)]
            weights = np.repeat(batch.column(1).to_numpy(), [len(x) for x in links])
            pairs, at = np.unique(np.concatenate([pairs, *links]), return_inverse=True)
            # Whole numbers throughout: a corpus may hold more links than a double counts exactly.
            added = np.zeros(len(pairs), np.int64)
            np.add.at(added, at, np.concatenate([total, weights]))
            total = added
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total)], ["pair", "n"])

    found = texts.select("links", "copies").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, counts = (found.column(c).to_numpy() for c in ("pair", "n"))
    order = np.argsort(pairs)
    return pairs[order], counts[order]


def align_tokenizers(docs: DataFrame, text: str = "text", folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                     pieces: str = "piece_bpe_32k.model") -> DataFrame:
    """Add a struct column `alignment` for each document's text.

    n_a, n_b: tokens of each vocabulary; n_groups: parts between bytes where both have a token end; n_links: pairs of
    tokens that end together; n_best: links whose pair is the most frequent of the corpus for its B token, ties
    included; count_sum: the corpus counts of all its links, added up; groups_sha256: digest of the parts, written as
    A ids, `|` and B ids, joined by `;`.

    Every row is kept with its other columns; a column `alignment` is replaced. Null and empty texts, and texts that a
    vocabulary can't give back exactly, have zeros and an empty digest. `folder` holds the vocabulary files; by default
    it is the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as f, open(os.path.join(folder, pieces), "rb") as g:
        files = f.read(), g.read()
    own = Aligner(*files)
    pair_type = own.pair_type
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(files)
    aligners: list[Aligner] = []

    @F.arrow_udf(ALIGNED)
    def align(texts: pa.Array) -> pa.Array:
        if not aligners:
            aligners.append(Aligner(*shared.value))
        return align_batch(aligners[0], texts)

    given = F.col(text).cast("string")
    distinct = docs.select(given.alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    texts = stored(distinct.select(F.sha2("text", 256).alias("digest"), "copies", align("text").alias("_")).select("digest", "copies", "_.*"),
                   "aligned-texts")

    pairs, counts = pair_counts(texts, pair_type)
    pieces_of = pairs % len(own.len_b)
    highest = np.zeros(int(pieces_of.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pieces_of, counts)
    table = context.broadcast((pairs, counts, counts == highest[pieces_of]))

    @F.arrow_udf("n_best long, count_sum long")
    def measure(links: pa.Array) -> pa.Array:
        known, times, best = table.value
        at = [np.searchsorted(known, np.frombuffer(x.as_buffer(), pair_type)) for x in links]
        return pa.StructArray.from_arrays([pa.array([int(best[k].sum()) for k in at], pa.int64()),
                                           pa.array([int(times[k].sum()) for k in at], pa.int64())], ["n_best", "count_sum"])

    measured = texts.select("digest", F.struct("n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "groups_sha256",
                                               measure("links").alias("_")).alias("_own"))
    rows = docs.select(F.struct(*docs.drop("alignment").columns).alias("_row"), F.sha2(given, 256).alias("digest")).join(measured, "digest", "left")
    values = [F.coalesce(F.col(f"_own._.{c}" if c in ("n_best", "count_sum") else f"_own.{c}"), F.lit(0)).alias(c) for c in MEASURES]
    return rows.select("_row.*", F.struct(*values, F.coalesce("_own.groups_sha256", F.lit("")).alias("groups_sha256")).alias("alignment"))
