"""Language identification by compression.

For each language, a few kilobytes of its texts serve as a raw-content zstandard
dictionary. A text is compressed with each dictionary; the language whose
dictionary gives the smallest result wins. Where the runner-up is nearly as
small, the result is marked as not confident.

The dictionaries are the whole model: at most `dictionary_bytes` for each
language, taken from a bounded sample in a fixed, content-based order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DICTIONARY_BYTES = 64 << 10
SAMPLE_TEXTS = 400
BLOCK_BYTES = 8192
MARGIN = 0.02
UNKNOWN = "und"
HASH_RANGE = 1 << 40
#: ASCII digits, marks and white space become blanks; they say nothing about the language.
LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def normal_form(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(LETTERS_ONLY).split())


def fit_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     dictionary_bytes: int = DICTIONARY_BYTES, sample_texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """One dictionary per language from rows with a text and a language.

    Distinct texts are ranked by a hash of their content and about `sample_texts` of each language are read,
    each giving an equal share of the dictionary: a piece that starts at a hashed position, so that openings which many
    texts share don't fill it. That bounds what reaches the driver; repeated texts count once.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    shares = {name: dictionary_bytes // max(min(sample_texts, n), 1) for name, n in counts.items()}
    share = F.coalesce(*[F.when(F.col("lang") == name, F.lit(size)) for name, size in shares.items()])
    start = F.pmod(F.xxhash64(F.lit(1), "text"), F.greatest(F.length("text") - share, F.lit(0)) + 1).cast("int") + 1
    limit = F.coalesce(*[F.when(F.col("lang") == name, F.lit(int(HASH_RANGE * min(1.0, 2 * sample_texts / n))))
                         for name, n in counts.items()])
    picked = (rows.withColumn("h", F.pmod(F.xxhash64("text"), F.lit(HASH_RANGE))).where(F.col("h") < limit)
              .select("lang", "h", F.substring("text", start, share).alias("text"))
              .groupBy("lang", "h").agg(F.min("text").alias("text"))
              .withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("h")))
              .where(F.col("k") <= sample_texts))
    texts: dict[str, list[bytes]] = {}
    for r in picked.orderBy("lang", "h").collect():
        texts.setdefault(r["lang"], []).append(normal_form(r["text"])[:shares[r["lang"]]])
    return {name: b" ".join(parts)[-dictionary_bytes:] for name, parts in sorted(texts.items())}


class CompressionClassifier:
    """Compares compressed sizes; built once in each Python process."""

    def __init__(self, dictionaries: dict[str, bytes], margin: float = MARGIN):
        import zstandard as zstd

        self.names = sorted(dictionaries)
        self.margin = margin
        self.compressors = []
        for name in self.names:
            # Matches of three bytes count: short words and endings tell languages apart.
            settings = zstd.ZstdCompressionParameters.from_level(
                5, dict_size=len(dictionaries[name]), source_size=BLOCK_BYTES, min_match=3,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            table = zstd.ZstdCompressionDict(dictionaries[name], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            table.precompute_compress(compression_params=settings)
            self.compressors.append(zstd.ZstdCompressor(compression_params=settings, dict_data=table))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, the share by which the runner-up is larger (0 to 1), and whether that reaches the margin."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        data = normal_form(text)
        sizes = np.zeros(len(self.names))
        for at in range(0, len(data), BLOCK_BYTES):
            sizes += [len(c.compress(data[at:at + BLOCK_BYTES])) for c in self.compressors]
        best = int(sizes.argmin())
        if len(sizes) == 1:
            return self.names[0], 1.0, True
        score = float(1 - sizes[best] / np.partition(sizes, 1)[1])
        return self.names[best], score, score >= self.margin


def identify_language(df: DataFrame, dictionaries: dict[str, bytes], text: str | Column = "text",
                      into: str = "language", margin: float = MARGIN) -> DataFrame:
    """Add a struct column `into` (lang string, score double, confident boolean).

    Every row is kept. A null text, one without a letter, or a model without languages gives `und`, 0 and false.
    The whole text is read, in blocks, so that each part of a long text meets the dictionaries afresh.
    Ties go to the language that is first in the alphabet, with score 0.
    """
    model = df.sparkSession.sparkContext.broadcast((dictionaries, margin))
    ready: list[CompressionClassifier] = []

    @F.arrow_udf("lang string, score double, confident boolean")
    def identify(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(CompressionClassifier(*model.value))
        found = [ready[0].classify(t.as_py()) for t in texts]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
                                           pa.array(columns[2], pa.bool_())], ["lang", "score", "confident"])

    column = F.col(text) if isinstance(text, str) else text
    return df.withColumn(into, identify(column.cast("string")))
