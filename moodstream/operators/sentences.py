"""Sentence-level sentiment: split text into sentences, class each 0..4, aggregate.

The class of a sentence comes from a word lexicon: 2 plus the number of
positive words minus the number of negative words, clamped to 0..4, so 2 is
neutral. Any positive and negative word lists can be passed in; the default is a small
general English list. Everything runs inside the row with array functions,
so scoring needs no shuffle and works unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.polarity import polarity_from_score

# Default general-purpose English sentiment lexicon: positive words, then negative words.
POSITIVE_WORDS = ["good", "great", "happy", "love", "loved", "lovely", "nice", "wonderful", "amazing",
                  "awesome", "beautiful", "brilliant", "perfect", "excellent", "best", "fantastic",
                  "glad", "fun", "enjoy", "enjoyed", "win", "won", "cool", "favorite", "like", "thanks",
                  "thank", "super", "yay", "proud"]
NEGATIVE_WORDS = ["bad", "sad", "hate", "hated", "awful", "terrible", "horrible", "worst", "worse",
                  "boring", "disappointed", "disappointing", "angry", "annoying", "ugly", "poor", "sick",
                  "hurt", "cry", "fail", "failed", "lost", "lose", "worried", "sorry", "miss", "broken",
                  "stupid", "wrong", "pain"]

# A sentence runs up to and including its closing . ! ? marks (a mark followed
# by a non-space, as in a URL or a number, does not close it), or up to a
# newline. Possessive quantifiers keep the regex engine from backtracking or
# recursing per character on long texts.
SENTENCE_PATTERN = r"[^.!?\n]++(?:[.!?]++(?=[^\s.!?])[^.!?\n]*+)*+[.!?]*+|[.!?]++"


def sentence_array(text: Column, positive: list[str] | None = None, negative: list[str] | None = None
                   ) -> Column:
    """array<struct<pos int, sentence string, length int, cls int>> of a text."""
    pos_words = sorted(set(positive if positive is not None else POSITIVE_WORDS))
    neg_words = sorted(set(negative if negative is not None else NEGATIVE_WORDS))
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE_PATTERN), 0)
    trimmed = F.filter(F.transform(raw, lambda s: F.trim(s)), lambda s: F.regexp_like(s, F.lit(r"[\p{L}\p{N}]")))

    def classify(s: Column, i: Column) -> Column:
        words = F.filter(F.split(F.lower(s), r"[^\p{L}]+"), lambda w: w != "")
        n_pos = F.size(F.filter(words, lambda w: w.isin(*pos_words))) if pos_words else F.lit(0)
        n_neg = F.size(F.filter(words, lambda w: w.isin(*neg_words))) if neg_words else F.lit(0)
        cls = F.least(F.lit(4), F.greatest(F.lit(0), F.lit(2) + n_pos - n_neg))
        return F.struct(i.cast("int").alias("pos"), s.alias("sentence"),
                        F.length(s).cast("int").alias("length"), cls.cast("int").alias("cls"))

    return F.transform(trimmed, classify)


def weighted_polarity(sentences: Column) -> Column:
    """Length-weighted mean class mapped to -1/0/1; no sentences gives 0."""
    total_len = F.aggregate(sentences, F.lit(0).cast("long"), lambda acc, s: acc + s["length"])
    weighted = F.aggregate(sentences, F.lit(0.0), lambda acc, s: acc + s["cls"] * s["length"])
    score = F.when(total_len > 0, weighted / total_len)
    return F.when(score.isNull(), F.lit(0)).otherwise(polarity_from_score(score)).cast("int")


def weighted_score(sentences: Column) -> Column:
    total_len = F.aggregate(sentences, F.lit(0).cast("long"), lambda acc, s: acc + s["length"])
    weighted = F.aggregate(sentences, F.lit(0.0), lambda acc, s: acc + s["cls"] * s["length"])
    return F.when(total_len > 0, weighted / total_len)


def longest_sentence(sentences: Column) -> Column:
    """The longest sentence, the first on ties (null when there are none)."""
    keyed = F.transform(sentences, lambda s: F.struct(s["length"].alias("length"), (-s["pos"]).alias("neg_pos"),
                                                      s.alias("s")))
    return F.array_max(keyed)["s"]


def longest_polarity(sentences: Column) -> Column:
    """Polarity of the longest sentence's class; no sentences gives 0."""
    best = longest_sentence(sentences)
    return F.when(best.isNull(), F.lit(0)).otherwise(
        polarity_from_score(best["cls"].cast("double"))).cast("int")


def with_sentence_scores(df: DataFrame, text_col: str = "text", prefix: str = "") -> DataFrame:
    """Add ``{prefix}sentences``, ``{prefix}weighted_score``, ``{prefix}weighted_polarity`` and
    ``{prefix}longest_polarity`` columns.

    Each step is its own column, so the sentence array is computed once per
    row and the polarity mappings refer to it instead of repeating it.
    """
    sents, score, best = f"{prefix}sentences", f"{prefix}weighted_score", f"{prefix}_longest"
    return (df.withColumn(sents, sentence_array(F.col(text_col)))
            .withColumn(score, weighted_score(F.col(sents)))
            .withColumn(f"{prefix}weighted_polarity", F.when(F.col(score).isNull(), F.lit(0))
                        .otherwise(polarity_from_score(F.col(score))).cast("int"))
            .withColumn(best, longest_sentence(F.col(sents)))
            .withColumn(f"{prefix}longest_polarity", F.when(F.col(best).isNull(), F.lit(0))
                        .otherwise(polarity_from_score(F.col(best)["cls"].cast("double"))).cast("int"))
            .withColumn(f"{prefix}longest_sentence", F.col(best)["sentence"])
            .drop(best))


def sentence_rows(df: DataFrame, key_col: str, text_col: str = "text") -> DataFrame:
    """One row per sentence: key, pos, sentence, length, cls, polarity."""
    return (df.select(key_col, F.explode(sentence_array(F.col(text_col))).alias("_s"))
            .select(key_col, "_s.pos", "_s.sentence", "_s.length", "_s.cls",
                    polarity_from_score(F.col("_s.cls").cast("double")).cast("int").alias("polarity")))
