"""Clean a document table for language-model training, stage by stage.

Each stage gets all documents that the one before it kept and is stored before the next one reads it, so a lost
executor costs at most one stage. The last stage adds the tokens.

Documents without text or words pass every stage: they have no faults, resemble nothing and get no tokens. Of documents
with the same text, or nearly the same, the one with the smallest id stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.byte_bpe import encode_texts
from moodstream.llm.components import stored
from moodstream.llm.contamination import drop_contaminated
from moodstream.llm.quality import fit_quality, score_quality
from moodstream.llm.secrets import redact_secrets
from moodstream.llm.shingle_join import keep_one_each


def keep_accepted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk and toxic documents."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where("quality_scores.accepted").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    return keep_one_each(docs, ["doc_id"])


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; every document stays, with the length of its new text."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redact_secrets(docs).withColumn("n_chars", length).select(docs.columns)


def add_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the packed token ids and their number; fail if they don't decode to the text."""
    tokens = encode_texts(docs)
    exact = F.col("tokens.decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    ids = F.when(exact, F.col("tokens.ids")).otherwise(F.raise_error(F.lit("the tokens don't decode to the text")))
    return tokens.select(*docs.columns, "tokens.n_tokens", ids.alias("ids"))


STAGES = [
    ("quality classifier", keep_accepted),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scans", hide_secrets),
    ("byte-level BPE encoding and decoding", add_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
