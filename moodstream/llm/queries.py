"""The operations over the stored tables: one function for each, taking the session and a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.byte_bpe import encode_texts
from moodstream.llm.components import stored
from moodstream.llm.contamination import find_contained
from moodstream.llm.html_text import extract_main_text
from moodstream.llm.language_id import fit_dictionaries, identify_language
from moodstream.llm.nearest import top_inner_products
from moodstream.llm.quality import fit_quality, score_quality
from moodstream.llm.repeated_passages import remove_repeated
from moodstream.llm.secrets import find_secrets, spans_text
from moodstream.llm.shingle_join import near_duplicates
from moodstream.llm.simhash import add_fingerprints, group_fingerprints
from moodstream.llm.token_alignment import align_tokenizers
from moodstream.llm.url_rules import SiteRule, judge_urls

#: Which sites the crawl keeps; the longest rule that fits decides.
SITE_RULES = (SiteRule("allow", "org"), SiteRule("block", "example.org", "/es/"), SiteRule("block", "example.org", "/en/1"),
              SiteRule("allow", "com", "/fr/"), SiteRule("block", "com", "/de/"))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that repeat anywhere."""
    found = remove_repeated(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    dictionaries = fit_dictionaries(docs.where(~F.col("held_out")))
    found = identify_language(docs.select("doc_id", "text", "held_out"), dictionaries)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.confident").alias("confident"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of the ids and of the text decoded from them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs).select("doc_id", "tokens.n_tokens", F.sha2("tokens.ids", 256).alias("ids_sha256"),
                                     F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners by inner product of every fiftieth vector."""
    return top_inner_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return find_contained(docs, read(spark, folder, "benchmark"), ["doc_id"])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    kinds = F.transform("secrets", lambda s: s["kind"])
    others = [F.size(F.array_remove(kinds, k)) for k in range(3)]
    counts = [(F.size("secrets") - n).cast("long").alias(f"n_{name}") for n, name in zip(others, ("assign", "access", "hex"), strict=True)]
    return docs.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities that each document is junk or toxic, and whether it is accepted."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read(spark, folder, "labels"))
    return score_quality(docs, model).select("doc_id", "quality_scores.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest id of the documents that near-copies connect, for every document."""
    found = near_duplicates(read(spark, folder, "documents").select("doc_id", "text"))
    least = found.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (found.join(least, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document, and the smallest id of the documents that close fingerprints connect."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = stored(group_fingerprints(stored(add_fingerprints(docs).select("doc_id", "fingerprint"), "simhashes")), "simhash-groups")
    least = found.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "group").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_tokenizers(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "alignment.*")
