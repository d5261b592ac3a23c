"""URL filtering with pattern rules that are looked up by their rarest word.

A rule holds at least one word that every URL it fits must contain. Of these
words, the one that is rarest among the URLs becomes the rule's key. The words of
a URL fetch the rules with those keys, and only these run their regular
expressions. All steps are joins and grouped aggregates.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_RULES = 200_000


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return rf"^([^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}"

    @property
    def words(self) -> list[str]:
        # The last word of a prefix may go on in the URL, so it only counts if a separator ends it.
        whole = re.sub(r"[a-z0-9]+$", "", self.text.lower())
        return re.findall(r"[a-z0-9]+", whole) or re.findall(r"[a-z0-9]+", self.host.lower())


@dataclass(frozen=True)
class WordRule:
    """Allow or block URLs whose host holds a word between separators."""

    verdict: str
    word: str

    @property
    def text(self) -> str:
        return f"*{self.word}*"

    @property
    def pattern(self) -> str:
        return rf"^[^/]*(?<![a-z0-9]){re.escape(self.word)}(?![a-z0-9])"

    @property
    def words(self) -> list[str]:
        return [self.word]


#: Words in host names of sites that sell rather than tell.
UNWANTED_HOSTS = tuple(WordRule("block", w) for w in
                       ("adult", "bet", "casino", "escort", "loans", "pills", "poker", "porn", "spam", "viagra", "xxx"))


def split_url(df: DataFrame, url: str = "url") -> DataFrame:
    """Add `host` (A-Z lower-cased) and `path` of a URL; both are empty without a scheme or for null."""
    rest = F.regexp_replace(F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")), F.lit("")),
                            r"(?s)[?#].*$", "")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (df.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/]*", 0), letters, letters.lower()))
            .withColumn("path", F.regexp_replace(rest, r"^[^/]*", "")))


def judge_urls(df: DataFrame, rules: Sequence[SiteRule], unwanted: Sequence[WordRule] = UNWANTED_HOSTS,
               url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` (the text of the longest site rule that fits, or null) and `verdict`.

    Where no site rule fits, a word rule that fits gives the verdict, else it is `allow`. Of rules with the same text,
    the one that blocks wins. Each row keeps its other columns and gets one verdict; columns with these four names
    are replaced. Null URLs, and those without a host, fit no rule.
    """
    spark = df.sparkSession
    rows = split_url(df, url)
    sites = rows.where("host <> ''").select(F.concat("host", "path").alias("site")).distinct()
    words = sites.select("site", F.explode(F.array_distinct(F.split(F.lower("site"), "[^a-z0-9]+"))).alias("word"))

    listed = [(r.text, r.verdict, r.pattern, isinstance(r, SiteRule), r.words) for r in (*rules, *unwanted)]
    table = spark.createDataFrame(listed, "rule string, verdict string, pattern string, site_rule boolean, words array<string>")
    if len(listed) <= BROADCAST_RULES:
        table = F.broadcast(table)
    spread = table.select("*", F.explode("words").alias("word")).drop("words")
    used = spread.select("word").distinct()
    common = words.join(F.broadcast(used) if len(listed) <= BROADCAST_RULES else used, "word").groupBy("word").agg(F.count("*").alias("n"))
    keyed = (spread.join(common, "word", "left").groupBy("rule", "verdict", "pattern", "site_rule")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))["word"].alias("word")))
    if len(listed) <= BROADCAST_RULES:
        keyed = F.broadcast(keyed)
    fits = words.join(keyed, "word").where(F.expr("site rlike pattern"))
    rank = F.struct("site_rule", F.length("rule"), F.col("verdict") == "block", "rule")
    best = (fits.groupBy("site").agg(F.max(F.struct(rank.alias("rank"), "rule", "verdict", "site_rule")).alias("best"))
            .select("site", F.when(F.col("best.site_rule"), F.col("best.rule")).alias("rule"), F.col("best.verdict").alias("verdict")))
    judged = rows.drop("rule", "verdict").withColumn("site", F.concat("host", "path")).join(best, "site", "left").drop("site")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
