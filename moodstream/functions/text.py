"""Text expressions: cleaning, the two tokenisers, hashing and keyword words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns deleted from lower-cased post text, in this order, before the
# Naive Bayes tokeniser splits it: newlines, retweet marker, mentions,
# hashtags, then four URL forms. The classes are ASCII (Java regex default).
CLEANING_PATTERNS = [
    r"\n",
    r"rt\s+",
    r"\s+@\w+",
    r"@\w+",
    r"\s+#\w+",
    r"#\w+",
    r"(?:https?|http?)://[\w/%.-]+",
    r"(?:https?|http?)://[\w/%.-]+\s+",
    r"(?:https?|http?)//[\w/%.-]+\s+",
    r"(?:https?|http?)//[\w/%.-]+",
]

# Characters removed from each white-space piece by the word-vector tokeniser,
# together with all digits.
EMBEDDING_STRIP_CHARS = ".:,\"'()[]|/?!;"

HASH_FEATURES = 1 << 20

# HTML entities that post text carries escaped; '&amp;' goes last so that
# '&amp;lt;' becomes '&lt;' and not '<' (one level of unescaping).
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")]


def strip_newlines(text: Column) -> Column:
    """Delete every newline character, inserting nothing."""
    return F.replace(text, F.lit("\n"), F.lit(""))


def unescape_html(text: Column) -> Column:
    out = text
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def replace_escaped_breaks(value: Column) -> Column:
    """Replace each escaped CR or LF (backslash + r or n) with '[ ]'."""
    return F.regexp_replace(value, r"\\[rn]", "[ ]")


def clean_text(text: Column) -> Column:
    """Lower-case and delete retweet markers, mentions, hashtags and URLs."""
    out = F.lower(text)
    for pattern in CLEANING_PATTERNS:
        out = F.regexp_replace(out, pattern, "")
    return out


def word_tokens(text: Column, stop_words: Iterable[str] = ()) -> Column:
    """Naive Bayes tokens: cleaned text split at non-word runs, a-z pieces only.

    Order and repeats are kept; ``stop_words`` are removed. Null text gives an
    empty array.
    """
    pieces = F.split(clean_text(F.coalesce(text, F.lit(""))), r"[^a-zA-Z0-9_]+")
    stops = sorted(set(stop_words))
    if stops:
        return F.filter(pieces, lambda t: F.regexp_like(t, F.lit("^[a-z]+$")) & ~t.isin(*stops))
    return F.filter(pieces, lambda t: F.regexp_like(t, F.lit("^[a-z]+$")))


def embedding_tokens(text: Column) -> Column:
    """Word-vector tokens: white-space split, digits and punctuation removed, lower-cased.

    Pieces that become empty stay as empty strings, so positions are kept.
    """
    strip = "[0-9" + "".join("\\" + c for c in EMBEDDING_STRIP_CHARS) + "]"
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[ \t\n\r\f]+|[ \t\n\r\f]+$", "")
    pieces = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t\n\r\f]+"))
    return F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, strip, "")))


def hashed_feature(token: Column, num_features: int = HASH_FEATURES) -> Column:
    """Feature index of a token: Spark's Murmur3 (seed 42) of its UTF-8 bytes, mod n."""
    return F.pmod(F.hash(token), F.lit(num_features)).cast("int")


def keyword_words(text: Column) -> Column:
    """Distinct lower-cased words of a post: split at non letters/digits (Unicode)."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def term_words(term: Column) -> Column:
    """Words of a tracked term: lower-cased, split at spaces, leading '#' removed."""
    return F.filter(F.transform(F.split(F.lower(term), " "), lambda w: F.regexp_replace(w, "^#", "")),
                    lambda w: w != "")


def text_preview(text: Column, emoji: Column, width: int = 50) -> Column:
    """Emoji, a space, then the text, cut to ``width`` characters plus '..' when longer."""
    body = F.coalesce(text, F.lit(""))
    cut = F.when(F.length(body) < width, body).otherwise(F.concat(F.substring(body, 1, width), F.lit("..")))
    return F.concat(emoji, F.lit(" "), cut)
