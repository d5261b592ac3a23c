"""Column expressions over parsed posts: language, audience, location, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Language codes that keep their own bucket; every other code falls into "ot".
LANGUAGE_BUCKETS = ["zh", "en", "ja", "es", "pt", "ar", "fr", "ko"]
# Two-letter prefixes of legacy three-letter codes and the bucket they mean.
LANGUAGE_ALIASES = {"jp": "ja", "sp": "es", "po": "pt"}
OTHER_LANGUAGE = "ot"

# Follower tiers: inclusive upper bound and label, lowest first; above the
# last bound is FOLLOWER_TOP_TIER.
FOLLOWER_TIERS = [(200, "200"), (800, "800"), (2000, "2k"), (5000, "5k"),
                  (20000, "20k"), (100000, "100k"), (1000000, "1kk")]
FOLLOWER_TOP_TIER = "1kk+"
TIER_LABELS = [label for _, label in FOLLOWER_TIERS] + [FOLLOWER_TOP_TIER]

# Post creation time as written on the wire, always in UTC.
POST_DATE_PATTERN = "EEE MMM dd HH:mm:ss '+0000' yyyy"
# The shape of a post's created_at text: weekday, month, day, time, offset, year.
CREATED_AT_SHAPE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"


def language_bucket(lang: Column) -> Column:
    """Fold a language code into one of nine buckets, case kept; null stays null.

    The first two characters decide: legacy prefixes map through
    LANGUAGE_ALIASES, known buckets stay, everything else (including codes
    shorter than two characters) is "ot".
    """
    two = F.substring(lang, 1, 2)
    mapped = two
    for prefix, bucket in LANGUAGE_ALIASES.items():
        mapped = F.when(two == prefix, F.lit(bucket)).otherwise(mapped)
    return (F.when(lang.isNull(), F.lit(None).cast("string"))
            .when(F.length(lang) < 2, F.lit(OTHER_LANGUAGE))
            .when(mapped.isin(*LANGUAGE_BUCKETS), mapped)
            .otherwise(F.lit(OTHER_LANGUAGE)))


def follower_tier_index(followers: Column) -> Column:
    """Tier number 1..8 of a follower count; bounds are inclusive, null stays null."""
    expr = F.lit(len(FOLLOWER_TIERS) + 1)
    for index in range(len(FOLLOWER_TIERS), 0, -1):
        bound = FOLLOWER_TIERS[index - 1][0]
        expr = F.when(followers <= bound, F.lit(index)).otherwise(expr)
    return F.when(followers.isNull(), F.lit(None).cast("int")).otherwise(expr).cast("int")


def tier_label(tier_index: Column) -> Column:
    """Label ("200" ... "1kk+") of a tier number; null stays null."""
    expr = F.lit(None).cast("string")
    for index in range(len(TIER_LABELS), 0, -1):
        expr = F.when(tier_index == index, F.lit(TIER_LABELS[index - 1])).otherwise(expr)
    return expr


def follower_tier(followers: Column) -> Column:
    return tier_label(follower_tier_index(followers))


def ring_center(bbox: Column) -> Column:
    """Plain mean of the vertices of the first ring, as struct(lat, lon).

    A repeated closing vertex counts twice and the antimeridian is ignored.
    An empty or missing ring gives null.
    """
    ring = F.get(bbox, 0)
    n = F.size(ring)
    lon_sum = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + F.get(v, 0))
    lat_sum = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + F.get(v, 1))
    return F.when(ring.isNotNull() & (n > 0),
                  F.struct((lat_sum / n).alias("lat"), (lon_sum / n).alias("lon")))


def resolve_location(lat: Column, lon: Column, bbox: Column) -> Column:
    """The exact point when present, else the centre of the place box, else null."""
    point = F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))
    return F.coalesce(point, ring_center(bbox))


def original_image_url(url: Column) -> Column:
    """Drop the '_normal' size marker just before the file extension."""
    return F.regexp_replace(url, r"_normal(\.[A-Za-z0-9]+)$", "$1")


def parse_created_at(text: Column) -> Column:
    """Parse 'Sun Mar 01 03:45:13 +0000 2026', honouring the offset; else null."""
    shaped = F.regexp_like(text, F.lit(CREATED_AT_SHAPE))
    parsed = F.try_to_timestamp(F.substring(text, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(shaped, parsed)


def utc_wall_clock(ts: Column, session_tz: str) -> Column:
    """Shift an instant so that rendering it in the session zone shows UTC."""
    return ts if session_tz in ("UTC", "Etc/UTC", "Z", "GMT") else F.to_utc_timestamp(ts, session_tz)


def post_date_text(ts: Column, session_tz: str = "UTC") -> Column:
    """Write a timestamp like 'Sun Mar 01 03:45:13 +0000 2026' in UTC."""
    return F.date_format(utc_wall_clock(ts, session_tz), POST_DATE_PATTERN)


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch (zone free)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def unix_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
