"""Secrets in text: credential patterns, and long strings that look random by a battery of tests.

Patterns find keys that announce themselves. Other secrets are bare strings whose
characters follow no pattern. For each long string the encoding is inferred
(hexadecimal, base 32, base 62 or base 64), and three tests ask whether its
characters could be uniformly random in that alphabet: a chi-squared test of the
character counts, a runs test, and a serial-correlation test. The smallest of
their p-values counts, corrected for taking the smallest of three.

Random strings give p-values that are spread evenly; other strings pile up near
zero. In each class of string length, the number of random strings can hence be
estimated from the upper half of the p-values (Storey, 2002), and the lowest
p-value is accepted at which the share of false finds stays below a limit. Short
strings, where chance makes ordinary names look random, so get a strict limit,
and long ones a lenient one. Where the upper half is empty, a few random strings
may still be in the lower one, and a limit by length applies. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Credential patterns; leftmost matches that don't overlap count, and of them those that are long enough.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_KEY = r"""^[^:=]*[:=]\x20*["']?"""
LEAST_VALUE = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
#: Strings for the randomness tests, and the alphabets they may be written in.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
ALPHABETS = {"^[0-9a-f]+$": "0123456789abcdef", "^[A-Z2-7]+$": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "^[A-Za-z0-9]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "": "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz-"}
KINDS = ("assign", "access", "hex", "random")
FALSE_FINDS = 0.05
P_STEPS = 50
#: So many random strings may all have p-values below a half by chance (once in 16 times).
UNSEEN = 4
REDACTED = "[redacted]"
SPANS = "array<struct<start:int,kind:int,end:int>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times in an expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans of the pattern's matches for which keep(match) holds, in code points.

    The text between matches and the matches themselves add up to the positions.
    """
    none = F.array().cast(SPANS)
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.zip_with(found, between, lambda m, gap: F.struct(F.length(gap).alias("gap"), m.alias("m")))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.length(step["m"])
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        # The last gap has no match after it.
        kept = step["m"].isNotNull() if keep is None else step["m"].isNotNull() & keep(step["m"])
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(kept, F.concat(state["spans"], span)).otherwise(state["spans"]).cast(SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(steps, start, add)["spans"]).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Credentials that announce themselves, by start and then by kind."""
    long_value = lambda m: F.length(F.regexp_replace(m, ASSIGN_KEY, "")) >= LEAST_VALUE
    return F.array_sort(F.concat(matches(text, ASSIGN, 0, long_value), matches(text, ACCESS, 1), matches(text, HEX, 2)))


def normal_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal, to about 1e-4 (a logistic approximation; Bowling et al., 2009)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def length_class(token: Column) -> Column:
    """Two classes for each doubling of the length."""
    return F.floor(F.log2(F.length(token)) * 2).cast("int")


def count_of(text: Column, part: Column | str) -> Column:
    part = F.lit(part) if isinstance(part, str) else part
    return (F.length(text) - F.length(F.replace(text, part, F.lit("")))) / F.length(part)


def p_random_in(token: Column, alphabet: str) -> Column:
    """The smallest p-value of the three tests, corrected, for a string over one alphabet."""
    size, n = len(alphabet), F.length(token).cast("double")
    characters = F.filter(F.split(token, ""), lambda c: c != "")
    # Counts of each character; the cube root of chi-squared is nearly normal (Wilson and Hilferty, 1931).
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda s, c: s + F.pow(count_of(token, c), F.lit(2.0)))
    part = 2 / (9 * (size - 1))
    share = F.greatest((squares * size / n - n) / (size - 1), F.lit(0.0))
    p_counts = normal_tail((F.pow(share, F.lit(1 / 3)) - (1 - part)) / part**0.5)

    def runs(bits: Column) -> Column:
        """Changes between the lower and the upper half of the alphabet."""
        ones = count_of(bits, "1")
        expected = 2 * ones * (n - ones) / n
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        return 2 * normal_tail(F.abs(count_of(bits, "01") + count_of(bits, "10") - expected) / spread)

    p_runs = let(F.translate(token, alphabet, "0" * (size // 2) + "1" * (size - size // 2)), runs)

    def serial(values: Column) -> Column:
        """Correlation of neighbouring character values."""
        own = F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x)
        pairs = F.zip_with(values, F.slice(values, F.lit(2), F.size(values)), lambda x, y: F.coalesce(x * y, F.lit(0.0)))
        return 2 * normal_tail(F.when(own > 0, F.abs(F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x)) / own)
                               .otherwise(1.0) * F.sqrt(n))

    middle = (size + 1) / 2
    p_serial = let(F.transform(characters, lambda c: F.instr(F.lit(alphabet), c) - F.lit(middle)), serial)
    return 1 - F.pow(1 - F.least(p_counts, p_runs, p_serial, F.lit(1.0)), F.lit(3.0))


def p_random(token: Column) -> Column:
    """How well a string agrees with random characters of the smallest alphabet that fits it, from 0 to 1."""
    def tested(t: Column) -> Column:
        result = None
        for pattern, alphabet in ALPHABETS.items():
            value = p_random_in(t, alphabet)
            result = F.when(t.rlike(pattern), value) if result is None else result.when(t.rlike(pattern), value)
        return result
    return let(F.regexp_replace(token, "=+$", ""), tested)


def fit_limits(docs: DataFrame, text: str = "text", false_finds: float = FALSE_FINDS) -> dict[int, float]:
    """The least p-value that counts as random, for each class of string length that occurs.

    Every distinct long string of all texts takes part; a string that is repeated counts once. Only counts by class
    and p-value reach the driver, at most P_STEPS for each doubling of the length.
    """
    strings = (docs.select(F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(CANDIDATE), F.lit(0))).alias("t"))
               .groupBy("t").agg(F.lit(1)))
    steps = strings.select(length_class(F.col("t")).alias("c"),
                           F.least(F.floor(p_random(F.col("t")) * P_STEPS), F.lit(P_STEPS - 1)).cast("int").alias("p"))
    counts: dict[int, list[int]] = {}
    for r in steps.groupBy("c", "p").count().collect():
        counts.setdefault(r["c"], [0] * P_STEPS)[r["p"]] += r["count"]
    limits = {}
    for c, n in counts.items():
        random = 2 * sum(n[P_STEPS // 2:])
        if not random:
            step = max(1, round(P_STEPS / 2 * min(1.0, (20 / 2**(c / 2))**2)))  # a half at 20 characters, an eighth at 40
            while sum(n[step:]) > UNSEEN:
                step += 1
            limits[c] = step / P_STEPS
            continue
        for step in range(P_STEPS):
            found = sum(n[step:])
            if found and found - random * (1 - step / P_STEPS) <= false_finds * found:
                limits[c] = step / P_STEPS
                break
    return limits


def find_secrets(docs: DataFrame, limits: dict[int, float] | None = None, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add an array column `into` of spans (start, kind, end), by start and then kind; see KINDS for the kinds' names.

    Positions are code points, the end exclusive. All pattern matches are in it. Strings that pass the randomness tests
    are added where they don't overlap one. Null and empty texts have no spans. Without limits, they are fitted to the
    same documents first.
    """
    limits = fit_limits(docs, text) if limits is None else limits
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    docs = docs.withColumn(into, pattern_spans(value))
    if not limits:
        return docs
    least = F.create_map(*[F.lit(x) for pair in sorted(limits.items()) for x in pair])
    passes = lambda m: F.coalesce(p_random(m) >= F.try_element_at(least, length_class(m)), F.lit(False))
    known = F.col(into)
    added = F.filter(matches(value, CANDIDATE, 3, passes),
                     lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return docs.withColumn(into, F.when(value.rlike(CANDIDATE), F.array_sort(F.concat(known, added))).otherwise(known))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = REDACTED, **options) -> DataFrame:
    """The documents with each secret in the text replaced by a mark; overlapping secrets share one."""
    found = find_secrets(docs, text=text, into="_spans", **options)
    value = F.col(text)

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(value, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate("_spans", start, add, lambda s: F.concat(s["out"], F.substring(value, s["at"] + 1, F.length(value))))
    return found.withColumn(text, F.when(F.size("_spans") > 0, cleaned).otherwise(value)).drop("_spans")
