"""Arrival numbering and sliding count windows.

A count window of ``size`` records reported every ``slide`` records needs
each record's position 1..N in arrival order. ``row_number()`` over an
unpartitioned window would send every row to one task, and one over a group
would send a hot group to one, so rows are numbered in ranges instead:

1. rows are sorted into ranges by the whole sort key, group columns first.
   Spark samples the keys to cut ranges of about equal size. The order
   columns end in a unique id, so rows that share a time or value can be
   split between ranges too;
2. within its range, a row's place is known from the sort itself;
3. a group that runs through several ranges needs the counts of the ones
   before: a running sum over a small table with one row for each group and
   range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.session import ensure_checkpoint_dir

DEFAULT_SIZE = 100
DEFAULT_SLIDE = 80
# monotonically_increasing_id() counts a partition's rows in its lower 33 bits.
ROW_BITS = 33


def sort_into_ranges(rows: DataFrame, keys: list[str], ranges: int | None = None) -> DataFrame:
    """Sort a table into one range for each task and add ``_at``, which grows in that order.

    The rows are checkpointed, so that they keep their places when a lost executor's work is repeated.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(ranges, *keys) if ranges else rows.repartitionByRange(*keys)
    return dealt.sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()).checkpoint()


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str], seq_col: str = "seq",
                         count_col: str | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``seq_col``: the 1-based position of each row within its group, in ``order_cols`` order.

    ``order_cols`` must order a group's rows totally (the last column a unique
    id). Rows whose first order column is null are dropped; a null group is a
    group. ``count_col`` optionally carries the group's row count. ``ranges``
    is the number of tasks to sort in, by default that of any shuffle.
    """
    rows = df.filter(F.col(order_cols[0]).isNotNull())
    placed = sort_into_ranges(rows, [*group_cols, *order_cols], ranges)
    placed = placed.withColumn("_range", F.shiftright("_at", ROW_BITS))

    runs = placed.groupBy(*group_cols, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*group_cols)
    before = F.coalesce(F.sum("_rows").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    names = {c: f"_group{k}" for k, c in enumerate(group_cols)}
    runs = runs.select(*[F.col(c).alias(name) for c, name in names.items()], F.col("_range").alias("_run"),
                       (before - F.col("_first") + 1).alias("_shift"), F.sum("_rows").over(group).alias("_total"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(name)) for c, name in names.items()], F.col("_range") == F.col("_run"))
    out = placed.join(runs, same).withColumn(seq_col, F.col("_at") + F.col("_shift"))
    if count_col:
        out = out.withColumn(count_col, F.col("_total"))
    return out.drop("_at", "_range", "_run", "_shift", "_total", *names.values())


def number_in_order(df: DataFrame, order_cols: list[str], seq_col: str = "seq", ranges: int | None = None) -> tuple[DataFrame, int]:
    """The numbering of ``number_within_groups`` over the whole table; returns the rows and their number."""
    numbered = number_within_groups(df, [], order_cols, seq_col, ranges=ranges)
    return numbered, numbered.agg(F.max(seq_col)).first()[0] or 0


def window_ids(seq: Column, total: Column | int, size: int = DEFAULT_SIZE,
               slide: int = DEFAULT_SLIDE) -> Column:
    """Array of the count windows that contain record ``seq`` of ``total``.

    Window k fires at record slide*k and holds records max(1, slide*k-size+1)
    .. slide*k; a trailing remainder fires nothing.
    """
    total = F.lit(total) if isinstance(total, int) else total
    first = F.ceil(seq / F.lit(slide))
    last = F.least(F.floor((seq + F.lit(size - 1)) / F.lit(slide)), F.floor(total / F.lit(slide)))
    return F.when(first <= last, F.sequence(first.cast("long"), last.cast("long"))) \
        .otherwise(F.array().cast("array<long>"))


def assign_windows(numbered: DataFrame, total: int, seq_col: str = "seq",
                   size: int = DEFAULT_SIZE, slide: int = DEFAULT_SLIDE) -> DataFrame:
    """One row per (record, window containing it), with ``window_id``."""
    return numbered.withColumn("window_id", F.explode(window_ids(F.col(seq_col), total, size, slide)))


def count_windows(df: DataFrame, order_cols: list[str], size: int = DEFAULT_SIZE,
                  slide: int = DEFAULT_SLIDE, materialize: bool = True) -> tuple[DataFrame, int]:
    """Number ``df`` in order and assign each row to its windows.

    With ``materialize`` the (narrow) input is checkpointed first, so the
    passes of the numbering do not recompute it. Returns the rows and N.
    """
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    numbered, total = number_in_order(df, order_cols)
    return assign_windows(numbered, total, size=size, slide=slide), total


def window_counts(records: DataFrame, key_col: str, order_cols: list[str], size: int = DEFAULT_SIZE,
                  slide: int = DEFAULT_SLIDE) -> DataFrame:
    """Records per (window_id, key) over sliding count windows; sparse.

    The grouped count aggregates partially before its shuffle, so a dominant
    key (one language, one tier) does not load a single task.
    """
    windowed, _ = count_windows(records.select(*order_cols, key_col), order_cols, size, slide)
    return windowed.groupBy("window_id", key_col).agg(F.count(F.lit(1)).alias("n"))
