"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Each turn may be kept, given another role or deleted, and empty turns may be inserted.

1. Turns are numbered in order, in sorted ranges, and each becomes one letter for its role
   and its first fault. A conversation is then a short string, however long its texts are.
2. The edits form a lattice: a node for each turn and each state of the grammar, an arc for
   each edit, with whole-number costs. An auction finds the cheapest way (Bertsekas, 1991):
   every node has a price, a path grows along the cheapest arc, and shrinks where a node's
   price has to rise. Paths start from the last turn back to the first, and end at the first
   node whose price is final, so the work grows with the conversation's length only.
3. With final prices, the arcs whose cost equals the difference in price are those of all
   cheapest ways. Following the least letter among them gives the first one in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.llm.components import stored
from moodstream.operators.count_windows import number_within_groups

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
ROLES = "sua"
#: State of the grammar after a role: 0 at the start, 1 after a system turn, 2 after a user and 3 after an assistant turn.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SOUND_ENDS = (0, 3)
#: One letter for each role (system, user, assistant, any other) and fault (none, truncated, duplicate, blank).
LETTERS = "ABCDEFGHIJKLMNOP"
FAULTS = {"truncated": LETTERS[1::4], "duplicate": LETTERS[2::4], "blank": LETTERS[3::4]}
LEGAL_STEPS = {"su", "ua", "au"}
BLOCK_TURNS = 4096
REMEMBERED_LENGTH = 64
#: In a plan, K keeps a turn, D deletes it, U and A make it a user's or assistant's; u and a insert one before the next turn.
PLAN = "plan string, cost long, blank long, duplicate long, truncated long, illegal long"


def arcs_from(state: int, letter: str | None) -> list[tuple[str, str, int, int]]:
    """The edits at a node, by their initials in order: initial, letter of the plan, cost, and distance to the next node."""
    role = next(r for r in "ua" if r in AFTER[state])
    to = AFTER[state][role] - state
    arcs = [("I", role, INSERT_COST, to)]
    if letter:
        arcs.append(("D", "D", DELETE_COST, 4))
        kind, fault = divmod(LETTERS.index(letter), 4)
        if fault < 2:
            extra = fault * TRUNCATED_COST
            arcs.append(("R", role.upper(), REROLE_COST + extra, 4 + to))
            own = ROLES[kind:kind + 1]
            if own in AFTER[state]:
                arcs.append(("K", "K", extra, 4 + AFTER[state][own] - state))
    return sorted(arcs)


ARCS = {letter: [[arc[1:] for arc in arcs_from(state, letter)] for state in range(4)] for letter in [*LETTERS, None]}


def cheapest_plan(turns: str) -> tuple[str, int]:
    """The first of the cheapest plans in the order of the edits' initials, and its cost."""
    end = 4 * len(turns)
    nodes = [arcs for letter in [*turns, None] for arcs in ARCS[letter]]
    prices, final = [0] * len(nodes), bytearray(len(nodes))
    for state in SOUND_ENDS:
        final[end + state] = 1
    for start in range(len(nodes) - 1, -1, -1):
        path = [start]
        while not final[path[-1]]:
            at = path[-1]
            price, following = min([(cost + prices[at + step], at + step) for _, cost, step in nodes[at]])
            if prices[at] < price:
                prices[at] = price
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        for at in path:
            final[at] = 1
    plan, at = [], 0
    while at < end or at - end not in SOUND_ENDS:
        edit, step = next((edit, step) for edit, cost, step in nodes[at] if prices[at] == cost + prices[at + step])
        plan.append(edit)
        at += step
    return "".join(plan), prices[0]


def examine(turns: str) -> tuple:
    """The row of `PLAN` for a conversation's letters."""
    roles = [(ROLES + "?")[LETTERS.index(x) // 4] for x in turns]
    illegal = sum(a + b not in LEGAL_STEPS for a, b in zip(roles, roles[1:], strict=False))
    faults = [sum(map(turns.count, FAULTS[fault])) for fault in ("blank", "duplicate", "truncated")]
    return *cheapest_plan(turns), *faults, illegal


examine_short = lru_cache(1 << 14)(examine)


def plan_batch(conversations: pa.Array) -> pa.Array:
    rows = [(examine_short if len(x) < REMEMBERED_LENGTH else examine)(x) for x in conversations.to_pylist()]
    fields = [(part.split()[0], pa.string() if part.endswith("string") else pa.int64()) for part in PLAN.split(", ")]
    return pa.array([dict(zip(dict(fields), row, strict=True)) for row in rows], pa.struct(fields))


def in_order(place: str, text: str) -> Column:
    """Aggregate: the texts of a group, joined in the order of their places."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, text))), lambda x: x[text]), "")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and cheapest repair; `turns` has turn, role and text besides the conversation's id.

    Turns are taken by number, null ones first, then by role and text. A null role or text counts as one space, a null
    id as an id. The first fault of a turn counts: blank, a duplicate of an earlier role and text, or truncated, which
    is not to end in `.`, `!` or `?`. Blank and duplicate turns must go.

    Returns two tables. One row for each conversation: gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles don't follow each other), cost, and audit, the initials of the edits (Keep, Rerole, Delete,
    Insert). And the repaired turns: the id, place and part (their order), role, text.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    # The id stands in a struct, so that a null one equals itself in joins.
    given = turns.select(F.struct(F.col(conversation).alias("id")).alias("key"), "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    rows = given.select("key", "turn", "role", "digest", F.when(blank, 3).when(cut, 1).otherwise(0).alias("fault"),
                        F.col("turn").isNotNull().alias("numbered"), F.monotonically_increasing_id().alias("row"))
    placed = number_within_groups(rows, ["key"], ["numbered", "turn", "role", "digest", "row"], "place")
    first = placed.groupBy("key", "role", "digest").agg(F.min("place").alias("place")).select("key", "place", F.lit(True).alias("first"))
    kind = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.substring("role", 1, 1)), F.lit(0))
    fault = F.when(F.col("first").isNull() & (F.col("fault") < 3), 2).otherwise(F.col("fault"))
    letter = F.substring(F.lit(LETTERS), (4 * F.when(kind == 0, 3).otherwise(kind - 1) + fault + 1).cast("int"), F.lit(1))
    marked = stored(placed.join(first, ["key", "place"], "left").select("key", "place", "turn", "role", "digest", letter.alias("letter")), "turns")

    block = F.floor(F.col("place") / BLOCK_TURNS).alias("block")
    strings = marked.groupBy("key", block).agg(in_order("place", "letter").alias("letters")).groupBy("key").agg(in_order("block", "letters").alias("letters"))
    numbers = marked.select("key", "turn").distinct().groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    plans = stored(strings.select("key", F.arrow_udf(plan_batch, PLAN)("letters").alias("_")).select("key", "_.*").join(numbers, "key"), "plans")
    report = plans.select(F.col("key.id").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                          F.translate("plan", "UAua", "RRII").alias("audit"))

    edits = plans.select("key", F.posexplode(F.regexp_extract_all("plan", F.lit("([ua]*[KUAD]|[ua]+$)"), F.lit(1))).alias("place", "edits"))
    edits = edits.select("key", (F.col("place") + 1).cast("long").alias("place"), F.posexplode(F.split("edits", "")).alias("part", "edit")).where("edit not in ('D', '')")
    texts = given.groupBy("key", "role", "digest").agg(F.min("text").alias("text"))
    kept = edits.where("edit in ('K', 'U', 'A')").join(marked.select("key", "place", "role", "digest"), ["key", "place"]).join(texts, ["key", "role", "digest"])
    lines = kept.select("key", "place", "part", "edit", "role", "text").unionByName(
        edits.where("edit in ('u', 'a')").select("*", F.lit("").alias("role"), F.lit("").alias("text")))
    new_role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    return report, lines.select(F.col("key.id").alias(conversation), "place", "part", new_role.alias("role"), "text")


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """(id, sha256): digest of each conversation's lines `role:text`, joined by newlines, from a table of repaired turns.

    A digest reads its bytes one after another, so the lines of a conversation pass through one task, batch by batch.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, hasher = [], [], None
        for batch in batches:
            for own, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if hasher is None or own != ids[-1]:
                    if hasher:
                        found.append(hasher.hexdigest())
                    ids.append(own)
                    hasher = sha256(line.encode())
                else:
                    hasher.update(b"\n" + line.encode())
            if len(found) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], batch.column(0).type), pa.array(found)], ["id", "sha256"])
                ids, found = ids[-1:], []
        if hasher:
            found.append(hasher.hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(found)], ["id", "sha256"])

    line = F.concat_ws(":", "role", "text")
    lines = turns.repartition(conversation).sortWithinPartitions(conversation, "place", "part").select(F.col(conversation).alias("id"), line.alias("line"))
    found = lines.mapInArrow(digest, f"id {turns.schema[conversation].dataType.simpleString()}, sha256 string")
    return found.withColumnRenamed("id", conversation)
