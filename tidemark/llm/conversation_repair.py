"""Repair conversations at the least cost, so that user and assistant take turns.

A repaired conversation is empty, or has an optional system turn and then pairs
of a user and an assistant turn.  Every turn is kept, given the other role or
deleted, and empty turns may be inserted.  Blank and repeated turns must go;
turns that break off cost extra unless they go.

The cheapest repair is a lightest derivation, found with an agenda (Knuth's
generalisation of Dijkstra's algorithm).  An item says that the first ``k`` steps
are repaired and which role spoke last.  A deduction joins such an item with one
way through the next step, or inserts a turn.  Its value (cost, edits) is never
below those of its parts, so an item is final once it leaves the agenda, and the
search ends with the first complete repair that does.  Among equal costs the
edits that come first in ASCII order win.

Long conversations are cut into segments by turn number.  Each segment's
lightest ways between all pairs of roles are found on their own; the segments
then are the steps of the whole conversation.  No task gets all turns of a long
conversation, and texts stay out of the search.

Defined cases: a null role or text counts as empty; null turns come first; turns
with equal numbers are ordered by role, then text, and share a segment, as do all
null turns; a role counts by its first letter; rows with a null conversation are
one conversation; an empty table has no plans; other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.turns import turn_id
from tidemark.session import new_workspace

# Segments span 2 ** SEGMENT_BITS turn numbers.
SEGMENT_BITS = 10
# The segment of null turns, before all others.
NO_TURN = -(1 << 63)

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Who must speak next, after nobody, a system, a user or an assistant turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
LEGAL = {"su", "ua", "au"}
ROLES = {"s": "system", "u": "user", "a": "assistant"}

# A way through a step: role that spoke last, cost, edits.
Way = tuple[str, int, str]


def ways_through_turn(initial: str, fault: str) -> dict[str, list[Way]]:
    """What may happen to one turn, by who spoke before it."""
    ways: dict[str, list[Way]] = {last: [(last, DELETE, "D")] for last in NEXT}
    if fault in ("", "truncated"):
        extra = BROKEN_OFF if fault else 0
        for last, following in NEXT.items():
            ways[last].append((following, REROLE + extra, "R"))
            if initial == following or (last, initial) == ("", "s"):
                ways[last].append((initial, extra, "K"))
    return ways


def lightest(steps: list[dict[str, list[Way]]], start: str) -> Iterator[Way]:
    """The lightest ways through all steps from ``start``, one for each role at the end, lightest first."""
    agenda = [(0, "", 0, start)]
    final = set()
    while agenda:
        cost, edits, at, last = heapq.heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(steps):
            yield last, cost, edits
        else:
            for role, more, edit in steps[at].get(last, ()):
                heapq.heappush(agenda, (cost + more, edits + edit, at + 1, role))
        heapq.heappush(agenda, (cost + INSERT, edits + "I", at, NEXT[last]))


def cheapest_repair(steps: list[dict[str, list[Way]]]) -> tuple[int, str]:
    """Cost and edits of the cheapest complete repair."""
    return next((cost, edits) for last, cost, edits in lightest(steps, "") if last in COMPLETE)


def plan_segment(turns: list[dict]) -> dict:
    """Faults of a segment's turns and the lightest ways through all of them."""
    seen, faults = set(), []
    for row in turns:
        repeated = row["seen_before"] or row["turn_id"] in seen
        seen.add(row["turn_id"])
        faults.append("blank" if row["blank"] else "duplicate" if repeated else "truncated" if row["broken_off"] else "")
    steps = [ways_through_turn(row["initial"], fault) for row, fault in zip(turns, faults)]
    numbers = {row["turn"] for row in turns} - {None}
    return {
        "initials": "".join(row["initial"] for row in turns), "lo": min(numbers, default=None), "hi": max(numbers, default=None),
        "numbers": len(numbers), **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "ways": [{"start": start, "last": last, "cost": cost, "edits": edits}
                 for start in NEXT for last, cost, edits in lightest(steps, start)]}


def plan_conversation(segments: list[dict]) -> dict:
    """The cheapest repair of a conversation, given its segments."""
    steps = []
    for segment in segments:
        steps.append({start: [] for start in NEXT})
        for way in segment["ways"]:
            steps[-1][way["start"]].append((way["last"], way["cost"], way["edits"]))
    cost, edits = cheapest_repair(steps)
    initials = "".join(s["initials"] for s in segments)
    numbered = [s for s in segments if s["numbers"]]
    span = max(s["hi"] for s in numbered) - min(s["lo"] for s in numbered) + 1 if numbered else 0
    return {
        "gaps": span - sum(s["numbers"] for s in numbered), **{fault: sum(s[fault] for s in segments) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in pairwise(initials)), "cost": cost, "audit": edits, "initials": initials,
        "segments": [{"segment": s["segment"], "turns": len(s["initials"])} for s in segments]}


def _per_group(frame: DataFrame, keys: list[str], order: str, plan: Callable[[list[dict]], dict], columns: str) -> DataFrame:
    """One row per group: its keys and what ``plan`` makes of its rows in order."""
    schema = T.StructType([*(frame.schema[key] for key in keys), *T.StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    # Groups are small and many, so a task takes them from its sorted rows instead of being called for each.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, len(batch), 1024) for row in batch.slice(start, 1024).to_pylist())
        groups = groupby(rows, key=lambda row: [row[key] for key in keys])
        for some in batched((dict(zip(keys, values)) | plan(list(own)) for values, own in groups), 256):
            yield pa.RecordBatch.from_pylist(list(some), schema=arrow_schema)

    return frame.repartition(*keys).sortWithinPartitions(*keys, order).mapInArrow(run, schema)


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations: its place, its role if that is new, and which turn it was."""
    for batch in batches:
        for conversation in range(len(batch)):
            own = batch.slice(conversation, 1)
            plan = own.to_pylist()[0]
            origin = ((s["segment"], at) for s in plan["segments"] for at in range(s["turns"]))
            initials, last, rows = iter(plan["initials"]), "", []
            for step, edit in enumerate(plan["audit"]):
                segment, at = (None, None) if edit == "I" else next(origin)
                initial = None if edit == "I" else next(initials)
                if edit != "D":
                    last = initial if edit == "K" else NEXT[last]
                    rows.append((step, edit, None if edit == "K" else ROLES[last], segment, at))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [own.column(0).take(pa.array([0] * len(rows), pa.int64())),
                 *(pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())))],
                names=["conv_id", "step", "edit", "new_role", "segment", "at"])


@dataclass
class Repairs:
    """``plans``: one row per conversation with its faults, cost and edits.  ``turns``: the repaired turns."""

    plans: DataFrame
    turns: DataFrame


def repair(spark: SparkSession, conversations: DataFrame, segment_bits: int = SEGMENT_BITS) -> Repairs:
    """Plan and apply the cheapest repair of every conversation.

    ``plans``: ``conv_id``; ``gaps`` in the turn numbers; ``blank``, ``duplicate``
    and ``truncated`` turns, each counted by its first fault; ``illegal``
    neighbours; ``cost``; ``audit``, the edits in order (Keep, Rerole, Delete, Insert).
    ``turns``: ``conv_id``, ``step`` (order), ``edit``, ``role``, ``text``.
    """
    root = new_workspace(spark, "repairs")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    initial = F.left("role", F.lit(1))
    turns = (
        conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("turn_id", turn_id(F.col("role"), F.col("text")))
        .withColumn("segment", F.coalesce(F.shiftright("turn", segment_bits), F.lit(NO_TURN)))
        .withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("-"))
        .withColumn("blank", said == "")
        .withColumn("broken_off", ~F.right(said, F.lit(1)).isin(".", "!", "?"))
    )
    first = turns.groupBy("conv_id", "turn_id").agg(F.min("segment").alias("first_segment")).select(
        F.col("conv_id").alias("of"), F.col("turn_id").alias("id"), "first_segment")
    in_order = Window.partitionBy("conv_id", "segment").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turns = stored(
        turns.join(first, turns["conv_id"].eqNullSafe(first["of"]) & (F.col("turn_id") == F.col("id")))
        .withColumn("seen_before", F.col("first_segment") < F.col("segment"))
        .withColumn("at", (F.row_number().over(in_order) - 1).cast("long")).drop("of", "id", "first_segment"), "turns")

    segments = _per_group(
        turns.drop("role", "text"), ["conv_id", "segment"], "at", plan_segment,
        "initials string, lo long, hi long, numbers long, blank long, duplicate long, truncated long, "
        "ways array<struct<start: string, last: string, cost: long, edits: string>>")
    plans = stored(_per_group(
        segments, ["conv_id"], "segment", plan_conversation,
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, initials string, "
        "segments array<struct<segment: long, turns: long>>"), "plans")

    edits = plans.select("conv_id", "audit", "initials", "segments").mapInArrow(_edited_turns, T.StructType([
        turns.schema["conv_id"], T.StructField("step", T.LongType()), T.StructField("edit", T.StringType()), T.StructField("new_role", T.StringType()),
        T.StructField("segment", T.LongType()), T.StructField("at", T.LongType())]))
    before = turns.select(F.col("conv_id").alias("of"), F.col("segment").alias("s"), F.col("at").alias("k"), "role", "text")
    repaired = edits.join(
        before, edits["conv_id"].eqNullSafe(before["of"]) & (F.col("segment") == F.col("s")) & (F.col("at") == F.col("k")), "left"
    ).select("conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repairs(plans.drop("initials", "segments"), repaired)
