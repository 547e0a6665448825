"""Find damaged turns in conversations and repair the order of roles.

The turns of all conversations are sorted across the cluster and cut into
parts.  A conversation that lies inside one task is one part and is repaired
there and then.  One that reaches over tasks, or that is very long, has several
parts: each first states what leading through it costs from every state to every
other, a few numbers from which the best way through the whole conversation
follows, and is then repaired on its own.  No task holds a whole long
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import turn_edits as edits
from snapfold.operators.joins import broadcast_if_bounded
from snapfold.work import WorkTables

#: Turns in one part at most, and code points of their texts from which a part is closed.
PART_TURNS = 4096
PART_CHARS = 4 << 20
#: Text that, with a hash of the whole, orders rows of the same turn and role.
ORDER_CHARS = 64

SPACE = "\x20\t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
LEGAL_PAIRS = {"su", "ua", "au"}

_TURNS = [("role", pa.string()), ("text", pa.string()), ("fault", pa.string())]
_REPAIRED = [("role", pa.string()), ("text", pa.string())]
_COUNTS = [*FAULTS, "illegal", "cost"]


def _with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first fault of every row, except repeats within one turn."""
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"print": F.xxhash64("role", "text"), "check": F.hash("text", "role")})
    # which role and text a conversation has again at a later turn; missing turns come first
    at = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    again = (
        rows.groupBy("conv_id", "print", "check").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first < last")
    )
    again = broadcast_if_bounded(again.select(F.col("conv_id").alias("of"), F.col("print").alias("p"), F.col("check").alias("c"), "first"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("p")) & (F.col("check") == F.col("c"))
    trimmed = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(trimmed == "", "blank")
        .when(at > F.col("first"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    return rows.join(again, same, "left").withColumn("fault", fault)


def _cut_into_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into parts.

    A part is whole if its conversation has no other here, and neither began
    before the first row of this task nor may go on after the last.
    """
    number = TaskContext.get().partitionId() << 32
    parts: list[dict] = []
    turns: list[dict] = []
    nothing = conv = object()
    before, chars, begins = None, 0, False

    def close(ends: bool) -> None:
        nonlocal number, turns, chars
        if turns:
            parts.append({"conv_id": conv, "part": number, "whole": begins and ends, "turns": turns})
            number, turns, chars = number + 1, [], 0

    def batch_of_parts(conv_type: pa.DataType) -> pa.RecordBatch:
        fields = [("conv_id", conv_type), ("part", pa.int64()), ("whole", pa.bool_()), ("turns", pa.list_(pa.struct(_TURNS)))]
        return pa.RecordBatch.from_pylist(parts, pa.schema(fields))

    conv_type = None
    for batch in batches:
        conv_type = batch.schema.field("conv_id").type
        for row in batch.to_pylist():
            if row["conv_id"] != conv:
                close(ends=True)
                begins, conv, before = conv is not nothing, row["conv_id"], None
            elif len(turns) >= PART_TURNS or chars >= PART_CHARS:
                close(ends=False)
                begins = False
            # equal rows of one turn lie side by side; a blank row stays blank
            this = (row["turn"], row["role"], row["text"])
            fault = "duplicate" if this == before and row["fault"] != "blank" else row["fault"]
            turns.append({"role": row["role"], "text": row["text"], "fault": fault})
            before, chars = this, chars + len(row["text"])
        yield batch_of_parts(conv_type)
        parts = []
    if conv_type is not None:
        close(ends=False)
        yield batch_of_parts(conv_type)


def _as_edited(turns: list[dict]) -> list[edits.Turn]:
    return [(edits.INITIAL.get(t["role"][:1], edits.START), t["fault"]) for t in turns]


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What leading through each part costs, and the roles at its ends."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            costs, order = edits.ways_through(_as_edited(row["turns"]))
            ends = (row["turns"][0]["role"][:1], row["turns"][-1]["role"][:1])
            out.append((row["conv_id"], row["part"], sum(costs, []), sum(order, []), *ends))
        names = ["conv_id", "part", "costs", "ranks", "first_role", "last_role"]
        types = [batch.schema.field("conv_id").type, pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int32()), pa.string(), pa.string()]
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _choose(parts: pd.DataFrame) -> pd.DataFrame:
    """The best way through the parts of one conversation."""
    parts = parts.sort_values("part")
    table = lambda flat: [list(flat[i : i + 4]) for i in range(0, 16, 4)]
    ways = edits.choose_ways([(table(c), table(r)) for c, r in zip(parts["costs"], parts["ranks"], strict=True)])
    before = [None, *parts["last_role"][:-1]]
    joints = [int(b is not None and b + f not in LEGAL_PAIRS) for b, f in zip(before, parts["first_role"], strict=True)]
    return pd.DataFrame(
        {
            "of_part": parts["part"],
            "start": [s for s, _ in ways],
            "end": [e for _, e in ways],
            "final": [i == len(ways) - 1 for i in range(len(ways))],
            "joint": joints,
        }
    )


def _repaired(turns: list[dict], audit: str, state: int) -> list[dict]:
    """The turns that ``audit`` leaves, starting from ``state``."""
    out, rest = [], iter(turns)
    for edit in audit:
        turn = next(rest) if edit != "I" else None
        if edit == "D":
            continue
        state = edits.INITIAL[turn["role"][:1]] if edit == "K" else edits.NEXT[state]
        out.append({"role": turn["role"] if edit == "K" else edits.ROLE[state], "text": turn["text"] if turn else ""})
    return out


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit each part on its way from ``start`` to ``end``; a whole one goes to any legal end."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            turns, start, end = row["turns"], row["start"], row["end"]
            goal = edits.AT_END if end is None else tuple(0 if s == end else inf for s in range(4))
            audit, state, _ = edits.walk(_as_edited(turns), start, goal)
            if row["final"]:
                audit += "I" * (int(edits.AT_END[state]) // edits.INSERT)
            roles = [t["role"][:1] for t in turns]
            kept_truncated = sum(
                t["fault"] == "truncated" for t, e in zip(turns, audit.replace("I", ""), strict=True) if e != "D"
            )
            counts = {f: sum(t["fault"] == f for t in turns) for f in FAULTS}
            counts["illegal"] = row["joint"] + sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:], strict=False))
            counts["cost"] = (
                edits.DELETE * audit.count("D") + edits.INSERT * audit.count("I") + edits.REROLE * audit.count("R")
                + edits.TRUNCATED * kept_truncated
            )
            shared = {"conv_id": row["conv_id"], "part": row["part"], "whole": row["whole"]}
            out.append(shared | counts | {"audit": audit, "turns": _repaired(turns, audit, start)})
        schema = pa.schema(
            [batch.schema.field("conv_id"), ("part", pa.int64()), ("whole", pa.bool_())]
            + [(c, pa.int64()) for c in _COUNTS]
            + [("audit", pa.string()), ("turns", pa.list_(pa.struct(_REPAIRED)))]
        )
        yield pa.RecordBatch.from_pylist(out, schema)


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Repair the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's rows go by turn, missing turns first, then by role and
    text.  A row is blank without any character but white space, else duplicate
    if its role and text came before, else truncated if its last character but
    white space is no full stop, exclamation or question mark.  Blank and
    duplicate rows are deleted.  The order of roles then becomes that of
    :mod:`snapfold.llm.turn_edits` at the lowest cost: 3 for a deleted turn, 2
    for an inserted one or a changed role, 1 for a truncated one that stays.

    Returns the parts of all conversations, most of which have one: conv_id;
    part, which orders them; whole, whether it is surely the only one; how many
    rows are blank, duplicate and truncated and how many pairs of neighbouring
    roles are illegal; cost; audit, one letter for each edit; and turns, the
    repaired (role, text).  A missing role or text counts as empty, and rows
    without a conv_id are one conversation.  Other columns are left out.  A
    single text must fit into a task.
    """
    work = WorkTables(spark, "conversations")
    rows = _with_faults(turns).withColumn("head", F.left("text", F.lit(ORDER_CHARS)))
    order = ["conv_id", "turn", "role", "head", "print", "check"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault")
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    parts = rows.mapInArrow(
        _cut_into_parts,
        f"{conv}, part bigint, whole boolean, turns array<struct<role:string,text:string,fault:string>>",
    )
    parts = work.store(parts, "parts")

    split = parts.where("NOT whole")
    weights = split.mapInArrow(
        _weigh, f"{conv}, part bigint, costs array<double>, ranks array<int>, first_role string, last_role string"
    )
    ways = weights.groupBy("conv_id").applyInPandas(_choose, "of_part bigint, start int, end int, final boolean, joint int")
    split = split.join(ways, F.col("part") == F.col("of_part")).drop("of_part")
    whole = parts.where("whole").select(
        "*", F.lit(edits.START).alias("start"), F.lit(None).cast("int").alias("end"), F.lit(True).alias("final"), F.lit(0).alias("joint")
    )
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    return whole.unionByName(split).mapInArrow(
        _repair, f"{conv}, part bigint, whole boolean, {counts}, audit string, turns array<struct<role:string,text:string>>"
    )


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, whose parts come one after another."""
    nothing = conv = object()
    sums, audit, digest, out = dict.fromkeys(_COUNTS, 0), [], hashlib.sha256(), []
    turns = 0

    def close() -> None:
        if conv is not nothing:
            out.append({"conv_id": conv, **sums, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})

    schema = None
    for batch in batches:
        schema = pa.schema(
            [batch.schema.field("conv_id")] + [(c, pa.int64()) for c in _COUNTS] + [(c, pa.string()) for c in ("audit", "repaired_sha256")]
        )
        for row in batch.to_pylist():
            if row["conv_id"] != conv:
                close()
                conv, sums, audit, digest, turns = row["conv_id"], dict.fromkeys(_COUNTS, 0), [], hashlib.sha256(), 0
            for c in _COUNTS:
                sums[c] += row[c]
            audit.append(row["audit"])
            for turn in row["turns"]:
                digest.update(f"{chr(10) if turns else ''}{turn['role']}:{turn['text']}".encode())
                turns += 1
        yield pa.RecordBatch.from_pylist(out, schema)
        out = []
    if schema is not None:
        close()
        yield pa.RecordBatch.from_pylist(out, schema)


def sum_up_conversations(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`.

    The counts and the cost, summed; audit, all its edits in order; and
    repaired_sha256, the SHA-256 of its repaired turns as ``role:text`` lines.
    Such a digest can only be worked out in order, so the parts of one
    conversation pass one by one through one task.
    """
    conv = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}"
    result = f"{conv}, {', '.join(f'{c} bigint' for c in _COUNTS)}, audit string, repaired_sha256 string"
    split = repaired.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return repaired.where("whole").mapInArrow(_sum_up, result).unionByName(split.mapInArrow(_sum_up, result))
