"""Cheapest repair of the turn structure of conversations.

A well-formed conversation has an optional system turn and then pairs of a user
and an assistant turn. Turns are kept, given another role, deleted, or empty
turns inserted, at the lowest total cost.

Every turn becomes a symbol of its role and fault, and equal neighbours are
collapsed to runs. One symbol's effect on the costs is a min-plus matrix over
the places where a conversation can stand; a run of n turns is crossed with the
binary powers of that matrix, from the last run to the first. The choices are
then unrolled from the front.

Texts take no part in this. They are streamed past the finished edits in a
second step, so a conversation is never held as a whole, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for each truncated turn that stays

# A turn's symbol is 4 * role + fault.
OTHER_ROLE = 3  # after s, u and a
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# Where a conversation can stand: before any turn, or after one of these roles.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # what a new or renamed turn becomes there
TO_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)  # cost of the turns still missing there
MAY_PRECEDE = {0: (START,), 1: (START, SYSTEM, ASSISTANT), 2: (USER,), OTHER_ROLE: ()}

WHITE_SPACE = " \t\n\x0b\x0c\r"

Costs = tuple[int, int, int, int]


def ways(symbol: int, place: int) -> Iterator[tuple[int, str, int]]:
    """Ways past one turn: cost, edits and the new place. More than two insertions never pay."""
    role, fault = divmod(symbol, 4)
    stays = TRUNCATED_COST if fault == TRUNCATED else 0
    for inserted in range(3):
        cost, edits = inserted * COSTS[INSERT], INSERT * inserted
        yield cost + COSTS[DELETE], edits + DELETE, place
        if fault not in (BLANK, DUPLICATE):
            yield cost + COSTS[REROLE] + stays, edits + REROLE, NEXT[place]
            if place in MAY_PRECEDE[role]:
                yield cost + COSTS[KEEP] + stays, edits + KEEP, role + 1
        place = NEXT[place]


@lru_cache(maxsize=None)
def power(symbol: int, exponent: int) -> tuple[Costs, ...]:
    """Lowest costs from place to place over 2 ** ``exponent`` turns of one symbol."""
    if exponent == 0:
        return tuple(tuple(min((cost for cost, _, end in ways(symbol, start) if end == goal), default=1 << 60)
                           for goal in range(4)) for start in range(4))
    half = power(symbol, exponent - 1)
    return tuple(tuple(min(row[k] + half[k][goal] for k in range(4)) for goal in range(4)) for row in half)


@lru_cache(maxsize=1 << 16)
def costs_before(symbol: int, turns: int, after: Costs) -> tuple[int, Costs]:
    """Costs to the end ahead of a run, given those behind it: the lowest, and what each place has above it."""
    exponent = 0
    while turns >> exponent:
        if turns >> exponent & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in power(symbol, exponent))
        exponent += 1
    return min(after), tuple(cost - min(after) for cost in after)


@lru_cache(maxsize=1 << 16)
def unroll(symbol: int, turns: int, place: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits over a run, the first in ASCII order among equals, and where they end."""
    if turns == 1:
        # No way is the beginning of another, so the smallest one here leads to the smallest audit.
        _, edits, end = min((cost + after[end], edits, end) for cost, edits, end in ways(symbol, place))
        return edits, end
    half = turns // 2
    first, middle = unroll(symbol, turns - half, place, costs_before(symbol, half, after)[1])
    second, end = unroll(symbol, half, middle, after)
    return first + second, end


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """Cost and edits (one letter each) that repair a conversation of these turns."""
    if not len(symbols):
        return 0, ""
    first = np.flatnonzero(np.diff(symbols, prepend=-1))
    runs = list(zip(symbols[first].tolist(), np.diff(first, append=len(symbols)).tolist()))
    total, behind = 0, [TO_END]
    for symbol, turns in reversed(runs):
        lowest, costs = costs_before(symbol, turns, behind[-1])
        total += lowest
        behind.append(costs)
    total += behind.pop()[START]
    place, audit = START, []
    for symbol, turns in runs:
        edits, place = unroll(symbol, turns, place, behind.pop())
        audit.append(edits)
    return total, "".join(audit) + INSERT * (TO_END[place] // COSTS[INSERT])


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def judged_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation (from 1) and its ``symbol``, conversation by conversation.

    Turns are ordered by ``turn`` (nulls first), then by role and a digest of the text. The first fault
    counts: blank (nothing visible, or null), duplicate (role and text occurred earlier), truncated
    (the last visible character is no ``.``, ``!`` or ``?``).
    """
    visible = F.rtrim("text", F.lit(WHITE_SPACE))
    role = F.left("role", F.lit(1))
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    return (turns.select(
                "conv_id", "turn", "role", _digest().alias("digest"),
                F.when(role == "s", 0).when(role == "u", 1).when(role == "a", 2).otherwise(OTHER_ROLE).alias("is"),
                (F.coalesce(visible, F.lit("")) == "").alias("blank"),
                (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
            .repartition("conv_id")  # both windows below are served by this one shuffle
            .withColumn("duplicate", F.row_number().over(seen) > 1)
            .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
            .sortWithinPartitions("conv_id", *order)
            .select("conv_id", "turn", "place", (4 * F.col("is") + F.when(F.col("blank"), BLANK).when(
                F.col("duplicate"), DUPLICATE).when(F.col("truncated"), TRUNCATED).otherwise(SOUND)
            ).cast("tinyint").alias("symbol")))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Returns
    ``conv_id``; numbers of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    neighbours (other than system-user, user-assistant, assistant-user); ``gaps``, how many numbers
    are missing between the smallest and largest ``turn``; ``cost`` and ``audit``, one letter per edit
    (Keep, Rerole, Delete, Insert). Rows with a null ``conv_id`` form one conversation. A null role
    fits nowhere; a null text is blank. An empty table gives no rows.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []

        def finish(rows: list[tuple]) -> None:
            symbols = np.concatenate(parts)
            faults = np.bincount(symbols & 3, minlength=4).tolist()
            pairs = symbols[:-1] >> 2, symbols[1:] >> 2
            legal = (np.isin(pairs[0], (0, 2)) & (pairs[1] == 1)) | ((pairs[0] == 1) & (pairs[1] == 2))
            rows.append((conv_id, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], int((~legal).sum()),
                         *cheapest_edits(symbols)))

        conv_id = None
        for batch in batches:
            rows: list[tuple] = []
            symbols, ids = batch["symbol"].to_numpy(), batch["conv_id"]
            begins = np.flatnonzero(batch["place"].to_numpy() == 1).tolist()
            if parts or not begins:
                parts.append(symbols[:begins[0] if begins else None])
            for begin, end in zip(begins, [*begins[1:], None]):
                if parts:
                    finish(rows)
                conv_id, parts = ids[begin].as_py(), [symbols[begin:end]]
            yield table(rows, batch.schema)
        if parts:
            finish(rows := [])
            yield table(rows, batch.schema)

    def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        types = [schema.field("conv_id").type, *[pa.int64()] * 5, pa.string()]
        names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    judged = judged_turns(turns)
    plans = judged.select("conv_id", "place", "symbol").mapInArrow(
        plan, f"conv_id {id_type}, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    numbers = (turns.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id")
               .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
               .withColumnRenamed("conv_id", "_id"))
    return plans.join(numbers, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plan_repairs``: ``conv_id``, ``place`` (from 0), ``edit``, ``role``, ``text``.

    Deleted turns are left out, inserted ones have an empty text. The rows of a conversation follow
    one another in order within one partition.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", "role", _digest().alias("digest"), "text", F.lit(None).cast("string").alias("audit"))
    # The edits of a conversation travel as one more row, ahead of its turns.
    edits = plans.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in (("role", "string"), ("digest", "binary"), ("text", "string"))], "audit")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, place, stands = "", 0, 0, 0, START
        for batch in batches:
            out: list[tuple] = []
            for conv_id, role, text, new_audit in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if new_audit is not None:
                    audit, at, last, place, stands = new_audit, 0, len(new_audit.rstrip(INSERT)), 0, START
                    continue
                # This turn's edits: insertions before it, its own, and behind the last turn all others.
                end = next(i for i in range(at, last) if audit[i] != INSERT) + 1
                end = len(audit) if end == last else end
                for edit in audit[at:end]:
                    if edit == DELETE:
                        continue
                    stands = "sua".index(role[0]) + 1 if edit == KEEP else NEXT[stands]
                    new_role = role if edit == KEEP else "user" if stands == USER else "assistant"
                    out.append((conv_id, place, edit, new_role, "" if edit == INSERT else text))
                    place += 1
                at = end
            types = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 3]
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["conv_id", "place", "edit", "role", "text"])

    return (rows.unionByName(edits).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest")
            .select("conv_id", "role", "text", "audit")
            .mapInArrow(apply, f"conv_id {id_type}, place long, edit string, role string, text string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the turns as lines of ``role:text``, in the row order of ``repaired_turns``."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, open_id = None, None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                line = f"{role}:{text}".encode()
                if place:
                    state.update(b"\n" + line)
                    continue
                if state:
                    done.append((open_id, state.hexdigest()))
                state, open_id = hashlib.sha256(line), conv_id
            yield table(done, batch.schema)
        if state:
            yield table([(open_id, state.hexdigest())], batch.schema)

    def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        ids, digests = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, schema.field("conv_id").type), pa.array(digests, pa.string())],
                                          ["conv_id", "sha256"])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"conv_id {id_type}, sha256 string")
