"""Repair the turns of conversations with the cheapest edits.

A sound conversation is empty, or alternates between user and assistant, ends
with the assistant and may open with one system turn. The cheapest edits are
found by iterative-deepening A*: a depth-first search tries the edits in ASCII
order of their initials and gives up a path once its cost and the least that the
remaining turns can still cost exceed a bound; if no path is left, the bound rises
to the least cost that was given up. Places that failed are remembered with what
had been spent. The first path to the end is so the cheapest one, and of equally
cheap ones the first in ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
# What a truncated turn costs if it stays.
TRUNCATED_COST = 5

# The first fault of a turn.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

# What came before: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER_NEXT = (USER, USER, ASSISTANT, USER)
MAY_END = (True, False, False, True)
INITIALS = " sua"
KEPT = {(START, SYSTEM): SYSTEM} | {(before, AFTER_NEXT[before]): AFTER_NEXT[before] for before in range(4)}

PLAN = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id {id}, turn long, role string, text string, edit string"
FLUSH_ROWS, FLUSH_CHARS = 2_000, 4_000_000


def least_costs(turns: bytes) -> tuple[list[int], list[int]]:
    """The least cost of the turns from each place on, after an assistant and after a user turn."""
    idle, asked = [0] * (len(turns) + 1), [COSTS[INSERT]] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        role, fault = turns[i] & 3, turns[i] >> 2
        after_idle, after_asked = idle[i + 1] + COSTS[DELETE], asked[i + 1] + COSTS[DELETE]
        if fault <= TRUNCATED:
            stays = TRUNCATED_COST * fault
            after_idle = min(after_idle, asked[i + 1] + stays + (role != USER))
            after_asked = min(after_asked, idle[i + 1] + stays + (role != ASSISTANT))
        idle[i] = min(after_idle, after_asked + COSTS[INSERT])
        asked[i] = min(after_asked, after_idle + COSTS[INSERT])
    return idle, asked


def edits_at(turns: bytes, i: int, before: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a place, in ASCII order: initial, cost, next place, last role then."""
    if i < len(turns):
        yield DELETE, COSTS[DELETE], i + 1, before
    yield INSERT, COSTS[INSERT], i, AFTER_NEXT[before]
    if i < len(turns) and turns[i] >> 2 <= TRUNCATED:
        role, stays = turns[i] & 3, TRUNCATED_COST * (turns[i] >> 2)
        if (before, role) in KEPT:
            yield KEEP, COSTS[KEEP] + stays, i + 1, KEPT[before, role]
        yield REROLE, COSTS[REROLE] + stays, i + 1, AFTER_NEXT[before]


@lru_cache(maxsize=4096)
def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; each byte holds a turn's role and, from its third bit on, its fault."""
    idle, asked = least_costs(turns)

    def least(i: int, before: int) -> int:
        # An opening system turn is kept for nothing; elsewhere it could be deleted.
        return asked[i] if before == USER else max(0, idle[i] - COSTS[DELETE]) if before == START else idle[i]

    bound = least(0, START)
    while True:
        raised, path, spent_at = float("inf"), [], {(0, START): 0}
        stack = [(0, edits_at(turns, 0, START))]
        if not turns:
            return 0, ""
        while stack:
            spent, options = stack[-1]
            for edit, cost, i, before in options:
                total = spent + cost
                if total + least(i, before) > bound:
                    raised = min(raised, total + least(i, before))
                elif spent_at.get((i, before), bound + 1) > total:
                    spent_at[i, before] = total
                    path.append(edit)
                    if i == len(turns) and MAY_END[before]:
                        return total, "".join(path)
                    stack.append((total, edits_at(turns, i, before)))
                    break
            else:
                stack.pop()
                del path[-1:]
        bound = raised


def in_order(turns: DataFrame) -> DataFrame:
    """Turns with their place in the order of the conversation, by turn, role and text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    said = F.sha2(F.concat("role", F.lit("\n"), "text"), 256)
    return rows.withColumn("place", F.struct("turn", "role", F.substring("text", 1, 32).alias("head"), said.alias("said")))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of a table ``conv_id, turn, role, text``.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.
    ``gaps`` counts turn numbers missing between the first and the last. The first
    fault of a turn counts: it is blank, repeats the role and text of an earlier
    turn, or does not end a sentence. ``illegal`` counts neighbours whose roles
    may not follow each other. ``audit`` holds the initials of the edits in order:
    Delete, Insert, Keep, Rerole. Null texts are blank, null roles are none of the
    three, null turns come first, and rows with a null ``conv_id`` are one conversation.

    Texts stay where they are: only a turn's place, role and fault travel, and a
    task holds one byte for each turn of the conversation it is at.
    """
    last = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*$", 1)
    fault = F.when(last == "", BLANK).when(~last.isin(*".!?"), TRUNCATED).otherwise(SOUND)
    rows = in_order(turns).select("conv_id", "place", fault.alias("fault"))
    # As fields of a struct, null turns come first, as they do in the order.
    turn = F.struct("place.turn")
    first = rows.groupBy(F.col("conv_id").alias("id"), F.col("place.said").alias("said")).agg(F.min(turn).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("place.said") == F.col("said"))
    # Of rows equal in turn, role and text, which stand together, the plan itself tells the later ones.
    fault = F.when((F.col("fault") != BLANK) & (turn > F.col("first")), DUPLICATE).otherwise(F.col("fault"))
    ordered = rows.join(first, same).withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    schema = StructType.fromDDL(PLAN.format(id=turns.schema["conv_id"].dataType.simpleString()))
    arrow = to_arrow_schema(schema)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for conv_id, conversation in groupby(rows_of(batches), itemgetter(0)):
            codes, counts, illegal, n_numbers = bytearray(), [0] * 4, 0, 0
            low = high = before = None
            for _, turn, role, said, fault in conversation:
                role = max(0, INITIALS.find(role[:1] or " "))
                if fault != BLANK and before is not None and before[:2] == (turn, said):
                    fault = DUPLICATE
                illegal += before is not None and (before[2], role) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
                if turn is not None and turn != high:
                    low, high, n_numbers = turn if low is None else low, turn, n_numbers + 1
                counts[fault] += 1
                codes.append(role | fault << 2)
                before = turn, said, role
            gaps = high - low + 1 - n_numbers if n_numbers else 0
            cost, audit = cheapest_edits(bytes(codes))
            done.append((conv_id, gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal, cost, audit))
            size += len(audit)
            if len(done) >= FLUSH_ROWS or size >= FLUSH_CHARS:
                yield batch_of(done, arrow)
                done, size = [], 0
        yield batch_of(done, arrow)

    return ordered.select("conv_id", "place.turn", "place.role", "place.said", "fault").mapInArrow(plan, schema)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema, strict=True)], schema=schema)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, turn, role, text, edit``, deleted turns left out.

    ``plans`` holds the result of ``plan_repairs`` for the same turns. Inserted
    turns have empty text and no turn number. A conversation's turns come out of
    one task in their order, read one after another, however many there are.
    """
    rows = in_order(turns).select("conv_id", F.lit(True).alias("is_turn"), "place", "text")
    plan = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast(rows.schema["place"].dataType).alias("place"), F.col("audit").alias("text"))
    ordered = plan.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "place")
    schema = StructType.fromDDL(REPAIRED.format(id=turns.schema["conv_id"].dataType.simpleString()))
    arrow = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for conv_id, conversation in groupby(rows_of(batches), itemgetter(0)):
            before = START
            for edit in next(conversation)[-1]:
                turn, role, text = (None, "", "") if edit == INSERT else next(conversation)[1:]
                if edit == DELETE:
                    continue
                if edit == KEEP:
                    before = KEPT[before, INITIALS.find(role[:1])]
                else:
                    role, before = NEXT_ROLE[before], AFTER_NEXT[before]
                done.append((conv_id, turn, role, text, edit))
                size += len(text)
                if len(done) >= FLUSH_ROWS or size >= FLUSH_CHARS:
                    yield batch_of(done, arrow)
                    done, size = [], 0
        yield batch_of(done, arrow)

    return ordered.select("conv_id", "place.turn", "place.role", "text").mapInArrow(apply, schema)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of every conversation, as ``apply_repairs`` returns them."""
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL("sha256 string")])
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv_id, conversation in groupby(rows_of(batches), itemgetter(0)):
            total, separator = sha256(), ""
            for _, role, text in conversation:
                total.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
            done.append((conv_id, total.hexdigest()))
            if len(done) >= FLUSH_ROWS:
                yield batch_of(done, arrow)
                done = []
        yield batch_of(done, arrow)

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, schema)
