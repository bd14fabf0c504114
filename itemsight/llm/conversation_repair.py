"""Cheapest repair of the turn structure of conversations.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Every turn is kept, given another role or
deleted, and empty turns may be inserted; each edit has a price.  What the rest
of a conversation costs depends only on the role written last, so a backward
pass needs one small vector of costs per turn.  Only the vectors at square
distances from the end are stored: about the square root of the turns.  The
forward pass recomputes the vectors between two of them when it gets there and
takes, among the edits that keep the total lowest, the first by letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched, groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemsight.llm.common import store

#: Prices of the edits; a truncated turn costs extra unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What was written last: nothing, a system turn, a user's, an assistant's; and what comes after it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

WHITE_SPACE = " \t\n\x0b\f\r"
Costs = tuple[int, int, int, int]


@cache
def turn_edits(last: int, initial: str, fault: str) -> list[tuple[str, int, int]]:
    """``(letter, price, what was written last)`` of the edits that deal with a
    turn, by letter."""
    edits = [("D", DELETE, last)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        if initial == "s" and last == NOTHING:
            edits.append(("K", extra, SYSTEM))
        if initial == ROLES[NEXT[last]][0]:
            edits.append(("K", extra, NEXT[last]))
        edits.append(("R", extra + REROLE, NEXT[last]))
    return edits


def _with_inserts(costs: Iterable[int]) -> Costs:
    nothing, system, user, assistant = costs
    after_user, after_assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(nothing, INSERT + after_user), min(system, INSERT + after_user), after_user, after_assistant


#: Costs at the end: after a system or a user's turn, the turns that are missing.
END = (0, 2 * INSERT, INSERT, 0)


def costs_before(turn: tuple[str, str], after: Costs) -> Costs:
    """Costs of the rest from a turn on, given those from the next turn on."""
    return _with_inserts(min(price + after[to] for _, price, to in turn_edits(last, *turn)) for last in range(4))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _streamed(handle: Callable[[object, Iterator[tuple]], Iterator[tuple]], schema: pa.Schema) -> Callable:
    """Apply ``handle`` to each run of rows with the same first column while
    they stream by; no run is held as a whole."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for key, rows in groupby(_rows(batches), itemgetter(0)) for row in handle(key, rows))
        for chunk in batched(found, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema.names)

    return task


def _plan(conv_id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
    """Backward pass over the turns of a conversation, the last one first."""
    costs, stored, n, pairs = END, [], 0, 0
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    newest = oldest = following = None
    distinct = 0  # turn numbers, which never rise
    for _, number, initial, fault in turns:
        if isqrt(n) ** 2 == n:
            stored += costs
        costs, n = costs_before((initial, fault), costs), n + 1
        faults[fault] += 1
        pairs += following is not None and initial + following not in ("su", "ua", "au")
        following = initial
        if number is not None:
            distinct += number != oldest
            newest, oldest = number if newest is None else newest, number
    gaps = newest - oldest + 1 - distinct if distinct else 0
    yield conv_id, n, stored, gaps, faults["blank"], faults["duplicate"], faults["truncated"], pairs, costs[NOTHING]


def _with_costs(rows: Iterator[tuple], left: int, stored: list[int]) -> Iterator[tuple[tuple | None, Costs, Costs]]:
    """Each turn with the costs of the rest from it on and after it; last the end."""
    while left:
        root = isqrt(left - 1)
        turns = list(islice(rows, left - root * root))  # up to the next stored vector
        costs = [tuple(stored[4 * root : 4 * root + 4])]
        for _, role, _, fault in reversed(turns):
            costs.append(costs_before((role[:1], fault), costs[-1]))
        for turn in turns:
            yield turn, costs.pop(), costs[-1]
        left = root * root
    yield None, END, END


def _edit(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Forward pass: a conversation's plan comes first, then its turns in order."""
    _, left, stored, *_ = next(rows)
    last, step = NOTHING, 0
    for turn, here, after in _with_costs((row[3:] for row in rows), left, stored):
        letter = "I"
        while letter == "I":
            number, role, text, fault = turn or (None, "", "", "")
            edits = turn_edits(last, role[:1], fault) if turn else []
            cheapest = [(letter, to) for letter, price, to in edits if price + after[to] == here[last]]
            if INSERT + here[NEXT[last]] == here[last]:
                cheapest.append(("I", NEXT[last]))
            if not cheapest:
                return
            letter, last = min(cheapest)
            if letter == "I":
                number, text = None, ""
            yield conv_id, step, letter, number, ROLES[last] if letter in "IR" else role, text
            step += 1


def _digest(conv_id: object, edits: Iterator[tuple]) -> Iterator[tuple]:
    """All letters of a conversation, and the SHA-256 of its repaired lines."""
    letters, lines, separator = [], hashlib.sha256(), ""
    for _, _, letter, _, role, text in edits:
        letters.append(letter)
        if letter != "D":
            lines.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    yield conv_id, "".join(letters), lines.hexdigest()


def find_faults(table: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``; a turn's fault is the first that
    holds: ``blank``; ``duplicate``, when an earlier turn of the conversation
    has its role and text; ``truncated``, without closing punctuation; or none.

    Null roles and texts count as one space.  Turns come by number, those
    without one first, and of equal number by role and text.
    """
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = table.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.withColumn("again", again).select("conv_id", "turn", "role", "text", F.coalesce(fault, F.lit("")).alias("fault"))


_PLAN = "conv_id long, n long, stored array<long>, gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
_EDITS = "conv_id long, step long, edit string, turn long, role string, text string"


def _task(handle: Callable, schema: str) -> Callable:
    return _streamed(handle, to_arrow_schema(StructType.fromDDL(schema)))


def _repair(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plans of all conversations, and their edits; those of a conversation
    come together and in order."""
    turns = store(find_faults(table), "turns")
    order = [F.col("turn"), F.col("role"), F.col("text"), F.col("fault") == "duplicate"]
    backward = turns.repartition("conv_id").sortWithinPartitions("conv_id", *[column.desc() for column in order])
    narrow = backward.select("conv_id", "turn", F.left("role", F.lit(1)), "fault")
    plans = store(narrow.mapInArrow(_task(_plan, _PLAN), _PLAN), "plans")
    both = plans.select("conv_id", "n", "stored").unionByName(turns, allowMissingColumns=True)
    forward = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("n").asc_nulls_last(), *order)
    return plans, forward.mapInArrow(_task(_edit, _EDITS), _EDITS)


def repair_conversations(table: DataFrame) -> DataFrame:
    """``conv_id, step, edit, turn, role, text``: every edit of the cheapest
    repair by its letter (D delete, I insert, K keep, R new role).  Without the
    rows of deleted turns these are the repaired conversations.

    ``table`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Rows without a conversation's id form one conversation.  One task reads a
    conversation, as a stream: it holds about twice the square root of its
    turns at a time.
    """
    return _repair(table)[1]


def repair_reports(table: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` in the turn numbers, turns by fault,
    ``illegal`` neighbours, the ``cost`` of the cheapest repair, its letters
    (``audit``) and ``repaired_sha256`` over its ``role:text`` lines."""
    plans, edits = _repair(table)
    schema = "conv_id long, audit string, repaired_sha256 string"
    digests = edits.mapInArrow(_task(_digest, schema), schema).withColumnRenamed("conv_id", "id")
    found = plans.join(digests, F.col("id").eqNullSafe(F.col("conv_id")))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
