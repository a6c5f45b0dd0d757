"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and assistant turns
in alternation. Turns are dealt by conversation and sorted, and the search for the cheapest
edits streams through them: backwards, it carries the cost of completing the conversation from
each of four states and leaves with each turn one byte that says what to do in each state;
forwards, it follows these bytes. Only the four costs are kept between Arrow batches. The bytes
travel with the turns, so Spark's sort spills them when a conversation is giant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Where a conversation stands: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
#: Edits in the order that decides between equally cheap repairs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: What is left to insert after the last turn, as costs per state.
ENDINGS = (0, 2 * INSERT_COST, INSERT_COST, 0)
NAMES = {USER: "user", ASSISTANT: "assistant"}
WHITE = " \t\n\x0b\x0c\r"
ORDER = ["conv_id", "turn", "role", "text"]
EDITS = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def alternate(state: int) -> int:
    """The state after a turn of whoever has to speak next."""
    return ASSISTANT if state == USER else USER


def after_keeping(state: int, initial: str) -> int | None:
    """The state after a turn with this role's initial, or None where it may not stand."""
    if initial == "s":
        return SYSTEM if state == START else None
    return alternate(state) if initial == {USER: "u", ASSISTANT: "a"}[alternate(state)] else None


@cache
def best_edits(initial: str, fault: str | None, later: tuple[int, ...]) -> tuple[int, tuple[int, ...], int]:
    """The edits of one turn in each state, as two bits each, and the costs from here on.

    `later` holds the costs per state after the turn. The costs come back as the least of them and
    what each exceeds it by, so that few different ones occur.
    """
    options = []
    for state in STATES:
        found = {DELETE: DELETE_COST + later[state]}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST * (fault == "truncated")
            kept = after_keeping(state, initial)
            if kept is not None:
                found[KEEP] = extra + later[kept]
            found[REROLE] = REROLE_COST + extra + later[alternate(state)]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in STATES:
        costs = [min(cost, INSERT_COST + costs[alternate(state)]) for state, cost in enumerate(costs)]
    choices = 0
    for state, found in enumerate(options):
        found[INSERT] = INSERT_COST + costs[alternate(state)]
        choices |= "DIKR".index(min(edit for edit, cost in found.items() if cost == costs[state])) << 2 * state
    least = min(costs)
    return choices, tuple(cost - least for cost in costs), least


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns dealt by conversation, each with its first fault or null.

    blank: no character but white space; duplicate: an earlier turn has the same role and text;
    truncated: the last character that isn't white space is none of . ! ?
    """
    whole = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    return whole.repartition("conv_id").withColumn("fault", fault)


def choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each turn, read from a conversation's last to its first, what to do with it in each state."""
    conversation, later = object(), ENDINGS
    for batch in batches:
        choices = []
        ids, roles, faults = (batch.column(name).to_pylist() for name in ("conv_id", "role", "fault"))
        for conv_id, role, fault in zip(ids, roles, faults, strict=True):
            if conv_id != conversation:
                conversation, later = conv_id, ENDINGS
            choice, later, _ = best_edits(role[:1], fault, later)
            choices.append(choice)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(choices, pa.int16())], names=[*batch.schema.names, "choices"])


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the choices from a conversation's first turn to its last, and complete it."""
    conversation, state = None, START
    names = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 5]

    def inserted() -> tuple:
        return conversation, None, None, "", None, INSERT, NAMES[state]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=names)

    def ending() -> Iterator[tuple]:
        nonlocal state
        while state in (SYSTEM, USER):
            state = alternate(state)
            yield inserted()

    for batch in batches:
        rows = []
        for conv_id, turn, role, text, fault, choices in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if conv_id != conversation:
                rows += ending()
                conversation, state = conv_id, START
            while (edit := "DIKR"[choices >> 2 * state & 3]) == INSERT:
                state = alternate(state)
                rows.append(inserted())
            new_role = None
            if edit == KEEP:
                state, new_role = after_keeping(state, role[:1]), role
            elif edit == REROLE:
                state = alternate(state)
                new_role = NAMES[state]
            rows.append((conv_id, turn, role, text, fault, edit, new_role))
        yield batch_of(rows)
    yield batch_of(list(ending()))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit, in order within a partition.

    turns has conv_id, turn, role and text; other columns are not used. Edits: K keeps a turn, R
    gives it the role user or assistant, D deletes it, I inserts one with empty text. Deleting costs
    4, inserting and changing a role 3, and each truncated turn that stays 3; blank and duplicate
    turns have to go. Of equally cheap repairs the one whose edits are first in ASCII order is taken.

    Columns: conv_id, turn, role and text as given (null for inserted turns, whose text is empty),
    fault, edit and new_role (null for deleted turns). Turns without a number come first; turns with
    the same number are taken in order of role and text. A null role or text is one space. Rows
    without a conv_id form one conversation.
    """
    chosen = (
        with_faults(turns)
        .sortWithinPartitions(*ORDER, ascending=False)
        .mapInArrow(choose_edits, "conv_id long, turn long, role string, text string, fault string, choices short")
    )
    return chosen.sortWithinPartitions(*ORDER).mapInArrow(apply_edits, EDITS)


class _Report:
    """What the edits of one conversation amount to, kept while they stream by."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.first, self.last, self.distinct = conv_id, None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.before = 0, 0, None
        self.audit, self.digest, self.started = [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        self.cost += {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, REROLE: REROLE_COST}[edit]
        if new_role is not None:
            self.cost += TRUNCATED_COST * (fault == "truncated")
            self.digest.update(f"{chr(10) * self.started}{new_role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order."""
    report, schema = None, pa.schema(
        [("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
         ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)

    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if report is None or conv_id != report.conv_id:
                done += [report.row()] if report else []
                report = _Report(conv_id)
            report.add(*edit)
        yield batch_of(done)
    yield batch_of([report.row()] if report else [])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is repaired.

    conversations names by conv_id those to report, also those without any turn: they have zeros, an
    empty audit and the digest of an empty text. Columns: conv_id, gaps (numbers missing between the
    first and the last turn), blank, duplicate, truncated, illegal (neighbours that may not follow
    each other), cost, audit (the edits in order) and repaired_sha256 (of the repaired turns as
    role:text lines).
    """
    found = repair_conversations(turns).mapInArrow(summarise, REPORT).withColumnRenamed("conv_id", "found_id")
    wanted = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    zeros = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return (
        wanted.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").drop("found_id")
        .fillna({**zeros, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )
