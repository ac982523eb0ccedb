"""Repair conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation is one system turn or none, then users and assistants in
turns, a user first and an assistant last; an empty one is sound as well. Turns
can be kept, deleted, given the other role, and inserted without a text. The
cheapest edits that make a conversation sound are found by Viterbi's algorithm
over four states: nothing said yet, or the role that spoke last.

A conversation's turns stream through one task in order. Each state has one
survivor, the cheapest edits that lead to it; the survivors form a tree of back
pointers with reference counts. As soon as all survivors share an ancestor, the
edits up to it are final, leave the tree and are written, so that only the
undecided end of a conversation is held, however long it is. Survivors that can't
win any more are dropped, which is what makes the others meet. Equally cheap edits
are told apart by comparing the whole undecided ends of the two survivors.

Turns are faulty if they are blank (nothing but white space), duplicates (same
role and text as an earlier turn), or truncated (not ending in ``.``, ``!`` or
``?``); the first of these counts.

Defined results: turns are ordered by number, nulls first, then by role and text.
Null roles and texts count as empty ones. A conversation without an ID is one
conversation. Of equally cheap edits those win whose initials come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
_BLANKS = " \t\n\v\f\r"
_ROWS_OUT = 1000

_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_ASKED = ((_NOTHING, _USER), (_SYSTEM, _USER), (_ASSISTANT, _USER))
_ANSWERED = ((_USER, _ASSISTANT),)
_KEPT = {"s": ((_NOTHING, _SYSTEM),), "u": _ASKED, "a": _ANSWERED}
# (loser, winner): what the winner may have to pay on top to end as the loser could.
_CATCH_UP = {
    (_NOTHING, _ASSISTANT): DELETE_COST,
    (_NOTHING, _SYSTEM): 2 * INSERT_COST,
    (_NOTHING, _USER): INSERT_COST + DELETE_COST,
    (_SYSTEM, _NOTHING): 0,
    (_SYSTEM, _ASSISTANT): 0,
    (_SYSTEM, _USER): INSERT_COST,
    (_ASSISTANT, _NOTHING): 0,
}


class _Edit:
    """One edit of the tree; ``uses`` counts the edits and survivors that follow it."""

    __slots__ = ("before", "depth", "letter", "turn", "uses")

    def __init__(self, before: _Edit | None, letter: str, turn: tuple | None):
        self.before, self.letter, self.turn, self.uses = before, letter, turn, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.uses += 1


def _release(edit: _Edit) -> None:
    """Take a survivor off ``edit``, and drop the edits that only it led to."""
    edit.uses -= 1
    while not edit.uses and edit.before:
        edit = edit.before
        edit.uses -= 1


def _sooner(a: _Edit, letter_a: str, b: _Edit, letter_b: str) -> bool:
    """Whether the initials that end in ``a`` and a letter come before those of ``b``."""
    end_a, end_b = [letter_a], [letter_b]
    while a is not b:
        if a.depth >= b.depth:
            end_a.append(a.letter)
            a = a.before
        else:
            end_b.append(b.letter)
            b = b.before
    return end_a[::-1] < end_b[::-1]


class Repair:
    """The cheapest edits of one conversation; ``write`` gets each as soon as it is final."""

    def __init__(self, write: Callable[[str, tuple | None], None]):
        self.write, self.cost = write, 0
        self.settled = _Edit(None, "", None)
        self.survivors = {_NOTHING: (0, self.settled)}
        self.settled.uses = 1
        self._insert()

    def add(self, turn: tuple, role: str, fault: int) -> None:
        """Take in the next turn."""
        best: dict[int, tuple[int, _Edit, str]] = {}

        def offer(to: int, cost: int, edit: _Edit, letter: str) -> None:
            held = best.get(to)
            if held is None or cost < held[0] or (cost == held[0] and _sooner(edit, letter, held[1], held[2])):
                best[to] = cost, edit, letter

        for state, (cost, edit) in self.survivors.items():
            offer(state, cost + DELETE_COST, edit, DELETE)
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            moves = [(m, KEEP, extra) for m in _KEPT.get(role[:1], ())] + [(m, REROLE, extra + REROLE_COST) for m in _ASKED + _ANSWERED]
            for (state, to), letter, price in moves:
                if state in self.survivors:
                    cost, edit = self.survivors[state]
                    offer(to, cost + price, edit, letter)
        before = self.survivors
        self.survivors = {to: (cost, _Edit(edit, letter, turn)) for to, (cost, edit, letter) in best.items()}
        for _, edit in self.survivors.values():
            edit.uses += 1
        for _, edit in before.values():
            _release(edit)
        self._insert()
        self._settle()

    def _insert(self) -> None:
        for state, to in _ASKED + _ANSWERED:
            if state not in self.survivors:
                continue
            cost, edit = self.survivors[state]
            held = self.survivors.get(to)
            cost += INSERT_COST
            if held is None or cost < held[0] or (cost == held[0] and _sooner(edit, INSERT, held[1], "")):
                new = _Edit(edit, INSERT, None)
                new.uses = 1
                self.survivors[to] = cost, new
                if held:
                    _release(held[1])

    def _settle(self) -> None:
        alive = self.survivors
        lost = {x for (x, y), more in _CATCH_UP.items() if x in alive and y in alive and alive[y][0] + more < alive[x][0]}
        for state in lost:
            _release(alive.pop(state)[1])
        if self.settled.uses == 1:
            self._write(next(iter(alive.values()))[1])

    def _write(self, edit: _Edit) -> None:
        """Write the edits on the way to ``edit`` that all survivors share."""
        path = []
        while edit is not self.settled:
            path.append(edit)
            edit = edit.before
        while path and self.settled.uses == 1:
            self.settled = path.pop()
            self.settled.before = None
            self.write(self.settled.letter, self.settled.turn)

    def finish(self) -> int:
        """Write the remaining edits and return the cost of all."""
        ends = [self.survivors[s] for s in (_NOTHING, _ASSISTANT) if s in self.survivors]
        cost, last = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and _sooner(other, "", last, "")):
                cost, last = other_cost, other
        for _, edit in self.survivors.values():
            if edit is not last:
                _release(edit)
        self._write(last)
        return cost


class _Conversation:
    """Counts the faults of one conversation and passes its repaired turns on."""

    def __init__(self, name: object, on_edit: Callable[[object, int, str, object, str, str], None]):
        self.name, self.on_edit = name, on_edit
        self.repair = Repair(self._edited)
        self.counts = [0, 0, 0, 0]
        self.illegal = self.turns = self.steps = self.said = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.counts[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.repair.add((turn, role, text), role, fault)

    def _edited(self, letter: str, given: tuple | None) -> None:
        turn, role, text = given or (None, "", "")
        self.steps += 1
        if letter in (REROLE, INSERT):
            role = "assistant" if self.said % 2 else "user"
        if letter != DELETE and role[:1] != "s":
            self.said += 1
        self.on_edit(self.name, self.steps, letter, turn, role, text)

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0


def _conversations(
    batches: Iterable[pa.RecordBatch], on_edit: Callable[[object, int, str, object, str, str], None]
) -> Iterator[tuple[_Conversation, bool]]:
    """After every turn the conversation it belongs to; a second time, with True, once that is complete."""
    now = None
    for batch in batches:
        for name, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or name != now.name:
                if now:
                    now.cost = now.repair.finish()
                    yield now, True
                now = _Conversation(name, on_edit)
            now.add(turn, role, text, fault)
            yield now, False
    if now:
        now.cost = now.repair.finish()
        yield now, True


def turns_in_order(rows: DataFrame, conversation_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Each conversation's turns in order within one partition, with their ``fault`` (0 for none)."""
    turns = rows.select(
        F.col(f"`{conversation_column}`").alias("conversation"),
        F.col(f"`{turn_column}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role_column}`").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"),
    )
    end = F.rtrim("text", F.lit(_BLANKS))
    # The window is grouped by conversation and more, so it needs no further exchange.
    same = Window.partitionBy("conversation", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))
    fault = F.when(end == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    return (
        turns.repartition("conversation")
        .withColumn("copy", F.row_number().over(same))
        .sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text", "copy")
        .select("conversation", "turn", "role", "text", fault.alias("fault"))
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def repair_turns(
    rows: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """All edits in order: ``conversation``, ``step``, ``edit`` (an initial), ``turn``, ``role`` and ``text``.

    The repaired conversation is what remains without the deleted turns (``D``);
    inserted ones have no ``turn``.
    """
    turns = turns_in_order(rows, conversation_column, turn_column, role_column, text_column)
    schema = T.StructType([turns.schema["conversation"]]).add("step", "long").add("edit", "string").add("turn", "long").add("role", "string").add("text", "string")
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits: list[tuple] = []
        for _ in _conversations(batches, lambda *edit: edits.append(edit)):
            if len(edits) >= _ROWS_OUT:
                yield _batch(edits, arrow)
                edits.clear()
        if edits:
            yield _batch(edits, arrow)

    return turns.mapInArrow(repair, schema)


def repair_summary(
    rows: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per ``conversation``: its faults, the edits and a checksum of the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` the neighbours that can't follow each other, ``audit`` holds the
    edits' initials and ``repaired_sha256`` covers lines of ``role:text``.
    """
    turns = turns_in_order(rows, conversation_column, turn_column, role_column, text_column)
    schema = T.StructType([turns.schema["conversation"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    arrow = to_arrow_schema(schema)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        initials: list[str] = []
        state = {"sha": hashlib.sha256(), "lines": 0}

        def edited(name: object, step: int, letter: str, turn: object, role: str, text: str) -> None:
            initials.append(letter)
            if letter != DELETE:
                state["sha"].update(f"{chr(10) if state['lines'] else ''}{role}:{text}".encode())
                state["lines"] += 1

        for c, complete in _conversations(batches, edited):
            if complete:
                done.append((c.name, c.gaps, *c.counts[1:], c.illegal, c.cost, "".join(initials), state["sha"].hexdigest()))
                initials.clear()
                state.update(sha=hashlib.sha256(), lines=0)
                if len(done) >= _ROWS_OUT:
                    yield _batch(done, arrow)
                    done.clear()
        if done:
            yield _batch(done, arrow)

    return turns.mapInArrow(summarise, schema)
