"""Repair the structure of conversations with the cheapest edits.

A sound conversation alternates between user and assistant, starts with the
user, ends with the assistant, and may have one system turn in front. Turns are
kept (K), given another role (R), deleted (D) or inserted without text (I):

    K 0    R 3    D 4    I 3    and 3 for each truncated turn that stays

Blank turns and repeats of an earlier turn must go. Of equally cheap repairs the
one whose letters come first in ASCII order is taken.

The edits come from dynamic programming over the four states a conversation
can be in. Turns reach a task sorted within their conversation, last turn first,
and only four costs are carried from turn to turn and from batch to batch. The
best edit from each state takes two bits, so a turn leaves one byte behind;
these bytes go through Spark's shuffle as compact runs, and are followed from
the first turn on in a second sorted pass. Memory doesn't grow with a
conversation, though one conversation is always the work of one task.

Edge cases: a null text is blank; a null role is none of the three; roles are
told by their first letter; null turns come first; turns with the same number
go by role and then in a fixed order; a null ``conv_id`` is a conversation of
its own; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States: nothing yet, after the system turn, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn with a given first letter of its role leads.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after an inserted turn or one with a new role, from each state.
FILLED = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
LETTERS = "DIKR"
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
STAYS_TRUNCATED = 3
#: What it costs to end a conversation from each state.
AT_END = (0, 6, 3, 0)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


@lru_cache(maxsize=None)
def best_edits(ahead: tuple[int, ...], fault: int, letter: str) -> tuple[tuple[int, ...], int]:
    """Costs from each state before a turn, less the smallest, and the best edits, two bits each.

    ``ahead`` has the costs after the turn. Only differences count, so there
    are few distinct arguments.
    """
    options = []
    for state in range(4):
        own = {"D": COSTS["D"] + ahead[state]}
        if fault in (SOUND, TRUNCATED):
            stays = STAYS_TRUNCATED * (fault == TRUNCATED)
            own["R"] = COSTS["R"] + stays + ahead[FILLED[state]]
            if (state, letter) in NEXT:
                own["K"] = stays + ahead[NEXT[state, letter]]
        options.append(own)
    costs = [min(own.values()) for own in options]
    for _ in range(3):
        costs = [min(c, COSTS["I"] + costs[FILLED[state]]) for state, c in enumerate(costs)]
    edits = 0
    for state, own in enumerate(options):
        own["I"] = COSTS["I"] + costs[FILLED[state]]
        edits |= LETTERS.index(min(e for e, c in own.items() if c == costs[state])) << 2 * state
    return tuple(c - min(costs) for c in costs), edits


ORDER = ["has_turn", "turn", "role", "digest"]


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them; a conversation's id becomes text."""
    return turns.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").isNotNull().alias("has_turn"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("digest", F.md5("text"))


def _faults(keyed: DataFrame) -> DataFrame:
    """Each turn's first fault, without its text."""
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("has_turn", "turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("text").rlike(r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND)
    )
    marked = keyed.select("conv", *ORDER, fault.alias("fault")).withColumn("copy", earlier)
    return marked.withColumn("fault", F.when((F.col("fault") != BLANK) & (F.col("copy") > 1), DUPLICATE).otherwise(F.col("fault")))


def _rows(frame: pd.DataFrame) -> Iterator[tuple]:
    """Rows as tuples, missing texts as None."""
    columns = [c.where(c.notna(), None) if c.dtype == object else c for _, c in frame.items()]
    return zip(*(c.tolist() for c in columns))


def _look_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of best edits from turns that come last first; ``run`` falls towards the conversation's start."""
    current, ahead, run = object(), AT_END, 0
    for batch in batches:
        found = []
        edits, faults, key = bytearray(), bytearray(), ()
        for conv, *key_here, fault in _rows(batch[["conv", *ORDER, "fault"]]):
            if conv != current:
                if edits:
                    found.append((current, *key, run, bytes(edits[::-1]), bytes(faults[::-1])))
                current, ahead, run = conv, AT_END, 0
                edits, faults = bytearray(), bytearray()
            ahead, edit = best_edits(ahead, fault, key_here[2][:1])
            edits.append(edit)
            faults.append(fault)
            key = key_here
        if edits:
            found.append((current, *key, run, bytes(edits[::-1]), bytes(faults[::-1])))
        run -= 1
        yield pd.DataFrame(found, columns=["conv", *ORDER, "run", "edits", "faults"])


class _Walk:
    """Follows the best edits through a conversation."""

    def __init__(self, conv: str | None):
        self.conv, self.state, self.place, self.edits, self.faults = conv, START, 0, bytearray(), bytearray()
        self.at = 0

    def learn(self, edits: bytes, faults: bytes) -> None:
        self.edits, self.faults, self.at = self.edits[self.at :] + edits, self.faults[self.at :] + faults, 0

    def _row(self, edit: str, role: str | None, text: str | None, turn=(False, 0), old_role=None, fault=None) -> tuple:
        self.place += 1
        return self.conv, self.place, edit, role, text, *turn, old_role, fault

    def _fill(self) -> str:
        self.state = FILLED[self.state]
        return ROLES[self.state]

    def turn(self, has_turn: bool, turn: int, role: str, text: str) -> Iterator[tuple]:
        edits, fault = self.edits[self.at], self.faults[self.at]
        self.at += 1
        while (edit := LETTERS[edits >> 2 * self.state & 3]) == "I":
            yield self._row("I", self._fill(), "")
        new = None
        if edit == "R":
            new = self._fill()
        elif edit == "K":
            new, self.state = role, NEXT[self.state, role[:1]]
        yield self._row(edit, new, None if edit == "D" else text, (has_turn, turn), role, fault)

    def end(self) -> Iterator[tuple]:
        while AT_END[self.state]:
            yield self._row("I", self._fill(), "")


REPAIRED = ["conv", "place", "edit", "role", "text", "has_turn", "turn", "old_role", "fault"]


def _walk_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edited turns, from turns in order with the runs of best edits ahead of them."""
    walk = None
    for batch in batches:
        rows: list[tuple] = []
        for conv, *turn, edits, faults in _rows(batch[["conv", "has_turn", "turn", "role", "text", "edits", "faults"]]):
            if walk is None or conv != walk.conv:
                rows.extend(walk.end() if walk else ())
                walk = _Walk(conv)
            if edits is not None:
                walk.learn(edits, faults)
            else:
                rows.extend(walk.turn(*turn))
        yield pd.DataFrame(rows, columns=REPAIRED)
    if walk:
        yield pd.DataFrame(list(walk.end()), columns=REPAIRED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits of each conversation (conv_id, turn, role, text), one row each.

    (conv, place, edit, role, text, has_turn, turn, old_role, fault): ``conv``
    is the id as text, ``place`` counts the edits from 1; ``role`` and ``text``
    are the repaired turn's, null where it was deleted; ``fault`` is 0 for none,
    1 blank, 2 duplicate, 3 truncated, null for inserted turns. A
    conversation's rows are in one partition, next to each other and in order.
    """
    keyed = _keyed(turns)
    back = _faults(keyed).repartition("conv").sortWithinPartitions("conv", *(F.col(c).desc() for c in [*ORDER, "copy"]))
    runs = back.select("conv", *ORDER, "fault").mapInPandas(
        _look_back, "conv string, has_turn boolean, turn long, role string, digest string, run long, edits binary, faults binary"
    )
    # A run comes before the first of its turns.
    both = runs.withColumn("text", F.lit(None).cast("string")).unionByName(keyed, allowMissingColumns=True)
    forth = both.repartition("conv").sortWithinPartitions("conv", *ORDER, F.col("run").asc_nulls_last())
    return forth.select("conv", "has_turn", "turn", "role", "text", "edits", "faults").mapInPandas(
        _walk_on, "conv string, place long, edit string, role string, text string, has_turn boolean, turn long, old_role string, fault int"
    )


class _Report:
    """Faults, edits and a digest of one repaired conversation."""

    def __init__(self, conv: str | None):
        self.conv, self.faults, self.illegal, self.cost, self.audit = conv, [0] * 4, 0, 0, []
        self.digest, self.empty, self.before = hashlib.sha256(), True, None
        self.first = self.last = None
        self.turns = 0

    def add(self, edit: str, role: str | None, text: str | None, has_turn: bool, turn: int, old_role: str | None, fault: float) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if edit != "I":
            self.faults[int(fault)] += 1
            self.cost += STAYS_TRUNCATED * (fault == TRUNCATED and edit != "D")
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
            if has_turn and (self.last is None or turn != self.last):
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


REPORT = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    report = None
    for batch in batches:
        done = []
        for conv, *edit in _rows(batch[["conv", "edit", "role", "text", "has_turn", "turn", "old_role", "fault"]]):
            if report is None or conv != report.conv:
                done.extend([report.row()] if report else [])
                report = _Report(conv)
            report.add(*edit)
        yield pd.DataFrame(done, columns=REPORT)
    if report:
        yield pd.DataFrame([report.row()], columns=REPORT)


def repair_report(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of each conversation.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles out of
    order, ``audit`` has the letters of the edits, and the digest is that of
    the repaired turns as ``role:text`` lines.
    """
    found = repair_conversations(turns).mapInPandas(
        _report, "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )
    return found.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *REPORT[1:])
