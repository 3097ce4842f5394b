"""Repairs the structure of conversations by generalised LR parsing.

A conversation may start with a system message, then user and assistant alternate, and the assistant
has the last word. An LR automaton recognises that grammar. Real conversations break it, so every row
may also be deleted or given another role, and rows may be inserted, each at a cost. All ways are
followed at once on a graph-structured stack: stacks share their lower parts, and where two ways end
in equal stacks only the better one, by cost and then by the text of its edits, lives on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

# The automaton of: conversation -> nothing | turns | system turns; turns -> exchange | turns exchange;
# exchange -> user assistant. Roles are written by their initials.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (5, "u"): 2, (2, "a"): 6}
REDUCE = {6: (2, "exchange"), 4: (1, "turns"), 7: (2, "turns")}
GOTO = {(0, "exchange"): 4, (1, "exchange"): 4, (3, "exchange"): 7, (5, "exchange"): 7, (0, "turns"): 3, (1, "turns"): 5}
ACCEPT = {0, 3, 5}

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Two inserted rows and a deleted one make any stack as good as any other: a way that is dearer by
# more than that is lost.
LOST = 2 * INSERT + DELETE
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"

Stack = tuple  # (state, stack below); the lowest one is (0, ())
START: Stack = (0, ())


def push(stack: Stack, role: str) -> Stack | None:
    """The stack after a row of the role, reductions done; None if the grammar has no such row there."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        length, symbol = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


@dataclass
class Repair:
    """One conversation, read row by row. ``ways`` has the best (cost, edits, roles) of every stack.

    Edits and roles hold one character a row and start after the rows that all ways agree on; those
    are given out, so that memory holds the open rows only, and a digest of each distinct message.
    """

    ways: dict[Stack, tuple[int, str, str]] = field(default_factory=lambda: {START: (0, "", "")})
    open_rows: list[dict] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)
    last_role: str | None = None
    position: int = 0

    def fault(self, role: str, text: str) -> str | None:
        solid = text.rstrip(SPACE)
        if not solid:
            found = "blank"
        elif (key := blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()) in self.seen:
            found = "duplicate"
        else:
            found = None if solid[-1] in ".!?" else "truncated"
        if solid:
            self.seen.add(key)
        return found

    def insert(self) -> None:
        """Adds the ways that insert rows here."""
        fresh = list(self.ways)
        while fresh:
            stack = fresh.pop()
            cost, edits, roles = self.ways[stack]
            for role in ROLES:
                after, way = push(stack, role), (cost + INSERT, edits + "I", roles + role)
                if after and (after not in self.ways or way < self.ways[after]):
                    self.ways[after] = way
                    fresh.append(after)

    def add(self, row: dict) -> None:
        role, text = row["role"] or "", row["text"] or ""
        row["fault"] = self.fault(role, text)
        row["illegal"] = self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au")
        self.last_role = role[:1]
        self.open_rows.append(row)
        self.insert()
        extra = CUT_OFF if row["fault"] == "truncated" else 0
        ways: dict[Stack, tuple[int, str, str]] = {}
        for stack, (cost, edits, roles) in self.ways.items():
            found = [(stack, (cost + DELETE, edits + "D", roles + "-"))]
            if row["fault"] in (None, "truncated"):
                found.append((push(stack, role[:1]), (cost + extra, edits + "K", roles + "-")))
                found += [(push(stack, r), (cost + REROLE + extra, edits + "R", roles + r)) for r in ROLES]
            for after, way in found:
                if after and (after not in ways or way < ways[after]):
                    ways[after] = way
        most = min(ways.values())[0] + LOST
        self.ways = {stack: way for stack, way in ways.items() if way[0] <= most}

    def settled(self, end: bool = False) -> Iterator[dict]:
        """The rows that all ways treat alike, and at the end all that are left."""
        if end:
            self.insert()
            self.ways = {START: min(way for stack, way in self.ways.items() if stack[0] in ACCEPT)}
        known = min(len(os.path.commonprefix([way[k] for way in self.ways.values()])) for k in (1, 2))
        edits, roles = next(iter(self.ways.values()))[1:]
        used = 0
        for edit, role in zip(edits[:known], roles[:known]):
            if edit == "I":
                row = {"turn": None, "role": ROLES[role], "text": "", "fault": None, "illegal": False, "cost": INSERT}
            else:
                row = self.open_rows[used]
                used += 1
                row["cost"] = {"K": 0, "R": REROLE, "D": DELETE}[edit] + (CUT_OFF if edit != "D" and row["fault"] == "truncated" else 0)
                row["role"] = ROLES.get(role, row["role"])
            yield row | {"edit": edit, "position": self.position}
            self.position += 1
        del self.open_rows[:used]
        self.ways = {stack: (cost, edits[known:], roles[known:]) for stack, (cost, edits, roles) in self.ways.items()}


OUTPUT = ["position", "turn", "role", "text", "fault", "illegal", "edit", "cost"]
BLOCK = 256


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation fit the grammar.

    Rows count by turn, nulls first, equal turns by role and text. Returns one row for each original
    and each inserted row: id, position (from 0), turn, role (as repaired), text, fault (the first of
    blank, duplicate, truncated, or null), illegal (whether the role before and this one may not
    follow each other), edit (K keep, R change the role, D delete, I insert) and cost. Blank and
    repeated messages must go; one that is kept although it is cut off costs 5. Null roles and texts
    count as empty; rows with a null id are one conversation. Other columns are not carried.

    Rows stream through a task in order, so that a conversation of any length needs little memory.
    """
    kinds = {name: rows.schema[c].dataType.simpleString() for name, c in (("id", id_col), ("turn", turn_col))}
    schema = (f"id {kinds['id']}, position long, turn {kinds['turn']}, role string, text string, fault string, "
              "illegal boolean, edit string, cost int")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, now, done, kind = None, None, [], None

        def batch() -> pa.RecordBatch:
            columns = [[r[c] for r in done] for c in ("id", *OUTPUT)]
            done.clear()
            return pa.RecordBatch.from_pydict(dict(zip(("id", *OUTPUT), columns)), schema=kind)

        for part in batches:
            kind = kind or pa.schema([part.schema.field("id"), ("position", pa.int64()), part.schema.field("turn"), ("role", pa.string()),
                                      ("text", pa.string()), ("fault", pa.string()), ("illegal", pa.bool_()), ("edit", pa.string()),
                                      ("cost", pa.int32())])
            for row in part.to_pylist():
                if now is None or row["id"] != current:
                    if now:
                        done += [r | {"id": current} for r in now.settled(end=True)]
                    current, now = row["id"], Repair()
                now.add(row)
                if len(now.open_rows) >= BLOCK:
                    done += [r | {"id": current} for r in now.settled()]
                if len(done) >= BLOCK:
                    yield batch()
        if now:
            done += [r | {"id": current} for r in now.settled(end=True)]
            yield batch()

    named = rows.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return (named.repartition("id").sortWithinPartitions("id", "turn", "role", "text").mapInArrow(repair, schema)
            .withColumnsRenamed({"id": id_col, "turn": turn_col, "role": role_col, "text": text_col}))


def summarise_repairs(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation from the edits of :func:`repair_conversations`.

    Returns id, gaps (turn numbers missing between the least and the largest), blank, duplicate,
    truncated and illegal (row counts), cost, audit (the edits' letters in order) and repaired_sha256
    (of the remaining rows as ``role:text`` lines).
    """
    original = F.when(F.col("edit") != "I", F.col("turn"))
    lines = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), F.coalesce("text", F.lit(""))))
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    steps = F.array_sort(F.collect_list(F.struct("position", "edit", lines.alias("line"))))
    found = repaired.groupBy(id_col).agg(
        F.coalesce(F.max(original) - F.min(original) + 1 - F.size(F.collect_set(original)), F.lit(0)).cast("long").alias("gaps"),
        *faults, F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"), steps.alias("steps"))
    return found.select(id_col, "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                        F.array_join("steps.edit", "").alias("audit"),
                        F.sha2(F.array_join("steps.line", "\n").cast("binary"), 256).alias("repaired_sha256"))
