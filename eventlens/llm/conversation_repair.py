"""Repair conversations whose turns are lost, empty, repeated or said by the wrong role.

A well-formed conversation is empty, or pairs of a user's and an assistant's turn, perhaps with
a system's turn before them:

    conversation -> nothing | pairs
    pairs        -> user assistant | system user assistant | pairs user assistant

A generalised LR parser reads the turns in order.  Before each turn it may insert one, and each
turn may be kept, given another role or deleted; every choice goes on with a stack of its own.
Stacks are linked cells that share what lies below their tops.  Where two choices lead to the
same top, only the cheaper stays, or the one whose edits come first in ASCII order, so a handful
of stacks is left at any time.  Edits that all of them share are final and are given out, so
memory doesn't grow with the length of a conversation.

Roles are told apart by their first letter.  The first fault of a turn counts:

* ``blank``: the text is null or only white space; the turn must go,
* ``duplicate``: an earlier turn has the same role and text; the turn must go,
* ``truncated``: the text doesn't end with a full stop, question or exclamation mark; keeping
  the turn costs one more.

Turns are ordered by number, null first, then by role and text.  Each conversation is read by one
task in order, as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
GIVEN_ROLES = {"u": "user", "a": "assistant"}

# The parser's table: the state after reading a role; how many cells a finished rule takes off
# the stack; the state after finished pairs.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 3, (2, "a"): 6, (3, "a"): 7, (4, "u"): 5, (5, "a"): 8}
RULE_LENGTH = {6: 2, 7: 3, 8: 3}
PAIRS = 4
ACCEPTING = (0, PAIRS)
# Three inserted turns lead any stack to where another one is, and a deleted system turn is all
# that the other can save from there on.  A stack that costs more than that never wins.
HOPELESS = 3 * COSTS[INSERT] + COSTS[DELETE]

SPACE = " \t\n\x0b\x0c\r"
SETTLE_EVERY = 256
BATCH_ROWS = 4_096
BATCH_CHARACTERS = 8_000_000

EDITS = "place long, edit string, cost int, fault string, turn long, role string, text string, new_role string"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edit:
    """One edit and the edits before it."""

    __slots__ = ("before", "depth", "kind", "cost", "turn", "role")

    def __init__(self, before: Edit | None, kind: str = "", cost: int = 0, turn: dict | None = None, role: str | None = None):
        self.before, self.kind, self.cost, self.turn, self.role = before, kind, cost, turn, role
        self.depth = before.depth + 1 if before else 0


def _fork(a: Edit, b: Edit) -> tuple[Edit, list[Edit], list[Edit]]:
    """The last edit that two histories share, and what each has done since."""
    since_a, since_b = [], []
    while a is not b:
        if a.depth >= b.depth:
            since_a.append(a)
            a = a.before
        else:
            since_b.append(b)
            b = b.before
    return a, since_a[::-1], since_b[::-1]


def _reads_first(a: Edit, b: Edit) -> bool:
    _, since_a, since_b = _fork(a, b)
    return [e.kind for e in since_a] < [e.kind for e in since_b]


def _shifted(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of this role, or None where the grammar has no such turn."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in RULE_LENGTH:
        for _ in range(RULE_LENGTH[state]):
            stack = stack[1]
        stack = (PAIRS, stack)
    return stack


class Stacks:
    """The tops of all stacks, each with its cost and its history."""

    def __init__(self, start: Edit):
        self.tops = {0: (0, start, (0, None))}
        self._insert()

    def _add(self, tops: dict, stack: tuple | None, cost: int, edit: Edit) -> bool:
        if stack is None:
            return False
        other = tops.get(stack[0])
        if other and (other[0] < cost or other[0] == cost and not _reads_first(edit, other[1])):
            return False
        tops[stack[0]] = (cost, edit, stack)
        return True

    def _insert(self) -> None:
        waiting = list(self.tops.values())
        while waiting:
            cost, edit, stack = waiting.pop()
            for role, name in GIVEN_ROLES.items():
                made = _shifted(stack, role)
                total = cost + COSTS[INSERT]
                if self._add(self.tops, made, total, Edit(edit, INSERT, COSTS[INSERT], None, name)):
                    waiting.append(self.tops[made[0]])

    def read(self, turn: dict) -> None:
        tops: dict = {}
        extra = TRUNCATED_COST if turn["fault"] == "truncated" else 0
        for cost, edit, stack in self.tops.values():
            self._add(tops, stack, cost + COSTS[DELETE], Edit(edit, DELETE, COSTS[DELETE], turn))
            if turn["fault"] in ("blank", "duplicate"):
                continue
            kept = COSTS[KEEP] + extra
            self._add(tops, _shifted(stack, (turn["role"] or "")[:1]), cost + kept, Edit(edit, KEEP, kept, turn, turn["role"]))
            for role, name in GIVEN_ROLES.items():
                given = COSTS[REROLE] + extra
                self._add(tops, _shifted(stack, role), cost + given, Edit(edit, REROLE, given, turn, name))
        self.tops = tops
        self._insert()
        least = min(cost for cost, _, _ in self.tops.values())
        self.tops = {s: top for s, top in self.tops.items() if top[0] <= least + HOPELESS}

    def shared(self) -> Edit:
        """The last edit that all histories have in common."""
        edits = [edit for _, edit, _ in self.tops.values()]
        last = edits[0]
        for edit in edits[1:]:
            last = _fork(last, edit)[0]
        return last

    def best(self) -> Edit:
        ends = [self.tops[s] for s in ACCEPTING if s in self.tops]
        least = min(cost for cost, _, _ in ends)
        found, *others = [edit for cost, edit, _ in ends if cost == least]
        return others[0] if others and _reads_first(others[0], found) else found


def edits(turns: Iterable[dict]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order; each turn has ``role`` and ``fault``."""
    start = Edit(None)
    stacks = Stacks(start)

    def settled(end: Edit) -> list[Edit]:
        done = _fork(start, end)[2]
        end.before = None
        return done

    unread = SETTLE_EVERY
    for turn in turns:
        stacks.read(turn)
        unread -= 1
        if not unread:
            end = stacks.shared()
            if end is not start:
                yield from settled(end)
                start = end
            # Histories that stay apart for long are searched less and less often.
            unread = max(SETTLE_EVERY, max(edit.depth for _, edit, _ in stacks.tops.values()) - start.depth)
    yield from settled(stacks.best())


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some, characters = [], 0
    for row in rows:
        some.append(row)
        characters += len(row.get("text") or row.get("audit") or "")
        if len(some) == BATCH_ROWS or characters > BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(some, schema)
            some, characters = [], 0
    if some:
        yield pa.RecordBatch.from_pylist(some, schema)


def _arrow(kinds: str, key: pa.DataType) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([("key", key)] + [(name, types[kind]) for name, kind in (c.split() for c in kinds.split(", "))])


def repairs(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every edit of every conversation: ``place`` counts from 0, ``edit`` is K(eep), R(erole),
    D(elete) or I(nsert), ``new_role`` is null for deleted turns.  ``turn``, ``role`` and ``text``
    are as they were, null and an empty text for inserted turns.

    Conversations come one after another and in order within a partition.  A null key is a
    conversation of its own.
    """
    given = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))
    kind = given.schema["key"].dataType.simpleString()
    # Equal turns lie next to each other in this order, so no turn looks at more than one other.
    alike = Window.partitionBy("key").orderBy("role", "text", "turn")
    again = (F.row_number().over(alike) > 1) & F.lag("role").over(alike).eqNullSafe(F.col("role")) & F.lag("text").over(alike).eqNullSafe(F.col("text"))
    said = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    fault = F.when(said == "", "blank").when(again, "duplicate").when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated")
    ordered = given.withColumn("fault", fault).sortWithinPartitions("key", "turn", "role", "text", "fault")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conversation, said in groupby(_rows(batches), key=lambda row: row["key"]):
                for place, edit in enumerate(edits(said)):
                    before = edit.turn or {"turn": None, "role": None, "text": "", "fault": None}
                    yield {**before, "key": conversation, "place": place, "edit": edit.kind, "cost": edit.cost, "new_role": edit.role}

        first = next(batches, None)
        if first is not None:
            schema = _arrow(EDITS, first.schema.field("key").type)
            batches = chain([first], batches)
            yield from _in_batches(rows(), schema)

    return ordered.mapInArrow(repair, f"key {kind}, {EDITS}").withColumnRenamed("key", key)


def _report(conversation, done: Iterator[dict]) -> dict:
    """What ``reports`` says about one conversation, in one pass over its edits."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    digest, separator, audit = hashlib.sha256(), b"", []
    numbers, first, last, before = 0, None, None, None
    for row in done:
        audit.append(row["edit"])
        counts["cost"] += row["cost"]
        if row["fault"]:
            counts[row["fault"]] += 1
        if row["edit"] != INSERT:
            initial = (row["role"] or "")[:1]
            counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        if row["turn"] is not None and row["turn"] != last:
            numbers, first, last = numbers + 1, row["turn"] if first is None else first, row["turn"]
        if row["edit"] != DELETE:
            digest.update(separator + f"{row['new_role']}:{row['text']}".encode())
            separator = b"\n"
    gaps = last - first + 1 - numbers if numbers else 0
    return {"key": conversation, "gaps": gaps, **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def reports(turns: DataFrame, conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each key in ``conversations``, also for those without any turn.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the faults,
    ``illegal`` the neighbouring turns that can't follow each other; ``cost`` and ``audit`` sum up
    the edits, and ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``.
    """
    done = repairs(turns, key, turn, role, text).withColumnRenamed(key, "key")
    kind = done.schema["key"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = _arrow(REPORT, first.schema.field("key").type)
            found = groupby(_rows(chain([first], batches)), key=lambda row: row["key"])
            yield from _in_batches((_report(*one) for one in found), schema)

    found = done.mapInArrow(report, f"key {kind}, {REPORT}")
    wanted = conversations.select(F.col(key).alias("wanted")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    columns = [F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in found.columns if c != "key"]
    return wanted.join(found, F.col("wanted").eqNullSafe(F.col("key")), "left").select(F.col("wanted").alias(key), *columns)
