"""Repair the structure of conversations with the cheapest edits.

A conversation should be an optional system turn and then pairs of user and assistant turns. Turns that
are blank or repeat an earlier one must go; turns that stop within a sentence may stay at a price. The
cheapest edits are found by the Viterbi algorithm over the four states that the roles so far can be in.

Survivors, the best edits that lead to each state, hang in a tree of backpointers that counts the
references to every node. As soon as all survivors share an ancestor, the edits up to it are final and
leave the tree, so a task holds only the turns whose repair is still open, however long a conversation is.
Equally cheap edits are compared as complete strings: survivors carry the rank of their unresolved
strings among each other, which orders any two of them without reading them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyphrase.llm.storage import saved

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# From any state, two insertions at most let the next edits be those of any other state.
CATCH_UP_COST = 2 * INSERT_COST
WHITE_SPACE = " \t\n\v\f\r"
OUT_ROWS = 2_000

# What the roles so far are: nothing yet, a system turn, or up to a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT,
}
ROLES = {"u": "user", "a": "assistant"}
PROPER_PAIRS = {"su", "ua", "au"}


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """K keeps a turn, R gives it another role, D deletes it, I inserts an empty turn."""

    kind: str
    role: str | None
    source: Turn | None

    def cost(self) -> int:
        kept = TRUNCATED_COST if self.kind in "KR" and self.source.fault == "truncated" else 0
        return kept + {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[self.kind]

    def text(self) -> str:
        return self.source.text if self.source else ""


class Node:
    """An edit in the tree of backpointers; ``held`` counts the nodes and survivors that lead to it."""

    __slots__ = ("parent", "edit", "held", "children")

    def __init__(self, parent: Node | None, edit: Edit | None):
        self.parent, self.edit, self.held, self.children = parent, edit, 0, set()
        if parent:
            parent.held += 1
            parent.children.add(self)


class Path(NamedTuple):
    """Edits that lead to a state. Paths compare by cost, then by all their edits as a string: ``rank``
    orders the strings of the survivors that they continue, ``kinds`` are the edits since then."""

    cost: int
    rank: int
    kinds: str
    node: Node
    edits: tuple[Edit, ...]

    def then(self, edit: Edit) -> Path:
        return Path(self.cost + edit.cost(), self.rank, self.kinds + edit.kind, self.node, (*self.edits, edit))


def offer(best: dict[int, Path], state: int | None, path: Path) -> None:
    if state is not None and (state not in best or path[:3] < best[state][:3]):
        best[state] = path


def insert_turns(best: dict[int, Path]) -> None:
    """Let every state also be reached by inserting turns."""
    for initial, states in (("u", (START, SYSTEM, ASSISTANT)), ("a", (USER,))):
        for state in states:
            if state in best:
                offer(best, AFTER[state, initial], best[state].then(Edit("I", ROLES[initial], None)))


class Repair:
    """The survivors of one conversation."""

    def __init__(self) -> None:
        self.root = Node(None, None)
        best = {START: Path(0, 0, "", self.root, ())}
        insert_turns(best)
        self.survivors: dict[int, Path] = {}
        self.keep(best)

    def keep(self, best: dict[int, Path]) -> None:
        """Hang the best paths into the tree, rank their strings and let go of the old survivors."""
        most = min(path.cost for path in best.values()) + CATCH_UP_COST
        best = {state: path for state, path in best.items() if path.cost <= most}
        strings = {state: (path.rank, path.kinds.rstrip("I")) for state, path in best.items()}
        ranks = {string: i for i, string in enumerate(sorted(set(strings.values())))}
        made, new = {}, {}
        for state, path in best.items():
            node = path.node
            for i in range(len(path.edits)):
                place = (id(path.node), path.edits[: i + 1])
                if place not in made:
                    made[place] = Node(node, path.edits[i])
                node = made[place]
            node.held += 1
            inserted = path.kinds[len(strings[state][1]) :]
            new[state] = Path(path.cost, ranks[strings[state]], inserted, node, ())
        old, self.survivors = self.survivors, new
        for path in old.values():
            self.release(path.node)

    def release(self, node: Node) -> None:
        node.held -= 1
        while not node.held and node.parent:
            parent = node.parent
            parent.children.remove(node)
            parent.held -= 1
            node = parent

    def settled(self) -> Iterator[Edit]:
        """Edits that all survivors share and that no later turn can change."""
        while self.root.held == 1 and self.root.children:
            self.root = self.root.children.pop()
            self.root.parent = None
            yield self.root.edit

    def read(self, turn: Turn) -> Iterator[Edit]:
        best: dict[int, Path] = {}
        deleted = Edit("D", None, turn)
        for state, path in self.survivors.items():
            offer(best, state, path.then(deleted))
            if turn.fault in ("blank", "duplicate"):
                continue
            offer(best, AFTER.get((state, turn.role[:1])), path.then(Edit("K", turn.role, turn)))
            for initial, role in ROLES.items():
                offer(best, AFTER.get((state, initial)), path.then(Edit("R", role, turn)))
        insert_turns(best)
        self.keep(best)
        return self.settled()

    def finish(self) -> Iterator[Edit]:
        ends = [state for state in (START, ASSISTANT) if state in self.survivors]
        last = min(ends, key=lambda state: self.survivors[state][:3])
        for state, path in self.survivors.items():
            if state != last:
                self.release(path.node)
        return self.settled()


def read_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Turn]]:
    """Key and turn of each row, with the first fault that applies."""
    last = None
    for batch in batches:
        for key, turn, role, text, repeats in zip(*(column.to_pylist() for column in batch.columns)):
            shown = text.strip(WHITE_SPACE)
            if not shown:
                fault = "blank"
            elif repeats or last == (key, turn, role, text):
                fault = "duplicate"
            else:
                fault = None if shown[-1] in ".!?" else "truncated"
            last = (key, turn, role, text)
            yield key, Turn(turn, role, text, fault)


def edits(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order."""
    repair = Repair()
    for turn in turns:
        yield from repair.read(turn)
    yield from repair.finish()


def in_order(rows: DataFrame) -> DataFrame:
    """Turns of each conversation together and in order, with a mark on those that repeat an earlier turn.

    First places are looked up for repeated turns alone, so no task needs to remember a conversation.
    Equal turns of the same place lie side by side and are told apart when they are read.
    """
    turns = rows.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    keys = [F.col("conv_id"), F.col("role"), F.sha2("text", 256).alias("digest")]
    first = turns.groupBy(*keys).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = saved(first.select("conv_id", "role", "digest", F.col("first.turn").alias("first_turn"), F.lit(True).alias("found")), "repeated-turns")
    t, f = turns.alias("t"), first.alias("f")
    same = F.expr("t.conv_id <=> f.conv_id AND t.role = f.role AND sha2(t.text, 256) = f.digest")
    marked = t.join(f, same, "left").select(
        "t.*", F.expr("f.found IS NOT NULL AND NOT t.turn <=> f.first_turn").alias("repeats")
    )
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def mapped(rows: DataFrame, added: str, make: Callable[[Iterator[Turn]], Iterator[tuple]]) -> DataFrame:
    """The rows that ``make`` gives for the ordered turns of each conversation, behind its key."""
    ordered = in_order(rows)
    schema = StructType([ordered.schema["conv_id"], *StructType.fromDDL(added).fields])
    types = to_arrow_schema(schema).types

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (
            (conv_id, *row)
            for conv_id, turns in groupby(read_turns(batches), key=lambda row: row[0])
            for row in make(turn for _, turn in turns)
        )
        while part := list(islice(found, OUT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], schema.names)

    return ordered.mapInArrow(made, schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per edit of every conversation: ``conv_id, place, edit, fault, turn, role, text``.

    ``rows`` has the columns ``conv_id, turn, role, text``; others are left out. Turns are read by number,
    nulls first, equal numbers by role and text; a null role or text counts as empty. ``place`` numbers the
    edits; turns that stay (``K``, ``R``) or are inserted (``I``) have their new role and text, deleted
    ones (``D``) nulls. ``fault`` is blank, duplicate, truncated or null.
    """

    def repaired(turns: Iterator[Turn]) -> Iterator[tuple]:
        for place, edit in enumerate(edits(turns)):
            source = edit.source or Turn(None, None, None, None)
            yield place, edit.kind, source.fault, source.turn, edit.role, edit.text() if edit.role is not None else None

    return mapped(rows, "place bigint, edit string, fault string, turn bigint, role string, text string", repaired)


class Report:
    """Faults and repair of one conversation, added up as its turns and edits pass by."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.numbers = 0
        self.first = self.last = self.initial = None
        self.kinds: list[str] = []
        self.digest = hashlib.sha256()
        self.lines = 0

    def watch(self, turns: Iterator[Turn]) -> Iterator[Turn]:
        for turn in turns:
            if turn.fault:
                self.faults[turn.fault] += 1
            if turn.turn is not None and turn.turn != self.last:
                self.first = turn.turn if self.first is None else self.first
                self.last, self.numbers = turn.turn, self.numbers + 1
            if self.initial is not None and self.initial + turn.role[:1] not in PROPER_PAIRS:
                self.illegal += 1
            self.initial = turn.role[:1]
            yield turn

    def add(self, edit: Edit) -> None:
        self.kinds.append(edit.kind)
        self.cost += edit.cost()
        if edit.role is not None:
            line = f"{edit.role}:{edit.text()}"
            self.digest.update((line if not self.lines else "\n" + line).encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.kinds), self.digest.hexdigest())


def report_repairs(rows: DataFrame) -> DataFrame:
    """Faults of every conversation and the digest of its repair, from the same edits as ``repair_conversations``.

    Columns: ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` neighbours (roles that may not follow each other), ``cost`` and ``audit``
    (kinds) of the edits, and ``repaired_sha256`` of the repaired lines ``role:text``.
    """

    def reported(turns: Iterator[Turn]) -> Iterator[tuple]:
        report = Report()
        for edit in edits(report.watch(turns)):
            report.add(edit)
        yield report.row()

    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
    return mapped(rows, f"{counts}, audit string, repaired_sha256 string", reported)
