"""Repair of broken conversations with the fewest edits.

A sound conversation may open with a system turn; then user and assistant
take turns, and the assistant speaks last.  Reading a conversation from its
end, all that matters about the turns already read is what they will cost
from each grammar state.  Endings that agree in this, up to a constant, are
one node of an automaton that all conversations share, so the cost-to-go and
the best edits before a node are worked out once for each grammar state and
looked up afterwards.  A second reading, from the start, follows these edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from writerscope.functions.shipping import ship_with_tasks

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that breaks off costs unless it is deleted.
UNFINISHED_COST = 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACES = " \t\n\x0b\f\r"

#: Grammar states: nothing yet, after a system, a user and an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT,
         (_ASSISTANT, "u"): _USER}
#: The turn that may be inserted in each state, as the state it leads to.
_SPEAKS = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: Turns still missing when a conversation ends in each state.
_MISSING = (0, 2, 1, 0)
END = tuple(n * COSTS[INSERT] for n in _MISSING)


def _initial(role: str) -> str:
    return role[0] if role[:1] in ("s", "u", "a") else ""


def _edits(state: int, initial: str, fault: str | None, inserted: str = "") -> Iterator[tuple[int, str, int]]:
    """Cost, letters and next state of every way to deal with one turn; a third insertion would only lead back."""
    added = COSTS[INSERT] * len(inserted)
    yield added + COSTS[DELETE], inserted + DELETE, state
    if fault not in (BLANK, DUPLICATE):
        stays = added + (UNFINISHED_COST if fault == TRUNCATED else 0)
        if (state, initial) in _NEXT:
            yield stays + COSTS[KEEP], inserted + KEEP, _NEXT[state, initial]
        yield stays + COSTS[REROLE], inserted + REROLE, _SPEAKS[state]
    if len(inserted) < 2:
        yield from _edits(_SPEAKS[state], initial, fault, inserted + INSERT)


class RepairAutomaton:
    """Nodes are tuples of the cost-to-go by grammar state, the least being zero; nothing is worked out twice."""

    def __init__(self):
        self._best, self._before = {}, {}

    def best(self, node: tuple[int, ...], turn: tuple[str, str | None], state: int) -> tuple[int, str, int]:
        """Cost from here on, letters of the edits to a turn before ``node``, and the next state.

        Of equally cheap edits the first letters win, so the whole audit is the first one too.
        """
        key = node, turn, state
        if key not in self._best:
            self._best[key] = min((cost + node[after], letters, after) for cost, letters, after in _edits(state, *turn))
        return self._best[key]

    def before(self, node: tuple[int, ...], turn: tuple[str, str | None]) -> tuple[int, ...]:
        """The node reached by reading one more turn from the end."""
        key = node, turn
        if key not in self._before:
            costs = [self.best(node, turn, state)[0] for state in range(len(node))]
            self._before[key] = tuple(c - min(costs) for c in costs)
        return self._before[key]


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their ``fault`` and ``nth``, the count of equal turns up to them, each conversation in one partition."""
    text, role = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    said = F.rtrim(F.col("text"), F.lit(_SPACES))
    fault = (F.when(said == "", BLANK).when(F.col("nth") > 1, DUPLICATE)
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED))
    return rows.withColumn("nth", F.row_number().over(equal).cast("long")).withColumn("fault", fault)


def _by_conversation(rows: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]], schema: StructType) -> DataFrame:
    """Apply ``work`` to the turns of each conversation, which lie next to each other, one turn at a time."""
    arrow = to_arrow_schema(schema)

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield from batch.slice(start, 500).to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for _, conversation in groupby(turns(batches), key=lambda r: r["conv_id"]):
            for row in work(conversation):
                held.append(row)
                chars += len(row.get("text") or "") + len(row.get("audit") or "")
                if len(held) == 1000 or chars > 1 << 20:
                    yield pa.RecordBatch.from_pylist(held, arrow)
                    held, chars = [], 0
        yield pa.RecordBatch.from_pylist(held, arrow)

    return rows.mapInArrow(run, schema)


def _planned(turns: DataFrame) -> DataFrame:
    """Turns in order, each with ``node``, the automaton's node for the turns after it.

    The one shuffle deals out conversations; both readings sort locally.
    """
    rows = _in_order(turns)

    def read_back(conversation: Iterator[dict]) -> Iterator[dict]:
        node = END
        for after, row in enumerate(conversation):
            yield row | {"node": node, "after": after}
            node = automaton.before(node, (_initial(row["role"]), row["fault"]))

    automaton = RepairAutomaton()
    back = [F.col("conv_id"), F.col("turn").desc_nulls_last(), *[F.col(c).desc() for c in ("role", "text", "nth")]]
    schema = StructType(list(rows.schema)).add("node", ArrayType(LongType())).add("after", LongType())
    return _by_conversation(rows.sortWithinPartitions(*back), read_back, schema).sortWithinPartitions(
        "conv_id", F.col("after").desc())


def _repaired(conversation: Iterator[dict], automaton: RepairAutomaton) -> Iterator[dict]:
    """Every turn with its ``edit`` and new role (``was`` holds the old one), and the inserted turns."""
    state = _START

    def insert():
        return {"conv_id": row["conv_id"], "edit": INSERT, "role": _ROLES[state], "text": ""}

    for row in conversation:
        initial = _initial(row["role"])
        _, letters, after = automaton.best(tuple(row["node"]), (initial, row["fault"]), state)
        for _ in letters[1:]:
            state = _SPEAKS[state]
            yield insert()
        edit, state = letters[-1], after
        yield row | {"edit": edit, "role": _ROLES[state] if edit == REROLE else row["role"], "was": row["role"]}
    for _ in range(_MISSING[state]):
        state = _SPEAKS[state]
        yield insert()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation sound at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``position`` (from 0), ``turn``, ``role``, ``text``,
    ``fault`` (blank, duplicate, truncated or NULL) and ``edit``: K for turns
    that stay, R for a corrected role, I for an inserted turn and D for one
    to leave out.  Drop the rows with D to get the repaired conversations.

    Turns are ordered by ``turn``, NULLs first, and ties by role and text.  A
    repeated row is a duplicate, NULL roles and texts count as empty, and all
    turns without a ``conv_id`` form one conversation.
    """
    planned, automaton = _planned(turns), RepairAutomaton()

    def edits(conversation: Iterator[dict]) -> Iterator[dict]:
        for position, row in enumerate(_repaired(conversation, automaton)):
            yield row | {"position": position}

    schema = (StructType().add("conv_id", planned.schema["conv_id"].dataType).add("position", LongType())
              .add("turn", LongType()))
    for name in ("role", "text", "fault", "edit"):
        schema = schema.add(name, StringType())
    return _by_conversation(planned, edits, schema)


def _report(conversation: Iterator[dict], automaton: RepairAutomaton) -> dict:
    counts = dict.fromkeys(("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), 0)
    digest, audit, joint = hashlib.sha256(), [], ""
    before = turn = None
    for row in _repaired(conversation, automaton):
        audit.append(row["edit"])
        counts["cost"] += COSTS[row["edit"]]
        fault = row.get("fault")
        if row["edit"] != DELETE:
            digest.update(f"{joint}{row['role']}:{row['text']}".encode("utf-8", "replace"))
            joint = "\n"
            counts["cost"] += UNFINISHED_COST * (fault == TRUNCATED)
        if row["edit"] == INSERT:
            continue
        if fault:
            counts[fault] += 1
        initial = _initial(row["was"])
        counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None:
            counts["gaps"] += max(row["turn"] - turn - 1, 0)
        turn = row["turn"]
    return {"conv_id": row["conv_id"], **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it and how it is repaired.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, and ``illegal`` counts
    neighbours whose roles can't follow each other.  ``audit`` holds the
    letters of all edits in order, ``cost`` is what they cost together, and
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text``
    lines.  Order and odd rows are treated as in :func:`repair_conversations`.
    """
    planned, automaton = _planned(turns), RepairAutomaton()
    schema = StructType().add("conv_id", planned.schema["conv_id"].dataType)
    for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"):
        schema = schema.add(name, LongType())
    schema = schema.add("audit", StringType()).add("repaired_sha256", StringType())
    return _by_conversation(planned, lambda turns: iter([_report(turns, automaton)]), schema)


ship_with_tasks(__name__)
