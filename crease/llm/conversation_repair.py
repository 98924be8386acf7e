"""Repair conversations so that user and assistant take turns, at the least cost.

A repaired conversation may start with a system turn, and after it users and assistants
alternate, an assistant having the last word. Turns can be kept, given to the other
speaker, deleted, or inserted without text. Among the cheapest repairs the one whose edits
spell the alphabetically least audit wins (D delete, I insert, K keep, R rerole).

What is best before a turn depends only on what the rest costs from each state, and of
these cost vectors there are few once their common part is taken off. So the costs are
found by stepping through a small table, from the last turn to the first. That leaves in
each state one best edit, ranked by its letters; two edits with the same letters never lead
to different states, so no longer ranks are needed. The path through these edits is then
read for all turns at once, through pointers that reach 1, 2, 4, ... turns ahead.

Turns are sorted over the cluster, and a conversation may span any number of tasks. Each
task reports how its first and last conversation pass on costs and states, for every
vector and state they may meet, which joins the parts without bringing their turns together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.corpus import map_batches, saved

#: What was said last: nothing, or the turn of one of these.
STATES = ("", "system", "user", "assistant")
#: The state after an inserted turn, or one given to the speaker whose turn it is.
FOLLOWING = (2, 2, 3, 2)
#: States after which a turn of the system, a user or an assistant is in place.
IN_PLACE = {1: (0,), 2: (0, 1, 3), 3: (2,)}
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Costs and edits at the end of a conversation, by state.
END, LAST_INSERTS = (0, 2 * INSERT, INSERT, 0), np.array([0, 2, 1, 0])

#: A turn's code is the state it leads to (0: none) plus 4 if it breaks off, or 8 if it must go.
CODES = range(12)


def _best_edits(code: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """From each state the cost of the rest, the edits at a turn and the state after it."""
    said, fault = code % 4, code // 4
    own = []
    for state in range(4):
        edits = [(DELETE + after[state], "D", state)]
        if fault < 2:
            edits.append((REROLE + TRUNCATED * fault + after[FOLLOWING[state]], "R", FOLLOWING[state]))
            if said and state in IN_PLACE[said]:
                edits.append((TRUNCATED * fault + after[said], "K", said))
        own.append(edits)
    best = []
    for state in range(4):
        edits = []
        for inserts in range(3):
            edits += [(INSERT * inserts + cost, "I" * inserts + edit, then) for cost, edit, then in own[state]]
            state = FOLLOWING[state]
        best.append(min(edits))
    return best


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By cost vector after a turn and its code: the vector before it, and by state its inserts, edit and next state."""
    vectors, rows = [END], []
    for after in vectors:
        for code in CODES:
            best = _best_edits(code, after)
            least = min(cost for cost, _, _ in best)
            before = tuple(cost - least for cost, _, _ in best)
            if before not in vectors:
                vectors.append(before)
            rows.append((vectors.index(before), [(len(edits) - 1, ord(edits[-1]), then) for _, edits, then in best]))
    shape = (len(vectors), len(CODES))
    steps = np.array([step for _, step in rows], dtype=np.uint8).reshape(*shape, 4, 3)
    return np.array([before for before, _ in rows]).reshape(shape), steps[..., 0], steps[..., 1], steps[..., 2]


BEFORE, INSERTS, EDITS, NEXT = _tables()


def _passed_on(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How turns in a row pass on costs and states.

    For each cost vector after the last turn: the vector before the first, and the final state by first state.
    """
    vector = np.arange(len(BEFORE))
    states = np.tile(np.arange(4, dtype=np.uint8), (len(BEFORE), 1))
    for code in codes[::-1]:
        states = np.take_along_axis(states, NEXT[vector, code], axis=1)
        vector = BEFORE[vector, code]
    return vector, states


def _solve(codes: np.ndarray, first: np.ndarray, entry: int, leave: int) -> tuple[np.ndarray, np.ndarray]:
    """Cost vector after each turn and state before it, on the best path.

    ``first`` has the first turn of every conversation. ``entry`` is the state before the
    first one, and ``leave`` the cost vector after the last turn of all.
    """
    after = np.empty(len(codes), dtype=np.int64)
    before, starts, vector = BEFORE.tolist(), set(first.tolist()), leave
    for i, code in zip(range(len(codes) - 1, -1, -1), codes[::-1].tolist()):
        after[i] = vector
        vector = 0 if i in starts else before[vector][code]
    start = np.repeat(first, np.diff(first, append=len(codes)))
    node, ahead = 4 * start, np.arange(len(codes)) - start
    node[start == 0] += entry
    turns = np.minimum(np.arange(len(codes)) + 1, len(codes) - 1)
    pointer = (4 * turns[:, None] + NEXT[after, codes]).ravel()
    for power in range(int(ahead.max(initial=0)).bit_length()):
        node = np.where(ahead >> power & 1, pointer[node], node)
        pointer = pointer[pointer]
    return after, node % 4


def _first_turns(conversations: pa.ChunkedArray) -> np.ndarray:
    """Where the conversation changes, the first turn included; null is a conversation too."""
    codes = conversations.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.diff(codes, prepend=-2))


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How the first and the last conversation of a task pass on costs and states."""
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        table = pa.Table.from_batches(batches)
        codes, first = table["code"].to_numpy(), _first_turns(table["conv_id"])
        ends = sorted({(0, first[1] if len(first) > 1 else len(codes)), (first[-1], len(codes))})
        passed = [_passed_on(codes[a:b]) for a, b in ends]
        columns = [
            table["part"].combine_chunks().take(pa.array([a for a, _ in ends])),
            table["conv_id"].combine_chunks().take(pa.array([a for a, _ in ends])),
            pa.array([b == len(codes) for _, b in ends]),
            pa.array([vectors.astype(np.uint8).tobytes() for vectors, _ in passed]),
            pa.array([states.tobytes() for _, states in passed]),
        ]
        yield pa.record_batch(columns, names=["part", "conv_id", "last", "vectors", "states"])


def _joined(edges: list) -> dict[int, tuple[int, int, bool]]:
    """For each task the state it starts in, the cost vector it ends with, and whether its last conversation goes on."""
    edges = sorted(edges, key=lambda e: (e.part, e.last))
    goes_on = [a.last and a.conv_id == b.conv_id for a, b in zip(edges, edges[1:])] + [False]
    leave = [0] * (len(edges) + 1)
    for i in range(len(edges) - 1, -1, -1):
        leave[i] = edges[i + 1].vectors[leave[i + 1]] if goes_on[i] else 0
    entry, found = 0, {}
    for i, edge in enumerate(edges):
        start = found[edge.part][0] if edge.part in found else entry
        found[edge.part] = (start, leave[i], goes_on[i])
        entry = edge.states[4 * leave[i] + entry] if goes_on[i] else 0
    return found


def _faults(text: Column) -> Column:
    """Why a turn with this text is faulty by itself, or null."""
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, equal ones as one row, with their faults and codes; ``part`` numbers the tasks."""
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    repeated = (
        rows.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), digest.alias("_digest"))
        .agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .where("_first < _last").drop("_last")
    )
    merged = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).select("*", digest)
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    own = _faults(F.col("text"))
    fault = F.when(own == "blank", own).when(place > F.col("_first"), "duplicate").otherwise(own)
    said = F.expr("case substr(role, 1, 1) when 's' then 1 when 'u' then 2 when 'a' then 3 else 0 end")
    must_go = F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)
    order = ["conv_id", F.asc_nulls_first("turn"), "role", F.substring("text", 1, 64), "digest"]
    return (
        merged.join(repeated, same, "left")
        .select("conv_id", "turn", "role", "text", "copies", "digest", fault.alias("fault"))
        .withColumn("code", (said + must_go).cast("int"))
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("digest")
        .withColumn("part", F.spark_partition_id())
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    role counts by its first letter. Turns are taken by number, those without one first, and
    at the same number by role and text. Null roles and texts are empty, and turns without a
    conversation form one. Blank turns and those that repeat the role and text of an earlier
    one must go; keeping one that does not end a sentence costs as much as an insertion.

    Returns a row per edit: the turn's columns, ``fault`` (null, ``blank``, ``duplicate`` or
    ``truncated``), ``edit`` (a letter), ``new_role``, and ``copies``, for deleted copies that
    share a row. Inserted turns have no number or text. ``part`` and ``place`` sort the
    edits of a conversation.
    """
    rows = saved(_sorted_turns(turns))
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"part int, conv_id {kind}, last boolean, vectors binary, states binary"
    # At most two rows for each task.
    tasks = _joined(map_batches(rows.select("part", "conv_id", "code"), _edges, schema).collect())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            yield from _edited(table, *tasks[table["part"][0].as_py()])

    number = rows.schema["turn"].dataType.simpleString()
    columns = "role string, text string, fault string, edit string, new_role string, copies long, part int, place long"
    return map_batches(rows, repair, f"conv_id {kind}, turn {number}, {columns}")


def _edited(table: pa.Table, entry: int, leave: int, goes_on: bool) -> Iterator[pa.RecordBatch]:
    """The edits at the turns of one task."""
    codes, copies = table["code"].to_numpy(), table["copies"].to_numpy()
    first = _first_turns(table["conv_id"])
    after, state = _solve(codes, first, entry, leave)
    turn = np.arange(len(codes))
    then, inserts = NEXT[after, codes, state], INSERTS[after, codes, state].astype(np.int64)
    final = np.append(first[1:], len(codes))[: len(first) - goes_on] - 1
    last_inserts = np.zeros(len(codes), dtype=np.int64)
    last_inserts[final] = LAST_INSERTS[then[final]]
    # At each turn: insertions, its own edit, the deletion of its copies, and insertions at the end.
    steps = np.stack([inserts, np.ones_like(turn), (copies > 1).astype(np.int64), last_inserts], axis=1)
    step = np.repeat(np.tile(np.arange(4), len(turn)), steps.ravel())
    row = np.repeat(turn, steps.sum(axis=1))
    starts = np.cumsum(steps.ravel()) - steps.ravel()
    nth = np.arange(len(row)) - starts[4 * row + step]
    follow = np.array(FOLLOWING)
    speaker = follow[np.where(step == 3, then[row], state[row])]
    speaker = np.where(nth == 1, follow[speaker], speaker)
    edit = np.where(step == 1, EDITS[after, codes, state][row], np.where(step == 2, ord("D"), ord("I")))
    speaker = np.where(step == 1, then[row], speaker)
    for a in range(0, len(row), 10_000):
        part = slice(a, a + 10_000)
        made, copy = pa.array(edit[part] == ord("I")), pa.array(step[part] == 2)
        old = table.take(pa.array(row[part])).combine_chunks()
        old = {name: old[name].combine_chunks() for name in old.column_names}
        role = pc.if_else(made, "", old["role"])
        fault = pc.if_else(pc.and_(copy, pc.not_equal(pc.fill_null(old["fault"], ""), "blank")), "duplicate", old["fault"])
        spoken = pa.array(np.array(STATES, dtype=object)[speaker[part]], pa.string())
        columns = {
            "conv_id": old["conv_id"],
            "turn": pc.if_else(made, None, old["turn"]),
            "role": role,
            "text": pc.if_else(made, "", old["text"]),
            "fault": pc.if_else(made, None, fault),
            "edit": pa.array([chr(e) for e in edit[part]]),
            "new_role": pc.if_else(pa.array(np.isin(edit[part], (ord("I"), ord("R")))), spoken, role),
            "copies": pa.array(np.where(step[part] == 2, copies[row[part]] - 1, 1)),
            "part": old["part"],
            "place": pa.array(np.arange(a, a + len(old["part"]))),
        }
        yield pa.record_batch([*columns.values()], names=[*columns])


class _Report:
    """Figures of one conversation, taken edit by edit."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.distinct, self.said = conv_id, None, 0, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.audit, self.hash, self.empty = [], sha256(), True

    def add(self, turn, role: str, text: str, fault: str | None, edit: str, new_role: str, copies: int) -> None:
        self.audit.append(edit * copies)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE * copies, "I": INSERT}[edit]
        self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.hash.update(("" if self.empty else "\n").encode() + f"{new_role}:{text}".encode())
            self.empty = False
        if edit != "I":
            if fault:
                self.faults[fault] += copies
            if self.said is not None and self.said + role[:1] not in ("su", "ua", "au"):
                self.illegal += copies
            self.said = role[:1]
            if turn is not None and (self.turns is None or turn != self.turns[1]):
                self.turns = (turn if self.turns is None else self.turns[0], turn)
                self.distinct += 1

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation, from the edits of :func:`repair_conversations`.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours in the unrepaired
    conversation that are out of turn; ``audit`` spells the edits, and ``repaired_sha256`` is the
    hash of the repaired turns as lines of role and text. The hash needs the turns in
    order, so each conversation streams through one task, which holds only its audit.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    used = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role", "copies"]
    rows = edits.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").select(*used)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["conv_id", *counts, "audit", "repaired_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*[column.to_pylist() for column in batch.columns]):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Report(conv_id)
                current.add(*edit)
            if done:
                yield made(done, batch)
        if current:
            yield made([current.row()], batch)

    types = [pa.int64()] * len(counts) + [pa.string()] * 2

    def made(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        ids, *columns = zip(*done)
        return pa.record_batch([pa.array(ids, like.schema.field(0).type), *[pa.array(c, t) for c, t in zip(columns, types)]], names=names)

    return map_batches(rows, report, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
