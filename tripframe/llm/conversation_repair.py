"""Repair of damaged conversations with the cheapest edits.

A repaired conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Turns may be kept, given another role, deleted or
inserted, each at a price; a shortest path over the turns finds the cheapest
edits.  All turns of all conversations are laid in one row and cut into chunks
of equal length, so that a very long conversation is many chunks:

1. Every chunk computes the costs of finishing from each of its turns, backwards,
   as if its last conversation ended with it.
2. Where that conversation goes on, the costs of the next chunk replace the
   guess, and the chunk is run again until its new costs differ from the old ones
   only by a constant.  After a few turns they do, whatever the start was.
   Passes over the chunks repeat until none changes.
3. The edits are traced forwards along the stitched costs in the same manner:
   chunks start from a guessed state and run again until they meet their old path.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.llm.near_duplicates import sorted_groups
from tripframe.llm.storage import cut_lineage

#: Turns per chunk.
CHUNK = 4096
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# States: nothing yet, after a system, a user and an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: State after a user or assistant turn that is legal in a state, whichever of the two it is.
_REPLY = (_USER, _USER, _ASSISTANT, _USER)
_REPLY_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
#: State after keeping a turn by its role: system, user, assistant, any other.
_KEEP = ((_SYSTEM, _USER, None, None), (None, _USER, None, None), (None, None, _ASSISTANT, None), (None, _USER, None, None))
#: Costs of ending a conversation in each state: missing turns are inserted.
_END = bytes((0, 2 * INSERT, INSERT, 0))
#: Conditions of a turn; those from ``_BLANK`` on have to go.
_SOUND, _CUT_OFF, _BLANK, _REPEATED = range(4)
_FAULTS = (None, "truncated", "blank", "duplicate")


@cache
def _costs(after: bytes, code: int) -> tuple[int, ...]:
    """Cost of the rest from each state before a turn, given the costs after it."""
    role, condition = code & 3, code >> 2
    if condition >= _BLANK:
        return tuple(DELETE + x for x in after)
    extra = TRUNCATED if condition == _CUT_OFF else 0
    best = []
    for state in range(4):
        ways = [DELETE + after[state], REROLE + extra + after[_REPLY[state]]]
        if _KEEP[state][role] is not None:
            ways.append(extra + after[_KEEP[state][role]])
        best.append(min(ways))
    for _ in range(2):
        best = [min(best[s], INSERT + best[_REPLY[s]]) for s in range(4)]
    return tuple(best)


@cache
def _before(after: bytes, code: int) -> bytes:
    """The costs before a turn, less their minimum: only differences matter to the choice of edits."""
    costs = _costs(after, code)
    return bytes(x - min(costs) for x in costs)


@cache
def _edits(state: int, after: bytes, code: int) -> tuple[str, int]:
    """The first in alphabetical order of the cheapest edits at a turn, and the state they lead to."""
    role, condition = code & 3, code >> 2
    if condition >= _BLANK:
        return ("d" if condition == _REPEATED else "D"), state
    costs, done = _costs(after, code), ""
    extra = TRUNCATED if condition == _CUT_OFF else 0
    while True:
        if costs[state] == DELETE + after[state]:
            return done + "D", state
        if costs[state] == INSERT + costs[_REPLY[state]]:
            done, state = done + "I", _REPLY[state]
            continue
        kept = _KEEP[state][role]
        if kept is not None and costs[state] == extra + after[kept]:
            return done + "K", kept
        return done + "R", _REPLY[state]


def _run_back(codes: bytes, costs: bytearray, first: int, last: int, after: bytes) -> bytes | None:
    """Costs before turn ``first``; None if the turns from some place on have the costs they had."""
    for i in range(last - 1, first - 1, -1):
        if costs[4 * i : 4 * i + 4] == after:
            return None
        costs[4 * i : 4 * i + 4] = after
        after = _before(after, codes[i])
    return after


def _run_on(codes: bytes, costs: bytes, states: bytearray, first: int, last: int, state: int) -> int | None:
    """State after the turns from ``first`` on; None if the path meets the one it had."""
    for i in range(first, last):
        if states[i] == state:
            return None
        states[i] = state
        state = _edits(state, costs[4 * i : 4 * i + 4], codes[i])[1]
    return state


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk, with the costs of its turns as if its last conversation ended with it."""
    for group in sorted_groups(batches, 1):
        ids, codes = group["id"].to_pylist(), bytes(group["code"].to_numpy().astype(np.uint8))
        begins = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1])]
        ends = [*begins[1:], len(ids)]
        costs, before = bytearray(b"\xff" * 4 * len(ids)), b""
        for first, last in reversed([*zip(begins, ends, strict=True)]):
            before = _run_back(codes, costs, first, last, _END)
        row = (group["chunk"][0].as_py(), [ids[b] for b in begins], begins, codes, bytes(costs), _END, before, b"", _START, _START)
        kinds = [pa.int64(), pa.list_(group["id"].type), pa.list_(pa.int32()), *[pa.binary()] * 5, pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array([x], type=t) for x, t in zip(row, kinds, strict=True)], names=_CHUNK_COLUMNS)


_CHUNK_COLUMNS = ["chunk", "ids", "begins", "codes", "costs", "after", "before", "states", "enters", "leaves"]


def _again_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            if row["after"] != row["given"]:
                costs, first = bytearray(row["costs"]), row["begins"][-1]
                before = _run_back(row["codes"], costs, first, len(row["codes"]), row["given"])
                row |= {"after": row["given"], "costs": bytes(costs)}
                if before is not None and first == 0:
                    row["before"] = before
        yield _chunk_batch(rows, batch.schema)


def _again_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            if row["enters"] != row["given"]:
                states, last = bytearray(row["states"]), [*row["begins"][1:], len(row["codes"])][0]
                leaves = _run_on(row["codes"], row["costs"], states, 0, last, row["given"])
                row |= {"enters": row["given"], "states": bytes(states)}
                if leaves is not None and last == len(states):
                    row["leaves"] = leaves
        yield _chunk_batch(rows, batch.schema)


def _chunk_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([schema.field(name) for name in _CHUNK_COLUMNS]))


def _traced(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the path through each conversation, as if it began in its chunk."""

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                states = bytearray(b"\xff" * len(row["codes"]))
                for first, last in zip(row["begins"], [*row["begins"][1:], len(states)], strict=True):
                    row["leaves"] = _run_on(row["codes"], row["costs"], states, first, last, _START)
                row["states"] = bytes(states)
            yield _chunk_batch(rows, batch.schema)

    return chunks.mapInArrow(trace, chunks.schema)


def _settled(chunks: DataFrame, backwards: bool) -> DataFrame:
    """Fix-up passes: chunks take over what their neighbour found until no chunk changes."""
    while True:
        if backwards:
            beside = chunks.select((F.col("chunk") - 1).alias("chunk"), F.col("ids")[0].alias("same"), F.col("before").alias("found"), F.lit(True).alias("there"))
            own, assumed, guess = F.element_at("ids", -1), "after", F.lit(_END)
        else:
            beside = chunks.select((F.col("chunk") + 1).alias("chunk"), F.element_at("ids", -1).alias("same"), F.col("leaves").alias("found"), F.lit(True).alias("there"))
            own, assumed, guess = F.col("ids")[0], "enters", F.lit(_START)
        goes_on = F.coalesce(F.col("there"), F.lit(False)) & F.col("same").eqNullSafe(own)
        joined = chunks.join(beside, "chunk", "left").select(*_CHUNK_COLUMNS, F.when(goes_on, F.col("found")).otherwise(guess).alias("given"))
        if joined.where(F.col("given") != F.col(assumed)).isEmpty():
            return chunks
        chunks = cut_lineage(joined.mapInArrow(_again_back if backwards else _again_on, chunks.schema))


def _edit_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation of a chunk as letters; ``d`` deletes a repeated turn."""
    for batch in batches:
        ids, chunks, edits = [], [], []
        for row in batch.to_pylist():
            ends = [*row["begins"][1:], len(row["codes"])]
            for k, (first, last) in enumerate(zip(row["begins"], ends, strict=True)):
                steps = [_edits(row["states"][i], row["costs"][4 * i : 4 * i + 4], row["codes"][i]) for i in range(first, last)]
                missing = (0, 2, 1, 0)[steps[-1][1]] if k < len(ends) - 1 or not row["open"] else 0
                ids.append(row["ids"][k])
                chunks.append(row["chunk"])
                edits.append("".join(s for s, _ in steps) + "I" * missing)
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("ids").type.value_type), pa.array(chunks, pa.int64()), pa.array(edits, pa.string())], names=["id", "chunk", "edits"])


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps of each conversation; its edits come before its turns, which are read one by one."""
    here, parts, edits, body, at, place, state = object(), [], "", 0, 0, 0, _START
    names = ["id", "place", "edit", "role", "text", "turn", "was_role", "fault"]
    for whole in batches:
        for start in range(0, whole.num_rows, 2000):
            batch = whole.slice(start, 2000)
            ids, steps = batch.column(0).type, []

            def insert() -> None:
                nonlocal at, place, state
                at, place, state = at + 1, place + 1, _REPLY[state]
                steps.append((here, place, "I", _REPLY_NAMES[state], "", None, None, None))

            for key, more, turn, role, text, condition in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if more is not None:
                    if key != here or edits:
                        here, parts, edits, at, place, state = key, [], "", 0, 0, _START
                    parts.append(more)
                    continue
                if not edits:
                    edits = "".join(parts)
                    body = len(edits.rstrip("I"))
                while edits[at] == "I":
                    insert()
                edit, name = edits[at], None
                at, place = at + 1, place + 1
                if edit == "R":
                    state = _REPLY[state]
                    name = _REPLY_NAMES[state]
                elif edit == "K":
                    state, name = _KEEP[state]["sua".index(role[0])], role
                fault = "duplicate" if edit == "d" else _FAULTS[condition]
                steps.append((key, place, edit.upper(), name, None if name is None else text, turn, role, fault))
                while body == at < len(edits):
                    insert()
                    body += 1
            kinds = [ids, pa.int64(), pa.string(), pa.string(), pa.string(), batch.column(2).type, pa.string(), pa.string()]
            columns = list(zip(*steps, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)], names=names)


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """The cheapest edits that give each conversation the roles ``(system)? (user assistant)+``, or no turns.

    One row per edit in order: ``key``, ``place`` (from 1), ``edit``, ``role``
    and ``text`` after it (null if deleted), and of the turn it applies to
    ``turn``, ``was_role`` and ``fault``.

    * Edits: K keeps a turn for nothing, R gives it the role user or assistant
      for 1, D deletes it for 2, and I inserts a turn without text for 5.  Of
      equally cheap edits, the first in alphabetical order are taken.
    * Faults: a turn without text is ``blank``, one whose role and text came
      earlier is a ``duplicate``; both are deleted.  A ``truncated`` turn, which
      doesn't end in ``.``, ``!`` or ``?``, costs 5 more if it stays.
    * Turns are taken by number, nulls first; of equal numbers by role and by the
      first 32 characters of the text, then in a fixed order.
    * A null role is none of the three; a null text is blank; rows with a null
      key form one conversation.  No rows give no rows.

    The rows of a conversation lie together in one partition, in order.
    """
    spark = turns.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = turns.schema[key].dataType.simpleString()
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), F.lit(1))
    condition = F.when(F.coalesce(last, F.lit("")) == "", _BLANK).when(last.isin(".", "!", "?"), _SOUND).otherwise(_CUT_OFF)
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    rows = turns.select(F.col(key).alias("id"), F.col(turn).alias("turn"), F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))
    rows = rows.withColumns({"condition": condition, "start": F.left("text", F.lit(32))})
    rows = rows.withColumn("digest", F.unhex(F.md5(F.concat(F.coalesce(F.concat(F.lit("r"), F.col("role")), F.lit("")), F.lit("\0"), F.coalesce("text", F.lit(""))))))
    order = ["id", "turn", "role", "start", "digest"]
    code = F.pmod(initial - 1, F.lit(4)) + 4 * F.col("condition")
    small = rows.select(*order, code.cast("int").alias("code")).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    small = cut_lineage(small.select("id", "digest", "code", F.monotonically_increasing_id().alias("at")))

    # Turns are numbered without gaps; this window sees one row per task.
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = small.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    first = small.where(F.col("code") < 4 * _BLANK).groupBy("id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    marked = small.join(first, "at", "left").join(F.broadcast(offsets), part == F.col("part"))
    fresh = F.col("new").isNotNull() | (F.col("code") >= 4 * _BLANK)
    number = F.col("offset") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    steps = marked.select(
        F.floor(number / chunk).alias("chunk"), number.alias("number"), "id", F.when(fresh, F.col("code")).otherwise(F.col("code") % 4 + 4 * _REPEATED).alias("code")
    )
    packed = steps.repartition(tasks, "chunk").sortWithinPartitions("chunk", "number").mapInArrow(
        _pack,
        f"chunk long, ids array<{kind}>, begins array<int>, codes binary, costs binary, after binary, before binary, states binary, enters int, leaves int",
    )
    chunks = _settled(cut_lineage(packed), backwards=True)
    chunks = _settled(cut_lineage(_traced(chunks)), backwards=False)
    ahead = chunks.select((F.col("chunk") - 1).alias("chunk"), F.col("ids")[0].alias("same"), F.lit(True).alias("there"))
    goes_on = F.coalesce(F.col("there"), F.lit(False)) & F.col("same").eqNullSafe(F.element_at("ids", -1))
    edits = chunks.join(ahead, "chunk", "left").select(*_CHUNK_COLUMNS, goes_on.alias("open")).mapInArrow(_edit_strings, f"id {kind}, chunk long, edits string")

    blank = {f.name: F.lit(None).cast(f.dataType) for f in rows.schema.fields}
    both = edits.select("id", "chunk", "edits", *(blank[c].alias(c) for c in rows.columns if c != "id")).unionByName(
        rows.withColumns({"chunk": F.lit(None).cast("long"), "edits": F.lit(None).cast("string")})
    )
    both = both.repartition(tasks, "id").sortWithinPartitions("id", F.col("chunk").asc_nulls_last(), *order[1:]).select("id", "edits", "turn", "role", "text", "condition")
    number_kind = turns.schema[turn].dataType.simpleString()
    steps = both.mapInArrow(_applied, f"id {kind}, place long, edit string, role string, text string, turn {number_kind}, was_role string, fault string")
    return steps.withColumnRenamed("id", key)


def repair_summary(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults, cost, edits and a checksum of the repaired turns.

    ``gaps`` counts the turn numbers missing between the smallest and largest,
    ``illegal`` the neighbouring turns whose roles can't follow each other, and
    ``repaired_sha256`` is taken over the lines ``role:text``.  A checksum is one
    chain, so each conversation is read by one task, turn by turn.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, now, done = None, None, []
        for batch in batches:
            kinds = [batch.column(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
            for conv, edit, role, text, turn, was_role, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or conv != here:
                    if now:
                        done.append((here, *now.row()))
                    here, now = conv, _Summary()
                now.add(edit, role, text, turn, was_role, fault)
            if len(done) > 1000:
                yield _summaries(done, kinds, key)
                done = []
        if now:
            yield _summaries([*done, (here, *now.row())], kinds, key)

    kind = repaired.schema[key].dataType.simpleString()
    return repaired.select(key, "edit", "role", "text", "turn", "was_role", "fault").mapInArrow(
        summarise, f"`{key}` {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )


def _summaries(rows: list[tuple], kinds: list[pa.DataType], key: str) -> pa.RecordBatch:
    names = [key, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


class _Summary:
    """Running totals of one conversation; turns come in order of their numbers."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.turns = 0
        self.low = self.high = self.role = None
        self.audit, self.digest, self.first = [], sha256(), True

    def add(self, edit: str, role: str | None, text: str | None, turn, was_role: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.digest.update(("" if self.first else "\n").encode() + f"{role}:{text}".encode())
            self.first = False
            self.cost += TRUNCATED if fault == "truncated" else 0
        if edit == "I":
            return
        initial = (was_role or " ")[0]
        if self.role and self.role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = initial
        if fault:
            self.faults[fault] += 1
        if turn is not None:
            self.turns += turn != self.high
            self.low, self.high = turn if self.low is None else self.low, turn

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()
