"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong order.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn. Edits restore that form at the lowest cost: keep a turn, change its role, delete it, or
insert an empty one. The search for the cheapest edits only looks at one symbol per turn, made
of its role and its fault, so conversations that went wrong alike share their work: frequent
neighbours among the symbols of a batch become the rules of a grammar (Re-Pair), and each rule
has one table of the cheapest edits between any two states, the min-plus product of the tables
of its two halves. A conversation is then the product of the few symbols it has left.

Edits are held as ropes: a rule's edits are a pair of references to those of its halves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1  # costs of edits, and of leaving a turn cut off

# States of a conversation: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
ROLES, FAULTS = "suao", ("none", "blank", "duplicate", "truncated")  # o: any other role

Rope = str | tuple
Table = list[list[tuple[int, Rope] | None]]  # cost and edits from a state (row) to a state (column)


def after_new_turn(state: int) -> int:
    """The only role that can follow ``state``, once a system turn can't be made up."""
    return ASSISTANT if state == USER else USER


def turn_table(role: str, fault: str) -> Table:
    """Edits of one turn, with up to two turns inserted before it."""
    table: Table = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in range(3):
            edits = [(DELETE, "D", state)]
            if fault in ("none", "truncated"):
                left = UNFINISHED * (fault == "truncated")
                edits.append((RETYPE + left, "R", after_new_turn(state)))
                if state in FOLLOWS[role]:
                    edits.append((left, "K", FOLLOWS[role][state]))
            for cost, edit, end in edits:
                option = (cost + INSERT * inserted, "I" * inserted + edit)
                table[start][end] = min(table[start][end] or option, option)
            state = after_new_turn(state)
    return table


def closing_table() -> Table:
    """Turns inserted after the last one."""
    table: Table = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in range(3):
            table[start][state] = table[start][state] or (INSERT * inserted, "I" * inserted)
            state = after_new_turn(state)
    return table


def earlier(x: Rope, y: Rope) -> bool:
    """Whether edits ``x`` spell an earlier text than ``y``. Both cover the same turns, so the
    ropes have one shape, and equal halves are the same object."""
    while isinstance(x, tuple):
        x, y = (x[1], y[1]) if x[0] is y[0] else (x[0], y[0])
    return x < y


def spelled(rope: Rope) -> str:
    parts, rest = [], [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, tuple):
            rest += [part[1], part[0]]
        else:
            parts.append(part)
    return "".join(parts)


def re_pair(text: np.ndarray, symbols: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """``text`` with its most frequent neighbours replaced by new symbols, and what each new one
    stands for. Zeros separate sequences. Stops at pairs that are too rare to be worth a rule."""
    rules = []
    while len(text) > 1:
        n = symbols + len(rules)
        pairs = text[:-1] * n + text[1:]
        counts = np.bincount(pairs[(text[:-1] > 0) & (text[1:] > 0)], minlength=1)
        pair = int(counts.argmax())
        if counts[pair] <= max(4, len(text) // 100):
            break
        at = np.flatnonzero(pairs == pair)
        if pair // n == pair % n:  # in a run of one symbol, every other pair
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        rules.append((pair // n, pair % n))
        text[at] = n
        text = np.delete(text, at + 1)
    return text, rules


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits (K, R, D, I) of each sequence of turn symbols; ties go to the earliest text."""
    pairs: dict[tuple[int, int], tuple] = {}

    def product(a: Table, b: Table) -> Table:
        out: Table = [[None] * 4 for _ in a]
        for best, row in zip(out, a, strict=True):
            for left, following in zip(row, b, strict=True):
                for end, right in enumerate(following if left else ()):
                    if right:
                        cost, edits = left[0] + right[0], (left[1], right[1])
                        if not best[end] or cost < best[end][0] or cost == best[end][0] and earlier(edits, best[end][1]):
                            best[end] = (cost, pairs.setdefault((id(left[1]), id(right[1])), edits))
        return out

    tables = [closing_table()] + [turn_table(r, f) for r in ROLES for f in FAULTS]
    text = np.frombuffer(b"@".join(sequences) + b"@", np.uint8).astype(np.int64) - ord("@")
    text, rules = re_pair(text, len(tables))
    for left, right in rules:
        tables.append(product(tables[left], tables[right]))
    found = []
    state: Table = [[(0, ""), None, None, None]]
    for symbol in text.tolist():
        state = product(state, tables[symbol])
        if not symbol:
            (whole, _, _, other), = state
            if not whole or other and (other[0] < whole[0] or other[0] == whole[0] and earlier(other[1], whole[1])):
                whole = other
            found.append((whole[0], spelled(whole[1])))
            state = [[(0, ""), None, None, None]]
    return found


def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest edits of each conversation, from (conv, parts)."""
    for batch in batches:
        codes = ["".join(p["codes"] for p in parts).encode() for parts in batch.column(1).to_pylist()]
        different = list(set(codes))
        known = {}
        for code, (cost, edits) in zip(different, cheapest_edits(different), strict=True):
            role, fault = np.divmod(np.frombuffer(code, np.uint8) - ord("A"), 4)
            legal = np.isin(role[:-1] * 4 + role[1:], [ROLES.index(a) * 4 + ROLES.index(b) for a, b in ("su", "ua", "au")])
            known[code] = (*np.bincount(fault, minlength=4)[1:].tolist(), int((~legal).sum()), cost, edits)
        names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        columns = zip(*(known[code] for code in codes), strict=True) if codes else [[]] * len(names)
        types = [pa.int64()] * 5 + [pa.string()]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns, types)], names=["conv", "parts", *names])


def edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversation, from (conv, parts, audit): its place, the
    number of the turn it was and its new role, if any."""
    for batch in batches:
        source, place, at, role = [], [], [], []
        for i, (parts, audit) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
            edits = np.frombuffer(audit.encode(), "S1")
            own = np.full(len(edits), -1)
            own[edits != b"I"] = np.concatenate([p["at"] + np.arange(len(p["codes"])) for p in parts])
            codes = np.zeros(len(edits), np.uint8)
            codes[edits != b"I"] = np.frombuffer("".join(p["codes"] for p in parts).encode(), np.uint8) - ord("A")
            left = edits != b"D"
            edits, own, codes = edits[left], own[left], codes[left]
            turn = np.arange(len(edits)) - (len(edits) > 0 and edits[0] == b"K" and codes[0] // 4 == ROLES.index("s"))
            source.append(np.full(len(edits), i))
            place.append(np.arange(len(edits)))
            at.append(own)
            role.append(np.where(edits == b"K", "", np.where(turn % 2 == 0, "user", "assistant")))
        if source:
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.concatenate(source))), pa.array(np.concatenate(place), pa.int64()),
                pa.array(np.concatenate(at), pa.int64()), pa.array(np.concatenate(role).tolist(), pa.string()),
            ], names=["conv", "place", "at", "new_role"])


def repair(
    turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of all conversations.

    Turns are taken in the order of ``turn_col`` (nulls first), then role and text. The report has
    one row per conversation: gaps (turn numbers missing between the first and the last), the
    turns whose first fault is being blank, a duplicate (role and text occur earlier) or truncated
    (not ending in one of ``.!?``), illegal (neighbouring roles that may not follow each other),
    and cost and audit of the cheapest edits, one letter each: Keep, change Role, Delete, Insert.
    Blank and duplicate turns are always deleted. The repaired turns have a place from 0, a role
    and a text; a conversation may end up with none.

    A null role or text counts as empty; rows with a null conversation id are one conversation.
    An empty table gives empty results. Other columns are not looked at. Turns are sorted by
    ranges, so those of a very long conversation are spread over tasks; only one letter per turn
    and its edits come together, as long as the audit itself."""
    conv = turns.schema[conv_col].dataType
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    ).repartitionByRange("conv", "turn", "role", F.expr("left(text, 64)")).sortWithinPartitions("conv", "turn", "role", "text")
    rows = rows.withColumn("at", F.monotonically_increasing_id()).checkpoint()

    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    marked = rows.select("conv", "at", F.expr("left(role, 1)").alias("role"), end.alias("end"), F.struct("conv", "role", F.md5("text")).alias("said"))
    repeated = marked.where("end != ''").groupBy("said").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("end") == "", 1).when(F.col("at") > F.col("first"), 2).when(~F.col("end").isin(*".!?"), 3).otherwise(0)
    role = F.when(F.col("role") == "s", 0).when(F.col("role") == "u", 1).when(F.col("role") == "a", 2).otherwise(3)
    codes = marked.join(repeated, "said", "left").select("conv", "at", F.char(ord("A") + 4 * role + fault).alias("code"))
    # Neighbouring turns have neighbouring numbers, so a part is told by its first one.
    parts = codes.groupBy("conv", F.shiftright("at", 12)).agg(F.array_sort(F.collect_list(F.struct("at", "code"))).alias("turns")).select(
        "conv", F.struct(F.col("turns")[0]["at"].alias("at"), F.array_join("turns.code", "").alias("codes")).alias("part"))
    sequences = parts.groupBy("conv").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    schema = T.StructType([*sequences.schema, *(T.StructField(n, T.LongType()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")), T.StructField("audit", T.StringType())])
    solved = sequences.mapInArrow(solve, schema).checkpoint()

    gaps = rows.groupBy(F.struct("conv").alias("key")).agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = solved.withColumn("key", F.struct("conv")).join(gaps, "key").select(
        F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = solved.select("conv", "parts", "audit").mapInArrow(edited_turns, T.StructType([
        T.StructField("conv", conv), T.StructField("place", T.LongType()), T.StructField("at", T.LongType()), T.StructField("new_role", T.StringType())]))
    kept = edits.where("at >= 0").join(rows.select("at", "role", "text"), "at").withColumn("role", F.expr("if(new_role = '', role, new_role)"))
    made = edits.where("at < 0").select("*", F.col("new_role").alias("role"), F.lit("").alias("text"))
    repaired = kept.unionByName(made).select(F.col("conv").alias(conv_col), "place", F.col("role").alias(role_col), F.col("text").alias(text_col))
    return report, repaired


def transcript_digests(turns: DataFrame, *, conv_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 (lower-case hex) of every conversation written as ``role:text`` lines in the order
    of ``place``. A conversation passes through one task, as this digest needs its bytes in order,
    but is never held as a whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for name, place, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = name, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield rows(done, kind)
        if digest:
            yield rows([(conv, digest.hexdigest())], kind)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((kind, pa.string()))], names=[conv_col, "sha256"])

    lines = turns.select(conv_col, "place", F.concat(role_col, F.lit(":"), text_col).alias("line"))
    schema = T.StructType([T.StructField(conv_col, turns.schema[conv_col].dataType), T.StructField("sha256", T.StringType())])
    return lines.repartition(conv_col).sortWithinPartitions(conv_col, "place").mapInArrow(run, schema)
