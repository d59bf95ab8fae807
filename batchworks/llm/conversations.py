"""Conversations whose turns are blank, repeated, cut off or out of order, and
the cheapest edits that repair them.

A sound conversation is empty, or an optional system message followed by pairs
of a user and an assistant message. Rows may be kept, given another role or
deleted, and empty messages may be inserted; each edit has a cost.

Each row becomes one character that says its role and fault. What happens to a
run of rows is a 4 x 4 table: for each state before it and after it (nothing so
far, after a system, user or assistant message), the least cost and the edits
that have it. Runs are joined by the min-plus product of their tables. A
Re-Pair grammar over the strings of many conversations gives every common run
one symbol, so its table is made once and serves all of them. Edits are kept
as ropes, pairs of shorter ropes, and only spelled out at the end.

Ties go to the edits that are least as text. That order survives joining: of two
different ropes for the same rows with equal cost neither is the beginning of
the other, since the longer one's further insertions would cost more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchworks.llm.textbytes import written

#: Turn numbers whose rows are put in order together.
CHUNK_TURNS = 4096
#: A row's character is its role's place here (3 for any other role) plus four
#: times its fault's, counted from "a".
ROLES, FAULTS = "sua", ("none", "truncated", "duplicate", "blank")
RELABEL, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1
#: States: nothing so far, after a system, a user, an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a user or assistant message, whichever fits, leads from each state.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

Rope = str | tuple
#: ``table[before][after]``: cost and edits, or None where no edits lead there.
Table = list[list[tuple[int, Rope] | None]]


def spelled(rope: Rope) -> Iterator[str]:
    """The letters of a rope, without recursion."""
    waiting = [rope]
    while waiting:
        top = waiting.pop()
        if isinstance(top, str):
            yield from top
        else:
            waiting += [top[1], top[0]]


def _better(new: tuple[int, Rope], old: tuple[int, Rope] | None) -> bool:
    if old is None or new[0] != old[0]:
        return old is None or new[0] < old[0]
    if isinstance(new[1], str) and isinstance(old[1], str):
        return new[1] < old[1]
    return next((a < b for a, b in zip(spelled(new[1]), spelled(old[1]), strict=False) if a != b), False)


def joined(left: Table, right: Table) -> Table:
    """The table of two runs, one after the other."""
    out: Table = [[None] * 4 for _ in range(4)]
    for before in range(4):
        for middle, first in enumerate(left[before]):
            if first is not None:
                for after, second in enumerate(right[middle]):
                    if second is not None:
                        new = (first[0] + second[0], (first[1], second[1]) if first[1] and second[1] else first[1] or second[1])
                        if _better(new, out[before][after]):
                            out[before][after] = new
    return out


def insertions() -> Table:
    """Up to two inserted messages; more would come back to the same state."""
    out: Table = [[None] * 4 for _ in range(4)]
    for before in range(4):
        state = before
        for count in range(3):
            if _better((count * INSERT, "I" * count), out[before][state]):
                out[before][state] = (count * INSERT, "I" * count)
            state = NEXT[state]
    return out


def row_table(code: str) -> Table:
    """Insertions before a row, and then its own edit."""
    fault, role = divmod(ord(code) - ord("a"), 4)
    own: Table = [[None] * 4 for _ in range(4)]
    for state in range(4):
        own[state][state] = (DELETE, "D")
        if FAULTS[fault] in ("none", "truncated"):
            extra = LEFT_TRUNCATED if FAULTS[fault] == "truncated" else 0
            choices = [(NEXT[state], (RELABEL + extra, "R"))]
            kept = KEPT.get((state, ROLES[role : role + 1]))
            if kept is not None:
                choices.append((kept, (extra, "K")))
            for after, new in choices:
                if _better(new, own[state][after]):
                    own[state][after] = new
    return joined(insertions(), own)


def re_pair(texts: list[str]) -> tuple[list[list[int]], list[tuple[int, int]], list[str]]:
    """Each text as symbols, the pair that each rule's symbol stands for, and
    the characters that the first symbols stand for. Time and again the most
    frequent pair of neighbours becomes a symbol, until none occurs twice."""
    letters = sorted(set("".join(texts)))
    number = {c: i for i, c in enumerate(letters)}
    # A -1 behind each text keeps pairs within it.
    symbols = np.array([n for t in texts for n in [*map(number.__getitem__, t), -1]], np.int64)
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        pairs = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] << 32 | symbols[1:], -1)
        values, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(values) or counts.max() < 2:
            break
        pair = int(values[counts.argmax()])
        at = np.flatnonzero(pairs == pair)
        if pair >> 32 == pair & 0xFFFFFFFF:  # of overlapping pairs take every second
            new = np.append(True, np.diff(at) > 1)
            at = at[(np.arange(len(at)) - np.flatnonzero(new)[np.cumsum(new) - 1]) % 2 == 0]
        symbols[at] = len(letters) + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append((pair >> 32, pair & 0xFFFFFFFF))
    ends = np.flatnonzero(symbols == -1)
    return [s[:-1].tolist() for s in np.split(symbols, ends[:-1] + 1)] if texts else [], rules, letters


def cheapest_edits(texts: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of each conversation, given as its rows' characters."""
    symbols, rules, letters = re_pair(texts)
    tables = [row_table(c) for c in letters]
    for left, right in rules:
        tables.append(joined(tables[left], tables[right]))
    out, last = [], insertions()
    for text in symbols:
        # Only what starts with an empty conversation is needed from here on.
        so_far: Table = [[(0, ""), None, None, None], *[[None] * 4] * 3]
        for symbol in text:
            so_far = joined(so_far, tables[symbol])
        best = None
        for end in (START, ASSISTANT):
            new = joined(so_far, last)[START][end]
            if new is not None and _better(new, best):
                best = new
        out.append((best[0], "".join(spelled(best[1]))))
    return out


def _codes(first: Column) -> Column:
    """A row's character, and one more for each further copy of it."""
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 3)
        .when(~first, 2)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 1)
        .otherwise(0)
    )
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    role = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    letter = lambda fault: F.char(F.lit(ord("a")) + 4 * fault + role)
    return F.concat(letter(fault), F.repeat(letter(F.when(fault == 3, 3).otherwise(2)), (F.col("copies") - 1).cast("int")))


def ordered_messages(turns: DataFrame) -> DataFrame:
    """``conv_id, chunk, place, turn, role, text, copies``, stored: the distinct
    rows of each conversation by turn (null first), role and text. ``place``
    counts the rows before it in its chunk, a range of turn numbers, so that no
    task has to sort a whole conversation."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    distinct = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-(1 << 62)))
    order = Window.partitionBy("conv_id", "chunk").orderBy(F.asc_nulls_first("turn"), "role", "text")
    before = F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return written(distinct.withColumn("chunk", chunk).withColumn("place", F.coalesce(before, F.lit(0))))


def conversation_repairs(messages: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    chunks`` for each conversation of :func:`ordered_messages`.

    ``gaps`` counts missing turn numbers. A row has one fault at most: it is
    ``blank``, or a ``duplicate`` of an earlier row's role and text, or
    ``truncated``, without a mark at its end. ``illegal`` counts neighbours
    whose roles must not follow each other. ``audit`` has a letter for each of
    the cheapest edits: Keep, Rerole, Delete, Insert. Blank and repeated rows
    are always deleted; a truncated one that stays costs 1 more. ``chunks``
    says how many rows each chunk has.

    A null role is an unknown one and a null text is blank. Rows without a
    ``conv_id`` belong to no conversation and are left out. Rows of one turn
    are taken by role and text, and an empty table gives no rows.
    """
    keyed = messages.withColumn("said", F.sha2(F.concat_ws("\0", "role", "text"), 256))
    first = keyed.groupBy("conv_id", "said").agg(F.min(F.struct("chunk", "place")).alias("first"))
    coded = keyed.join(first, ["conv_id", "said"]).select(
        "conv_id", "chunk", "place", "turn", "copies", _codes(F.struct("chunk", "place") == F.col("first")).alias("codes")
    )
    text = lambda rows: F.array_join(F.transform(F.sort_array(rows), lambda r: r["codes"]), "")
    chunks = coded.groupBy("conv_id", "chunk").agg(
        text(F.collect_list(F.struct("place", "codes"))).alias("codes"),
        F.sum("copies").alias("rows"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("turns"),
    )
    whole = chunks.groupBy("conv_id").agg(
        text(F.collect_list(F.struct("chunk", "codes"))).alias("codes"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(F.struct("chunk", "rows"))).alias("chunks"),
    )
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["codes"].to_pylist()
            distinct = sorted(set(texts))
            known = {}
            for text, (cost, audit) in zip(distinct, cheapest_edits(distinct), strict=True):
                code = np.frombuffer(text.encode(), np.uint8) - ord("a")
                role, fault = code % 4, np.bincount(code // 4, minlength=4)
                fits = np.isin(role[:-1] * 4 + role[1:], [1, 6, 9])  # su, ua, au
                known[text] = (int(fault[3]), int(fault[2]), int(fault[1]), int((~fits).sum()), cost, audit)
            columns = list(zip(*[known[t] for t in texts], strict=True)) or [()] * 6
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.string())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["gaps"], *arrays, batch["chunks"]], ["conv_id", "gaps", *counts, "audit", "chunks"])

    schema = whole.select("conv_id", "gaps", *[F.lit(0).cast("long").alias(c) for c in counts], F.lit("").alias("audit"), "chunks").schema
    return whole.mapInArrow(repair, schema)


def repaired_messages(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, line, role, text``: the conversations after their edits, with
    lines counted from 0. One that nothing is left of has no rows."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                edits = np.frombuffer(batch["audit"][at].as_py().encode(), np.uint8)
                chunks = batch["chunks"][at].as_py()
                sizes = np.array([c["rows"] for c in chunks], np.int64)
                row = np.cumsum(edits != ord("I")) - 1
                chunk = np.searchsorted(np.cumsum(sizes), row, "right")
                stays = edits != ord("D")
                place = (row - (np.cumsum(sizes) - sizes)[np.minimum(chunk, len(sizes) - 1)])[stays]
                name, edit = np.array([c["chunk"] for c in chunks], np.int64)[np.minimum(chunk, len(sizes) - 1)][stays], edits[stays]
                # Roles alternate up to an assistant message at the end.
                role = np.where(np.arange(len(edit))[::-1] % 2, "user", "assistant")
                new = edit == ord("I")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(edit), batch["conv_id"][at].as_py()), batch["conv_id"].type),
                        pa.array(np.arange(len(edit))),
                        pa.array(name, mask=new),
                        pa.array(place, mask=new),
                        pa.array(role.tolist(), pa.string(), mask=edit == ord("K")),
                    ],
                    ["conv_id", "line", "chunk", "place", "new_role"],
                )

    kind = repairs.schema["conv_id"].dataType.simpleString()
    plan = repairs.select("conv_id", "audit", "chunks").mapInArrow(lines, f"conv_id {kind}, line long, chunk long, place long, new_role string")
    return plan.join(messages.select("conv_id", "chunk", "place", "role", "text"), ["conv_id", "chunk", "place"], "left").select(
        "conv_id", "line", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def transcript_digests(messages: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, joined by
    line breaks. ``messages`` has ``conv_id, line, role, text``. A digest needs
    its lines in order, so they pass through one task, a batch at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, hexes = [], []
            for conv_id, said in zip(batch["conv_id"].to_pylist(), batch["said"].to_pylist(), strict=True):
                if running is None or conv_id != current:
                    if running is not None:
                        ids.append(current)
                        hexes.append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256(said.encode())
                else:
                    running.update(b"\n" + said.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["conv_id"].type), pa.array(hexes, pa.string())], ["conv_id", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch["conv_id"].type), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    kind = messages.schema["conv_id"].dataType.simpleString()
    said = messages.select("conv_id", "line", F.concat_ws(":", "role", "text").alias("said"))
    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", "line")
    return ordered.select("conv_id", "said").mapInArrow(digest, f"conv_id {kind}, sha256 string")
