"""Repair of conversations to the form ``(s?(ua)+)?``: an optional system turn, then user and assistant in turns.

The cheapest edits come from aligning a conversation's turns with every string
of that form (Wagner-Fischer). Strings of all lengths end alike, so one matrix
of suffixes serves them all; a cheap repair gives the first cost to beat, and
cells that can't beat it are left out (Ukkonen). Of the alignments that cost
the same, the one whose edits read first in ASCII order is taken.

Only one letter for each turn enters the alignment. The texts join the edits
afterwards, so a long conversation is never in one place as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm import text as texts

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; to keep a turn costs nothing
GONE = "-"  # code of a turn that must be deleted
BLOCK = 64  # turns that are aligned at once

# What a repaired conversation holds so far: nothing, a system turn, whole pairs, or half a pair at its end.
EMPTY, SYSTEM, PAIRS, HALF = range(4)

Way = tuple[int, str]  # cost and edits


def _least(code: str) -> int:
    """What a turn costs at least."""
    return DELETE if code == GONE else TRUNCATED if code.isupper() else 0


def _simple_cost(codes: str, begins: str, ends: str) -> int:
    """Cost of a repair that never looks ahead: a missing turn is inserted wherever the roles don't alternate."""
    cost, wanted, turns = 0, begins, 0
    for code in codes:
        cost += _least(code)
        if code != GONE:
            if code.lower() != wanted:
                cost += INSERT if code.lower() in "ua" else REROLE
            last = code.lower() if code.lower() in "ua" else wanted
            wanted, turns = "ua"[last == "u"], turns + 1
    while not turns or wanted == ends:
        cost, wanted, turns = cost + INSERT, "ua"[wanted == "u"], turns + 1
    return cost


def _suffixes(codes: str, ends: str, most: int) -> list[dict[int, int]]:
    """Costs of aligning the turns from each place on with the last j roles of an alternating string.

    ``most`` bounds the cost of a whole alignment. Cells from which that can't
    be met, whatever the turns before them cost at least, are missing.
    """
    room = most - sum(map(_least, codes))
    rows = [{j: INSERT * j for j in range(room // INSERT + 1)}]
    for code in reversed(codes):
        room += _least(code)
        below, here = rows[-1], {}
        kept, role = _least(code), code.lower()
        j, top, left = min(below), max(below) + 1, most + 1
        while j <= top or left <= room:
            cost = min(below.get(j, most) + DELETE, left + INSERT)
            if j and code != GONE:
                wanted = ends if j % 2 else "ua"[ends == "u"]
                cost = min(cost, below.get(j - 1, most + 1) + kept + REROLE * (role != wanted))
            left = cost if cost <= room else most + 1
            if cost <= room:
                here[j] = cost
            j += 1
        rows.append(here)
    return rows[::-1]


def _first_edits(codes: str, rows: list[dict[int, int]], ends: str, i: int, j: int) -> str:
    """The edits that read first among the cheapest ones from cell (i, j) on."""
    edits = []
    while i < len(codes) or j:
        cost, code = rows[i][j], codes[i] if i < len(codes) else GONE
        if i < len(codes) and rows[i + 1].get(j) == cost - DELETE:
            edits.append("D")
            i += 1
        elif j and rows[i].get(j - 1) == cost - INSERT:
            edits.append("I")
            j -= 1
        else:
            edits.append("K" if code.lower() == (ends if j % 2 else "ua"[ends == "u"]) else "R")
            i, j = i + 1, j - 1
    return "".join(edits)


def _ways(codes: str, state: int) -> Iterator[tuple[int, Way]]:
    """Cheapest edits of a block of turns that lead from ``state`` to each state."""
    size = len(codes)
    yield state, (DELETE * size, "D" * size)
    # A system turn can only be kept, and only after nothing but deleted turns.
    systems = [i for i, code in enumerate(codes) if code in "sS"] if state == EMPTY else []
    if systems:
        alone = [(DELETE * (size - 1) + _least(codes[i]), "D" * i + "K" + "D" * (size - i - 1)) for i in systems]
        yield SYSTEM, min(alone)
    begins = "a" if state == HALF else "u"
    for ends, following in (("a", PAIRS), ("u", HALF)):
        rows = _suffixes(codes, ends, _simple_cost(codes, begins, ends))
        odd = begins == ends
        found = [(cost, 0, j, "") for j, cost in rows[0].items() if j and j % 2 == odd]
        for i in systems:
            before = DELETE * i + _least(codes[i])
            found += [(before + cost, i + 1, j, "D" * i + "K") for j, cost in rows[i + 1].items() if j and j % 2 == odd]
        best = min(found)[0]
        yield following, (best, min(b + _first_edits(codes, rows, ends, i, j) for c, i, j, b in found if c == best))


@lru_cache(100_000)
def cheapest_edits(codes: str) -> str:
    """The cheapest edits of a conversation: K (keep), R (rerole), D (delete) and I (insert).

    ``codes`` has a letter for each turn: the initial of its role (s, u, a or
    x for others), upper-case for a truncated text, or ``GONE``. Long
    conversations are aligned in blocks; of all ways to the same state after a
    block only the best goes on, so the work grows in proportion to the turns.
    """
    best: dict[int, Way] = {EMPTY: (0, "")}
    for start in range(0, len(codes), BLOCK):
        reached: dict[int, Way] = {}
        for state, (cost, edits) in best.items():
            for following, (more, further) in _ways(codes[start : start + BLOCK], state):
                way = (cost + more, edits + further)
                reached[following] = min(way, reached.get(following, way))
        best = reached
    return min(best[state] for state in (EMPTY, PAIRS) if state in best)[1]


# What the alignment needs of each turn, and what it makes of them.
_TURNS = "conv_id long, turn long, fault string, illegal boolean, missing long, content string"
_EDITS = f"{_TURNS}, place long, edit string, cost long, new_role string"


def _edits(turns: pa.RecordBatch, types: pa.Schema) -> pa.RecordBatch:
    """The edits of whole conversations that follow each other."""
    starts = np.flatnonzero(turns["first"].to_numpy(zero_copy_only=False))
    codes = "".join(turns["code"].to_pylist())
    ends = [*starts[1:].tolist(), len(codes)]
    audits = [cheapest_edits(codes[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)]
    edits = np.frombuffer("".join(audits).encode(), "S1")
    sizes = np.array([len(a) for a in audits], np.int64)
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
    inserted = edits == b"I"
    source = np.cumsum(~inserted) - 1
    # Repaired conversations end with the assistant, so roles follow from the number of turns still to come.
    stays = np.cumsum(edits != b"D")
    to_come = np.repeat(stays[np.cumsum(sizes) - 1], sizes) - stays
    changed = inserted | (edits == b"R")
    truncated = np.array([c.isupper() for c in codes], bool)[source] & ~inserted & (edits != b"D")
    costs = REROLE * (edits == b"R") + DELETE * (edits == b"D") + INSERT * inserted + TRUNCATED * truncated
    made = {
        "conv_id": turns["conv_id"].take(pa.array(np.repeat(starts, sizes))),
        "place": pa.array(np.arange(len(edits)) - begins),
        "edit": pa.array(edits.astype(str)),
        "cost": pa.array(costs.astype(np.int64)),
        "new_role": pa.array(np.where(to_come % 2, "user", "assistant"), mask=~changed),
    }
    rows = pa.array(source, mask=inserted)
    return pa.RecordBatch.from_arrays([made.get(c) or turns[c].take(rows) for c in types.names], schema=types)


def _edit(batches: Iterator[pa.RecordBatch], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Edits of the turns of a partition; the last conversation of a batch may go on in the next."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["first"].to_numpy(zero_copy_only=False))
        if len(starts):
            if held or starts[-1]:
                yield _edits(pa.concat_batches([*held, batch.slice(0, starts[-1])]), types)
            held = []
            batch = batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield _edits(pa.concat_batches(held), types)


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation at the lowest cost, in order.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns are taken by their number, nulls first, then by role and text (its
    first 32 characters, then a digest). A turn
    has at most one ``fault``: blank, duplicate (of an earlier turn's role and
    text) or truncated (no final ``.``, ``!`` or ``?``). Blank and duplicate
    turns are deleted.

    Returns a row for each edit: conv_id, place (from 0), edit (K keep, R
    rerole, D delete, I insert), cost, turn, role and text after the edit (those
    of the deleted turn for D), fault, ``illegal`` (the roles of this turn and
    the one before don't follow each other) and ``missing`` (turn numbers
    skipped before this turn). The repaired conversation is what isn't deleted.
    Null roles and texts count as empty; turns without a conv_id are one
    conversation.
    """
    texts.prepare(turns.sparkSession)
    space = F.lit(" \t\n\x0b\f\r")
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    turns = turns.select("conv_id", "turn", role, text)
    content = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    end = F.substring(F.rtrim("text", space), -1, 1)
    begin = F.struct("role", F.left("text", F.lit(32)))
    narrow = turns.select("conv_id", "turn", begin.alias("begin"), end.alias("end"), content.alias("content"))
    narrow = narrow.withColumn("initial", F.substring("begin.role", 1, 1))
    # Copies are numbered, so that the first one stands before the others.
    order = (F.asc_nulls_first("turn"), "begin", "content", "copy")
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "content").orderBy(F.asc_nulls_first("turn"))
    pair = F.concat(F.lag("initial").over(in_order), "initial")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    fault = (
        F.when(F.col("end") == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated")
    )
    # One exchange serves both windows: equal turns of a conversation are in one partition with it.
    coded = narrow.repartition("conv_id").withColumn("copy", F.row_number().over(same)).select(
        "conv_id", "turn", "content", fault.alias("fault"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.greatest(F.col("turn") - F.lag("turn").over(in_order) - 1, F.lit(0)).alias("missing"),
        (F.row_number().over(in_order) == 1).alias("first"), letter.alias("letter"), "begin", "copy",
    )
    code = F.when(F.col("fault") == "truncated", F.upper("letter")).when(F.col("fault").isNotNull(), GONE)
    coded = coded.withColumn("code", F.coalesce(code, "letter"))
    coded = coded.sortWithinPartitions("conv_id", *order)
    types = texts.arrow_schema(_EDITS)
    edits = coded.mapInArrow(lambda batches: _edit(batches, types), _EDITS)
    contents = turns.select(content.alias("content"), "role", "text").dropDuplicates(["content"])
    # Inserted turns have no content; keys of their own keep them from meeting in one task.
    own = F.concat(F.lit("+"), F.xxhash64("conv_id", "place").cast("string"))
    return edits.withColumn("content", F.coalesce("content", own)).join(contents, "content", "left").select(
        "conv_id", "place", "edit", "cost", "turn",
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        "fault", F.coalesce("illegal", F.lit(False)).alias("illegal"), F.coalesce("missing", F.lit(0)).alias("missing"),
    )


def conversations(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``'s edits.

    Returns conv_id, gaps (turn numbers that are missing), the numbers of
    blank, duplicate and truncated turns and of illegal pairs, cost, audit (the
    edits' letters) and transcript: the repaired turns as lines ``role:text``.
    """
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    every = F.array_sort(F.collect_list(F.struct("place", "edit", line.alias("line"))))
    found = edits.groupBy("conv_id").agg(
        F.sum("missing").alias("gaps"), *map(count, ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"), every.alias("every"),
    )
    joined = lambda column, by: F.array_join(F.col("every")[column], by)
    return found.withColumns({"audit": joined("edit", ""), "transcript": joined("line", "\n")}).drop("every")
