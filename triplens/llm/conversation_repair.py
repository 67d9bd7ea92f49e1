"""The cheapest repair that gives a conversation its proper structure.

A proper conversation is empty, or may open with a system turn and goes on in
pairs of a user's and an assistant's turn. Turns can be kept, given the other
role or deleted, and empty turns inserted, at the costs below. Parsing is CYK with
weights: a cell holds, for each nonterminal that derives a span of turns, the
least (cost, audit), where the audit lists the initials of the edits in order
and settles ties. The grammar is in Chomsky normal form; its nonterminals [p q]
say between which two states of a proper conversation the span stands, its rules
are [p q] -> [p r] [r q] and [p q] -> one edited turn, and each turn's cell is
closed under insertions before it. A span of these nonterminals can be parted
anywhere with the same result, so each is combined from its two halves only,
bottom-up by length: the work grows with the number of turns, not with its cube,
and blocks of a very long conversation are parsed by different tasks.

Turns stand in the order of ``turn``, nulls first; turns of equal number in an
order that depends on their role and text. Null roles and texts count as one
space. A role counts by its first letter s, u or a, and others, empty ones
included, can't be kept. Repeated rows are duplicates of the first one. Rows
without ``conv_id`` are left out, and a table without rows gives none.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.tables import written

SPACE = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; the last is for leaving a truncated turn in
START, SYSTEM, USER, ASSISTANT = range(4)  # what stands before a place in a proper conversation
STEPS = {"s": ((START, SYSTEM),), "u": ((START, USER), (SYSTEM, USER), (ASSISTANT, USER)), "a": ((USER, ASSISTANT),), "o": ()}
LEGAL = {"su", "ua", "au"}
BLOCK_BITS = 12  # a task parses up to 4096 turns of a conversation at once

Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of a span from those of its two parts."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s and ((p, q) not in out or (cost + more, audit + rest) < out[p, q]):
                out[p, q] = (cost + more, audit + rest)
    return out


def insertions() -> Cell:
    """The cheapest insertions that lead from one state to another, none included."""
    closed: Cell = {(p, p): (0, "") for p in range(4)}
    one = closed | {step: (INSERT, "I") for role in "ua" for step in STEPS[role]}
    while (longer := joined(closed, one)) != closed:
        closed = longer
    return closed


INSERTIONS = insertions()


def turn_cell(turn: str) -> Cell:
    """The cell of one turn: a role's initial, upper-case if truncated, or a digit if it has to go."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if not turn.isdigit():
        extra = TRUNCATED if turn.isupper() else 0
        cell |= {step: (RETYPE + extra, "R") for role in "ua" for step in STEPS[role]}
        cell |= {step: (extra, "K") for step in STEPS[turn.lower()]}
    return joined(INSERTIONS, cell)


@lru_cache(maxsize=1 << 15)
def short_span(turns: str) -> Cell:
    half = len(turns) // 2
    return joined(short_span(turns[:half]), short_span(turns[half:])) if half else turn_cell(turns)


def span_cell(turns: str) -> Cell:
    """The cell of a span of one or more turns."""
    if len(turns) <= 8:
        return short_span(turns)
    half = len(turns) // 2
    return joined(span_cell(turns[:half]), span_cell(turns[half:]))


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the best repair of a whole conversation."""
    whole = joined(cell, INSERTIONS)
    return min(whole[START, end] for end in (START, ASSISTANT) if (START, end) in whole)


def initials(turns: str) -> str:
    return turns.translate(str.maketrans("SUAO1234", "suaosuao"))


def edits(turns: str, audit: str) -> list[str]:
    """For each turn: u or a for each turn inserted before it, then K (keep), D (delete), U or A (its new role); insertions at the end follow the last."""
    kinds, state, out, now, at = initials(turns), START, [], "", 0
    for edit in audit:
        turn = "a" if state == USER else "u"
        if edit == "K":
            turn = kinds[at]
        if edit != "D":
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[turn]
        now += turn if edit == "I" else turn.upper() if edit == "R" else edit
        if edit != "I":
            out.append(now)
            now, at = "", at + 1
    out[-1] += now
    return out


@dataclass
class Repair:
    """``conversations``: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit); ``turns``: (conv_id, place, part, role, text), in order of place and part."""

    conversations: DataFrame
    turns: DataFrame


def numbered(conversations: DataFrame) -> DataFrame:
    """All turns with ``place``, which counts up in their order.

    The table is sorted in ranges, so a conversation of any length is spread over tasks.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = conversations.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "same"]
    rows = rows.withColumn("same", F.xxhash64("role", "text")).repartitionByRange(*order).sortWithinPartitions(*order)
    return written(rows.withColumn("place", F.monotonically_increasing_id()), "turns")


def with_faults(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, place, fault, turn_kind), the fault being the first of blank, duplicate and truncated that applies."""
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    rows = rows.select("conv_id", "turn", "place", "same", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("kind"), last.alias("last"))
    again = rows.groupBy("conv_id", "same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    rows = rows.join(again, ["conv_id", "same"], "left").withColumn("fault", fault)
    kind = F.when(F.col("fault") == "truncated", F.upper("kind")).when(F.col("fault").isNotNull(), F.translate("kind", "suao", "1234")).otherwise(F.col("kind"))
    return rows.select("conv_id", "turn", "place", "fault", kind.alias("kind"))


def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [json.dumps([[*k, *v] for k, v in span_cell(turns).items()]) for turns in batch["turns"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.string())], [*batch.schema.names, "cell"])


def parse_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the blocks of each conversation, and hand each block its turns' edits; the first one has the totals."""
    for batch in batches:
        out = []
        for conv_id, blocks in zip(batch["conv_id"].to_pylist(), batch["blocks"].to_pylist()):
            cells = [{(p, q): (cost, audit) for p, q, cost, audit in json.loads(b["cell"])} for b in blocks]
            while len(cells) > 1:
                cells = [joined(*pair) if len(pair) > 1 else pair[0] for pair in (cells[i : i + 2] for i in range(0, len(cells), 2))]
            cost, audit = cheapest(cells[0])
            turns = "".join(b["turns"] for b in blocks)
            kinds, plan, at = initials(turns), edits(turns, audit), 0
            totals = (cost, audit, sum(a + b not in LEGAL for a, b in zip(kinds, kinds[1:])))
            for b in blocks:
                out.append((conv_id, b["first"], plan[at : at + len(b["turns"])], *(totals if at == 0 else (None,) * 3)))
                at += len(b["turns"])
        yield pa.RecordBatch.from_pylist([dict(zip(PLAN.names, row)) for row in out], PLAN)


PLAN = pa.schema([("conv_id", pa.int64()), ("first", pa.int64()), ("edits", pa.list_(pa.string())), ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64())])


def repair(conversations: DataFrame) -> Repair:
    """Find the faults of each conversation (conv_id, turn, role, text) and mend its structure at the least cost."""
    rows = numbered(conversations.withColumn("conv_id", F.col("conv_id").cast("long")))
    marked = written(with_faults(rows), "faults")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    facts = marked.groupBy("conv_id").agg(gaps, *map(count, ("blank", "duplicate", "truncated")))
    kinds = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "kind"))), lambda x: x["kind"]), "")
    blocks = marked.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(F.min("place").alias("first"), kinds.alias("turns"))
    blocks = blocks.select("conv_id", "first", "turns").mapInArrow(parse_blocks, "conv_id long, first long, turns string, cell string")
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "turns", "cell"))).alias("blocks"))
    plan = written(whole.mapInArrow(parse_conversations, "conv_id long, first long, edits array<string>, cost long, audit string, illegal long"), "edits")
    totals = plan.where("cost is not null").select("conv_id", "illegal", "cost", "audit")
    edit = plan.select("first", F.posexplode("edits").alias("at", "edit")).select((F.col("first") + F.col("at")).alias("place"), "edit")
    return Repair(facts.join(totals, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), edited(rows.join(edit, "place")))


def edited(rows: DataFrame) -> DataFrame:
    """The turns that are left of (conv_id, place, role, text, edit), with the inserted ones."""
    turn = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    named = lambda letter: F.when(F.lower(letter) == "u", "user").otherwise("assistant")
    added = lambda pattern: F.transform(F.regexp_extract_all(F.regexp_extract("edit", pattern, 0), F.lit("[ua]"), F.lit(0)), lambda x: turn(named(x), F.lit("")))
    what = F.regexp_extract("edit", "[KDUA]", 0)
    own = F.filter(F.array(turn(F.when(what == "K", F.col("role")).otherwise(named(what)), F.col("text"))), lambda _: what != "D")
    turns = F.posexplode(F.concat(added("^[ua]*"), own, added("[ua]*$"))).alias("part", "turn")
    return rows.select("conv_id", "place", turns).select("conv_id", "place", "part", "turn.role", "turn.text")


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, joined by line feeds; texts stream by in order and are never gathered."""
    lines = turns.select("conv_id", "place", "part", F.concat_ws(":", "role", "text").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1].hexdigest() for r in rows], pa.string())], ["conv_id", "sha256"])
        now = None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if now and now[0] == conv_id:
                    now[1].update(b"\n")
                else:
                    done += [now] if now else []
                    now = (conv_id, hashlib.sha256())
                now[1].update(line.encode("utf-8", "surrogatepass"))
            yield result(done)
        if now:
            yield result([now])

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line").mapInArrow(run, "conv_id long, sha256 string")
