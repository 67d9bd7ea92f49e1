"""Groups of near-duplicate documents by ProbMinHash.

A document is its set of runs of five words, weighted by how often they occur
(1 + log count). Every run sends arrivals of a Poisson process with its weight
as rate, each to a random register, and a register keeps the run that arrives
first; a run stops once its next arrival comes after all registers' present
ones. Two registers agree with the probability Jaccard similarity of the
documents. Bands of registers propose candidates, whose exact Jaccard
similarity of five-word runs decides (0.8 or more links them).

Equal texts are one node from the start. In a band's bucket, every node is
compared with two leaders, not with every other: groups of thousands cost a row
per node. Only nodes that are then still apart from their bucket's leader are
compared with all others in it, in blocks where a bucket is large. Groups are the components of all links.

Texts of fewer than five words are one run; texts without words are alone, as
are rows without an id. Rows that share id and text count as one document; rows
that share only the id are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.components import components
from triplens.llm.tables import slices, written
from triplens.llm.words import FACTOR, Words, grams, mix, utf8

RUN = 5
BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
BLOCK = 128
SKETCH = "id long, text_key long, node long, size long, bands array<long>, bits array<long>, runs binary"


def first_arrivals(doc: np.ndarray, runs: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` documents, the run that arrives first at each register (0: none)."""
    times = np.full(count * REGISTERS, np.inf)
    winners = np.zeros(count * REGISTERS, np.uint64)
    now, turn = np.zeros(len(runs)), 0
    while len(runs):
        turn += 1
        draw = mix(runs + np.uint64(turn * int(FACTOR) % 2**64))
        now = now - np.log(((draw >> np.uint64(12)) + np.uint64(1)).astype(np.float64) / 2.0**52) / weights
        at = doc * REGISTERS + (mix(draw ^ FACTOR) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(times, at, now)
        won = times[at] == now
        winners[at[won]] = runs[won]
        active = now < times.reshape(count, REGISTERS).max(axis=1)[doc]
        doc, runs, weights, now = doc[active], runs[active], weights[active], now[active]
    return winners.reshape(count, REGISTERS)


def distinct_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and count of each distinct run, in the order of documents and hashes."""
    hashes = words.hashes()
    at = words.whole(RUN)
    runs, doc = grams(hashes, RUN)[at], words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < RUN))
    if len(short):
        whole = [grams(hashes[words.first[d] : words.first[d + 1]], int(words.counts[d]), 0xC2B2AE3D27D4EB4F)[0] for d in short]
        runs, doc = np.append(runs, np.array(whole, np.uint64)), np.append(doc, short)
    order = np.lexsort((runs, doc))
    runs, doc = runs[order], doc[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    return doc[at], runs[at], np.diff(np.append(at, len(runs)))


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 2 << 20):
        words = Words(utf8(batch["text"]))
        n = len(batch)
        doc, runs, counts = distinct_runs(words)
        registers = first_arrivals(doc, runs, 1 + np.log(counts), n)
        bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64) * FACTOR, (n, 1))
        for i in range(ROWS):
            bands = mix((bands ^ registers[:, i::ROWS]) * FACTOR)
        bits = np.zeros((n, 192), np.uint8)
        bits[:, :REGISTERS] = mix(registers.copy()) & np.uint64(1)
        bits = np.packbits(bits, axis=1).view("<i8")
        # The whole sequence of words names a node; a sum over places mixed with the words makes order count.
        place = np.arange(len(words.text)) - words.first[words.text]
        each = mix(words.hashes() ^ mix((place.astype(np.uint64) + np.uint64(1)) * FACTOR))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each, dtype=np.uint64)])
        node = mix(sums[words.first[1:]] - sums[words.first[:-1]] + words.counts.astype(np.uint64)).view(np.int64)
        sizes = np.bincount(doc, minlength=n)
        body = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((np.append(0, np.cumsum(sizes)) * 4).astype(np.int32)), pa.py_buffer((runs >> np.uint64(32)).astype("<u4"))])
        lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]), pa.array(np.ascontiguousarray(x).view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["text_key"], pa.array(node), pa.array(sizes), lists(bands), lists(bits), body], ["id", "text_key", "node", "size", "bands", "bits", "runs"])


def similar(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Of the pairs (a, b), those whose runs have a Jaccard similarity of at least ``least``."""
    sets = lambda name: sketches.select(F.col("node").alias(name), F.col("runs").alias(f"{name}_runs"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["a_runs"], batch["b_runs"]):
                x, y = (np.frombuffer(v.as_buffer(), "<u4") for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= least * (len(both) - shared) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(sets("a"), "a").join(sets("b"), "b").select("a", "b", "a_runs", "b_runs").mapInArrow(verify, "a long, b long")


def resembling(ours: list[np.ndarray], theirs: list[np.ndarray], least: float) -> np.ndarray:
    """Which of our sets of runs and theirs have a Jaccard similarity of at least ``least``."""
    sides = [(np.concatenate(x), np.repeat(np.arange(len(x)), [len(v) for v in x])) for x in (ours, theirs)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    shared = np.zeros((len(ours), len(theirs)), np.float32)
    for at in range(0, len(common), 4096):
        part, held = common[at : at + 4096], []
        for (runs, row), count in zip(sides, shared.shape):
            place = np.minimum(np.searchsorted(part, runs), len(part) - 1)
            hit = part[place] == runs
            held.append(np.zeros((count, len(part)), np.float32))
            held[-1][row[hit], place[hit]] = 1
        shared += held[0] @ held[1].T
    sizes = [np.array([len(v) for v in x]) for x in (ours, theirs)]
    return shared >= least * (sizes[0][:, None] + sizes[1] - shared) - 1e-3


def in_blocks(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between large buckets' strays and other groups, one per stray, group and block.

    Blocks of strays meet blocks of members inside tasks, so that no row is made for a pair.
    """
    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    own = lambda count: F.pmod(F.xxhash64("node"), blocks(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    rows = members.join(sets.select(F.col("node").alias("of"), "runs"), F.col("node") == F.col("of")).drop("of")
    strays = rows.where("stray").select("bucket", own("strays").alias("x"), every("members").alias("y"), "node", "group", "runs")
    others = rows.select("bucket", every("strays").alias("x"), own("members").alias("y"), "node", "group", "runs").toDF("in", "of_x", "of_y", "node", "group", "runs")

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        a = b = np.empty(0, np.int64)
        if len(ours) and len(theirs):
            runs = [[np.frombuffer(r, "<u4") for r in x["runs"].to_pylist()] for x in (ours, theirs)]
            groups = theirs["group"].to_numpy()
            i, j = np.nonzero(resembling(*runs, least) & (ours["group"].to_numpy()[:, None] != groups))
            one = np.unique(np.stack([i, groups[j]]), axis=1, return_index=True)[1] if len(i) else i
            a, b = ours["node"].to_numpy()[i[one]], theirs["node"].to_numpy()[j[one]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return strays.groupBy("bucket", "x", "y").cogroup(others.groupBy("in", "of_x", "of_y")).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, group_id, kept, text_key) per document: the smallest id of its group, and whether it is that document.

    ``text_key`` is the text's ``xxhash64``, which tells documents with one id apart.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    rows = written(rows.mapInArrow(sketched, SKETCH), "sketches")
    # Unlike registers differ in half of their bits. This leaves out pairs far below the limit only.
    apart = int((1 - least) / 2 * REGISTERS + 5 * (REGISTERS * (1 - least) / 2) ** 0.5)

    def alike(x: str, y: str):
        differ = sum(F.bit_count(F.col(f"{x}.bits")[i].bitwiseXOR(F.col(f"{y}.bits")[i])) for i in range(3))
        sizes = [F.col(f"{v}.size") for v in (x, y)]
        return (differ <= apart) & (F.least(*sizes) >= F.greatest(*sizes) * least)

    linking = rows.where("size > 0 and id is not null")
    members = linking.select("node", "bands").dropDuplicates(["node"]).select(F.explode("bands").alias("bucket"), "node")
    buckets = members.groupBy(F.col("bucket").alias("of")).agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    members = written(members.join(buckets, F.col("bucket") == F.col("of")).drop("of"), "members")
    needed = members.select(F.col("node").alias("of")).distinct()
    sets = written(linking.join(needed, F.col("node") == F.col("of"), "left_semi").select("node", "size", "bits", "runs").dropDuplicates(["node"]), "sets")
    about = lambda name: sets.select(F.struct("node", "size", "bits").alias(name))

    stars = members.select("node", F.explode(F.array("first", "last")).alias("leader")).where("node <> leader")
    stars = stars.select(F.least("node", "leader").alias("x"), F.greatest("node", "leader").alias("y")).distinct()
    stars = stars.join(about("a"), F.col("x") == F.col("a.node")).join(about("b"), F.col("y") == F.col("b.node")).where(alike("a", "b"))
    links = written(similar(stars.select("x", "y").toDF("a", "b"), sets, least), "links")
    groups = components(links)

    named = members.select("bucket", "node", "first").join(groups.toDF("of", "component"), F.col("node") == F.col("of"), "left").drop("of")
    named = named.select("bucket", "node", (F.col("node") == F.col("first")).alias("leads"), F.coalesce("component", "node").alias("group"))
    leads = named.where("leads").select(F.col("bucket").alias("of"), F.col("group").alias("lead"))
    mixed = named.join(leads, F.col("bucket") == F.col("of")).withColumn("stray", F.col("group") != F.col("lead"))
    counts = mixed.groupBy(F.col("bucket").alias("of")).agg(F.count("*").alias("members"), F.count_if("stray").alias("strays")).where("strays > 0")
    mixed = written(mixed.drop("of").join(counts, F.col("bucket") == F.col("of")).drop("of", "leads", "lead"), "mixed")
    few = mixed.where(F.col("members") <= BLOCK).join(about("m"), F.col("node") == F.col("m.node"))
    strays = few.where("stray").select(F.col("bucket").alias("of"), F.col("m").alias("s"), F.col("group").alias("own"))
    rest = few.join(strays, (F.col("of") == F.col("bucket")) & (F.col("own") != F.col("group")) & alike("m", "s"))
    rest = rest.select(F.least("m.node", "s.node").alias("a"), F.greatest("m.node", "s.node").alias("b")).distinct()
    more = written(similar(rest, sets, least).union(in_blocks(mixed.where(F.col("members") > BLOCK), sets, least)), "links")
    if not more.isEmpty():
        groups = components(links.union(more))

    found = rows.select("id", "text_key", "node", "size").join(groups.toDF("of", "component"), F.col("node") == F.col("of"), "left")
    alone = F.when((F.col("size") == 0) | F.col("id").isNull(), F.struct(F.lit(1).alias("kind"), F.col("id").alias("key"))).otherwise(F.struct(F.lit(0).alias("kind"), F.coalesce("component", "node").alias("key")))
    found = found.select("id", "text_key", alone.alias("group"))
    names = found.groupBy("group").agg(F.min(F.struct("id", "text_key")).alias("first"))
    kept = (F.col("group.kind") == 1) | (F.struct("id", "text_key") == F.col("first"))
    return found.join(names, "group").select(F.col("id").alias("doc_id"), F.col("first.id").alias("group_id"), kept.alias("kept"), "text_key")


def one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, one row of its document with the smallest id."""
    found = written(near_duplicates(docs, least), "groups")
    same = lambda keys: docs["doc_id"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["text_key"])
    gone = found.where("not kept").select("doc_id", "text_key")
    again = found.where("kept and doc_id is not null").groupBy("doc_id", "text_key").count().where("count > 1").drop("count")
    once = docs.join(again, same(again), "left_semi").dropDuplicates(["doc_id", "text"])
    out = gone.union(again)
    return docs.join(out, same(out), "left_anti").union(once)
