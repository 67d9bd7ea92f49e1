"""Packing of tokenized documents into fixed-length sequences with a steady mixture of sources.

Documents are dealt into parts of a few million tokens. Within a part, deficit
round robin orders them: in each round every source earns its target share of
one sequence, and hands over documents while its deficit covers them. What is
left over is carried on, from sequence to sequence and, as each part's totals
are known by then, from part to part. The resulting stream is cut every
``length`` tokens; a part's last tokens fill sequences whose lengths are powers
of two, so nothing is padded.

Every token of every document lies in exactly one piece. Null text counts as
empty (its closing token remains); a null source is a source of its own. Where
a document is given several times, its repetitions come after all first ones of
its source and part.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.llm.chunks import text_bytes
from triplens.llm.tables import slices, written
from triplens.llm.word_tokens import tokenizer
from triplens.llm.words import utf8

PART_BYTES = 8 << 20
NEAR = 256  # parts whose running sums one task forms; the sums of earlier blocks of parts are added
SCHEMA = ("doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def tokenized(docs: DataFrame, path: str | None, end: int, parts: int) -> DataFrame:
    """(part, doc_id, source, tokens, ids) with ids as little-endian numbers of two bytes, or four for large vocabularies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        kind = "<u2" if len(words.ends) <= 1 << 16 else "<u4"
        for batch in slices(batches, "text"):
            ids, counts = words.encode(utf8(batch["text"]), end)
            offsets = np.append(0, np.cumsum(counts)) * np.dtype(kind).itemsize
            body = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype(kind))])
            yield pa.RecordBatch.from_arrays([batch["part"], batch["doc_id"], batch["source"], pa.array(counts), body], ["part", "doc_id", "source", "tokens", "ids"])

    rows = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"), F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "part long, doc_id long, source string, tokens long, ids binary")


def with_earlier(sums: DataFrame, name: str, *by: str) -> DataFrame:
    """``sums`` with the tokens of all earlier parts as column ``name``, for each value of ``by`` on its own."""
    block = F.floor(F.col("part") / NEAR)
    sums = sums.withColumn("block", block)
    before = lambda order, *keys: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = sums.groupBy("block", *by).agg(F.sum("tokens").alias("of_block"))
    blocks = blocks.select(F.col("block").alias("in_block"), *(F.col(c).alias(f"in_{c}") for c in by), F.coalesce(F.sum("of_block").over(before("block", *by)), F.lit(0)).alias("of_blocks"))
    same = F.col("block") == F.col("in_block")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"in_{c}"))
    within = F.coalesce(F.sum("tokens").over(before("part", "block", *by)), F.lit(0))
    return sums.withColumn("within", within).join(blocks, same).withColumn(name, F.col("within") + F.col("of_blocks")).drop("block", "within", *blocks.columns)


def deficits(rows: DataFrame, shares: dict[str, float] | None) -> DataFrame:
    """(of, name, share, deficit): what each source (name) is owed when its part (of) begins."""
    sums = rows.groupBy("part", "source").agg(F.sum("tokens").alias("tokens"))
    if shares is None:
        totals = sums.groupBy(F.col("source").alias("name")).agg(F.sum("tokens").alias("share"))
        sums = sums.join(totals, F.col("source").eqNullSafe(F.col("name")), "left")
        whole = rows.agg(F.sum("tokens")).first()[0] or 1
    else:
        pairs = [x for pair in shares.items() for x in map(F.lit, pair)]
        sums = sums.withColumn("share", F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)))
        whole = sum(shares.values()) or 1.0
    parts = sums.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    share = F.col("share") / whole
    return (with_earlier(sums, "own", "source").join(with_earlier(parts, "before").select("part", "before"), "part")
            .select(F.col("part").alias("of"), F.col("source").alias("name"), share.alias("share"), (share * F.col("before") - F.col("own")).alias("deficit")))


def in_turn(source: np.ndarray, tokens: np.ndarray, share: np.ndarray, deficit: np.ndarray, length: int) -> list[int]:
    """The documents' order by deficit round robin; ``share`` and ``deficit`` are by source number."""
    queues = [deque() for _ in share]
    for i, s in enumerate(source):
        queues[s].append(i)
    deficit, order = deficit.tolist(), []
    active = [s for s in range(len(share)) if queues[s]]
    while active:
        total = sum(share[s] for s in active)
        earned = {s: length * (share[s] / total if total > 0 else 1 / len(active)) for s in active}
        # Rounds in which nobody could hand over a document are skipped at once.
        rounds = max(1, min(int(-(-(tokens[queues[s][0]] - deficit[s]) // earned[s])) if earned[s] > 0 else 1 << 60 for s in active))
        ended = False
        for s in active:
            deficit[s] += earned[s] * rounds
            queue = queues[s]
            while queue and tokens[queue[0]] <= deficit[s]:
                deficit[s] -= tokens[queue[0]]
                order.append(queue.popleft())
            ended |= not queue
        if ended:
            active = [s for s in active if queues[s]]
    return order


def repetitions(table: pa.Table) -> np.ndarray:
    """How many equal documents stand before each in a sorted part, so that further epochs can follow the first."""
    keys = list(zip(table["doc_id"].to_pylist(), table["ids"].to_pylist()))
    out = np.zeros(len(keys), np.int64)
    for i in range(1, len(keys)):
        if keys[i] == keys[i - 1]:
            out[i] = out[i - 1] + 1
    return out


def cuts(total: int, length: int) -> np.ndarray:
    """Where sequences start: every ``length`` tokens, then by falling powers of two; ends with ``total``."""
    whole = total // length * length
    rest = [1 << b for b in range(length.bit_length(), -1, -1) if (total - whole) >> b & 1]
    return np.concatenate([np.arange(0, whole + 1, length), whole + np.cumsum(np.array(rest, np.int64))]).astype(np.int64)


def pack(docs: DataFrame, length: int = 2048, end: int = 1, tokenizer_path: str | None = None, shares: dict[str, float] | None = None) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``shares`` are the sources' target proportions of tokens; by default those
    of the documents themselves. ``end`` closes each document.
    """
    parts = text_bytes(docs, "text") // PART_BYTES + 1
    rows = written(tokenized(docs, tokenizer_path, end, parts), "tokens")

    def fill(table: pa.Table, owed: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        table = table.take(pa.array(np.argsort(repetitions(table), kind="stable")))
        names = {name: i for i, name in enumerate(owed["name"].to_pylist())}
        source = np.array([names[x] for x in table["source"].to_pylist()])
        tokens = table["tokens"].to_numpy()
        order = np.array(in_turn(source, tokens.tolist(), owed["share"].to_numpy(), owed["deficit"].to_numpy(), length))
        begins = np.append(0, np.cumsum(tokens[order]))
        sequences = cuts(int(begins[-1]), length)
        starts = np.union1d(begins[:-1], sequences[:-1])
        ends = np.append(starts[1:], begins[-1])
        doc, sequence = np.searchsorted(begins, starts, "right") - 1, np.searchsorted(sequences, starts, "right") - 1
        bodies = table["ids"].to_pylist()
        size = len(bodies[0]) // int(tokens[0])
        within = starts - begins[doc]
        crc = [zlib.crc32(np.frombuffer(bodies[d], f"<u{size}", n, a * size).astype("<u4").tobytes()) for d, a, n in zip(order[doc].tolist(), within.tolist(), (ends - starts).tolist())]
        chosen = table.select(["doc_id", "source"]).take(pa.array(order[doc]))
        return pa.table({
            "doc_id": chosen["doc_id"], "source": chosen["source"], "start": within, "length": ends - starts, "ids_crc32": pa.array(crc, pa.int64()),
            "doc_tokens": tokens[order[doc]], "sequence_id": (np.int64(part) << 32) + sequence, "offset": starts - sequences[sequence]})

    return rows.groupBy("part").cogroup(deficits(rows, shares).groupBy("of")).applyInArrow(fill, SCHEMA)
