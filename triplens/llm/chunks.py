"""Texts dealt into chunks of a few megabytes, which ask shared questions about keys.

Finding what repeats across a corpus needs every text twice or more: to offer
its keys, and to act on the answers. ``deal`` shuffles the texts once into
chunks; a later use of the same frame reads the same shuffle. A chunk sends
its distinct keys as packed arrays, one row for each bucket of keys, and gets
its answers back by chunk number. Whatever a key's frequency, a chunk names it
once, so no key can fill a bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKET = "bucket long, chunk long, keys binary, extra binary"
PACKET_ARROW = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("extra", pa.binary())])
LAST = np.iinfo(np.int64).max


def text_bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def deal(docs: DataFrame, id_col: str, text_col: str, total: int, chunk_bytes: int) -> DataFrame:
    """(chunk, id, text) with about ``chunk_bytes`` of text in a chunk.

    Chunks depend on id and text, so a retried task deals the same rows alike
    and many rows with one id (or none) still spread.
    """
    count = total // chunk_bytes + 1
    return docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(count)).alias("chunk"),
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def in_order(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A chunk's rows by id, nulls last, and the ids with null as the largest number."""
    table = table.take(pc.sort_indices(table, [("id", "ascending"), ("text", "ascending")]))
    return table, table["id"].fill_null(LAST).to_numpy()


def packets(chunk: int, buckets: np.ndarray, keys: np.ndarray, extra: np.ndarray | None = None) -> pa.Table:
    """One row for each bucket, with the keys (and what goes with them) in their present order."""
    order = np.argsort(buckets, kind="stable")
    buckets, keys = buckets[order], keys[order]
    cuts = np.concatenate([[0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, [len(buckets)]]) if len(keys) else [0]
    spans = list(zip(cuts[:-1], cuts[1:]))
    extra = None if extra is None else extra[order]
    return pa.table([
        pa.array([int(buckets[a]) for a, _ in spans], pa.int64()), pa.array([chunk] * len(spans), pa.int64()),
        pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
        pa.array([b"" if extra is None else extra[a:b].tobytes() for a, b in spans], pa.binary())], schema=PACKET_ARROW)


def unpacked(table: pa.Table, kind: str = "<u8", extra: str | None = None):
    """Keys, the chunk of each, and what goes with them."""
    parts = [np.frombuffer(x, kind) for x in table["keys"].to_pylist()]
    keys = np.concatenate([np.empty(0, kind), *parts])
    chunk = np.repeat(table["chunk"].to_numpy(), [len(x) for x in parts]) if parts else np.empty(0, np.int64)
    if extra is None:
        return keys, chunk
    return keys, chunk, np.concatenate([np.empty(0, extra), *(np.frombuffer(x, extra) for x in table["extra"].to_pylist())])


def keys_elsewhere(table: pa.Table) -> pa.Table:
    """Of one bucket: each chunk's keys that another chunk has as well."""
    keys, chunk = unpacked(table)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared = np.zeros(len(keys), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return answers(chunk[shared], keys[shared])


def answers(chunk: np.ndarray, keys: np.ndarray, extra: np.ndarray | None = None) -> pa.Table:
    """Packed rows addressed to chunks."""
    out = packets(0, chunk, keys, extra)
    return pa.table([out["bucket"], out["bucket"], out["keys"], out["extra"]], schema=PACKET_ARROW)


def ask(rows: DataFrame, question, answer) -> DataFrame:
    """Ask for each chunk, answer for each bucket; the answers carry the chunk's number."""
    return rows.groupBy("chunk").applyInArrow(question, PACKET).groupBy("bucket").applyInArrow(answer, PACKET)


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values
