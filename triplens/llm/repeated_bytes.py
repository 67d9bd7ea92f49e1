"""Removal of byte strings that also occur in a document with a smaller id.

A byte goes when a string of ``length`` (50) bytes that covers it also starts
in a document with a smaller id; strings are judged on the input, and never
cross documents.

All copies of a string must meet in one task to be compared. The smallest hash
among a string's ``GRAM``-byte pieces is the same in every copy, so it deals
them: neighbouring strings with one smallest hash travel as one stretch of
text. Stretches whose hash occurs nowhere else can't hold a repeat and stay at
home. Each task builds a suffix array over its stretches by a difference cover
(``suffixes``) and compares the prefixes of adjacent suffixes; strings found
equal go wherever their document's id isn't the smallest.

Null text counts as empty. Documents without an id count as coming after all
others, and rows that share an id don't remove each other's text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from triplens.llm import chunks
from triplens.llm.repeated_passages import repeats
from triplens.llm.suffixes import suffix_order
from triplens.llm.words import FACTOR, eights, mix, span_hashes, utf8

GRAM = 20
MOST = 32  # strings in a stretch: one bit each in an answer
CHUNK_BYTES = 3 << 20
BUCKET_BYTES = 1 << 20
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


class Stretches:
    """A chunk's texts in ``data``, and the runs of strings that share their smallest piece hash."""

    def __init__(self, texts: list[bytes], length: int):
        self.data = np.frombuffer(b" ".join(texts) + b" " * (length + MOST + 8), np.uint8)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        n = int((self.sizes + 1).sum())
        view = eights(self.data)
        least = view[: n + length] * FACTOR
        least ^= least >> np.uint64(32)
        for at in (8, GRAM - 8):
            least += view[at:][: n + length]
            least *= np.uint64(0xD6E8FEB86659FD93)
            least ^= least >> np.uint64(32)
        width, done = length - GRAM + 1, 1
        while done < width:
            step = min(done, width - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        least = least[:n]
        edge = np.zeros(n + 1, np.int8)
        long = self.sizes >= length
        edge[self.text_starts[long]] = 1
        edge[self.text_starts[long] + self.sizes[long] - length + 1] = -1
        inside = np.cumsum(edge[:n], dtype=np.int8).view(bool)
        new = inside.copy()
        new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
        ends = np.flatnonzero(inside & ~np.append(inside[1:] & ~new[1:], False)) + 1
        starts = np.flatnonzero(new)
        parts = (ends - starts + MOST - 1) // MOST  # a long run of one hash, as in repetitive text, is cut
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        self.starts = np.repeat(starts, parts) + nth * MOST
        self.counts = np.minimum(np.repeat(ends, parts) - self.starts, MOST)
        self.keys = mix(least[self.starts])
        self.text = np.searchsorted(self.text_starts, self.starts, "right") - 1


def shared_keys(table: pa.Table) -> pa.Table:
    """Of one bucket: each chunk's keys, by their low halves, that another chunk has as well."""
    keys, chunk = chunks.unpacked(table, "<u4")
    found = repeats(keys)
    return chunks.answers(chunk[found], keys[found]).set_column(0, "bucket", pa.array([], pa.int64()) if not found.any() else pa.array([table["bucket"][0].as_py()] * len(np.unique(chunk[found]))))


def repeated_strings(table: pa.Table, length: int) -> pa.Table:
    """Of one bucket: each chunk's stretches that hold strings of smaller ids, as the set bits of a mask."""
    kind = stretch_type(length)
    rows, chunk = chunks.unpacked(table, kind)
    if not len(rows):
        return chunks.PACKET_ARROW.empty_table()
    width = length + MOST
    _, firsts, which = np.unique(rows["name"], return_index=True, return_inverse=True)
    ids = np.full(len(firsts), chunks.LAST)
    np.minimum.at(ids, which, rows["id"])
    counts = rows["count"][firsts].astype(np.int64)
    text = np.zeros((len(firsts), width), np.int64)
    text[:, :-1] = rows["text"][firsts]
    text[:, :-1] += 1
    text[np.arange(width) >= counts[:, None] + length - 1] = 0
    flat = text.ravel()
    used = np.flatnonzero((flat > 0) | (np.arange(len(flat)) % width == width - 1))  # a 0 stays between stretches
    packed = np.append(flat[used], 257)
    order = suffix_order(packed, length)
    order = order[order < len(used)]
    row, offset = used[order] // width, used[order] % width
    whole = offset < counts[row]
    order, row, offset = order[whole], row[whole], offset[whole]
    view = eights(np.append((packed - 1).astype(np.uint8), np.zeros(8, np.uint8)))
    same = np.ones(len(order) - 1, bool)
    for at in [*range(0, length - 8, 8), length - 8]:
        same &= view[order[1:] + at] == view[order[:-1] + at]
    group = np.concatenate([[0], np.cumsum(~same)])
    least = np.full(group[-1] + 1, chunks.LAST)
    np.minimum.at(least, group, ids[row])
    first_id = np.full((len(firsts), MOST), chunks.LAST)  # for each string of a stretch, the smallest id that has it
    first_id[row, offset] = least[group]
    late = np.packbits(first_id[which] < rows["id"][:, None], axis=1, bitorder="little").view("<u4").ravel()
    hit = late > 0
    return chunks.answers(chunk[hit], rows["name"][hit], late[hit])


def stretch_type(length: int) -> np.dtype:
    return np.dtype([("name", "<u8"), ("id", "<i8"), ("count", "u1"), ("text", "u1", length + MOST - 1)])


def remove_repeated_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, its bytes, how many go and in how many spans, and the bytes that stay."""
    if length < GRAM + 8:
        raise ValueError(f"strings need at least {GRAM + 8} bytes")
    total = chunks.text_bytes(docs, text_col)
    rows = chunks.deal(docs, id_col, text_col, total, CHUNK_BYTES)
    shift = np.uint64(64 - max(1, (total // BUCKET_BYTES).bit_length()))

    def halved(keys: np.ndarray) -> np.ndarray:
        return (keys >> shift) << np.uint64(32) | keys & np.uint64(2**32 - 1)

    def offer_keys(table: pa.Table) -> pa.Table:
        # Within a bucket half a key will do: buckets add bits as the corpus grows, and a chance match only costs time.
        keys = np.unique(halved(Stretches(utf8(table["text"]), length).keys))
        return chunks.packets(table["chunk"][0].as_py(), (keys >> np.uint64(32)).astype(np.int64), keys.astype("<u4"))

    def offer_stretches(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table):
            return chunks.PACKET_ARROW.empty_table()
        table, ids = chunks.in_order(table)
        s = Stretches(utf8(table["text"]), length)
        known = [np.frombuffer(k, "<u4").astype(np.uint64) | np.uint64(b << 32) for b, k in zip(shared["bucket"].to_pylist(), shared["keys"].to_pylist())]
        known = np.sort(np.concatenate([np.empty(0, np.uint64), *known]))
        at = np.flatnonzero(repeats(s.keys) | chunks.is_in(halved(s.keys), known))
        names, firsts = np.unique(span_hashes(s.data, s.starts[at], s.starts[at] + s.counts[at] + length - 1), return_index=True)
        at = at[firsts]
        out = np.zeros(len(at), stretch_type(length))
        out["name"], out["id"], out["count"] = names, ids[s.text[at]], s.counts[at]
        width = length + MOST - 1
        out["text"] = np.lib.stride_tricks.sliding_window_view(s.data, width)[s.starts[at]]
        out["text"][np.arange(width) >= s.counts[at][:, None] + length - 1] = 0
        return chunks.packets(table["chunk"][0].as_py(), (s.keys[at] >> shift).astype(np.int64), out)

    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        table, ids = chunks.in_order(table)
        s = Stretches(utf8(table["text"]), length)
        names = span_hashes(s.data, s.starts, s.starts + s.counts + length - 1)
        known, _, masks = chunks.unpacked(repeated, extra="<u4")
        order = np.argsort(known)
        known, masks = known[order], masks[order]
        order = np.argsort(names, kind="stable")
        first = np.ones(len(names), bool)
        first[1:] = names[order[1:]] != names[order[:-1]]
        lead = np.empty(len(names), np.int64)
        lead[order] = order[np.maximum.accumulate(np.where(first, np.arange(len(names)), 0))]
        mask = np.zeros(len(names), np.uint32)
        hit = chunks.is_in(names, known)
        mask[hit] = masks[np.searchsorted(known, names[hit])]
        mask[ids[s.text[lead]] < ids[s.text]] = 2**32 - 1  # the same stretch at a smaller id in this chunk
        some = np.flatnonzero(mask)
        set_bits = np.unpackbits(mask[some].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little").astype(bool)
        row, offset = np.nonzero(set_bits & (np.arange(MOST) < s.counts[some][:, None]))
        places = s.starts[some[row]] + offset
        depth = np.zeros(len(s.data) + 1, np.int32)
        depth[places] += 1
        depth[places + length] -= 1
        gone = np.cumsum(depth[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        # The byte between two texts is never removed, so spans end with their text.
        upto = lambda flags: np.diff(np.append(0, np.cumsum(flags))[np.append(s.text_starts, s.text_starts[-1] + s.sizes[-1] + 1)])
        keep = ~gone
        keep[s.text_starts + s.sizes] = False
        removed = upto(gone)
        offsets = np.append(0, np.cumsum(s.sizes - removed)).astype(np.int64)
        body = s.data[: s.text_starts[-1] + s.sizes[-1]][keep[: s.text_starts[-1] + s.sizes[-1]]]
        kept = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(body)])
        return pa.table({"doc_id": table["id"], "n_bytes": s.sizes, "n_removed": removed, "n_spans": upto(begins), "kept": kept.cast(pa.binary())})

    shared = chunks.ask(rows, offer_keys, shared_keys)
    stretches = rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(offer_stretches, chunks.PACKET)
    repeated = stretches.groupBy("bucket").applyInArrow(lambda table: repeated_strings(table, length), chunks.PACKET)
    return rows.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(cut, SCHEMA)
