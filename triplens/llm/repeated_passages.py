"""Removal of word passages that already occur earlier in the corpus.

A passage is ``window`` (20) consecutive words. A word goes when a passage
that covers it also starts in a document with a smaller id, or earlier in the
same document; passages are judged on the input.

Anchors are runs of ``window - 12`` words at the positions whose number within
the document, modulo 13, is in a difference cover. For any two places there is
an offset below 13 that puts both on cover positions, so two equal passages
always share an anchor at equal offsets. Only these anchors (4 of 13 positions)
are compared over the corpus; around those that repeat, the passages are then
extended to full length and compared as a whole.

Null text counts as empty. Documents without an id count as coming after all
others. Rows that share an id don't count as earlier than each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from triplens.llm import chunks
from triplens.llm.words import FACTOR, Words, grams, mix, utf8

PERIOD = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 occurs between two of these
CHUNK_BYTES = 4 << 20
BUCKET_KEYS = 250_000
SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"


def anchors(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of the runs of ``size`` words at cover positions."""
    at = words.whole(size)
    at = at[np.isin((at - words.first[words.text[at]]) % PERIOD, COVER)]
    return at, grams(hashes, size)[at]


def near_anchors(places: np.ndarray, marked: np.ndarray, count: int) -> np.ndarray:
    """Of ``places``, those with a marked position within the next ``PERIOD`` ones."""
    seen = np.zeros(count + PERIOD + 1, np.int64)
    seen[marked + 1] = 1
    seen = np.cumsum(seen)
    return places[seen[places + PERIOD] > seen[places]]


def repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def earlier_copies(keys: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which keys also occur earlier in this chunk: at a smaller id or earlier in the same row."""
    order = np.argsort(keys, kind="stable")
    first = np.ones(len(keys), bool)
    first[1:] = keys[order[1:]] != keys[order[:-1]]
    lead = order[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
    before = np.concatenate([order[:1], order[:-1]])
    out = np.zeros(len(keys), bool)
    out[order] = ~first & ((ids[rows[lead]] < ids[rows[order]]) | (rows[before] == rows[order]))
    return out


def owned_elsewhere(table: pa.Table) -> pa.Table:
    """Of one bucket: each chunk's keys that occur at a smaller id in another chunk."""
    keys, chunk, ids = chunks.unpacked(table, extra="<i8")
    order = np.lexsort((ids, keys))
    first = np.ones(len(keys), bool)
    first[1:] = keys[order[1:]] != keys[order[:-1]]
    least = ids[order][np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
    late = order[ids[order] > least]
    return chunks.answers(chunk[late], keys[late])


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, its number of words, how many go, and the text that stays (joined by one space)."""
    if window <= PERIOD:
        raise ValueError(f"a passage needs more than {PERIOD} words")
    size = window - PERIOD + 1
    total = chunks.text_bytes(docs, text_col)
    rows = chunks.deal(docs, id_col, text_col, total, CHUNK_BYTES)
    shift = np.uint64(64 - max(1, (total // 16 // BUCKET_KEYS).bit_length()))

    def offer_anchors(table: pa.Table) -> pa.Table:
        words = Words(utf8(table["text"]))
        keys = np.unique(anchors(words, words.hashes(), size)[1])
        return chunks.packets(table["chunk"][0].as_py(), (keys >> shift).astype(np.int64), keys)

    def offer_passages(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table):
            return chunks.PACKET_ARROW.empty_table()
        table, ids = chunks.in_order(table)
        words = Words(utf8(table["text"]))
        hashes = words.hashes()
        at, keys = anchors(words, hashes, size)
        known = np.sort(chunks.unpacked(shared)[0])
        places = near_anchors(words.whole(window), at[repeats(keys) | chunks.is_in(keys, known)], len(hashes))
        keys, firsts = np.unique(grams(hashes, window)[places], return_index=True)
        places = places[firsts]
        # An independent hash picks the bucket, so that keys gain bits as the corpus and its buckets grow.
        second = mix((hashes[places] + hashes[places + window // 2] * np.uint64(3) + hashes[places + window - 1] * np.uint64(5)) * FACTOR)
        return chunks.packets(table["chunk"][0].as_py(), (second >> shift).astype(np.int64), keys, ids[words.text[places]])

    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        table, ids = chunks.in_order(table)
        words = Words(utf8(table["text"]))
        places = words.whole(window)
        keys = grams(words.hashes(), window)[places]
        gone = earlier_copies(keys, words.text[places], ids) | chunks.is_in(keys, np.sort(chunks.unpacked(repeated)[0]))
        depth = np.zeros(len(words.text) + 1, np.int64)
        depth[places[gone]] += 1
        depth[places[gone] + window] -= 1
        gone = np.cumsum(depth[:-1]) > 0
        removed = np.bincount(words.text[gone], minlength=len(ids))
        return pa.table({"doc_id": table["id"], "n_words": words.counts, "n_removed": removed, "kept_text": words.kept(~gone).cast(pa.string())})

    shared = chunks.ask(rows, offer_anchors, chunks.keys_elsewhere)
    passages = rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(offer_passages, chunks.PACKET)
    repeated = passages.groupBy("bucket").applyInArrow(owned_elsewhere, chunks.PACKET)
    return rows.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(cut, SCHEMA)
