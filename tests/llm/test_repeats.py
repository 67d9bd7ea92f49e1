"""Repeated passages, repeated strings and near-duplicate groups against brute force on small rows."""

import hashlib
import re

import pytest
from triplens.llm import near_documents, repeated_bytes, repeated_passages

WORDS = [f"w{i}" for i in range(400)]


def text(start: int, count: int) -> str:
    return " ".join(WORDS[(start * 7 + i * i) % 400] for i in range(count))


@pytest.fixture(scope="module")
def rows():
    shared = text(3, 60)
    return [(5, shared), (2, text(1, 30) + "\t" + shared + "\n" + text(2, 25)), (9, shared + " " + shared), (7, None), (8, ""), (1, "é ß"),
            (3, text(11, 300)), (4, text(11, 299) + " other"), (6, text(11, 300)), (None, shared), (5, text(20, 40)), (5, text(20, 40)), (10, "a " * 5000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, chunk int, bucket string").repartition(5)


def removed(units, size, ids, same_doc):
    """Per row, which units a repeated window covers."""
    seen = {}
    for row, (own, doc) in enumerate(zip(units, ids)):
        for p in range(len(own) - size + 1):
            seen.setdefault(tuple(own[p : p + size]), []).append((doc, row, p))
    for row, (own, doc) in enumerate(zip(units, ids)):
        gone = [False] * len(own)
        for p in range(len(own) - size + 1):
            copies = seen[tuple(own[p : p + size])]
            if min(c[0] for c in copies) < doc or same_doc and any(r == row and q < p for _, r, q in copies):
                gone[p : p + size] = [True] * size
        yield gone


def test_repeated_passages(docs, rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 2000)
    ids = [10**9 if i is None else i for i, _ in rows]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    expected = [(str(i), len(w), sum(g), " ".join(x for x, y in zip(w, g) if not y)) for (i, _), w, g in zip(rows, words, removed(words, 20, ids, True))]
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.remove_repeated_passages(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_repeated_strings(docs, rows, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "CHUNK_BYTES", 2000)
    ids = [10**9 if i is None else i for i, _ in rows]
    data = [(t or "").encode() for _, t in rows]
    expected = []
    for (i, _), own, gone in zip(rows, data, removed(data, 50, ids, False)):
        spans = sum(g and (p == 0 or not gone[p - 1]) for p, g in enumerate(gone))
        expected.append((str(i), len(own), sum(gone), spans, hashlib.sha1(bytes(b for b, g in zip(own, gone) if not g)).hexdigest()))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, hashlib.sha1(r.kept).hexdigest()) for r in repeated_bytes.remove_repeated_bytes(docs).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("block", [2, 128])
def test_near_duplicates(docs, block, monkeypatch):
    monkeypatch.setattr(near_documents, "BLOCK", block)
    groups = {(r.doc_id, r.group_id) for r in near_documents.near_duplicates(docs).collect()}
    assert {(3, 3), (4, 3), (6, 3), (7, 7), (8, 8), (1, 1), (10, 10), (None, None)} <= groups


def test_no_rows(docs):
    empty = docs.limit(0)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0
    assert near_documents.near_duplicates(empty).count() == 0
