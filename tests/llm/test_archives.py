"""Reading of archives that other programs packed or that are damaged; all records and damage are made up for the tests."""

import base64
import gzip
import hashlib
import random

import pytest
from triplens.llm import warc


def record(i: int) -> bytes:
    html = f"page {i} " + random.Random(i).randbytes(3000).hex()
    return warc.encoded({"page_id": i, "url": "u", "html": html, "refers_to": None, "payload_digest": ""}, "2026-01-01T00:00:00Z")


def ids(data: bytes) -> list[int]:
    return [int(r["record_id"].rpartition(":")[2]) for r in warc.records(data) if "fault" not in r]


def faults(data: bytes) -> list[tuple]:
    return [(r["offset"], r["length"], r["fault"]) for r in warc.records(data) if "fault" in r]


@pytest.mark.parametrize("form", [lambda d: base64.b32encode(d).decode(), lambda d: base64.b32encode(d).decode().lower(), lambda d: d.hex().upper()])
def test_digests_in_other_forms(form):
    data = record(1)
    digest = hashlib.sha1(data.partition(b"\r\n\r\n")[2][:-4]).digest()
    assert digest.hex().encode() in data
    data = data.replace(digest.hex().encode(), form(digest).encode())
    assert ids(data) == [1] and not faults(data)
    assert ids(data.replace(b"page 1", b"page 2")) == []


def test_one_bad_record_in_a_member_costs_only_itself():
    data = gzip.compress(record(0) + record(1).replace(b"page 1", b"page x") + record(2))
    assert ids(data + gzip.compress(record(3))) == [0, 2, 3]
    assert faults(data) == [(0, len(data), "block digest differs")]


@pytest.mark.parametrize("level", [0, 6])
def test_a_damaged_member_keeps_what_came_before(level):
    data = gzip.compress(b"".join(map(record, range(40))), level)
    cut = data[: len(data) * 3 // 4]
    assert ids(cut) == list(range(len(ids(cut)))) and len(ids(cut)) >= 28
    assert faults(cut) == [(0, len(cut), "member cut off")] or level == 0
    bad = cut[:-40] + b"\xff" * 40 + data[len(cut) :] + gzip.compress(record(50))
    assert ids(bad)[:28] == list(range(28)) and ids(bad)[-1] == 50 and len(set(ids(bad))) == len(ids(bad))
