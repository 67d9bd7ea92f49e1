"""Every order of the filters against running them one after the other on small rows."""

import random
import re
from itertools import permutations

from triplens.llm import filter_orders

NUMBERS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(rows, text, doc_id):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             "D": bool(re.search("[#$%&*|]", text)), "E": any(i < doc_id and (t or "") == text for i, t, *_ in rows)}
    return {name for name, fails in tests.items() if fails}


def one_by_one(rows, labels):
    """The same report by plain loops."""
    out = {}
    parts = {source or "" for *_, source in rows}
    for part in parts:
        docs = [(i, failed(rows, t or "", i)) for i, t, source in rows if (source or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                failing = sum(name in f for _, f in docs)
                left = [d for d in left if name not in d[1]]
                shares[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in docs),
                                                   sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone), name]
        for (p, *_), values in out.items():
            if p == part:
                values[-1] = shares[values[-1]]
    return out


def test_orders_match_running_the_filters(spark):
    rng = random.Random(4)
    texts = [None, "", "a#b", "SHOUT " * 250, "one two " * 150, " ".join(f"w{i}" for i in range(300)), "A" + " ".join(f"v{i}" for i in range(220)) + "|",
             "Öl x " * 210, " ".join(f"W{i}" for i in range(200)), "x\x0by\x1cz"]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None])) for i in range(90)] + [(200, texts[5], "clean")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 90, 2)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, rank int, mask string")
    marks = spark.createDataFrame([(i, *x, 3) for i, x in labels.items()], "doc_id long, quality int, toxic int, documents int")
    got = filter_orders.removed_by_order(filter_orders.failures(docs, marks)).collect()
    expected = one_by_one(rows, labels)
    assert len(got) == len(expected) == 4 * 600
    assert {(r.part, r.filter_order, r.step): [r[c] for c in NUMBERS] for r in got} == expected


def test_intervals_cover_each_order_once():
    found = filter_orders.intervals("ABCD")
    for mask in ("A", "BD", "ABCD"):
        ranks = sorted(r for m, _, _, low, high in found if m == mask for r in range(low, high))
        assert ranks == list(range(24))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 1), (None, None, None)], "doc_id long, quality int, toxic int")
    assert filter_orders.removed_by_order(filter_orders.failures(docs, labels)).collect() == []
