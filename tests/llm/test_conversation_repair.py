"""The cheapest repair against trying every sequence of edits, on short conversations made up for the test."""

import hashlib
import random
import re
from itertools import product

import pytest
from triplens.llm import conversation_repair as cr


def best_by_trial(turns):
    """Least (cost, audit) and what it leaves, over all edits that cost no more than deleting everything."""
    found = []

    def go(at, cost, audit, left):
        if cost > 4 * len(turns):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r for r, _ in left)):
            found.append((cost, audit, left))
        for role in "ua":
            go(at, cost + 3, audit + "I", [*left, (role, None)])
        if at < len(turns):
            turn = turns[at]
            go(at + 1, cost + 4, audit + "D", left)
            if not turn.isdigit():
                more = 3 if turn.isupper() else 0
                go(at + 1, cost + more, audit + "K", [*left, (turn.lower(), at)])
                for role in "ua":
                    go(at + 1, cost + 3 + more, audit + "R", [*left, (role, at)])

    go(0, 0, "", [])
    return min(found, key=lambda x: x[:2])


@pytest.mark.parametrize("turns", ["".join(t) for n in (1, 2) for t in product("suaoUA1", repeat=n)] + ["sua", "uua", "Aau", "uaua", "saau", "3uo", "aSu", "oaU"])
def test_parse_finds_the_best_edits(turns):
    cost, audit, left = best_by_trial(turns)
    assert cr.cheapest(cr.span_cell(turns)) == (cost, audit)
    plan = cr.edits(turns, audit)
    assert len(plan) == len(turns)
    now = [(x.lower(), i) if x in "KUA" else (x, None) for i, e in enumerate(plan) for x in e if x != "D"]
    assert [(turns[i].lower() if r == "k" else r, i) for r, i in now] == left


def test_halves_and_any_other_split_agree():
    rng = random.Random(2)
    for _ in range(200):
        turns = "".join(rng.choices("suaoSUA12", k=rng.randint(2, 30)))
        at = rng.randint(1, len(turns) - 1)
        assert cr.joined(cr.span_cell(turns[:at]), cr.span_cell(turns[at:])) == cr.span_cell(turns)


SCHEMA = "conv_id long, turn long, role string, text string, place int, edits int"


def test_repair_of_rows(spark, monkeypatch):
    monkeypatch.setattr(cr, "BLOCK_BITS", 1)  # blocks of two turns, so that conversations are parsed in parts
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "user", "Hello?"), (1, 5, "assistant", "Hi \n"),
            (2, None, "user", None), (2, 0, "user", "a."), (2, 0, "user", "a."), (3, 4, None, "x."), (4, 0, "user", "Why?"), (None, 0, "user", "Why?"),
            *((5, i, "user" if i % 2 == 0 else "assistant", f"line {i}.") for i in range(40))]
    got = cr.repair(spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA))
    found = {r.conv_id: tuple(r)[1:] for r in got.conversations.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (2, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 1, 0, 2, 11, "DKDI"), 3: (0, 0, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 3, "KI"), 5: (0, 0, 0, 0, 0, 0, "K" * 40)}
    digests = {r.conv_id: r.sha256 for r in cr.digests(got.turns).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert digests == {1: sha("system:Be brief.", "user:Hello?", "assistant:Hi \n"), 2: sha("user:a.", "assistant:"), 4: sha("user:Why?", "assistant:"),
                       5: sha(*(f"{r[2]}:{r[3]}" for r in rows if r[0] == 5))}


def test_no_conversations(spark):
    got = cr.repair(spark.createDataFrame([], SCHEMA))
    assert got.conversations.collect() == got.turns.collect() == cr.digests(got.turns).collect() == []
