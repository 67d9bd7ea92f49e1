"""What each source is owed when a part begins."""

import pytest
from triplens.llm import packing


def test_deficits_are_carried_over_all_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "NEAR", 2)
    tokens = {(part, source): 10 + part * 7 % 5 + 3 * (source == "a") * part for part in range(7) for source in ("a", "b", None) if part != 3 or source != "a"}
    rows = spark.createDataFrame([(p, s, n) for (p, s), n in tokens.items()], "part long, source string, tokens long")
    got = {(r.of, r.name): r.deficit for r in packing.deficits(rows, None).collect()}
    whole = sum(tokens.values())
    owed = {}
    for part, source in tokens:
        share = sum(n for (_, s), n in tokens.items() if s == source) / whole
        before = {k: n for k, n in tokens.items() if k[0] < part}
        owed[part, source] = share * sum(before.values()) - sum(n for (_, s), n in before.items() if s == source)
    assert got == pytest.approx(owed)
