"""Corpus jobs on the smallest tables against plain loops over all rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from triplens.llm import jobs, near_documents, source_mixing


def test_fixed_patterns_find_what_plain_expressions_find(spark, sf0001):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, sf0001, "documents").collect()}
    for r in jobs.found_secrets(spark, sf0001).collect():
        text = texts[r.doc_id]
        found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_archived_pages_match_their_payloads(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in jobs.table(spark, sf0001, "pages").collect()}
    last = {}
    for i, body in pages.items():
        last[body] = max(i, last.get(body, i))
    expected = {i: (len(b), hashlib.sha1(b).hexdigest(), *(("revisit", last[b]) if len(b) >= 1000 and last[b] != i else ("response", None))) for i, b in pages.items()}
    assert {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, sf0001).collect()} == expected


def test_near_duplicates_are_the_components_of_all_similar_pairs(spark):
    rng, words = random.Random(11), [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(60, 200))
        texts.append(base)
        for share in (0.005, 0.01, 0.2):  # words replaced: near copies, and one that is too far away
            texts.append([rng.choice(words) if rng.random() < share else w for w in base])
        texts.append(base)
    rng.shuffle(texts)
    runs = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    likeness = np.array([[len(a & b) / len(a | b) for b in runs] for a in runs])
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in np.flatnonzero(likeness[i] >= 0.8)) for i in range(len(texts))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.group_id, r.kept) for r in near_documents.near_duplicates(docs).collect()}
    assert got == {i: (g, g == i) for i, g in enumerate(group)}


def test_sources_are_used_as_the_closed_formula_says(spark):
    """With shares s, the temperature that lets the smallest source repeat r times is 1 - log r / log(max s / min s)."""
    sizes = {"a": 900, "b": 300, "c": 90}
    docs = [(i, "one two three", source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows = source_mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), most_repeats=4.0).collect()
    power = 1 - np.log(4) / np.log(sizes["a"] / sizes["c"])
    used = Counter(r.source for r in rows)
    assert all(abs(used[s] - n * (n / sizes["a"]) ** (power - 1)) <= 2 for s, n in sizes.items())
    assert set(Counter(r.doc_id for r in rows if r.source == "c").values()) <= {4, 5}
