"""Secrets of a form that neither the patterns nor the training know; all of them are made up for the test."""

import random

from triplens.llm import secrets


def test_secrets_of_unknown_forms_are_found_and_plain_text_left_alone(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null").orderBy("doc_id").collect()]
    known, new = texts[::2], texts[1::2]
    field = secrets.fit(known, forms=("hex", "mixed", "lower", "prefixed"))
    tagged = [own for own in secrets.spans(new, field) if any(kind == 3 for _, kind, _ in own)]
    assert len(tagged) <= 0.01 * len(new)
    rng, found, hidden = random.Random(3), 0, 0
    for text in (t for t in new if len(t) > 300):
        value = secrets.made_up(rng, ("base64",))
        at = text.find(" ", len(text) // 2) + 1
        own = secrets.spans([f"{text[:at]}{value} {text[at:]}"], field)[0]
        found += any(a <= at and b >= at + len(value) for a, _, b in own)
        hidden += 1
    assert found >= 0.9 * hidden
