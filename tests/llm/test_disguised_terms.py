"""Terms disguised by digits, signs or a wrong first letter; all texts are made up for the test."""

import numpy as np
import pytest
from triplens.llm import toxicity


@pytest.mark.parametrize("text, column", [
    ("m0ron", 1), ("st*pid", 1), ("sc#m", 1), ("low3itag", 1), ("moron's", 1), ("ex-moron", 1), ("mor-on", 2), ("ztupid", 5), ("$tupid", 1), ("-moron", 1), ("xstupid", 5),
    ("noron", None), ("scam", None), ("m ron", None), ("st\npid", None), ("well-known", None)])
def test_disguised_terms(text, column):
    matcher = toxicity.Matcher.of(["moron", "scum", "stupid"], ["lowei"])
    x = toxicity.features([f"a {text} b"], matcher)[0]
    assert x[0] == 0
    assert [i for i in range(1, 6) if x[i] > 0] == ([column] if column else [])


def test_no_disguise_lowers_a_score():
    rng = np.random.default_rng(2)
    terms, plain = ["moron", "stupid"], [f"{a}{b}" for a in ("tal", "ner", "wop") for b in ("ing", "est", "dy", "ard")]
    texts = [" ".join([*rng.choice(plain, 30), *(rng.choice(terms, 3) if i % 3 == 0 else []), *(["ztupid"] if i % 3 else [])]) for i in range(150)]
    matcher = toxicity.Matcher.of(terms, [])
    weights = toxicity.fitted(np.concatenate([toxicity.features([t], matcher) for t in texts]), np.arange(150) % 3 == 0)
    score = lambda text: toxicity.features([text], matcher)[0] @ weights[:-1]
    clean = " ".join(plain)
    for more in ("stupid", "$tupid", "ztupid", "st*pid", "stupyd", '"stupid"', "stupid moron", "$tupid m0ron $tupid"):
        assert score(f"{clean} {more}") >= score(clean)
    assert score(f"{clean} $tupid m0ron") == score(f"{clean} stupid moron") > score(clean)
