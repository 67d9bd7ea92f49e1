"""Toxicity scores from a learned lexicon, matched with misspellings and weighed by context.

The lexicon holds words and word stems that labelled toxic documents use and
others don't. Its trie is intersected with Levenshtein automata of distance 1
and made deterministic, so that all words of a batch run through one table. A
digit or sign between letters, or right before a word, may stand for a letter of any term, which then
counts as if spelled right, since hardly anything else looks so; other edits
need terms of five letters, or six if the first letter is wrong, as shorter ones
are too close to harmless words. Around each match, a window of words tells a quotation (between quote
marks) from abuse (several terms close together). A logistic model over a
document's matches gives the score.

Labels are learned from at most ``most_labelled`` documents, those whose ids
hash lowest. Null text counts as empty; it gets the score of a text without
matches. Repeated rows get equal scores, and repeated labels count once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.codes import Codes, runs
from triplens.llm.tables import slices

WINDOW = 10  # words on either side of a match
SHORTEST = 4  # letters in a stem
RIGHT, MASKED, EDITED, FIRST_EDITED = range(4)  # no edit, a sign for a letter, another edit, an edit of the first letter
LEAST = (0, 0, 5, 6)  # letters in a term that may be so misspelled
SIGN = "sign"  # a digit or sign between letters
SPACES = np.array([i for i in range(0x3001) if chr(i).isspace()], np.uint32)
QUOTES = np.array([ord(c) for c in "\"“”„«»‹›"], np.uint32)


@lru_cache(maxsize=4)
def letter_kinds(alphabet: str) -> np.ndarray:
    """For each code point: 0 for no letter, 1 for a letter that no term uses, else its place in the alphabet and 2."""
    kinds = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
    for i, letter in enumerate(alphabet):
        kinds[[ord(c) for c in {letter, letter.upper()} if len(c) == 1]] = i + 2
    return kinds


@dataclass
class Matcher:
    """A deterministic automaton over letter kinds; ``outcome`` is 1 for a match, 2 for a misspelled one, 3 if only its first letter is wrong."""

    alphabet: str
    steps: np.ndarray
    outcome: np.ndarray

    @classmethod
    def of(cls, words: list[str], stems: list[str]) -> Matcher:
        children: list[dict[str, int]] = [{}]
        depth, word_end, stem_end = [0], set(), set()
        for terms, ends in ((words, word_end), (stems, stem_end)):
            for term in terms:
                at = 0
                for letter in term:
                    if letter not in children[at]:
                        children[at][letter] = len(children)
                        children.append({})
                        depth.append(depth[at] + 1)
                    at = children[at][letter]
                ends.add(at)
        alphabet = "".join(sorted({letter for term in [*words, *stems] for letter in term}))[:250]
        hit = -1  # stands for a stem that has matched, whatever follows

        def settled(places: set[tuple[int, int]]) -> frozenset:
            places = places | {(child, EDITED if node else FIRST_EDITED) for node, edit in places if edit == RIGHT for child in children[node].values()}
            places |= {(hit, edit) for node, edit in places if node in stem_end and depth[node] >= LEAST[edit]}
            return frozenset({(hit, RIGHT)}) if (hit, RIGHT) in places else frozenset(p for p in places if not any((p[0], less) in places for less in range(p[1])))

        def step(places: frozenset, letter: str | None) -> frozenset:
            out = set()
            for node, edit in places:
                if node == hit:
                    out.add((node, edit))
                    continue
                if letter in children[node]:
                    out.add((children[node][letter], edit))
                if edit == RIGHT:
                    other = EDITED if node else FIRST_EDITED
                    out |= {(node, other), *((child, MASKED if letter == SIGN else other) for child in children[node].values())}
            return settled(out)

        start = settled({(0, RIGHT)})
        states, steps, todo = {frozenset(): 0, start: 1}, {}, [start]
        while todo:
            state = todo.pop()
            row = []
            for letter in [None, *alphabet, SIGN]:
                after = step(state, letter)
                if after not in states:
                    states[after] = len(states)
                    todo.append(after)
                row.append(states[after])
            steps[states[state]] = [0, *row]
        table = np.zeros((len(states), len(alphabet) + 3), np.int32)
        for state, row in steps.items():
            table[state] = row
        outcome = np.zeros(len(states), np.uint8)
        for places, number in states.items():
            ends = {edit for node, edit in places if node == hit or (node in word_end and depth[node] >= LEAST[edit])}
            outcome[number] = 0 if not ends else max(1, min(ends))
        return cls(alphabet, table, outcome)

    def outcomes(self, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        state = np.ones(len(starts), np.int32)
        left, at = np.arange(len(starts)), 0
        while len(left):
            state[left] = self.steps[state[left], kinds[starts[left] + at]]
            at += 1
            left = left[(state[left] > 0) & (ends[left] - starts[left] > at)]
        return self.outcome[state]


def features(texts: list[str], matcher: Matcher) -> np.ndarray:
    """Per text: several right matches, and logs of the counts of right, misspelled, quoted and clustered matches, and of those with a wrong first letter."""
    codes = Codes(texts)
    kinds = letter_kinds(matcher.alphabet)[codes.data]
    starts, ends = runs(kinds > 0)
    out = np.zeros((len(texts), 6))
    if not len(starts):
        return out
    outcome = matcher.outcomes(kinds, starts, ends)
    # Where a single digit or sign parts two words without a match, they may be one term.
    parted = np.flatnonzero((starts[1:] - ends[:-1] == 1) & (outcome[1:] == 0) & (outcome[:-1] == 0))
    parted = parted[~np.isin(codes.data[ends[parted]], np.append(SPACES, QUOTES))]
    kinds[ends[parted]] = len(matcher.alphabet) + 2
    outcome[parted] = matcher.outcomes(kinds, starts[parted], ends[parted + 1])
    # A single sign right before a word may stand for a term's first letter.
    led = np.flatnonzero((outcome != 1) & (starts > 0))
    before = codes.data[starts[led] - 1]
    led = led[(kinds[starts[led] - 1] == 0) & ~np.isin(before, np.append(SPACES, QUOTES))]
    kinds[starts[led] - 1] = len(matcher.alphabet) + 2
    with_sign = matcher.outcomes(kinds, starts[led] - 1, ends[led])
    outcome[led[with_sign == 1]] = 1
    at = np.flatnonzero(outcome)
    text = codes.text_of(starts[at])
    quotes = np.append(0, np.cumsum(np.isin(codes.data, QUOTES), dtype=np.int32))
    low = np.maximum(starts[np.maximum(at - WINDOW, 0)], codes.starts[text])
    high = np.minimum(ends[np.minimum(at + WINDOW, len(ends) - 1)], codes.starts[text + 1])
    quoted = ((quotes[starts[at]] - quotes[low]) % 2 == 1) & (quotes[high] > quotes[ends[at]])
    close = np.zeros(len(at), bool)
    sure = np.flatnonzero(outcome[at] < 3)
    close[sure[1:]] = (np.diff(at[sure]) <= WINDOW) & (np.diff(text[sure]) == 0)
    for i, which in enumerate(((outcome[at] == 1) & ~quoted, (outcome[at] == 2) & ~quoted, quoted & (outcome[at] < 3), close, (outcome[at] == 3) & ~quoted), 1):
        out[:, i] = np.log1p(np.bincount(text[which], minlength=len(texts)))
    out[:, 0] = out[:, 1] > 1  # log 3, for two matches, but not log 2
    return out


def lexicon(texts: list[str], toxic: np.ndarray, most_terms: int = 300) -> tuple[list[str], list[str]]:
    """Words and stems found in toxic texts and hardly in others."""
    def words_of(text: str) -> set[str]:
        return set("".join(c if c.isalpha() else " " for c in text.lower()).split())

    stems_of = lambda words: {w[:n] for w in words for n in range(SHORTEST, min(len(w), 12) + 1)}
    bad, whole = Counter(), Counter()
    for text, y in zip(texts, toxic):
        if y:
            own = words_of(text)
            bad.update(stems_of(own))
            whole.update(own)
    least = max(3, int(0.025 * toxic.sum()))
    bad = Counter({s: n for s, n in bad.items() if n >= least})
    whole = {w: whole[w] for w in bad}
    good = Counter()
    for text, y in zip(texts, toxic):
        if not y:
            good.update(s for s in stems_of(words_of(text)) if s in bad)
    odds = (~toxic).sum() / max(1, toxic.sum())
    telling = {s: n for s, n in bad.items() if n * odds >= 30 * (good[s] + 1)}
    found_words, found_stems = [], []
    for stem in sorted(telling, key=lambda s: (len(s), s)):
        if len(found_words) + len(found_stems) >= most_terms:
            break
        if any(stem[:n] in telling for n in range(SHORTEST, len(stem))):
            continue
        longer = stem
        while more := [s for s in telling if len(s) == len(longer) + 1 and s.startswith(longer) and telling[s] >= 0.9 * telling[stem]]:
            longer = more[0]
        (found_words if whole[longer] >= 0.9 * telling[longer] else found_stems).append(longer)
    return found_words, found_stems


def fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model (the last is the constant) by Newton's method with a small penalty.

    No match may lower a score, so weights below zero are set to zero and the
    others fitted again.
    """
    x = np.column_stack([x, np.ones(len(x))])
    used, weights = np.ones(x.shape[1], bool), np.zeros(x.shape[1])
    while True:
        own, w = x[:, used], np.zeros(used.sum())
        for _ in range(30):
            p = 1 / (1 + np.exp(-own @ w))
            w += np.linalg.solve((own * (p * (1 - p))[:, None]).T @ own + np.eye(len(w)) * 0.1, own.T @ (y - p) - 0.1 * w)
        weights[:] = 0
        weights[used] = w
        if not (weights[:-1] < 0).any():
            return weights
        used[:-1] &= weights[:-1] >= 0


@dataclass
class ToxicityModel:
    matcher: Matcher
    weights: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, most_labelled: int = 8000) -> ToxicityModel:
        """Learn from (doc_id, text, toxic)."""
        rows = labelled.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled).select("text", "toxic").toArrow()
        texts, toxic = [t or "" for t in rows["text"].to_pylist()], np.array(rows["toxic"].to_pylist(), np.int64) == 1
        if not toxic.any() or toxic.all():
            return cls(Matcher.of([], []), np.array([0.0] * 6 + [8.0 if len(toxic) and toxic.all() else -8.0]))
        matcher = Matcher.of(*lexicon(texts, toxic))
        x = np.concatenate([features(texts[at : at + 100], matcher) for at in range(0, len(texts), 100)])
        return cls(matcher, fitted(x, toxic.astype(float)))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(doc_id, score) of every document, from its text alone."""
        matcher, weights = self.matcher, self.weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 1 << 20):
                x = features([t or "" for t in batch["text"].to_pylist()], matcher)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))))], ["doc_id", "score"])

        return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")

    def below(self, docs: DataFrame, limit: float) -> DataFrame:
        """The rows of ``docs`` whose ``text`` scores less than ``limit``."""
        matcher, weights = self.matcher, self.weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 1 << 20):
                x = features([t or "" for t in batch["text"].to_pylist()], matcher)
                yield batch.filter(pa.array(1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))) < limit))

        return docs.mapInArrow(run, docs.schema)


def held_out(doc_id="doc_id"):
    """A third of all documents, whose labels are for testing only."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def trained(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the labels that aren't held out; only the sampled labels' documents are fetched."""
    chosen = labels.where(~held_out()).where("toxic is not null and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(8000)
    return ToxicityModel.fit(docs.select("doc_id", "text").join(chosen, "doc_id"))
