"""Quality scores from n-grams: naive Bayes support vectors.

A text is described by which n-grams it has, however often: runs of one to five
bytes, and runs of one to three word shapes (letter case, digits, signs, and
whether a word repeats a near one), so that noise in words never seen before is
still seen as noise. Each n-gram weighs by the log of the ratio of its smoothed
shares in good and in bad texts. On the indicators so scaled, a linear model with
hinge loss is fitted by dual coordinate descent.

The model learns from at most ``most_labelled`` documents, those whose ids hash
lowest, and from the ``most_grams`` n-grams that tell the classes apart best.
Tasks count and mark the n-grams, so the driver gets numbers and one bit per
n-gram and document, and never texts. Every text is scored whole; null
counts as empty. Repeated documents get equal scores, and repeated labels of a
document count once. Without labels of both kinds, every score is the share of good ones (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.tables import slices, written
from triplens.llm.words import Words, eights, grams, mix, utf8

BUCKETS = 1 << 20  # n-grams are told apart by so many hash values
BYTES = (1, 2, 3, 5)  # lengths of byte runs
NEAR = 8  # words back in which a repeated word is noticed

# What a byte says of its word's shape: lower-case letter, capital, digit, other letter (not ASCII), sign.
KINDS = np.full(256, 16, np.uint8)
KINDS[ord("a") : ord("z") + 1] = 1
KINDS[ord("A") : ord("Z") + 1] = 2
KINDS[ord("0") : ord("9") + 1] = 4
KINDS[128:] = 8


def shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A number for the look of each word: kinds of its characters, first and last ones, and rough length; or that it repeats a near word."""
    if not len(hashes):
        return np.zeros(0, np.uint64)
    kinds = KINDS[words.data]
    edges = np.stack([words.starts, words.ends], 1).ravel()
    seen = np.bitwise_or.reduceat(kinds, edges)[::2].astype(np.uint64)
    length = np.minimum(words.ends - words.starts, 24) // 6
    out = ((seen * np.uint64(32) + kinds[words.starts]) * np.uint64(32) + kinds[words.ends - 1]) * np.uint64(8) + length.astype(np.uint64)
    same = lambda back: (hashes[back:] == hashes[:-back]) & (words.text[back:] == words.text[:-back])
    for back in range(NEAR, 1, -1):
        out[back:][same(back) & (length[back:] > 0)] = 1  # short words come again in any text
    out[1:][same(1)] = 2
    return out


def marked(texts: list[bytes], columns: np.ndarray, width: int) -> np.ndarray:
    """Which n-grams each text has, as booleans; ``columns`` gives the column of each hash value, or -1."""
    out = np.zeros((len(texts), width), bool)
    words = Words(texts)
    hashes = words.hashes()
    word_shapes = shapes(words, hashes)

    def note(text: np.ndarray, hashed: np.ndarray) -> None:
        column = columns[(hashed >> np.uint64(40)).astype(np.int64) % BUCKETS]
        known = np.flatnonzero(column >= 0)
        out[text[known], column[known]] = True

    for n in (1, 2, 3):
        at = words.whole(n)
        note(words.text[at], grams(word_shapes, n)[at])
    view = eights(words.data)
    sizes = np.diff(words.text_starts) - 1
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(text)) + text + words.text_starts[0]  # a space follows each text
    left = words.text_starts[text + 1] - 1 - place
    for n in BYTES:
        whole = left >= n
        runs = view[place[whole]] & np.uint64((1 << (8 * n)) - 1)
        note(text[whole], mix((runs + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)))
    return out


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(gram, good, bad): in how many texts of each class a hash value occurs."""
    every = np.arange(BUCKETS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for part in slices(iter([batch]), "text", 1 << 18):
                for text, good in zip(utf8(part["text"]), part["good"].to_pylist()):
                    counts[int(good), np.flatnonzero(marked([text], every, BUCKETS))] += 1
        found = np.flatnonzero(counts.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[1][found]), pa.array(counts[0][found])], ["gram", "good", "bad"])

    return labelled.select("text", "good").mapInArrow(run, "gram long, good long, bad long").groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def hinge_fit(rows: np.ndarray, ratios: np.ndarray, good: np.ndarray, cost: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and constant of the linear model with hinge loss, by dual coordinate descent.

    Each step solves for one row's multiplier exactly, within 0 and the row's
    cost. Rows have length 1, whatever the number of their n-grams.
    """
    y = np.where(good, 1.0, -1.0)
    marks = [np.flatnonzero(r) for r in rows]
    norms = np.array([np.sqrt((ratios[m] ** 2).sum()) or 1.0 for m in marks])
    weights, constant, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(y))
    square = np.array([((ratios[m] / n) ** 2).sum() + 1 for m, n in zip(marks, norms)])
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(y)):
            x = ratios[marks[i]] / norms[i]
            gradient = y[i] * (weights[marks[i]] @ x + constant) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                weights[marks[i]] += step * x
                constant += step
                moved, alpha[i] = max(moved, abs(step)), new
        if moved < 1e-3:
            break
    return weights, constant


@dataclass
class QualityModel:
    """``columns`` maps hash values to n-grams, which have ``ratios`` and ``weights``."""

    columns: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    constant: float

    def chances(self, texts: list[bytes]) -> np.ndarray:
        marks = marked(texts, self.columns, len(self.ratios)).astype(np.float32)
        norms = np.sqrt(marks @ (self.ratios**2).astype(np.float32))
        margin = marks @ (self.weights * self.ratios).astype(np.float32) / np.maximum(norms, 1e-6) + self.constant
        return 1 / (1 + np.exp(-np.clip(2.0 * margin.astype(float), -50, 50)))

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) of every document, from its text alone."""
        model = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.chances(utf8(batch["text"])))], ["doc_id", "score"])

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def fitted(labelled: DataFrame, most_grams: int = 4096) -> QualityModel:
    """Learn from a bounded table (text, good)."""
    classes = {r.good: r.n for r in labelled.groupBy("good").agg(F.count("*").alias("n")).collect()}
    n_good, n_bad = classes.get(True, 0), classes.get(False, 0)
    if not n_good or not n_bad:
        share = (n_good + 1) / (n_good + n_bad + 2)
        return QualityModel(np.full(BUCKETS, -1), np.zeros(1), np.zeros(1), np.log(share / (1 - share)) / 2)
    ratio = F.log((F.col("good") + 1) / (n_good + 2)) - F.log((F.col("bad") + 1) / (n_bad + 2))
    # Among equal ratios, n-grams of more texts are worth more.
    worth = F.abs("ratio") * F.sqrt(F.least(F.col("good") / n_good + F.col("bad") / n_bad, F.lit(1.0)))
    best = gram_counts(labelled).withColumn("ratio", ratio).orderBy(worth.desc(), "gram").limit(most_grams).select("gram", "ratio").toPandas()
    columns = np.full(BUCKETS, -1)
    columns[best.gram] = np.arange(len(best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            bits = np.packbits(marked(utf8(batch["text"]), columns, len(best)), axis=1)
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array([b.tobytes() for b in bits], pa.binary())], ["good", "marks"])

    rows = labelled.select("text", "good").mapInArrow(run, "good boolean, marks binary").toArrow()
    marks = np.stack([np.frombuffer(b, np.uint8) for b in rows["marks"].to_pylist()])
    good = np.array(rows["good"].to_pylist(), bool)
    order = np.lexsort([*marks.T[:8], good])  # the same model whatever the order of the rows
    cost = np.where(good, len(good) / (2 * n_good), len(good) / (2 * n_bad))
    ratios = best.ratio.to_numpy()
    weights, constant = hinge_fit(np.unpackbits(marks[order], axis=1, count=len(best)), ratios, good[order], cost[order])
    return QualityModel(columns, ratios, weights, constant)


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, whose labels are for testing only."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def trained(docs: DataFrame, labels: DataFrame, most_labelled: int = 8000) -> QualityModel:
    """A model of the labels that aren't held out."""
    known = labels.where(~held_out()).where("quality is not null and doc_id is not null")
    known = known.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    return fitted(written(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "good"), "quality_labels"))
