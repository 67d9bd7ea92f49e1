"""Secrets in texts: fixed patterns, and more spans from a linear-chain conditional random field.

The patterns find assignments to names such as ``password`` or ``api_key``,
access keys and long hexadecimal strings. The field tags each token as begin,
inside or outside of a secret, from its shape, how often its characters change
their kind, the two words before it and the one after, the sign before it, and
how much of the file looks like code. It learns from the patterns' own finds in
at most ``most_texts`` documents, and from copies of these documents with made-up
secrets of other forms, under other names or none. So it finds what the patterns
don't describe. Tagging is
exact Viterbi decoding; tokens that no best path can tag, as the learned scores
prove, are left out, so only the short stretches between them need it.

Null text counts as empty. Spans are in characters, with an exclusive end.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.codes import Codes, runs
from triplens.llm.tables import slices
from triplens.llm.words import FACTOR, mix

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "tagged")

OUTSIDE, BEGIN, INSIDE = range(3)
# Kinds of code points: other, lower case a-f, other lower case, upper case, digit, joining sign
CHARS = np.zeros(128, np.uint8)
CHARS[97:103], CHARS[103:123], CHARS[65:91], CHARS[48:58] = 1, 2, 3, 4
CHARS[[ord(c) for c in "+/_-"]] = 5
SHAPES, WORDS, SIGNS, FILES, CHANGES = 32 * 8, 4096, 128, 8, 8 * 8
SIZES = (SHAPES, WORDS, WORDS, SIGNS, FILES, WORDS, CHANGES)
NEVER = -1e9
FILE_CHARS = 5000  # of a training text that comes again with made-up secrets
LONG = 256  # tokens in a stretch that is decoded on its own

# Made-up secrets for training: each form's alphabet and range of lengths.
LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
FORMS = {
    "hex": ("abcdef" + DIGITS, 16, 40),
    "mixed": (LETTERS + LETTERS.upper() + DIGITS, 12, 44),
    "base64": (LETTERS + LETTERS.upper() + DIGITS + "+/", 20, 64),
    "lower": (LETTERS + DIGITS, 12, 36),
    "prefixed": (LETTERS + LETTERS.upper() + DIGITS, 16, 40),
}
CALLED = ("pwd: ", "pass=", "Authorization: Bearer ", "credential = '", "auth_key=", "private-key: ", "login ", "", "", "")


def patterns(text: str, hex_runs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns' finds."""
    found = [(a, 2, b) for a, b in hex_runs]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    return sorted(found)


class Tokens:
    """Tokens of some texts: runs of ASCII letters, digits and ``+/_-``, with their feature numbers."""

    def __init__(self, texts: list[str]):
        self.codes = Codes(texts)
        data = self.codes.data
        self.kinds = CHARS[np.minimum(data, 127)]
        self.kinds[data > 127] = 0
        self.starts, self.ends = runs(self.kinds > 0)
        self.text = self.codes.text_of(self.starts)
        held = np.zeros(len(self.starts), np.int64)
        for kind in range(1, 6):
            some = np.append(0, np.cumsum(self.kinds == kind, dtype=np.int32))
            held |= (some[self.ends] > some[self.starts]).astype(np.int64) << (kind - 1)
        sizes = self.ends - self.starts
        letters = np.maximum(self.kinds, 2)  # a-f count as other lower-case letters here
        turns = np.append(0, np.cumsum(letters[1:] != letters[:-1], dtype=np.int32))
        turns = np.searchsorted([1, 2, 3, 5, 8, 12, 18], turns[self.ends - 1] - turns[self.starts], "right")
        self.turns = turns * 8 + np.searchsorted([4, 8, 12, 16, 20, 24, 40], sizes, "right")
        self.shape = held * 8 + np.searchsorted([4, 8, 12, 16, 20, 24, 40], sizes, "right")
        odd = np.bincount(self.text[held & 0b11000 > 8], minlength=len(texts)) / np.maximum(1, np.bincount(self.text, minlength=len(texts)))
        self.file = np.minimum(odd * 16, FILES - 1).astype(np.int64)
        h = np.zeros(len(self.starts), np.uint64)
        for i in range(12):
            here = np.flatnonzero(sizes > i)
            h[here] = (h[here] ^ (data[self.starts[here] + i] | 32)) * FACTOR + np.uint64(1)
        self.word = (1 + mix(h) % np.uint64(WORDS - 1)).astype(np.int64)

    def features(self, at: np.ndarray) -> np.ndarray:
        """Feature numbers of the tokens at ``at``: shape, last word, word before, sign before, file, next word, changes of kind."""
        data = self.codes.data
        out = np.zeros((len(at), len(SIZES)), np.int64)
        out[:, 0] = self.shape[at]
        for back in (1, 2):
            other = np.maximum(at - back, 0)
            known = (at >= back) & (self.text[other] == self.text[at])
            out[:, back] = np.where(known, self.word[other], 0)
        before = data[np.maximum(self.starts[at] - 1, 0)]
        out[:, 3] = np.where((self.starts[at] > 0) & (before < SIGNS), before, 0)
        out[:, 4] = self.file[self.text[at]]
        after = np.minimum(at + 1, len(self.word) - 1)
        out[:, 5] = np.where((after > at) & (self.text[after] == self.text[at]), self.word[after], 0)
        out[:, 6] = self.turns[at]
        return out


def best_path(scores: list[list[float]], moves: list[list[float]]) -> list[int]:
    """The best tags of one stretch; for long ones this beats steps over all stretches at once."""
    best, back = [s + m for s, m in zip(scores[0], moves[OUTSIDE])], []
    for own in scores[1:]:
        came = [max(range(3), key=lambda old: best[old] + moves[old][tag]) for tag in range(3)]
        best = [own[tag] + best[old] + moves[old][tag] for tag, old in enumerate(came)]
        back.append(came)
    path = [max(range(3), key=lambda tag: best[tag] + moves[tag][OUTSIDE])]
    for came in reversed(back):
        path.append(came[path[-1]])
    return path[::-1]


@dataclass
class Field:
    """Weights of the random field: one table (feature number, tag) per feature, and tag-to-tag weights."""

    tables: list[np.ndarray]
    moves: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(table[features[..., i]] for i, table in enumerate(self.tables))

    def possible(self, scores: np.ndarray) -> np.ndarray:
        """Whether a best path may tag each token.

        A tagged span of a best path scores no less than the same tokens left
        outside. Here each token's gain counts the best tag-to-tag weights, so
        a token in no span with a gain is outside for certain.
        """
        moves = self.moves
        enter = (moves[:, BEGIN] - moves[:, OUTSIDE]).max()
        leave = (moves[BEGIN:, :INSIDE] - moves[OUTSIDE, :INSIDE]).max()
        begin = scores[:, BEGIN] - scores[:, OUTSIDE] + enter + leave
        inside = np.cumsum(scores[:, INSIDE] - scores[:, OUTSIDE] + moves[BEGIN:, INSIDE].max() - moves[OUTSIDE, OUTSIDE])
        return np.maximum.accumulate(begin - inside) + np.maximum.accumulate(inside[::-1])[::-1] >= -1e-3

    def tags(self, tokens: Tokens) -> np.ndarray:
        """The best tag sequence of each text."""
        out = np.zeros(len(tokens.starts), np.int64)
        scores = self.emissions(tokens.features(np.arange(len(out))))
        at = np.flatnonzero(self.possible(scores))
        if not len(at):
            return out
        scores = scores[at]
        new = np.ones(len(at), bool)  # a settled token or another text lies before
        new[1:] = (np.diff(at) > 1) | (np.diff(tokens.text[at]) > 0)
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(at)))
        tag = np.zeros(len(at), np.int64)
        for a, n in zip(first[sizes > LONG].tolist(), sizes[sizes > LONG].tolist()):
            tag[a : a + n] = best_path(scores[a : a + n].tolist(), self.moves.tolist())
        first, sizes = first[sizes <= LONG], sizes[sizes <= LONG]
        best = np.empty((len(at), 3))
        back = np.zeros((len(at), 3), np.int64)
        best[first] = scores[first] + self.moves[OUTSIDE]
        for i in range(1, int(sizes.max(initial=0))):
            now = first[sizes > i] + i
            ways = best[now - 1][:, :, None] + self.moves
            back[now], best[now] = ways.argmax(axis=1), scores[now] + ways.max(axis=1)
        last = first + sizes - 1
        tag[last] = (best[last] + self.moves[:, OUTSIDE]).argmax(axis=1)
        for i in range(int(sizes.max(initial=0)) - 1, 0, -1):
            now = first[sizes > i] + i
            tag[now - 1] = back[now, tag[now]]
        out[at] = tag
        return out


def made_up(rng: random.Random, forms: tuple[str, ...]) -> str:
    """A random secret of one of the forms."""
    form = rng.choice(forms)
    signs, least, most = FORMS[form]
    value = "".join(rng.choices(signs, k=rng.randint(least, most)))
    return f"{''.join(rng.choices(LETTERS, k=rng.randint(2, 4)))}_{value}" if form == "prefixed" else value


def with_secrets(text: str, rng: random.Random, forms: tuple[str, ...], each: int = 500) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with a made-up secret after about every ``each`` characters, and where these stand."""
    parts, spans, at, size = [], [], 0, 0
    while (space := text.find(" ", at + rng.randint(1, 2 * each))) >= 0:
        name, value = rng.choice(CALLED), made_up(rng, forms)
        parts += [text[at : space + 1], name, value]
        size += space + 1 - at + len(name)
        spans.append((size, KINDS.index("tagged"), size + len(value)))
        size, at = size + len(value), space
    return "".join(parts) + text[at:], spans


def stretches(texts: list[str], spans: list[list[tuple[int, int, int]]], reach: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of the tokens around those with a digit, in the patterns' finds and in ``spans``; of more than ``most`` stretches, that many at even steps."""
    tokens = Tokens(texts)
    truth = np.zeros(len(tokens.starts), np.int64)
    for i, found in enumerate(pattern_spans(texts, tokens)):
        for start, kind, end in found + spans[i]:
            a, b = np.searchsorted(tokens.starts, [tokens.codes.starts[i] + start, tokens.codes.starts[i] + end])
            if kind == 0:  # the name before the value is no secret
                a = max(a, b - 1 - texts[i][start:end].rstrip("=.").split("=")[-1].strip("\"' ").count("."))
            truth[a:b] = INSIDE
            truth[a : a + 1] = BEGIN
    truth[1:][(truth[1:] == INSIDE) & (truth[:-1] == OUTSIDE)] = BEGIN
    centres = np.flatnonzero((tokens.shape // 8 & 8 > 0) | (truth > 0) | (np.arange(len(truth)) % 400 == 0))
    centres = centres[(centres >= reach) & (centres < len(truth) - reach)]
    at = thinned(centres, most)[:, None] + np.arange(-reach, reach + 1)
    return tokens.features(at.ravel()).reshape(*at.shape, len(SIZES)).astype(np.int16), truth[at].astype(np.int8)


def thinned(rows: np.ndarray, most: int) -> np.ndarray:
    return rows if len(rows) <= most else rows[np.linspace(0, len(rows) - 1, most).astype(np.int64)]


def fit(texts: list[str], reach: int = 4, rounds: int = 50, rate: float = 0.3, most_stretches: int = 10_000, forms: tuple[str, ...] = tuple(FORMS)) -> Field:
    """Maximum likelihood by gradient steps over the stretches around tokens with a digit.

    Where there are more than ``most_stretches``, as in long tables of numbers,
    that many are taken at even steps. ``forms`` names the made-up secrets. Texts
    are read a few at a time, to keep the memory for their tokens small.
    """
    rng, parts = random.Random(0), []
    for a in range(0, len(texts), 100):
        some = texts[a : a + 100]
        copies = [with_secrets(text[:FILE_CHARS], rng, forms) for text in some if forms]
        for own in ([(text, []) for text in some], copies):
            if own:
                parts.append(stretches([text for text, _ in own], [spans for _, spans in own], reach, most_stretches))
    features, truth = (thinned(np.concatenate(x), most_stretches).astype(np.int64) for x in zip(*parts)) if parts else (np.empty((0, 1, 1), np.int64),) * 2
    tables, moves = [np.zeros((n, 3)) for n in SIZES], np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = NEVER
    if not len(truth):
        tables[0][:, OUTSIDE] = 100
        return Field(tables, moves)
    truth[:, 0] = np.where(truth[:, 0] == INSIDE, BEGIN, truth[:, 0])
    field, n, size = Field(tables, moves), *truth.shape
    seen = [np.full(t.shape, 1e-3) for t in tables] + [np.full((3, 3), 1e-3)]
    free = moves > NEVER
    for _ in range(rounds):
        scores = field.emissions(features)
        ahead, behind = np.empty((n, size, 3)), np.zeros((n, size, 3))
        ahead[:, 0] = scores[:, 0]
        for i in range(1, size):
            ahead[:, i] = scores[:, i] + np.logaddexp.reduce(ahead[:, i - 1, :, None] + field.moves, axis=1)
            j = size - 1 - i
            behind[:, j] = np.logaddexp.reduce(field.moves + (scores[:, j + 1] + behind[:, j + 1])[:, None, :], axis=2)
        norm = np.logaddexp.reduce(ahead[:, -1], axis=1)
        wrong = np.exp(ahead + behind - norm[:, None, None])
        np.subtract.at(wrong.reshape(-1, 3), (np.arange(n * size), truth.ravel()), 1)
        steps = []
        for i, table in enumerate(tables):
            steps.append(np.stack([np.bincount(features[..., i].ravel(), wrong[..., tag].ravel(), len(table)) for tag in range(3)], axis=1) / n + 1e-5 * table)
        pairs = np.exp(ahead[:, :-1, :, None] + field.moves + (scores + behind)[:, 1:, None, :] - norm[:, None, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
        steps.append(np.where(free, pairs / n, 0))
        for weights, step, square in zip([*tables, field.moves], steps, seen):
            square += step**2
            weights -= rate * step / np.sqrt(square)
    return field


def pattern_spans(texts: list[str], tokens: Tokens) -> list[list[tuple[int, int, int]]]:
    """The fixed patterns' finds in each text."""
    starts, ends = runs((tokens.kinds == 1) | (tokens.kinds == 4))
    long = ends - starts >= 24
    starts, ends = starts[long], ends[long]
    hexes: dict[int, list] = {}
    for i, a, b in zip(tokens.codes.text_of(starts).tolist(), starts.tolist(), ends.tolist()):
        hexes.setdefault(i, []).append((a - int(tokens.codes.starts[i]), b - int(tokens.codes.starts[i])))
    return [patterns(text, hexes.get(i, [])) for i, text in enumerate(texts)]


def spans(texts: list[str], field: Field) -> list[list[tuple[int, int, int]]]:
    """All (start, kind, end): the patterns' finds, and what tagged spans hold besides them."""
    tokens = Tokens(texts)
    found = pattern_spans(texts, tokens)
    tags = field.tags(tokens)
    begins = np.flatnonzero(tags == BEGIN)
    others = np.append(np.flatnonzero(tags != INSIDE), len(tags))
    lasts = others[np.searchsorted(others, begins, "right")] - 1
    for i, a, b in zip(tokens.text[begins].tolist(), tokens.starts[begins].tolist(), tokens.ends[lasts].tolist()):
        a, b = a - int(tokens.codes.starts[i]), min(b - int(tokens.codes.starts[i]), len(texts[i]))
        rest = []
        for start, _, end in [*found[i], (b, 0, b)]:
            if a < min(start, b) and TOKEN.search(texts[i], a, min(start, b)):
                rest.append((a, 3, min(start, b)))
            a = max(a, end)
        if rest:
            found[i] = sorted([*found[i], *rest])
    return found


def trained(docs: DataFrame, most_texts: int = 2000) -> Field:
    """A field fitted to the ``most_texts`` documents whose ids hash lowest.

    Of a large table only the part of the hash range that holds about twice as
    many is sorted, so the texts sent to one task don't grow with the table.
    """
    rows, order = docs.where("text is not null").select("doc_id", "text"), F.xxhash64("doc_id")
    count = rows.count()
    if count > 2 * most_texts:
        rows = rows.where(order < int(2**65 * most_texts / count) - 2**63)
    rows = rows.orderBy(order, F.xxhash64("text")).limit(most_texts)
    return fit(rows.toArrow()["text"].to_pylist())


def scan(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with an array column ``secrets`` of (kind, start, end), by start and then kind."""
    schema = docs.select("*", F.lit(None).cast("array<struct<kind:string,start:long,end:long>>").alias("secrets")).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            found = spans([t or "" for t in batch["text"].to_pylist()], field)
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own] for own in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, schema)


def redacted(docs: DataFrame, field: Field, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            texts = batch["text"].to_pylist()
            for i, own in enumerate(spans([t or "" for t in texts], field)):
                at, parts = 0, []
                for start, _, end in own:
                    if start >= at:
                        parts += [texts[i][at:start], mark]
                    at = max(at, end)
                if own:
                    texts[i] = "".join(parts) + texts[i][at:]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
