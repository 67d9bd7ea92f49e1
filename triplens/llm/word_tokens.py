"""Token ids of whole texts by a word-based tokenizer, with each distinct piece tokenized once.

For tokenizers that drop white space and never join a letter to ASCII
punctuation or a digit (as the pattern ``letters | one digit | other signs``
does), a text's ids are those of its pieces in a row. Pieces are found and
looked up for a whole batch at once; only unknown ones reach the tokenizer.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from triplens.llm.words import SPACE, span_hashes

LETTER, DIGIT, SIGN, QUOTE, OTHER = range(5)
KIND = np.full(256, SIGN, np.uint8)
KIND[[*range(65, 91), *range(97, 123)]] = LETTER
KIND[48:58] = DIGIT
KIND[39] = QUOTE
KIND[128:] = OTHER
CUT = np.zeros((5, 5), bool)  # between these kinds a piece may end; never inside what could be a contraction or a composed letter
CUT[LETTER, [DIGIT, SIGN, QUOTE]] = CUT[DIGIT, [LETTER, DIGIT, SIGN, QUOTE]] = CUT[SIGN, [LETTER, DIGIT]] = True
CUT = CUT.ravel()
MOST_KNOWN = 1_500_000


def pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Padded bytes, piece starts and ends, and whether a piece is letters only."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" " * 9, np.uint8)
    kind = KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # two-byte letters of Western European languages
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = LETTER
    space = SPACE[data]
    edge = (space[1:] != space[:-1]) | (CUT[kind[:-1] * np.uint8(5) + kind[1:]] & ~space[1:])
    edges = np.flatnonzero(edge) + 1
    solid = ~space[edges]
    starts, ends = edges[solid], np.append(edges[1:], len(data))[solid]
    letters = np.concatenate([[0], np.cumsum(kind != LETTER, dtype=np.int32)])
    return data, starts, ends, letters[ends] == letters[starts]


class WordTokenizer:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.keys, self.at, self.sizes, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def learn(self, keys: np.ndarray, words: list[str], simple: np.ndarray) -> None:
        """Tokenize new pieces; those of letters only go in long lines and are told apart by their word ends."""
        plain, rest = np.flatnonzero(simple), np.flatnonzero(~simple)
        lines = [" ".join(words[i] for i in plain[a : a + 2000]) for a in range(0, len(plain), 2000)]
        encode = lambda texts: [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.array([i for line in encode(lines) for i in line], np.uint32)
        stops = np.flatnonzero(self.ends[ids]) + 1
        assert len(stops) == len(plain), "a word of letters has more than one end"
        others = encode([words[i] for i in rest])
        sizes = np.empty(len(keys), np.int64)
        sizes[plain], sizes[rest] = np.diff(stops, prepend=0), [len(x) for x in others]
        at = np.empty(len(keys), np.int64)
        at[plain] = len(self.ids) + stops - sizes[plain]
        at[rest] = len(self.ids) + len(ids) + np.cumsum(sizes[rest]) - sizes[rest]
        self.ids = np.concatenate([self.ids, ids, np.array([i for x in others for i in x], np.uint32)])
        order = np.argsort(np.concatenate([self.keys, keys]), kind="stable")
        self.keys, self.at, self.sizes = (np.concatenate(x)[order] for x in ((self.keys, keys), (self.at, at), (self.sizes, sizes)))

    def encode(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text closed by ``end``, and each text's number of ids."""
        odd = {i: self.tokenizer.encode(t.decode(), add_special_tokens=False).ids for i, t in enumerate(texts) if any(s in t for s in self.special)}
        texts = [b"" if i in odd else t for i, t in enumerate(texts)]
        data, starts, ends, simple = pieces(texts)
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > MOST_KNOWN:
            self.forget()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw = data.tobytes()
            self.learn(keys[new], [raw[starts[i] : ends[i]].decode() for i in first[new]], simple[first[new]])
        at = np.searchsorted(self.keys, keys)
        sizes = self.sizes[at][which]
        text = np.searchsorted(1 + np.cumsum([0, *(len(t) + 1 for t in texts)]), starts, "right") - 1
        counts = np.bincount(text, weights=sizes, minlength=len(texts)).astype(np.int64) + 1
        for i, ids in odd.items():
            counts[i] = len(ids) + 1
        begins = np.cumsum(counts) - counts
        out = np.full(counts.sum(), end, np.uint32)
        done = np.cumsum(sizes) - sizes
        # A piece's ids stand after those of the pieces before it and one end for each earlier text.
        before = begins - np.append(0, np.cumsum(np.bincount(text, weights=sizes, minlength=len(texts)).astype(np.int64)))[:-1]
        places = np.repeat(before[text], sizes) + np.arange(sizes.sum())
        out[places] = self.ids[np.repeat(self.at[at][which] - done, sizes) + np.arange(sizes.sum())]
        for i, ids in odd.items():
            out[begins[i] : begins[i] + len(ids)] = ids
        return out, counts


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """This worker's tokenizer, which keeps what it has learned between tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]
