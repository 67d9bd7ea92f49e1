"""A hierarchical navigable small-world graph over one shard of unit vectors, searched for many queries at once."""

from __future__ import annotations

import io

import numpy as np

LINKS = 16
BUILD_BEAM = 48
AT_ONCE = 4  # beam entries expanded in one step
VISITED_CELLS = 1 << 25


class SmallWorld:
    """``levels[l]`` holds the neighbours (or -1) of the first nodes, which are those that reach level l."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors, levels

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> SmallWorld:
        """Nodes must come in random order, as the first ones form the upper levels."""
        n = len(vectors)
        sizes = [n]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        world = cls(vectors, [np.full((size, 2 * LINKS), -1, np.int32) for size in sizes])
        at = 0
        while at < n:
            upto = min(n, max(2 * at, 64), at + 2048)
            world.insert(at, upto)
            at = upto
        return world

    def insert(self, first: int, upto: int) -> None:
        entry = np.zeros((upto - first, 1), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            here = self.levels[level]
            own = np.arange(first, min(upto, len(here)))
            found, near = (np.empty((upto - first, 0), np.int64), np.empty((upto - first, 0), np.float32)) if first == 0 else self.walk(self.vectors[first:upto], entry, level, BUILD_BEAM)
            if first:
                entry = found[:, :AT_ONCE]
            if not len(own):
                continue
            among = self.vectors[own] @ self.vectors[own].T
            np.fill_diagonal(among, -2)
            best = np.argpartition(-among, min(BUILD_BEAM, len(own) - 1), axis=1)[:, :BUILD_BEAM] if len(own) > 1 else np.empty((1, 0), np.int64)
            ids = np.concatenate([found[: len(own)], own[best]], axis=1)
            ids[np.concatenate([near[: len(own)], np.take_along_axis(among, best, 1)], axis=1) <= -2] = -1
            here[own, :LINKS] = self.spread(own, ids, LINKS)
            self.answer(here, own)

    def answer(self, here: np.ndarray, own: np.ndarray) -> None:
        """Add the links back from the new nodes' neighbours, and thin out lists that overflow."""
        to, back = here[own, :LINKS].ravel().astype(np.int64), np.repeat(own, LINKS)
        to, back = to[to >= 0], back[to >= 0]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        nodes, starts, counts = np.unique(to, return_index=True, return_counts=True)
        for some in np.array_split(np.arange(len(nodes)), len(nodes) // 1024 + 1):
            if not len(some):
                continue
            width = int(min(counts[some].max(), 4 * LINKS))
            place = starts[some][:, None] + np.arange(width)
            new = np.where(np.arange(width) < counts[some][:, None], back[np.minimum(place, len(back) - 1)], -1)
            both = np.concatenate([here[nodes[some]], new], axis=1)
            here[nodes[some]] = self.spread(nodes[some], both, here.shape[1])

    def spread(self, nodes: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of each row's ``ids``: those no closer to a chosen one than to the node, then the nearest others."""
        ids = np.sort(ids, axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        ids[ids == nodes[:, None]] = -1
        near = np.einsum("ncd,nd->nc", self.vectors[ids], self.vectors[nodes])
        near[ids < 0] = -3
        order = np.argsort(-near, axis=1)[:, : 3 * LINKS]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        held = self.vectors[ids]
        between = held @ held.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            closest = np.where(kept[:, :i], between[:, i, :i], -4).max(axis=1, initial=-4)
            kept[:, i] = (near[:, i] > closest) & (ids[:, i] >= 0)
        order = np.argsort(~kept * 2 + (ids < 0) * 4, axis=1, kind="stable")[:, :most]
        out = np.full((len(nodes), most), -1, np.int64)
        out[:, : order.shape[1]] = np.take_along_axis(ids, order, 1)
        return out

    def walk(self, queries: np.ndarray, entry: np.ndarray, level: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query on one level, nearest first (-1 with -2 where fewer)."""
        here = self.levels[level]
        rows = max(16, VISITED_CELLS // len(here))
        parts = [self.walk_some(queries[a : a + rows], entry[a : a + rows], here, beam) for a in range(0, len(queries), rows)]
        return tuple(np.concatenate(p) for p in zip(*parts))

    def walk_some(self, queries, entry, here, beam):
        n = len(queries)
        each = np.arange(n)[:, None]
        seen = np.zeros((n, len(here) + 1), bool)  # the last column stands for no node
        seen[:, -1] = True
        ids, near = np.full((n, beam), -1, np.int64), np.full((n, beam), -2, np.float32)
        done = np.ones((n, beam), bool)
        new, active = entry, np.arange(n)
        while True:
            # Keep one of each node that is new to its query.
            new = np.sort(new, axis=1)
            fresh = ~seen[active[:, None], new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[active[:, None], new] = True
            score = np.einsum("ncd,nd->nc", self.vectors[new], queries[active])
            score[~fresh] = -2
            all_ids, all_near = np.concatenate([ids[active], new], axis=1), np.concatenate([near[active], score], axis=1)
            all_done = np.concatenate([done[active], ~fresh], axis=1)
            order = np.argsort(-all_near, axis=1)[:, :beam]
            ids[active], near[active], done[active] = (np.take_along_axis(x, order, 1) for x in (all_ids, all_near, all_done))
            active = active[~done[active].all(axis=1)]
            if not len(active):
                ids[near <= -2] = -1
                return ids, near
            next_ones = np.argsort(done[active], axis=1, kind="stable")[:, :AT_ONCE]
            open_ = ~np.take_along_axis(done[active], next_ones, 1)
            nodes = np.take_along_axis(ids[active], next_ones, 1)
            done[active[:, None], next_ones] = True
            new = np.where(open_[:, :, None], here[np.where(open_, nodes, 0)], -1).reshape(len(active), -1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros((len(queries), 1), np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            entry = self.walk(queries, entry, level, AT_ONCE * 2)[0][:, :AT_ONCE]
        return self.walk(queries, entry, 0, beam)

    def saved(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, vectors=self.vectors, **{f"level{i}": level for i, level in enumerate(self.levels)})
        return out.getvalue()

    @classmethod
    def loaded(cls, data: bytes) -> SmallWorld:
        held = np.load(io.BytesIO(data))
        return cls(held["vectors"], [held[f"level{i}"] for i in range(len(held.files) - 1)])
