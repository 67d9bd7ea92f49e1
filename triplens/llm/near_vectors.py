"""Near-duplicate vectors: links by cosine similarity and their components.

Distinct vectors are dealt into shards, each with a hierarchical navigable
small-world graph, and every vector is looked up in every shard. The width of the
search beam is set for each graph by an audit: queries planted near a sample of
its vectors are compared with all of them, and the beam widened until the search
finds their partners, however rare partners are in the table. A query whose
whole beam is within the limit is searched again with a wider one. Links are
confirmed in double precision.

A lookup gives each vector its number of links and joins the linked vectors of a
shard into trees, so what is written grows with the vectors and not with the
pairs. Looking up n vectors in all shards takes n * n / ``SHARD_BYTES`` steps; each
graph is sent once for every ``SLICE_BYTES`` of vectors.

Vectors that are null, zero, or hold null or non-finite components link with
nothing, as do rows without an id. Vectors of each length are searched among
their own. Equal vectors are one node and count as linked to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.components import components
from triplens.llm.small_world import SmallWorld
from triplens.llm.tables import written

SHARD_BYTES, LEAST_SHARDS = 96 << 20, 4  # of vectors in double precision; their graph takes as much again
SLICE_BYTES = 64 << 20  # of vectors that one task looks up
BEAM, AUDITED = 32, 256
COMPARED = 256  # queries compared with a whole shard at once


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def audited_beam(world: SmallWorld, exact: np.ndarray, least: float, recall: float) -> int:
    """The beam that finds the planted queries' partners, or 0 if only a comparison with the whole shard does.

    Each planted query lies between its vector and the limit. Those with few
    partners, which are lost more easily, are judged on their own.
    """
    rng = np.random.default_rng(0)
    some = exact[rng.permutation(len(exact))[:AUDITED]]
    near = (1 + least) / 2
    aside = rng.normal(size=some.shape)
    aside -= np.einsum("nd,nd->n", aside, some)[:, None] * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    planted = (near * some + np.sqrt(1 - near**2) * aside).astype(np.float32)
    partners = (planted @ world.vectors.T >= least).sum(axis=1)
    beam = BEAM
    while beam * 4 <= len(exact):
        found = (world.search(planted, beam)[1] >= least).sum(axis=1) / np.clip(partners, 1, beam)
        if all(found[group].mean() >= recall for group in ((partners > 0) & (partners <= BEAM), partners > BEAM) if group.any()):
            return beam
        beam *= 2
    return 0


def partners(world: SmallWorld, exact: np.ndarray, queries: np.ndarray, own: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query row, node) pairs with a cosine of at least ``least``, all of a query's at once; ``own`` is each query's own node, or -1, and no partner."""
    rough, low = queries.astype(np.float32), np.float32(least - 1e-5)

    def confirmed(row: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, node = row[own[row] != node], node[own[row] != node]
        true = np.concatenate([np.einsum("nd,nd->n", queries[row[a : a + 65536]], exact[node[a : a + 65536]]) for a in range(0, max(1, len(row)), 65536)]) >= least
        return row[true], node[true]

    left = np.arange(len(queries))
    while len(left) and beam and beam * 4 <= len(exact):
        again = []
        for a in range(0, len(left), 4096):
            some = left[a : a + 4096]
            ids, near = world.search(rough[some], beam)
            full = near[:, -1] >= low
            again.append(some[full])
            row, place = np.nonzero((near >= low) & ~full[:, None])
            yield confirmed(some[row], ids[row, place])
        left, beam = np.concatenate(again), 4 * beam
    for a in range(0, len(left), COMPARED):  # those with very many partners, or in a small shard
        row, node = np.nonzero(rough[left[a : a + COMPARED]] @ world.vectors.T >= low)
        yield confirmed(left[a + row], node)


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((up := parent[nodes]) != nodes).any():
        nodes = up
    return nodes


def linked_trees(found: Iterator[tuple[np.ndarray, np.ndarray]], copies: np.ndarray, queries: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's number of links, one of its partners (or -1), and each node's root among nodes that queries join."""
    links, partner, parent = np.zeros(queries, np.int64), np.full(queries, -1), np.arange(len(copies))
    for row, node in found:
        links += np.bincount(row, copies[node], queries).astype(np.int64)
        starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else []
        for query, own in zip(row[starts].tolist(), np.split(node, starts[1:])) if len(row) else []:
            tops = roots(parent, own)
            parent[tops] = tops.min()
            partner[query] = own[0]
    return links, partner, roots(parent, np.arange(len(copies)))


def near_duplicates(vectors: DataFrame, least: float = 0.95, recall: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("v")))
    nodes = written(rows.where("node is not null").groupBy("node").agg(F.first("v").alias("v"), F.count("*").alias("copies")), "vectors")
    total = nodes.agg(F.coalesce(F.sum(8 * F.size("v").cast("long")), F.lit(0))).first()[0]
    shards, parts = max(LEAST_SHARDS, total // SHARD_BYTES + 1), total // SLICE_BYTES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")  # nodes are hashes, so this is a random order
        exact = unit(matrix(table["v"]))
        world = SmallWorld.build(exact.astype(np.float32))
        held = [[table[c].to_numpy().tobytes()] for c in ("node", "copies")]
        return pa.table([table["shard"][:1], *held, [exact.tobytes()], [world.saved()], [audited_beam(world, exact, least, recall)]], ["shard", "nodes", "copies", "exact", "world", "beam"])

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asked) or not len(shard):
            return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "linked")})
        held, copies = (np.frombuffer(shard[c][0].as_py(), np.int64) for c in ("nodes", "copies"))
        exact = np.frombuffer(shard["exact"][0].as_py(), np.float64).reshape(len(held), -1)
        ids = asked["node"].to_numpy()
        own = np.minimum(np.searchsorted(held, ids), len(held) - 1)
        found = partners(SmallWorld.loaded(shard["world"][0].as_py()), exact, unit(matrix(asked["v"])), np.where(held[own] == ids, own, -1), least, shard["beam"][0].as_py())
        links, partner, root = linked_trees(found, copies, len(ids))
        some, inner = np.flatnonzero(partner >= 0), np.flatnonzero(root != np.arange(len(held)))
        return pa.table({"a": np.append(ids[some], held[inner]), "b": np.append(held[root[partner[some]]], held[root[inner]]), "linked": np.append(links[some], np.zeros(len(inner), np.int64))})

    of_length = F.size("v").cast("long") * shards  # the first shard of the vector's length
    shard = of_length + F.pmod(F.xxhash64("node"), F.lit(shards))
    worlds = written(nodes.select(shard.alias("shard"), "node", "copies", "v").groupBy("shard").applyInArrow(build, "shard long, nodes binary, copies binary, exact binary, world binary, beam long"), "worlds")
    asked = nodes.select(F.explode(F.sequence(of_length, of_length + (shards - 1))).alias("shard"), F.pmod(F.xxhash64("node", "copies"), F.lit(parts)).cast("int").alias("part"), "node", "v")
    worlds = worlds.select("*", every(parts).alias("part"))
    trees = written(asked.groupBy("shard", "part").cogroup(worlds.groupBy("shard", "part")).applyInArrow(search, "a long, b long, linked long"), "links")

    copies = nodes.select(F.col("node").alias("other"), "copies")
    linked = trees.groupBy(F.col("a").alias("of")).agg(F.sum("linked").alias("linked"))
    named = rows.select("id", "node").join(components(trees).toDF("member", "component"), F.col("node") == F.col("member"), "left")
    named = named.join(linked, F.col("node") == F.col("of"), "left").join(copies, F.col("node") == F.col("other"), "left")
    named = named.select("id", F.coalesce("component", "node").alias("component"), (F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
    least_id = named.where("component is not null").groupBy(F.col("component").alias("c")).agg(F.min("id").alias("least_id"))
    out = named.join(least_id, F.col("component") == F.col("c"), "left").withColumn("component_id", F.coalesce("least_id", "id"))
    return out.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
