"""Exact top-k search by inner product over integer vectors, pruned by score bounds.

Each dimension is a query term whose postings are the rows' values there. For
one query, terms are ordered by how much they can change a score. Those at the
end are non-essential: even at their best they can't lift a row into the
current top k if all essential terms are at their worst. Essential terms are
scored for every row; the others are probed only for rows that can still
compete. Shards of rows are searched alone and their winners merged.

Ties go to the smaller id. A query's own id is no candidate. Vectors that are
null take no part; shorter ones count as filled up with zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_QUERIES = 1_024
PROBE = 8  # terms looked up between two prunings
FOUND = "query_id long, vec_id long, score long"


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Integer vectors as rows of one array, as floats where those are exact."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class Shard:
    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        exact = float(np.abs(rows).max(initial=0)) ** 2 * max(1, rows.shape[1]) < 2**53
        self.ids, self.rows = ids, rows.astype(np.float64) if exact else rows
        self.postings = np.ascontiguousarray(self.rows.T)  # each term's values in a row
        self.least, self.most = self.rows.min(axis=0), self.rows.max(axis=0)

    def top(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, best first."""
        query = query.astype(self.rows.dtype)
        ends = np.stack([query * self.least, query * self.most])
        low, high = ends.min(axis=0), ends.max(axis=0)
        terms = np.argsort(low - high, kind="stable")
        worst = np.append(0, np.cumsum(low[terms]))
        rest = np.append(np.cumsum(high[terms][::-1])[::-1], 0)  # the most that the terms from here on can add
        alive = np.flatnonzero(self.ids != own)
        seed = self.rows[alive[: 64 * k]] @ query
        bar = np.partition(seed, -k)[-k] if len(seed) > k else seed.min(initial=0)
        hopeless = worst + rest < bar
        done = int(np.argmax(hopeless)) if hopeless.any() else len(terms)
        score = (query[terms[:done]] @ self.postings[terms[:done]])[alive]
        while True:
            if len(score) > k:
                # Every row gains at least the other terms' worst, so the k-th best of those sums is a bar as well.
                bar = max(bar, np.partition(score, -k)[-k] + low[terms[done:]].sum())
                able = score + rest[min(done, len(terms))] >= bar
                alive, score = alive[able], score[able]
            if done >= len(terms):
                break
            more = terms[done : done + PROBE]
            score = score + self.rows[alive[:, None], more] @ query[more]
            done += PROBE
        best = np.lexsort((self.ids[alive], -score))[:k]
        return self.ids[alive[best]], score[best].astype(np.int64)


def top_inner_products(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) from frames of (vec_id long, terms array<long>)."""
    queries, rows = (df.where("vec_id is not null and terms is not null") for df in (queries.dropDuplicates(), rows))
    shards, blocks = rows.count() // SHARD_ROWS + 4, queries.count() // BLOCK_QUERIES + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "terms"), F.lit(n)).cast("int")  # both sides' keys must be of one type
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select(every(shards).alias("shard"), deal(blocks).alias("block"), "vec_id", "terms")
    held = rows.select(deal(shards).alias("shard"), "vec_id", "terms").select("*", every(blocks).alias("block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(held):
            width = max(matrix(t["terms"]).shape[1] for t in (asked, held))
            shard = Shard(held["vec_id"].to_numpy(), matrix(held["terms"], width))
            for own, query in zip(asked["vec_id"].to_pylist(), matrix(asked["terms"], width)):
                ids, scores = shard.top(own, query, k)
                out.append(pa.table({"query_id": np.full(len(ids), own), "vec_id": ids, "score": scores}))
        return pa.concat_tables(out) if out else pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})

    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
