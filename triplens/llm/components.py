"""Connected components of a graph given as edges, in rounds of joins and minima.

In each round every node picks the neighbour (or itself) that comes first in a
random order new to the round, and edges are drawn anew between the picks. That
shrinks any graph, long chains included, by a constant share a round. No
group of neighbours is ever gathered: a pick is a minimum, which combines
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b); a component is named by its smallest node."""
    edges = written(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "edges")
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("order"), F.col(c).alias("node"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        picks = written(both.groupBy(F.col("a").alias("old")).agg(F.min(F.least(order("a"), order("b")))["node"].alias("new")), "picks")
        roots = roots.join(picks, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
        edges = (edges.join(picks.toDF("a", "x"), "a").join(picks.toDF("b", "y"), "b")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a <> b").distinct())
        edges = written(edges, "edges")
    roots = written(roots, "roots")
    names = roots.groupBy(F.col("root").alias("of")).agg(F.min("node").alias("component"))
    return roots.join(names, F.col("root") == F.col("of")).select("node", "component")
