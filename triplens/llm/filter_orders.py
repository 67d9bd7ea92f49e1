"""How filters interact: what each one removes in every order in which they can run.

A document is described by its mask, the set of filters that it fails. In a
given order, the first filter of the mask removes it. All orders that begin
with some filters outside the mask and then one of its own lie next to each
other in lexicographic order, so each mask covers a few intervals of ranks at
each step. Counts go into a difference array at both ends of an interval, and
running sums over the ranks give what every order removes at every step. The
documents are read once, whatever the number of orders.

``failures`` describes the documents by five filters for plain text. Null text
counts as empty and a null source as the empty one. Of rows with equal text the
one with the smallest id (null first) is the original and the others are
copies, also where rows repeat an id. Repeated labels of a document count once,
and as 1 if any of them is. Tables without rows give no rows.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ("documents", "good", "toxic")


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails: A too short, B repetitive, C shouting, D holds symbols of markup and code."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 2 * F.size(F.array_distinct(words)) < F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): documents of each source by the filters A to E that they fail.

    E fails copies of a document with a smaller id anywhere in the table. Copies
    are counted as all documents less the originals, which are minima by text, so
    no group of copies is ever gathered.
    """
    text = F.coalesce("text", F.lit(""))
    mask = F.concat(*[F.when(fails, name).otherwise("") for name, fails in text_filters(text).items()])
    labels = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))])
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("same"), mask.alias("mask"))
    rows = written(rows.join(labels, "doc_id", "left").fillna(0, ["good", "toxic"]).withColumn("documents", F.lit(1)), "filter_masks")
    totals = [F.sum(c).alias(c) for c in COUNTS]
    every = rows.groupBy("part", "mask").agg(*totals)
    originals = rows.groupBy("same").agg(F.min(F.struct("doc_id", "part", "mask", *COUNTS)).alias("first")).select("first.*")
    originals = originals.groupBy("part", "mask").agg(*totals)
    copy = F.concat("mask", F.lit("E")).alias("mask")
    less = originals.select("part", copy, *[(-F.col(c)).alias(c) for c in COUNTS])
    return originals.unionByName(every.select("part", copy, *COUNTS)).unionByName(less).groupBy("part", "mask").agg(*totals)


def first_rank(start: str, filters: str) -> int:
    """Lexicographic rank of the first order of ``filters`` that begins with ``start`` (its Lehmer code)."""
    left, rank = sorted(filters), 0
    for name in start:
        rank += left.index(name) * factorial(len(left) - 1)
        left.remove(name)
    return rank


def intervals(filters: str) -> list[tuple[str, str, int, int, int]]:
    """(mask, filter, step, low, high): the ranks low to high - 1 in which the filter, at that step, removes the mask's documents."""
    out = []
    for mask in ("".join(m) for n in range(1, len(filters) + 1) for m in combinations(filters, n)):
        others = [f for f in filters if f not in mask]
        for step in range(1, len(others) + 2):
            for before in permutations(others, step - 1):
                for name in mask:
                    low = first_rank("".join(before) + name, filters)
                    out.append((mask, name, step, low, low + factorial(len(filters) - step)))
    return out


def removed_by_order(masks: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter removes, in every order and for each part.

    ``masks`` has (part, mask, documents, good, toxic), where a mask lists failed
    filters in the order of ``filters``. One row per part, order and step: documents
    kept after the step and removed by it, those that fail its filter but went
    earlier or that fail it alone, good and toxic ones removed, and the filter's
    removals summed over all orders.
    """
    spark = masks.sparkSession
    spans = spark.createDataFrame(intervals(filters), "mask string, filter string, step int, low int, high int")
    orders = [("".join(o), rank, step, o[step - 1]) for rank, o in enumerate(permutations(sorted(filters))) for step in range(1, len(filters) + 1)]
    orders = spark.createDataFrame(orders, "filter_order string, rank int, step int, filter string")
    covered = masks.join(F.broadcast(spans), "mask")  # both tables are fixed by the number of filters
    ends = F.explode(F.array(F.struct(F.col("low").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("high").alias("rank"), F.lit(-1).alias("sign"))))
    steps = covered.select("part", "step", *COUNTS, ends.alias("end")).groupBy("part", "step", "end.rank").agg(
        *[F.sum(F.col(c) * F.col("end.sign")).alias(f"{c}_change") for c in COUNTS])
    of_part = masks.groupBy("part").agg(F.sum("documents").alias("all"), *[
        F.sum(F.when(F.col("mask").contains(f), F.col("documents")).otherwise(0)).alias(f"fails_{f}") for f in filters], *[
        F.sum(F.when(F.col("mask") == f, F.col("documents")).otherwise(0)).alias(f"only_{f}") for f in filters])
    own = lambda kind: F.coalesce(*[F.when(F.col("filter") == f, F.col(f"{kind}_{f}")) for f in filters])
    ranks = F.explode(F.sequence(F.lit(0), F.lit(factorial(len(filters)) - 1))).alias("rank")
    cells = of_part.select("*", ranks).join(F.broadcast(orders), "rank").select("part", "filter_order", "rank", "step", "filter", "all", own("fails").alias("fails"), own("only").alias("unique_fails"))
    up_to = Window.partitionBy("part", "step").orderBy("rank")
    cells = cells.join(steps, ["part", "step", "rank"], "left").select(
        *cells.columns, *[F.coalesce(F.sum(f"{c}_change").over(up_to), F.lit(0)).alias(f"{c}_removed") for c in COUNTS])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    removed = F.col("documents_removed")
    return cells.select(
        "part", "filter_order", "step", (F.col("all") - F.sum(removed).over(so_far)).alias("kept"), removed.alias("removed"),
        (F.col("fails") - removed).alias("redundant"), "unique_fails", F.col("good_removed").alias("good_lost"),
        F.col("toxic_removed").alias("toxic_lost"), F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"))
