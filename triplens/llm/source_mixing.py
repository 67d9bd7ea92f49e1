"""Mixing of sources to target weights by temperature.

Each source's weight is its share of tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), normalised. The exponent is found by
bisection: the smallest at which no document is used more than ``most_repeats``
times, or the one at which the weights' entropy is ``entropy``. The budget is
the smallest that uses every document at least once, unless given.

A source whose budget is r times its tokens is used in whole epochs, and then
in part: the documents that come first in the last epoch's permutation until
the budget is met. Every epoch is a permutation of its own. All sources run
through their epochs at a steady pace over ``block`` numbers, so each block
holds the target mixture.

Tokens are words. A null source is a source of its own, and sources without
any token are used once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplens.llm.tables import written

CUTS = 15  # exponents tried in one pass, which is four steps of bisection
PASSES = 6
BLOCK_TOKENS = 4_000_000
SLICES = 4096


def measures(totals: DataFrame, exponents: list[float], whole: int) -> list[dict]:
    """For each exponent: the weights' norm, their entropy, and the range of a source's use relative to its size."""
    share = F.col("tokens") / F.lit(whole)
    sums = []
    for i, t in enumerate(exponents):
        raised = F.pow(share, F.lit(t))
        sums += [F.sum(raised).alias(f"z{i}"), F.sum(raised * F.log(share)).alias(f"l{i}"), F.max(raised / share).alias(f"most{i}"), F.min(raised / share).alias(f"least{i}")]
    row = totals.where("tokens > 0").agg(*sums).first()
    return [{"norm": row[f"z{i}"], "entropy": math.log(row[f"z{i}"]) - t * row[f"l{i}"] / row[f"z{i}"], "most": row[f"most{i}"], "least": row[f"least{i}"]} for i, t in enumerate(exponents)]


def exponent(totals: DataFrame, whole: int, most_repeats: float | None, entropy: float | None, budget: float | None) -> tuple[float, dict]:
    """The smallest exponent within the limit, with its measures; 1 if none is."""
    def within(m: dict) -> bool:
        if entropy is not None:
            return m["entropy"] <= entropy
        repeats = m["most"] / m["least"] if budget is None else m["most"] / m["norm"] * budget / whole
        return repeats <= most_repeats * (1 + 1e-9)

    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / (CUTS + 1) for i in range(CUTS + 2)]
        fits = [within(m) for m in measures(totals, tried, whole)]
        first = fits.index(True) if True in fits else CUTS + 1
        low, high = tried[max(0, first - 1)], tried[first]
        if first == 0:
            break
    return high, measures(totals, [high], whole)[0]


def mix_sources(docs: DataFrame, most_repeats: float | None = 1.5, entropy: float | None = None, budget: float | None = None,
                seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs`` as often as the mixture uses them, with epoch, block and place (their order in training) in a struct ``mix``."""
    if (most_repeats is None) == (entropy is None):
        raise ValueError("give either most_repeats or entropy")
    count = F.coalesce(tokens if tokens is not None else F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    sizes = written(docs.select("source", "doc_id", F.xxhash64("text").alias("text_key"), count.alias("tokens")), "sizes")
    totals = written(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "totals")
    whole = totals.agg(F.sum("tokens")).first()[0] or 0
    if not whole:
        uses = totals.select(F.col("source").alias("name"), F.lit(1.0).alias("uses"))
        blocks = 1
    else:
        power, found = exponent(totals, whole, most_repeats, entropy, budget)
        budget = budget if budget is not None else whole * found["norm"] / found["least"]
        weight = F.pow(F.col("tokens") / whole, F.lit(power)) / found["norm"]
        uses = totals.select(F.col("source").alias("name"), F.when(F.col("tokens") > 0, weight * budget / F.col("tokens")).otherwise(1.0).alias("uses"))
        uses = uses.withColumn("uses", F.when(F.abs(F.col("uses") - F.round("uses")) < 1e-9, F.round("uses")).otherwise(F.col("uses")))
        blocks = int(budget // BLOCK_TOKENS) + 1

    # Where each source's last epoch ends: the slice of places in which its budget runs out, then the document.
    own = F.pmod(F.xxhash64(F.lit(seed), F.floor("uses"), F.col("doc_id"), F.col("text_key")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    placed = (sizes.join(uses, F.col("source").eqNullSafe(F.col("name"))).where("uses > floor(uses)")
              .select("name", "tokens", "uses", own.alias("place")).withColumn("slice", F.floor(F.col("place") * SLICES)))
    sliced = placed.groupBy("name", "slice").agg(F.sum("tokens").alias("held"), F.first("uses").alias("uses"))
    by_slice = Window.partitionBy("name").orderBy("slice")
    upto = (sliced.withColumn("after", F.sum("held").over(by_slice)).withColumn("all", F.sum("held").over(Window.partitionBy("name")))
            .withColumn("due", (F.col("uses") - F.floor("uses")) * F.col("all")).where("after >= due and after - held < due")
            .select(F.col("name").alias("of"), F.col("slice").alias("last"), "due", (F.col("after") - F.col("held")).alias("before")))
    inner = Window.partitionBy("name").orderBy("place")
    ends = (placed.join(upto, F.col("name").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("last")))
            .withColumn("after", F.col("before") + F.sum("tokens").over(inner)).where("after >= due")
            .groupBy(F.col("name").alias("of")).agg(F.min("place").alias("end")))
    plan = written(uses.join(ends, F.col("name").eqNullSafe(F.col("of")), "left").select("name", "uses", F.coalesce("end", F.lit(-1.0)).alias("end")), "plan")

    rows = docs.select(F.struct("*").alias("row")).join(plan.select(F.struct("name", "uses", "end").alias("plan")), F.col("row.source").eqNullSafe(F.col("plan.name")))
    rows = rows.select("row", "plan", F.explode(F.sequence(F.lit(0), F.floor("plan.uses").cast("int"))).alias("epoch"))
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("epoch").cast("long"), F.col("row.doc_id"), F.xxhash64("row.text")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rows = rows.withColumn("place", place)
    whole_epoch = F.col("epoch") < F.floor("plan.uses")
    at = F.least((F.col("epoch") + F.col("place")) / F.col("plan.uses"), F.lit(1 - 1e-12))
    chosen = F.struct(F.col("epoch"), F.floor(at * blocks).alias("block"), at.alias("place"))
    return rows.where(whole_epoch | (F.col("place") <= F.col("plan.end"))).select("row.*", chosen.alias("mix"))
