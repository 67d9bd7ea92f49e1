"""Classifier evaluation as Spark aggregations.

Confusion counts are four conditional counts in one pass. The ROC curve is
exact: scores are first aggregated to one row per distinct score, the score
axis is range-partitioned, cumulative counts are taken inside each range and
shifted by the totals of the preceding ranges (one row per range, broadcast
back). No task ever holds more than one range of distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.columns import zero_share


def confusion(df: DataFrame, label: str, predicted: str, by=()) -> DataFrame:
    """tp, fp, tn, fn, accuracy and positive-class precision, recall, F1 (0 on 0/0)."""
    y, p = F.col(label), F.col(predicted)
    counts = df.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    return with_rates(counts)


def with_rates(counts: DataFrame) -> DataFrame:
    prec = zero_share("tp", F.col("tp") + F.col("fp"))
    rec = zero_share("tp", F.col("tp") + F.col("fn"))
    return (counts
            .withColumn("accuracy", zero_share(F.col("tp") + F.col("tn"),
                                               F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")))
            .withColumn("precision", prec).withColumn("recall", rec)
            .withColumn("f1", zero_share(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall"))))


def roc_points(df: DataFrame, label: str, score: str, ranges: int | None = None) -> DataFrame:
    """ROC points (threshold, tpr, fpr) plus the trapezoid AUC on every row.

    For a threshold t the positives are rows with score >= t; tied scores
    form one point; a first point (NULL threshold) sits at (0, 0).
    """
    from triplens.session import checkpoint_dir

    spark = df.sparkSession
    checkpoint_dir(spark)
    ranges = ranges or spark.sparkContext.defaultParallelism
    per_score = (df.where(F.col(score).isNotNull())
                 .groupBy(F.col(score).cast("double").alias("threshold"))
                 .agg(F.count_if(F.col(label) == 1).alias("_tp"),
                      F.count_if(F.col(label) != 1).alias("_fp")))
    totals = per_score.agg(F.coalesce(F.sum("_tp"), F.lit(0)).alias("_P"),
                           F.coalesce(F.sum("_fp"), F.lit(0)).alias("_N"))
    # Range ids come from the physical partition, so the ranged table is
    # checkpointed once: every later use sees the same ranges, a lost executor
    # cannot reshuffle rows between them, and later plans stay small.
    ranged = (per_score.repartitionByRange(ranges, F.col("threshold").desc())
              .withColumn("_r", F.spark_partition_id()).checkpoint(eager=True))
    within = Window.partitionBy("_r").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = (ranged.withColumn("_ctp", F.sum("_tp").over(within))
             .withColumn("_cfp", F.sum("_fp").over(within)))
    per_range = ranged.groupBy("_r").agg(F.sum("_tp").alias("_rtp"), F.sum("_fp").alias("_rfp"))
    # One row per range: this window is bounded by the number of ranges.
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_r", F.coalesce(F.sum("_rtp").over(before), F.lit(0)).alias("_otp"),
                               F.coalesce(F.sum("_rfp").over(before), F.lit(0)).alias("_ofp"))
    pts = (local.join(F.broadcast(offsets), "_r").crossJoin(F.broadcast(totals))
           .withColumn("_ctp", F.col("_ctp") + F.col("_otp"))
           .withColumn("_cfp", F.col("_cfp") + F.col("_ofp"))
           .withColumn("tpr", zero_share("_ctp", "_P"))
           .withColumn("fpr", zero_share("_cfp", "_N"))
           # Trapezoid between this point and the previous one, from cumulative counts.
           .withColumn("_area", zero_share("_fp", "_N")
                       * (zero_share("_ctp", "_P") + zero_share(F.col("_ctp") - F.col("_tp"), "_P"))
                       / 2)).checkpoint(eager=True)
    auc = pts.agg(F.coalesce(F.sum("_area"), F.lit(0.0)).alias("auc"))
    origin = spark.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                   F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"))
    return (pts.select("threshold", "tpr", "fpr").unionByName(origin)
            .crossJoin(F.broadcast(auc)))


def auc_of(df: DataFrame, label: str, score: str) -> DataFrame:
    """One-row DataFrame holding the exact ROC AUC."""
    return roc_points(df, label, score).select("auc").limit(1)
