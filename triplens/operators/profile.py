"""Column profiles and distribution statistics of the trip history.

Exact statistics use Spark's exact aggregates (``percentile`` keeps one
counter per distinct value). Each result is computed in one or two
aggregation passes; wide profiles unpivot the table into (column, value)
pairs so a single shuffle with map-side de-duplication serves all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.operators.ranking import global_rank, top_k
from triplens.session import checkpoint_dir

NUMERIC_HISTORY_COLUMNS = ["DelayMinutes", "DurationActualMinutes", "DistanceKm", "start_hour",
                           "start_day_of_month", "start_month", "is_weekday", "is_delayed"]
CORRELATION_COLUMNS = ["DurationActualMinutes", "DistanceKm", "start_hour", "start_day_of_month",
                       "start_month", "is_weekday", "is_delayed"]


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value (NULL is a value), most frequent first, ranked 1..n."""
    counts = (df.groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("trips")))
    order = [F.col("trips").desc(), F.col("value").asc_nulls_last()]
    return global_rank(counts, order).select("rank", "value", "trips")


def _as_text_pairs(df: DataFrame, columns) -> DataFrame:
    """(column_name, value as text, is_null) for every cell of ``columns``."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.col(c).isNull().alias("is_null"))
        for c in columns]))
    return df.select(cells.alias("_c")).select("_c.*")


def column_profile(df: DataFrame, columns=None) -> DataFrame:
    """Type, rows, NULLs and exact distinct values (NULL counted once) per column.

    Cells are unpivoted to (column, value) and de-duplicated by one
    aggregate, whose map-side partial stage already removes repeats.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    per_value = (_as_text_pairs(df, columns)
                 .groupBy("column_name", "value", "is_null")
                 .agg(F.count(F.lit(1)).alias("_n")))
    prof = (per_value.groupBy("column_name")
            .agg(F.sum("_n").alias("rows"),
                 F.sum(F.when(F.col("is_null"), F.col("_n")).otherwise(0)).alias("nulls"),
                 F.count(F.lit(1)).alias("distinct_values")))
    type_rows = df.sparkSession.createDataFrame(
        [(c, types[c], i) for i, c in enumerate(columns)], "column_name string, data_type string, _pos int")
    return (F.broadcast(type_rows).join(prof, "column_name", "left")
            .select("column_name", "data_type",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    "_pos")
            .orderBy("_pos").drop("_pos"))


def approx_column_profile(df: DataFrame, columns=None, rsd: float = 0.01) -> DataFrame:
    """Like ``column_profile`` but distinct counts come from HyperLogLog++ sketches.

    One aggregation pass with fixed-size sketches; no unpivot, no shuffle of
    values. ``rsd`` is the sketch's relative standard deviation.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
                 F.approx_count_distinct(c, rsd).alias(f"_d{i}")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"),
                 (F.col(f"_d{i}") + F.when(F.col(f"_n{i}") > 0, 1).otherwise(0))
                 .cast("bigint").alias("distinct_values"))
        for i, c in enumerate(columns)]))
    return one.select(rows.alias("r")).select("r.*")


def cardinality_extremes(profile: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest- and k highest-cardinality columns of a profile."""
    low = top_k(profile, [F.col("distinct_values").asc(), F.col("column_name").asc()], k)
    high = top_k(profile, [F.col("distinct_values").desc(), F.col("column_name").asc()], k)
    cols = ["side", "rank", "column_name", "distinct_values"]
    return (low.withColumn("side", F.lit("low")).select(*cols)
            .unionByName(high.withColumn("side", F.lit("high")).select(*cols)))


def describe(df: DataFrame, columns=NUMERIC_HISTORY_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_m{i}"),
                 F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
                 F.percentile(x, [0.25, 0.5, 0.75]).alias(f"_q{i}"), F.max(x).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("count"),
                 F.col(f"_m{i}").alias("mean"),
                 F.when(F.col(f"_c{i}") >= 2, F.col(f"_s{i}")).alias("std"),
                 F.col(f"_lo{i}").alias("min"), F.col(f"_q{i}")[0].alias("q25"),
                 F.col(f"_q{i}")[1].alias("q50"), F.col(f"_q{i}")[2].alias("q75"),
                 F.col(f"_hi{i}").alias("max"))
        for i, c in enumerate(columns)]))
    return one.select(rows.alias("r")).select("r.*")


def delay_summary(df: DataFrame, column: str = "DelayMinutes") -> DataFrame:
    d = F.col(column)
    return df.agg(F.count(d).alias("n"), F.avg(d).alias("mean_delay"),
                  F.percentile(d, 0.5).alias("median_delay"), F.max(d).alias("max_delay"))


def value_counts_once(df: DataFrame, column: str) -> DataFrame:
    """(x, n): how often each value occurs, nulls left out.

    Statistics that need several passes take them over these counts, so ``df`` is
    computed once and a common value is one row.
    """
    checkpoint_dir(df.sparkSession)
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("x")).agg(F.count("*").alias("n")).checkpoint()


def histogram(df: DataFrame, column: str = "DelayMinutes", bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins over the observed range; empty bins show 0.

    The maximum falls in the last bin; a constant column puts everything in bin 1.
    """
    counts = value_counts_once(df, column)
    rng = counts.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).where(F.col("lo").isNotNull())
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.when(F.col("width") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1, F.lit(bins)))
    trips = (counts.crossJoin(F.broadcast(rng))  # one row
             .groupBy(b.cast("int").alias("bin")).agg(F.sum("n").alias("trips")))
    spine = rng.select("lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    start = F.col("lo") + (F.col("bin") - 1) * F.col("width")
    return (spine.join(trips, "bin", "left")
            .select("bin", start.alias("bin_start"), (start + F.col("width")).alias("bin_end"),
                    F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def box_stats(df: DataFrame, column: str = "DelayMinutes", whisker: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whiskers (most extreme values within 1.5 IQR) and outlier count."""
    counts, x = value_counts_once(df, column), F.col("x")
    q = counts.agg(F.percentile(x, [0.25, 0.5, 0.75], F.col("n")).alias("_q"))
    q = q.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = (q.withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("_lf", F.col("q1") - whisker * F.col("iqr"))
         .withColumn("_hf", F.col("q3") + whisker * F.col("iqr")))
    w = counts.crossJoin(F.broadcast(q)).agg(
        F.min(F.when(x >= F.col("_lf"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hf"), x)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((x < F.col("_lf")) | (x > F.col("_hf")), F.col("n"))), F.lit(0)).alias("outliers"))
    return q.crossJoin(w).select("q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                                 "outliers")


def correlation_matrix(df: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    Each unordered pair is aggregated once and mirrored, so (a, b) equals
    (b, a) exactly. A constant side or fewer than two rows gives NULL.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(xa, xb).alias(f"_n{i}"), F.regr_sxy(xa, xb).alias(f"_sxy{i}"),
                 F.regr_sxx(xa, xb).alias(f"_sxx{i}"), F.regr_syy(xa, xb).alias(f"_syy{i}")]
    one = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        r = F.try_divide(F.col(f"_sxy{i}"), F.sqrt(F.col(f"_sxx{i}") * F.col(f"_syy{i}")))
        r = F.when(F.col(f"_n{i}") >= 2, r)
        n = F.col(f"_n{i}").cast("bigint")
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                n.alias("n"), r.alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                    n.alias("n"), r.alias("corr")))
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def ranked_by_correlation(matrix: DataFrame, target: str = "is_delayed") -> DataFrame:
    rows = matrix.where((F.col("col_b") == target) & (F.col("col_a") != target))
    order = [F.col("corr").desc_nulls_last(), F.col("col_a").asc()]
    ranked = rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))  # one row per column
    return ranked.select("rank", "col_a", "corr")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` history rows by (day, train id as text)."""
    return (df.orderBy(F.col("TripStartDate").asc(), F.col("AdvertisedTrainIdent").asc())
            .limit(n)
            .select("AdvertisedTrainIdent", "TripStartDate", "DepartureAdvertised",
                    "ArrivalAdvertised", "DelayMinutes", "is_delayed"))
