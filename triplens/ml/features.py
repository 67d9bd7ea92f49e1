"""Model features: 13 leak-free columns and the six-minute delay label.

Category columns are encoded as the 0-based rank of a value among the
distinct non-NULL values of a fit set in code-point order; NULL and unseen
values get the number of classes. The code table is built with Spark
(unpivot, de-duplicate, rank per column) and has one row per distinct
category value, so it stays small and is joined back as a broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.columns import model_label, rush_hour_flag, station_code, weekday_flag
from triplens.operators.stations import small_side
from triplens.session import checkpoint_dir

CATEGORY_COLUMNS = ["LocationSignatureDeparture", "LocationSignatureArrival", "Operator",
                    "TrainOwner", "trip_typeoftraffic", "departure_station", "arrival_station"]
STATION_COLUMNS = CATEGORY_COLUMNS[:2]
NUMERIC_FEATURES = ["DistanceKm", "start_hour", "start_day_of_month", "start_month", "is_weekday",
                    "is_rush_hour"]
ENCODED = [f"{c}_encoded" for c in CATEGORY_COLUMNS]
FEATURES = NUMERIC_FEATURES + ENCODED
LABEL = "is_delayed_6min"
TRIP_KEY = ["AdvertisedTrainIdent", "TripStartDate"]


def raw_features(history: DataFrame) -> DataFrame:
    """Key, numeric features, raw category values and the label of every trip."""
    return history.select(
        *TRIP_KEY,
        F.col("DistanceKm").cast("double").alias("DistanceKm"),
        F.col("start_hour").cast("int").alias("start_hour"),
        F.col("start_day_of_month").cast("int").alias("start_day_of_month"),
        F.col("start_month").cast("int").alias("start_month"),
        F.col("is_weekday").cast("int").alias("is_weekday"),
        rush_hour_flag("start_hour").alias("is_rush_hour"),
        *[F.col(c).cast("string").alias(c) for c in CATEGORY_COLUMNS],
        model_label("DelayMinutes").alias(LABEL),
    )


def fit_codes(fit_rows: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, code, classes) for every distinct non-NULL value of ``columns``."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    distinct = (fit_rows.select(cells.alias("_c")).select("_c.*")
                .where(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("column_name").orderBy("value")
    return (distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("classes", F.count(F.lit(1)).over(Window.partitionBy("column_name"))
                        .cast("int")))


def code_listing(codes: DataFrame) -> DataFrame:
    """Every value with its code plus one NULL row per column holding the unknown code."""
    unknown = (codes.groupBy("column_name").agg(F.max("classes").alias("classes"))
               .select("column_name", F.lit(None).cast("string").alias("value"),
                       F.col("classes").alias("code"), "classes"))
    return codes.select("column_name", "value", "code", "classes").unionByName(unknown)


def apply_codes(df: DataFrame, codes: DataFrame, columns=CATEGORY_COLUMNS,
                all_columns=CATEGORY_COLUMNS) -> DataFrame:
    """Add ``<column>_encoded`` for each category column; NULL or unseen -> classes.

    The code table (one row per distinct category value) is materialised
    once, its size checked once, and then joined to every column. A column
    absent from the fit set has 0 classes, so all its values get 0.
    """
    spark = df.sparkSession
    spine = spark.createDataFrame([(c,) for c in all_columns], "column_name string")
    unknown = (codes.groupBy("column_name").agg(F.max("classes").alias("_n")))
    unknown = (spine.join(unknown, "column_name", "left")
               .select("column_name", F.lit(None).cast("string").alias("value"),
                       F.coalesce("_n", F.lit(0)).cast("int").alias("code")))
    checkpoint_dir(spark)
    table = small_side(codes.select("column_name", "value", "code").unionByName(unknown).checkpoint())
    out = df
    for c in columns:
        known = table.where((F.col("column_name") == c) & F.col("value").isNotNull()).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        n = table.where((F.col("column_name") == c) & F.col("value").isNull()).select(
            F.col("code").alias(f"_n_{c}"))
        out = (out.join(known, out[c] == F.col(f"_v_{c}"), "left").crossJoin(n)
               .withColumn(f"{c}_encoded",
                           F.coalesce(F.col(f"_code_{c}"), F.col(f"_n_{c}")).cast("int"))
               .drop(f"_v_{c}", f"_code_{c}", f"_n_{c}"))
    return out


def feature_matrix(history: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """The 13 features in order plus the label; encoders fitted on ``fit_rows`` (default: all)."""
    # The feature rows feed both the code table and the encoding: materialise
    # them once in the checkpoint folder (no executor memory held afterwards).
    checkpoint_dir(history.sparkSession)
    raw = raw_features(history).checkpoint(eager=True)
    codes = fit_codes(raw if fit_rows is None else raw_features(fit_rows))
    enc = apply_codes(raw, codes)
    return enc.select(*TRIP_KEY, *FEATURES, LABEL)


def test_flag(df: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """``is_test`` from a seeded hash of the trip key: stable under any partitioning."""
    h = F.pmod(F.xxhash64(F.col("AdvertisedTrainIdent"), F.col("TripStartDate"), F.lit(int(seed))),
               F.lit(1_000_000))
    return df.withColumn("is_test", h < F.lit(int(round(test_share * 1_000_000))))


def filled(df: DataFrame, columns=FEATURES) -> DataFrame:
    """NULL features set to 0 (before scaling)."""
    return df.fillna(0, subset=list(columns))


def scaling_stats(matrix: DataFrame, columns=FEATURES) -> DataFrame:
    """Per feature: position, mean and population standard deviation, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    one = filled(matrix, columns).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                 F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("std"))
        for i, c in enumerate(columns)]))
    return one.select(rows.alias("r")).select("r.*")


def planned_raw_features(planned: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Planned trips expressed with the same raw features as history trips.

    Categories follow the actual-trip definitions: start and end codes, the
    start row's operator and owner, the start row's first traffic code, and
    station-dimension names of the two codes. ``'<UNKNOWN>'`` is simply an
    unseen value.
    """
    names = small_side(station_dim.select("code", "OfficialLocationName"))
    sn = names.select(F.col("code").alias("_sc"), F.col("OfficialLocationName").alias("_sn"))
    en = names.select(F.col("code").alias("_ec"), F.col("OfficialLocationName").alias("_en"))
    p = (planned.join(sn, station_code("start_station") == F.col("_sc"), "left")
         .join(en, station_code("end_station") == F.col("_ec"), "left"))
    return p.select(
        "AdvertisedTrainIdent", "service_date", "start_planned",
        F.col("distance_km").alias("DistanceKm"),
        F.hour("start_planned").alias("start_hour"),
        F.dayofmonth("service_date").alias("start_day_of_month"),
        F.month("start_planned").alias("start_month"),
        weekday_flag("service_date").alias("is_weekday"),
        rush_hour_flag(F.hour("start_planned")).alias("is_rush_hour"),
        F.col("start_station").alias("LocationSignatureDeparture"),
        F.col("end_station").alias("LocationSignatureArrival"),
        F.col("start_operator").alias("Operator"),
        F.col("start_owner").alias("TrainOwner"),
        F.col("TypeOfTrafficCode").alias("trip_typeoftraffic"),
        F.col("_sn").alias("departure_station"),
        F.col("_en").alias("arrival_station"),
        "start_station", "end_station", *[c for c in ("target",) if c in planned.columns],
    )


def in_history_spelling(planned: DataFrame, history: DataFrame) -> DataFrame:
    """Give planned trips' station codes the spelling that the history uses.

    Planned codes are normalised and those of actual trips kept as received. Of
    the history's spellings of a code, the one with the most trips counts, then
    the smallest; codes that it doesn't know stay as they are.
    """
    for c in STATION_COLUMNS:
        spellings = history.where(F.col(c).isNotNull()).groupBy(c).agg((-F.count("*")).alias("n"))
        spellings = spellings.groupBy(station_code(c).alias("_code")).agg(F.min(F.struct("n", c))[c].alias("_spelling"))
        planned = (planned.join(small_side(spellings), station_code(c) == F.col("_code"), "left")
                   .withColumn(c, F.coalesce("_spelling", c)).drop("_code", "_spelling"))
    return planned


def feature_drift(history: DataFrame, planned: DataFrame, codes: DataFrame) -> DataFrame:
    """How far the values of each feature differ between history and planned rows.

    ``drift`` is half the summed difference of the values' shares: 0 when alike,
    1 with no value in common. Distances are compared in steps of 50 km.
    """
    value = lambda c: F.coalesce(F.floor(F.col(c) / 50) if c == "DistanceKm" else F.col(c), F.lit(0)).cast("long")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in FEATURES]))
    side = lambda df, h, p: (df.select(cells.alias("c")).groupBy("c.feature", "c.value")
                             .agg((F.count(F.lit(1)) * h).alias("h"), (F.count(F.lit(1)) * p).alias("p")))
    both = side(history, 1, 0).unionByName(side(planned, 0, 1)).groupBy("feature", "value").agg(
        F.sum("h").alias("h"), F.sum("p").alias("p"))
    every = Window.partitionBy("feature")
    share = lambda c: F.try_divide(c, F.sum(c).over(every)).alias(c)
    both = both.select("feature", "value", share("h"), share("p"))
    classes = codes.groupBy(F.concat("column_name", F.lit("_encoded")).alias("feature")).agg(F.max("classes").alias("classes"))
    spine = history.sparkSession.createDataFrame([(c, c in ENCODED) for c in FEATURES], "feature string, encoded boolean")
    spine = spine.join(classes, "feature", "left").withColumn("unknown", F.when(F.col("encoded"), F.coalesce("classes", F.lit(0))))
    shares = spine.join(both, "feature", "left")
    unknown = lambda c: F.sum(F.when(F.col("encoded"), F.when(F.col("value") == F.col("unknown"), F.col(c)).otherwise(F.col(c) * 0)))
    return shares.groupBy("feature").agg((F.sum(F.abs(F.col("h") - F.col("p"))) / 2).alias("drift"),
                                         unknown("h").alias("history_unknown"), unknown("p").alias("planned_unknown"))
