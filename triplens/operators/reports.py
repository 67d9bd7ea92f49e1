"""RT+5 punctuality reports over actual trips.

A trip is on time when it arrives at most 5 min 59 s late (``is_delayed`` 0).
Reports that slice the same trips several ways use grouping sets, so one
scan and one shuffle (with map-side partial aggregation) serve every slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.columns import micros_between, safe_share, station_code
from triplens.operators.ranking import top_k
from triplens.operators.stations import small_side, station_points


def _filter(trips: DataFrame, exclude_cancelled: bool) -> DataFrame:
    return trips.where(~F.coalesce(F.col("Canceled"), F.lit(False))) if exclude_cancelled else trips


def punctuality_aggs():
    """trips, delayed, punctuality, avg_delay."""
    return [F.count(F.lit(1)).alias("trips"),
            F.sum("is_delayed").cast("bigint").alias("delayed"),
            (1 - safe_share(F.sum("is_delayed"), F.count(F.lit(1)))).alias("punctuality"),
            F.avg("DelayMinutes").alias("avg_delay")]


def punctuality(trips: DataFrame, by, exclude_cancelled: bool = False) -> DataFrame:
    """Punctuality per group (NULL is its own group)."""
    return _filter(trips, exclude_cancelled).groupBy(*by).agg(*punctuality_aggs())


def punctuality_overall(trips: DataFrame, exclude_cancelled: bool = False) -> DataFrame:
    t = _filter(trips, exclude_cancelled)
    return t.agg(F.count_if(F.coalesce(F.col("Canceled"), F.lit(False))).alias("cancelled"),
                 *punctuality_aggs())


def _sliced(trips: DataFrame, slices: dict, value_type: str, value_name: str) -> DataFrame:
    """One grouping-sets aggregate; ``slices`` maps a level name to its column expression."""
    names = list(slices)
    t = trips.select(*[slices[n].alias(f"_g{i}") for i, n in enumerate(names)],
                     "is_delayed", "DelayMinutes")
    gcols = [f"_g{i}" for i in range(len(names))]
    agg = t.groupingSets([[c] for c in gcols], *gcols).agg(
        F.grouping_id(*gcols).alias("_gid"), *punctuality_aggs())
    n = len(gcols)
    level = F.lit(None).cast("string")
    value = F.lit(None).cast(value_type)
    for i, name in enumerate(names):
        # grouping_id has a 0 bit for the column that is grouped on.
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
        value = F.when(F.col("_gid") == gid, F.col(gcols[i]).cast(value_type)).otherwise(value)
    return agg.select(level.alias("level"), value.alias(value_name),
                      "trips", "delayed", "punctuality", "avg_delay")


def punctuality_by_operator_county(trips: DataFrame, exclude_cancelled: bool = False) -> DataFrame:
    """Per operator and per destination county in one pass."""
    return _sliced(_filter(trips, exclude_cancelled),
                   {"operator": F.col("Operator"), "county": F.col("end_station_county")},
                   "string", "group_value")


def delay_by_time_of_day(trips: DataFrame, exclude_cancelled: bool = False) -> DataFrame:
    """Per departure hour, weekday (Monday 0) and month in one pass."""
    return _sliced(_filter(trips, exclude_cancelled),
                   {"hour": F.col("start_hour"), "weekday": F.weekday("TripStartDate"),
                    "month": F.col("start_month")},
                   "int", "bucket")


def delay_by_distance_band(trips: DataFrame, width_km: float = 50.0,
                           exclude_cancelled: bool = False) -> DataFrame:
    band = F.floor(F.col("DistanceKm") / F.lit(float(width_km))).cast("bigint")
    t = _filter(trips, exclude_cancelled).withColumn("band", band)
    return (t.groupBy("band").agg(*punctuality_aggs())
            .select("band", (F.col("band") * F.lit(float(width_km))).alias("band_start_km"),
                    "trips", "delayed", "punctuality", "avg_delay"))


def delay_by_destination_station(trips: DataFrame, station_dim: DataFrame,
                                 exclude_cancelled: bool = False) -> DataFrame:
    """Per normalised destination code, with the station's name and coordinates."""
    t = _filter(trips, exclude_cancelled).withColumn("code", station_code("LocationSignatureArrival"))
    agg = t.groupBy("code").agg(*punctuality_aggs())
    pts = small_side(station_points(station_dim))
    return (agg.join(pts, "code", "left")
            .select("code", "name", "lat", "lon", "trips", "delayed", "punctuality", "avg_delay"))


def daily_punctuality_trend(trips: DataFrame, exclude_cancelled: bool = False) -> DataFrame:
    return punctuality(trips, ["TripStartDate", "Operator"], exclude_cancelled)


def delay_by_operator_and_hour(trips: DataFrame, exclude_cancelled: bool = False) -> DataFrame:
    """Punctuality per operator and UTC departure hour (NULL operator is a group)."""
    return punctuality(trips, ["Operator", "start_hour"], exclude_cancelled)


def delay_by_traffic_type(trips: DataFrame, exclude_cancelled: bool = False) -> DataFrame:
    return punctuality(trips, ["trip_typeoftraffic", "TrainOwner"], exclude_cancelled)


def worst_trains(trips: DataFrame, k: int = 20, min_trips: int = 5,
                 exclude_cancelled: bool = False) -> DataFrame:
    """Trains with the highest delayed share among those with at least ``min_trips`` trips."""
    per = (_filter(trips, exclude_cancelled).groupBy("AdvertisedTrainIdent")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("is_delayed").cast("bigint").alias("delayed"))
           .where(F.col("trips") >= min_trips)
           .withColumn("delay_share", safe_share("delayed", "trips")))
    order = [F.col("delay_share").desc(), F.col("trips").desc(), F.col("AdvertisedTrainIdent").asc()]
    return top_k(per, order, k).select("rank", "AdvertisedTrainIdent", "trips", "delayed",
                                       "delay_share")


def cancellation_rate_by_operator(trips_with_flag: DataFrame) -> DataFrame:
    """Cancelled and fully cancelled trips per operator."""
    return (trips_with_flag.groupBy("Operator")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("Canceled")).alias("cancelled"),
                 F.count_if(F.col("fully_cancelled")).alias("fully_cancelled"))
            .withColumn("cancel_share", safe_share("cancelled", "trips")))


def delay_quantiles_by_operator(trips: DataFrame, exclude_cancelled: bool = False) -> DataFrame:
    """Exact p50/p90/p99 (linear interpolation at q*(n-1)) and max per operator.

    Spark's exact ``percentile`` keeps one counter per distinct value, so its
    memory follows the number of distinct delays in a group, not its rows.
    """
    t = _filter(trips, exclude_cancelled)
    d = F.col("DelayMinutes")
    q = F.percentile(d, [0.5, 0.9, 0.99])
    return (t.groupBy("Operator")
            .agg(F.count(d).alias("n"), q.alias("_q"), F.max(d).alias("max"))
            .select("Operator", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max"))


def approx_delay_quantiles_by_operator(trips: DataFrame, accuracy: int = 10_000,
                                       exclude_cancelled: bool = False) -> DataFrame:
    """p50/p90/p99 from a mergeable quantile sketch: rank error at most n/accuracy.

    With the default accuracy the returned values are actual values of the
    group within 0.0001 * n ranks of the exact position, in bounded memory.
    """
    t = _filter(trips, exclude_cancelled)
    d = F.col("DelayMinutes")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("Operator")
            .agg(F.count(d).alias("n"), q.alias("_q"), F.max(d).alias("max"))
            .select("Operator", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max"))


def operator_delay_contribution(trips: DataFrame) -> DataFrame:
    """Each operator's share of a day's delay minutes, ranked; early arrivals count as no delay.

    Delays are summed in whole microseconds, so equal sums share a rank exactly.
    """
    late = F.greatest(micros_between("ArrivalAdvertised", "ArrivalActual"), F.lit(0))
    sums = trips.groupBy("TripStartDate", "Operator").agg(F.count(F.lit(1)).alias("trips"), F.sum(late).alias("late"))
    day = Window.partitionBy("TripStartDate")
    return sums.select("TripStartDate", "Operator", "trips", (F.col("late") / 60_000_000).alias("delay_minutes"),
                       F.try_divide("late", F.sum("late").over(day)).alias("delay_share"),
                       F.rank().over(day.orderBy(F.desc("late"))).alias("rank"))


def recent_delays(trips: DataFrame, days: int = 7) -> DataFrame:
    """Per trip the delays of its train, relation and operator over the ``days`` days before its own.

    Trips are first summed per key and day; only those sums are looked back
    over, so a busy operator's trips never meet in one task.
    """
    t = trips.select("AdvertisedTrainIdent", "TripStartDate", "Operator", "is_delayed",
                     micros_between("ArrivalAdvertised", "ArrivalActual").alias("late"),
                     station_code("LocationSignatureDeparture").alias("from"),
                     station_code("LocationSignatureArrival").alias("to"))
    day = F.datediff("TripStartDate", F.lit("1970-01-01").cast("date"))
    out = t.select("AdvertisedTrainIdent", "TripStartDate", "from", "to", "Operator")
    for name, key in {"train": ["AdvertisedTrainIdent"], "relation": ["from", "to"], "operator": ["Operator"]}.items():
        past = Window.partitionBy(*key).orderBy(day).rangeBetween(-days, -1)
        sums = t.dropna(subset=key).groupBy(*key, "TripStartDate").agg(
            F.count(F.lit(1)).alias("n"), F.sum("late").alias("late"), F.sum("is_delayed").alias("delayed"))
        n, total = F.sum("n").over(past), lambda c: F.sum(c).over(past)
        record = sums.select(*key, "TripStartDate", n.alias(f"{name}_trips"),
                             (total("late") / n / 60_000_000).alias(f"{name}_avg_delay"),
                             (total("delayed") / n).alias(f"{name}_delayed_share"))
        out = out.join(record, [*key, "TripStartDate"], "left").fillna(0, subset=[f"{name}_trips"])
    return out.select("AdvertisedTrainIdent", "TripStartDate", *[
        f"{name}_{c}" for name in ("train", "relation", "operator") for c in ("trips", "avg_delay", "delayed_share")])


def delays_versus_expected(trips: DataFrame) -> DataFrame:
    """Each operator's delayed trips against those to expect from the distances, hours and weekdays it runs.

    Trips are alike if they share 50 km of distance, the hour and the kind of day. They
    are counted per operator first, so what is compared has one row per operator and kind.
    """
    alike = [F.floor(F.col("DistanceKm") / 50).alias("band"), "start_hour", "is_weekday"]
    cells = trips.groupBy("Operator", *alike).agg(F.count("*").alias("trips"), F.sum("is_delayed").alias("delayed"))
    all_alike = Window.partitionBy("band", "start_hour", "is_weekday")
    risk = F.sum("delayed").over(all_alike) / F.sum("trips").over(all_alike)
    sums = cells.withColumn("expected", F.col("trips") * risk).groupBy("Operator").agg(
        F.sum("trips").alias("trips"), F.sum("delayed").alias("delayed"), F.sum("expected").alias("expected_delayed"))
    return sums.withColumn("ratio", safe_share("delayed", "expected_delayed"))
