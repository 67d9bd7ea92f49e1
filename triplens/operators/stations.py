"""Station dimension and trip enrichment.

The dimension is one row per normalised station code. It is a fixed-size
table (hundreds of rows, growing with the network, not with traffic), so the
enrichment joins broadcast it -- but only after checking its row count, with
a shuffle join as the fallback should a dimension ever outgrow the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.columns import haversine_km, station_code, wkt_lat, wkt_lon

# Largest dimension (rows) that is shipped to every task as a broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def station_dimension(stations: DataFrame) -> DataFrame:
    """One row per normalised code: the latest ``ModifiedTime`` wins, ties to the
    smallest name. Codes that are empty after normalisation are dropped."""
    s = (stations.withColumn("code", station_code("LocationSignature"))
         .where(F.col("code").isNotNull()))
    w = Window.partitionBy("code").orderBy(F.col("ModifiedTime").desc_nulls_last(),
                                           F.col("OfficialLocationName").asc_nulls_last())
    s = s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    geom = F.col("Geometry").getField("WGS84")
    return s.select("code", "OfficialLocationName", "CountyName",
                    wkt_lat(geom).alias("lat"), wkt_lon(geom).alias("lon"))


def small_side(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when its counted size is within ``max_rows``.

    The count is one cheap job over a small table; above the limit the join
    is left to the planner (sort-merge, or AQE's runtime choice).
    """
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def enrich(trips: DataFrame, dim: DataFrame, dep_col: str = "LocationSignatureDeparture",
           arr_col: str = "LocationSignatureArrival") -> DataFrame:
    """Attach origin name, destination name and county, and endpoint distance.

    Codes are normalised exactly like the dimension's; NULL codes never
    match. Two left joins against the (checked, broadcast) dimension keep
    the trip count unchanged.
    """
    d = small_side(dim)
    dep = d.select(F.col("code").alias("_dep_code"),
                   F.col("OfficialLocationName").alias("departure_station"),
                   F.col("lat").alias("_dep_lat"), F.col("lon").alias("_dep_lon"))
    arr = d.select(F.col("code").alias("_arr_code"),
                   F.col("OfficialLocationName").alias("arrival_station"),
                   F.col("CountyName").alias("end_station_county"),
                   F.col("lat").alias("_arr_lat"), F.col("lon").alias("_arr_lon"))
    t = (trips.withColumn("_dep_key", station_code(dep_col))
         .withColumn("_arr_key", station_code(arr_col)))
    t = t.join(dep, t["_dep_key"] == dep["_dep_code"], "left")
    t = t.join(arr, t["_arr_key"] == arr["_arr_code"], "left")
    t = t.withColumn("DistanceKm", haversine_km("_dep_lat", "_dep_lon", "_arr_lat", "_arr_lon"))
    return t.drop("_dep_key", "_arr_key", "_dep_code", "_arr_code",
                  "_dep_lat", "_dep_lon", "_arr_lat", "_arr_lon")


def station_points(dim: DataFrame) -> DataFrame:
    """Code, name and coordinates only, for lookups by normalised code."""
    return dim.select("code", F.col("OfficialLocationName").alias("name"), "lat", "lon")


def station_pair_distance_audit(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Relations without a distance, or with none between their ends, and what the dimension lacks for them."""
    pairs = (trips.where(F.col("DistanceKm").isNull() | (F.col("DistanceKm") == 0))
             .groupBy(station_code("LocationSignatureDeparture").alias("start_code"),
                      station_code("LocationSignatureArrival").alias("end_code"))
             .agg(F.count(F.lit(1)).alias("trips"), F.max("DistanceKm").alias("km")))
    for end in ("start", "end"):
        known = dim.select(F.col("code").alias(f"{end}_known"),
                           (F.col("lat").isNull() | F.col("lon").isNull()).alias(f"{end}_bare"))
        gap = (F.when(F.col(f"{end}_code").isNull(), "no_code").when(F.col(f"{end}_known").isNull(), "unknown_station")
               .when(F.col(f"{end}_bare"), "no_coordinates"))
        pairs = pairs.join(known, F.col(f"{end}_code") == F.col(f"{end}_known"), "left").withColumn(f"{end}_gap", gap)
    problem = F.when(F.col("km").isNull(), "missing").otherwise("zero")
    return pairs.select("start_code", "end_code", "trips", problem.alias("problem"), "start_gap", "end_gap")
