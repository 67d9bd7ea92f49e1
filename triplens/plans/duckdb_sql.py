"""Independent DuckDB formulations of the batch jobs.

Each constant is a complete DuckDB query over views named ``announcements``,
``timetable_responses`` and ``stations``, written directly from the trip and
report rules rather than from the Spark code, and used by the tests to
cross-check the Spark jobs. Timestamps are computed and returned as naive UTC.
"""

# Activity type spellings (trimmed, lower-cased) for departures and arrivals.
_KIND = """CASE
  WHEN lower(regexp_replace(ActivityType, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'))
       IN ('departure', 'avgang', 'avgång', 'avgångar') THEN 'departure'
  WHEN lower(regexp_replace(ActivityType, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'))
       IN ('arrival', 'ankomst', 'ankomster') THEN 'arrival' END"""

_NUM = "([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+))"
_POINT = f"^POINT +\\({_NUM} +{_NUM}\\)$"


def _code(expr: str) -> str:
    return f"nullif(upper(regexp_replace({expr}, '[\\s\\pZ]', '', 'g')), '')"


STATION_DIMENSION_SQL = f"""
SELECT code, OfficialLocationName, CountyName,
       TRY_CAST(regexp_extract(g, '{_POINT}', 2) AS DOUBLE) AS lat,
       TRY_CAST(regexp_extract(g, '{_POINT}', 1) AS DOUBLE) AS lon
FROM (SELECT {_code('LocationSignature')} AS code, OfficialLocationName, CountyName,
             ModifiedTime, Geometry.WGS84 AS g FROM stations)
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY ModifiedTime DESC,
                           OfficialLocationName) = 1
"""

_CURRENT = f"""
SELECT *, {_KIND} AS kind,
       AdvertisedTimeAtLocation AT TIME ZONE 'UTC' AS adv,
       TimeAtLocationWithSeconds AT TIME ZONE 'UTC' AS act
FROM announcements
QUALIFY row_number() OVER (PARTITION BY ActivityId ORDER BY fetched_at DESC) = 1
"""

_LAST_FETCH = f"""
SELECT DISTINCT *, {_KIND} AS kind,
       AdvertisedTimeAtLocation AT TIME ZONE 'UTC' AS adv,
       TimeAtLocationWithSeconds AT TIME ZONE 'UTC' AS act
FROM announcements
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY batch_date)
"""


def _trips(events_sql: str, extra: str = "") -> str:
    """Trip rows (24 columns plus ``fully_cancelled``) from an event set."""
    part = f"{extra}, " if extra else ""
    sel = f"s.{extra}, " if extra else ""
    join_extra = f" AND s.{extra} IS NOT DISTINCT FROM e.{extra}" if extra else ""
    return f"""
WITH ev AS (
  SELECT *, CAST(adv AS DATE) AS d FROM ({events_sql})
  WHERE AdvertisedTrainIdent IS NOT NULL AND kind IS NOT NULL),
s AS (SELECT * FROM ev WHERE kind = 'departure'
      QUALIFY row_number() OVER (PARTITION BY {part}AdvertisedTrainIdent, d
                                 ORDER BY adv, ActivityId) = 1),
e AS (SELECT * FROM ev WHERE kind = 'arrival'
      QUALIFY row_number() OVER (PARTITION BY {part}AdvertisedTrainIdent, d
                                 ORDER BY adv DESC, ActivityId DESC) = 1),
j AS (
  SELECT {sel}s.AdvertisedTrainIdent, s.d AS TripStartDate,
         s.LocationSignature AS dep_code, e.LocationSignature AS arr_code,
         s.adv AS dep_adv, s.act AS dep_act, e.adv AS arr_adv, e.act AS arr_act,
         coalesce(s.Canceled, false) OR coalesce(e.Canceled, false) AS canceled,
         s.Operator, s.TrainOwner, s.TypeOfTraffic[1].Code AS traffic,
         s.Deviation[1].Description AS deviation
  FROM s JOIN e ON s.AdvertisedTrainIdent = e.AdvertisedTrainIdent AND s.d = e.d{join_extra}),
t AS (
  SELECT *, coalesce(dep_act, dep_adv) AS DepartureActual, coalesce(arr_act, arr_adv) AS ArrivalActual,
         canceled AND dep_act IS NULL AND arr_act IS NULL AS fully_cancelled
  FROM j WHERE canceled OR (dep_act IS NOT NULL AND arr_act IS NOT NULL)),
dim AS ({STATION_DIMENSION_SQL})
SELECT {"t." + extra + ", " if extra else ""}t.AdvertisedTrainIdent, t.TripStartDate,
       dep_code AS LocationSignatureDeparture, arr_code AS LocationSignatureArrival,
       dep_adv AS DepartureAdvertised, t.DepartureActual, arr_adv AS ArrivalAdvertised,
       t.ArrivalActual,
       (epoch_us(t.ArrivalActual) - epoch_us(arr_adv)) / 60000000.0 AS DelayMinutes,
       CAST(round_even((epoch_us(t.ArrivalActual) - epoch_us(t.DepartureActual)) / 60000000.0, 0)
            AS BIGINT) AS DurationActualMinutes,
       CASE WHEN hv.a IS NOT NULL THEN
         2 * 6371.0 * atan2(sqrt(least(greatest(hv.a, 0.0), 1.0)),
                            sqrt(1 - least(greatest(hv.a, 0.0), 1.0))) END AS DistanceKm,
       canceled AS Canceled, t.Operator, t.TrainOwner, traffic AS trip_typeoftraffic,
       dd.OfficialLocationName AS departure_station, ad.OfficialLocationName AS arrival_station,
       ad.CountyName AS end_station_county, deviation AS Deviation_Description,
       CAST(hour(dep_adv) AS INTEGER) AS start_hour,
       CAST(day(t.TripStartDate) AS INTEGER) AS start_day_of_month,
       CAST(month(dep_adv) AS INTEGER) AS start_month,
       CASE WHEN isodow(t.TripStartDate) <= 5 THEN 1 ELSE 0 END AS is_weekday,
       CASE WHEN epoch_us(t.ArrivalActual) - epoch_us(arr_adv) > 359000000 THEN 1 ELSE 0 END
         AS is_delayed,
       t.fully_cancelled
FROM t
LEFT JOIN dim dd ON dd.code = {_code('t.dep_code')}
LEFT JOIN dim ad ON ad.code = {_code('t.arr_code')}
CROSS JOIN LATERAL (SELECT
    pow(sin(radians(ad.lat - dd.lat) / 2), 2)
    + cos(radians(dd.lat)) * cos(radians(ad.lat)) * pow(sin(radians(ad.lon - dd.lon) / 2), 2) AS a
  ) hv
"""


_TRIP_COLS = """AdvertisedTrainIdent, TripStartDate, LocationSignatureDeparture,
  LocationSignatureArrival, DepartureAdvertised, DepartureActual, ArrivalAdvertised, ArrivalActual,
  DelayMinutes, DurationActualMinutes, DistanceKm, Canceled, Operator, TrainOwner,
  trip_typeoftraffic, departure_station, arrival_station, end_station_county,
  Deviation_Description, start_hour, start_day_of_month, start_month, is_weekday, is_delayed"""

ACTUAL_TRIPS_FLAGGED_SQL = _trips(_CURRENT)
ACTUAL_TRIPS_SQL = f"SELECT {_TRIP_COLS} FROM ({ACTUAL_TRIPS_FLAGGED_SQL})"
DAILY_TRIPS_SQL = f"SELECT batch_date, {_TRIP_COLS} FROM ({_trips(_LAST_FETCH, 'batch_date')})"


def merged_history(daily_sql: str) -> str:
    """Of all daily trips of a train and day, the most complete one, then the latest batch's."""
    return f"""
SELECT batch_date, {_TRIP_COLS} FROM ({daily_sql}) x
QUALIFY row_number() OVER (
  PARTITION BY AdvertisedTrainIdent, TripStartDate
  ORDER BY (CASE WHEN LocationSignatureDeparture IS NULL THEN 1 ELSE 0 END
          + CASE WHEN LocationSignatureArrival IS NULL THEN 1 ELSE 0 END
          + CASE WHEN DepartureActual IS NULL THEN 1 ELSE 0 END
          + CASE WHEN ArrivalActual IS NULL THEN 1 ELSE 0 END
          + CASE WHEN DelayMinutes IS NULL THEN 1 ELSE 0 END
          + CASE WHEN DurationActualMinutes IS NULL THEN 1 ELSE 0 END
          + CASE WHEN DistanceKm IS NULL THEN 1 ELSE 0 END
          + CASE WHEN Operator IS NULL THEN 1 ELSE 0 END
          + CASE WHEN TrainOwner IS NULL THEN 1 ELSE 0 END
          + CASE WHEN trip_typeoftraffic IS NULL THEN 1 ELSE 0 END
          + CASE WHEN departure_station IS NULL THEN 1 ELSE 0 END
          + CASE WHEN arrival_station IS NULL THEN 1 ELSE 0 END
          + CASE WHEN end_station_county IS NULL THEN 1 ELSE 0 END
          + CASE WHEN Deviation_Description IS NULL THEN 1 ELSE 0 END),
           batch_date DESC) = 1
"""


TRIP_HISTORY_SQL = merged_history(DAILY_TRIPS_SQL)

_PUNCT = """count(*) AS trips, CAST(coalesce(sum(is_delayed), 0) AS BIGINT) AS delayed,
  1 - sum(is_delayed) / count(*) AS punctuality, avg(DelayMinutes) AS avg_delay"""

PUNCTUALITY_OVERALL_SQL = f"""
SELECT count(*) FILTER (WHERE Canceled) AS cancelled, {_PUNCT} FROM ({ACTUAL_TRIPS_SQL})
"""

PUNCTUALITY_BY_OPERATOR_COUNTY_SQL = f"""
WITH t AS ({ACTUAL_TRIPS_SQL})
SELECT 'operator' AS level, Operator AS group_value, {_PUNCT} FROM t GROUP BY Operator
UNION ALL
SELECT 'county', end_station_county, {_PUNCT} FROM t GROUP BY end_station_county
"""

DELAY_BY_TIME_OF_DAY_SQL = f"""
WITH t AS ({ACTUAL_TRIPS_SQL})
SELECT 'hour' AS level, start_hour AS bucket, {_PUNCT} FROM t GROUP BY start_hour
UNION ALL
SELECT 'weekday', CAST(isodow(TripStartDate) - 1 AS INTEGER), {_PUNCT} FROM t
  GROUP BY isodow(TripStartDate)
UNION ALL
SELECT 'month', start_month, {_PUNCT} FROM t GROUP BY start_month
"""

DELAY_BY_DISTANCE_BAND_SQL = f"""
SELECT band, band * 50.0 AS band_start_km, {_PUNCT}
FROM (SELECT *, CAST(floor(DistanceKm / 50.0) AS BIGINT) AS band FROM ({ACTUAL_TRIPS_SQL}))
GROUP BY band
"""

DELAY_BY_DESTINATION_STATION_SQL = f"""
WITH t AS (SELECT *, {_code('LocationSignatureArrival')} AS code FROM ({ACTUAL_TRIPS_SQL})),
dim AS ({STATION_DIMENSION_SQL}),
g AS (SELECT code, {_PUNCT} FROM t GROUP BY code)
SELECT g.code, dim.OfficialLocationName AS name, dim.lat, dim.lon, trips, delayed,
       punctuality, avg_delay
FROM g LEFT JOIN dim ON g.code = dim.code
"""

DAILY_PUNCTUALITY_TREND_SQL = f"""
SELECT TripStartDate, Operator, {_PUNCT} FROM ({ACTUAL_TRIPS_SQL}) GROUP BY ALL
"""

DELAY_BY_TRAFFIC_TYPE_SQL = f"""
SELECT trip_typeoftraffic, TrainOwner, {_PUNCT} FROM ({ACTUAL_TRIPS_SQL}) GROUP BY ALL
"""

WORST_TRAINS_BY_DELAY_SHARE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY delay_share DESC, trips DESC, AdvertisedTrainIdent)
            AS INTEGER) AS rank, *
FROM (SELECT AdvertisedTrainIdent, count(*) AS trips, CAST(sum(is_delayed) AS BIGINT) AS delayed,
             sum(is_delayed) / count(*) AS delay_share
      FROM ({ACTUAL_TRIPS_SQL}) GROUP BY AdvertisedTrainIdent HAVING count(*) >= 5)
ORDER BY rank LIMIT 20
"""

CANCELLATION_RATE_BY_OPERATOR_SQL = f"""
SELECT Operator, count(*) AS trips, count(*) FILTER (WHERE Canceled) AS cancelled,
       count(*) FILTER (WHERE fully_cancelled) AS fully_cancelled,
       count(*) FILTER (WHERE Canceled) / count(*) AS cancel_share
FROM ({ACTUAL_TRIPS_FLAGGED_SQL}) GROUP BY Operator
"""

DELAY_QUANTILES_BY_OPERATOR_SQL = f"""
SELECT Operator, count(DelayMinutes) AS n,
       quantile_cont(DelayMinutes, 0.5) AS p50, quantile_cont(DelayMinutes, 0.9) AS p90,
       quantile_cont(DelayMinutes, 0.99) AS p99, max(DelayMinutes) AS max
FROM ({ACTUAL_TRIPS_SQL}) GROUP BY Operator
"""

SPLIT_CANCELLED_TRIPS_SQL = f"""
SELECT AdvertisedTrainIdent, TripStartDate, Canceled, fully_cancelled
FROM ({ACTUAL_TRIPS_FLAGGED_SQL})
"""

ENRICH_TRIPS_WITH_STATIONS_SQL = f"""
SELECT AdvertisedTrainIdent, TripStartDate, departure_station, arrival_station,
       end_station_county, DistanceKm FROM ({ACTUAL_TRIPS_SQL})
"""

CLASSIFY_ACTIVITY_TYPES_SQL = f"""
SELECT ActivityType, {_KIND} AS kind, count(*) AS rows FROM announcements GROUP BY ActivityType
"""

UNKNOWN_STATION_CODES_SQL = f"""
WITH c AS (SELECT {_code('LocationSignature')} AS code, AdvertisedTrainIdent FROM ({_CURRENT}))
SELECT code, count(*) AS events, count(DISTINCT AdvertisedTrainIdent) AS trains
FROM c WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM ({STATION_DIMENSION_SQL}))
GROUP BY code
"""

QUARANTINE_INVALID_ANNOUNCEMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (ActivityId, fetched_at) * FROM announcements),
dim AS ({STATION_DIMENSION_SQL}),
r AS (
  SELECT ActivityId, fetched_at AT TIME ZONE 'UTC' AS fetched_at, CASE
    WHEN AdvertisedTrainIdent IS NULL OR regexp_replace(AdvertisedTrainIdent, '[\\s\\pZ]', '', 'g') = '' THEN 'no_train'
    WHEN LocationSignature IS NULL OR regexp_replace(LocationSignature, '[\\s\\pZ]', '', 'g') = ''
      THEN 'no_station'
    WHEN ({_KIND}) IS NULL THEN 'bad_kind'
    WHEN {_code('LocationSignature')} NOT IN (SELECT code FROM dim) THEN 'unknown_station'
  END AS reason FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
"""

REFETCH_LOSS_REPORT_SQL = """
WITH f AS (
  SELECT batch_date, fetched_at, ActivityId,
         max(CASE WHEN TimeAtLocationWithSeconds IS NOT NULL THEN 1 ELSE 0 END) AS has_actual
  FROM announcements GROUP BY ALL),
b AS (SELECT batch_date, count(DISTINCT fetched_at) AS fetches, min(fetched_at) AS f0,
             max(fetched_at) AS f1 FROM announcements GROUP BY batch_date),
i AS (
  SELECT f.batch_date, ActivityId,
         max(CASE WHEN fetched_at = f0 THEN 1 ELSE 0 END) AS in_first,
         max(CASE WHEN fetched_at = f1 THEN 1 ELSE 0 END) AS in_last,
         max(CASE WHEN fetched_at < f1 THEN 1 ELSE 0 END) AS in_earlier,
         max(CASE WHEN fetched_at = f1 THEN has_actual END) AS last_actual,
         max(CASE WHEN fetched_at < f1 AND has_actual = 0 THEN 1 ELSE 0 END) AS earlier_without
  FROM f JOIN b USING (batch_date) GROUP BY ALL)
SELECT batch_date, any_value(fetches) AS fetches,
       CAST(sum(in_first) AS BIGINT) AS first_fetch_events,
       CAST(sum(in_last) AS BIGINT) AS last_fetch_events,
       CAST(sum(CASE WHEN in_earlier = 1 AND in_last = 0 THEN 1 ELSE 0 END) AS BIGINT) AS lost_in_last,
       CAST(sum(CASE WHEN earlier_without = 1 AND last_actual = 1 THEN 1 ELSE 0 END) AS BIGINT)
         AS filled_later
FROM i JOIN b USING (batch_date) GROUP BY batch_date
"""

HISTORY_SUMMARY_SQL = f"""
SELECT count(*) AS trips, min(TripStartDate) AS first_date, max(TripStartDate) AS last_date,
       count(DISTINCT TripStartDate) AS days, count(DISTINCT AdvertisedTrainIdent) AS trains,
       CAST(coalesce(sum(is_delayed), 0) AS BIGINT) AS delayed,
       100.0 * sum(is_delayed) / nullif(count(*), 0) AS delayed_pct
FROM ({TRIP_HISTORY_SQL})
"""

DELAY_SUMMARY_SQL = f"""
SELECT count(DelayMinutes) AS n, avg(DelayMinutes) AS mean_delay,
       quantile_cont(DelayMinutes, 0.5) AS median_delay, max(DelayMinutes) AS max_delay
FROM ({TRIP_HISTORY_SQL})
"""

DELAY_HISTOGRAM_SQL = f"""
WITH v AS (SELECT DelayMinutes AS x FROM ({TRIP_HISTORY_SQL}) WHERE DelayMinutes IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w FROM v HAVING count(*) > 0),
c AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 50) END
             AS bin, count(*) AS n FROM v, r GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS bin_start,
       lo + (b.bin - 1) * w + w AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS trips
FROM r, (SELECT unnest(range(1, 51)) AS bin) b LEFT JOIN c ON c.bin = b.bin
"""

DELAY_BOX_STATS_SQL = f"""
WITH v AS (SELECT DelayMinutes AS x FROM ({TRIP_HISTORY_SQL}) WHERE DelayMinutes IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v)
SELECT q1, median, q3, q3 - q1 AS iqr,
       (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))
         AS outliers
FROM q
"""

PREVIEW_HISTORY_SQL = f"""
SELECT AdvertisedTrainIdent, TripStartDate, DepartureAdvertised, ArrivalAdvertised, DelayMinutes,
       is_delayed
FROM ({TRIP_HISTORY_SQL}) ORDER BY TripStartDate, AdvertisedTrainIdent LIMIT 5
"""

VALUE_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
       value, trips
FROM (SELECT CAST(Operator AS VARCHAR) AS value, count(*) AS trips FROM ({TRIP_HISTORY_SQL})
      GROUP BY 1)
"""

STOCKHOLM_DAY_BOUNDS_SQL = """
SELECT snapshot_date,
       timezone('UTC', timezone('Europe/Stockholm', CAST(snapshot_date AS TIMESTAMP))) AS start_utc,
       timezone('UTC', timezone('Europe/Stockholm', CAST(snapshot_date + 1 AS TIMESTAMP))) AS end_utc,
       CAST((epoch(timezone('Europe/Stockholm', CAST(snapshot_date + 1 AS TIMESTAMP)))
             - epoch(timezone('Europe/Stockholm', CAST(snapshot_date AS TIMESTAMP)))) / 3600
            AS INTEGER) AS hours,
       strftime(snapshot_date, '%Y%m%d') AS label
FROM (SELECT DISTINCT snapshot_date FROM timetable_responses)
"""

INGEST_VOLUME_PER_HOUR_SQL = f"""
WITH b AS (
  SELECT batch_date,
         timezone('UTC', timezone('Europe/Stockholm', CAST(batch_date AS TIMESTAMP))) AS s,
         timezone('UTC', timezone('Europe/Stockholm', CAST(batch_date + 1 AS TIMESTAMP))) AS e
  FROM (SELECT DISTINCT batch_date FROM announcements)),
spine AS (
  SELECT batch_date, k.kind, unnest(range(s, e, INTERVAL 1 HOUR)) AS hour_start
  FROM b, (SELECT unnest(['departures', 'arrivals']) AS kind) k),
ev AS (
  SELECT a.batch_date, ({_KIND}) || 's' AS kind, ActivityId,
         date_trunc('hour', AdvertisedTimeAtLocation AT TIME ZONE 'UTC') AS h
  FROM announcements a JOIN b USING (batch_date)
  WHERE AdvertisedTimeAtLocation AT TIME ZONE 'UTC' >= b.s
    AND AdvertisedTimeAtLocation AT TIME ZONE 'UTC' < b.e),
c AS (SELECT batch_date, kind, h, count(DISTINCT ActivityId) AS n FROM ev
      WHERE kind IS NOT NULL GROUP BY ALL)
SELECT spine.batch_date, spine.kind, spine.hour_start, CAST(coalesce(n, 0) AS BIGINT) AS events
FROM spine LEFT JOIN c ON c.batch_date = spine.batch_date AND c.kind = spine.kind
  AND c.h = spine.hour_start
"""

APPROX_DISTINCT_TRAINS_PER_DAY_SQL = """
SELECT batch_date, count(*) AS rows, count(DISTINCT AdvertisedTrainIdent) AS trains
FROM announcements GROUP BY batch_date
"""

# Query name -> DuckDB SQL, for the jobs that have an exact independent formulation.
BY_QUERY = {
    "station_dimension": STATION_DIMENSION_SQL,
    "build_actual_trips": ACTUAL_TRIPS_SQL,
    "build_daily_trips": DAILY_TRIPS_SQL,
    "combine_trip_history": TRIP_HISTORY_SQL,
    "enrich_trips_with_stations": ENRICH_TRIPS_WITH_STATIONS_SQL,
    "split_cancelled_trips": SPLIT_CANCELLED_TRIPS_SQL,
    "classify_activity_types": CLASSIFY_ACTIVITY_TYPES_SQL,
    "unknown_station_codes": UNKNOWN_STATION_CODES_SQL,
    "quarantine_invalid_announcements": QUARANTINE_INVALID_ANNOUNCEMENTS_SQL,
    "refetch_loss_report": REFETCH_LOSS_REPORT_SQL,
    "ingest_volume_per_hour": INGEST_VOLUME_PER_HOUR_SQL,
    "stockholm_day_bounds": STOCKHOLM_DAY_BOUNDS_SQL,
    "punctuality_overall": PUNCTUALITY_OVERALL_SQL,
    "punctuality_by_operator_county": PUNCTUALITY_BY_OPERATOR_COUNTY_SQL,
    "delay_by_time_of_day": DELAY_BY_TIME_OF_DAY_SQL,
    "delay_by_distance_band": DELAY_BY_DISTANCE_BAND_SQL,
    "delay_by_destination_station": DELAY_BY_DESTINATION_STATION_SQL,
    "daily_punctuality_trend": DAILY_PUNCTUALITY_TREND_SQL,
    "delay_by_traffic_type": DELAY_BY_TRAFFIC_TYPE_SQL,
    "worst_trains_by_delay_share": WORST_TRAINS_BY_DELAY_SHARE_SQL,
    "cancellation_rate_by_operator": CANCELLATION_RATE_BY_OPERATOR_SQL,
    "delay_quantiles_by_operator": DELAY_QUANTILES_BY_OPERATOR_SQL,
    "history_summary": HISTORY_SUMMARY_SQL,
    "delay_summary": DELAY_SUMMARY_SQL,
    "delay_histogram": DELAY_HISTOGRAM_SQL,
    "delay_box_stats": DELAY_BOX_STATS_SQL,
    "preview_history": PREVIEW_HISTORY_SQL,
    "value_counts": VALUE_COUNTS_SQL,
}


# ---------------------------------------------------------------- timetable side

_WS_TRIM = "regexp_replace({x}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"


def _trim(x: str) -> str:
    return _WS_TRIM.format(x=x)


def _joined(field: str, key: str) -> str:
    """Comma-joined trimmed ``key`` of each item of a list (or lone object / string) field."""
    items = f"""CASE json_type(json_extract(it, '$.{field}'))
        WHEN 'ARRAY' THEN CAST(json_extract(it, '$.{field}[*]') AS JSON[])
        WHEN 'OBJECT' THEN [json_extract(it, '$.{field}')] WHEN 'VARCHAR' THEN [json_extract(it, '$.{field}')] END"""
    names = f"""list_filter(list_transform({items}, lambda e: {_trim(
        f"CASE json_type(e) WHEN 'OBJECT' THEN json_extract_string(e, '$.{key}') "
        f"WHEN 'ARRAY' THEN NULL WHEN 'NULL' THEN NULL ELSE json_extract_string(e, '$') END")}),
        lambda s: s IS NOT NULL AND s <> '')"""
    return (f"nullif(array_to_string(list_filter({names}, lambda s, i: "
            f"list_position({names}, s) = i), ','), '')")


_PARSED_BASE = f"""
WITH docs AS (
  SELECT response_id, snapshot_date, kind, fetched_at,
         CASE WHEN json_type(json_extract(b, '$.RESPONSE.RESULT[0].TrainAnnouncement')) = 'ARRAY'
              THEN CAST(json_extract(b, '$.RESPONSE.RESULT[0].TrainAnnouncement[*]') AS JSON[])
         END AS items
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM timetable_responses)),
raw AS (SELECT response_id, snapshot_date, kind, fetched_at, unnest(items) AS it FROM docs
        WHERE items IS NOT NULL)
SELECT response_id, snapshot_date, fetched_at AT TIME ZONE 'UTC' AS fetched_at, kind AS source,
       {_trim("json_extract_string(it, '$.ActivityId')")} AS ActivityId,
       {_trim("json_extract_string(it, '$.AdvertisedTrainIdent')")} AS AdvertisedTrainIdent,
       CASE WHEN regexp_matches(json_extract_string(it, '$.AdvertisedTimeAtLocation'), '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$')
            THEN TRY_CAST(json_extract_string(it, '$.AdvertisedTimeAtLocation') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            ELSE TRY_CAST(json_extract_string(it, '$.AdvertisedTimeAtLocation') AS TIMESTAMP) END
         AS AdvertisedTimeAtLocation,
       nullif(upper({_trim("json_extract_string(it, '$.LocationSignature')")}), '') AS LocationSignature,
       {_joined('FromLocation', 'LocationName')} AS FromLocations,
       {_joined('ToLocation', 'LocationName')} AS ToLocations,
       {_trim("json_extract_string(it, '$.Operator')")} AS Operator,
       {_trim("json_extract_string(it, '$.TrainOwner')")} AS TrainOwner,
       CAST(CASE WHEN json_extract_string(it, '$.Canceled') = 'true' THEN 1 ELSE 0 END AS TINYINT) AS Canceled,
       {_joined('TypeOfTraffic', 'Text')} AS TypeOfTraffic,
       {_joined('Deviation', 'Description')} AS Deviation,
       CASE json_type(json_extract(it, '$.TypeOfTraffic'))
         WHEN 'ARRAY' THEN json_extract_string(json_extract(it, '$.TypeOfTraffic[0]'), '$.Code')
         WHEN 'OBJECT' THEN json_extract_string(it, '$.TypeOfTraffic.Code') END AS TypeOfTrafficCode
FROM raw
"""

PARSE_TIMETABLE_DOCUMENTS_SQL = f"""
SELECT response_id, snapshot_date, fetched_at, source, ActivityId, AdvertisedTrainIdent,
       AdvertisedTimeAtLocation, LocationSignature, FromLocations, ToLocations, Operator,
       TrainOwner, Canceled, TypeOfTraffic, Deviation
FROM ({_PARSED_BASE})
"""

LAND_TIMETABLE_DOCUMENTS_SQL = """
SELECT snapshot_date, kind, fetched_at AT TIME ZONE 'UTC' AS fetched_at, count(*) AS documents,
       count(*) FILTER (WHERE NOT ok) AS bad_documents,
       CAST(coalesce(sum(CASE WHEN ok THEN n END), 0) AS BIGINT) AS announcements
FROM (SELECT snapshot_date, kind, fetched_at,
             coalesce(json_type(json_extract(
               b, '$.RESPONSE.RESULT[0].TrainAnnouncement')) = 'ARRAY', false) AS ok,
             json_array_length(json_extract(b, '$.RESPONSE.RESULT[0].TrainAnnouncement')) AS n
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM timetable_responses))
GROUP BY ALL
"""


def _chosen(target_sql: str) -> str:
    """Chosen fetch per kind for each target day listed by ``target_sql`` (column target)."""
    return f"""
SELECT t.target, f.kind, f.snapshot_date, f.fetched_at, f.snapshot_date = t.target AS is_target
FROM (SELECT DISTINCT lower(kind) AS kind, snapshot_date, fetched_at
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM timetable_responses)
      WHERE json_type(json_extract(b, '$.RESPONSE.RESULT[0].TrainAnnouncement')) = 'ARRAY') f
JOIN ({target_sql}) t ON f.snapshot_date <= t.target
QUALIFY row_number() OVER (PARTITION BY t.target, f.kind
                           ORDER BY f.snapshot_date DESC, f.fetched_at DESC) = 1
"""


_LATEST_TARGET = "SELECT max(snapshot_date) AS target FROM timetable_responses"
_ALL_TARGETS = "SELECT DISTINCT snapshot_date AS target FROM timetable_responses"

CHOOSE_TIMETABLE_SNAPSHOT_SQL = f"""
SELECT kind, snapshot_date, fetched_at AT TIME ZONE 'UTC' AS fetched_at, is_target
FROM ({_chosen(_LATEST_TARGET)})
"""


def _deduped(target_sql: str) -> str:
    return f"""
WITH c AS ({_chosen(target_sql)}),
p AS (SELECT c.target, x.* FROM ({_PARSED_BASE}) x
      JOIN c ON lower(x.source) = c.kind AND x.snapshot_date = c.snapshot_date
            AND x.fetched_at = c.fetched_at AT TIME ZONE 'UTC'),
s1 AS (SELECT * FROM p QUALIFY row_number() OVER (
         PARTITION BY target, source, ActivityId
         ORDER BY AdvertisedTimeAtLocation ASC NULLS LAST) = 1)
SELECT * FROM s1 QUALIFY row_number() OVER (
  PARTITION BY target, source, AdvertisedTrainIdent, LocationSignature, AdvertisedTimeAtLocation
  ORDER BY ActivityId ASC NULLS FIRST) = 1
"""


TIMETABLE_EVENT_DEDUP_SQL = f"""
SELECT source, ActivityId, AdvertisedTrainIdent, AdvertisedTimeAtLocation, LocationSignature,
       Canceled FROM ({_deduped(_LATEST_TARGET)})
"""


def _mode(col: str) -> str:
    return f"""(SELECT v FROM (SELECT unnest(list({col}) FILTER (WHERE {col} IS NOT NULL)) AS v)
               GROUP BY v ORDER BY count(*) DESC, v ASC LIMIT 1)"""


def _planned(target_sql: str) -> str:
    return f"""
WITH d AS (SELECT *, CAST(AdvertisedTimeAtLocation AS DATE) AS service_date
           FROM ({_deduped(target_sql)})),
route AS (
  SELECT target, AdvertisedTrainIdent, service_date,
         string_agg(LocationSignature, ',' ORDER BY ft, fid) AS through_stations,
         count(*) AS stops_count
  FROM (SELECT target, AdvertisedTrainIdent, service_date, LocationSignature,
               min(AdvertisedTimeAtLocation) AS ft,
               arg_min(ActivityId, struct_pack(t := AdvertisedTimeAtLocation, i := ActivityId))
                 AS fid
        FROM d WHERE LocationSignature IS NOT NULL GROUP BY ALL)
  GROUP BY ALL),
modes AS (
  SELECT target, AdvertisedTrainIdent, service_date, col, v FROM (
    SELECT target, AdvertisedTrainIdent, service_date, col, v, count(*) AS n FROM d
    UNPIVOT (v FOR col IN (Operator, TrainOwner, FromLocations, ToLocations))
    GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY target, AdvertisedTrainIdent, service_date, col
                             ORDER BY n DESC, v ASC) = 1),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY target, AdvertisedTrainIdent, service_date
      ORDER BY CASE WHEN lower(source) = 'departures' THEN 0 ELSE 1 END,
               AdvertisedTimeAtLocation ASC NULLS FIRST, ActivityId ASC NULLS FIRST) AS rs,
    row_number() OVER (PARTITION BY target, AdvertisedTrainIdent, service_date
      ORDER BY CASE WHEN lower(source) = 'arrivals' THEN 0 ELSE 1 END,
               AdvertisedTimeAtLocation DESC NULLS LAST, ActivityId DESC NULLS LAST) AS re,
    max(Canceled) OVER (PARTITION BY target, AdvertisedTrainIdent, service_date) AS any_c
  FROM d),
s AS (SELECT * FROM ranked WHERE rs = 1),
e AS (SELECT * FROM ranked WHERE re = 1),
dim AS ({STATION_DIMENSION_SQL}),
t AS (
  SELECT s.target, s.AdvertisedTrainIdent, s.service_date, s.snapshot_date,
         s.AdvertisedTimeAtLocation AS start_planned, e.AdvertisedTimeAtLocation AS end_planned,
         round_even((epoch_us(e.AdvertisedTimeAtLocation) - epoch_us(s.AdvertisedTimeAtLocation))
                    / 60000000.0, 2) AS duration_minutes,
         coalesce(s.LocationSignature, split_part(s.FromLocations, ',', 1), '<UNKNOWN>')
           AS start_station,
         coalesce(e.LocationSignature, split_part(e.ToLocations, ',', 1), '<UNKNOWN>')
           AS end_station,
         CAST(coalesce(r.stops_count, 0) AS INTEGER) AS stops_count, r.through_stations,
         CAST(s.any_c AS TINYINT) AS any_canceled,
         (SELECT v FROM modes m WHERE m.target = s.target
            AND m.AdvertisedTrainIdent IS NOT DISTINCT FROM s.AdvertisedTrainIdent
            AND m.service_date IS NOT DISTINCT FROM s.service_date AND m.col = 'Operator') AS Operator,
         (SELECT v FROM modes m WHERE m.target = s.target
            AND m.AdvertisedTrainIdent IS NOT DISTINCT FROM s.AdvertisedTrainIdent
            AND m.service_date IS NOT DISTINCT FROM s.service_date AND m.col = 'TrainOwner') AS TrainOwner,
         (SELECT v FROM modes m WHERE m.target = s.target
            AND m.AdvertisedTrainIdent IS NOT DISTINCT FROM s.AdvertisedTrainIdent
            AND m.service_date IS NOT DISTINCT FROM s.service_date AND m.col = 'FromLocations')
           AS FromLocations,
         (SELECT v FROM modes m WHERE m.target = s.target
            AND m.AdvertisedTrainIdent IS NOT DISTINCT FROM s.AdvertisedTrainIdent
            AND m.service_date IS NOT DISTINCT FROM s.service_date AND m.col = 'ToLocations')
           AS ToLocations,
         s.Operator AS start_operator, s.TrainOwner AS start_owner,
         s.TypeOfTraffic AS start_typeoftraffic, s.Deviation AS start_deviation,
         CAST(hour(s.AdvertisedTimeAtLocation) AS INTEGER) AS start_hour,
         CAST(isodow(s.AdvertisedTimeAtLocation) - 1 AS INTEGER) AS start_weekday,
         CAST(month(s.AdvertisedTimeAtLocation) AS INTEGER) AS start_month,
         CASE WHEN isodow(s.AdvertisedTimeAtLocation) <= 5 THEN 1 ELSE 0 END AS is_weekday
  FROM s JOIN e ON s.target = e.target
    AND s.AdvertisedTrainIdent IS NOT DISTINCT FROM e.AdvertisedTrainIdent
    AND s.service_date IS NOT DISTINCT FROM e.service_date
  LEFT JOIN route r ON r.target = s.target
    AND r.AdvertisedTrainIdent IS NOT DISTINCT FROM s.AdvertisedTrainIdent
    AND r.service_date IS NOT DISTINCT FROM s.service_date)
SELECT t.*,
       CASE WHEN sd.lat IS NOT NULL AND sd.lon IS NOT NULL AND ed.lat IS NOT NULL
             AND ed.lon IS NOT NULL THEN round_even(2 * 6371.0 * atan2(sqrt(hv.a), sqrt(1 - hv.a)), 3)
       END AS distance_km
FROM t
LEFT JOIN dim sd ON sd.code = {_code('t.start_station')}
LEFT JOIN dim ed ON ed.code = {_code('t.end_station')}
CROSS JOIN LATERAL (SELECT least(greatest(
    pow(sin(radians(ed.lat - sd.lat) / 2), 2)
    + cos(radians(sd.lat)) * cos(radians(ed.lat)) * pow(sin(radians(ed.lon - sd.lon) / 2), 2),
    0.0), 1.0) AS a) hv
WHERE duration_minutes BETWEEN 0 AND 1500
"""


_PLANNED_COLS = """AdvertisedTrainIdent, service_date, snapshot_date, start_planned, end_planned,
  duration_minutes, start_station, end_station, stops_count, through_stations, any_canceled,
  Operator, TrainOwner, FromLocations, ToLocations, start_operator, start_owner,
  start_typeoftraffic, start_deviation, start_hour, start_weekday, start_month, is_weekday,
  distance_km"""

BUILD_PLANNED_TRIPS_SQL = f"SELECT {_PLANNED_COLS} FROM ({_planned(_LATEST_TARGET)})"

TOP_RELATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, relation) AS INTEGER) AS rank, relation, trips
FROM (SELECT start_station || '→' || end_station AS relation, count(*) AS trips
      FROM ({BUILD_PLANNED_TRIPS_SQL}) GROUP BY 1)
ORDER BY rank LIMIT 10
"""

TIMETABLE_SUMMARY_SQL = f"""
SELECT count(*) AS trips, avg(any_canceled) AS cancelled_share,
       min(duration_minutes) AS min_duration, quantile_cont(duration_minutes, 0.5) AS median_duration,
       max(duration_minutes) AS max_duration
FROM ({BUILD_PLANNED_TRIPS_SQL})
"""

PLANNED_STOP_COUNTS_BY_STATION_SQL = f"""
WITH d AS (SELECT {_code('LocationSignature')} AS code, source, AdvertisedTrainIdent
           FROM ({_deduped(_LATEST_TARGET)})),
dim AS ({STATION_DIMENSION_SQL})
SELECT d.code, source, dim.OfficialLocationName AS name, count(*) AS stops,
       count(DISTINCT AdvertisedTrainIdent) AS trains
FROM d LEFT JOIN dim ON d.code = dim.code WHERE d.code IS NOT NULL
GROUP BY d.code, source, dim.OfficialLocationName
"""

_MATCHED = f"""
WITH p AS ({_planned(_ALL_TARGETS)}),
a AS ({ACTUAL_TRIPS_SQL})
SELECT p.*, a.DurationActualMinutes, a.is_delayed, a.Canceled AS a_canceled,
       a.AdvertisedTrainIdent IS NOT NULL AS matched
FROM p LEFT JOIN a ON p.AdvertisedTrainIdent = a.AdvertisedTrainIdent
  AND p.start_planned = a.DepartureAdvertised
"""

PLANNED_VS_ACTUAL_COVERAGE_SQL = f"""
SELECT service_date, count(*) AS planned, count(*) FILTER (WHERE matched) AS matched,
       count(*) FILTER (WHERE matched) / count(*) AS match_share
FROM ({_MATCHED}) GROUP BY service_date
"""

SCHEDULE_ADHERENCE_BY_RELATION_SQL = f"""
SELECT start_station || '→' || end_station AS relation, count(*) AS trips,
       avg(duration_minutes) AS avg_planned, avg(DurationActualMinutes) AS avg_actual,
       avg(DurationActualMinutes - duration_minutes) AS avg_extra, avg(is_delayed) AS delayed_share
FROM ({_MATCHED}) WHERE matched AND NOT coalesce(a_canceled, false) GROUP BY 1
"""

TIMETABLE_FETCH_CHANGES_SQL = f"""
WITH ids AS (SELECT snapshot_date, source, fetched_at, ActivityId, max(Canceled) AS c
             FROM ({PARSE_TIMETABLE_DOCUMENTS_SQL}) GROUP BY ALL),
f AS (SELECT snapshot_date, source, fetched_at,
             lag(fetched_at) OVER (PARTITION BY snapshot_date, source ORDER BY fetched_at) AS prev
      FROM (SELECT DISTINCT snapshot_date, source, fetched_at FROM ids))
SELECT f.snapshot_date, f.source, f.fetched_at, f.prev AS previous_fetched_at,
  (SELECT count(*) FROM ids n WHERE n.snapshot_date = f.snapshot_date AND n.source = f.source
     AND n.fetched_at = f.fetched_at AND NOT EXISTS (SELECT 1 FROM ids o
       WHERE o.snapshot_date = f.snapshot_date AND o.source = f.source AND o.fetched_at = f.prev
         AND o.ActivityId IS NOT DISTINCT FROM n.ActivityId)) AS added,
  (SELECT count(*) FROM ids o WHERE o.snapshot_date = f.snapshot_date AND o.source = f.source
     AND o.fetched_at = f.prev AND NOT EXISTS (SELECT 1 FROM ids n
       WHERE n.snapshot_date = f.snapshot_date AND n.source = f.source AND n.fetched_at = f.fetched_at
         AND n.ActivityId IS NOT DISTINCT FROM o.ActivityId)) AS removed,
  (SELECT count(*) FROM ids n JOIN ids o ON o.snapshot_date = n.snapshot_date
       AND o.source = n.source AND o.ActivityId IS NOT DISTINCT FROM n.ActivityId
     WHERE n.snapshot_date = f.snapshot_date AND n.source = f.source AND n.fetched_at = f.fetched_at
       AND o.fetched_at = f.prev AND coalesce(o.c, 0) = 0 AND n.c = 1) AS newly_cancelled
FROM f WHERE f.prev IS NOT NULL
"""

BY_QUERY.update({
    "parse_timetable_documents": PARSE_TIMETABLE_DOCUMENTS_SQL,
    "land_timetable_documents": LAND_TIMETABLE_DOCUMENTS_SQL,
    "choose_timetable_snapshot": CHOOSE_TIMETABLE_SNAPSHOT_SQL,
    "timetable_event_dedup": TIMETABLE_EVENT_DEDUP_SQL,
    "build_planned_trips": BUILD_PLANNED_TRIPS_SQL,
    "top_relations": TOP_RELATIONS_SQL,
    "timetable_summary": TIMETABLE_SUMMARY_SQL,
    "planned_stop_counts_by_station": PLANNED_STOP_COUNTS_BY_STATION_SQL,
    "planned_vs_actual_coverage": PLANNED_VS_ACTUAL_COVERAGE_SQL,
    "schedule_adherence_by_relation": SCHEDULE_ADHERENCE_BY_RELATION_SQL,
    "timetable_fetch_changes": TIMETABLE_FETCH_CHANGES_SQL,
})


# ---------------------------------------------------------------- profiles and features

_HIST24 = f"SELECT {_TRIP_COLS} FROM ({TRIP_HISTORY_SQL})"
_TRIP_TYPES = [
    ("AdvertisedTrainIdent", "string"), ("TripStartDate", "date"),
    ("LocationSignatureDeparture", "string"), ("LocationSignatureArrival", "string"),
    ("DepartureAdvertised", "timestamp"), ("DepartureActual", "timestamp"),
    ("ArrivalAdvertised", "timestamp"), ("ArrivalActual", "timestamp"),
    ("DelayMinutes", "double"), ("DurationActualMinutes", "bigint"), ("DistanceKm", "double"),
    ("Canceled", "boolean"), ("Operator", "string"), ("TrainOwner", "string"),
    ("trip_typeoftraffic", "string"), ("departure_station", "string"),
    ("arrival_station", "string"), ("end_station_county", "string"),
    ("Deviation_Description", "string"), ("start_hour", "int"), ("start_day_of_month", "int"),
    ("start_month", "int"), ("is_weekday", "int"), ("is_delayed", "int")]

COLUMN_PROFILE_SQL = "WITH h AS (" + _HIST24 + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS distinct_values "
    f"FROM h" for c, t in _TRIP_TYPES)

CARDINALITY_EXTREMES_SQL = f"""
WITH p AS ({COLUMN_PROFILE_SQL})
SELECT * FROM (
  SELECT 'low' AS side, CAST(row_number() OVER (ORDER BY distinct_values, column_name) AS INTEGER)
         AS rank, column_name, distinct_values FROM p
  UNION ALL
  SELECT 'high', CAST(row_number() OVER (ORDER BY distinct_values DESC, column_name) AS INTEGER),
         column_name, distinct_values FROM p)
WHERE rank <= 10
"""

_NUMERIC = ["DelayMinutes", "DurationActualMinutes", "DistanceKm", "start_hour",
            "start_day_of_month", "start_month", "is_weekday", "is_delayed"]

DESCRIBE_TRIP_NUMBERS_SQL = "WITH h AS (" + _HIST24 + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, "
    f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM h" for c in _NUMERIC)

_CORR = ["DurationActualMinutes", "DistanceKm", "start_hour", "start_day_of_month", "start_month",
         "is_weekday", "is_delayed"]


def _pair(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop({x}) FILTER (WHERE {both}) > 0 AND var_pop({y}) FILTER (WHERE {both}) > 0 "
            f"THEN corr({y}, {x}) FILTER (WHERE {both}) END AS corr FROM h")


FEATURE_CORRELATION_MATRIX_SQL = "WITH h AS (" + _HIST24 + ")\n" + "\nUNION ALL\n".join(
    _pair(a, b) for a in _CORR for b in _CORR)

FEATURES_RANKED_BY_CORRELATION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, col_a) AS INTEGER) AS rank,
       col_a, corr
FROM ({FEATURE_CORRELATION_MATRIX_SQL}) WHERE col_b = 'is_delayed' AND col_a <> 'is_delayed'
"""

_CATS = ["LocationSignatureDeparture", "LocationSignatureArrival", "Operator", "TrainOwner",
         "trip_typeoftraffic", "departure_station", "arrival_station"]

_CODES = "WITH h AS (" + _HIST24 + "), v AS (\n" + "\nUNION\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM h WHERE {c} IS NOT NULL"
    for c in _CATS) + """)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code,
       CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS classes
FROM v"""

ENCODE_CATEGORIES_SQL = f"""
WITH c AS ({_CODES})
SELECT * FROM c
UNION ALL
SELECT column_name, NULL, max(classes), max(classes) FROM c GROUP BY column_name
"""

BUILD_FEATURE_MATRIX_SQL = f"""
WITH h AS ({_HIST24}), c AS ({_CODES}),
n AS (SELECT column_name, max(classes) AS k FROM c GROUP BY column_name)
SELECT AdvertisedTrainIdent, TripStartDate, DistanceKm, start_hour, start_day_of_month,
       start_month, is_weekday,
       CASE WHEN start_hour IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS is_rush_hour,
""" + ",\n".join(
    f"       coalesce((SELECT code FROM c WHERE column_name = '{x}' AND value = h.{x}), "
    f"(SELECT k FROM n WHERE column_name = '{x}'), 0) AS {x}_encoded" for x in _CATS) + """,
       CASE WHEN DelayMinutes >= 6 THEN 1 ELSE 0 END AS is_delayed_6min
FROM h
"""

CONFUSION_METRICS_SQL = f"""
WITH m AS ({BUILD_FEATURE_MATRIX_SQL}),
c AS (SELECT count(*) FILTER (WHERE is_delayed_6min = 1 AND is_rush_hour = 1) AS tp,
             count(*) FILTER (WHERE is_delayed_6min = 0 AND is_rush_hour = 1) AS fp,
             count(*) FILTER (WHERE is_delayed_6min = 0 AND is_rush_hour = 0) AS tn,
             count(*) FILTER (WHERE is_delayed_6min = 1 AND is_rush_hour = 0) AS fn FROM m),
r AS (SELECT *, coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
             coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM r
"""

ROC_CURVE_SQL = f"""
WITH m AS (SELECT start_hour / 23.0 AS s, is_delayed_6min AS y FROM ({BUILD_FEATURE_MATRIX_SQL})),
g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS tp, count(*) FILTER (WHERE y <> 1) AS fp
      FROM m GROUP BY s),
tot AS (SELECT sum(tp) AS P, sum(fp) AS N FROM g),
c AS (SELECT s, tp, fp, sum(tp) OVER (ORDER BY s DESC) AS ctp, sum(fp) OVER (ORDER BY s DESC) AS cfp
      FROM g),
pts AS (SELECT s AS threshold, coalesce(ctp / nullif(P, 0), 0) AS tpr,
               coalesce(cfp / nullif(N, 0), 0) AS fpr,
               coalesce(fp / nullif(N, 0), 0) * (coalesce(ctp / nullif(P, 0), 0)
                 + coalesce((ctp - tp) / nullif(P, 0), 0)) / 2 AS area
        FROM c, tot)
SELECT threshold, tpr, fpr, (SELECT sum(area) FROM pts) AS auc FROM pts
UNION ALL
SELECT NULL, 0.0, 0.0, (SELECT sum(area) FROM pts)
"""

_FEATS = ["DistanceKm", "start_hour", "start_day_of_month", "start_month", "is_weekday",
          "is_rush_hour"] + [f"{c}_encoded" for c in _CATS]

FEATURE_SCALING_SQL = (f"WITH m AS ({BUILD_FEATURE_MATRIX_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS feature, avg(coalesce({c}, 0)) AS mean, "
    f"stddev_pop(coalesce({c}, 0)) AS std FROM m" for i, c in enumerate(_FEATS)))

FLATTEN_ANNOUNCEMENT_LISTS_SQL = """
SELECT ActivityId, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       FromLocation[1].LocationName AS FromLocation_LocationName,
       ToLocation[1].LocationName AS ToLocation_LocationName,
       TypeOfTraffic[1].Code AS TypeOfTraffic_Code, TypeOfTraffic[1].Text AS TypeOfTraffic_Text,
       TypeOfTraffic[1].Code AS trip_typeoftraffic,
       Deviation[1].Code AS Deviation_Code, Deviation[1].Description AS Deviation_Description
FROM announcements
"""

APPROX_BUSIEST_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, code) AS INTEGER) AS rank, code, events
FROM (SELECT {_code('LocationSignature')} AS code, count(*) AS events FROM ({_CURRENT})
      GROUP BY 1 HAVING code IS NOT NULL)
ORDER BY rank LIMIT 20
"""

ENRICHMENT_COVERAGE_SQL = f"""
WITH a AS ({ACTUAL_TRIPS_SQL}), p AS ({BUILD_PLANNED_TRIPS_SQL}), dim AS ({STATION_DIMENSION_SQL})
SELECT 'actual' AS dataset, count(*) AS trips, count(departure_station) AS with_origin,
       count(arrival_station) AS with_destination, count(DistanceKm) AS with_distance,
       count(departure_station) / nullif(count(*), 0) AS origin_share,
       count(arrival_station) / nullif(count(*), 0) AS destination_share,
       count(DistanceKm) / nullif(count(*), 0) AS distance_share
FROM a
UNION ALL
SELECT 'planned', count(*), count(sd.code), count(ed.code), count(distance_km),
       count(sd.code) / nullif(count(*), 0), count(ed.code) / nullif(count(*), 0),
       count(distance_km) / nullif(count(*), 0)
FROM p LEFT JOIN dim sd ON sd.code = {_code('p.start_station')}
LEFT JOIN dim ed ON ed.code = {_code('p.end_station')}
"""

BY_QUERY.update({
    "column_profile": COLUMN_PROFILE_SQL,
    "cardinality_extremes": CARDINALITY_EXTREMES_SQL,
    "describe_trip_numbers": DESCRIBE_TRIP_NUMBERS_SQL,
    "feature_correlation_matrix": FEATURE_CORRELATION_MATRIX_SQL,
    "features_ranked_by_correlation": FEATURES_RANKED_BY_CORRELATION_SQL,
    "encode_categories": ENCODE_CATEGORIES_SQL,
    "build_feature_matrix": BUILD_FEATURE_MATRIX_SQL,
    "confusion_metrics": CONFUSION_METRICS_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "feature_scaling": FEATURE_SCALING_SQL,
    "flatten_announcement_lists": FLATTEN_ANNOUNCEMENT_LISTS_SQL,
    "approx_busiest_stations": APPROX_BUSIEST_STATIONS_SQL,
    "enrichment_coverage": ENRICHMENT_COVERAGE_SQL,
})

DELAY_BY_OPERATOR_AND_HOUR_SQL = f"""
SELECT Operator, start_hour, {_PUNCT} FROM ({ACTUAL_TRIPS_SQL}) GROUP BY ALL
"""

BY_QUERY["delay_by_operator_and_hour"] = DELAY_BY_OPERATOR_AND_HOUR_SQL

ANNOUNCEMENTS_IN_WINDOW_SQL = f"""
SELECT ActivityId, ActivityType, AdvertisedTrainIdent, adv AS AdvertisedTimeAtLocation,
       EstimatedTimeAtLocation AT TIME ZONE 'UTC' AS EstimatedTimeAtLocation,
       act AS TimeAtLocationWithSeconds, LocationSignature, InformationOwner, TrainOwner, Canceled, Operator
FROM ({_CURRENT})
WHERE CAST(adv AS DATE) = (SELECT max(batch_date) FROM announcements)
"""

RECONCILE_SERVICE_DAY_SQL = f"""
WITH f AS (
  SELECT lower(source) AS kind, snapshot_date, max(fetched_at) AS fetched_at
  FROM (SELECT snapshot_date, lower(kind) AS source, fetched_at AT TIME ZONE 'UTC' AS fetched_at
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM timetable_responses)
        WHERE json_type(json_extract(b, '$.RESPONSE.RESULT[0].TrainAnnouncement')) = 'ARRAY')
  GROUP BY ALL),
p AS (SELECT snapshot_date AS d, ActivityId, min(AdvertisedTimeAtLocation) AS planned, max(x.Canceled) = 1 AS off
      FROM ({_PARSED_BASE}) x JOIN f USING (snapshot_date, fetched_at)
      WHERE lower(x.source) = f.kind AND ActivityId <> '' GROUP BY ALL),
l AS (SELECT CAST((adv AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Stockholm' AS DATE) AS d, ActivityId,
             adv AS landed, coalesce(Canceled, false) AS off FROM ({_CURRENT}))
SELECT coalesce(p.d, l.d) AS service_day, coalesce(p.ActivityId, l.ActivityId) AS ActivityId,
       CASE WHEN l.d IS NULL THEN 'timetable_only' WHEN p.d IS NULL THEN 'landed_only' ELSE 'both' END AS status,
       planned AS planned_time, landed AS landed_time,
       (epoch_us(landed) - epoch_us(planned)) / 60000000.0 AS shift_minutes,
       coalesce(l.off AND NOT p.off, false) AS newly_cancelled
FROM p FULL JOIN l ON p.d = l.d AND p.ActivityId = l.ActivityId
WHERE coalesce(p.d, l.d) IN (SELECT snapshot_date FROM timetable_responses)
  AND coalesce(p.d, l.d) IN (SELECT batch_date FROM announcements)
"""

BY_QUERY |= {
    "announcements_in_window": ANNOUNCEMENTS_IN_WINDOW_SQL,
    "reconcile_service_day": RECONCILE_SERVICE_DAY_SQL,
}

OPERATOR_DELAYS_VERSUS_EXPECTED_SQL = f"""
SELECT Operator, count(*) AS trips, CAST(sum(is_delayed) AS BIGINT) AS delayed, sum(risk) AS expected_delayed,
       CASE WHEN sum(risk) > 0 THEN sum(is_delayed) / sum(risk) END AS ratio
FROM (SELECT *, avg(is_delayed) OVER (PARTITION BY floor(DistanceKm / 50), start_hour, is_weekday) AS risk
      FROM ({ACTUAL_TRIPS_SQL}))
GROUP BY Operator
"""

_JOURNEYS = f"""
SELECT *, sum(CASE WHEN pause <= 21600000000 THEN 0 ELSE 1 END) OVER (PARTITION BY AdvertisedTrainIdent ORDER BY adv, ActivityId) AS journey
FROM (SELECT *, epoch_us(adv) - epoch_us(lag(adv) OVER (PARTITION BY AdvertisedTrainIdent ORDER BY adv, ActivityId)) AS pause
      FROM ({_CURRENT}) WHERE AdvertisedTrainIdent IS NOT NULL)
"""

WHOLE_TRAIN_JOURNEYS_SQL = f"""
WITH ev AS ({_JOURNEYS}),
g AS (SELECT AdvertisedTrainIdent AS train, journey, CAST(count(DISTINCT CAST(adv AS DATE)) AS INTEGER) AS utc_days,
             arg_min(ActivityId, (adv, ActivityId)) FILTER (WHERE kind = 'departure') AS s_id,
             arg_max(ActivityId, (adv, ActivityId)) FILTER (WHERE kind = 'arrival') AS e_id
      FROM ev GROUP BY ALL),
t AS (SELECT s.*, e.adv AS arr_adv, e.act AS arr_act, e.LocationSignature AS arr_code, g.utc_days,
             coalesce(s.Canceled, false) OR coalesce(e.Canceled, false) AS off
      FROM g JOIN ev s ON s.ActivityId = g.s_id JOIN ev e ON e.ActivityId = g.e_id)
SELECT AdvertisedTrainIdent, adv AS DepartureAdvertised, coalesce(act, adv) AS DepartureActual, arr_adv AS ArrivalAdvertised,
       coalesce(arr_act, arr_adv) AS ArrivalActual, LocationSignature AS LocationSignatureDeparture, arr_code AS LocationSignatureArrival,
       Operator, (epoch_us(coalesce(arr_act, arr_adv)) - epoch_us(arr_adv)) / 60000000.0 AS DelayMinutes,
       CAST(round_even((epoch_us(coalesce(arr_act, arr_adv)) - epoch_us(coalesce(act, adv))) / 60000000.0, 0) AS BIGINT) AS DurationActualMinutes,
       off AS Canceled, CASE WHEN epoch_us(coalesce(arr_act, arr_adv)) - epoch_us(arr_adv) > 359000000 THEN 1 ELSE 0 END AS is_delayed, utc_days
FROM t WHERE off OR (act IS NOT NULL AND arr_act IS NOT NULL)
"""

STATION_DISRUPTIONS_SQL = f"""
WITH e AS (SELECT {_code('LocationSignature')} AS code, adv, ActivityId, AdvertisedTrainIdent AS train, coalesce(Canceled, false) AS off,
                  epoch_us(act) - epoch_us(adv) AS late FROM ({_CURRENT})),
f AS (SELECT *, off OR coalesce(late > 359000000, false) AS bad FROM e WHERE code IS NOT NULL AND (off OR late IS NOT NULL)),
g AS (SELECT *, lag(bad) OVER w AND epoch_us(adv) - epoch_us(lag(adv) OVER w) <= 3600000000 AS goes_on
      FROM f WINDOW w AS (PARTITION BY code ORDER BY adv, ActivityId)),
h AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY code ORDER BY adv, ActivityId) AS spell FROM g)
SELECT code, arg_min(ActivityId, (adv, ActivityId)) AS first_event, min(adv) AS started_at, max(adv) AS ended_at, count(*) AS events,
       count(DISTINCT train) AS trains, count(*) FILTER (WHERE off) AS cancelled, max(late) / 60000000.0 AS max_delay_minutes
FROM h WHERE bad GROUP BY code, spell HAVING count(DISTINCT train) >= 2
"""

MISSED_CONNECTIONS_BY_STATION_SQL = f"""
WITH e AS (SELECT {_code('LocationSignature')} AS code, kind, AdvertisedTrainIdent AS train, epoch_us(adv) AS at, epoch_us(act) AS actual,
                  coalesce(Canceled, false) AS off FROM ({_CURRENT}) WHERE AdvertisedTrainIdent IS NOT NULL),
p AS (SELECT a.code, CASE WHEN a.off OR d.off THEN 'cancelled' WHEN d.actual - a.actual IS NULL THEN 'unknown'
                          WHEN d.actual - a.actual < 300000000 THEN 'missed' ELSE 'kept' END AS outcome
      FROM e a JOIN e d ON a.code = d.code AND a.train <> d.train AND d.at - a.at BETWEEN 300000000 AND 1800000000
      WHERE a.kind = 'arrival' AND d.kind = 'departure')
SELECT code, count(*) AS connections, count(*) FILTER (WHERE outcome = 'cancelled') AS cancelled, count(*) FILTER (WHERE outcome = 'unknown') AS unknown,
       count(*) FILTER (WHERE outcome = 'missed') AS missed, count(*) FILTER (WHERE outcome = 'kept') AS kept,
       count(*) FILTER (WHERE outcome = 'missed') / nullif(count(*) FILTER (WHERE outcome IN ('missed', 'kept')), 0) AS missed_share
FROM p GROUP BY code
"""

BY_QUERY |= {
    "operator_delays_versus_expected": OPERATOR_DELAYS_VERSUS_EXPECTED_SQL,
    "whole_train_journeys": WHOLE_TRAIN_JOURNEYS_SQL,
    "station_disruptions": STATION_DISRUPTIONS_SQL,
    "missed_connections_by_station": MISSED_CONNECTIONS_BY_STATION_SQL,
}
