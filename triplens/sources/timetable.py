"""Timetable documents: the ``{"RESPONSE":{"RESULT":[{"TrainAnnouncement":[...]}]}}`` envelope.

Each landed row holds one JSON document. Documents are parsed once into
Spark's binary VARIANT form (``try_parse_json``: invalid text becomes NULL
instead of failing the job), the announcement list is exploded, and every
field is read with ``try_variant_get`` so a field of the wrong shape becomes
NULL rather than an error. Lists that sometimes arrive as a lone object or a
bare string are normalised with array expressions -- no Python runs per row.
Parallelism comes from the number of documents; each document is parsed by
exactly one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.columns import local_midnight_utc, strip_ws, trimmed_upper_code

ANNOUNCEMENT_LIST_PATH = "$.RESPONSE.RESULT[0].TrainAnnouncement"


def _vget(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def spread(df: DataFrame) -> DataFrame:
    """Spread documents over the cluster: parsing is CPU-heavy, and one file may be a single split."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def announcement_list(body: Column) -> Column:
    """The announcement list of a document; NULL when invalid or absent."""
    return _vget(F.try_parse_json(body), ANNOUNCEMENT_LIST_PATH, "array<variant>")


def _items(v: Column, field: str) -> Column:
    """A field's items as array<variant>: a list as is, a lone value as one item."""
    path = f"$.{field}"
    arr = _vget(v, path, "array<variant>")
    one = _vget(v, path, "variant")
    return F.when(arr.isNotNull(), arr).when(
        _vget(v, path, "string").isNotNull() | _vget(v, path, "map<string,variant>").isNotNull(),
        F.array(one))


def _item_text(e: Column, key: str) -> Column:
    """``key`` of an object item, or the item itself when it is a bare scalar."""
    is_obj = _vget(e, "$", "map<string,variant>").isNotNull()
    is_arr = _vget(e, "$", "array<variant>").isNotNull()
    return (F.when(is_obj, _vget(e, f"$.{key}", "string"))
            .when(~is_arr, _vget(e, "$", "string")))


def joined_values(v: Column, usual: Column, field: str, key: str) -> Column:
    """``key`` of each item, trimmed, blanks dropped, first occurrences kept, comma-joined.

    ``usual`` holds the announcement in its usual form. Only a field of another
    form is looked up in ``v``, item by item.
    """
    def joined(texts: Column) -> Column:
        names = F.filter(F.transform(texts, strip_ws), lambda s: s.isNotNull() & (s != ""))
        text = F.array_join(F.array_distinct(names), ",")
        return F.when(text != "", text)

    texts = usual[field][key]
    alone = F.get(texts, F.lit(0))  # most lists have one item
    return (F.when(F.size(texts) == 0, None)
            .when((F.size(texts) == 1) & alone.isNotNull(), F.when(strip_ws(alone) != "", strip_ws(alone)))
            .when(~F.exists(texts, F.isnull), joined(texts))
            .otherwise(joined(F.transform(_items(v, field), lambda e: _item_text(e, key)))))


def first_value(v: Column, usual: Column, field: str, key: str) -> Column:
    """``key`` of the first item of a list (or of a lone object), untrimmed."""
    return F.coalesce(F.get(usual[field][key], F.lit(0)), _item_text(F.get(_items(v, field), 0), key))


# An announcement's fields in their usual form, all read in one step; fields of another form are NULL.
USUAL_FORM = ("struct<ActivityId string, AdvertisedTrainIdent string, AdvertisedTimeAtLocation string, "
              "LocationSignature string, Operator string, TrainOwner string, Canceled boolean, "
              "FromLocation array<struct<LocationName string>>, ToLocation array<struct<LocationName string>>, "
              "TypeOfTraffic array<struct<Code string, Text string>>, Deviation array<struct<Description string>>>")


def parse_documents(responses: DataFrame, keep_raw: bool = False, extra=(), keep_bad: bool = False) -> DataFrame:
    """One normalised planned stop event per announcement item of every valid document.

    Columns follow the planned-event layout: trimmed identifiers, an
    upper-cased code (NULL when blank), a UTC time (offset applied, none
    means UTC, unparseable is NULL), comma-joined location / traffic /
    deviation texts and ``Canceled`` as 0/1. ``TypeOfTrafficCode`` carries
    the first traffic code, which the model features use.

    With ``keep_bad`` each document without an announcement list gives one row
    too, marked in the column ``is_bad``, so that one pass finds both.
    """
    docs, found = spread(responses).withColumn("source", F.col("kind")), announcement_list(F.col("body"))
    if keep_bad:
        docs = docs.withColumn("_list", found).withColumn("is_bad", F.col("_list").isNull())
        found, extra = F.coalesce("_list", F.array(F.lit(None).cast("variant"))), (*extra, "is_bad")
    items = docs.select(*extra, "response_id", "snapshot_date", "fetched_at", "source", F.explode(found).alias("_v"))
    v, usual = F.col("_v"), F.col("_usual")
    items = items.withColumn("_usual", _vget(v, "$", USUAL_FORM))
    cols = [
        *extra, "response_id", "snapshot_date", "fetched_at", "source",
        strip_ws(usual["ActivityId"]).alias("ActivityId"),
        strip_ws(usual["AdvertisedTrainIdent"]).alias("AdvertisedTrainIdent"),
        F.try_to_timestamp(usual["AdvertisedTimeAtLocation"]).alias("AdvertisedTimeAtLocation"),
        trimmed_upper_code(usual["LocationSignature"]).alias("LocationSignature"),
        joined_values(v, usual, "FromLocation", "LocationName").alias("FromLocations"),
        joined_values(v, usual, "ToLocation", "LocationName").alias("ToLocations"),
        strip_ws(usual["Operator"]).alias("Operator"),
        strip_ws(usual["TrainOwner"]).alias("TrainOwner"),
        F.when(usual["Canceled"], 1).otherwise(0).cast("tinyint").alias("Canceled"),
        joined_values(v, usual, "TypeOfTraffic", "Text").alias("TypeOfTraffic"),
        joined_values(v, usual, "Deviation", "Description").alias("Deviation"),
        first_value(v, usual, "TypeOfTraffic", "Code").alias("TypeOfTrafficCode"),
    ]
    if keep_raw:
        cols.append(F.to_json(v).alias("raw"))
    return items.select(*cols)


PARSED_COLUMNS = ["response_id", "snapshot_date", "fetched_at", "source", "ActivityId",
                  "AdvertisedTrainIdent", "AdvertisedTimeAtLocation", "LocationSignature",
                  "FromLocations", "ToLocations", "Operator", "TrainOwner", "Canceled",
                  "TypeOfTraffic", "Deviation"]


def document_audit(responses: DataFrame) -> DataFrame:
    """Per (snapshot_date, kind, fetched_at): documents, bad documents, announcements."""
    lst = announcement_list(F.col("body"))
    return (spread(responses).select("snapshot_date", "kind", "fetched_at", lst.alias("_l"))
            .groupBy("snapshot_date", "kind", "fetched_at")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(F.col("_l").isNull()).alias("bad_documents"),
                 F.coalesce(F.sum(F.when(F.col("_l").isNotNull(), F.size("_l"))), F.lit(0))
                 .cast("bigint").alias("announcements")))


def normalised_kind(c) -> Column:
    return F.lower(strip_ws(c))


def valid_fetches(responses: DataFrame) -> DataFrame:
    """(kind, snapshot_date, fetched_at) groups holding at least one valid document."""
    return (spread(responses)
            .select("snapshot_date", normalised_kind("kind").alias("kind"), "fetched_at",
                    announcement_list(F.col("body")).isNotNull().alias("_ok"))
            .where("_ok").select("kind", "snapshot_date", "fetched_at").distinct())


def choose_snapshots(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target day (column ``target``) and kind, the fetch to use: the target's
    latest valid fetch, else the latest valid fetch of the newest earlier day.

    Both inputs are small (one row per fetch, one per target day); the
    range condition ``snapshot_date <= target`` pairs them in a broadcast
    nested-loop join of those small tables.
    """
    fetches = valid_fetches(responses)
    pairs = fetches.join(F.broadcast(targets.select("target").distinct()),
                         F.col("snapshot_date") <= F.col("target"))
    w = Window.partitionBy("target", "kind").orderBy(F.col("snapshot_date").desc(),
                                                     F.col("fetched_at").desc())
    return (pairs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("target", "kind", "snapshot_date", "fetched_at",
                    (F.col("snapshot_date") == F.col("target")).alias("is_target")))


def choose_snapshot(responses: DataFrame, target) -> DataFrame:
    """Per kind, the fetch chosen for one ``target`` day; the real day is reported."""
    targets = responses.sparkSession.range(1).select(F.lit(target).cast("date").alias("target"))
    return choose_snapshots(responses, targets).drop("target")


def chosen_events(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Parsed events of the fetches chosen for each target day, tagged with ``target``.

    Documents are filtered to the chosen fetches before the expensive parse.
    """
    chosen = choose_snapshots(responses, targets)
    r = responses.withColumn("_kind", normalised_kind("kind"))
    sel = chosen.select("target", F.col("kind").alias("_kind"), "snapshot_date", "fetched_at")
    docs = r.join(sel, ["_kind", "snapshot_date", "fetched_at"]).drop("_kind")
    return parse_documents(docs.select("target", *[c for c in responses.columns]),
                           extra=("target",))


def day_bounds(days: DataFrame, tz: str = "Europe/Stockholm") -> DataFrame:
    """UTC start and end of each local day, its length in hours and a yyyyMMdd label."""
    start = local_midnight_utc("snapshot_date", tz)
    end = local_midnight_utc(F.date_add("snapshot_date", 1), tz)
    return (days.select("snapshot_date").distinct()
            .select("snapshot_date", start.alias("start_utc"), end.alias("end_utc"))
            .withColumn("hours", ((F.unix_seconds("end_utc") - F.unix_seconds("start_utc")) / 3600)
                        .cast("int"))
            .withColumn("label", F.date_format("snapshot_date", "yyyyMMdd")))


def in_local_day(events: DataFrame, day, tz: str = "Europe/Stockholm",
                 inclusive: str = "left") -> DataFrame:
    """Planned events inside one local service day (23 or 25 hours at a clock change).

    ``inclusive`` is 'left' for the half-open day [start, end) or 'neither'
    for strict bounds on both sides.
    """
    d = F.lit(day).cast("date")
    start = local_midnight_utc(d, tz)
    end = local_midnight_utc(F.date_add(d, 1), tz)
    t = F.col("AdvertisedTimeAtLocation")
    lower = (t >= start) if inclusive == "left" else (t > start)
    return events.where(lower & (t < end))
