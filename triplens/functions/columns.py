"""Column builders shared by every job.

All of them return native Spark ``Column`` expressions, so they compile into
whole-stage generated code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity type spellings (trimmed, lower-cased) that mean a departure or an arrival.
DEPARTURE_TYPES = ("departure", "avgang", "avgång", "avgångar")
ARRIVAL_TYPES = ("arrival", "ankomst", "ankomster")

DEPARTURE = "departure"
ARRIVAL = "arrival"

# Hours counted as rush hour for the model feature.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)

# Mean earth radius in km used for endpoint distances.
EARTH_RADIUS_KM = 6371.0

# Arrival delay above this many seconds is late under RT+5 (5 min 59 s allowed).
RT5_LATE_AFTER_SECONDS = 359
# The model label counts a trip late from this many minutes.
MODEL_LATE_MINUTES = 6

UNKNOWN_STATION = "<UNKNOWN>"
RELATION_ARROW = "→"

_MICROS_PER_MINUTE = 60_000_000.0
_WS = r"(?U)\s"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs, Unicode spaces)."""
    return F.regexp_replace(col_of(c), rf"^{_WS}+|{_WS}+$", "")


def activity_kind(c) -> Column:
    """'departure', 'arrival' or NULL for a raw activity type spelling."""
    t = F.lower(strip_ws(c))
    return (F.when(t.isin(*DEPARTURE_TYPES), F.lit(DEPARTURE))
            .when(t.isin(*ARRIVAL_TYPES), F.lit(ARRIVAL)))


def kind_plural(kind: Column) -> Column:
    """'departures' / 'arrivals' for a kind column."""
    return F.when(kind.isNotNull(), F.concat(kind, F.lit("s")))


def station_code(c) -> Column:
    """Normalised station code: all white space removed, upper-cased; empty is NULL."""
    v = F.upper(F.regexp_replace(col_of(c), rf"{_WS}+", ""))
    return F.when(v != "", v)


def trimmed_upper_code(c) -> Column:
    """Timetable code: surrounding white space removed and upper-cased; empty is NULL."""
    v = F.upper(strip_ws(c))
    return F.when(v != "", v)


def blank(c) -> Column:
    """True when NULL or only white space."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def first_field(list_col, field: str) -> Column:
    """Field of the first element of an array of structs; NULL for NULL or empty."""
    return F.get(col_of(list_col), 0).getField(field)


def minutes_between(start, end) -> Column:
    """(end - start) in fractional minutes, exact to the microsecond."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(_MICROS_PER_MINUTE)


def micros_between(start, end) -> Column:
    """(end - start) in whole microseconds."""
    return F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))


def late_flag(delay_micros) -> Column:
    """RT+5: 1 when the delay exceeds 359 seconds, else 0 (NULL is 0).

    Compared on integer microseconds so 359 s exactly is never misread
    through floating point minutes.
    """
    d = col_of(delay_micros)
    return F.when(d > RT5_LATE_AFTER_SECONDS * 1_000_000, 1).otherwise(0).cast("int")


def model_label(delay_minutes) -> Column:
    """Model label: 1 when the delay is at least six minutes, else 0 (NULL is 0)."""
    d = col_of(delay_minutes)
    return F.when(d >= MODEL_LATE_MINUTES, 1).otherwise(0).cast("int")


def weekday_flag(date_col) -> Column:
    """1 for Monday to Friday, else 0."""
    return F.when(F.weekday(col_of(date_col)) < 5, 1).otherwise(0).cast("int")


def rush_hour_flag(hour_col) -> Column:
    return F.when(col_of(hour_col).isin(*RUSH_HOURS), 1).otherwise(0).cast("int")


_NUM = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
POINT_PATTERN = rf"^POINT +\({_NUM} +{_NUM}\)$"


def wkt_lon(c) -> Column:
    """Longitude of a ``POINT (lon lat)`` text; NULL when malformed."""
    return F.regexp_extract(col_of(c), POINT_PATTERN, 1).try_cast("double")


def wkt_lat(c) -> Column:
    """Latitude of a ``POINT (lon lat)`` text; NULL when malformed."""
    return F.regexp_extract(col_of(c), POINT_PATTERN, 2).try_cast("double")


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance; NULL unless all four coordinates exist."""
    la1, lo1, la2, lo2 = (F.radians(col_of(x)) for x in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    a = F.when(a.isNotNull(), F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def relation(start, end) -> Column:
    """'start→end' label of a trip relation."""
    return F.concat(col_of(start), F.lit(RELATION_ARROW), col_of(end))


def local_midnight_utc(day, tz: str = "Europe/Stockholm") -> Column:
    """UTC instant of local midnight starting ``day`` in ``tz``."""
    return F.to_utc_timestamp(F.to_timestamp(col_of(day)), tz)


def null_count(columns) -> Column:
    """Number of NULL values across ``columns`` in a row."""
    terms = [F.col(c).isNull().cast("int") for c in columns]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def safe_share(num, den) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def zero_share(num, den) -> Column:
    """num / den as double; 0 when den is 0."""
    return F.coalesce(safe_share(num, den), F.lit(0.0))
