"""Date normalization to ISO 8601 with an explicit offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.text import strip

# ISO dates and date-times: date, optional time with optional fraction, optional zone.
_ISO = r"^(\d{4}(?:-\d{2}(?:-\d{2})?)?)(?:[T ](\d{2}:\d{2}(?::\d{2})?)(\.\d+)?)?(Z|[+-]\d{2}(?::?\d{2})?)?$"
# Other spellings of a day, in Spark's date patterns, each with the texts it is tried on.  A time may follow.
_TIME = r"(?: \d{1,2}:\d{2}(?::\d{2})?)?$"
_SPELLINGS = {
    r"^\d{8}": "yyyyMMdd",
    r"^\d{4}/\d{1,2}/\d{1,2}": "yyyy/M/d",
    r"^\d{1,2} [A-Za-z]{3} \d{4}": "d MMM yyyy",
    r"^\d{1,2} [A-Za-z]{4,} \d{4}": "d MMMM yyyy",
    r"^[A-Za-z]{3} \d{1,2}, \d{4}": "MMM d, yyyy",
    r"^[A-Za-z]{4,} \d{1,2}, \d{4}": "MMMM d, yyyy",
}


def to_instant(text: Column) -> Column:
    """The instant a date or date-time text denotes; NULL when it is neither ISO 8601 nor a day in words or figures.

    A missing zone is UTC (the session zone is UTC), a date alone is midnight,
    and a year or year-month takes the first month or day.
    """
    s = F.regexp_replace(strip(text), r"(\d) ?(?:UTC|GMT)$", "$1Z")
    # Spark reads a zone only after seconds.
    padded = F.when(F.length(s) == 4, F.concat(s, F.lit("-01-01"))).when(
        F.length(s) == 7, F.concat(s, F.lit("-01"))
    ).otherwise(F.regexp_replace(s, r"([T ]\d{2}:\d{2})(Z|[+-].*)$", "$1:00$2"))
    found = F.when(s.rlike(_ISO) & ~s.rlike(r"^\d{8}$"), padded.try_cast("timestamp"))
    local = F.regexp_replace(s, r"Z$", "")
    for spelling, pattern in _SPELLINGS.items():
        found = found.when(local.rlike(spelling + _TIME), F.try_to_timestamp(local, F.lit(pattern + "[ H:mm[:ss]]")))
    return found


def zone_offset(text: Column) -> Column:
    """The zone of an ISO text as '+HH:MM'; '+00:00' when absent or 'Z'."""
    z = F.regexp_extract(strip(text), r"\d(Z|[+-]\d{2}(?::?\d{2})?)$", 1)
    has_time = strip(text).rlike(r"[T ]\d{2}:\d{2}")
    z = F.when(has_time, z).otherwise(F.lit(""))
    z = F.when((z == "") | (z == "Z"), F.lit("+00:00")).otherwise(z)
    z = F.when(F.length(z) == 3, F.concat(z, F.lit(":00"))).otherwise(z)
    return F.when(F.length(z) == 5, F.concat(F.substring(z, 1, 3), F.lit(":"), F.substring(z, 4, 2))).otherwise(z)


def iso_with_offset(text: Column) -> Column:
    """ISO 8601 text keeping the original offset, e.g. '2023-06-12T17:02:13+02:00'.

    Microseconds are written (six digits) only when they are not zero.
    NULL when the text is not a date or date-time.
    """

    def render(p: Column) -> Column:
        instant, off = p["instant"], p["off"]
        local = F.from_utc_timestamp(instant, off)
        micros = F.unix_micros(instant) % 1_000_000
        frac = F.when(micros != 0, F.concat(F.lit("."), F.date_format(local, "SSSSSS"))).otherwise(F.lit(""))
        return F.when(instant.isNotNull(), F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), frac, off))

    # Parse once, then render from the bound instant and offset.
    parsed = F.struct(to_instant(text).alias("instant"), zone_offset(text).alias("off"))
    return F.get(F.transform(F.array(parsed), render), 0)


def rss_instant(text: Column) -> Column:
    """An RFC 822 date such as 'Mon, 05 Feb 2024 03:38:48 +0000' or '... GMT'.

    A date without a zone gives NULL.
    """
    s = strip(F.regexp_replace(text, r"^\s*[A-Za-z]{3},", ""))
    s = F.regexp_replace(s, r"\s+(GMT|UT|UTC|Z)$", " +0000")
    return F.when(s.rlike(r"[+-]\d{4}$"), F.try_to_timestamp(s, F.lit("d MMM yyyy HH:mm:ss Z")))


def date_from_parts(parts: Column) -> Column:
    """A date from [year, month, day] parts; missing month or day is 1."""
    y = F.get(parts, 0)
    m = F.coalesce(F.get(parts, 1), F.lit(1))
    d = F.coalesce(F.get(parts, 2), F.lit(1))
    return F.try_make_timestamp(y.cast("int"), m.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")) if hasattr(F, "try_make_timestamp") else F.make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
