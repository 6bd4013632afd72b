"""Time parsing that does not depend on the session time zone.

Post times carry their own offset (``Tue Mar 03 14:30:05 +0000 2026``).  Price
feeds write exchange-local wall-clock times; appending the zone id to the text
and parsing with ``VV`` turns them into instants with the zone's daylight-saving
rules, whatever the session zone is.  Days of instants are UTC days, also
independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_ZONE = "America/New_York"
NSE_ZONE = "Asia/Kolkata"

# Layout of a post's created_at once the three-letter weekday is cut off.
POST_TIME_LAYOUT = "MMM dd HH:mm:ss Z yyyy"
# Shape of the whole created_at value: weekday, month, day, time, offset, year.
POST_TIME_SHAPE = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"

BAR_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"
QUOTE_TIME_LAYOUT = "dd-MMM-yyyy HH:mm:ss"


def post_time(created_at: Column) -> Column:
    """Instant of a post's ``created_at``; NULL for NULL or any other layout."""
    parsed = F.try_to_timestamp(F.substring(created_at, 5, 64), F.lit(POST_TIME_LAYOUT))
    return F.when(created_at.rlike(POST_TIME_SHAPE), parsed)


def local_to_utc(local_text: Column, layout: str, zone: str) -> Column:
    """Instant of an exchange-local wall-clock text in ``zone``; NULL if unparseable."""
    return F.try_to_timestamp(F.concat(local_text, F.lit(" " + zone)), F.lit(layout + " VV"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(utc_wall_clock(ts))


def zone_date(ts: Column, zone: str) -> Column:
    """The calendar date of an instant in ``zone``, whatever the session zone."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), ts))


def utc_day_key(ts: Column) -> Column:
    """``yyyyMMdd`` of the UTC date of an instant."""
    return F.date_format(utc_wall_clock(ts), "yyyyMMdd")


def local_day(local_text: Column, layout: str) -> Column:
    """Exchange-local calendar date of a wall-clock text (its own date part)."""
    return utc_date(F.try_to_timestamp(F.concat(local_text, F.lit(" UTC")),
                                       F.lit(layout + " VV")))
