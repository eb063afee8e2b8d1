"""Date expressions: reading the local date text stored on orders, and writing it.

Order documents carry the restaurant's local time as text.  Two layouts
are read: day-first with a 12-hour clock (``3/6/2025, 9:31:05 pm``) and
year-first with a 24-hour clock (``2025-06-03 09:52:16``).  Runs of
Unicode white space (U+202F before am/pm included) collapse to one space
first, without trimming, so text with edge spaces does not parse.  Fields
may be padded or not; seconds 60 and impossible dates do not parse.

Parsing builds the wall-clock value with ``try_make_timestamp_ntz`` from
the matched fields, so no session time zone or daylight-saving gap can
shift a local time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Restaurant local time is a fixed offset from UTC.
LOCAL_OFFSET = "+05:30"

_DAY = "(3[01]|[12][0-9]|0[1-9]|[1-9])"
_MONTH = "(1[0-2]|0[1-9]|[1-9])"
_YEAR = "([0-9]{4})"
_HOUR12 = "(1[0-2]|0[1-9]|[1-9])"
_HOUR24 = "(2[0-3]|[01][0-9]|[0-9])"
_MINSEC = "([0-5][0-9]|[0-9])"

DAY_FIRST = rf"^{_DAY}/{_MONTH}/{_YEAR}, {_HOUR12}:{_MINSEC}:{_MINSEC} ([AaPp][Mm])\z"
YEAR_FIRST = rf"^{_YEAR}-{_MONTH}-{_DAY} {_HOUR24}:{_MINSEC}:{_MINSEC}\z"


def collapse_space(col: Column) -> Column:
    """Every run of Unicode white space becomes one ASCII space (no trim)."""
    return F.regexp_replace(col, r"(?U)\s+", " ")


def date_fields(text: Column) -> Column:
    """The numeric and am/pm fields of collapsed date text."""
    return F.split(text, r"[/,: -]+")


def _ts(y, mo, d, h, mi, s) -> Column:
    # Years before 1 are not valid order dates.
    return F.when(
        y >= 1,
        F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)")),
    )


def parse_day_first(text: Column, fields: Column | None = None) -> Column:
    """Wall-clock TIMESTAMP_NTZ of collapsed ``d/M/yyyy, h:m:s am|pm`` text, else null."""
    f = date_fields(text) if fields is None else fields
    pm = F.lower(F.element_at(f, 7)) == "pm"
    h12 = F.element_at(f, 4).cast("int")
    hour = (h12 % 12) + F.when(pm, 12).otherwise(0)
    return F.when(
        text.rlike(DAY_FIRST),
        _ts(F.element_at(f, 3).cast("int"), F.element_at(f, 2).cast("int"),
            F.element_at(f, 1).cast("int"), hour,
            F.element_at(f, 5).cast("int"), F.element_at(f, 6).cast("int")),
    )


def parse_year_first(text: Column, fields: Column | None = None) -> Column:
    """Wall-clock TIMESTAMP_NTZ of collapsed ``yyyy-M-d H:m:s`` text, else null."""
    f = date_fields(text) if fields is None else fields
    return F.when(
        text.rlike(YEAR_FIRST),
        _ts(F.element_at(f, 1).cast("int"), F.element_at(f, 2).cast("int"),
            F.element_at(f, 3).cast("int"), F.element_at(f, 4).cast("int"),
            F.element_at(f, 5).cast("int"), F.element_at(f, 6).cast("int")),
    )


def parse_order_date(raw: Column) -> Column:
    """Local order time from stored text: day-first, else year-first, else null."""
    text = collapse_space(raw)
    return F.coalesce(parse_day_first(text), parse_year_first(text))


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal (constant-folded)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_of_literal(as_of) -> Column:
    """The reporting clock as a TIMESTAMP_NTZ literal (constant-folded)."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def as_of_datetime(as_of) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(as_of).replace("T", " "))


def as_of_text(as_of) -> str:
    return as_of_datetime(as_of).strftime("%Y-%m-%d %H:%M:%S")


EPOCH_NTZ = "1970-01-01 00:00:00"


def offset_micros(offset: str = LOCAL_OFFSET) -> int:
    """Microseconds east of UTC of a fixed offset such as ``+05:30``."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60) * 1_000_000


def local_wall_clock(instant: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Local wall-clock TIMESTAMP_NTZ of an instant at a fixed offset.

    Computed from epoch microseconds by plain arithmetic, so the session
    time zone and its daylight-saving rules play no part.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant) + F.lit(offset_micros(offset)),
                           F.lit(EPOCH_NTZ).cast("timestamp_ntz"))




def local_date_text(instant: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Local date text as stored on orders: ``d/M/yyyy, h:mm:ss am`` (lower-case am/pm).

    Built from the fields of the local wall clock, never through a
    session-zone conversion, so a local time that does not exist in the
    session's zone (a daylight-saving gap) is written as it is.
    """
    local = local_wall_clock(instant, offset)
    hour = F.hour(local)
    h12 = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    return F.concat(
        F.dayofmonth(local).cast("string"), F.lit("/"), F.month(local).cast("string"), F.lit("/"),
        F.year(local).cast("string"), F.lit(", "), h12.cast("string"), F.lit(":"),
        F.lpad(F.minute(local).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.second(local).cast("string"), 2, "0"),
        F.when(hour < 12, F.lit(" am")).otherwise(F.lit(" pm")))


WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def weekday_name(date: Column) -> Column:
    """English weekday name of a date or wall-clock time (zone-free)."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(date))


def iso_date_text(date: Column) -> Column:
    """``yyyy-MM-dd`` of a date or wall-clock time (zone-free)."""
    return F.to_date(date).cast("string")


def epoch_millis(instant: Column) -> Column:
    """Epoch milliseconds of an instant, floored."""
    return F.floor(F.unix_micros(instant) / 1000).cast("long")
