"""Date and hour columns.

Log times are epoch milliseconds; their UTC date and hour come from integer
arithmetic, so they do not depend on the session's time zone. Order times are
the shop's wall-clock text, read digit by digit with no zone shift.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def utc_date(ms: Column) -> Column:
    """yyyy-MM-dd of an epoch-millisecond column, in UTC."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int")).cast("string")


def utc_hour(ms: Column) -> Column:
    """Two-digit UTC hour of an epoch-millisecond column."""
    return F.lpad(F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("string"), 2, "0")


def local_date_hour(ms: Column, tz: str) -> tuple[Column, Column]:
    """Date and hour of epoch milliseconds in zone ``tz``.

    UTC uses integer arithmetic; other zones shift the instant with the
    zone's rules (daylight saving included) and format it in the session
    zone, which ``build_session`` sets to UTC.
    """
    if tz.upper() in ("UTC", "Z", "GMT"):
        return utc_date(ms), utc_hour(ms)
    local = F.from_utc_timestamp(F.timestamp_millis(ms), tz)
    return F.date_format(local, "yyyy-MM-dd"), F.date_format(local, "HH")


def calendar_day(date_text: str | None) -> dt.date | None:
    """The day that a yyyy-MM-dd text names; None for any other form or an unreal day."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_text or ""):
        return None
    try:
        return dt.date.fromisoformat(date_text)
    except ValueError:
        return None


def day_start_ms(date_text: str) -> int:
    """Epoch milliseconds of 00:00 UTC on a yyyy-MM-dd date."""
    return (dt.date.fromisoformat(date_text) - dt.date(1970, 1, 1)).days * MS_PER_DAY


# create_time forms the order side accepts: yyyy-MM-dd HH:mm:ss or
# yyyy/MM/dd HH:mm:ss, one separator throughout.
_WALL_CLOCK = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def wall_clock_valid(text: Column) -> Column:
    """True when ``text`` is a real calendar time in an accepted form."""
    day = F.regexp_replace(F.substring(text, 1, 10), "/", "-")
    return F.coalesce(text.rlike(_WALL_CLOCK) & F.try_to_date(day, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def wall_clock_date(text: Column) -> Column:
    return F.regexp_replace(F.substring(text, 1, 10), "/", "-")


def wall_clock_hour(text: Column) -> Column:
    return F.substring(text, 12, 2)


def previous_day(date_text: Column) -> Column:
    """The calendar day before a yyyy-MM-dd text; null when unparseable."""
    d = F.try_to_date(date_text, "yyyy-MM-dd")
    return F.date_sub(d, 1).cast("string")


def completed_years(birthday: Column, on_day: Column) -> Column:
    """Whole years completed from ``birthday`` to ``on_day`` (both yyyy-MM-dd
    text); null when either is not a real date."""
    b = F.when(birthday.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
               F.try_to_date(birthday, "yyyy-MM-dd"))
    d = F.try_to_date(on_day, "yyyy-MM-dd")
    before_birthday = (F.month(d) * 100 + F.dayofmonth(d)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")
