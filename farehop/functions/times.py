"""Strict, zone-free parsing of the time and date texts found in the data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehop.config import FETCH_TIME_PATTERN, LEG_TIME_PATTERN, TRIP_DATE_PATTERN


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _wall_clock(text: Column, date_sep_at: int) -> Column:
    # Fixed-width layouts: yyyy-MM-dd?HH:mm:ss[.SSS]. The parts are assembled
    # with try_make_timestamp_ntz, which yields NULL for impossible dates and
    # never consults the session time zone.
    seconds = F.substring(text, date_sep_at + 7, 6).cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, date_sep_at + 1, 2).cast("int"),
        F.substring(text, date_sep_at + 4, 2).cast("int"),
        seconds,
    )


def parse_leg_time(c) -> Column:
    """Leg time text ``yyyy-MM-ddTHH:mm:ss.SSS`` as a local timestamp_ntz, else NULL."""
    text = _col(c)
    return F.when(text.rlike(LEG_TIME_PATTERN), _wall_clock(text, 11))


def parse_fetch_time(c) -> Column:
    """Fetch stamp text ``yyyy-MM-dd HH:mm:ss`` as timestamp_ntz, else NULL."""
    text = _col(c)
    return F.when(text.rlike(FETCH_TIME_PATTERN), _wall_clock(text, 11))


def parse_trip_date(c) -> Column:
    """Trip date text: exactly year-month-day, four-digit year, one- or
    two-digit month and day, naming a real date. Anything else is NULL."""
    text = _col(c)
    return F.when(text.rlike(TRIP_DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def time_of_day(ts) -> Column:
    """Time of day as ``HH:mm:ss`` text, from the wall-clock fields (no zone)."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t)))


def wall_clock_text(ts, millis: bool = True) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` (or ``yyyy-MM-dd HH:mm:ss`` without
    millis) text of a timestamp_ntz, from its fields, so the session time
    zone never shifts it."""
    t = _col(ts)
    if not millis:
        text = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(t), F.month(t), F.dayofmonth(t),
                               F.hour(t), F.minute(t), F.second(t))
    else:
        ms = (F.extract(F.lit("SECOND"), t) * 1000).cast("bigint") % 1000
        text = F.format_string("%04d-%02d-%02dT%02d:%02d:%02d.%03d", F.year(t), F.month(t), F.dayofmonth(t),
                               F.hour(t), F.minute(t), F.second(t), ms)
    return F.when(t.isNotNull(), text)
