"""Request paths of the schedule and fare APIs, built as columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehop.config import FARE_MARKET, FARE_PATH, INBOUND_PATH, OUTBOUND_PATH


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def outbound_path(home, day, hour) -> Column:
    """Schedule path of the legs leaving ``home`` in one hour of one day;
    month, day and hour are not zero padded."""
    d = _col(day)
    return F.format_string(OUTBOUND_PATH, _col(home), F.year(d), F.month(d), F.dayofmonth(d), _col(hour))


def inbound_path(origin, home, day) -> Column:
    """Schedule path of the legs from ``origin`` to ``home`` on one day."""
    d = _col(day)
    return F.format_string(INBOUND_PATH, _col(origin), _col(home), F.year(d), F.month(d), F.dayofmonth(d))


def fare_path(origin, destination, day, market=FARE_MARKET) -> Column:
    """Fare quote path of one route and date in a market (country, currency, locale)."""
    country, currency, locale = market
    return F.format_string(
        FARE_PATH, F.lit(country), F.lit(currency), F.lit(locale),
        _col(origin), _col(destination), F.date_format(_col(day), "yyyy-MM-dd"),
    )
