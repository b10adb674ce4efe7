"""Fare texts to numbers and the integer round-trip total."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehop.config import NUMBER_PATTERN


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def fare_number(c) -> Column:
    """Fare text or number as a double; 'NaN', empty and non-numeric give NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def fare_int(c) -> Column:
    """Fare rounded half away from zero to a whole number (12.5 -> 13)."""
    return F.round(_col(c), 0).try_cast("bigint")


def pair_total(a, b) -> Column:
    """Sum of two integer fares; 0 when either is missing."""
    return F.coalesce(_col(a) + _col(b), F.lit(0).cast("bigint"))
