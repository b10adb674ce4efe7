"""Display labels of legs: flight id, map label and the low-cost flag."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehop.config import LOWCOST_CARRIERS


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def flight_id(carrier, number, departure_date) -> Column:
    """``<carrier><number> <yyyy-MM-dd>``; NULL when any part is NULL."""
    return F.concat(
        _col(carrier), _col(number).cast("string"), F.lit(" "),
        F.date_format(_col(departure_date), "yyyy-MM-dd"),
    )


def coordinate_text(c) -> Column:
    """Plain decimal text of a coordinate rounded to six places, trailing
    zeros and a trailing point removed (0.0005, 51.5, 3)."""
    fixed = _col(c).cast("decimal(12,6)").cast("string")
    return F.regexp_replace(fixed, r"\.?0+$", "")


def lat_lon_label(lat, lon, city) -> Column:
    """Map label ``<lat>,<lon> (<city>)``; NULL when any part is NULL."""
    return F.concat(
        coordinate_text(lat), F.lit(","), coordinate_text(lon),
        F.lit(" ("), _col(city), F.lit(")"),
    )


def lowcost_flag(carrier_name, names: Iterable[str] = LOWCOST_CARRIERS) -> Column:
    """'Y' when the lower-cased name is in the list, else 'N' (NULL gives 'N')."""
    return F.when(F.lower(_col(carrier_name)).isin(list(names)), F.lit("Y")).otherwise(F.lit("N"))
