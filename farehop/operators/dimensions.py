"""Airport and airline dimensions from response appendices.

Every schedule response carries an appendix describing the airports and
airlines its legs mention. Within a trip the first record seen for a code
wins, whole: outbound responses before return ones, outbound by home
position then hour, return by destination code then home position, then the
position in the appendix array. The winner is picked with a grouped
``min_by`` over that order, which aggregates partially in each task first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.schemas import AIRLINE_ATTRS, AIRPORT_ATTRS


def appendix_records(outbound_answered: DataFrame, inbound_answered: DataFrame, kind: str) -> DataFrame:
    """Appendix records of one kind ('airports' or 'airlines') of all landed
    responses of both grids, even of bodies without scheduledFlights, with
    their order key ``_order``."""
    def records(answered, phase, dest, home_pos, hour):
        return answered.filter("is_object").select(
            "trip_id",
            F.struct(F.lit(phase).alias("phase"), dest.alias("dest"), home_pos.alias("home_position"),
                     hour.alias("hour")).alias("_base"),
            F.posexplode(F.col("sched.appendix." + kind)).alias("_pos", "rec"),
        )
    out = records(outbound_answered, 0, F.lit(None).cast("string"), F.col("home_position"), F.col("hour"))
    inb = records(inbound_answered, 1, F.col("destination"), F.col("home_position"), F.lit(None).cast("int"))
    attrs = AIRPORT_ATTRS if kind == "airports" else AIRLINE_ATTRS
    return out.unionByName(inb).select(
        "trip_id",
        F.struct("_base.phase", "_base.dest", "_base.home_position", "_base.hour", "_pos").alias("_order"),
        *[F.col("rec." + a).alias(a) for a in attrs],
    )


def first_records(records: DataFrame, attrs) -> DataFrame:
    """Per (trip_id, fs): the whole first record in ``_order``."""
    rec = F.struct(*[F.col(a) for a in attrs])
    return (
        records.filter(F.col("fs").isNotNull())
        .groupBy("trip_id", "fs")
        .agg(F.min_by(rec, F.col("_order")).alias("r"))
        .select("trip_id", *[F.col("r." + a).alias(a) for a in attrs])
    )


def airport_dimension(outbound_answered: DataFrame, inbound_answered: DataFrame) -> DataFrame:
    return first_records(appendix_records(outbound_answered, inbound_answered, "airports"), AIRPORT_ATTRS)


def airline_dimension(outbound_answered: DataFrame, inbound_answered: DataFrame) -> DataFrame:
    return first_records(appendix_records(outbound_answered, inbound_answered, "airlines"), AIRLINE_ATTRS)


def appendix_conflicts(outbound_answered: DataFrame, inbound_answered: DataFrame) -> DataFrame:
    """Codes whose appendix records disagree within a trip: the number of
    distinct records, the sorted distinct non-null names, and the name the
    dimension kept."""
    parts = []
    for kind, label, attrs in (("airports", "airport", AIRPORT_ATTRS), ("airlines", "airline", AIRLINE_ATTRS)):
        recs = appendix_records(outbound_answered, inbound_answered, kind).filter(F.col("fs").isNotNull())
        rec = F.struct(*[F.col(a) for a in attrs])
        parts.append(
            recs.groupBy("trip_id", "fs").agg(
                F.count_distinct(rec).alias("variants"),
                F.array_sort(F.collect_set("name")).alias("names"),
                F.min_by(F.col("name"), F.col("_order")).alias("kept_name"),
            )
            .filter(F.col("variants") > 1)
            .select("trip_id", F.lit(label).alias("kind"), "fs", "variants", "names", "kept_name")
        )
    return parts[0].unionByName(parts[1])
