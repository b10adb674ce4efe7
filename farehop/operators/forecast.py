"""Forecasting fares from how earlier ones rose towards departure.

Fares carry a premium that grows as departure nears, by ``exp(-days / 10)``.
How strong it is, is learnt by least squares from the changes seen so far. The
regression needs two sums only, which are taken for each day of runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehop.operators.runs import SERIES, run_fares
from farehop.sources.storage import stage

PREMIUM_DAYS = 10.0
# Keeps the strength near 0 until some changes have been seen.
CAUTION = 0.05


def _premium(days: Column) -> Column:
    return F.exp(-F.greatest(days, F.lit(0)) / PREMIUM_DAYS)


def _days_left(at: str) -> Column:
    return F.datediff("departure_date", F.to_date(at))


def with_forecasts(log: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecasts of all fares that follow an earlier one, and of those to come.

    The first table has ``forecast`` beside each such ``fare``, judged by
    ``previous_fare`` and by changes that runs of earlier days had seen. Before
    the first change is known it equals ``previous_fare``. The second has, for
    the latest fare of each series, one row for each day left until departure.
    """
    series = Window.partitionBy(*SERIES).orderBy("started_at", "run_id")
    fares = run_fares(log, runs).withColumns({
        "previous_fare": F.lag("fare").over(series), "previous_start": F.lag("started_at").over(series),
        "latest": F.lead("run_id").over(series).isNull(), "day": F.to_date("started_at"),
    })
    fares = fares.withColumn("nearer", _premium(_days_left("started_at")) - _premium(_days_left("previous_start")))
    fares = stage(log.sparkSession, fares, "run-fares")

    rise = F.ln(F.col("fare") / F.col("previous_fare"))
    daily = fares.filter("fare > 0 and previous_fare > 0").groupBy("day").agg(
        F.sum(rise * F.col("nearer")).alias("both"), F.sum(F.col("nearer") ** 2).alias("square"))
    # One row for each day on which runs started.
    days = fares.select("day").distinct().join(daily, "day", "left")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0.0))
    strengths = days.select("day", (known("both") / (known("square") + CAUTION)).alias("strength"))
    forecasts = (
        fares.filter("previous_fare is not null").join(strengths, "day")
        .withColumn("forecast", F.col("previous_fare") * F.exp(F.col("strength") * F.col("nearer")))
        .select("run_id", *SERIES, "started_at", "previous_fare", "fare", "forecast")
    )

    now = daily.agg((F.coalesce(F.sum("both"), F.lit(0.0)) / (F.coalesce(F.sum("square"), F.lit(0.0)) + CAUTION)).alias("strength"))
    left = _days_left("started_at")
    ahead = (
        fares.filter("latest").filter(left > 0).join(F.broadcast(now))  # a single row
        .withColumn("days_left", F.explode(F.sequence(F.lit(0), left - 1)))
        .select(*SERIES, "started_at", "fare", "days_left",
                (F.col("fare") * F.exp(F.col("strength") * (_premium(F.col("days_left")) - _premium(left)))).alias("forecast"))
    )
    return forecasts, ahead
