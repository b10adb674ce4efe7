"""Estimating missing fares from priced legs.

Unpriced legs make their round trips rank first with a total of 0. This
estimator learns fares from the priced legs of the log with a hierarchy of
grouped means, from the carrier and the arrival airport down to the route,
the carrier on the route, the route on the same date and the same leg priced
in another run. Each level's mean is shrunk toward the level above it, so
small groups cannot overfit; the chain starts from the overall median, the
best single guess under absolute error. Training is a handful of grouped
aggregations; estimation is one left join per level against tables with one
row per group, which adaptive execution broadcasts when they are small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehop.functions import fare_number, parse_leg_time

# From the most general level to the most specific one.
LEVELS = [
    ("carrier", ["carrierFsCode"]),
    ("arrival", ["arrivalAirportFsCode"]),
    ("route", ["departureAirportFsCode", "arrivalAirportFsCode"]),
    ("carrier_route", ["carrierFsCode", "departureAirportFsCode", "arrivalAirportFsCode"]),
    ("route_date", ["departureAirportFsCode", "arrivalAirportFsCode", "_date"]),
    ("same_leg", ["trip_id", "direction", "carrierFsCode", "flightNumber", "departureAirportFsCode",
                  "arrivalAirportFsCode", "departureTime"]),
]


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("_date", F.to_date(parse_leg_time("departureTime")))


def fit(priced: DataFrame) -> dict:
    """Per level: one row per group with its fare sum and count; plus the
    overall median, read once as a number."""
    priced = _with_date(priced)
    model = {}
    for name, keys in LEVELS:
        model[name] = priced.groupBy(*keys).agg(F.sum("fare").alias("_s_" + name),
                                               F.count(F.lit(1)).alias("_n_" + name))
    overall = priced.agg(F.percentile_approx("fare", 0.5).alias("m"), F.count(F.lit(1)).alias("n")).first()
    model["all"] = (overall["m"], overall["n"])
    return model


def _with_sums(legs: DataFrame, model: dict) -> DataFrame:
    """Legs beside the fare sum and count of their group at each level."""
    out = _with_date(legs)
    for name, keys in LEVELS:
        out = out.join(model[name], keys, "left")
    return out


def _estimate(median: float | None, prior_weight: float) -> Column:
    """The shrunk mean of a leg's groups; the overall median alone at an
    infinite prior weight."""
    est = F.lit(median).cast("double")
    if prior_weight == float("inf"):
        return est
    k = F.lit(float(prior_weight))
    for name, _ in LEVELS:
        # A leg without a group keeps the estimate of the level above. Written
        # as a choice between two, each level would double the expression.
        n, total = (F.coalesce(F.col(c + name), F.lit(0)) for c in ("_n_", "_s_"))
        est = (total + k * est) / (n + k)
    return est


def predict(legs: DataFrame, model: dict, prior_weight: float = 20.0) -> DataFrame:
    """Adds ``estimated_fare``, the ``basis`` (most specific level with any
    priced leg) and its ``support``.

    Each level's mean is shrunk toward the estimate of the level above:
    ``(sum + k * parent) / (count + k)`` with k = ``prior_weight``, starting
    from the overall median, so a group of a few legs moves the estimate
    only a little and a large group decides it.
    """
    out = _with_sums(legs, model)
    median, n_all = model["all"]
    basis, support = F.lit("all"), F.lit(n_all).cast("bigint")
    if prior_weight != float("inf"):
        for name, _ in LEVELS:
            n = F.col("_n_" + name)
            basis = F.when(n.isNotNull(), F.lit(name)).otherwise(basis)
            support = F.when(n.isNotNull(), n).otherwise(support)
    drop = [c for c in out.columns if c.startswith("_s_") or c.startswith("_n_")] + ["_date"]
    return out.withColumn("estimated_fare", _estimate(median, prior_weight)).withColumn("basis", basis).withColumn(
        "support", support.cast("bigint")).drop(*drop)


PRIOR_WEIGHTS = (5.0, 20.0, 100.0, 1000.0, float("inf"))


def _request_split(rows: DataFrame, fraction: float, seed: int):
    """(rest, held) split by fare request (trip, route, departure date): a
    fare is missing for a whole request, so every leg of a held-out request,
    copies included, is held out together."""
    key = [F.col("trip_id"), F.col("departureAirportFsCode"), F.col("arrivalAirportFsCode"),
           F.substring("departureTime", 1, 10)]
    u = F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(1000)) / 1000.0
    rows = rows.withColumn("_u", u)
    return rows.filter(F.col("_u") >= fraction).drop("_u"), rows.filter(F.col("_u") < fraction).drop("_u")


def choose_prior_weight(priced: DataFrame, weights=PRIOR_WEIGHTS, seed: int = 11) -> float:
    """The prior weight with the least absolute error on a validation share
    of the priced legs (infinite weight means the overall median alone). One
    aggregation scores all weights."""
    train, valid = _request_split(priced, 0.2, seed)
    model = fit(train)
    median, _ = model["all"]
    errors = _with_sums(valid, model).agg(*[F.avg(F.abs(_estimate(median, k) - F.col("fare"))) for k in weights]).first()
    return min(zip(weights, errors), key=lambda scored: (scored[1] is None, scored[1] or 0.0))[0]


def _priced(log: DataFrame) -> DataFrame:
    return log.withColumn("fare", fare_number("minFare")).filter(F.col("fare").isNotNull())


def estimate_missing_fares(log: DataFrame, prior_weight: float | None = None) -> DataFrame:
    """Every logged leg without a fare, with an estimate learnt from the
    priced legs of the same log (prior weight chosen by validation unless
    given)."""
    priced = _priced(log)
    k = choose_prior_weight(priced) if prior_weight is None else prior_weight
    model = fit(priced)
    missing = log.withColumn("fare", fare_number("minFare")).filter(F.col("fare").isNull()).select(*IDENTITY)
    return predict(missing, model, k).select(*IDENTITY, "estimated_fare", "basis", "support")


IDENTITY = ["trip_id", "direction", "carrierFsCode", "flightNumber", "departureAirportFsCode",
            "arrivalAirportFsCode", "departureTime"]


def with_estimated_fares(log: DataFrame, prior_weight: float | None = None) -> DataFrame:
    """The log with every missing fare replaced by its estimate and
    ``fare_estimated`` marking the replaced rows."""
    priced = _priced(log)
    k = choose_prior_weight(priced) if prior_weight is None else prior_weight
    model = fit(priced)
    scored = predict(log.withColumn("fare", fare_number("minFare")), model, k)
    return scored.withColumn("fare_estimated", F.col("fare").isNull()).withColumn(
        "minFare", F.coalesce(F.col("fare"), F.col("estimated_fare"))).drop("fare", "estimated_fare", "basis",
                                                                             "support")


def holdout_error(log: DataFrame, fraction: float = 0.2, seed: int = 7,
                  prior_weight: float | None = None) -> DataFrame:
    """Mean absolute error on held-out fare requests of the estimator (its
    prior weight chosen on the training share only), of the training legs'
    overall mean fare and of their median. Where fares follow none of the
    groups, the estimator is the median and does no better."""
    train, test = _request_split(_priced(log), fraction, seed)
    k = choose_prior_weight(train) if prior_weight is None else prior_weight
    model = fit(train)
    mean = train.agg(F.avg("fare")).first()[0]
    scored = predict(test, model, k).withColumn("_baseline", F.lit(mean).cast("double"))
    return scored.agg(
        F.avg(F.abs(F.col("estimated_fare") - F.col("fare"))).alias("model_mae"),
        F.avg(F.abs(F.col("_baseline") - F.col("fare"))).alias("baseline_mae"),
        F.avg(F.abs(F.lit(model["all"][0]) - F.col("fare"))).alias("median_mae"),
        F.count(F.lit(1)).alias("held_out"),
        F.lit(float(k)).alias("prior_weight"),
    )
