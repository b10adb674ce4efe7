"""farehop: weekend round-trip search over flight schedule and fare data, on Spark.

The library turns landed schedule and fare API responses into typed leg tables,
enriches each leg with its fare, airports and carrier, pairs evening outbound
legs with legs leaving their destination, flags low-cost carriers and ranks the
round trips by total price. Everything is expressed with DataFrame operations
and built-in Spark functions so that the same code runs on one weekend or on a
full schedule history spread over a cluster.
"""

__all__ = ["config"]
