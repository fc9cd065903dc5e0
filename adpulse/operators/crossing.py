"""The first instant a running total passes a limit, per key, in bounded pieces.

A running sum over every event of a key in one window partition would put a
hot campaign's whole history into one task. Instead hourly sums locate the
hour in which the total first passes the limit (a window over at most one
row per key and hour), and only that hour's events of that key are summed
instant by instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_crossing(events: DataFrame, key: str, ts: str, amount: str, limits: DataFrame, limit: str) -> DataFrame:
    """Per ``key`` in ``limits``: the first ``ts`` at which the running sum of
    ``amount`` (events at one instant added together) exceeds ``limit``.

    Returns ``key, crossed_at``; keys that never pass their limit are absent.
    """
    hour = F.date_trunc("hour", F.col(ts))
    hourly = events.groupBy(key, hour.alias("_h")).agg(F.sum(amount).alias("_s"))
    upto = Window.partitionBy(key).orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    cum = hourly.join(limits.select(key, limit), key).withColumn("_cum", F.sum("_s").over(upto))
    hit_hour = (
        cum.filter(F.col("_cum") > F.col(limit))
        .groupBy(key)
        .agg(F.min_by(F.struct("_h", (F.col("_cum") - F.col("_s")).alias("_before"), limit), "_h").alias("_x"))
        .select(key, "_x._h", "_x._before", F.col(f"_x.{limit}").alias(limit))
    )
    instants = (
        events.withColumn("_h", hour)
        .join(hit_hour, [key, "_h"])
        .groupBy(key, ts, "_before", limit)
        .agg(F.sum(amount).alias("_s"))
    )
    within = Window.partitionBy(key).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    return (
        instants.withColumn("_cum", F.col("_before") + F.sum("_s").over(within))
        .filter(F.col("_cum") > F.col(limit))
        .groupBy(key)
        .agg(F.min(ts).alias("crossed_at"))
    )
