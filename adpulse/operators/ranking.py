"""Exact order statistics per group without gathering a group in one task.

Spark's exact percentile aggregates hold every value of a group in one
buffer, so a campaign with a tenth of all clicks would sit in one task.
:func:`value_at_rank` instead finds the value at a given 1-based rank within
each group in bounded pieces:

1. equal values are counted together (partial aggregation);
2. per group, approximate quantiles of the distinct values (a mergeable
   sketch) cut the value range into about ``buckets`` slices;
3. slice sizes and their running offsets are tiny per-group tables;
4. only the one slice holding the target rank is ranked exactly, so a
   window partition holds about ``1 / buckets`` of a group's distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import materialize


def value_at_rank(
    values: DataFrame, key: str, value: str, targets: DataFrame, rank: str = "rank", buckets: int = 64
) -> DataFrame:
    """Per ``key`` in ``targets``: the ``value`` at 1-based position ``rank`` in ascending order.

    ``values`` holds one row per item (NULL values ignored); ``targets`` one
    row per key with the wanted rank. Keys whose rank is out of range are
    absent from the result. Returns ``key, rank, value``.
    """
    counted = count_values(values, key, value)
    return value_at_rank_counted(counted, key, value, "_cnt", targets, rank, buckets)


def count_values(values: DataFrame, key: str, value: str) -> DataFrame:
    """Per key and non-NULL value: how many rows hold it (``_cnt``)."""
    return values.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_cnt"))


def value_at_rank_counted(
    counted: DataFrame, key: str, value: str, count: str, targets: DataFrame, rank: str = "rank", buckets: int = 64
) -> DataFrame:
    """:func:`value_at_rank` over values already counted per key (one row per key and value)."""
    if count != "_cnt":
        counted = counted.withColumnRenamed(count, "_cnt")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counted.groupBy(key).agg(F.percentile_approx(value, probs, 10 * buckets).alias("_bounds"))
    # The slice sizes and the ranked slice both read this; compute it once.
    sliced = materialize(
        counted.join(bounds, key)
        .withColumn("_slice", F.size(F.filter("_bounds", lambda b: b < F.col(value))))
        .drop("_bounds")
    )
    sizes = sliced.groupBy(key, "_slice").agg(F.sum("_cnt").alias("_n"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    chosen = offsets.join(targets.select(key, rank), key).filter(
        (F.col(rank) > F.col("_offset")) & (F.col(rank) <= F.col("_offset") + F.col("_n"))
    )
    inside = sliced.join(chosen.select(key, "_slice", "_offset", rank), [key, "_slice"])
    upto = Window.partitionBy(key, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_through", F.col("_offset") + F.sum("_cnt").over(upto))
    hit = ranked.filter((F.col("_through") >= F.col(rank)) & (F.col("_through") - F.col("_cnt") < F.col(rank)))
    return hit.select(key, rank, value)
