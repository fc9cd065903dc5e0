"""Read ad tables held in a relational database, in parallel slices by key range.

Slices are explicit predicates over the partition column: the first slice
also takes values below the lower bound and NULLs, the last takes values at
or above the upper bound, so every stored row lands in exactly one slice
whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.tables import conform


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``slices`` ranges covering every value."""
    if slices <= 1 or upper <= lower:
        return ["1 = 1"]
    step = max((upper - lower) // slices, 1)
    cuts = [lower + i * step for i in range(1, slices)]
    cuts = [c for c in cuts if c < upper]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    name: str | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int = 1,
) -> DataFrame:
    """Read ``table`` over JDBC; with a partition column, one task per slice.

    ``name`` is the ad table whose declared types the result is given.
    """
    if partition_column is None or lower is None or upper is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(url, table, predicates=slice_predicates(partition_column, lower, upper, slices),
                             properties=properties)
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, name) if name else df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite") -> None:
    """Load a DataFrame into a database table (each task inserts its rows)."""
    df.write.jdbc(url, table, mode=mode, properties=properties)
