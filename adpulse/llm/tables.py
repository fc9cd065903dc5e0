"""Reading corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adpulse.session import job_dir


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` by Spark's own reader, so any store works."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many more underscores as it takes for ``df`` to have no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str, until: list[str] | None = None) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read again.

    Several later steps read it without running the steps before it again, a
    lost executor costs none of them, and unlike a checkpoint it is compressed
    and read by column. The folder is new for each call and stays until the
    owner of the checkpoint folder clears it, except within :func:`passing_tables`.
    There it stays until the innermost one ends, or that which gave ``until``.
    """
    path = job_dir(df.sparkSession, name)
    if (made := _passing.get() if until is None else until) is not None:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables that :func:`stored` writes inside, at the end.

    What is computed from them must be materialized by then. Each has a new folder
    of its own, so nothing else is deleted.
    """
    made = []
    token = _passing.set(made)
    try:
        yield made
    finally:
        _passing.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
