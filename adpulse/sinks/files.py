"""Publishing files under their own names, each whole or not at all."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Renames that run at once; each only waits for the file system.
RENAMES_AT_ONCE = 16


def _move_over(spark: SparkSession, part, target) -> None:
    """Rename the file ``part`` to ``target``, replacing an earlier file in one step."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    renames = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    renames[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(part, target, renames)


def publish_text(lines: DataFrame, path: str, line_end: str = "\n") -> None:
    """Write ``lines`` (one text column, in order) as the file ``path``, replacing an earlier file.

    Spark writes a folder of its own beside it; one rename then puts its only part
    in place. Readers see the old file or the new one, and a run that stops before
    leaves the old one. An earlier folder of that name is left alone and is an error.
    """
    spark = lines.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    files = target.getFileSystem(conf)
    target = files.makeQualified(target)
    if files.exists(target) and files.getFileStatus(target).isDirectory():
        raise IsADirectoryError(f"{path} is a folder; move it to publish a file under this name")
    own = hadoop.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    try:
        lines.coalesce(1).write.option("lineSep", line_end).text(own.toString())
        (part,) = [x.getPath() for x in files.listStatus(own) if x.getPath().getName().startswith("part-")]
        _move_over(spark, part, target)
    finally:
        files.delete(own, True)


def publish_text_by_key(lines: DataFrame, key: str, folder: str, suffix: str, line_end: str = "\n") -> None:
    """Write the lines of each key as the file ``<folder>/<key><suffix>``, replacing earlier files.

    ``lines`` has ``key`` and one text column, and all lines of a key, in order, in one
    partition. All files are written before the first is put in place.
    """
    spark = lines.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(folder)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    target = files.makeQualified(target)
    own = hadoop.Path(target, f".{uuid.uuid4().hex}")

    def put_in_place(found) -> None:
        (part,) = [x.getPath() for x in files.listStatus(found)]
        _move_over(spark, part, hadoop.Path(target, found.getName().removeprefix(f"{key}=") + suffix))

    try:
        lines.write.partitionBy(key).option("lineSep", line_end).text(own.toString())
        written = [x.getPath() for x in files.listStatus(own) if x.isDirectory()]
        with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
            list(pool.map(put_in_place, written))
    finally:
        files.delete(own, True)
