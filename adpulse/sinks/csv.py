"""CSV export of one report, in the text form a spreadsheet or ``csv`` module reads.

UTF-8 without byte-order mark, a header row, comma separated, CRLF line
ends, fields quoted only when they hold a comma, quote or line break, inner
quotes doubled, NULL as an empty field, and all text kept as it is. Spark's own
CSV writer changes line breaks inside fields, so the lines are built here and
written as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.sinks.files import publish_text, publish_text_by_key


def _field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[",\r\n]'), quoted).otherwise(text), F.lit(""))


def _line(fields: list[Column]) -> Column:
    return F.concat_ws(",", *[_field(f) for f in fields])


def sink_csv(df: DataFrame, path: str) -> None:
    """Write ``df``, in its order, as the CSV file ``path``, replacing an earlier one.

    A report has at most a row for each campaign, advertiser or location, so one
    task writes it.
    """
    rows = df.select(F.monotonically_increasing_id().alias("place"), _line([F.col(f"`{c}`").cast("string") for c in df.columns]).alias("value"))
    header = df.sparkSession.range(1).select(F.lit(-1).cast("long").alias("place"), _line([F.lit(c) for c in df.columns]).alias("value"))
    publish_text(header.union(rows).repartition(1).sortWithinPartitions("place").select("value"), path, "\r\n")


def sink_csv_by_key(df: DataFrame, keys: DataFrame, order_by: str, folder: str) -> None:
    """Write the rows of ``df`` with each key, ordered by ``order_by``, as the CSV file ``<folder>/<key>.csv``.

    ``keys`` has one column without nulls or repeated values; ``df`` has it too, and
    the files leave it out. A key without rows gets a header alone.
    """
    (key,) = keys.columns
    columns = [c for c in df.columns if c != key]
    rows = df.select(key, F.col(order_by).alias("place"), F.lit(True).alias("row"), _line([F.col(f"`{c}`").cast("string") for c in columns]).alias("value"))
    header = keys.select(key, F.lit(None).alias("place"), F.lit(False).alias("row"), _line([F.lit(c) for c in columns]).alias("value"))
    lines = header.union(rows).repartition(key).sortWithinPartitions(key, "row", "place").select(key, "value")
    publish_text_by_key(lines, key, folder, ".csv", "\r\n")
