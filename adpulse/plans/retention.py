"""Erasing users who have not been seen for long, while the reports stay the same."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.window import ReportWindow
from adpulse.sources.tables import AdTables


def forget_inactive_users(t: AdTables, out_dir: str, cutoff: str | date | datetime = "2024-10-01") -> DataFrame:
    """Write ``users`` and ``impressions`` to ``out_dir`` without users who saw no ad since ``cutoff``.

    Their rows in users go; their impressions stay with a null user_id, so counts and
    spend of campaigns, advertisers and devices do not change. Ids that are missing
    from users are treated alike. The tables that were read stay as they are, and an
    ``out_dir`` that already holds one of the two is an error; switch readers to the
    new folder once this returns. Returns the row counts of both tables.

    Only older impressions are looked up: one since the cutoff proves by itself that
    its user stays.
    """
    spark = t.impressions.sparkSession
    since = ReportWindow.of(cutoff, cutoff).start_literal()
    settled = F.coalesce(F.col("impression_time") >= since, F.lit(False)) | F.col("user_id").isNull()
    active = t.impressions.where(F.col("impression_time") >= since).where("user_id IS NOT NULL").select(F.col("user_id").alias("active_id")).distinct()

    paths = {name: os.path.join(out_dir, name) for name in ("users", "impressions")}
    is_active = F.col("user_id") == F.col("active_id")
    t.users.join(active, is_active, "left_semi").write.parquet(paths["users"])
    older = t.impressions.where(~settled).join(active, is_active, "left").withColumn("user_id", F.col("active_id")).drop("active_id")
    t.impressions.where(settled).unionByName(older).write.parquet(paths["impressions"])

    counts = []
    for name, path in paths.items():
        (read, known), (written, left) = (
            df.agg(F.count(F.lit(1)), F.count("user_id")).first() for df in (t.table(name), spark.read.schema(t.table(name).schema).parquet(path))
        )
        counts.append((name, read, read - written, known - left if name == "impressions" else 0, written))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_removed bigint, rows_blanked bigint, rows_written bigint")
