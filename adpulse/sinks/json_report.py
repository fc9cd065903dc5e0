"""The JSON summary of a report run, built with Spark expressions.

Shape::

    {"time_window": {"start_date": ..., "end_date_exclusive": ...},
     "queries": {"<name>": {"columns": [...], "rows": [[...], ...],
                            "row_count": N, "status": "ok"},
                 "<failed>": {"status": "error", "error": "..."}}}

Rows are positional arrays of text (decimals in plain notation with their
scale, NULL as null), in the report's order; reports keep their run order.
Each report's rows are gathered into one value, which is bounded by the
report (the reports list at most one row per campaign, advertiser or
location).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.window import ReportWindow
from adpulse.sinks.files import publish_text

SUMMARY_SCHEMA = (
    "start_date string, end_date_exclusive string, report_name string, status string, "
    "columns array<string>, rows array<array<string>>, row_count bigint, error string, ord int"
)


@dataclass
class ReportOutcome:
    name: str
    df: DataFrame | None = None
    error: str | None = None


def report_rows(df: DataFrame) -> DataFrame:
    """One row holding the report's rows as arrays of text, in report order."""
    text = F.array(*[F.col(c).cast("string") for c in df.columns])
    indexed = df.select(F.monotonically_increasing_id().alias("_i"), text.alias("_r"))
    return indexed.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_r"))), lambda x: x["_r"]).alias("rows"),
        F.count(F.lit(1)).alias("row_count"),
    )


def summary_rows(spark: SparkSession, outcomes: list[ReportOutcome], window: ReportWindow) -> DataFrame:
    """One row per report: window bounds, status, columns, rows and row count."""
    parts = []
    for ord_, o in enumerate(outcomes):
        head = [
            F.lit(window.start_date).alias("start_date"),
            F.lit(window.end_date).alias("end_date_exclusive"),
            F.lit(o.name).alias("report_name"),
        ]
        if o.df is not None:
            rows = report_rows(o.df)
            parts.append(
                rows.select(
                    *head,
                    F.lit("ok").alias("status"),
                    F.array(*[F.lit(c) for c in o.df.columns]).cast("array<string>").alias("columns"),
                    F.coalesce(F.col("rows"), F.array().cast("array<array<string>>")).alias("rows"),
                    F.col("row_count").cast("bigint").alias("row_count"),
                    F.lit(None).cast("string").alias("error"),
                    F.lit(ord_).alias("ord"),
                )
            )
        else:
            parts.append(
                spark.range(1).select(
                    *head,
                    F.lit("error").alias("status"),
                    F.lit(None).cast("array<string>").alias("columns"),
                    F.lit(None).cast("array<array<string>>").alias("rows"),
                    F.lit(None).cast("bigint").alias("row_count"),
                    F.lit(o.error).alias("error"),
                    F.lit(ord_).alias("ord"),
                )
            )
    if not parts:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_document(summary: DataFrame) -> DataFrame:
    """The whole summary as one JSON text value, reports in run order."""
    entry = F.when(
        F.col("status") == "ok",
        F.to_json(F.struct("columns", "rows", "row_count", "status")),
    ).otherwise(F.to_json(F.struct("status", "error")))
    # to_json(array(name)) is '["name"]': the quoted, escaped key between the brackets.
    key = F.expr("substring(to_json(array(report_name)), 2, length(to_json(array(report_name))) - 2)")
    keyed = summary.select(
        "ord", "start_date", "end_date_exclusive", F.concat(key, F.lit(": "), entry).alias("kv")
    )
    body = keyed.agg(
        F.first("start_date").alias("s"),
        F.first("end_date_exclusive").alias("e"),
        F.array_sort(F.collect_list(F.struct("ord", "kv"))).alias("kvs"),
    )
    window_json = F.to_json(F.struct(F.col("s").alias("start_date"), F.col("e").alias("end_date_exclusive")))
    return body.select(
        F.concat(
            F.lit('{"time_window": '),
            window_json,
            F.lit(', "queries": {'),
            F.array_join(F.transform("kvs", lambda x: x["kv"]), ", "),
            F.lit("}}"),
        ).alias("value")
    )


def sink_json_report(summary: DataFrame, path: str) -> None:
    """Write the summary document as the UTF-8 file ``path``, replacing an earlier one."""
    publish_text(summary_document(summary), path)
