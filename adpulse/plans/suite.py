"""Run the seven reports over one window and export them.

Each report is materialized (persisted and counted) before anything is
written, so a report that fails, while its plan is built or while it runs,
is recorded as an error and leaves its earlier CSV untouched; the others
still run. Outputs: ``<out>/<report>.csv`` per report and the one-line summary
document ``<out>/analytics_report.json``.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow
from adpulse.plans.reports import REPORTS
from adpulse.sinks.csv import sink_csv
from adpulse.sinks.json_report import ReportOutcome, sink_json_report, summary_rows
from adpulse.sources.tables import AdTables

SUITE_SCHEMA = "report_name string, status string, row_count bigint, columns array<string>, error string"
SCRIPT_REPORTS = tuple(list(REPORTS)[:6])


def run_reports(t: AdTables, window: ReportWindow, names=tuple(REPORTS)) -> list[ReportOutcome]:
    """Build and materialize each report; a failure is kept as its message.

    The reports share their per-campaign and per-user totals, computed once
    for the run and released afterwards.
    """
    outcomes = []
    t = t.sharing()
    for name in names:
        df = None
        try:
            df = REPORTS[name](t, window).persist(StorageLevel.MEMORY_AND_DISK)
            df.count()
            outcomes.append(ReportOutcome(name, df=df))
        except Exception as exc:  # any failure of one report is recorded, the rest go on
            if df is not None:
                df.unpersist()
            outcomes.append(ReportOutcome(name, error=f"{type(exc).__name__}: {exc}"))
    t.release()
    return outcomes


def export_report_suite(t: AdTables, out_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Export every report as CSV plus the JSON summary; returns one status row per report."""
    spark: SparkSession = t.impressions.sparkSession
    outcomes = run_reports(t, window)
    for o in outcomes:
        if o.df is not None:
            try:
                sink_csv(o.df, os.path.join(out_dir, f"{o.name}.csv"))
            except Exception as exc:  # a failed write is recorded like a failed report
                o.df.unpersist()
                o.df, o.error = None, f"{type(exc).__name__}: {exc}"
    summary = summary_rows(spark, outcomes, window).persist(StorageLevel.MEMORY_AND_DISK)
    sink_json_report(summary, os.path.join(out_dir, "analytics_report.json"))
    status = summary.select("report_name", "status", "row_count", "columns", "error", "ord")
    result = spark.createDataFrame(status.orderBy("ord").drop("ord").collect(), SUITE_SCHEMA)
    for o in outcomes:
        if o.df is not None:
            o.df.unpersist()
    summary.unpersist()
    return result


def write_report_json(t: AdTables, out_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Write the JSON summary of all seven reports; returns its per-report rows."""
    spark = t.impressions.sparkSession
    outcomes = run_reports(t, window)
    summary = summary_rows(spark, outcomes, window).persist(StorageLevel.MEMORY_AND_DISK)
    sink_json_report(summary, os.path.join(out_dir, "analytics_report.json"))
    return summary.orderBy("ord").select(
        "start_date", "end_date_exclusive", "report_name", "status", "columns", "rows", "row_count"
    )


def run_report_script(t: AdTables, window: ReportWindow = DEFAULT_WINDOW, printer=print) -> DataFrame:
    """Run reports one to six in order on one session and print their rows.

    Returns one row per report with its status and row count.
    """
    spark = t.impressions.sparkSession
    rows = []
    for o in run_reports(t, window, SCRIPT_REPORTS):
        if o.df is None:
            printer(f"{o.name}: error: {o.error}")
            rows.append((o.name, "error", None, None, o.error))
            continue
        count = o.df.count()
        printer(f"{o.name}: {count} rows")
        printer("\t".join(o.df.columns))
        for r in o.df.toLocalIterator():
            printer("\t".join("NULL" if v is None else str(v) for v in r))
        rows.append((o.name, "ok", count, o.df.columns, None))
        o.df.unpersist()
    return spark.createDataFrame(rows, SUITE_SCHEMA)
