"""CSV text, JSON summary and the report suite's failure isolation."""

import csv
import io
import json
import os

import pytest

from adpulse.plans import reports as R
from adpulse.plans.suite import export_report_suite, run_report_script, write_report_json
from adpulse.sinks.csv import sink_csv
from tests.fixture_tables import EXPECTED, INPUTS, fixture_tables


def read_bytes(*path):
    with open(os.path.join(*path), "rb") as f:
        return f.read()


def test_csv_bytes_match_python_csv_writer(spark, tmp_path):
    # made-up campaign name with padding, a comma, quotes and a non-ASCII letter
    odd = INPUTS["campaigns"].replace("13,Idle,", '13," a,""b"" é ",')
    t = fixture_tables(spark, campaigns=odd)
    report = R.campaign_cost_efficiency(t)
    sink_csv(report, str(tmp_path / "q3.csv"))
    got = read_bytes(str(tmp_path / "q3.csv"))
    want = io.StringIO()
    w = csv.writer(want)
    w.writerow(report.columns)
    for r in report.collect():
        w.writerow(["" if v is None else str(v) for v in r])
    assert got == want.getvalue().encode("utf-8")
    assert ' a,"b" é ' in got.decode("utf-8").replace('""', '"')


def test_empty_report_keeps_header(spark, tmp_path):
    from adpulse.functions.window import ReportWindow

    t = fixture_tables(spark)
    sink_csv(R.top_campaign_ctr(t, ReportWindow.of("2024-10-05", "2024-10-05")), str(tmp_path / "e.csv"))
    assert read_bytes(str(tmp_path / "e.csv")) == b"campaign_id,campaign_name,impressions,clicks,ctr_pct\r\n"


def test_suite_exports_all_reports(spark, tmp_path):
    t = fixture_tables(spark)
    out = str(tmp_path / "out")
    status = {r.report_name: r for r in export_report_suite(t, out).collect()}
    assert list(status) == list(R.REPORTS)
    assert all(r.status == "ok" for r in status.values())
    doc = json.loads(read_bytes(os.path.join(out, "analytics_report.json")).decode("utf-8"))
    assert doc["time_window"] == {"start_date": "2024-10-01", "end_date_exclusive": "2024-10-31"}
    assert list(doc["queries"]) == list(R.REPORTS)
    q3 = doc["queries"]["q3_campaign_cost_efficiency"]
    lines = EXPECTED["q3_campaign_cost_efficiency"].splitlines()
    assert q3["columns"] == lines[0].split(",")
    assert q3["rows"] == [[v or None for v in line.split(",")] for line in lines[1:]]
    assert q3["row_count"] == 5 and q3["status"] == "ok"


def test_failed_report_is_recorded_and_keeps_old_csv(spark, tmp_path):
    out = str(tmp_path / "out")
    export_report_suite(fixture_tables(spark), out)
    before = read_bytes(os.path.join(out, "q7_device_ctr_optional.csv"))
    status = {r.report_name: r for r in export_report_suite(fixture_tables(spark, drop_device=True), out).collect()}
    assert status["q7_device_ctr_optional"].status == "error"
    assert status["q7_device_ctr_optional"].row_count is None and status["q7_device_ctr_optional"].error
    assert all(status[n].status == "ok" for n in list(R.REPORTS)[:6])
    assert read_bytes(os.path.join(out, "q7_device_ctr_optional.csv")) == before
    doc = json.loads(read_bytes(os.path.join(out, "analytics_report.json")))
    assert set(doc["queries"]["q7_device_ctr_optional"]) == {"status", "error"}


def test_json_rows_and_script(spark, tmp_path):
    t = fixture_tables(spark)
    rows = write_report_json(t, str(tmp_path / "j")).collect()
    assert [r.report_name for r in rows] == list(R.REPORTS)
    assert rows[0].rows[0] == ["12", "Alpha", "1", "1", "100.00"]
    printed = []
    status = run_report_script(t, printer=printed.append).collect()
    assert [r.report_name for r in status] == list(R.REPORTS)[:6]
    assert printed[0] == "q1_top_campaign_ctr: 4 rows"


def test_line_breaks_inside_fields_stay_as_they_are(spark, tmp_path):
    # made-up texts with every kind of line break
    rows = [(1, "a\nb"), (2, "a\rb"), (3, "a\r\nb"), (4, ""), (5, None)]
    sink_csv(spark.createDataFrame(rows, "n int, text string").orderBy("n"), str(tmp_path / "breaks.csv"))
    want = io.StringIO()
    csv.writer(want).writerows([("n", "text"), *rows])
    assert read_bytes(str(tmp_path / "breaks.csv")) == want.getvalue().encode()


def test_a_file_is_replaced_whole_and_nothing_else_stays(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    path = str(tmp_path / "r.csv")
    sink_csv(rows, path)
    with pytest.raises(Exception, match="made to fail"):
        sink_csv(rows.selectExpr("if(n = 2, raise_error('made to fail'), n) AS n"), path)
    assert read_bytes(path) == b"n\r\n1\r\n2\r\n"
    sink_csv(rows.limit(1), f"file://{path}")
    assert read_bytes(path) == b"n\r\n1\r\n"
    assert sorted(os.listdir(tmp_path)) in (["r.csv"], [".r.csv.crc", "r.csv"])
    (tmp_path / "folder.csv").mkdir()
    with pytest.raises(IsADirectoryError):
        sink_csv(rows, str(tmp_path / "folder.csv"))
