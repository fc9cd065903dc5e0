"""The half-open reporting window ``[start, end)`` shared by all reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _parse(value: str | date | datetime) -> datetime:
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = str(value).strip().replace("T", " ")
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def _micros(moment: datetime) -> int:
    delta = moment - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(moment: datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone.

    The literal folds to a constant, so comparisons with it reach the Parquet
    scan as pushed filters.
    """
    return F.timestamp_micros(F.lit(_micros(moment)))


@dataclass(frozen=True)
class ReportWindow:
    """Rows with ``start <= ts < end`` (UTC). Bounds given as dates mean midnight."""

    start: datetime
    end: datetime

    @classmethod
    def of(cls, start: str | date | datetime = "2024-10-01", end: str | date | datetime = "2024-10-31") -> "ReportWindow":
        lo, hi = _parse(start), _parse(end)
        if lo > hi:
            raise ValueError(f"window start {lo} is after its end {hi}")
        return cls(lo, hi)

    def contains(self, ts: Column | str) -> Column:
        """``start <= ts < end``; a NULL time is never inside."""
        c = F.col(ts) if isinstance(ts, str) else ts
        return (c >= ts_literal(self.start)) & (c < ts_literal(self.end))

    def length(self) -> timedelta:
        return self.end - self.start

    def previous(self) -> "ReportWindow":
        """The window of the same length that ends where this one starts."""
        return ReportWindow(self.start - self.length(), self.start)

    @property
    def start_date(self) -> str:
        return self.start.strftime("%Y-%m-%d")

    @property
    def end_date(self) -> str:
        return self.end.strftime("%Y-%m-%d")

    def dates(self) -> tuple[date, date]:
        """First and last UTC calendar dates the window touches."""
        last = self.end - timedelta(microseconds=1)
        return self.start.date(), max(last, self.start).date()

    def start_literal(self) -> Column:
        return ts_literal(self.start)

    def end_literal(self) -> Column:
        return ts_literal(self.end)


DEFAULT_WINDOW = ReportWindow.of("2024-10-01", "2024-10-31")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


# Date partition column of each event time column in the layout tables.
DATE_COLUMNS = {"impression_time": "impression_date", "click_time": "click_date"}


def in_window(df: DataFrame, ts: str, window: ReportWindow) -> DataFrame:
    """Rows of ``df`` with ``ts`` inside the window.

    When ``df`` carries the date partition column of ``ts`` (a layout table),
    a predicate on that column is added as well, which lets the scan skip the
    folders of days outside the window; the timestamp test still decides.
    """
    cond = window.contains(ts)
    day = DATE_COLUMNS.get(ts)
    if day in df.columns:
        first, last = window.dates()
        cond = cond & (F.col(day) >= F.lit(first)) & (F.col(day) <= F.lit(last))
    return df.filter(cond)
