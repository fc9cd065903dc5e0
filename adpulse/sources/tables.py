"""Declared schemas of the ad tables and the scan that applies them."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

# Declared column types of the ad tables, in stored column order.
SCHEMAS: dict[str, str] = {
    "advertisers": "advertiser_id BIGINT, advertiser_name STRING",
    "campaigns": (
        "campaign_id BIGINT, campaign_name STRING, advertiser_id BIGINT, "
        "budget DECIMAL(14,2), remaining_budget DECIMAL(14,2)"
    ),
    "locations": "location_id BIGINT, location_name STRING",
    "users": "user_id BIGINT, location_id BIGINT",
    "impressions": (
        "impression_id BIGINT, campaign_id BIGINT, user_id BIGINT, impression_time TIMESTAMP, "
        "impression_cost DECIMAL(12,4), device_type STRING"
    ),
    "ad_clicks": "click_id BIGINT, impression_id BIGINT, click_time TIMESTAMP, cpc_amount DECIMAL(12,4)",
    "impression_locations": "impression_id BIGINT, location_id BIGINT",
}

# The tables of the core model; impression_locations is read only by jobs on where ads were served.
TABLE_NAMES = tuple(SCHEMAS)[:6]

# Columns a table may lack; the reports that need them fail on their own.
OPTIONAL_COLUMNS = {"impressions": ("device_type",)}

# Date partition columns that layout tables add; kept so scans can prune.
LAYOUT_COLUMNS = {"impressions": ("impression_date",), "ad_clicks": ("click_date",)}


def device_of_folder() -> Column:
    """The stored device type that a ``device_folder`` of the device layout stands for.

    It reads the folder name alone, so a filter on it skips the other folders.
    """
    return F.when(F.col("device_folder") != "null", F.expr("substring(device_folder, 2)"))


@lru_cache(maxsize=None)
def schema_of(name: str) -> StructType:
    return _parse_datatype_string(SCHEMAS[name])


def table_path(spark: SparkSession, location: str, name: str) -> str:
    """``<location>/<name>.parquet`` when present, else ``<location>/<name>``, on any file system."""
    folder = f"{location.rstrip('/')}/{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{folder}.parquet" if files.exists(path) else folder


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of a table with their declared types.

    A missing optional column stays missing; any other missing column fails.
    Only columns whose stored type differs are cast, and a table that already
    matches is returned as it is, so the scan keeps its column pruning and
    filter pushdown and the plan stays small.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    wanted, exprs, changed = [], [], False
    for field in schema_of(name).fields:
        if field.name not in stored:
            if field.name in OPTIONAL_COLUMNS.get(name, ()):
                changed = True
                continue
            raise ValueError(f"table {name} has no column {field.name}")
        wanted.append(field.name)
        if field.name == "device_type" and "device_folder" in stored:
            exprs.append(device_of_folder().alias(field.name))
            changed = True
        elif stored[field.name] == field.dataType:
            exprs.append(field.name)
        else:
            exprs.append(F.col(field.name).cast(field.dataType).alias(field.name))
            changed = True
    for c in LAYOUT_COLUMNS.get(name, ()):
        if c in stored:
            wanted.append(c)
            exprs.append(c if str(stored[c]) == "DateType()" else F.col(c).cast("date").alias(c))
    if not changed and wanted == list(stored):
        return df
    return df.select(*exprs)


def declared(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of a table only, without layout columns."""
    return df.select(*[c for c in schema_of(name).fieldNames() if c in df.columns])


def scan_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Read one ad table stored under ``location`` and apply its declared types."""
    return conform(spark.read.format(fmt).load(table_path(spark, location, name)), name)


class AdTables:
    """The six tables every report reads from.

    Tables given as DataFrames are used as they are; the others are read on
    first use through ``loader(name)``, so a report scans only what it needs.
    """

    def __init__(
        self,
        advertisers: DataFrame | None = None,
        campaigns: DataFrame | None = None,
        locations: DataFrame | None = None,
        users: DataFrame | None = None,
        impressions: DataFrame | None = None,
        clicks: DataFrame | None = None,
        loader: Callable[[str], DataFrame] | None = None,
    ):
        given = zip(TABLE_NAMES, (advertisers, campaigns, locations, users, impressions, clicks))
        self._frames = {name: df for name, df in given if df is not None}
        self._loader = loader
        self._shared: dict | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"no table {name}")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    advertisers = property(lambda self: self.table("advertisers"))
    campaigns = property(lambda self: self.table("campaigns"))
    locations = property(lambda self: self.table("locations"))
    users = property(lambda self: self.table("users"))
    impressions = property(lambda self: self.table("impressions"))
    clicks = property(lambda self: self.table("ad_clicks"))

    def with_(self, **tables: DataFrame) -> "AdTables":
        """A copy with some tables replaced (``clicks`` names ``ad_clicks``)."""
        out = AdTables(loader=self._loader)
        out._frames = dict(self._frames)
        for key, df in tables.items():
            out._frames["ad_clicks" if key == "clicks" else key] = df
        return out

    def shared(self, key, build: Callable[[], DataFrame]) -> DataFrame:
        """``build()``, or, inside :meth:`sharing`, one persisted result per key.

        Reports that need the same intermediate totals (per-campaign pairs,
        per-user clicks) ask for them by key, so a run of several reports
        computes them once.
        """
        if self._shared is None:
            return build()
        if key not in self._shared:
            from pyspark import StorageLevel

            self._shared[key] = build().persist(StorageLevel.MEMORY_AND_DISK)
        return self._shared[key]

    def sharing(self) -> "AdTables":
        """A view of the same tables that keeps shared intermediates; call :meth:`release` after."""
        out = self.with_()
        out._shared = {}
        return out

    def release(self) -> None:
        for df in (self._shared or {}).values():
            df.unpersist()
        self._shared = {} if self._shared is not None else None

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> AdTables:
    """Read the six ad tables stored side by side under ``location``."""
    return AdTables(loader=lambda name: scan_table(spark, name, location, fmt))


def tables_from_frames(frames: dict[str, DataFrame]) -> AdTables:
    """Wrap DataFrames keyed by table name, conforming each to its schema."""
    c = {name: conform(frames[name], name) for name in TABLE_NAMES}
    return AdTables(c["advertisers"], c["campaigns"], c["locations"], c["users"], c["impressions"], c["ad_clicks"])
