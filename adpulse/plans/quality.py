"""Data-quality checks over the raw ad tables.

The reports define how dirty rows count (replays count each time, orphans are
dropped by inner joins). These jobs make that dirt visible: orphan and early
clicks, replayed ids, broken references, the device domain and name variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.device import add_default_column, stored_in_domain
from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow
from adpulse.sources.tables import AdTables, declared


def orphan_clicks(t: AdTables) -> DataFrame:
    """Every click row whose impression id names no impression."""
    clicks = declared(t.clicks, "ad_clicks")
    return clicks.join(t.impressions.select("impression_id"), "impression_id", "left_anti").select(*clicks.columns)


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def clicks_before_impression(t: AdTables) -> DataFrame:
    """Distinct click/impression pairs whose click is stamped before the impression."""
    clk = t.clicks.select("click_id", "impression_id", "click_time")
    imp = t.impressions.select("impression_id", "impression_time")
    return (
        clk.join(imp, "impression_id")
        .filter(F.col("click_time") < F.col("impression_time"))
        .select(
            "click_id",
            "impression_id",
            "click_time",
            "impression_time",
            (micros("impression_time") - micros("click_time")).alias("lead_us"),
        )
        .distinct()
    )


def repeat_click_impressions(t: AdTables) -> DataFrame:
    """Impression ids with two or more distinct click ids, and their first and last click."""
    return (
        t.clicks.groupBy("impression_id")
        .agg(
            F.countDistinct("click_id").alias("click_count"),
            F.min("click_time").alias("first_click_time"),
            F.max("click_time").alias("last_click_time"),
        )
        .filter(F.col("click_count") >= 2)
    )


def _duplicates(df: DataFrame, table: str, id_col: str) -> DataFrame:
    # All copies of an id are alike when its least and its greatest row are.
    row = F.struct(*df.columns)
    return (
        df.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).eqNullSafe(F.max(row)).alias("identical"))
        .filter(F.col("copies") >= 2)
        .select(
            F.lit(table).alias("table_name"),
            F.col(id_col).alias("event_id"),
            F.col("copies").cast("bigint").alias("copies"),
            "identical",
        )
    )


def duplicate_event_rows(t: AdTables) -> DataFrame:
    """Impression and click ids held by more than one row, with copy counts."""
    return _duplicates(declared(t.impressions, "impressions"), "impressions", "impression_id").unionByName(
        _duplicates(declared(t.clicks, "ad_clicks"), "ad_clicks", "click_id")
    )


def inactive_campaigns(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Campaigns with no impression in the window, with their last impression ever.

    One grouped pass over impressions yields both the last impression time and
    whether any impression fell in the window.
    """
    per_campaign = t.impressions.groupBy("campaign_id").agg(
        F.max("impression_time").alias("last_impression_time"),
        F.max(window.contains("impression_time")).alias("_served"),
    )
    return (
        t.campaigns.select("campaign_id", "campaign_name", "advertiser_id")
        .join(per_campaign, "campaign_id", "left")
        .filter(~F.coalesce(F.col("_served"), F.lit(False)))
        .drop("_served")
    )


def device_domain_violations(impressions: DataFrame) -> DataFrame:
    """Impression rows whose stored device type is NULL or not exactly a domain value."""
    return impressions.filter(~stored_in_domain("device_type")).select("impression_id", "device_type")


class DeviceDomainError(ValueError):
    """Impressions break the device domain; the message tells where they are kept."""


def enforce_device_domain(impressions: DataFrame, quarantine_path: str) -> int:
    """Write the rows breaking the device domain aside and fail if there are any.

    Returns 0 when every row is in the domain; otherwise the violating rows
    are written to ``quarantine_path`` for review and the job fails.
    """
    bad = impressions.filter(~stored_in_domain("device_type"))
    bad.write.mode("overwrite").parquet(quarantine_path)
    n = bad.sparkSession.read.parquet(quarantine_path).count()
    if n:
        raise DeviceDomainError(f"{n} impressions break the device domain; kept at {quarantine_path}")
    return 0


def with_device_default(t: AdTables) -> DataFrame:
    """Every impression with NULL (or absent) device types set to the default."""
    return add_default_column(declared(t.impressions, "impressions"))


# (child table, child column, parent table, parent key)
RELATIONSHIPS = (
    ("campaigns", "advertiser_id", "advertisers", "advertiser_id"),
    ("users", "location_id", "locations", "location_id"),
    ("impressions", "campaign_id", "campaigns", "campaign_id"),
    ("impressions", "user_id", "users", "user_id"),
    ("ad_clicks", "impression_id", "impressions", "impression_id"),
)


def referential_integrity_counts(t: AdTables) -> DataFrame:
    """Per relationship: child rows, NULL references and references to no parent row.

    Child rows are first counted per reference value (combined map-side), so
    only distinct values meet the parent keys and a hot value costs one row.
    """
    frames = t.by_name()
    parts = []
    for child, col, parent, key in RELATIONSHIPS:
        keys = frames[parent].select(F.col(key).alias(col)).distinct().withColumn("_hit", F.lit(True))
        per_value = frames[child].groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        joined = per_value.join(keys, col, "left")
        total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")
        parts.append(
            joined.agg(
                total(F.lit(True)).alias("child_rows"),
                total(F.col(col).isNull()).alias("null_rows"),
                total(F.col(col).isNotNull() & F.col("_hit").isNull()).alias("orphan_rows"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "child_rows",
                "null_rows",
                "orphan_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def short_value(df: DataFrame, name: str) -> tuple[Column, Column]:
    """A column's value as a number or else as a text; the other one is NULL."""
    number, text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    kind = df.schema[name].dataType.typeName()
    if kind in ("long", "integer"):
        return F.col(name).cast("bigint"), text
    if kind == "timestamp":
        return F.unix_micros(name), text
    return number, F.col(name).cast("string")


def table_profile(t: AdTables) -> DataFrame:
    """Row, NULL and exact distinct counts of every column of the six tables.

    Each cell becomes a short row with its column's number and its value. These are
    counted per value, then per column, so a task holds neither whole rows nor all
    values of a column.
    """
    parts = []
    for name, df in t.by_name().items():
        df = declared(df, name)
        cells = []
        for at, c in enumerate(df.columns):
            number, text = short_value(df, c)
            cells.append(F.struct(F.lit(at).alias("at"), number.alias("number"), text.alias("text")))
        per_value = df.select(F.inline(F.array(*cells))).groupBy("at", "number", "text").agg(F.count(F.lit(1)).alias("n"))
        # A column of an empty table has no cells, but still a row.
        columns = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("at"), F.expr("CAST(NULL AS bigint)"), F.expr("CAST(NULL AS string)"), F.lit(0))
        known = F.col("number").isNotNull() | F.col("text").isNotNull()
        parts.append(
            per_value.union(columns)
            .groupBy("at")
            .agg(
                F.sum("n").cast("bigint").alias("row_count"),
                F.sum(F.when(known, 0).otherwise(F.col("n"))).cast("bigint").alias("null_count"),
                F.count(F.when(known, 1)).alias("distinct_count"),
            )
            .select(
                F.lit(name).alias("table_name"),
                F.get(F.array(*map(F.lit, df.columns)), F.col("at")).alias("column_name"),
                "row_count",
                "null_count",
                "distinct_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def name_key(name: Column | str) -> Column:
    """Name with outer white space removed and lower-cased; inner text kept."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def advertiser_name_variants(t: AdTables) -> DataFrame:
    """Groups of advertiser ids whose names match once case and outer spaces are ignored."""
    adv = t.advertisers.filter(F.col("advertiser_name").isNotNull()).select(
        "advertiser_id", "advertiser_name", name_key("advertiser_name").alias("name_key")
    )
    return (
        adv.groupBy("name_key")
        .agg(
            F.countDistinct("advertiser_id").alias("advertisers"),
            F.array_sort(F.collect_set("advertiser_id")).alias("advertiser_ids"),
            F.countDistinct("advertiser_name").alias("variants"),
        )
        .filter(F.col("advertisers") >= 2)
    )
