"""Streaming totals, hourly windows, click attribution, budget alerts and breaches of frequency limits."""

from __future__ import annotations

import os
from datetime import timedelta
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators.crossing import first_crossing
from adpulse.sources.tables import schema_of, table_path


def stream_path(spark: SparkSession, location: str, name: str) -> str:
    """The files that a batch job reads too; a stream takes a single file only by a pattern."""
    path = table_path(spark, location, name)
    return path.removesuffix(".parquet") + ".parq[u]et" if path.endswith(".parquet") else path


def read_stream(spark: SparkSession, name: str, location: str, files_per_batch: int | None = None) -> DataFrame:
    """The table's files as a stream, oldest first, with the declared schema.

    A batch takes all files that have arrived unless ``files_per_batch`` is given.
    """
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, location, name))


def distinct_impressions(impressions: DataFrame) -> DataFrame:
    """Impressions with each id once, however late a copy arrives; state holds every id seen."""
    return impressions.dropDuplicates(["impression_id"])


def attributed(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Each distinct click joined to its impression, whichever arrives first.

    Both sides stay in state, so any delay between a click and its impression is
    matched. Copies are dropped after the join: that takes the ids of clicks that
    found their impression, not those of all events, once more into state.
    """
    imps = impressions.select("impression_id", "campaign_id", "user_id", "impression_time")
    return clicks.join(imps, "impression_id").dropDuplicates(["click_id"])


def new_events(impressions: DataFrame, clicks: DataFrame, *columns: str) -> DataFrame:
    """Each distinct impression once, and each distinct click once it has its impression, whichever arrives first.

    Rows have the ``columns`` of the impression, and ``click`` (click_id, click_time,
    cpc_amount), which is null for the impression itself. To be written in update mode.

    State holds one row per impression id, with its clicks, so any delay between the two
    is matched. A batch gives what it completed: rows keep the time of the first batch
    that had them, and those of the current batch are new. All columns of an impression
    are equal in its copies, so their highest values are the row.
    """
    now = F.current_timestamp()
    shown = impressions.select("impression_id", *columns, now.alias("shown_in"))
    clicked = clicks.where("impression_id IS NOT NULL").dropDuplicates(["click_id"]).select(
        "impression_id", F.struct("click_id", "click_time", "cpc_amount", now.alias("clicked_in")).alias("click")
    )
    known = shown.unionByName(clicked, allowMissingColumns=True).groupBy("impression_id").agg(
        *[F.max(c).alias(c) for c in columns], F.min("shown_in").alias("shown_in"), F.collect_list("click").alias("clicks")
    )
    itself = F.when(F.col("shown_in") == now, F.array(F.lit(None))).otherwise(F.array())
    completed = F.filter("clicks", lambda c: F.greatest(c["clicked_in"], F.col("shown_in")) == now)
    return known.where("shown_in IS NOT NULL").select("impression_id", *columns, F.explode(F.concat(itself, completed)).alias("click"))


def _batch_writer(path: str, build=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = build(batch, batch_id) if build else batch
        (
            out.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


STATE_SETTINGS = {
    # De-duplication and joins hold every event id seen; RocksDB keeps them on local disk, not in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows in state takes a look-up before each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A batch saves what it changed, not the whole state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start(df: DataFrame, writer, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    # What the session already sets is left as it is.
    spark = df.sparkSession
    for key, value in STATE_SETTINGS.items():
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What batches have written so far; nothing where none has yet."""
    schema += ", batch_id int"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Per-batch campaign deltas: distinct impressions and attributed clicks.
DELTA_SCHEMA = "campaign_id bigint, impressions bigint, impression_cost decimal(32,4), clicks bigint, click_amount decimal(32,4)"


def start_campaign_totals(
    impressions: DataFrame,
    clicks: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-campaign impression, click and spend deltas up to date.

    :func:`campaign_totals` sums them into the current totals.
    """
    events = new_events(impressions, clicks, "campaign_id", "impression_cost")
    shown, clicked = F.col("click").isNull(), F.col("click").isNotNull()

    def per_campaign(batch: DataFrame, _bid: int) -> DataFrame:
        return batch.groupBy("campaign_id").agg(
            F.count_if(shown).alias("impressions"),
            F.sum(F.when(shown, F.col("impression_cost"))).cast("decimal(32,4)").alias("impression_cost"),
            F.count_if(clicked).alias("clicks"),
            F.sum("click.cpc_amount").cast("decimal(32,4)").alias("click_amount"),
        )

    return _start(events, _batch_writer(os.path.join(out_dir, "deltas"), per_campaign), checkpoint, available_now, "update")


def campaign_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-campaign totals from the deltas written so far."""
    deltas = _read(spark, os.path.join(out_dir, "deltas"), DELTA_SCHEMA)
    tot = deltas.groupBy("campaign_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("impression_cost").alias("impression_spend"),
        F.sum("click_amount").alias("click_spend"),
    )
    return tot.filter(F.col("impressions") > 0).select(
        "campaign_id",
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.coalesce(F.col("impression_spend"), F.lit(0)).cast("decimal(22,4)").alias("impression_spend"),
        F.coalesce(F.col("click_spend"), F.lit(0)).cast("decimal(22,4)").alias("click_spend"),
    )


HOURLY_SCHEMA = "campaign_id bigint, window_start timestamp, impressions bigint, impression_spend decimal(22,4)"


def start_hourly_campaign_impressions(
    impressions: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append per-batch impression counts and spend per campaign and event-time hour."""

    def hourly(batch: DataFrame, _bid: int) -> DataFrame:
        return batch.groupBy("campaign_id", F.window("impression_time", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("impressions"),
            F.sum("impression_cost").cast("decimal(22,4)").alias("impression_spend"),
        )

    distinct = distinct_impressions(impressions)
    return _start(distinct, _batch_writer(os.path.join(out_dir, "hourly"), hourly), checkpoint, available_now)


def hourly_campaign_impressions(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = _read(spark, os.path.join(out_dir, "hourly"), HOURLY_SCHEMA)
    return rows.groupBy("campaign_id", "window_start").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.coalesce(F.sum("impression_spend"), F.lit(0)).cast("decimal(22,4)").alias("impression_spend"),
    )


ATTRIBUTED_SCHEMA = (
    "click_id bigint, impression_id bigint, click_time timestamp, cpc_amount decimal(12,4), "
    "campaign_id bigint, user_id bigint, impression_time timestamp"
)


def start_click_attribution(
    clicks: DataFrame,
    impressions: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct click with its impression's campaign, user and time."""
    rows = attributed(clicks, impressions).select(*[f.split()[0] for f in ATTRIBUTED_SCHEMA.split(", ")])
    return _start(rows, _batch_writer(os.path.join(out_dir, "attributed")), checkpoint, available_now)


def attributed_clicks(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = _read(spark, os.path.join(out_dir, "attributed"), ATTRIBUTED_SCHEMA)
    return rows.drop("batch_id")


EVENT_SCHEMA = "campaign_id bigint, ts timestamp, amount decimal(12,4)"
ALERT_SCHEMA = "campaign_id bigint, budget decimal(14,2), limit decimal(38,10)"
SPENT_SCHEMA = "campaign_id bigint, spent decimal(32,4)"


def start_budget_alerts(
    impressions: DataFrame,
    clicks: DataFrame,
    campaigns: DataFrame,
    out_dir: str,
    checkpoint: str,
    threshold_pct: float = 80,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise one alert per campaign when its realized spend passes a share of budget.

    Spend events are distinct impressions (cost at impression time) and
    distinct attributed clicks (amount at click time), NULL amounts as 0.
    Each batch appends its events and adds them to what each campaign had spent by
    the batch before, one row per campaign, so its cost does not grow with the
    stored history. Campaigns without an alert from an earlier batch whose spend
    exceeds ``threshold_pct`` percent of budget then get one. :func:`budget_alerts`
    tells when it did.

    Two folders take turns to hold the sums. A batch that is repeated after a stop
    finds those of the batch before it as they were.
    """
    spark = impressions.sparkSession
    events_path = os.path.join(out_dir, "spend_events")
    alerts_path = os.path.join(out_dir, "alerts")
    pct = Decimal(str(threshold_pct))
    shown = F.col("click").isNull()
    events = new_events(impressions, clicks, "campaign_id", "impression_time", "impression_cost").select(
        "campaign_id",
        F.when(shown, F.col("impression_time")).otherwise(F.col("click.click_time")).alias("ts"),
        F.coalesce(F.when(shown, F.col("impression_cost")).otherwise(F.col("click.cpc_amount")), F.lit(0)).cast("decimal(12,4)").alias("amount"),
    )
    limits = campaigns.filter(F.col("budget") > 0).select(
        "campaign_id", "budget", (F.col("budget") * F.lit(pct) / 100).cast("decimal(38,10)").alias("limit")
    )
    write_events = _batch_writer(events_path)

    def spent_path(batch_id: int) -> str:
        return os.path.join(out_dir, "campaign_spend", "even" if batch_id % 2 == 0 else "odd")

    def step(batch: DataFrame, batch_id: int) -> None:
        write_events(batch, batch_id)
        events = _read(spark, events_path, EVENT_SCHEMA).select("campaign_id", F.col("amount").alias("spent"), "batch_id")
        before = _read(spark, spent_path(batch_id - 1), SPENT_SCHEMA).filter(F.col("batch_id") == batch_id - 1)
        if before.isEmpty():  # no event yet, or output of a run that kept no sums
            before = events.filter(F.col("batch_id") < batch_id)
        spent = before.union(events.filter(F.col("batch_id") == batch_id)).groupBy("campaign_id").agg(F.sum("spent").cast("decimal(32,4)").alias("spent"))
        spent.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(spent_path(batch_id))
        spent = _read(spark, spent_path(batch_id), SPENT_SCHEMA).drop("batch_id")

        earlier = _read(spark, alerts_path, ALERT_SCHEMA).filter(F.col("batch_id") < batch_id).select("campaign_id")
        open_limits = limits.join(earlier, "campaign_id", "left_anti")
        alerts = open_limits.join(spent, "campaign_id").filter(F.col("spent") > F.col("limit"))
        _batch_writer(alerts_path)(alerts.select("campaign_id", "budget", "limit"), batch_id)

    return _start(events, step, checkpoint, available_now, "update")


def budget_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The campaigns with an alert and the first instant at which their spend passed the limit.

    The instant comes from all spend events stored so far, so the order in which
    they arrived does not matter.
    """
    alerts = _read(spark, os.path.join(out_dir, "alerts"), ALERT_SCHEMA).drop("batch_id")
    events = _read(spark, os.path.join(out_dir, "spend_events"), EVENT_SCHEMA)
    crossed = first_crossing(events, "campaign_id", "ts", "amount", alerts.select("campaign_id", "limit"), "limit")
    return crossed.join(alerts.select("campaign_id", "budget"), "campaign_id").select("campaign_id", "crossed_at", "budget")


SHOWN_SCHEMA = "campaign_id bigint, user_id bigint, impression_time timestamp, day date"
BREACH_SCHEMA = "campaign_id bigint, user_id bigint, first_breach_at timestamp, highest_count bigint"
FREQUENCY_PERIOD = timedelta(hours=24)


def start_frequency_breaches(impressions: DataFrame, out_dir: str, checkpoint: str, limit: int = 3, available_now: bool = True) -> StreamingQuery:
    """Find users who were shown one campaign more than ``limit`` times within 24 hours.

    The 24 hours end with an impression, itself included, and start just after the
    same time of the day before. :func:`frequency_breaches` has the result.

    Impressions are stored by day. A batch reads the days of its own events and those
    beside them, and there only users and campaigns that it names, so its cost follows
    the days it touches, not the history. An impression that comes late can only raise
    counts, so what batches find merges by the earliest time and the highest count.
    """
    spark = impressions.sparkSession
    shown_path = os.path.join(out_dir, "shown")
    pair = ["campaign_id", "user_id"]
    micros = FREQUENCY_PERIOD // timedelta(microseconds=1)
    period = Window.partitionBy(*pair).orderBy(F.unix_micros("impression_time")).rangeBetween(1 - micros, 0)

    def breaches(batch: DataFrame, batch_id: int) -> DataFrame:
        (
            batch.withColumns({"day": F.to_date("impression_time"), "batch_id": F.lit(batch_id)}).hint("rebalance", "day")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(shown_path)
        )
        shown = _read(spark, shown_path, SHOWN_SCHEMA).filter(F.col("batch_id") <= batch_id)
        new = shown.filter(F.col("batch_id") == batch_id)
        days = {r.day + timedelta(days=d) for r in new.select("day").distinct().collect() for d in (-1, 0, 1)}
        near = shown.filter(F.col("day").isin(sorted(days))).join(new.select(*pair).distinct(), pair, "left_semi")
        counted = near.withColumn("n", F.count(F.lit(1)).over(period)).filter(F.col("n") > limit)
        return counted.groupBy(*pair).agg(F.min("impression_time").alias("first_breach_at"), F.max("n").alias("highest_count"))

    known = distinct_impressions(impressions.filter("user_id IS NOT NULL")).select(*pair, "impression_time")
    return _start(known, _batch_writer(os.path.join(out_dir, "breaches"), breaches), checkpoint, available_now)


def frequency_breaches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each user and campaign above the limit, when it was first passed and the highest count."""
    found = _read(spark, os.path.join(out_dir, "breaches"), BREACH_SCHEMA)
    return found.groupBy("campaign_id", "user_id").agg(F.min("first_breach_at").alias("first_breach_at"), F.max("highest_count").alias("highest_count"))
