"""Days on which a campaign served unusually many or few impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.window import utc_date
from adpulse.session import materialize
from adpulse.sources.tables import AdTables

DAYS_BEFORE = 7


def campaign_delivery_anomalies(t: AdTables, factor: float = 3, min_change: int = 10) -> DataFrame:
    """Days of known campaigns whose distinct impressions are far from those of the week before.

    ``usual`` is the median of the seven days before, days without impressions included.
    A day is reported above ``factor`` times it or below a ``factor``-th of it, if it also
    differs by ``min_change``. Days are compared from a campaign's eighth to the last day
    of the table, so a campaign that stops serving is reported too.
    """
    daily = materialize(
        t.impressions.groupBy("campaign_id", utc_date("impression_time").alias("day")).agg(F.countDistinct("impression_id").alias("impressions"))
    )
    served = daily.join(t.campaigns.select("campaign_id"), "campaign_id", "left_semi").groupBy("campaign_id").agg(F.min("day").alias("first"))
    last = daily.agg(F.max("day")).scalar()
    days = served.withColumn("last", last).select("campaign_id", F.explode(F.sequence("first", "last")).alias("day"))
    before = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(-DAYS_BEFORE, -1)
    compared = (
        days.join(daily, ["campaign_id", "day"], "left")
        .withColumn("impressions", F.coalesce("impressions", F.lit(0)))
        .withColumn("week", F.sort_array(F.collect_list("impressions").over(before)))
        .where(F.size("week") == DAYS_BEFORE)
        .withColumn("usual", F.col("week")[DAYS_BEFORE // 2])
    )
    count, usual = F.col("impressions"), F.col("usual")
    unlike = (count > usual * factor) | (count * factor < usual)
    return compared.where(unlike & (F.abs(count - usual) >= min_change)).select("campaign_id", "day", "impressions", "usual")
