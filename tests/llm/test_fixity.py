from pyspark.sql import functions as F

from adpulse.llm.fixity import audit_replicas, warc_records


def test_every_damaged_record_is_located(spark):
    pages = [(k, f"http://a/{k}", "<p>" + "text " * (k % 90)) for k in range(2500)] + [(None, None, None), (3, "http://a/3", None)]
    records = warc_records(spark.createDataFrame(pages, "page_id long, url string, html string")).cache()
    assert records.count() == len(pages)
    assert audit_replicas(records, records).count() == 0
    last = records.where("archive = 2").agg(F.max("offset")).first()[0]
    changed = "(archive = 0 AND offset = 0)"
    lost = f"(archive = 2 AND offset = {last})"
    other = records.where(f"NOT {lost}").withColumn("record", F.when(F.expr(changed), F.lit(b"damaged")).otherwise(F.col("record")))
    found = audit_replicas(records, other).collect()
    assert sorted((r.archive, r.offset, r.damage) for r in found) == [(0, 0, "changed"), (2, last, "missing")]
    assert [r.damage for r in audit_replicas(other.where("archive = 2"), records.where("archive = 2")).collect()] == ["extra"]
    assert audit_replicas(records.limit(0), records.limit(0)).count() == 0


def test_pages_without_an_id_are_spread_over_archives(spark):
    pages = spark.createDataFrame([(None, f"http://a/{k}", "text") for k in range(500)], "page_id long, url string, html string")
    sizes = [r["count"] for r in warc_records(pages).groupBy("archive").count().collect()]
    assert sum(sizes) == 500 and max(sizes) < 20
