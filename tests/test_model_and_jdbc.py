import os

from pyspark.sql import functions as F

from adpulse.plans import model as ML
from adpulse.sources.jdbc import slice_predicates
from adpulse.sources.tables import load_tables


def test_click_model_beats_chance_on_held_out_rows(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    fitted = ML.fit_click_model(t)
    assert fitted.test_auc is not None and fitted.test_auc > 0.55
    scored = ML.score_impressions(fitted.model, t)
    stats = scored.agg(F.count("*").alias("n"), F.avg("click_probability").alias("p"), F.avg("clicked").alias("y")).first()
    assert stats.n == t.impressions.select("impression_id").distinct().count()
    assert abs(stats.p - stats.y) < 0.01


def test_slices_cover_every_value_once(spark):
    preds = slice_predicates("k", 10, 100, 4)
    # values inside and outside the bounds, and NULL
    values = [(None,), (-5,), (9,), (10,), (32,), (55,), (99,), (100,), (10**9,)]
    df = spark.createDataFrame(values, "k bigint")
    hits = [df.filter(p).count() for p in preds]
    assert sum(hits) == len(values)
    for v in values:
        one = spark.createDataFrame([v], "k bigint")
        assert sum(one.filter(p).count() for p in preds) == 1
    assert slice_predicates("k", 0, 0, 4) == ["1 = 1"]
