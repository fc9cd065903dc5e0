import os

from pyspark.sql import functions as F

from adpulse.llm import language
from adpulse.llm.jobs import document_languages

ENGLISH = "the house stands near the river and the children walk there with their mother"
FRENCH = "la maison est pr\u00e8s de la rivi\u00e8re et les enfants y vont avec leur m\u00e8re chaque jour"


def _model(spark):
    rows = [(k, f"{text} {k}", lang) for k, (text, lang) in enumerate([(ENGLISH, "en"), (FRENCH, "fr")] * 5)]
    rows += [(20, None, "en"), (21, "texte sans langue", None), (20, None, "en")]
    return language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_odd_texts_have_a_defined_language(spark):
    rows = [
        (1, "the children walk near the river", "x"), (2, "les enfants vont chaque jour", None), (3, None, "x"), (4, "", "x"),
        (5, "12 34 -- !", "x"), (1, "the children walk near the river", "x"), (None, "with their mother", "x"), (6, "la maison " * 200_000, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string").withColumn("score", F.lit("old"))
    found = language.identify_language(docs, _model(spark)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [
        (0, "en"), (1, "en"), (1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (6, "fr")
    ]
    assert all(0 <= r.score <= 1 for r in found)
    assert language.identify_language(docs.limit(0), _model(spark)).count() == 0


def test_nothing_to_learn_from_gives_undetermined(spark):
    docs = spark.createDataFrame([(1, ENGLISH, None)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    assert [r.lang_pred for r in language.identify_language(docs, model).collect()] == ["und"]


def test_scores_equal_those_of_plain_naive_bayes(spark):
    model = _model(spark)
    text = "the river and la maison"
    totals = [p + sum(scores[b] for part in language.text_buckets(text) for b in part) for scores, p in zip(model.scores, model.priors)]
    row = language.identify_language(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert row.lang_pred == model.languages[totals.index(max(totals))]


def test_held_out_documents_are_recognised(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL AND lang_pred <> 'und'")
    right, every = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert every > 50 and right / every > 0.95
