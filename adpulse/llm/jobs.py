"""One function per corpus job, taking the session and the folder of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import decontaminate, language, line_dedup, packing, secrets, shingle_join, source_mix, token_shards, url_filter, vector_search
from adpulse.llm.tables import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, kept from training to measure it."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_language_model(docs.where(~held_out()))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; its source is the owner."""
    return secrets.scan_secrets(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = vector_search.stored_vectors(read_table(spark, tables_dir, "embeddings"))
    return vector_search.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)


def shuffled_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as token shards in training order, with an index of them."""
    return token_shards.write_in_training_order(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.shingle_components(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with each repeated line left only where it stands first."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain, whole or edited."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return decontaminate.find_copies(docs, items)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document gives to a mix of the sources at their target weights."""
    return source_mix.mix_sources(read_table(spark, tables_dir, "documents"))
