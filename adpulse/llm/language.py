"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
LENGTHS = (1, 2, 3)
UNDETERMINED = "und"
# Characters scored at once; bounds the arrays beside a batch, whatever a text's length.
BLOCK = 1 << 20

# Letters of the basic plane keep their code; all else there counts as a space.
_LETTERS = np.array([c if chr(c).isalpha() else 32 for c in range(1 << 16)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities: ``scores[language][bucket]`` and ``priors[language]``."""

    languages: list[str]
    scores: np.ndarray
    priors: np.ndarray


def text_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of the n-grams of ``text``, of all lengths, in bounded blocks."""
    for at in range(0, len(text), BLOCK):
        part = text[max(0, at - max(LENGTHS) + 1):at + BLOCK].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), np.uint32)
        low = np.minimum(codes, (1 << 16) - 1)
        codes = np.where(codes < 1 << 16, _LETTERS[low], codes)
        gram = np.zeros(len(codes), np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            gram = gram[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
            if n in LENGTHS:
                mixed = (gram + np.uint32(n)) * np.uint32(0x9E3779B1)
                yield (mixed >> np.uint32(18)).astype(np.intp)


def train_language_model(labelled: DataFrame, docs_per_language: int = 20_000) -> LanguageModel:
    """Fit the model to ``labelled`` (doc_id, text, lang).

    It learns from about ``docs_per_language`` documents of each language, taken
    by a hash of doc_id, or from all if there are fewer: more would not change
    the probabilities of so few buckets. Rows with a null text or language teach
    nothing. Only counts reach the driver, at most one per language and bucket.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    index = {lang: k for k, lang in enumerate(languages)}

    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                for buckets in text_buckets(text.as_py()):
                    totals[index[lang.as_py()]] += np.bincount(buckets, minlength=BUCKETS)
        of, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(of), pa.array(bucket), pa.array(totals[of, bucket])], ["language", "bucket", "n"]
        )

    counted = known.where(drawn).select("text", "lang").mapInArrow(count, "language bigint, bucket bigint, n bigint")
    rows = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.ones((len(languages), BUCKETS))
    totals[rows["language"].to_numpy(np.intp), rows["bucket"].to_numpy(np.intp)] += rows["n"].to_numpy()
    weights = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(totals / totals.sum(1, keepdims=True)), np.log(weights / weights.sum()))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score, the model's probability for it (0 to 1).

    Whole texts are scored, and nothing but the text. A null text, one without
    any letter, or a model without languages gives ``und`` and 0. Other columns
    stay; columns that already have these two names are replaced.
    """
    languages = np.array([*model.languages, UNDETERMINED])
    shared = docs.sparkSession.sparkContext.broadcast((model.scores, model.priors))  # languages x buckets

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores, priors = shared.value
        for texts in batches:
            best, sure = np.full(len(texts), len(priors)), np.zeros(len(texts))
            for k, text in enumerate(texts):
                if text is None or not len(priors):
                    continue
                total = priors.copy()
                for buckets in text_buckets(text):
                    seen = np.bincount(buckets, minlength=BUCKETS) if len(buckets) > BUCKETS else None
                    total += scores @ seen if seen is not None else scores[:, buckets].sum(1)
                odds = np.exp(total - total.max())
                best[k], sure[k] = total.argmax(), 1 / odds.sum()
            yield pd.DataFrame({"lang_pred": languages[best], "score": sure})

    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict(text).alias("_found")).select(*kept, "_found.*")
