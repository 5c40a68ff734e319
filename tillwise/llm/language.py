"""Language identification with one character model per language.

A text gets the language whose model needs the fewest bits per letter. Two figures fitted on a
sample of labelled texts say how far to trust it: a scale that turns differences between models
into probabilities, and for each language the most bits per letter that its own texts need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.char_models import CharModel, gram_counts
from tillwise.llm.texts import text_blocks

UNKNOWN = "und"
#: Most labelled texts on which the two figures of trust are fitted; the models count all texts.
CALIBRATION_ROWS = 5_000


class LanguageModel:
    """Character models of all languages with the fitted ``scale`` and ``limits``."""

    def __init__(self, model: CharModel) -> None:
        self.model, self.scale, self.limits = model, 1.0, np.full(len(model.labels), np.inf)

    def calibrate(self, totals: np.ndarray, letters: np.ndarray, languages: list[str]) -> None:
        """Fit the scale by likelihood, and limits that 99.9% of a language's own texts keep."""
        own = np.searchsorted(self.model.labels, languages)
        rows = np.arange(len(own))
        loss = {s: -np.log(self._chances(totals, s)[rows, own] + 1e-12).mean() for s in 2.0 ** np.arange(-9, 1)}
        self.scale = min(loss, key=loss.get)
        bits = -totals[rows, own] / letters
        for k in set(own):
            self.limits[k] = np.quantile(bits[own == k], 0.999)

    @staticmethod
    def _chances(totals: np.ndarray, scale: float) -> np.ndarray:
        x = np.exp((totals - totals.max(1, keepdims=True)) * scale)
        return x / x.sum(1, keepdims=True)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its probability, nats per letter, and whether the text fits it."""
        totals, letters = self.model.text_scores(texts)
        best = totals.argmax(1)
        rows = np.arange(len(best))
        cost = -totals[rows, best] / letters
        return np.array(self.model.labels, dtype=object)[best], self._chances(totals, self.scale)[rows, best], \
            cost, cost <= self.limits[best]


def fit_languages(texts: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> LanguageModel | None:
    """Models of every language in ``texts`` (``text``, ``lang``), or None without labelled texts.

    Letter sequences are counted over all rows. Rows with a null text or language are left out.
    """
    known = texts.where("text is not null and lang is not null").select(F.col("lang").alias("label"), "text")
    counts = gram_counts(known).toPandas()
    if counts.empty:
        return None
    model = CharModel(counts)
    fitted = LanguageModel(model)
    share = max(1, known.count() // calibration_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches):
            totals, letters = model.text_scores(block)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(totals)), pa.array(letters)],
                                             ["label", "totals", "letters"])

    # Distinct texts in the order of their hash, so that every run takes the same ones.
    sample = (known.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).distinct()
              .orderBy(F.xxhash64("text"), "text", "label").limit(calibration_rows)
              .mapInArrow(measure, "label string, totals array<double>, letters long").toPandas())
    if len(sample):
        fitted.calibrate(np.stack(sample["totals"]), sample["letters"].to_numpy(), sample["label"].tolist())
    return fitted


def identify(docs: DataFrame, fitted: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score``, ``nats_per_letter`` and ``rejected`` of every text.

    Null texts and texts without a letter are ``und`` with score 0. ``rejected`` marks texts that
    resemble none of the languages as closely as their own texts do; their best guess is still told.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches, chars=1_000_000 if fitted is None else 4_000_000 // (
                4 + len(fitted.model.labels))):
            lettered = np.array([any(map(str.isalpha, t)) for t in block])
            if fitted is None:
                lang, score, cost, fits = (np.full(len(block), x) for x in (UNKNOWN, 0.0, np.nan, False))
            else:
                lang, score, cost, fits = fitted.predict(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(lettered, lang, UNKNOWN), pa.string()),
                 pa.array(np.where(lettered, score, 0.0)), pa.array(cost, mask=~lettered), pa.array(~(fits & lettered))],
                ["key", "lang_pred", "score", "nats_per_letter", "rejected"])

    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return (rows.mapInArrow(predict, "key string, lang_pred string, score double, nats_per_letter double, rejected boolean")
            .withColumn(key, F.col("key").cast(docs.schema[key].dataType))
            .select(key, "lang_pred", "score", "nats_per_letter", "rejected"))


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from learning: the CRC-32 of its key, as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    fitted = fit_languages(docs.where(~held_out("doc_id", 4, 2)))
    return identify(docs, fitted).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score",
                                         "nats_per_letter", "rejected")
