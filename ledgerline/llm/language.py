"""Identify the language of a text from its subwords.

A text is the average of the embeddings of its hashed character n-grams, and a
linear softmax over that average gives the language.  Both are learned by stochastic
gradient descent from a bounded sample of labelled texts.  Probabilities are then
calibrated on texts held back from training, and a prediction that is more likely
wrong than right is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: Labelled texts per language that are used for training and calibration.
SAMPLE_PER_LANGUAGE = 800
#: Groups of input partitions that are ranked apart before the sample is chosen.
RANKING_GROUPS = 1_000
BUCKETS, DIMENSIONS, EPOCHS, BATCH = 1 << 12, 16, 30, 32
#: Every so many sampled texts, one is held back for calibration.
HELD_BACK = 5
UNSEEN = 30
#: Probability from which on a prediction is accepted.
LEAST_SCORE = 0.5

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[i for i in range(128) if not chr(i).isalpha()]] = 32


def subwords(text: np.ndarray) -> np.ndarray:
    """How often each bucket's n-grams of 2 to 4 bytes occur in a UTF-8 text, as
    shares.  A-Z count as a-z and all ASCII but letters as a blank.  ``UNSEEN``
    further n-grams without a bucket keep very short texts from looking certain."""
    padded = np.full(len(text) + 2, 32, np.uint32)
    padded[1:-1] = _FOLD[text]
    counts, gram = np.zeros(BUCKETS), padded
    for size in (2, 3, 4):
        gram = gram[:-1] * np.uint32(0x01000193) + padded[size - 1 :]
        if len(gram):
            counts += np.bincount((gram * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)
    return (counts / (counts.sum() + UNSEEN)).astype(np.float32)


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    for text in column:
        yield np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights`` joins embeddings and softmax, as both are linear in the n-grams."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: np.ndarray) -> np.ndarray:
        return _softmax(texts @ self.weights + self.bias)


def train(texts: np.ndarray, labels: list[str], seed: int = 0) -> LanguageModel:
    """Fit a model to subword shares and their languages.

    The texts are taken in a random order, with every ``HELD_BACK``-th for the
    temperature that calibrates the probabilities.
    """
    languages, y = np.unique(labels, return_inverse=True)
    random = np.random.default_rng(seed)
    order = random.permutation(len(y))
    back = order[::HELD_BACK] if len(y) >= 10 * HELD_BACK else order
    learn = np.setdiff1d(order, back) if len(y) >= 10 * HELD_BACK else order
    embeddings = random.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, step = EPOCHS * -(-len(learn) // BATCH), 0
    for _ in range(EPOCHS):
        random.shuffle(learn)
        for at in range(0, len(learn), BATCH):
            rows = learn[at : at + BATCH]
            rate, step = 1 - step / steps, step + 1
            x = texts[rows]
            hidden = x @ embeddings
            error = _softmax(hidden @ softmax + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back_to_hidden = error @ softmax.T
            softmax -= 5 * rate * hidden.T @ error
            bias -= 0.1 * rate * error.sum(axis=0)
            embeddings -= 100 * rate * x.T @ back_to_hidden
    weights = embeddings @ softmax
    logits = texts[back] @ weights + bias

    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(back)), y[back]] + 1e-9).mean()

    temperature = min(np.geomspace(0.2, 5, 41), key=loss)
    return LanguageModel(languages.tolist(), weights / temperature, bias / temperature)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shares = [subwords(t).tobytes() for t in _texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(shares, pa.binary())], ["lang", "shares"])


def fit_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Learn from ``doc_id, text, lang``; null texts and languages are left out.

    Only ``SAMPLE_PER_LANGUAGE`` texts of each language reach the driver, as subword
    shares.  They are chosen by a hash of ``doc_id``.  Returns None without labels.
    """
    usable = labelled.where("text is not null and lang is not null")
    chosen = usable.select("doc_id", "lang", (F.spark_partition_id() % RANKING_GROUPS).alias("group"))
    # the first of all are among the first of their group, so no task ranks rows of all partitions
    for keys in (["lang", "group"], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("nth", nth).where(F.col("nth") <= SAMPLE_PER_LANGUAGE).drop("nth")
    sample = (
        usable.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"], "left_semi")
        .select("text", "lang").mapInArrow(_shares, "lang string, shares binary").toArrow().sort_by([("lang", "ascending"), ("shares", "ascending")])
    )
    if not len(sample):
        return None
    texts = np.stack([np.frombuffer(s.as_py(), np.float32) for s in sample["shares"]])
    return train(texts, sample["lang"].to_pylist())


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.probabilities(subwords(t)[None])[0] for t in _texts(batch.column("text"))]
            best = [int(p.argmax()) for p in found]
            columns = {n: batch.column(n) for n in batch.schema.names}
            columns["lang_pred"] = pa.array([model.languages[b] for b in best], pa.string())
            columns["score"] = pa.array([float(p[b]) for p, b in zip(found, best, strict=True)], pa.float64())
            yield pa.RecordBatch.from_pydict(columns)

    return predict


def has_letters() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``text``, the most likely language, its probability (``score``)
    and whether the prediction is ``accepted``, for every row of ``docs``.

    A null text or one without any letter is ``und`` with score 0 and rejected, as
    is every text where there was nothing to learn from.
    """
    texts = docs.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    if model is None:
        rows = texts.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))
    else:
        rows = texts.mapInArrow(_predict(model), f"doc_id {kind}, text string, lang_pred string, score double")
    letters = has_letters()
    return rows.select(
        "doc_id",
        "text",
        F.when(letters, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(letters, F.col("score")).otherwise(0.0).alias("score"),
    ).withColumn("accepted", (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE))


def held_out() -> Column:
    """A quarter of all documents, by a checksum of their id, never trains a model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document of a folder, learned from those not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def _accepted(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text"]
        for batch in batches:
            (found,) = _predict(model)(iter([batch.select(names)]))
            known = pc.and_(pc.not_equal(found["lang_pred"], UNDETERMINED), pc.greater_equal(found["score"], LEAST_SCORE))
            yield batch.filter(known)

    return accepted


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """``docs`` without texts whose language can't be told, learned from its ``lang``.
    Each row is decided by its own text, also where ids are missing or repeated.  Without
    any ``lang`` to learn from, only texts without letters go."""
    model = fit_language_model(docs.where(~held_out()))
    if model is None:
        return docs.where(has_letters())
    return docs.where(has_letters()).mapInArrow(_accepted(model), docs.schema)
