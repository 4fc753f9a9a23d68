"""Language of a text: nearest centroid of TF-IDF character n-grams.

Every text becomes a vector of hashed one-, two- and three-letter sequences,
weighted by their rarity over the training corpus and scaled to length one.
Each language is described by a few centroids (texts of one language differ in
kind, so one mean is not enough); a text gets the language of the centroid with
the largest cosine.  A text that lies far from all of them is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.llm.frames import corpus_table, slices

DIMENSIONS = 4096
MAX_GRAM = 3
FIT_ROWS_PER_LANGUAGE = 500
CENTROIDS = 3
KMEANS_PASSES = 12
# A text is rejected if its cosine is below this share of what the least typical texts of the fit reach.
REJECT_SHARE = 0.35
# A shorter text meets fewer of a centroid's grams; its bound falls with the square root of its length.
FULL_LENGTH_GRAMS = 500
UNDETERMINED = "und"

PREDICTION = T.StructType().add("lang_pred", "string").add("score", "double").add("rejected", "boolean")


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each) with their languages, gram weights and the rejection bound."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    weights: np.ndarray
    least_cosine: float


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed letter sequences of a whole text; anything but letters separates words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    # ASCII signs and digits, and the Latin-1 and general punctuation blocks, count as a space.
    letter = (codes >= 97) & (codes <= 122) | (codes >= 0xC0) & ((codes < 0x2000) | (codes > 0x206F))
    codes = np.where(letter, codes, 32)
    total = np.zeros(DIMENSIONS, np.int64)
    value = codes
    for n in range(1, MAX_GRAM + 1):
        if n > 1:
            value = value[:-1] * 1_000_003 + codes[n - 1:]
        if len(value):
            total += np.bincount((value * 0x9E3779B1 >> 17) & (DIMENSIONS - 1), minlength=DIMENSIONS)
    return total


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Rows of damped counts times gram weights, scaled to length one."""
    rows = np.log1p(counts) * weights
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def _gram_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every hashed gram over all given texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(DIMENSIONS, np.int64), 0
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                seen += gram_counts(text) > 0
                rows += 1
        if rows:
            grams = np.append(np.arange(DIMENSIONS), -1)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(np.append(seen, rows))], ["gram", "docs"])

    found = texts.select("text").mapInArrow(run, "gram bigint, docs bigint").groupBy("gram").agg(F.sum("docs").alias("docs"))
    docs = {r.gram: r.docs for r in found.collect()}  # one row per dimension
    rows = docs.pop(-1, 0)
    return np.array([math.log((1 + rows) / (1 + docs.get(g, 0))) + 0.1 for g in range(DIMENSIONS)])


def _clustered(rows: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` unit centroids of unit rows (k-means by cosine, started from far-apart rows)."""
    centres = [rows.mean(axis=0)]
    centres[0] = rows[np.argmax(rows @ centres[0])]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[np.argmin(np.max(rows @ np.array(centres).T, axis=1))])
    now = np.array(centres)
    for _ in range(KMEANS_PASSES):
        nearest = np.argmax(rows @ now.T, axis=1)
        now = np.array([rows[nearest == c].mean(axis=0) if (nearest == c).any() else now[c] for c in range(len(now))])
        now /= np.maximum(np.linalg.norm(now, axis=1, keepdims=True), 1e-12)
    return now


def fit_languages(labelled: DataFrame, rows_per_language: int = FIT_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows without text or language are left out.

    Gram weights come from all rows.  The centroids are fitted on about
    ``rows_per_language`` different texts of each language, chosen by a hash of
    the text, so what reaches the driver does not grow with the table, however
    often ids or texts repeat.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    weights = _gram_weights(known)
    texts = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    sizes = {r.lang: max(1, r.texts) for r in texts.collect()}  # one row per language
    if not sizes:
        return LanguageModel((), np.zeros((0, DIMENSIONS), np.float32), weights, 0.0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
    drawn = known.where(F.pmod("hash", F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40)).dropDuplicates(["lang", "hash"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            vectors = [np.minimum(gram_counts(t), 65535).astype(np.uint16).tobytes() for t in part.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(vectors, pa.binary())], ["lang", "counts"])

    sample = drawn.select("text", "lang").mapInArrow(run, "lang string, counts binary").toArrow()
    names = np.array(sample.column("lang").to_pylist(), dtype=object)
    counts = np.array([np.frombuffer(b, np.uint16) for b in sample.column("counts").to_pylist()]).reshape(-1, DIMENSIONS)
    languages, centroids, least = [], [], []
    for lang in sorted(set(names)):
        rows = unit_vectors(counts[names == lang], weights)
        rows = rows[np.lexsort(rows[:, :8].T)]  # the order in which rows arrive has no effect
        centres = _clustered(rows, CENTROIDS)
        languages += [lang] * len(centres)
        centroids.append(centres)
        least.append(np.quantile(np.max(rows @ centres.T, axis=1), 0.01))
    return LanguageModel(tuple(languages), np.concatenate(centroids).astype(np.float32), weights, REJECT_SHARE * min(least))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred``, ``score`` (cosine) and ``rejected``, which replace any of these names.

    A null text or one without a letter is ``und`` with score 0, and rejected.
    ``rejected`` also marks texts far from every centroid; they keep the
    nearest language as prediction.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column(place).to_pylist()
            lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
            best, score, bound = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts))
            if lettered.any() and model.languages:
                counts = np.array([gram_counts(t) for t, ok in zip(texts, lettered) if ok])
                cosines = unit_vectors(counts, model.weights) @ model.centroids.T
                best[lettered] = cosines.argmax(axis=1)
                score[lettered] = np.clip(cosines.max(axis=1), 0, 1)
                bound[lettered] = model.least_cosine * np.sqrt(np.minimum(1, counts.sum(axis=1) / FULL_LENGTH_GRAMS))
            named = [model.languages[b] if ok and model.languages else UNDETERMINED for b, ok in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(named, pa.string()), pa.array(score), pa.array(~lettered | (score < bound))],
                [*part.schema.names, *PREDICTION.names])

    rows = docs.drop(*PREDICTION.names)
    place = rows.columns.index(text_col)
    return rows.mapInArrow(run, T.StructType(rows.schema.fields + PREDICTION.fields))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the ids, kept from training so that predictions can be scored on it."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = corpus_table(spark, root, "documents")
    model = fit_languages(docs.where(~F.coalesce(held_out(), F.lit(False))))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
