"""Toxicity of a text: logistic regression that ignores which group a text names.

Abusive texts mention some groups more often than others, so a plain classifier
learns to distrust the group's name.  Here every labelled text that names a
group is paired with a copy that names another one instead, and training
penalises any difference between the two scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.frames import corpus_table, kept_table, slices
from lakewarden.llm.language import held_out

FEATURES = 1 << 20
GRAM = 5
KNOWN_WORDS = 400_000
LONGEST_KNOWN = 40
FIT_ROWS = 12_000
MIN_ROWS_PER_FEATURE = 3
PRIOR_ROWS = 5.0
CHANCE = 3.0
PASSES = 200
STEP = 0.1
RIDGE = 1e-4
SWAP_PENALTY = 1.0
THRESHOLD = 0.3
FEATURED = "hash bigint, toxic bigint, features array<int>, swapped array<int>"

# Names of groups; inside a line they can stand for one another in a sentence.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("africans", "europeans", "asians", "americans", "arabs"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "blind", "deaf"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "immigrés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "inmigrantes"),
)

_LETTERS = re.compile(r"[^\W\d_]+")


class WordFeatures(dict):
    """Feature numbers of a raw word: its lower-case letters as a whole and in runs of five."""

    def __missing__(self, raw: str) -> tuple[int, ...]:
        found: set[int] = set()
        for word in _LETTERS.findall(raw.lower()):
            marked = f"<{word}>"
            pieces = {marked, *(marked[i:i + GRAM] for i in range(len(marked) - GRAM + 1))}
            found.update(crc32(p.encode("utf-8", "replace")) % FEATURES for p in pieces)
        features = tuple(found)
        if len(raw) <= LONGEST_KNOWN:  # longer ones seldom come back and could fill the memory
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[raw] = features
        return features

    def of(self, words: set[str]) -> np.ndarray:
        """The features of a set of words, each once, in rising order."""
        features = set().union(*map(self.__getitem__, words))
        return np.sort(np.fromiter(features, np.int32, len(features)))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _swaps(terms: Sequence[Sequence[str]]) -> dict[str, str]:
    return {term: group[(i + 1) % len(group)] for group in terms for i, term in enumerate(group)}


def _swapped(words: set[str], swaps: dict[str, str]) -> set[str] | None:
    """The words with each group name replaced by the next of its line; None if there is none."""
    if not any(w in swaps for raw in words for w in _LETTERS.findall(raw.lower())):
        return None
    return {_LETTERS.sub(lambda m: swaps.get(m[0], m[0]), raw.lower()) for raw in words}


class _Rows:
    """Sparse 0/1 rows; each counts its features with a common factor, so long texts don't dominate."""

    def __init__(self, rows: list[np.ndarray], scale: np.ndarray):
        self.count, self.size = len(rows), len(scale)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.feature = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        self.value = scale[self.feature]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.feature], minlength=self.count)

    def gradient(self, per_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, self.value * per_row[self.row], minlength=self.size)


def _evidence(toxic: np.ndarray, clean: np.ndarray, rate: float, rows: int) -> np.ndarray:
    """How far each feature's log odds between the classes lie beyond chance, in standard errors; 0 if within it."""
    toxic, clean = toxic + PRIOR_ROWS * rate, clean + PRIOR_ROWS * (1 - rate)
    odds = np.log(toxic / (rows * rate)) - np.log(clean / (rows * (1 - rate)))
    return np.maximum(0, np.abs(odds) / np.sqrt(1 / toxic + 1 / clean) - CHANCE)


def train(
    rows: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[int, np.ndarray]], penalty: float, scale: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Weights of the features and the bias, by full-batch gradient steps with a step size per feature.

    ``pairs`` holds (row number, features of that row with group names
    swapped).  Features are scaled by how clearly the classes use them
    differently, which keeps chance words of a small training set out.
    """
    real = _Rows(rows, scale)
    first = np.array([i for i, _ in pairs], np.int64)
    other = _Rows([f for _, f in pairs], scale)
    weights, bias = np.zeros(len(scale)), float(np.log(labels.mean() / (1 - labels.mean())))
    grown, grown_bias = np.full(len(scale), 1e-8), 1e-8
    for _ in range(PASSES):
        z = real.times(weights)
        slope = (1 / (1 + np.exp(-np.clip(z + bias, -30, 30))) - labels) / len(labels)
        bias_slope = slope.sum()
        down = np.zeros(len(scale))
        if len(first):
            gap = 2 * penalty * (z[first] - other.times(weights)) / len(first)
            np.add.at(slope, first, gap)
            down = other.gradient(gap)
        step = real.gradient(slope) - down + RIDGE * weights
        grown += step**2
        grown_bias += bias_slope**2
        weights -= STEP * step / np.sqrt(grown)
        bias -= STEP * bias_slope / np.sqrt(grown_bias)
    return weights * scale, bias


def _featured(texts: DataFrame, terms: Sequence[Sequence[str]]) -> DataFrame:
    """``hash``, ``toxic``, the features of each text and those after a swap of group names (null if it names none)."""
    swaps = _swaps(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WordFeatures()
        for part in slices(batches):
            words = [set(t.split()) for t in part.column(2).to_pylist()]
            changed = [_swapped(w, swaps) for w in words]
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(1), pa.array([features.of(w) for w in words], pa.list_(pa.int32())),
                pa.array([None if c is None else features.of(c) for c in changed], pa.list_(pa.int32())),
            ], ["hash", "toxic", "features", "swapped"])

    return texts.select("hash", "toxic", "text").mapInArrow(run, FEATURED)


def _renumbered(rows: DataFrame, used: np.ndarray) -> DataFrame:
    """The same rows with only the ``used`` features, numbered by their place among them."""
    place = np.full(FEATURES, -1, np.int32)
    place[used] = np.arange(len(used))
    shared = rows.sparkSession.sparkContext.broadcast(place)  # as long as the feature space, whatever the corpus

    def kept(features: np.ndarray | None) -> np.ndarray | None:
        if features is None:
            return None
        found = shared.value[features]
        return found[found >= 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lists = [pa.array(map(kept, part.column(c).to_numpy(zero_copy_only=False)), pa.list_(pa.int32())) for c in (2, 3)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *lists], part.schema.names)

    return rows.mapInArrow(run, FEATURED)


def labelled_texts(texts: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """``hash``, ``text`` and ``toxic`` of every text with a label; ``labels`` has them by ``doc_id`` if ``texts`` has none.

    The hash is taken before the labels are joined, so steps that need no text move none.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = texts.select("toxic" if labels is None else "doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))
    known = hashed if labels is None else hashed.join(labels, "doc_id")
    return known.where("toxic is not null").select("hash", "text", F.col("toxic").cast("bigint").alias("toxic"))


def fit_toxicity(
    texts: DataFrame, fit_rows: int = FIT_ROWS, terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    penalty: float = SWAP_PENALTY, labels: DataFrame | None = None,
) -> ToxicityModel:
    """Learn from columns ``text`` and ``toxic`` (0 or 1; rows without a label are left out).

    ``toxic`` can also come from ``labels``, by ``doc_id``.
    About ``fit_rows`` different texts, chosen by a hash of the text, are used;
    copies count as one text with the label that most of them have.  The tasks
    choose the features that tell the classes apart, and only those of each
    text reach the driver.  Without labels every text scores one half.
    """
    known = labelled_texts(texts, labels)
    share = fit_rows / max(1, known.agg(F.approx_count_distinct("hash")).first()[0])
    drawn = known.where(F.pmod("hash", F.lit(1 << 40)) < share * (1 << 40)).groupBy("hash").agg(
        F.first("text").alias("text"), (F.avg("toxic") >= 0.5).cast("bigint").alias("toxic"))
    rows = kept_table(_featured(drawn, terms), "toxicity-features")

    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (toxic + 0.5) / (total + 1)
    plain = ToxicityModel(np.zeros(FEATURES, np.float32), float(np.log(rate / (1 - rate))))
    if toxic in (0, total):
        return plain
    seen = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= MIN_ROWS_PER_FEATURE)
    used, n, with_toxic = (c.to_numpy() for c in seen.toArrow().sort_by("feature").columns)  # one row per feature at most
    scale = _evidence(with_toxic, n - with_toxic, toxic / total, total)
    used, scale = used[scale > 0], scale[scale > 0]  # the others could never get a weight
    if not len(used):
        return plain
    found = _renumbered(rows, used).toArrow().sort_by("hash")
    pairs = [(i, s) for i, s in enumerate(found.column("swapped").to_numpy()) if s is not None]
    weights, bias = train(list(found.column("features").to_numpy()), found.column("toxic").to_numpy().astype(float), pairs, penalty, scale)
    full = np.zeros(FEATURES, np.float32)
    full[used] = weights
    return ToxicityModel(full, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``score`` (0 to 1), one row for each row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WordFeatures()
        for part in slices(batches):
            sums = [float(model.weights[features.of(set((t or "").split()))].sum()) for t in part.column(1).to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums) + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id bigint, score double")


def document_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the labels of the held-out quarter."""
    docs, labels = corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")
    learnable = labels.where(~F.coalesce(held_out(), F.lit(False))).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels=learnable)
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
