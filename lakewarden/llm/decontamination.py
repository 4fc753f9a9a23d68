"""Benchmark decontamination: shared word pairs find, alignment decides.

A copy of a benchmark item that is complete enough shares a certain number of
word pairs with it, whichever words were changed, added or left out.  Every
stretch of a document that holds so many is aligned with the whole item
(Smith-Waterman over words), so no copy is missed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.frames import corpus_table, slices

MATCH, MISMATCH, GAP = 2, 1, 1
MIN_SIMILARITY = 0.6
# Shorter items have to occur word for word.
MIN_EDITED_WORDS = 5
KNOWN_WORDS = 500_000
# Items are sent to the executors in blocks of about this size.
BLOCK_BYTES = 8 << 20

_SIGNS = re.compile(r"[\W_]+")
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no spaces between words.
_UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
SCHEMA = "doc_id bigint, item_id bigint, similarity double"


def raw_words(text: str | None) -> list[str]:
    """The parts of a text between white space; in scripts without spaces every character is a part."""
    text = text or ""
    return (text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)).split()


def normal_words(text: str | None) -> list[str]:
    """The words of a text in lower case, letters and digits only."""
    return [w for w in (_SIGNS.sub("", raw.lower()) for raw in raw_words(text)) if w]


class WordNumbers(dict):
    """Numbers of raw words: 1 and up for words of the benchmark, 0 for others, -1 for mere signs."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, raw: str) -> int:
        word = _SIGNS.sub("", raw.lower())
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[raw] = number = self.numbers.get(word, 0) if word else -1
        return number

    def of(self, text: str | None) -> np.ndarray:
        raw = raw_words(text)
        found = np.fromiter(map(self.__getitem__, raw), np.int32, len(raw))
        return found[found >= 0]


class Items:
    """One block of benchmark items as word numbers, with what a copy of each must share with it.

    An alignment of score s with m matching words has at most 2m - s edits, so
    it spans at most that many words more than the item and its matches form at
    most 2m - s + 1 runs.  For an item of n words this leaves s - n - 1 pairs of
    neighbouring words or more.  Where that is none, single words are counted,
    of which at least s / 2 match.
    """

    def __init__(self, rows: Sequence[tuple[int, str | None]], least: float):
        words = [(i, normal_words(t)) for i, t in rows]
        words = [(i, w) for i, w in words if w]
        self.ids = [i for i, _ in words]
        self.numbers = {w: n for n, w in enumerate(sorted({w for _, ws in words for w in ws}), 1)}
        self.texts = [np.array([self.numbers[w] for w in ws], np.int32) for _, ws in words]
        self.least = [least if len(t) >= MIN_EDITED_WORDS else 1.0 for t in self.texts]
        scores = [math.ceil(MATCH * bound * len(t) - 1e-9) for t, bound in zip(self.texts, self.least)]
        self.spans = np.array([len(t) + max(MATCH * len(t) - s, 0) for t, s in zip(self.texts, scores)], np.int64)
        pairs = [s - len(t) - 1 for t, s in zip(self.texts, scores)]
        self.single = any(n < 1 for n in pairs)
        codes = [self.pairs(t)[0] if n > 0 else t.astype(np.int64) for t, n in zip(self.texts, pairs)]
        shares = Counter(c for found in codes for c in set(found.tolist()))
        needed, held = [], []
        for item, (found, n, score) in enumerate(zip(codes, pairs, scores)):
            n = n if n > 0 else max(-(-score // MATCH), 1)
            # A copy may lack all but n of the codes: without the k commonest, it still has n - k of the others.
            common = (n - 1) // 2
            rare = sorted(found.tolist(), key=lambda c: (shares[c], c))[:len(found) - common]
            needed.append(n - common)
            held += [(c, item) for c in set(rare)]
        self.needed = np.array(needed, np.int64)
        code, self.holders = np.array(sorted(held), np.int64).reshape(-1, 2).T
        self.codes, first = np.unique(code, return_index=True)
        self.first = np.append(first, len(code))

    def pairs(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes and positions of the pairs of neighbouring words that are both benchmark words."""
        at = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
        return text[at].astype(np.int64) * (len(self.numbers) + 1) + text[at + 1], at

    def stretches(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, start and end of every stretch of ``text`` that may hold a copy; those of one item follow each other."""
        code, at = self.pairs(text)
        if self.single:
            words = np.flatnonzero(text)
            code, at = np.append(code, text[words]), np.append(at, words)
        if not len(code) or not len(self.codes):
            return
        place = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        same = self.codes[place] == code
        at, place = at[same], place[same]
        count = self.first[place + 1] - self.first[place]
        holder = np.repeat(self.first[place] - np.cumsum(count) + count, count) + np.arange(count.sum())
        hits = np.sort(self.holders[holder] * len(text) + np.repeat(at, count))
        item, at = np.divmod(hits, len(text))
        last = np.arange(len(hits)) + self.needed[item] - 1
        begin = np.flatnonzero(last < len(hits))
        last = last[begin]
        near = (item[last] == item[begin]) & (at[last] - at[begin] < self.spans[item[begin]])
        begin, last = begin[near], last[near]
        span = self.spans[item[begin]]
        yield from zip(item[begin].tolist(), np.maximum(at[last] + 1 - span, 0).tolist(), (at[begin] + span).tolist())


def local_alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences (Smith-Waterman), as a share of a complete match of ``item``."""
    steps = np.arange(len(passage) + 1) * GAP
    above = np.zeros(len(passage) + 1, np.int64)
    best = 0
    for word in item:
        row = np.zeros(len(passage) + 1, np.int64)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, MATCH, -MISMATCH), above[1:] - GAP)
        above = np.maximum.accumulate(np.maximum(row, 0) + steps) - steps  # gaps within the row
        best = max(best, int(above.max()))
    return best / (MATCH * len(item))


def _best_matches(text: np.ndarray, items: Items) -> dict[int, float]:
    """The items found in a text, with the similarity of their best place."""
    passages = []
    for item, start, end in items.stretches(text):
        if passages and passages[-1][0] == item and start <= passages[-1][2]:
            passages[-1][2] = max(end, passages[-1][2])
        else:
            passages.append([item, start, end])
    found = {}
    for item, start, end in passages:
        words, passage, least = items.texts[item], text[start:end], items.least[item]
        if np.isin(words, passage).sum() < least * len(words):
            continue  # too few words in common for any alignment to reach the bound
        similarity = local_alignment(words, passage)
        if similarity >= max(least, found.get(item, 0)):
            found[item] = similarity
    return found


def _block_matches(docs: DataFrame, items: Items) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers(items.numbers)
        for part in slices(batches):
            rows = [
                (doc_id, items.ids[item], similarity)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                for item, similarity in _best_matches(numbers.of(text), items).items()
            ]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                ["doc_id", "item_id", "similarity"])

    return docs.mapInArrow(align, SCHEMA)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, least: float = MIN_SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows ``doc_id``, ``item_id``, ``similarity`` for every document that holds an edited or exact copy of an item.

    ``similarity`` is the alignment score as a share of a complete match, at
    least ``least``; items of fewer than five words have to occur word for word.
    In scripts without spaces every character counts as a word.  Null and empty
    texts match nothing.  A repeated document row gives repeated result rows.  The
    benchmark is handled in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    result = spark.createDataFrame([], SCHEMA)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        result = result.union(_block_matches(texts, Items(sorted((r.item_id, r.text) for r in part), least)))
    return result


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that hold no copy of a benchmark item."""
    found = benchmark_matches(docs, benchmark, id_col=id_col, text_col=text_col).select(F.col("doc_id").alias("found")).distinct()
    return docs.join(found, docs[id_col].cast("bigint") == found["found"], "left_anti")


def benchmark_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that leak benchmark items, with the item and how complete the copy is."""
    return benchmark_matches(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
