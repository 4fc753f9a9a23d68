"""Ranked search for words with bit-sliced Bloom signatures.

The index holds documents in blocks.  A block has one bitmap over its
documents for each signature position, so a few bitmaps tell at once which of
them may hold a word, and which may hold it often.  Weighted sums of the bitmaps
bound every document's score from above; only documents whose bound reaches the
scores found so far are read and scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden.llm.frames import corpus_table, kept_table, slices

TOP = 10
# A signature position is set for a word that occurs, and further ones if it occurs at least so often.
LEVELS = (1, 2, 4, 8)
HASHES = 2
BITS_PER_WORD = 8
BLOCK_DOCS = 1024
BLOCK_BYTES = 1 << 20
# Search texts are sent to the executors in groups of about this size.
GROUP_BYTES = 4 << 20
# Odd numbers; a word's hash times each of them gives its positions.
FACTORS = (np.arange(1, len(LEVELS) * HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C16) + np.uint64(1)).reshape(-1, HASHES)

# Letters, digits and everything beyond ASCII belong to words; only A-Z changes to lower case.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))

INDEX_SCHEMA = (
    "ids array<bigint>, lengths array<bigint>, width bigint, bits binary, texts array<binary>, "
    "words array<string>, holders array<bigint>"
)
SCHEMA = "item_id bigint, doc_id bigint, score bigint"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def signature_positions(words: Iterable[bytes], width: int) -> np.ndarray:
    """Positions of words in signatures of ``width`` bits (a power of two): one row for each level of each word."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    return ((hashes[:, None, None] * FACTORS) >> np.uint64(65 - width.bit_length())).astype(np.int64)


class Block:
    """Documents of similar size that share a set of bitmaps."""

    def __init__(self, width: int):
        self.width, self.bytes = width, 0
        self.ids: list[int | None] = []
        self.lengths: list[int] = []
        self.texts: list[bytes] = []
        self.positions: list[np.ndarray] = []
        self.holders: Counter = Counter()

    def add(self, doc_id: int | None, text: bytes, length: int, counts: Counter) -> bool:
        """Take in a document; true if the block is full."""
        self.ids.append(doc_id)
        self.lengths.append(length)
        self.texts.append(text)
        often = np.fromiter(counts.values(), np.int64, len(counts))
        self.positions.append(signature_positions(counts, self.width)[often[:, None] >= LEVELS].astype(np.int32).ravel())
        self.holders.update(dict.fromkeys(counts, 1))
        self.bytes += len(text)
        return len(self.ids) >= BLOCK_DOCS or self.bytes >= BLOCK_BYTES

    def row(self) -> tuple:
        bits = np.zeros((self.width, -(-len(self.ids) // 8) * 8), bool)
        for place, positions in enumerate(self.positions):
            bits[positions, place] = True
        return (
            self.ids, self.lengths, self.width, np.packbits(bits, axis=1).tobytes(), self.texts,
            [w.decode("utf-8", "replace") for w in self.holders], list(self.holders.values()))


def signature_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The search index of ``docs``, one row for each block of up to 1,024 documents.

    Beside the bitmaps a block keeps the texts, their lengths in words, and how many of
    its documents hold each word.  Documents of similar length share a block, so
    long ones don't fill the bitmaps of short ones.  Null texts and texts
    without words are left out: no search can find them.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, Block] = {}
        schema = pa.schema([
            ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("width", pa.int64()), ("bits", pa.binary()),
            ("texts", pa.list_(pa.binary())), ("words", pa.list_(pa.string())), ("holders", pa.list_(pa.int64()))])

        def written(block: Block) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(block.row(), schema)], schema=schema)

        for part in slices(batches):
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = words_of(text)
                if not words:
                    continue
                counts = Counter(words)
                width = 1 << max(BITS_PER_WORD * len(counts) - 1, 63).bit_length()
                block = blocks.get(width) or blocks.setdefault(width, Block(width))
                if block.add(doc_id, text, len(words), counts):
                    yield written(blocks.pop(width))
        for block in blocks.values():
            yield written(block)

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return rows.mapInArrow(build, INDEX_SCHEMA)


@dataclass
class Corpus:
    """What weights and length norms need to know of all documents."""

    docs: int
    words: int

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.docs + 2) / (2 * holders + 1)))

    def norm(self, length: int) -> int:
        return 100 - 75 + 75 * length * self.docs // self.words


def occurrence_score(times, norm):
    """What ``times`` occurrences of a word count for; grows with them, ever more slowly."""
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


@dataclass
class Search:
    """One search text: its words with their weights, and the best documents found so far."""

    item_id: int | None
    weights: dict[bytes, int]
    best: list[tuple[int, int]] = field(default_factory=list)  # (score, -doc_id), a heap with the worst on top

    def bounds(self, bits: np.ndarray, width: int, gains: np.ndarray) -> np.ndarray:
        """An upper bound of each document's score.

        ``gains`` has for each level what a word that passes it may add.  The
        bitmaps can show words that a document lacks, never the reverse.
        """
        present = np.bitwise_and.reduce(bits[signature_positions(self.weights, width)], axis=2)
        present = np.bitwise_and.accumulate(present, axis=1)
        weights = np.fromiter(self.weights.values(), np.float64, len(self.weights))
        sums = np.einsum("w,wld->ld", weights, np.unpackbits(present, axis=2, count=gains.shape[1]))
        return (sums * gains).sum(axis=0)

    def add(self, score: int, doc_id: int, top: int) -> None:
        if len(self.best) < top:
            heapq.heappush(self.best, (score, -doc_id))
        else:
            heapq.heappushpop(self.best, (score, -doc_id))


def _search_block(row: dict, searches: list[Search], corpus: Corpus, top: int) -> None:
    """Bring the best documents of every search up to date with one block."""
    ids, lengths, width = row["ids"].as_py(), row["lengths"].as_py(), row["width"].as_py()
    bits = np.frombuffer(row["bits"].as_buffer(), np.uint8).reshape(width, -1)
    norms = np.array([corpus.norm(n) for n in lengths], np.int64)
    most = np.array([*[n - 1 for n in LEVELS[1:]], max(lengths)])[:, None]
    gains = np.diff(occurrence_score(np.minimum(most, lengths), norms), axis=0, prepend=0).astype(np.float64)
    texts: dict[int, Counter] = {}
    for search in searches:
        bounds = search.bounds(bits, width, gains)
        for place in np.argsort(-bounds, kind="stable").tolist():
            least = search.best[0][0] if len(search.best) == top else 1
            if bounds[place] < least:
                break
            if ids[place] is None:
                continue
            if place not in texts:
                texts[place] = Counter(words_of(row["texts"][place].as_py()))
            counts, norm = texts[place], int(norms[place])
            score = sum(w * occurrence_score(counts[word], norm) for word, w in search.weights.items() if word in counts)
            if score > 0:
                search.add(score, ids[place], top)


def _search_group(index: DataFrame, items: list[tuple[int, Counter]], holders: dict[bytes, int], corpus: Corpus, top: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [
            Search(i, {w: n * corpus.weight(holders[w]) for w, n in words.items() if w in holders}) for i, words in items]
        searches = [s for s in searches if s.weights]
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(i)[at] for i, name in enumerate(batch.schema.names)}
                _search_block(row, searches, corpus, top)
        found = [(s.item_id, -doc, score) for s in searches for score, doc in s.best]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return index.select("ids", "lengths", "width", "bits", "texts").mapInArrow(run, SCHEMA)


def ranked_documents(
    index: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``top`` best documents of an index for every search text.

    Words that few documents hold count more, repeats in a document count ever
    less, and long documents are marked down.  Equal scores are ranked by the
    smaller id.  Documents without a word of the search text are never listed, nor
    are documents without an id.  Rows of ``items`` that repeat both id and
    text count once; texts without words find nothing.  The search texts are
    handled in groups of bounded size, each against the whole index.
    """
    spark = index.sparkSession
    sums = index.select(F.size("ids").alias("docs"), F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("words"))
    total = sums.agg(F.sum("docs"), F.sum("words")).first()
    found = spark.createDataFrame([], SCHEMA)
    asked = items.select(F.col(id_col).cast("bigint").alias("item_id"), F.col(text_col).cast("binary").alias("text"))
    asked = asked.where("item_id is not null and text is not null").distinct()
    groups = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES) if total[0] else 0
    for group in range(groups):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        texts = [(r.item_id, Counter(words_of(r.text))) for r in part]
        wanted = spark.createDataFrame([(w.decode(),) for w in set().union(*(t for _, t in texts))], "word string")
        held = index.select(F.explode(F.arrays_zip("words", "holders")).alias("h")).select("h.words", "h.holders")
        held = held.join(wanted, held["words"] == wanted["word"]).groupBy("word").agg(F.sum("holders").alias("n")).collect()
        holders = {r.word.encode(): r.n for r in held}
        found = found.union(_search_group(index, texts, holders, Corpus(*map(int, total)), top))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    index = kept_table(signature_index(corpus_table(spark, root, "documents")), "signatures")
    return ranked_documents(index, corpus_table(spark, root, "benchmark"))
