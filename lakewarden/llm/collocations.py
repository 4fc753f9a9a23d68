"""Collocations: phrases of two to five words that occur together more often than by chance.

Words get numbers by frequency.  Pairs of numbers lie in square tiles: tiles
that hold many pairs are counted in place, in an array with one cell for each
possible pair, the others by sorting.  Longer phrases are pairs of shorter
ones, which are numbered and counted in the same way, length by length.  The
counts of many texts meet in sorted, compressed groups of phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden.llm.frames import corpus_table, kept_table, slices
from lakewarden.operators.ordered import global_position, top_k_per_group

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
TILE = 1024
CHUNK_WORDS = 400_000
# Distinct phrases that a task sums up before it hands them on, and words of the corpus for each group of phrases.
PHRASES_AT_ONCE = 1_000_000
GROUP_WORDS = 4_000_000
# Size of the filter that tells tasks which phrases are frequent; a full one lets more pass, which costs time only.
FILTER_BITS = 1 << 27
BITS_PER_PHRASE = 16

# A-Z in lower case, tabs as spaces, the signs and line ends that part pieces as "\n".
_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else 0x20 if b == 0x09 else 0x0A if b in b".,;:!?\n\v\f\r" else b for b in range(256))

CHUNK_SCHEMA = "chunk bigint, lang string, words array<string>, counts array<bigint>, numbers binary"


# ---- counting inside a task ---------------------------------------------------

class WordNumbers(dict):
    """Numbers of words in the order of their first sight; 0 parts pieces."""

    def __init__(self):
        super().__init__({b"\n": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_numbers(text: bytes | None, numbers: WordNumbers) -> np.ndarray:
    words = (text or b"").translate(_BYTES).replace(b"\n", b" \n ").split(b" ")
    return np.fromiter(map(numbers.__getitem__, filter(None, words)), np.int32)


def pair_counts(
    first: np.ndarray, second: np.ndarray, tile: int = TILE, placed: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs (two arrays), how often each occurs, and (if ``placed``) the place of each given pair among them.

    Both arrays hold numbers from 0 by falling frequency, so that frequent pairs share few tiles.
    """
    side = int(max(first.max(initial=0), second.max(initial=0))) // tile + 1
    tiles = (first // tile).astype(np.int64) * side + second // tile
    held, sizes = np.unique(tiles, return_counts=True)
    pairs, counts, place = [], [], np.empty(len(first), np.int64)
    found, rest = 0, np.ones(len(first), bool)
    for dense in held[sizes >= tile * tile // 4].tolist():
        row, column = dense // side * tile, dense % side * tile
        here = tiles == dense
        cells = (first[here] - row) * tile + (second[here] - column)
        cell_counts = np.bincount(cells, minlength=tile * tile)
        full = np.flatnonzero(cell_counts)
        cell_place = np.zeros(tile * tile, np.int64)
        cell_place[full] = np.arange(found, found + len(full))
        place[here] = cell_place[cells]
        pairs.append((full // tile + row, full % tile + column))
        counts.append(cell_counts[full])
        found += len(full)
        rest &= ~here
    codes = first[rest].astype(np.int64) << 32 | second[rest]
    if placed:
        codes, where, n = np.unique(codes, return_inverse=True, return_counts=True)
        place[rest] = where + found
    else:
        codes, n = np.unique(codes, return_counts=True)
    pairs.append((codes >> 32, codes & 0xFFFFFFFF))
    counts.append(n)
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs]), np.concatenate(counts), place


def by_frequency(values: np.ndarray) -> np.ndarray:
    """Each value replaced by the rank of its frequency, from 0."""
    _, where, counts = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int32)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts), dtype=np.int32)
    return rank[where]


def filter_positions(phrases: np.ndarray, bits: int) -> np.ndarray:
    """Two places in a filter of ``bits`` bits for each phrase (rows of word ranks)."""
    mixed = np.full(len(phrases), 0x9E3779B97F4A7C15, np.uint64)
    for column in phrases.T:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
    return np.stack([mixed & np.uint64(bits - 1), (mixed * np.uint64(0xC4CEB9FE1A85EC53)) >> np.uint64(65 - bits.bit_length())]).astype(np.int64)


def passes(phrases: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each phrase may be in the filter ``known``; false only for those that are not."""
    positions = filter_positions(phrases, len(known) * 8)
    return ((known[positions >> 3] >> (positions & 7).astype(np.uint8)) & 1).all(axis=0).astype(bool)


def frequent_phrases(ranks: np.ndarray, length: int, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases of ``length`` words (rows of ranks) and how often each occurs.

    ``ranks`` has 0 between pieces and for rare words.  ``known`` is the filter of
    frequent phrases one word shorter; a phrase counts only if both its parts of that length pass.
    """
    at = np.flatnonzero(ranks[:-1].astype(bool) & ranks[1:].astype(bool))
    numbers = by_frequency(ranks)
    first, second, counts, place = pair_counts(numbers[at], numbers[at + 1], placed=length > 2)
    word = np.zeros(int(numbers.max(initial=0)) + 1, np.int64)
    word[numbers] = ranks
    phrases = np.stack([word[first], word[second]], axis=1)
    for size in range(3, length + 1):
        if size == length:
            passed = passes(phrases, known)
            at, place = at[passed[place]], place[passed[place]]
        follows = np.flatnonzero(at[1:] == at[:-1] + 1)
        numbers = by_frequency(place)
        first, second, counts, found = pair_counts(numbers[follows], numbers[follows + 1], placed=size < length)
        shorter = np.zeros(int(numbers.max(initial=0)) + 1, np.int64)
        shorter[numbers] = place
        phrases = np.concatenate([phrases[shorter[first]], phrases[shorter[second]][:, -1:]], axis=1)
        at, place = at[follows], found
    return phrases, counts


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**31 in few bytes: all lowest bytes first, then all second ones, and so on, compressed."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: pa.Buffer) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases (rows of word ranks) in order, and the sums of their counts."""
    wide = phrases.astype(np.int64)
    keys = [wide[:, i] << 32 | wide[:, i + 1] if i + 1 < wide.shape[1] else wide[:, i] for i in range(0, wide.shape[1], 2)]
    order = np.lexsort(keys[::-1])
    phrases, new = phrases[order], np.arange(len(order)) == 0
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    return phrases[new], np.add.reduceat(counts[order], np.flatnonzero(new)) if len(order) else counts


def group_shift(phrases: np.ndarray, groups: int) -> np.ndarray:
    """A number below ``groups`` for each phrase, the same for all that differ in their last word only."""
    return filter_positions(phrases[:, :-1], 1 << 32)[0] % groups


def grouped_phrases(phrases: np.ndarray, counts: np.ndarray, groups: int) -> Iterator[tuple[int, bytes]]:
    """Distinct phrases in order, dealt evenly to ``groups`` groups, each in few bytes.

    The last words of phrases that begin alike lie ``groups`` ranks apart within a group, so only the quotient is kept.
    """
    group = (group_shift(phrases, groups) + phrases[:, -1]) % groups
    order = np.argsort(group, kind="stable")
    columns = np.concatenate([phrases[order].T, counts[order][None]])
    columns[-2] //= groups
    held, starts = np.unique(group[order], return_index=True)
    for number, part in zip(held.tolist(), np.split(columns, starts[1:], axis=1)):
        part[0, 1:] = np.diff(part[0])
        yield number, packed(part.ravel())


def ungrouped_phrases(data: pa.Buffer, group: int, groups: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases and counts that ``grouped_phrases`` put into ``data``."""
    columns = unpacked(data).reshape(length + 1, -1)
    columns[0] = np.cumsum(columns[0])
    phrases = columns[:-1].T
    phrases[:, -1] = phrases[:, -1] * groups + (group - group_shift(phrases, groups)) % groups
    return phrases, columns[-1].astype(np.int64)


# ---- the corpus ---------------------------------------------------------------

def word_chunks(docs: DataFrame, lang: Column, text: Column) -> DataFrame:
    """The texts as word numbers, in chunks of one language with a word list each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        open_chunks: dict[str, tuple[WordNumbers, list[np.ndarray]]] = {}
        made = TaskContext.get().partitionId() << 32

        def written(lang: str) -> pa.RecordBatch:
            nonlocal made
            numbers, texts = open_chunks.pop(lang)
            made += 1
            found = np.concatenate(texts)
            counts = np.bincount(found, minlength=len(numbers))[1:]
            order = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which take few bytes
            place = np.zeros(len(numbers), np.int32)
            place[order + 1] = np.arange(1, len(numbers))
            words, counts = list(numbers)[1:], counts[order]
            words = [words[i].decode() for i in order.tolist()]
            return pa.RecordBatch.from_arrays(
                [pa.array([made]), pa.array([lang]), pa.array([words], pa.list_(pa.string())),
                 pa.array([counts], pa.list_(pa.int64())), pa.array([packed(place[found])])],
                ["chunk", "lang", "words", "counts", "numbers"])

        sizes: dict[str, int] = {}
        for part in slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                numbers, texts = open_chunks.setdefault(lang, (WordNumbers(), []))
                texts += [word_numbers(text, numbers), np.zeros(1, np.int32)]
                sizes[lang] = sizes.get(lang, 0) + len(texts[-2])
                if sizes[lang] >= CHUNK_WORDS:
                    sizes[lang] = 0
                    yield written(lang)
        for lang in list(open_chunks):
            yield written(lang)

    return docs.select(F.coalesce(lang, F.lit("und")), text.cast("binary")).mapInArrow(run, CHUNK_SCHEMA)


def ranked_chunks(chunks: DataFrame, entries: DataFrame, words: DataFrame) -> DataFrame:
    """The chunks with global word ranks in place of their own numbers, 0 for rare words."""
    code = F.xxhash64("lang", "word")
    frequent = entries.sparkSession.sparkContext.broadcast(phrase_filter(words.select(F.array(code).alias("phrase")), words.count()))

    @F.pandas_udf("boolean")
    def may_be_frequent(codes: pd.Series) -> pd.Series:
        return pd.Series(passes(codes.to_numpy()[:, None], frequent.value))

    # Most words are rare: those that the filter knows to be need not move.
    known = entries.where(may_be_frequent(code)).join(words.select("lang", "word", "rank"), ["lang", "word"]).groupBy("chunk").agg(
        F.collect_list("number").alias("known"), F.collect_list("rank").alias("ranks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, known, ranks in zip(*(batch.column(i) for i in range(3))):
                numbers = unpacked(numbers.as_buffer())
                rank = np.zeros(int(numbers.max(initial=0)) + 1, "<i4")
                rank[known.values.to_numpy()] = ranks.values.to_numpy()
                found = rank[numbers]
                kept = (found > 0) | np.append(found[1:] > 0, False)  # one gap is as good as many
                yield pa.RecordBatch.from_arrays([pa.array([packed(np.append(found[kept], 0))])], ["ranks"])

    return chunks.select("chunk", "numbers").join(known, "chunk").select("numbers", "known", "ranks").mapInArrow(run, "ranks binary")


def counted_phrases(ranked: DataFrame, length: int, known: np.ndarray | None, min_count: int, groups: int) -> DataFrame:
    """Phrases of ``length`` words that occur ``min_count`` times or more: ``phrase`` (array of ranks) and ``n``.

    They are summed up in ``groups`` groups.
    """
    shared = ranked.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def written() -> Iterator[pa.RecordBatch]:
            phrases, counts = summed(*map(np.concatenate, zip(*held)))
            held.clear()
            for group, data in grouped_phrases(phrases, counts, groups):
                yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([data])], ["group", "phrases"])

        for batch in batches:
            for ranks in batch.column(0):
                phrases, counts = frequent_phrases(unpacked(ranks.as_buffer()), length, shared.value)
                held.append((phrases.astype(np.int32), counts))
                if sum(len(c) for _, c in held) >= PHRASES_AT_ONCE:
                    yield from written()
        if held:
            yield from written()

    def total(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        parts = [ungrouped_phrases(data.as_buffer(), key[0].as_py(), groups, length) for data in group.column("phrases")]
        phrases, counts = summed(*map(np.concatenate, zip(*parts)))
        often = counts >= min_count
        return pa.table({"phrase": pa.array(list(phrases[often]), pa.list_(pa.int32())), "n": counts[often]})

    return ranked.mapInArrow(run, "group bigint, phrases binary").groupBy("group").applyInArrow(total, "phrase array<int>, n bigint")


def phrase_filter(phrases: DataFrame, count: int) -> np.ndarray:
    """A Bloom filter of phrases, at most 16 MB however many there are."""
    bits = min(FILTER_BITS, 1 << max(BITS_PER_PHRASE * count, 1 << 15).bit_length())

    @F.pandas_udf("array<bigint>")
    def positions(found: pd.Series) -> pd.Series:
        return pd.Series(list(filter_positions(np.stack(found.to_list()), bits).T + 1)) if len(found) else pd.Series([], dtype=object)

    places = phrases.select(F.explode(positions("phrase")).alias("at"))
    parts = places.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    known = np.zeros(bits // 8, np.uint8)
    for part, found in parts.collect():
        known[(part - 1) * len(found):part * len(found)] = np.frombuffer(found, np.uint8)
    return known


def scored_phrases(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Phrases of two words or more at their weakest cut: ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``phrases`` has ``lang``, ``phrase`` and ``f`` for all lengths, single words included.
    """
    part = phrases.select(F.col("phrase").alias("part"), F.col("f"))
    cuts = phrases.where(F.size("phrase") > 1).select(
        "lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.join(part.toDF("first", "l"), F.slice("phrase", 1, F.col("k")) == F.col("first"))
    cuts = cuts.join(part.toDF("rest", "r"), F.slice("phrase", F.col("k") + 1, F.size("phrase")) == F.col("rest"))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    score = F.expr("(1000 * wide_a * wide_n) div (wide_l * wide_r)")
    cuts = cuts.join(sizes, "lang").withColumns({f"wide_{c}": v for c, v in wide.items()}).withColumn("score", score)
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase lies within a piece of text without punctuation or line ends and
    occurs ``a`` times, at least ``min_count``.  ``score`` says how many thousand times more
    often that is than if its parts, which occur ``l`` and ``r`` times among
    ``n`` words, met by chance; the cut with the lowest score counts.  A phrase that only occurs
    inside one longer phrase is left out.  Null languages count as ``und``,
    null texts as empty; an empty table gives no rows.
    """
    chunks = kept_table(word_chunks(docs, F.col(lang_col), F.col(text_col)), "word-chunks")
    entries = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry")).select(
        "chunk", "lang", (F.col("at") + 1).alias("number"), F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    totals = entries.groupBy("lang", "word").agg(F.sum("n").alias("f"))
    sizes = entries.groupBy("lang").agg(F.sum("n").alias("n"))
    order = [F.col("f").desc(), F.col("lang"), F.col("word")]
    words = kept_table(global_position(totals.where(F.col("f") >= min_count), order, "rank"), "frequent-words")
    ranked = kept_table(ranked_chunks(chunks, entries, words), "ranked-chunks")

    groups = int((sizes.agg(F.sum("n")).first()[0] or 0) // GROUP_WORDS) + 1
    found = words.select(F.array(F.col("rank").cast("int")).alias("phrase"), F.col("f").alias("n"))
    known = None
    for length in range(2, MAX_WORDS + 1):
        level = kept_table(counted_phrases(ranked, length, known, min_count, groups), "phrases")
        found = found.union(level)
        known = phrase_filter(level, level.count())
    by_rank = words.select(F.col("rank").cast("int").alias("rank"), "lang", "word")
    phrases = found.join(by_rank.select("rank", "lang"), F.element_at("phrase", 1) == F.col("rank")).select("lang", "phrase", F.col("n").alias("f"))

    inner = phrases.where(F.size("phrase") > 2).select(
        "f", "phrase", F.explode(F.sequence(F.lit(2), F.size("phrase") - 1)).alias("size"))
    inner = inner.select("f", "phrase", "size", F.explode(F.sequence(F.lit(1), F.size("phrase") - F.col("size") + 1)).alias("start"))
    inner = inner.groupBy(F.slice("phrase", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("f").alias("longer"))
    scored = scored_phrases(phrases, sizes).join(inner, "phrase", "left").where("longer is null or longer < a").drop("longer")

    spelled = scored.select("phrase", F.posexplode("phrase").alias("at", "rank")).join(by_rank.drop("lang"), "rank")
    spelled = spelled.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = scored.join(spelled, "phrase").withColumn("phrase", F.concat_ws(" ", F.transform("words", lambda w: w["word"]))).drop("words")
    best = top_k_per_group(named, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top, ["phrase"])
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the documents table."""
    return collocations(corpus_table(spark, root, "documents"))
