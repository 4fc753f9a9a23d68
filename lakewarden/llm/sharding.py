"""A reproducible shuffle of a table into equal shards.

Rows are numbered in a fixed order and a Feistel network permutes the numbers:
each half of a number is shifted by a hash of the other half, so every number
has exactly one new place.  Where a row goes follows from its number, the table
size and the seed alone; no shuffled list is stored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.frames import corpus_table, free_name
from lakewarden.operators.ordered import global_position
from lakewarden.session import ensure_checkpoint_dir

ROUNDS = 4
SEED = 20_240_131


def _permuted(number: Column, high: int, low: int, seed: int) -> Column:
    """A permutation of the numbers below ``high * low``."""

    def shift(half: Column, turn: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), turn, half), F.lit(size))

    def turn(halves: Column, i: Column) -> Column:
        first = (halves["first"] + shift(halves["second"], i * 2, high)) % high
        second = (halves["second"] + shift(first, i * 2 + 1, low)) % low
        return F.struct(first.alias("first"), second.alias("second"))

    halves = F.struct(F.floor(number / F.lit(low)).cast("bigint").alias("first"), (number % low).alias("second"))
    return F.aggregate(
        F.array(*[F.lit(i) for i in range(ROUNDS)]), halves, turn, lambda h: h["first"] * low + h["second"])


def shuffled_places(df: DataFrame, number_col: str, total: int, out: str = "place", seed: int = SEED) -> DataFrame:
    """Add ``out``: the place (0 to ``total`` - 1) of each row number (0 to ``total`` - 1) in the shuffle.

    The network covers the smallest near-square grid that holds all numbers.
    Places beyond the table are sent through it again until they fall inside;
    the grid has fewer spare places than its side, so few rows need that and
    the number of passes is bounded.
    """
    high = math.isqrt(max(total - 1, 0)) + 1
    low = max(1, -(-total // high))
    spare = high * low - total
    placed = df.withColumn(out, _permuted(F.col(number_col), high, low, seed))
    if spare:
        walk = F.aggregate(
            F.sequence(F.lit(1), F.lit(spare)), F.col(out),
            lambda at, _: F.when(at < total, at).otherwise(_permuted(at, high, low, seed)))
        placed = placed.withColumn(out, F.when(F.col(out) < total, F.col(out)).otherwise(walk))
    return placed


def shuffled_shards(df: DataFrame, order: list[str], shards: int, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to every row.

    Rows are numbered by the ``order`` columns (nulls first), which should tell
    rows apart; fully equal rows may swap places.  Shard sizes differ by at most
    one row.  The same rows and seed give the same shards however the input is
    split into files.  An empty table stays empty.  Columns that already have
    one of the two names are replaced.
    """
    ensure_checkpoint_dir(df.sparkSession)
    total = df.count()
    tie, number, place = (free_name(df, name) for name in ("_tie", "_number", "_place"))
    marked = df.withColumn(tie, F.monotonically_increasing_id())  # lets even equal rows spread over tasks
    numbered = global_position(marked, [F.col(c) for c in [*order, tie]], number).withColumn(number, F.col(number) - 1)
    return shuffled_places(numbered, number, total, place, seed).select(
        *[c for c in df.columns if c.lower() not in ("shard", "slot")], (F.col(place) % shards).cast("int").alias("shard"),
        F.floor(F.col(place) / F.lit(shards)).cast("bigint").alias("slot"))


def document_shards_job(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and a checksum of its text."""
    docs = corpus_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shuffled_shards(docs, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
