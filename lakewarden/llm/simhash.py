"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has 64 bits; two documents are near copies if their
fingerprints differ in at most two.  Each fingerprint is cut into segments and
posted under every value within one bit of it in one segment, the others
unchanged.  Fingerprints at most two bits apart always meet in such a posting,
and a posting holds at most 65 different fingerprints, so a group of thousands
of near copies costs links in proportion to its size, not to its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.components import connected_components
from lakewarden.llm.frames import corpus_table, kept_table, slices

SHINGLE_WORDS = 3
SEED = 42
BITS = 64
SEGMENTS = 4
MAX_DISTANCE = 2
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 if it has no word.

    Words are runs without ASCII white space, compared in ASCII lower case.
    A bit is set if more than half of the shingles' XXH64 values set it.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    width = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(width))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    rows = np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(rows), HASHES_AT_ONCE):
        ones += np.unpackbits(rows[start:start + HASHES_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(rows)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (bigint) and ``text_hash``, one row for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = [fingerprint(t, words) for t in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(values, pa.int64()), part.column(1)], ["doc_id", "fingerprint", "text_hash"])

    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint, text_hash bigint")


def _postings(value: Column) -> Column:
    """The fingerprint itself and, segment by segment, each value one bit away."""
    width = BITS // SEGMENTS
    flips = [1 << (s * width + i) for s in range(SEGMENTS) for i in range(width)]
    signed = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
    return F.array(value, *[value.bitwiseXOR(F.lit(f).cast("bigint")) for f in signed])


def near_links(values: DataFrame) -> DataFrame:
    """Links ``fingerprint``, ``other`` that join all fingerprints at most two bits apart.

    ``values`` has distinct fingerprints.  In every posting all members are
    linked to the smallest; its complete distance is verified.
    """
    posted = values.select("fingerprint", F.explode(_postings(F.col("fingerprint"))).alias("posting")).repartition("posting")
    shared = (
        posted.groupBy("posting").agg(F.min("fingerprint").alias("other"), F.max("fingerprint").alias("last"))
        .where("other <> last").drop("last")
    )
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return (
        posted.join(shared, "posting").where(F.col("fingerprint") != F.col("other"))
        .where(apart <= MAX_DISTANCE).select("fingerprint", "other").distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``fingerprint``, ``text_hash``, ``component_id``, ``keep_hash``.

    ``component_id`` is the smallest id that can be reached over links of at
    most two differing bits, null only if no row of the group has an id; (``component_id``, ``keep_hash``) names the one
    row that represents the group, ``text_hash`` being each row's own part of
    that name.  Null and wordless texts share fingerprint 0.  Rows that repeat
    an id are separate rows.  An empty table gives an empty table.
    """
    prints = kept_table(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = kept_table(
        prints.groupBy("fingerprint").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")).alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint")), "fingerprint", "other")
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = rooted.select("fingerprint", "root").join(named, "root").select(
        F.col("fingerprint").alias("member"), F.col("first.doc_id").alias("component_id"),
        F.col("first.text_hash").alias("keep_hash"))
    return prints.join(groups, F.col("fingerprint") == F.col("member")).drop("member")


def without_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each group of near copies.

    The row with the smallest id stays; of rows that repeat both id and text, one stays.
    """
    groups = near_duplicate_groups(docs, words, id_col, text_col)
    chosen = kept_table(
        groups.where("doc_id <=> component_id and text_hash = keep_hash")
        .groupBy("component_id", "keep_hash").agg(F.count(F.lit(1)).alias("copies")), "representatives")

    def only(rows: DataFrame) -> DataFrame:
        same = docs[id_col].cast("bigint").eqNullSafe(rows["component_id"]) & (F.xxhash64(docs[text_col]) == rows["keep_hash"])
        return docs.join(rows, same, "left_semi")

    single, repeated = only(chosen.where("copies = 1")), only(chosen.where("copies > 1"))
    return single.union(repeated.dropDuplicates([id_col, text_col]))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of every document: ``doc_id``, ``fingerprint`` (hex) and ``component_id``."""
    groups = near_duplicate_groups(corpus_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
