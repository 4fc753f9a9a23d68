"""Packing texts into training sequences under several limits at once.

A sequence is limited in tokens, in segments (pieces of different texts, which
attention masks keep apart) and in tokens that bear loss.  Pieces are placed by
the dot-product rule of vector bin packing: of all waiting pieces that fit, the
one whose needs point most in the direction of what the sequence has left.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.frames import corpus_table, kept_in_worker, slices

END_ID = 0
SPECIAL = {"<|endoftext|>": 50256}
RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 600_000
LONGEST_KNOWN = 40
WAITING = 1024
OUT_ROWS = 2048

SCHEMA = (
    "doc_id bigint, start bigint, ids binary, loss_tokens bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and the padding left rather than cut one more piece."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    padding: int = 4


class TextIds(dict):
    """Token ids of texts as little-endian 32-bit numbers.

    The byte-level tokenizer never joins a single space with what stands
    before it, so the ids of words are kept and put together.  Words in recent
    use stay known when the rest is forgotten; very long ones are never kept.
    """

    def __init__(self, folder: str):
        super().__init__()
        import tiktoken

        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.older: dict[str, bytes] = {}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def of(self, text: str) -> bytes:
        if "  " in text or text.endswith(" ") or any(s in text for s in SPECIAL):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


class Packer:
    """Packs the pieces of one task; ``done`` fills with finished rows."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.waiting: list[tuple] = []
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes, prompt: int) -> None:
        """Cut off full sequences and keep the rest waiting. The first ``prompt`` tokens bear no loss."""
        total, start = len(ids) // 4, 0
        while total - start > 0:
            end = min(total, self._reach(start, prompt, self.limits.tokens, self.limits.loss_tokens))
            piece = (doc_id, start, end, ids, prompt, total)
            if end < total or end - start == self.limits.tokens:
                self._close([piece])
            else:
                self.waiting.append(piece)
            start = end
        if len(self.waiting) >= 2 * WAITING:
            self.pack(WAITING)

    @staticmethod
    def _reach(start: int, prompt: int, tokens: int, loss: int) -> int:
        return min(start + tokens, max(start, prompt) + loss)

    @staticmethod
    def _needs(piece: tuple) -> tuple[int, int, int]:
        _, start, end, _, prompt, _ = piece
        return end - start, 1, max(0, end - max(start, prompt))

    def pack(self, leave: int = 0) -> None:
        """Build sequences until at most ``leave`` pieces wait."""
        caps = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        pieces = self.waiting
        needs = np.array([self._needs(p) for p in pieces], float).reshape(-1, 3)
        free = np.ones(len(pieces), bool)
        count = len(pieces)
        while count > leave:
            left, chosen = caps.copy(), []
            while True:
                fits = free & (needs <= left).all(axis=1)
                if not fits.any():
                    break
                i = int(np.argmax(np.where(fits, needs @ (left / caps**2), -1)))
                chosen.append(pieces[i])
                left -= needs[i]
                free[i] = False
                count -= 1
            if left[0] > self.limits.padding and left[1] >= 1 and left[2] >= 1 and free.any():
                i = int(np.argmax(np.where(free, needs[:, 0], -1)))
                doc_id, start, end, ids, prompt, total = pieces[i]
                cut = min(end - 1, self._reach(start, prompt, int(left[0]), int(left[2])))
                chosen.append((doc_id, start, cut, ids, prompt, total))
                pieces[i] = (doc_id, cut, end, ids, prompt, total)
                needs[i] = self._needs(pieces[i])
            self._close(chosen)
        self.waiting = [p for p, f in zip(pieces, free) if f]

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            doc_id, start, end, ids, _, total = piece
            self.done.append((doc_id, start, ids[4 * start:4 * end], self._needs(piece)[2], total, self.sequence, offset))
            offset += end - start
        self.sequence += 1

    def take(self) -> pa.RecordBatch:
        columns, self.done = list(zip(*self.done)) or [()] * 7, []
        kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
        names = ["doc_id", "start", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def packed_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None, limits: Limits = Limits(), id_col: str = "doc_id",
    text_col: str = "text", prompt_col: str | None = None,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``ids`` (little-endian 32-bit), ``loss_tokens``, ``doc_tokens``, ``sequence_id``, ``offset``.

    Each text ends with token 0.  A text longer than a sequence is cut, and so
    is one waiting piece where a sequence would else need padding.  With
    ``prompt_col``, that text comes first and bears no loss.  Null texts count
    as empty and still give their end token.  Each task packs the rows it
    reads, with about two thousand pieces waiting, so nothing is shuffled and
    no group or text size needs more memory; only a task's last sequences may
    stay short.  ``tokenizer_dir`` defaults to the environment variable
    TOKENIZER_DIR of the Python workers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        tokenizer = kept_in_worker(f"text-ids {folder}", lambda: TextIds(folder))
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        end = np.array([END_ID], "<u4").tobytes()
        for part in slices(batches):
            for doc_id, text, prompt in zip(*(c.to_pylist() for c in part.columns)):
                before = tokenizer.of(prompt) if prompt else b""
                packer.add(doc_id, before + tokenizer.of(text or "") + end, len(before) // 4)
                if len(packer.done) >= OUT_ROWS:
                    yield packer.take()
        packer.pack()
        yield packer.take()

    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), prompt.alias("prompt")).mapInArrow(run, SCHEMA)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: where each piece lies, and a checksum of its ids."""
    pieces = packed_sequences(corpus_table(spark, root, "documents"))
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
