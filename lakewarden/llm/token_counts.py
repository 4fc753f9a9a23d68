"""Exact token counts of every prefix of a text, from one pass over it.

The last token of each prefix follows from shorter prefixes: it is the one
token that ends there and stands after the last token of what is left before
it.  So one table per text answers where to cut for a token budget, or how many
tokens a part at the start takes, without tokenizing again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.frames import corpus_table, kept_in_worker, slices

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
KNOWN_PARTS = 600_000
KNOWN_PREFIXES = 500_000
KNOWN_PAIRS = 500_000
LONGEST_KNOWN = 40

# White space as the tokenizer sees it.  No token reaches from a word into the white space after it.
_SPACE = "\t-\r \x85\xa0  -     　"
_LEADING_SPACE = re.compile(f"[{_SPACE}]*")
# Latin words, whose tokens never depend on what stands around them, are parts of their own.
_LATIN = " ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++(?![^\x00-\x7f])"
_PARTS = re.compile(f"{_LATIN}|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORD = re.compile(_LATIN)

SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, steps binary"


def _byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in the tokenizer's file: itself if it can be printed, else one from U+0100 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printed)
    return {b: chr(b) for b in printed} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class PrefixCounts(dict):
    """How the token count changes with each character, for parts of texts (white space and the word after it).

    Values are signed bytes.  A token has at most 128 bytes, so a count never
    changes by more.  Reads byte-level BPE files of the ``tokenizers`` library.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self.vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.alphabet = _byte_alphabet()
        self.longest: dict[str, int] = defaultdict(int)
        for token in self.vocabulary:
            self.longest[token[-1]] = max(self.longest[token[-1]], len(token))
        self.older: dict[str, bytes] = {}
        # Caches of plain strings and bytes, which Python's garbage collector doesn't have to visit.
        self.neighbours: dict[str, bool] = {}
        self.known: dict[str, bytes] = {"": b"\0"}  # prefix: sizes of the last tokens of all its prefixes

    def _stand_together(self, pair: str, before: str, token: str) -> bool:
        """Does the tokenizer leave these two tokens as they are when one follows the other?"""
        if len(self.neighbours) >= KNOWN_PAIRS:
            self.neighbours.clear()
        found = [t.value for t in self.model.tokenize(before + token)]
        self.neighbours[pair] = together = found == ([before, token] if before else [token])
        return together

    def _last_size(self, piece: str, end: int, sizes: bytearray) -> int:
        """The size of the last token of ``piece[:end]``, given that of every shorter prefix. Only one token fits."""
        vocabulary, neighbours = self.vocabulary, self.neighbours
        for start in range(max(0, end - self.longest[piece[end - 1]]), end):
            token = piece[start:end]
            if token in vocabulary:
                before = piece[start - sizes[start]:start]
                pair = before + " " + token
                together = neighbours.get(pair)
                if together or together is None and self._stand_together(pair, before, token):
                    return end - start
        raise ValueError("the tokenizer's vocabulary lacks single bytes")

    def _piece(self, text: str) -> list[int]:
        """Token counts after each character of a piece that is tokenized by itself.

        Short pieces that begin alike share the work on their beginning.
        """
        piece = text.encode().decode("latin-1").translate(self.alphabet)
        end, short = len(piece), len(piece) <= LONGEST_KNOWN
        if short:
            while piece[:end] not in self.known:
                end -= 1
        else:
            end = 0
        sizes = bytearray(self.known[piece[:end]])
        for end in range(end + 1, len(piece) + 1):
            sizes.append(self._last_size(piece, end, sizes))
            if short:
                self.known[piece[:end]] = bytes(sizes)
        if len(self.known) >= KNOWN_PREFIXES:
            self.known = {"": b"\0"}
        counts = [0]
        for end in range(1, len(sizes)):
            counts.append(counts[end - sizes[end]] + 1)
        if len(piece) == len(text):
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode()) for c in text)]

    def _plain(self, part: str) -> list[int]:
        """Token counts after each character of a part without special tokens."""
        pieces = [part[start:end] for _, (start, end) in self.split(part)]
        counts: list[int] = []
        for text in pieces:
            before, found = counts[-1] if counts else 0, self._piece(text)
            if len(text) == 3 and text[0] == "'" and text[1:].isalpha():
                found[1] = found[0] + 1  # 're, 've and 'll are pieces, their beginnings aren't
            counts += [before + n for n in found] if before else found
        space = _LEADING_SPACE.match(part).end()
        if space:  # a text that ends within white space has all of it in one piece
            counts[:space] = self._piece(part[:space])
        return counts

    def _counts(self, part: str) -> list[int]:
        found = [(part.find(s), s) for s in self.special if s in part]
        if not found:
            return self._plain(part)
        at, special = min(found)
        end = at + len(special)
        counts = self._plain(part[:end])
        counts[-1] = (counts[at - 1] if at else 0) + 1
        return counts + [counts[-1] + n for n in (self._counts(part[end:]) if end < len(part) else [])]

    def __missing__(self, part: str) -> bytes:
        steps = self.older.get(part)
        if steps is None:
            counts = self._piece(part) if _WORD.fullmatch(part) else self._counts(part)
            steps = array("b", map(sub, counts, [0, *counts])).tobytes()
        if len(part) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_PARTS // 2:
                self.older = dict(self)
                self.clear()
            self[part] = steps
        return steps

    def of(self, text: str | None) -> bytes:
        """The changes of the token count at each character of a text."""
        return b"".join(map(self.__getitem__, _PARTS.findall(text or "")))


def prefix_token_counts(
    docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``steps`` for each row of ``docs``.

    ``steps`` has one signed byte for each character: how much the token count of
    the text up to and with it differs from the count before it.  Their sum up to
    any character is the exact count of that prefix, as the tokenizer gives it
    for the prefix alone (special tokens inside texts count as one).  Null
    texts count as empty.  ``tokenizer_file`` defaults to the 50k byte-level
    vocabulary in the folder that TOKENIZER_DIR names on the workers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        known = kept_in_worker(f"prefix-counts {path}", lambda: PrefixCounts(path))
        for part in slices(batches):
            steps = [known.of(text) for text in part.column(2).to_pylist()]
            tokens = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(tokens, pa.int64()), pa.array(steps, pa.binary())],
                ["doc_id", "n_bytes", "n_tokens", "steps"])

    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
        text.alias("text"))
    return rows.mapInArrow(run, SCHEMA)


def tokens_before(steps: Column, characters: int) -> Column:
    """Tokens of the first ``characters`` characters of a text, from its ``steps``."""

    @F.pandas_udf("bigint")
    def count(values: pd.Series) -> pd.Series:
        return values.map(lambda s: int(np.frombuffer(s, np.int8)[:characters].sum(dtype=np.int64)))

    return count(steps)


def longest_prefix(steps: Column, budget: int) -> Column:
    """Characters of the longest prefix of a text that takes at most ``budget`` tokens, from its ``steps``."""

    @F.pandas_udf("bigint")
    def cut(values: pd.Series) -> pd.Series:
        def one(s: bytes) -> int:
            fits = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= budget)
            return int(fits[-1]) + 1 if len(fits) else 0

        return values.map(one)

    return cut(steps)


def document_token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    counts = prefix_token_counts(corpus_table(spark, root, "documents"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
