"""Token counts of all prefixes equal what the tokenizer gives for each prefix alone."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakewarden.llm import token_counts

ODD_TEXTS = [
    "", " ", "a  b", " a b ", "a\n b\n\n  c", "it's they're we'll 'll 'red '!x 12 o'clock", "é ü 中文 🎉 x 한국어", "a<|endoftext|>b c",
    "x<|endoftext|> y <|endoftext|>", "tab\t x", "x" * 300, " " * 70 + "b", "=" * 90, "\n\n\n\nabc\r\n d", "a\x1cb \x1d c\x85d\xa0 e　f",
    "don''t 's''s", "éα é ​", "١٢٣ ½ ²"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def test_every_prefix_has_its_exact_count(tokenizer_file):
    plain, ours = Tokenizer.from_file(tokenizer_file), token_counts.PrefixCounts(tokenizer_file)
    rng = random.Random(1)
    parts = [*"ab's re'v l\n\t  !?.é中🎉0123<|>", "<|endoftext|>", "'re", "the "]
    for text in ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]:
        want = [len(plain.encode(text[:n + 1], add_special_tokens=False).ids) for n in range(len(text))]
        assert np.cumsum(np.frombuffer(ours.of(text), np.int8), dtype=int).tolist() == want, text


def test_budgets_are_answered_from_the_counts(spark, tokenizer_file):
    plain = Tokenizer.from_file(tokenizer_file)
    size = lambda text: len(plain.encode(text, add_special_tokens=False).ids)
    texts = [*ODD_TEXTS, None, "one two three " * 50, "one two three " * 50]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id bigint, text string, steps string")
    counts = token_counts.prefix_token_counts(docs)
    rows = counts.select(
        "doc_id", "n_bytes", "n_tokens", token_counts.longest_prefix(F.col("steps"), 7).alias("cut"),
        token_counts.tokens_before(F.col("steps"), 5).alias("start")).where("doc_id is not null").collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens, r.start) == (len(text.encode()), size(text), size(text[:5]))
        assert r.cut == max((n for n in range(len(text) + 1) if size(text[:n]) <= 7), default=0)
    assert token_counts.prefix_token_counts(docs.where("false")).count() == 0
