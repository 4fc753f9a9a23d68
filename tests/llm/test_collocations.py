"""Collocations equal a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakewarden.llm import collocations as c


def plain_collocations(docs, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, found in counts.items():
        often = {p: f for p, f in found.items() if len(p) > 1 and f >= least}
        covered = {p[i:i + k] for p, f in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f >= often[p[i:i + k]]}
        scored = []
        for p, a in often.items():
            cuts = [(1000 * a * sizes[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_pairs_are_counted_once_whatever_the_tile():
    rng = np.random.default_rng(1)
    first, second = (np.minimum(rng.geometric(0.05, 5000) - 1, 99) for _ in range(2))
    for tile in (8, 32, 1024):
        a, b, n, place = c.pair_counts(first, second, tile)
        assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(first.tolist(), second.tolist()))
        assert (a[place] == first).all() and (b[place] == second).all()


def test_numbers_of_words_are_kept_in_few_bytes(spark):
    for numbers in (np.zeros(0, np.int32), np.array([0, 1, 255, 256, 70_000, 2**31 - 1], np.int32)):
        assert c.unpacked(pa.py_buffer(c.packed(numbers))).tolist() == numbers.tolist()
    rng = random.Random(3)
    text = " ".join(f"w{int(rng.paretovariate(0.8)) % 5000}" for _ in range(20_000))
    chunks = c.word_chunks(spark.createDataFrame([("en", text)], "lang string, text string"), F.col("lang"), F.col("text"))
    assert chunks.agg(F.sum(F.length("numbers"))).first()[0] < 2 * 20_000


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(c, "CHUNK_WORDS", 3000)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Ünter", "中文", "it's"]
    phrases = ["New York City", "in the middle of it", "a b a b a b", "of the"]
    def text():
        parts = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t "]) for _ in range(60)]
        return " ".join(parts)
    docs = [(rng.choice(["en", "en", "de", None]), text()) for _ in range(400)] + [("en", None), ("fr", ""), ("de", " ... "), (None, "x " * 300)]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "lang string, text string, rank string").repartition(3)
    got = sorted(tuple(r) for r in c.collocations(table, min_count=12, top=50).collect())
    want = plain_collocations(docs, 12, 50)
    assert len(want) > 100 and got == want
    assert c.collocations(table.where("false")).count() == 0


def test_phrase_counts_move_in_few_bytes():
    rng = np.random.default_rng(7)
    for length in (2, 3, 5):
        phrases = np.minimum(rng.zipf(1.3, (100_000, length)), 60_000).astype(np.int32)
        phrases, counts = c.summed(phrases, np.ones(len(phrases), np.int64))
        assert counts.sum() == 100_000
        parts = dict(c.grouped_phrases(phrases, counts, 7))
        assert sum(map(len, parts.values())) < 2 * length * len(phrases)
        back = [c.ungrouped_phrases(pa.py_buffer(data), group, 7, length) for group, data in parts.items()]
        assert max(len(n) for _, n in back) < 2 * len(phrases) / 7
        found, n = c.summed(*map(np.concatenate, zip(*back)))
        assert (found == phrases).all() and (n == counts).all()


def test_phrases_are_counted_across_tasks_and_groups(spark, monkeypatch):
    for name, size in (("CHUNK_WORDS", 200), ("PHRASES_AT_ONCE", 50), ("GROUP_WORDS", 500)):
        monkeypatch.setattr(c, name, size)
    rng = random.Random(11)
    docs = [(rng.choice(["en", "de"]), " ".join(rng.choice("abcdefgh") for _ in range(50))) for _ in range(120)]
    table = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    assert sorted(map(tuple, c.collocations(table, min_count=5, top=300).collect())) == plain_collocations(docs, 5, 300)
