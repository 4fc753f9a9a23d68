"""Ranked search finds what scoring every document finds."""

import math
import random
import re
from collections import Counter

from lakewarden.llm import ranked_search
from lakewarden.llm.frames import kept_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top=10):
    texts = [(i, Counter(plain_words(t))) for i, t in docs]
    texts = [(i, c) for i, c in texts if c]
    count, words = len(texts), sum(sum(c.values()) for _, c in texts)
    held = Counter(w for _, c in texts for w in c)
    rows = []
    for item, text in set(items):
        scores, asked = [], plain_words(text)
        for doc, counts in texts:
            norm = 25 + 75 * sum(counts.values()) * count // words
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * held[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * norm))
                for w in asked)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 50)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["École", "ÉCOLE", "中文", "it's", "A_B"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 400])))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(2000, ""), (2001, None), (2002, "?! --"), (2003, "w7 " * 5000)]
    items = [(i, " ".join(rng.choices(words, weights, k=12))) for i in range(25)] + [(90, docs[5][1]), (91, None), (92, "nowhere"), (90, docs[5][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    index = kept_table(ranked_search.signature_index(table), "signatures")
    got = sorted(tuple(r) for r in ranked_search.ranked_documents(index, asked).collect())
    assert got == plain_ranking(docs, [i for i in items if i[1]])
    assert ranked_search.ranked_documents(index.where("false"), asked).count() == 0
    assert ranked_search.ranked_documents(index, asked.where("false")).count() == 0
