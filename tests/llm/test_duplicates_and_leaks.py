"""Near copies, components and benchmark copies against brute force on small made-up texts."""

import random

import numpy as np
import pytest

from lakewarden.llm import decontamination, simhash
from lakewarden.llm.components import connected_components

DOCS = "doc_id bigint, text string, component_id string"


def roots(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (100, 101)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint"), "x", "y").collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}}


def test_links_equal_all_pairs_within_two_bits(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(15)]
    values = sorted({b ^ sum(1 << rng.randrange(63) for _ in range(rng.randrange(5))) for b in base for _ in range(12)})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    got = {r.node: r.root for r in connected_components(links, "fingerprint", "other").collect()}
    want = roots(values, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {v: got.get(v, v) for v in values} == want


def test_fingerprint_cases():
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One  TWO\tthree four") == simhash.fingerprint(b"one two three four")
    alone = simhash.fingerprint(b"one two")
    assert alone == int(np.array(simhash.xxhash.xxh64_intdigest(b"one two", 42), np.uint64).astype(np.int64))


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text, "y"), (3, text, "y"), (9, "other words here", "z"), (None, None, None), (8, "", None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if r.text) == [(False, 3), (False, 9)]
    assert kept.count() == 3  # wordless texts form one group
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_a_missing_id_does_not_name_its_group(spark):
    rows = [(None, "some words here", "x"), (4, "some words here", "y"), (2, "some words here", "z"), (None, "quite another text", "x")]
    groups = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 2), (2, 2), (4, 2)]


def plain_alignment(item, passage):
    h = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (2 if a == b else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
    return h.max() / (2 * len(item))


def test_alignment_equals_the_plain_table():
    rng = np.random.default_rng(2)
    for _ in range(30):
        item, passage = rng.integers(1, 5, rng.integers(1, 15)), rng.integers(0, 5, rng.integers(1, 30))
        assert decontamination.local_alignment(item, passage) == pytest.approx(plain_alignment(item, passage))


def test_edited_copies_are_found_and_clean_texts_left(spark):
    item = [f"b{i}" for i in range(30)]
    edited = item[:6] + ["new"] + item[7:15] + item[17:]
    filler = [f"c{i}" for i in range(200)]
    texts = [" ".join(filler[:90] + item + filler[90:]), " ".join(filler + edited).upper(), " ".join(filler + item[:8]), None, "", " ".join(filler)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([(1, ", ".join(item)), (2, None), (3, "too short"), (1, ", ".join(item))], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert set(found) == {(0, 1), (1, 1)} and found[0, 1] == 1 and 0.6 < found[1, 1] < 1
    assert sorted(r.doc_id for r in decontamination.without_benchmark_copies(docs, bench).collect()) == [2, 3, 4, 5]
    assert decontamination.benchmark_matches(docs, bench.where("false")).count() == 0


def found_copies(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(docs, bench).collect()}


def test_a_copy_after_a_stray_phrase_of_its_item_is_found(spark):
    item, filler = [f"b{i}" for i in range(40)], [f"c{i}" for i in range(100)]
    texts = [" ".join(item[:3] + filler[:gap] + item + filler[gap:]) for gap in (30, 54, 70)]
    assert found_copies(spark, texts, [" ".join(item)]) == {(0, 0): 1, (1, 0): 1, (2, 0): 1}


def test_evenly_edited_copies_are_found(spark):
    item, filler = [f"b{i}" for i in range(30)], " ".join(f"c{i}" for i in range(50))
    replaced = [f"x{i}" if i % 6 == 5 else w for i, w in enumerate(item)]
    widened = [part for i, w in enumerate(item) for part in ([w, f"x{i}"] if i % 2 else [w])]
    texts = [" ".join([filler, *words, filler]) for words in (replaced, widened, item)]
    found = found_copies(spark, texts, [" ".join(item)])
    assert found == {(0, 0): pytest.approx(46 / 60), (1, 0): pytest.approx(46 / 60), (2, 0): 1}


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏"
    texts = ["so Alpha, beta it is", "alpha or beta", "gamma", f"前言如下{chinese[:9]}又{chinese[10:]}。完", "云腾致雨露结为霜"]
    found = found_copies(spark, texts, ["alpha beta", "gamma", chinese])
    assert found == {(0, 0): 1, (2, 1): 1, (3, 2): pytest.approx(45 / 48)}
