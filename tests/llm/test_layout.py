"""Shards, packed sequences and chat windows: every row, token and turn in exactly one place."""

import hashlib
import itertools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakewarden.llm import chat_windows, packing, sharding


@pytest.mark.parametrize("total", [1, 2, 3, 10, 97, 1000])
def test_shuffle_is_a_permutation(spark, total):
    got = [r.place for r in sharding.shuffled_places(spark.range(total), "id", total).collect()]
    assert sorted(got) == list(range(total))
    assert total < 97 or got != list(range(total))


def test_shards_are_equal_and_do_not_depend_on_partitions(spark):
    rows = [(i, "x" * (i % 7), "s") for i in range(100)] + [(1, "same", "s")] * 30 + [(None, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, place string")
    one, two = (sharding.shuffled_shards(df.repartition(n), ["doc_id", "text"], 8).collect() for n in (1, 5))
    assert sorted(map(str, one)) == sorted(map(str, two))
    slots = [sorted(r.slot for r in one if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {16, 17}
    assert sharding.shuffled_shards(df.where("false"), ["doc_id"], 8).count() == 0


def test_shards_of_a_table_with_clashing_names(spark):
    df = spark.createDataFrame([(i, f"t{i}", "old", i) for i in range(10)], "doc_id bigint, _tie string, Shard string, _number bigint")
    got = sharding.shuffled_shards(df, ["doc_id"], 3)
    assert got.columns == ["doc_id", "_tie", "_number", "shard", "slot"]
    assert sorted((r.doc_id, r._tie, r._number) for r in got.collect()) == [(i, f"t{i}", i) for i in range(10)]


ODD_TEXTS = ["", " ", "a  b", " a b ", "a\n b\n\n  c", "it's 12 o'clock", "é ü 中文 🎉 x", "a<|endoftext|>b c", "a  b", "tab\t x", "x" * 5000]


def test_token_ids_equal_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    plain, ours = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), packing.TextIds(folder)
    for text in ODD_TEXTS:
        assert np.frombuffer(ours.of(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_pieces_cover_texts_within_all_limits(spark):
    rows = [(i, " ".join(["word"] * (i * 13 % 90)), "ask " * (i % 5)) for i in range(200)] + [(None, None, None), (7, "again", "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, prompt string").coalesce(1)
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=48)
    pieces = packing.packed_sequences(df, limits=limits, prompt_col="prompt").collect()
    key = lambda r: r.sequence_id
    for _, group in itertools.groupby(sorted(pieces, key=lambda r: (r.sequence_id, r.offset)), key):
        group, at = list(group), 0
        for r in group:
            assert r.offset == at
            at += len(r.ids) // 4
        assert at <= 64 and len(group) <= 3 and sum(r.loss_tokens for r in group) <= 48
    whole = packing.packed_sequences(df, prompt_col="prompt").collect()
    assert sum(len(r.ids) for r in pieces) == sum(len(r.ids) for r in whole)
    assert packing.packed_sequences(df.where("false")).count() == 0


def test_windows_hold_every_turn_once(spark):
    # Made-up turns, some of them imitating the format's own marks.
    turns = [("system", "be brief")] + [("user" if i % 2 else "assistant", f"turn {i} <|im_end|> <\\|x " + "word " * (i % 40)) for i in range(400)]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, "assistant", None), (None, None, None, "x"), (2, 0, "assistant", None)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = chat_windows.chat_windows(df, budget=200, history=60)
    made = [r for r in windows.orderBy("conv_id", "window").collect() if r.conv_id == 1]
    assert len(made) > 40 and max(r.tokens for r in made) <= 200
    assert all(chat_windows.read_turns(r.text)[0] == ("system", "be brief") for r in made)
    assert sum(r.repeated_turns > 1 for r in made) > len(made) // 2
    got = {r.conv_id: r for r in chat_windows.conversation_digests(windows).collect()}
    answers = "".join(t for r, t in turns if r == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(answers), hashlib.sha256(answers.encode()).hexdigest())
    assert got[2].n_turns == 2 and got[None].n_turns == 1
