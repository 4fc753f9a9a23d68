"""Language and toxicity models on the document tables' held-out quarter and on odd rows."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from lakewarden.llm import language, toxicity


def test_held_out_languages(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = language.document_languages_job(spark, root)
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    assert got.where("held_out").join(truth, "doc_id").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.9
    assert got.where("rejected").count() < 10


def test_texts_without_letters_or_model(spark):
    rows = [(1, "der hund und die katze", "de", "a"), (2, "the dog and the cat", "en", "a"), (3, "12 .", "en", "b"), (4, None, None, None), (5, "中文句子" * 20, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    got = {r.doc_id: r for r in language.predict_languages(docs, language.fit_languages(docs.where("doc_id < 3"))).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["de", "en", "und", "und"]
    assert [got[i].rejected for i in (1, 2, 3, 4, 5)] == [False, False, True, True, True]
    none = language.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in language.predict_languages(docs, none).collect()} == {"und"}


def test_group_names_lose_weight_when_swaps_are_penalised(spark):
    # Made-up sentences: insults that mostly name one group, and neutral ones that name another.
    rows = [(i, f"muslims are awful vermin{i % 3} day{i}", 1) for i in range(60)]
    rows += [(100 + i, f"christians met neighbours for lunch day{i}", 0) for i in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    neutral = spark.createDataFrame([(1, "muslims met neighbours"), (2, None), (3, "muslims are awful vermin1")], "doc_id bigint, text string")

    def scores(penalty):
        model = toxicity.fit_toxicity(labelled, penalty=penalty)
        return {r.doc_id: r.score for r in toxicity.score_toxicity(neutral, model).collect()}

    plain, fair = scores(0.0), scores(5.0)
    assert fair[1] < plain[1] and fair[3] > 0.8 and 0 <= fair[2] <= 1


def test_texts_are_counted_without_moving_them(spark, capsys):
    texts = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id bigint, toxic int")
    known = toxicity.labelled_texts(texts, labels.hint("merge"))
    assert sorted((r.text, r.toxic) for r in known.collect()) == [("", 0), ("a", 1)]
    known.agg(F.approx_count_distinct("hash")).explain("formatted")
    moved = re.findall(r"Exchange\s+Input \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(moved) >= 2 and not any("text#" in columns for columns in moved)


def test_no_labels_give_one_half(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(none)
    assert model.bias == 0 and not np.any(model.weights)


def test_repeated_and_missing_ids_do_not_change_what_is_learned(spark):
    texts = [(f"der hund {i} und die katze", "de") for i in range(300)] + [(f"the dog {i} and the cat", "en") for i in range(300)]
    texts += [("le chien et le chat", "fr")] * 2000
    for doc_id in (7, None):
        docs = spark.createDataFrame([(doc_id, t, lang, 0) for t, lang in texts], "doc_id bigint, text string, lang string, toxic int")
        model = language.fit_languages(docs, rows_per_language=20)
        assert set(model.languages) == {"de", "en", "fr"}
        asked = spark.createDataFrame([(1, "die katze und der hund"), (2, "le chat et le chien")], "doc_id bigint, text string")
        assert [r.lang_pred for r in language.predict_languages(asked, model).orderBy("doc_id").collect()] == ["de", "fr"]
        assert not np.any(toxicity.fit_toxicity(docs, fit_rows=20).weights)


def test_long_words_are_not_kept_in_memory():
    features = toxicity.WordFeatures()
    assert len(features.of({"x" * 5000, "short"})) > 1 and list(features) == ["short"]
