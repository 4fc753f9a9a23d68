"""Columns are judged by name and values, as learned from labelled columns."""

import re

import pytest
from pyspark.sql import functions as F

from jobs import table
from lakewarden.operators import column_classifier
from lakewarden.operators.column_classifier import classified_columns, fit_column_classifier, pii_column_classifier
from lakewarden.sources.tables import read_table
from test_catalog import sample


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return read_table(spark, sf001, "column_labels")


def test_held_out_columns(labelled):
    held_out = F.pmod(F.xxhash64("label_id"), F.lit(4)) == 0
    asked = labelled.where(held_out).select(
        F.col("column_name").alias("name"), F.col("sample_values").alias("values"), F.array_sort("categories").alias("wanted"))
    found = classified_columns(asked, fit_column_classifier(labelled.where(~held_out)))
    right = found.agg(F.avg((F.col("wanted") == F.col("predicted_types")).cast("int"))).first()[0]
    assert right >= 0.9


def test_names_and_values_count(spark, labelled):
    # Made-up mail addresses.
    files = [sample("a.csv", b"note,total,mail_sent_on\na@example.com,1,2024-01-04\nc@example.org,2,2024-01-05\n"),
             sample("b.json", b'{"phone": "x", "n": 1}'), sample("empty.csv", b"")]
    got = {(r["full_path"], r["name"]): r["predicted_types"]
           for r in pii_column_classifier(table(spark, "file_samples", files), labelled).collect()}
    assert got == {("a.csv", "note"): ["Email"], ("b.json", "phone"): ["PhoneNumber"]}


def test_columns_are_not_judged_again_to_filter_them(spark, labelled, capsys):
    pii_column_classifier(table(spark, "file_samples", [sample("a.csv", b"note\n1\n")]), labelled.limit(200)).explain()
    plan = capsys.readouterr().out
    assert "UDF(" in plan and not re.search(r"Filter [^\n]*UDF\(", plan)


def test_odd_columns(spark, labelled):
    rows = spark.createDataFrame([(None, [None, ""]), ("", []), ("x" * 5000, ["7" * 5000])], "name string, values array<string>")
    assert classified_columns(rows, fit_column_classifier(labelled)).count() == 3


def test_all_partitions_share_the_learning(labelled, monkeypatch):
    parts = []

    class Watched(column_classifier.Pipeline):
        def fit(self, rows):
            parts.append(rows.rdd.getNumPartitions())
            return super().fit(rows)

    monkeypatch.setattr(column_classifier, "Pipeline", Watched)
    fit_column_classifier(labelled.limit(200).repartition(4))
    assert parts == [4]
