"""Personal-data categories of columns, learned from columns that people have labelled.

Names alone mislead (``dob_verified_on`` is a plain date, ``attr_41`` may hold
account numbers), so a column is described by its name and by the shapes of its
values, and a multinomial regression weighs both.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden import SAMPLE_KEY
from lakewarden.functions.pii_rules import value_category
from lakewarden.functions.text import trim_ws
from lakewarden.operators.pii import csv_cells
from lakewarden.operators.profiling import profile_columns, profiled_samples
from lakewarden.sources.tables import read_table

FEATURES = 1 << 14
NAME_GRAM = 4
PASSES = 60
RIDGE = 0.0001


def value_shape(value: Column) -> Column:
    """A value with every digit as 9 and every run of letters as one ``a``: ``Z-141-13`` becomes ``a-999-99``."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")


def column_tokens(name: Column, values: Column) -> Column:
    """What the classifier sees of a column: words and letter runs of its name, shapes and categories of its values."""
    plain = F.lower(trim_ws(F.coalesce(name, F.lit(""))))
    words = F.filter(F.split(plain, r"[^\p{L}]+"), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.length(plain) - NAME_GRAM + 1, F.lit(1)))
    grams = F.transform(starts, lambda i: F.substr(plain, i, F.lit(NAME_GRAM)))
    filled = F.filter(F.transform(values, trim_ws), lambda v: v.isNotNull() & (v != ""))
    marked = lambda mark, parts: F.transform(parts, lambda p: F.concat(F.lit(mark), p))
    return F.array_distinct(F.concat(
        marked("word:", words), marked("gram:", grams), marked("shape:", F.transform(filled, value_shape)),
        marked("kind:", F.transform(filled, lambda v: F.coalesce(value_category(v), F.lit("none"))))))


def fit_column_classifier(labelled: DataFrame) -> PipelineModel:
    """Learn from ``column_name``, ``sample_values`` and ``categories``; every set of categories is one class.

    Each column is also learned by its name alone and by its values alone, since
    some formats give no values and some names say nothing.
    """
    none = F.array().cast("array<string>")
    values = F.coalesce("sample_values", none)
    views = F.array(
        column_tokens(F.col("column_name"), values), column_tokens(F.col("column_name"), none), column_tokens(F.lit(""), values))
    rows = labelled.where("categories is not null").select(
        F.explode(views).alias("tokens"), F.array_join(F.array_sort(F.array_distinct("categories")), ",").alias("label_text"))
    classes = StringIndexer(inputCol="label_text", outputCol="label").fit(rows)
    steps = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(family="multinomial", maxIter=PASSES, regParam=RIDGE, standardization=False),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=classes.labels),
    ]
    return Pipeline(stages=steps).fit(classes.transform(rows))


def classified_columns(columns: DataFrame, model: PipelineModel) -> DataFrame:
    """``columns`` (with ``name`` and ``values``) plus ``predicted_types`` (sorted, may be empty) and ``confidence``.

    A category is predicted if the classes that contain it are likelier than
    not; ``confidence`` is the probability of the least certain yes or no.
    """
    classes = [label.split(",") if label else [] for label in model.stages[-1].getLabels()]
    share = F.col("_share")
    likely = [
        F.struct(F.lit(category).alias("category"), sum(share[i] for i, c in enumerate(classes) if category in c).alias("p"))
        for category in sorted({c for found in classes for c in found})
    ]
    scored = model.transform(columns.withColumn("tokens", column_tokens(F.col("name"), F.col("values"))))
    judged = scored.select(*columns.columns, vector_to_array("probability").alias("_share"))
    judged = judged.withColumn("_likely", F.array(*likely).cast("array<struct<category:string,p:double>>"))
    certain = F.array_min(F.transform("_likely", lambda c: F.greatest(c["p"], 1 - c["p"])))
    return judged.select(
        *columns.columns, F.transform(F.filter("_likely", lambda c: c["p"] >= 0.5), lambda c: c["category"]).alias("predicted_types"),
        F.coalesce(certain, F.lit(1.0)).alias("confidence"))


def pii_column_classifier(samples: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every column of every sample that is judged to hold personal data.

    CSV columns are judged by name and values; JSON and Parquet samples hold
    no separate cells, so only names count there.
    """
    documents = profile_columns(profiled_samples(samples), ("json", "parquet"))
    names = documents.select(*SAMPLE_KEY, "ordinal", "name", F.array().cast("array<string>").alias("values"))
    found = classified_columns(csv_cells(samples).unionByName(names), fit_column_classifier(labelled))
    # A plain filter would be moved below the prediction and repeat it several times for each column.
    judged = F.array(F.struct("predicted_types", "confidence"))
    return found.select(*SAMPLE_KEY, "ordinal", "name", F.inline(F.filter(judged, lambda c: F.size(c["predicted_types"]) > 0)))


def pii_column_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    return pii_column_classifier(read_table(spark, root, "file_samples"), read_table(spark, root, "column_labels"))
