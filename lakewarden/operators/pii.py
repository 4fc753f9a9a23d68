"""Personal-data tagging of columns and texts, file classification, leak checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden import FILE_KEY, SAMPLE_KEY
from lakewarden.functions.csvtext import bind, split_fields, text_lines
from lakewarden.functions.entities import entity_udf
from lakewarden.functions.jsondoc import json_ok
from lakewarden.functions.pii_rules import NAME_RULES, classification, name_pii_types, value_category
from lakewarden.functions.text import trim_ws
from lakewarden.operators.profiling import chosen_samples, profile_columns, profiled_samples
from lakewarden.operators.targets import infer_env_type
from lakewarden.sources.tables import read_table

# What a personal-data detector found for columns of these names; replaces the name rules for them.
DETECTOR_FINDINGS = {
    "account_number": ["BankAccount"], "first_name": ["Person"], "middle_name": ["Person"], "last_name": ["Person"],
    "ip_address": ["IPAddress"],
}


def tag_columns(profiles: DataFrame) -> DataFrame:
    """Add ``pii_types`` and ``pii_detected`` to every element of ``columns``."""
    def tag(c):
        return bind(name_pii_types(c["name"]), lambda t: c.withField("pii_types", t).withField("pii_detected", F.size(t) > 0))

    return profiles.withColumn("columns", F.transform("columns", tag))


def pii_column_tags(profiles: DataFrame) -> DataFrame:
    """One row per profiled column with its personal-data types by name rules."""
    cols = profile_columns(profiles).select(*SAMPLE_KEY, "ordinal", "name")
    typed = cols.select(*SAMPLE_KEY, "ordinal", "name", name_pii_types(F.col("name")).alias("pii_types"))
    return typed.withColumn("pii_detected", F.size("pii_types") > 0)


def pii_summary(profiles: DataFrame) -> DataFrame:
    """Per sample: column count, flagged column count, types and flagged names."""
    d = tag_columns(profiles).select(*SAMPLE_KEY, "columns", F.filter("columns", lambda c: c["pii_detected"]).alias("_flagged"))
    return d.select(
        *SAMPLE_KEY,
        F.size("columns").cast("int").alias("num_columns"),
        F.size("_flagged").cast("int").alias("pii_columns"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("_flagged", lambda c: c["pii_types"])))).alias("pii_types"),
        F.transform("_flagged", lambda c: c["name"]).alias("columns_with_pii"),
    )


def classify_files(profiles: DataFrame) -> DataFrame:
    """Confidential, Restricted or Internal for every profiled sample."""
    s = pii_summary(profiles)
    return s.select(*SAMPLE_KEY, classification(F.col("pii_types")).alias("classification"))


def detector_classification(
    profiles: DataFrame, findings: Mapping[str, Sequence[str]] = DETECTOR_FINDINGS,
    rules: Sequence[tuple[str, list[str]]] = (*NAME_RULES, ("DateOfBirth", ["dob"])),
) -> DataFrame:
    """``classify_files`` with detector findings first: name rules apply only to columns without findings.

    ``findings`` gives the types that a detector found for a whole column name
    (trimmed, lower case); ``rules`` are substrings as in ``pii_column_tags``.
    """
    def judged(c):
        name = F.lower(trim_ws(c["name"]))
        found = F.coalesce(
            *[F.when(name == known, F.array(*map(F.lit, types))) for known, types in findings.items() if types],
            F.array().cast("array<string>"))
        by_rule = F.when(F.size(found) == 0, name_pii_types(name, rules)).otherwise(F.array().cast("array<string>"))
        return F.struct(found.alias("found"), by_rule.alias("by_rule"))

    def columns_with(part: str):
        return F.size(F.filter("_judged", lambda j: F.size(j[part]) > 0)).cast("int")

    types = F.array_sort(F.array_distinct(F.flatten(F.transform("_judged", lambda j: F.concat(j["found"], j["by_rule"])))))
    d = profiles.select(*SAMPLE_KEY, F.transform("columns", judged).alias("_judged"))
    return d.select(
        *SAMPLE_KEY, types.alias("pii_types"), columns_with("found").alias("detector_columns"),
        columns_with("by_rule").alias("rule_columns"),
    ).withColumn("classification", classification(F.col("pii_types")))


def pii_text_entities(documents: DataFrame, limit: int = 5120) -> DataFrame:
    """Entities in the first ``limit`` code points of each text, one row per match."""
    d = documents.where(F.col("text").isNotNull()).select("doc_id", entity_udf(limit)(F.col("text")).alias("_e"))
    return d.select("doc_id", F.inline("_e")).select("doc_id", "category", "text", "offset", "length", "confidence")


def pii_entity_counts(documents: DataFrame, limit: int = 5120) -> DataFrame:
    """Entity and document counts per language, source and category."""
    d = documents.where(F.col("text").isNotNull()).select("doc_id", "lang", "source", entity_udf(limit)(F.col("text")).alias("_e"))
    e = d.select("doc_id", "lang", "source", F.explode("_e").alias("_x")).select("doc_id", "lang", "source", F.col("_x.category").alias("category"))
    return e.groupBy("lang", "source", "category").agg(
        F.count(F.lit(1)).alias("entities"), F.count_distinct("doc_id").alias("docs")
    )


def csv_cells(samples: DataFrame) -> DataFrame:
    """Every header column of every CSV sample with the trimmed non-blank values of all data lines."""
    d = chosen_samples(samples).where((F.col("format") == "csv") & F.col("sample").isNotNull() & (F.length("sample") > 0))
    d = d.withColumn("_lines", text_lines(F.col("sample"))).where(F.size("_lines") > 0)
    d = d.select(
        *SAMPLE_KEY,
        split_fields(F.get(F.col("_lines"), 0)).alias("_header"),
        F.transform(F.filter("_lines", lambda _l, i: i > 0), split_fields).alias("_rows"),
    )
    d = d.select(*SAMPLE_KEY, "_rows", F.posexplode("_header").alias("_pos", "_name"))
    ordinal = (F.col("_pos") + 1).cast("int")
    clean = trim_ws(F.col("_name"))
    values = F.filter(F.transform(F.col("_rows"), lambda r: trim_ws(F.try_element_at(r, ordinal))), lambda v: v.isNotNull() & (v != ""))
    return d.select(
        *SAMPLE_KEY, ordinal.alias("ordinal"),
        F.when(clean == "", F.concat(F.lit("column_"), ordinal.cast("string"))).otherwise(clean).alias("name"),
        values.alias("values"),
    )


def join_candidates(samples: DataFrame, min_containment: float = 0.5) -> DataFrame:
    """Pairs of CSV column names that share at least ``min_containment`` of the smaller one's distinct values.

    Values that occur under the same set of names are counted together before
    names are paired, so a frequent value costs no more than a rare one.
    """
    values = csv_cells(samples).select(F.lower("name").alias("name"), F.explode("values").alias("value")).distinct()
    sizes = values.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    alike = values.groupBy("value").agg(F.array_sort(F.collect_set("name")).alias("names"))
    alike = alike.where(F.size("names") > 1).groupBy("names").agg(F.count(F.lit(1)).alias("shared"))
    first = alike.select("names", "shared", F.posexplode("names").alias("place", "name_a"))
    pairs = first.select("shared", "name_a", F.explode(F.slice("names", F.col("place") + 2, F.size("names"))).alias("name_b"))
    pairs = pairs.groupBy("name_a", "name_b").agg(F.sum("shared").alias("shared"))
    d = pairs.join(sizes.toDF("name_a", "values_a"), "name_a").join(sizes.toDF("name_b", "values_b"), "name_b")
    d = d.withColumn("containment", F.col("shared") / F.least("values_a", "values_b"))
    return d.where(F.col("containment") >= min_containment).select("name_a", "name_b", "values_a", "values_b", "shared", "containment")


def pii_value_scan(samples: DataFrame) -> DataFrame:
    """CSV columns whose cell values look like personal data, whatever their names."""
    d = csv_cells(samples).withColumn("_cats", F.transform("values", value_category))
    d = d.select(*SAMPLE_KEY, "ordinal", "name", "values", F.filter("_cats", lambda c: c.isNotNull()).alias("_hits"))
    d = d.select(
        *SAMPLE_KEY, "ordinal", "name",
        F.size("values").cast("bigint").alias("value_count"),
        F.size("_hits").cast("bigint").alias("matches"),
        F.array_sort(F.array_distinct("_hits")).alias("value_types"),
    )
    return d.where(F.col("matches") > 0)


def sensitive_files_by_environment(profiles: DataFrame, listings: DataFrame, configs: DataFrame) -> DataFrame:
    """Files per environment, account and classification, from each file's latest sample."""
    classes = classify_files(profiles)
    latest = classes.groupBy(*FILE_KEY).agg(F.max_by(F.struct("scan_id", "classification"), "scan_id").alias("_c"))
    latest = latest.select(*FILE_KEY, F.col("_c.scan_id").alias("scan_id"), F.col("_c.classification").alias("classification"))
    env = infer_env_type(listings, configs)
    d = latest.join(env, SAMPLE_KEY)
    return d.groupBy("env_type", "account", "classification").agg(F.count(F.lit(1)).alias("files"))


def pii_sample_leaks(catalog: DataFrame) -> DataFrame:
    """Catalog rows that store sample values of columns whose names are personal data."""
    doc = F.from_json(
        F.when(json_ok(F.col("schema_json")), F.col("schema_json")),
        "struct<columns: array<struct<name: string, sample_values: array<string>>>>",
    )
    d = catalog.select("id", doc["columns"].alias("_cols")).where(F.col("_cols").isNotNull())
    leaking = F.filter("_cols", lambda c: (F.coalesce(F.size(c["sample_values"]), F.lit(0)) > 0) & (F.size(name_pii_types(c["name"])) > 0))
    d = d.select(
        "id", F.transform(leaking, lambda c: c["name"]).alias("leak_columns"),
        F.aggregate(leaking, F.lit(0).cast("bigint"), lambda acc, c: acc + F.size(c["sample_values"])).alias("value_count"),
    )
    return d.where(F.size("leak_columns") > 0)


def credential_leak_check(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose stored location carries an account key, and whose account it names."""
    loc = F.col("storage_location")
    d = catalog.where(F.lower(loc).contains("accountkey="))
    secret = F.when(loc.contains("AccountName="), F.regexp_extract(loc, "AccountName=([^;]*)", 1))
    d = d.select("id", "storage_identifier", secret.alias("secret_account"))
    return d.withColumn("mismatch", ~F.col("secret_account").eqNullSafe(F.col("storage_identifier")) | F.col("secret_account").isNull())


def public_sensitive_files(profiles: DataFrame, containers: DataFrame) -> DataFrame:
    """Files whose latest sample is Confidential or Restricted and whose container allows public reads.

    Each file's latest sample comes from a combinable
    ``max_by`` over scans.
    """
    classes = classify_files(profiles)
    latest = classes.groupBy(*FILE_KEY).agg(F.max_by(F.struct("scan_id", "classification"), "scan_id").alias("_c"))
    latest = latest.select(*FILE_KEY, F.col("_c.scan_id").alias("scan_id"), F.col("_c.classification").alias("classification"))
    public = containers.where(F.col("public_access").isNotNull() & (trim_ws(F.col("public_access")) != "")).select(
        "account", "storage_type", "container", "public_access"
    ).dropDuplicates(["account", "storage_type", "container"])
    d = latest.where(F.col("classification") != "Internal").join(public, ["account", "storage_type", "container"])
    return d.select("storage_type", "account", "container", "full_path", "public_access", "classification", F.col("scan_id").alias("latest_scan_id"))


# ---- jobs over a table folder -------------------------------------------------

def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiled_samples(read_table(spark, root, "file_samples"))


def pii_column_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return pii_column_tags(_profiles(spark, root))


def pii_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return pii_summary(_profiles(spark, root))


def classify_files_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_files(_profiles(spark, root))


def detector_classification_job(spark: SparkSession, root: str) -> DataFrame:
    return detector_classification(_profiles(spark, root))


def join_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return join_candidates(read_table(spark, root, "file_samples"))


def pii_text_entities_job(spark: SparkSession, root: str) -> DataFrame:
    return pii_text_entities(read_table(spark, root, "documents"))


def pii_entity_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return pii_entity_counts(read_table(spark, root, "documents"))


def pii_value_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return pii_value_scan(read_table(spark, root, "file_samples"))


def pii_sample_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    return pii_sample_leaks(read_table(spark, root, "data_discovery"))


def credential_leak_check_job(spark: SparkSession, root: str) -> DataFrame:
    return credential_leak_check(read_table(spark, root, "data_discovery"))


def public_sensitive_files_job(spark: SparkSession, root: str) -> DataFrame:
    return public_sensitive_files(_profiles(spark, root), read_table(spark, root, "storage_containers"))


def sensitive_files_by_environment_job(spark: SparkSession, root: str) -> DataFrame:
    return sensitive_files_by_environment(
        _profiles(spark, root), read_table(spark, root, "listings"), read_table(spark, root, "scan_configs")
    )
