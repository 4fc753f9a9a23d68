"""From files to datasets: file groups by path pattern, similar layouts, and what lies at a location.

Every report starts from one row per file: its latest listed state and the
layout of its latest readable sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden import FILE_KEY
from lakewarden.functions.pii_rules import classification
from lakewarden.operators.catalog import catalog_lookup
from lakewarden.operators.inventory import latest_inventory
from lakewarden.operators.locations import resolve_locations
from lakewarden.operators.pii import pii_summary
from lakewarden.operators.profiling import profiled_samples, schema_fingerprints
from lakewarden.session import work_dir
from lakewarden.sources.sinks import write_table
from lakewarden.sources.tables import read_table

MIN_SIMILARITY = 0.6


def path_pattern(full_path: Column) -> Column:
    """A path with every run of digits as '#': the files of one dataset differ only in numbers."""
    return F.regexp_replace(full_path, "[0-9]+", "#")


def latest_layouts(profiles: DataFrame) -> DataFrame:
    """Per file, the newest sample in which columns were found: ``columns``, ``schema_hash``, ``pii_types``, ``classification``."""
    newest = profiles.where(F.size("columns") > 0).groupBy(*FILE_KEY).agg(
        F.max_by(F.struct("scan_id", "columns"), "scan_id").alias("_s")).select(*FILE_KEY, "_s.*")
    key = ["scan_id", *FILE_KEY]
    d = newest.join(schema_fingerprints(newest).select(*key, "schema_hash"), key).join(pii_summary(newest).select(*key, "pii_types"), key)
    return d.select(*FILE_KEY, "scan_id", "columns", "schema_hash", "pii_types", classification(F.col("pii_types")).alias("classification"))


def dataset_files(listings: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every listed file with the ``pattern`` that names its dataset, its latest state and layout."""
    files = latest_inventory(listings).withColumn("pattern", path_pattern(F.col("full_path")))
    found = layouts.select(*FILE_KEY, "schema_hash", "pii_types")
    return files.join(found, FILE_KEY, "left").select(*FILE_KEY, "pattern", "size", "last_modified", "schema_hash", "pii_types")


def dataset_catalog(files: DataFrame) -> DataFrame:
    """One row per dataset: files, bytes, newest change, layouts and sensitivity of all its files.

    ``files`` comes from ``dataset_files``.  Layouts and types are counted over
    their few distinct values, so a dataset may hold most of all files.
    """
    dataset = ["storage_type", "account", "container", "pattern"]
    kinds = files.groupBy(*dataset, "schema_hash", "pii_types").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.max("last_modified").alias("last_modified"))
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_set("pii_types"))))
    d = kinds.groupBy(*dataset).agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.max("last_modified").alias("last_modified"),
        F.coalesce(F.sum(F.when(F.col("schema_hash").isNotNull(), F.col("files"))), F.lit(0)).alias("sampled_files"),
        F.count_distinct("schema_hash").alias("layouts"), types.alias("pii_types"))
    return d.withColumn("classification", classification(F.col("pii_types")))


def similar_layouts(layouts: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of different column sets that share at least ``least`` of all their names, with the files that have each.

    Names are compared in lower case, without order or type.  Two sets that are
    similar enough must share one of their rarest names (all but the ``least``
    share of a set, rounded down), so sets meet only there and common names such as ``id`` pair nothing.
    """
    names = F.array_sort(F.array_distinct(F.transform("columns", lambda c: F.lower(c["name"]))))
    sets = layouts.groupBy(names.alias("names")).agg(F.count(F.lit(1)).alias("files"))
    entries = sets.select("names", "files", F.explode("names").alias("name"))
    shares = entries.groupBy("name").agg(F.count(F.lit(1)).alias("_sets"))
    ranked = entries.join(shares, "name").groupBy("names", "files").agg(
        F.array_sort(F.collect_list(F.struct("_sets", "name"))).alias("_rare"))
    size = F.size("names")
    prefix = (size - F.ceil(F.lit(least) * size - F.lit(1e-9)) + 1).cast("int")
    posted = ranked.select("names", "files", F.explode(F.slice("_rare", F.lit(1), prefix)).alias("_entry")).select("names", "files", "_entry.name")
    a, b = posted.toDF("names_a", "files_a", "name"), posted.toDF("names_b", "files_b", "name")
    near = (F.size("names_a") >= least * F.size("names_b")) & (F.size("names_b") >= least * F.size("names_a"))
    pairs = a.join(b, "name").where((F.col("names_a") < F.col("names_b")) & near).drop("name").distinct()
    shared = F.size(F.array_intersect("names_a", "names_b"))
    pairs = pairs.withColumn("shared", shared).withColumn(
        "similarity", F.col("shared") / (F.size("names_a") + F.size("names_b") - F.col("shared")))
    return pairs.where(F.col("similarity") >= least).select("names_a", "names_b", "files_a", "files_b", "shared", "similarity")


def location_report(uris: DataFrame, files: DataFrame) -> DataFrame:
    """What lies at every storage location that users typed: files, bytes, catalogued and confidential files, newest change.

    ``files`` has one row per file: its key, ``size``, ``last_modified``, and the
    flags ``catalogued`` and ``confidential``.  Each file counts for itself and all
    folders above it; a location without an account counts files of every
    account.  Invalid locations and those without files get zeros.
    """
    parts = F.split("full_path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    place = ["storage_type", "account", "container", "path"]
    totals = files.select(
        "storage_type", F.explode(F.array_distinct(F.array("account", F.lit("")))).alias("account"), "container",
        "size", "last_modified", "catalogued", "confidential", F.array_distinct(F.concat(F.array(F.lit("")), above)).alias("_above"),
    ).withColumn("path", F.explode("_above")).groupBy(*place).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.count_if("catalogued").alias("catalogued"),
        F.count_if("confidential").alias("confidential"), F.max("last_modified").alias("last_modified"))
    typed = resolve_locations(uris).select(
        "uri_id", F.col("error").isNull().alias("valid"), "storage_type", F.coalesce("account", F.lit("")).alias("account"),
        "container", F.regexp_replace(F.coalesce("path", F.lit("")), "/+$", "").alias("path"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("files", "bytes", "catalogued", "confidential")]
    return typed.join(totals, place, "left").select("uri_id", "valid", *counts, "last_modified")


# ---- jobs over a table folder -------------------------------------------------

def _layouts(spark: SparkSession, root: str) -> DataFrame:
    return latest_layouts(profiled_samples(read_table(spark, root, "file_samples")))


def dataset_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the dataset of every file and the table of datasets; return the latter."""
    out = work_dir(spark, "datasets")
    files = write_table(dataset_files(read_table(spark, root, "listings"), _layouts(spark, root)), f"{out}/files")
    return write_table(dataset_catalog(files), f"{out}/datasets")


def similar_layouts_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_layouts(_layouts(spark, root))


def location_report_job(spark: SparkSession, root: str) -> DataFrame:
    listings = read_table(spark, root, "listings")
    known = catalog_lookup(listings, read_table(spark, root, "data_discovery")).select(*FILE_KEY, F.col("id").isNotNull().alias("catalogued"))
    secret = _layouts(spark, root).select(*FILE_KEY, (F.col("classification") == "Confidential").alias("confidential"))
    files = latest_inventory(listings).select(*FILE_KEY, "size", "last_modified").join(known, FILE_KEY).join(secret, FILE_KEY, "left")
    return location_report(read_table(spark, root, "storage_uris"), files)
