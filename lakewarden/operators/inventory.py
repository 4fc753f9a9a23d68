"""Listing rows to inventory: per-scan files, current state, descriptors, versions.

All per-file results use aggregations that combine map-side (``max_by``,
``min``, ``count``), so a file listed far more often than others does not
concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden.functions.timeutil import micros_between
from lakewarden import FILE_KEY, SAMPLE_KEY
from lakewarden.functions.hashing import iso_seconds, listing_file_hash, shake128_hex32
from lakewarden.functions.text import clean_etag, extension_of, format_of, is_blank, last_segment, trim_ws
from lakewarden.session import work_dir
from lakewarden.sources.sinks import write_table
from lakewarden.sources.tables import read_table


def file_rows(listings: DataFrame) -> DataFrame:
    """Listing rows of files: directory markers (path ending in '/') removed."""
    return listings.where(~F.col("full_path").endswith("/"))


def file_inventory(listings: DataFrame) -> DataFrame:
    """One row per scan and file; repeats collapse to the smallest root and earliest listing."""
    rows = file_rows(listings).withColumn("etag", clean_etag(F.col("etag")))
    values = F.struct("name", "size", "last_modified", "etag")
    return rows.groupBy(*SAMPLE_KEY).agg(
        F.min("folder_path").alias("folder_path"),
        F.min_by(values, F.struct("listed_at", "folder_path", "etag")).alias("_v"),
        F.min("listed_at").alias("listed_at"),
    ).select(
        *SAMPLE_KEY, "folder_path", F.col("_v.name").alias("name"), F.col("_v.size").alias("size"),
        F.col("_v.last_modified").alias("last_modified"), F.col("_v.etag").alias("etag"), "listed_at",
    )


def latest_inventory(listings: DataFrame) -> DataFrame:
    """Current state per file: the latest observation, first and last sighting, scan count."""
    rows = file_rows(listings).withColumn("etag", clean_etag(F.col("etag")))
    latest = F.max_by(F.struct("size", "last_modified", "etag"), F.struct("listed_at", "last_modified", "etag"))
    return rows.groupBy(*FILE_KEY).agg(
        latest.alias("_v"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.count_distinct("scan_id").alias("scans"),
    ).select(
        *FILE_KEY, F.col("_v.size").alias("size"), F.col("_v.last_modified").alias("last_modified"),
        F.col("_v.etag").alias("etag"), "first_listed_at", "last_listed_at", "scans",
    )


def file_descriptors(listings: DataFrame) -> DataFrame:
    """Name, extension, format and content type of every listed file."""
    rows = file_rows(listings)
    latest_type = F.max_by(F.col("content_type"), F.struct("listed_at", "last_modified"))
    d = rows.groupBy(*FILE_KEY).agg(latest_type.alias("_ct"))
    name = last_segment(F.col("full_path"))
    return d.select(
        *FILE_KEY,
        name.alias("name"),
        extension_of(name).alias("extension"),
        format_of(name).alias("format"),
        F.when(is_blank(F.col("_ct")), F.lit("application/octet-stream")).otherwise(F.col("_ct")).alias("content_type"),
    )


def file_fingerprints(listings: DataFrame, algorithm: str = "sha256") -> DataFrame:
    """Listing fingerprint of each file version: hash of etag, size and modified time.

    ``algorithm`` 'shake128' reproduces hashes stored by SHAKE-128 instead of
    the default SHA-256 prefix.
    """
    inv = file_inventory(listings)
    if algorithm == "shake128":
        text = F.concat(F.col("etag"), F.lit("_"), F.col("size").cast("string"), F.lit("_"), iso_seconds(F.col("last_modified")))
        digest = shake128_hex32(text)
    else:
        digest = listing_file_hash(F.col("etag"), F.col("size"), F.col("last_modified"))
    return inv.select(*SAMPLE_KEY, "etag", digest.alias("file_hash"))


def late_listing_rows(listings: DataFrame, lateness: str = "15 minutes") -> DataFrame:
    """Rows that reached the table more than ``lateness`` after they were listed."""
    late = listings.where(F.col("received_at") > F.col("listed_at") + F.expr(f"INTERVAL {lateness}"))
    delay = F.floor(micros_between(F.col("listed_at"), F.col("received_at")) / 1_000_000)
    return late.select(*SAMPLE_KEY, "listed_at", "received_at", delay.cast("bigint").alias("delay_seconds"))


def listing_quarantine(listings: DataFrame) -> DataFrame:
    """Rows a scan must not catalogue, each with the first failing check."""
    etag_text = trim_ws(F.regexp_replace(F.coalesce(F.col("etag"), F.lit("")), '"', ""))
    reason = (
        F.when(F.col("full_path").endswith("/"), F.lit("directory"))
        .when(F.col("size") < 0, F.lit("negative_size"))
        .when(etag_text == "", F.lit("missing_etag"))
        .when(F.col("last_modified") > F.col("listed_at"), F.lit("future_modified"))
    )
    return listings.select(*SAMPLE_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def _daily_runs(listings: DataFrame) -> DataFrame:
    """Runs of equal observations in a row, per file and day, numbered from 1."""
    day = Window.partitionBy(*FILE_KEY, "day").orderBy("listed_at", "scan_id")
    state = F.struct("size", "last_modified", "etag")
    d = file_inventory(listings).select(*FILE_KEY, "scan_id", "listed_at", F.to_date("listed_at").alias("day"), state.alias("state"))
    d = d.withColumn("_new", (~F.lag("state").over(day).eqNullSafe(F.col("state"))).cast("int"))
    d = d.withColumn("run", F.sum("_new").over(day.rowsBetween(Window.unboundedPreceding, 0)))
    return d.groupBy(*FILE_KEY, "day", "run").agg(
        F.any_value("state").alias("state"), F.min("listed_at").alias("start"), F.count(F.lit(1)).alias("sightings"))


def file_version_history(listings: DataFrame) -> DataFrame:
    """One row per observed version of each file, with the span it was current.

    A version is a maximal run of consecutive per-scan rows (ordered by
    listing time, then scan) with equal size, modified time and etag.  Runs are
    found per day, so no task orders all rows of a file; one summary row per
    file and day then tells which runs go on from the day before.
    """
    runs = _daily_runs(listings)
    days = runs.groupBy(*FILE_KEY, "day").agg(
        F.min_by("state", "run").alias("first"), F.max_by("state", "run").alias("last"), F.max("run").alias("runs"),
        F.min("start").alias("start"), F.min(F.when(F.col("run") == 2, F.col("start"))).alias("second_start"))
    by_day = Window.partitionBy(*FILE_KEY).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*FILE_KEY).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("goes_on", F.lag("last").over(by_day).eqNullSafe(F.col("first")).cast("int"))
    days = days.withColumn("changed_at", F.when(F.col("goes_on") == 1, F.col("second_start")).otherwise(F.col("start")))
    days = days.select(
        *FILE_KEY, "day", F.min("changed_at").over(later).alias("changed_later"),
        (F.coalesce(F.sum(F.col("runs") - F.col("goes_on")).over(earlier), F.lit(0)) - F.col("goes_on")).alias("before"))
    in_day = Window.partitionBy(*FILE_KEY, "day").orderBy("run")
    d = runs.withColumn("next_start", F.lead("start").over(in_day)).join(days, [*FILE_KEY, "day"])
    versions = d.groupBy(*FILE_KEY, (F.col("before") + F.col("run")).cast("int").alias("version_no")).agg(
        F.any_value("state").alias("state"), F.min("start").alias("valid_from"),
        F.max(F.coalesce("next_start", "changed_later")).alias("valid_to"), F.sum("sightings").alias("sightings"))
    return versions.select(*FILE_KEY, "version_no", "state.*", "valid_from", "valid_to", "sightings")


def file_change_frequency(listings: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` files with the most versions; ties by key in binary order."""
    versions = file_version_history(listings).groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.min("valid_from").alias("first_seen")
    )
    order = [F.col("versions").desc(), *[F.col(c).asc() for c in FILE_KEY]]
    best = versions.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *FILE_KEY, "versions", "first_seen",
    )


# ---- jobs over a table folder -------------------------------------------------

def file_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the listings into an inventory table and return it."""
    inv = file_inventory(read_table(spark, root, "listings"))
    return write_table(inv, work_dir(spark, "file_inventory"))


def latest_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_inventory(read_table(spark, root, "listings"))


def file_descriptors_job(spark: SparkSession, root: str) -> DataFrame:
    return file_descriptors(read_table(spark, root, "listings"))


def file_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    return file_fingerprints(read_table(spark, root, "listings"))


def late_listing_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return late_listing_rows(read_table(spark, root, "listings"))


def listing_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Write quarantined rows to their own table and return it."""
    q = listing_quarantine(read_table(spark, root, "listings"))
    return write_table(q, work_dir(spark, "listing_quarantine"))


def file_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    return file_version_history(read_table(spark, root, "listings"))


def file_change_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return file_change_frequency(read_table(spark, root, "listings"))
