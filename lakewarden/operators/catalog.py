"""The file catalog: import, flattened columns, lookup, change detection and merge.

The catalog is a table of snapshots.  Every change writes a new snapshot
folder and never touches the one it read, so a failed run leaves the last
good snapshot in place and a rerun of the same input gives the same output.
Joins between listings and the catalog go through distinct file keys, never
raw listing rows, so a file listed many times adds no skew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.functions.timeutil import ntz
from lakewarden import FILE_KEY, SAMPLE_KEY
from lakewarden.functions.hashing import key_id, listing_file_hash
from lakewarden.functions.jsondoc import (
    JSON_COLUMNS, has_credentials, iso_to_utc_ntz, json_field, json_ok, location_container, scrub_location,
)
from lakewarden.functions.text import clean_etag, trim_ws
from lakewarden.operators.inventory import file_rows
from lakewarden.operators.profiling import profiled_samples
from lakewarden.functions.env import env_type_label
from lakewarden.operators.targets import passing_inventory, with_smallest_config
from lakewarden.session import work_dir
from lakewarden.sources.sinks import write_checked_table, write_table
from lakewarden.sources.tables import DATA_DISCOVERY, read_table

AS_OF = dt.datetime(2024, 2, 1)
VALID_STATUSES = ["pending", "approved", "rejected", "published", "archived"]
SCHEMA_COLUMNS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()), T.StructField("type", T.StringType()), T.StructField("nullable", T.BooleanType()),
]))


def with_catalog_key(catalog: DataFrame) -> DataFrame:
    """Add the file key of each catalog row; the container is null when the location is invalid."""
    return catalog.withColumn("_container", location_container(F.col("storage_location")))


def _catalog_keyed(catalog: DataFrame) -> DataFrame:
    """Catalog rows as (file key, id), only rows whose location parses."""
    c = with_catalog_key(catalog).where(F.col("_container").isNotNull())
    return c.select(
        "storage_type", F.col("storage_identifier").alias("account"), F.col("_container").alias("container"),
        F.col("storage_path").alias("full_path"), "id", "file_hash", "schema_hash", "file_size_bytes",
        "file_last_modified", "schema_json",
    )


def chosen_catalog_rows(catalog: DataFrame) -> DataFrame:
    """The lowest-id stored row of each file key."""
    keyed = _catalog_keyed(catalog)
    best = F.min_by(F.struct(*[c for c in keyed.columns if c not in FILE_KEY]), "id")
    agg = keyed.groupBy(*FILE_KEY).agg(best.alias("_r"))
    return agg.select(*FILE_KEY, "_r.*")


def catalog_lookup(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """At most one stored row (id, hashes, size, time) per listed file key."""
    keys = file_rows(listings).select(*FILE_KEY).distinct()
    stored = chosen_catalog_rows(catalog)
    return keys.join(stored, FILE_KEY, "left").select(
        *FILE_KEY, "id", "file_hash", "schema_hash", "file_size_bytes", "file_last_modified"
    )


def stored_recipients(document: Column) -> Column:
    """The recipients of a stored list without blank ones; empty if it is missing or malformed."""
    parsed = F.from_json(F.when(json_ok(document), document), "array<string>")
    return F.filter(F.coalesce(parsed, F.array().cast("array<string>")), lambda r: r.isNotNull() & (trim_ws(r) != ""))


def catalog_import(catalog: DataFrame) -> DataFrame:
    """Decode the export: normalised states, recipients, history size, bad documents, credentials."""
    bad = F.array_sort(F.filter(
        F.array(*[F.when(F.col(c).isNotNull() & ~json_ok(F.col(c)), F.lit(c)) for c in JSON_COLUMNS]),
        lambda x: x.isNotNull(),
    ))
    history = F.json_array_length(json_field(F.col("approval_workflow"), "$.history"))
    return catalog.select(
        "id", "storage_type", "storage_identifier", location_container(F.col("storage_location")).alias("container"),
        "storage_path", F.lower(trim_ws(F.col("status"))).alias("status"),
        F.lower(trim_ws(F.col("approval_status"))).alias("approval_status"), "is_visible", "is_active",
        "discovered_at", "notification_sent_at", stored_recipients(F.col("notification_recipients")).alias("recipients"),
        F.coalesce(history, F.lit(0)).cast("int").alias("history_count"), bad.alias("bad_json"),
        has_credentials(F.col("storage_location")).alias("has_credentials"),
    )


def scrubbed_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog with credentials removed from stored locations and an explicit container."""
    return catalog.withColumn("storage_location", scrub_location(F.col("storage_location"))).withColumn(
        "container", location_container(F.col("storage_location"))
    )


def catalog_columns(catalog: DataFrame) -> DataFrame:
    """Flattened columns recomputed from the stored documents, with an agreement flag."""
    loc, meta = F.col("storage_location"), F.col("file_metadata")
    ident = F.coalesce(
        json_field(loc, "$.connection.account_name"), json_field(loc, "$.bucket.name"),
        json_field(loc, "$.container.name"), json_field(loc, "$.identifier"),
    )
    derived = {
        "storage_type": json_field(loc, "$.type"),
        "storage_path": json_field(loc, "$.path"),
        "storage_identifier": ident,
        "file_name": json_field(meta, "$.basic.name"),
        "file_size_bytes": json_field(meta, "$.basic.size_bytes").try_cast("bigint"),
        "file_hash": json_field(meta, "$.hash.value"),
        "file_last_modified": iso_to_utc_ntz(json_field(meta, "$.timestamps.last_modified")),
    }
    d = catalog.select("id", *[v.alias("_" + k) for k, v in derived.items()], *[F.col(k) for k in derived])
    same = F.lit(True)
    for k in derived:
        same = same & F.col("_" + k).eqNullSafe(F.col(k))
    return d.select("id", *[F.col("_" + k).alias(k) for k in derived], same.alias("matches"))


def column_layout(columns: str) -> Column:
    """Name, type and nullability of profiled columns, comparable with ``stored_layout``."""
    return F.transform(columns, lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type"), c["nullable"].alias("nullable")))


def stored_layout(schema_json: Column) -> Column:
    """The columns of a stored schema document; empty if it is missing or malformed."""
    parsed = F.from_json(F.when(json_ok(schema_json), schema_json), T.StructType([T.StructField("columns", SCHEMA_COLUMNS)]))
    return F.coalesce(parsed["columns"], F.array().cast(SCHEMA_COLUMNS))


def detect_changes(
    listings: DataFrame, configs: DataFrame, samples: DataFrame, catalog: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """new, schema_changed, content_changed or unchanged for each passing per-scan file.

    ``profiles`` (from ``profiled_samples``) saves profiling the samples again.
    """
    profiles = profiled_samples(samples) if profiles is None else profiles
    return scan_changes(listings, configs, profiles, catalog).drop("folder_path", "failed")


def scan_changes(listings: DataFrame, configs: DataFrame, profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """``detect_changes`` with the folder of each file and whether its sample failed (null without a sample)."""
    found = profiles.select(*SAMPLE_KEY, "failed", F.when(F.size("columns") > 0, column_layout("columns")).alias("_new_schema"))
    d = passing_inventory(listings, configs).join(chosen_catalog_rows(catalog), FILE_KEY, "left").join(found, SAMPLE_KEY, "left")
    schema_diff = F.col("_new_schema").isNotNull() & ~F.col("_new_schema").eqNullSafe(stored_layout(F.col("schema_json")))
    content_diff = ~F.col("size").eqNullSafe(F.col("file_size_bytes")) | ~F.col("last_modified").eqNullSafe(F.col("file_last_modified"))
    change = (
        F.when(F.col("id").isNull(), F.lit("new"))
        .when(schema_diff, F.lit("schema_changed"))
        .when(content_diff, F.lit("content_changed"))
        .otherwise(F.lit("unchanged"))
    )
    return d.select(*SAMPLE_KEY, "id", change.alias("change"), "folder_path", "failed").select(
        *SAMPLE_KEY, "id", "change", "folder_path", "failed",
        F.col("change").isin("new", "schema_changed").alias("should_write"),
        (F.col("change") == "schema_changed").alias("schema_changed"),
    )


def _location_json(storage_type: Column, account: Column, container: Column, path: Column) -> Column:
    return F.to_json(F.struct(
        storage_type.alias("type"), path.alias("path"),
        F.struct(account.alias("account_name")).alias("connection"),
        F.struct(container.alias("name")).alias("container"),
    ))


def _file_metadata_json(name: Column, size: Column, last_modified: Column) -> Column:
    return F.to_json(F.struct(
        F.struct(name.alias("name"), size.alias("size_bytes")).alias("basic"),
        F.struct(F.date_format(last_modified, "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("last_modified")).alias("timestamps"),
    ))


def with_new_ids(files: DataFrame, taken: DataFrame, id_of: Callable[..., Column] = key_id) -> DataFrame:
    """Add ``id`` to files that enter the catalog: a hash of the file key, the same on every run.

    If the hash is ``taken`` already, or several files share it, the files after
    the first (by key) are hashed again together with their place.
    """
    key = [F.col(c) for c in FILE_KEY]
    place = F.row_number().over(Window.partitionBy("_id").orderBy(*key))
    used = taken.select(F.col("id").alias("_used")).distinct()
    d = files.withColumn("_id", id_of(*key)).withColumn("_place", place)
    d = d.join(used, F.col("_id") == F.col("_used"), "left")
    turn = F.col("_place") - F.when(F.col("_used").isNull(), 1).otherwise(0)
    return d.withColumn("id", F.when(turn == 0, F.col("_id")).otherwise(id_of(*key, turn))).drop("_id", "_place", "_used")


def new_catalog_rows(batch: DataFrame, as_of: dt.datetime, extra: dict[str, Column] | None = None) -> DataFrame:
    """Pending catalog rows (full catalog schema) for files with id, size, last_modified, etag, name and labels."""
    ts = ntz(as_of)
    values = {
        "id": F.col("id"),
        "storage_location": _location_json(F.col("storage_type"), F.col("account"), F.col("container"), F.col("full_path")),
        "storage_type": F.col("storage_type"),
        "storage_path": F.col("full_path"),
        "storage_identifier": F.col("account"),
        "file_metadata": _file_metadata_json(F.col("name"), F.col("size"), F.col("last_modified")),
        "file_name": F.col("name"),
        "file_size_bytes": F.col("size"),
        "file_last_modified": F.col("last_modified"),
        "file_hash": listing_file_hash(F.coalesce("etag", F.lit("")), F.col("size"), F.col("last_modified")),
        "folder_path": F.col("folder_path"),
        "environment": F.col("environment"),
        "env_type": env_type_label(F.col("env_type"), F.col("account"), F.col("container"), F.col("folder_path")),
        "data_source_type": F.col("data_source_type"),
        "schema_hash": F.lit(""),
        "schema_version": F.lit("1.0"),
        "discovered_at": ts,
        "last_checked_at": ts,
        "status": F.lit("pending"),
        "approval_status": F.lit("pending_review"),
        "is_visible": F.lit(True),
        "is_active": F.lit(True),
        "created_by": F.lit("discovery"),
        "created_at": ts,
        "updated_at": ts,
    }
    values.update(extra or {})
    cols = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DATA_DISCOVERY.fields]
    return batch.select(*cols)


def _config_labels(configs: DataFrame) -> DataFrame:
    return configs.select("config_id", "environment", "env_type", "data_source_type")


def catalog_merge(listings: DataFrame, configs: DataFrame, catalog: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Insert unknown passing files, refresh size and time of changed ones, keep the rest."""
    rows = file_rows(listings).withColumn("etag", clean_etag(F.col("etag")))
    latest = F.max_by(F.struct("size", "last_modified", "etag", "name"), F.struct("listed_at", "last_modified", "etag"))
    files = rows.groupBy(*FILE_KEY).agg(
        latest.alias("_v"), F.min_by("folder_path", F.struct("listed_at", "scan_id", "folder_path")).alias("folder_path")
    ).select(*FILE_KEY, "_v.*", "folder_path")
    batch = with_smallest_config(files, configs).join(_config_labels(configs), "config_id", "left")
    return merged_files(batch, catalog, as_of)


def merged_files(batch: DataFrame, catalog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The catalog with a batch of files merged in.

    The batch has one row per file: its key, ``size``, ``last_modified``,
    ``etag``, ``name``, ``folder_path`` and the labels of its scan setting.
    """
    stored = chosen_catalog_rows(catalog).select(*FILE_KEY, "id")
    matched = batch.join(stored, FILE_KEY, "left")
    updates = matched.where(F.col("id").isNotNull()).select(
        "id", F.col("size").alias("_size"), F.col("last_modified").alias("_lm")
    )
    ts = ntz(as_of)
    merged = catalog.join(updates, "id", "left")
    changed = F.col("_size").isNotNull() & (
        ~F.col("_size").eqNullSafe(F.col("file_size_bytes")) | ~F.col("_lm").eqNullSafe(F.col("file_last_modified"))
    )
    merged = (
        merged.withColumn("_changed", changed)
        .withColumn("file_size_bytes", F.when(F.col("_changed"), F.col("_size")).otherwise(F.col("file_size_bytes")))
        .withColumn("file_last_modified", F.when(F.col("_changed"), F.col("_lm")).otherwise(F.col("file_last_modified")))
        .withColumn("last_checked_at", F.when(F.col("_changed"), ts).otherwise(F.col("last_checked_at")))
        .withColumn("updated_at", F.when(F.col("_changed"), ts).otherwise(F.col("updated_at")))
        .select(*catalog.columns)
    )
    unknown = with_new_ids(matched.where(F.col("id").isNull()).drop("id"), catalog)
    fresh = new_catalog_rows(unknown, as_of).select(*catalog.columns)
    return merged.unionByName(fresh)


def catalog_records(listings: DataFrame, configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pending rows for passing files the catalog does not hold yet."""
    newest = F.struct("listed_at", "last_modified", "name", "size")
    scans = file_rows(listings).groupBy(*SAMPLE_KEY).agg(
        F.max(newest).alias("_v"), F.min("listed_at").alias("_first"), F.min("folder_path").alias("_folder"))
    files = scans.groupBy(*FILE_KEY).agg(
        F.max("_v").alias("_v"), F.min("_first").alias("discovered_at"),
        F.min_by("_folder", F.struct("_first", "scan_id")).alias("_folder"))
    known = chosen_catalog_rows(catalog).select(*FILE_KEY)
    unknown = with_smallest_config(files.join(known, FILE_KEY, "left_anti"), configs)
    d = with_new_ids(unknown, catalog).join(_config_labels(configs), "config_id")
    return d.select(
        "id", "storage_type", "account", "container",
        F.col("full_path").alias("storage_path"), F.col("_v.name").alias("file_name"),
        F.col("_v.size").alias("file_size_bytes"), F.col("_v.last_modified").alias("file_last_modified"),
        "discovered_at", F.lit("pending").alias("status"), F.lit("pending_review").alias("approval_status"),
        F.lit(True).alias("is_visible"), F.lit(True).alias("is_active"), "environment",
        env_type_label(F.col("env_type"), F.col("account"), F.col("container"), F.col("_folder")).alias("env_type"),
        "data_source_type",
    )


def checked_statuses(catalog: DataFrame) -> DataFrame:
    """The catalog with a task failure on any row whose status is not allowed."""
    ok = F.lower(trim_ws(F.col("status"))).isin(*VALID_STATUSES)
    guard = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid status for id "), F.col("id").cast("string"), F.lit(": "), F.coalesce(F.col("status"), F.lit("null"))))
    )
    return catalog.where(guard)


def write_snapshot(catalog: DataFrame, path: str) -> DataFrame:
    """Write a snapshot partitioned by storage type; a bad status or a repeated id leaves it incomplete."""
    return write_checked_table(checked_statuses(catalog), path, assert_unique_ids, ["storage_type"])


def assert_unique_ids(snapshot: DataFrame) -> None:
    dup = snapshot.groupBy("id").count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("catalog snapshot has repeated ids")


def duplicate_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Keys stored under two or more ids, with the id a lookup keeps."""
    d = with_catalog_key(catalog).select("storage_type", "storage_identifier", F.col("_container").alias("container"), "storage_path", "id")
    keys = ["storage_type", "storage_identifier", "container", "storage_path"]
    g = d.groupBy(*keys).agg(F.array_sort(F.collect_list("id")).alias("ids"), F.min("id").alias("kept_id"))
    return g.where(F.size("ids") >= 2)


def stale_catalog_files(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Active catalog rows whose file key never appears in a listing."""
    keys = file_rows(listings).select(*FILE_KEY).distinct()
    c = with_catalog_key(catalog).where(F.coalesce(F.col("is_active"), F.lit(False)))
    c = c.select("id", "storage_type", "storage_identifier", "storage_path", "discovered_at", F.col("_container"))
    cond = [
        c["storage_type"] == keys["storage_type"], c["storage_identifier"] == keys["account"],
        c["_container"] == keys["container"], c["storage_path"] == keys["full_path"],
    ]
    return c.join(keys, cond, "left_anti").select("id", "storage_type", "storage_identifier", "storage_path", "discovered_at")


# ---- jobs over a table folder -------------------------------------------------

def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "data_discovery")


def catalog_import_job(spark: SparkSession, root: str) -> DataFrame:
    """Decode the export and write a typed snapshot without stored credentials."""
    raw = _catalog(spark, root)
    decoded = catalog_import(raw)
    snapshot = scrubbed_catalog(raw).join(decoded.select("id", "recipients", "history_count", "bad_json", "has_credentials"), "id")
    stored = write_table(snapshot, work_dir(spark, "catalog_import"))
    return catalog_import(stored.drop("container")).drop("has_credentials").join(
        stored.select("id", "has_credentials", F.col("bad_json").alias("_bad")), "id"
    ).withColumn("bad_json", F.col("_bad")).drop("_bad").select(*decoded.columns)


def catalog_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_columns(_catalog(spark, root))


def catalog_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_lookup(read_table(spark, root, "listings"), _catalog(spark, root))


def detect_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return detect_changes(
        read_table(spark, root, "listings"), read_table(spark, root, "scan_configs"),
        read_table(spark, root, "file_samples"), _catalog(spark, root),
    )


def catalog_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the passing listed files into the catalog and write the result as a new snapshot."""
    merged = catalog_merge(read_table(spark, root, "listings"), read_table(spark, root, "scan_configs"), _catalog(spark, root))
    snap = write_snapshot(scrubbed_catalog(merged), work_dir(spark, "catalog_merge"))
    return snap.select(
        "id", "storage_type", "storage_identifier", "storage_path", "file_size_bytes", "file_last_modified",
        "status", "discovered_at", "last_checked_at", "updated_at",
    )


def catalog_records_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_records(read_table(spark, root, "listings"), read_table(spark, root, "scan_configs"), _catalog(spark, root))


def catalog_snapshot_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Write a checked, partitioned snapshot and count the rows written per storage type."""
    snap = write_snapshot(scrubbed_catalog(_catalog(spark, root)), work_dir(spark, "catalog_snapshot"))
    return snap.groupBy("storage_type").agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_catalog_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_catalog_keys(_catalog(spark, root))


def stale_catalog_files_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_catalog_files(_catalog(spark, root), read_table(spark, root, "listings"))
