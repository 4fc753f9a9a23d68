"""Scan roots from settings, the root filter over the inventory, environment labels.

Scan settings and the container list are small, fixed-size tables (one row
per configured account or container); Spark knows their size and broadcasts
them while they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden import FILE_KEY, SAMPLE_KEY
from lakewarden.functions.env import env_type_label
from lakewarden.functions.text import trim_ws
from lakewarden.operators.inventory import file_inventory, file_rows
from lakewarden.sources.tables import read_table

_ABFS = r"^[A-Za-z0-9+.-]+://([^@/]*)@([^/]*)(/.*)?$"


def _folder(c):
    """A folder setting trimmed of white space and trailing '/'; '' is the root."""
    return F.regexp_replace(trim_ws(F.coalesce(c, F.lit(""))), "/+$", "")


def lake_root(uri_col):
    """(filesystem, folder) of an ABFS URI; the folder loses leading and trailing '/'."""
    u = trim_ws(uri_col)
    fs = F.regexp_extract(u, _ABFS, 1)
    path = F.regexp_extract(u, _ABFS, 3)
    folder = F.regexp_replace(F.regexp_replace(path, "^/+", ""), "/+$", "")
    return fs, folder


def scan_targets(configs: DataFrame, containers: DataFrame) -> DataFrame:
    """One row per distinct scan root (config, storage type, account, container, folder)."""
    blob = configs.where(F.col("storage_type") != "azure_datalake")
    named = blob.where(F.size("containers") > 0).select(
        "config_id", "storage_type", "account", F.explode("containers").alias("container"), "folders"
    )
    known = containers.select("account", "storage_type", "container").distinct()
    every = blob.where(F.coalesce(F.size("containers"), F.lit(0)) <= 0).join(
        known, ["account", "storage_type"]
    ).select("config_id", "storage_type", "account", "container", "folders")
    blob_roots = named.unionByName(every).select(
        "config_id", "storage_type", "account", "container",
        F.explode(F.when(F.coalesce(F.size("folders"), F.lit(0)) > 0, F.col("folders")).otherwise(F.array(F.lit("")))).alias("folder"),
    ).withColumn("folder", _folder(F.col("folder")))
    lake = configs.where(F.col("storage_type") == "azure_datalake").select(
        "config_id", "storage_type", "account", F.explode("datalake_paths").alias("uri")
    )
    fs, folder = lake_root(F.col("uri"))
    lake_roots = lake.select("config_id", "storage_type", "account", fs.alias("container"), folder.alias("folder"))
    return blob_roots.unionByName(lake_roots).distinct()


def _config_rules(configs: DataFrame) -> DataFrame:
    """One rule per (config, container or any, folder prefix or any), with extensions."""
    blob = configs.where(F.col("storage_type") != "azure_datalake").select(
        "config_id", "storage_type", "account", "file_extensions",
        F.explode_outer(F.when(F.size("containers") > 0, F.col("containers"))).alias("container"),
        F.explode_outer(F.when(F.size("folders") > 0, F.col("folders"))).alias("folder"),
    ).withColumn("folder", _folder(F.col("folder")))
    lake = configs.where(F.col("storage_type") == "azure_datalake").select(
        "config_id", "storage_type", "account", "file_extensions", F.explode("datalake_paths").alias("uri")
    )
    fs, folder = lake_root(F.col("uri"))
    lake = lake.select("config_id", "storage_type", "account", "file_extensions", fs.alias("container"), folder.alias("folder"))
    return blob.unionByName(lake).withColumnRenamed("container", "rule_container")


def passing_configs(keys: DataFrame, configs: DataFrame) -> DataFrame:
    """Pair each key row with every config whose root and extensions admit it."""
    rules = _config_rules(configs)
    joined = keys.join(rules, ["account", "storage_type"])
    path = F.col("full_path")
    ok_container = F.col("rule_container").isNull() | (F.col("rule_container") == F.col("container"))
    ok_folder = F.col("folder").isNull() | (F.col("folder") == "") | path.startswith(F.concat(F.col("folder"), F.lit("/")))
    exts = F.col("file_extensions")
    ok_ext = exts.isNull() | (F.size(exts) == 0) | F.exists(exts, lambda e: F.lower(path).endswith(F.lower(e)))
    return joined.where(ok_container & ok_folder & ok_ext).drop("rule_container", "folder", "file_extensions")


def inventory_filter(listings: DataFrame, configs: DataFrame) -> DataFrame:
    """Per-scan files that lie under a configured root with an allowed extension."""
    keys = file_rows(listings).select(*SAMPLE_KEY).distinct()
    return passing_configs(keys, configs).groupBy(*SAMPLE_KEY).agg(F.min("config_id").alias("config_id"))


def with_smallest_config(files: DataFrame, configs: DataFrame) -> DataFrame:
    """The files that a scan setting admits, with the smallest such setting."""
    return passing_configs(files, configs).groupBy(*files.columns).agg(F.min("config_id").alias("config_id"))


def passing_inventory(listings: DataFrame, configs: DataFrame) -> DataFrame:
    """The inventory rows that ``inventory_filter`` passes, with their smallest config, from one read of the listings."""
    return with_smallest_config(file_inventory(listings), configs)


def infer_env_type(listings: DataFrame, configs: DataFrame) -> DataFrame:
    """Environment label of each passing per-scan file: configured value, else name rule."""
    cfg = configs.select("config_id", F.col("env_type").alias("_cfg_env"))
    d = passing_inventory(listings, configs).join(cfg, "config_id")
    return d.select(
        *SAMPLE_KEY,
        env_type_label(F.col("_cfg_env"), F.col("account"), F.col("container"), F.col("folder_path")).alias("env_type"),
    )


def files_under_roots(files: DataFrame, roots: DataFrame) -> DataFrame:
    """Each file paired with every scan root that it lies under."""
    return files.join(roots, ["storage_type", "account", "container"]).where(
        (F.col("folder") == "") | F.col("full_path").startswith(F.concat(F.col("folder"), F.lit("/")))
    )


def scan_root_coverage(configs: DataFrame, containers: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct files found under every scan root, zero for empty roots."""
    roots = scan_targets(configs, containers)
    files = file_rows(listings).groupBy(*FILE_KEY).agg(F.max("listed_at").alias("_last"))
    under = files_under_roots(files, roots)
    keys = ["config_id", "storage_type", "account", "container", "folder"]
    counts = under.groupBy(*keys).agg(F.count(F.lit(1)).alias("files"), F.max("_last").alias("last_listed_at"))
    return roots.join(counts, keys, "left").select(
        *keys, F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"), "last_listed_at"
    )


def scan_targets_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_targets(read_table(spark, root, "scan_configs"), read_table(spark, root, "storage_containers"))


def inventory_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory_filter(read_table(spark, root, "listings"), read_table(spark, root, "scan_configs"))


def infer_env_type_job(spark: SparkSession, root: str) -> DataFrame:
    return infer_env_type(read_table(spark, root, "listings"), read_table(spark, root, "scan_configs"))


def scan_root_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_root_coverage(
        read_table(spark, root, "scan_configs"), read_table(spark, root, "storage_containers"),
        read_table(spark, root, "listings"),
    )
