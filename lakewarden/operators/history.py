"""Scan history: per-scan change log and the catalog replayed scan by scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden import FILE_KEY, SAMPLE_KEY
from lakewarden.functions.hashing import key_id
from lakewarden.operators.catalog import chosen_catalog_rows
from lakewarden.operators.ordered import previous_values
from lakewarden.operators.targets import passing_inventory
from lakewarden.session import work_dir
from lakewarden.sources.sinks import write_table
from lakewarden.sources.tables import read_table


def scan_change_log(listings: DataFrame, configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """new, content_changed or unchanged for every passing file in every scan, in time order.

    The row before is found per (file, day) with a small per-day tail table,
    so a file listed in every scan does not put all its rows in one task.
    """
    rows = passing_inventory(listings, configs).select(*SAMPLE_KEY, "size", "last_modified", "listed_at")
    stored = chosen_catalog_rows(catalog).select(
        *FILE_KEY, F.col("id").alias("stored_id"), F.col("file_size_bytes").alias("_s_size"),
        F.col("file_last_modified").alias("_s_lm"),
    )
    d = previous_values(rows, FILE_KEY, ["listed_at", "scan_id"], ["size", "last_modified"], F.to_date("listed_at"))
    d = d.join(stored, FILE_KEY, "left")
    ref_size = F.when(F.col("_has_prev"), F.col("prev_size")).otherwise(F.col("_s_size"))
    ref_lm = F.when(F.col("_has_prev"), F.col("prev_last_modified")).otherwise(F.col("_s_lm"))
    differs = ~F.col("size").eqNullSafe(ref_size) | ~F.col("last_modified").eqNullSafe(ref_lm)
    change = (
        F.when(~F.col("_has_prev") & F.col("stored_id").isNull(), F.lit("new"))
        .when(differs, F.lit("content_changed"))
        .otherwise(F.lit("unchanged"))
    )
    return d.select(*SAMPLE_KEY, "listed_at", change.alias("change"), "size", "last_modified", "stored_id")


def _batch_effects(log: DataFrame) -> DataFrame:
    """Per batch and file: its last observation and what the batch changed."""
    touched = F.col("change").isin("new", "content_changed")
    return log.groupBy("_batch", *FILE_KEY).agg(
        F.max_by(F.struct("size", "last_modified"), F.struct("listed_at", "scan_id")).alias("_last"),
        F.min(F.when(F.col("change") == "new", F.col("listed_at"))).alias("_new_at"),
        F.max(F.when(touched, F.col("listed_at"))).alias("_touched_at"),
        F.count_if(F.col("change") == "content_changed").alias("_changes"),
    )


def _fold(state: DataFrame | None, effects: DataFrame) -> DataFrame:
    e = effects.select(
        *FILE_KEY, F.col("_last.size").alias("e_size"), F.col("_last.last_modified").alias("e_lm"),
        F.col("_new_at").alias("e_new_at"), F.col("_touched_at").alias("e_touched"), F.col("_changes").alias("e_changes"),
    )
    if state is None:
        return e.select(
            *FILE_KEY, F.col("e_size").alias("file_size_bytes"), F.col("e_lm").alias("file_last_modified"),
            F.col("e_new_at").alias("new_at"), F.col("e_touched").alias("touched_at"), F.col("e_changes").cast("bigint").alias("changes"),
        )
    d = state.join(e, FILE_KEY, "full_outer")
    return d.select(
        *FILE_KEY,
        F.coalesce("e_size", "file_size_bytes").alias("file_size_bytes"),
        F.when(F.col("e_size").isNotNull() | F.col("e_lm").isNotNull(), F.col("e_lm")).otherwise(F.col("file_last_modified")).alias("file_last_modified"),
        F.coalesce("new_at", "e_new_at").alias("new_at"),
        F.coalesce("e_touched", "touched_at").alias("touched_at"),
        (F.coalesce("changes", F.lit(0)) + F.coalesce("e_changes", F.lit(0))).cast("bigint").alias("changes"),
    )


def catalog_replay(listings: DataFrame, configs: DataFrame, catalog: DataFrame, out_dir: str, batch_days: int = 7) -> DataFrame:
    """Fold the scans into the catalog one time batch at a time, in time order.

    A batch holds the scans of ``batch_days`` consecutive days.  The effects of
    all batches are computed in one pass over the change log and written in
    one folder per batch.  Each batch's effects are
    joined onto the previous snapshot and written as a new snapshot, which
    also cuts the plan lineage; the last snapshot is the catalog after the
    last scan.  The loop runs once per batch, not once per file or scan.
    """
    spark = listings.sparkSession
    batch_no = F.floor(F.datediff(F.to_date("listed_at"), F.lit("1970-01-01").cast("date")) / batch_days)
    effects = _batch_effects(scan_change_log(listings, configs, catalog).withColumn("_batch", batch_no))
    effects = write_table(effects.hint("rebalance", "_batch"), f"{out_dir}/effects", ["_batch"])
    batches = [r[0] for r in effects.select("_batch").distinct().orderBy("_batch").collect()]
    state = None
    for i, b in enumerate(batches):
        state = write_table(_fold(state, effects.where(F.col("_batch") == b)), f"{out_dir}/snapshot-{i:05d}")
    if state is None:
        state = spark.createDataFrame([], _fold(None, effects).schema)
    keyed = catalog.select("id", "discovered_at", "last_checked_at")
    ids = chosen_catalog_rows(catalog).select(*FILE_KEY, F.col("id").alias("_sid")).join(
        keyed.withColumnRenamed("id", "_sid"), "_sid"
    )
    d = state.join(ids, FILE_KEY, "left")
    return d.select(
        *FILE_KEY,
        F.coalesce(F.col("_sid"), key_id(*[F.col(c) for c in FILE_KEY])).alias("id"),
        F.when(F.col("_sid").isNotNull(), F.col("discovered_at")).otherwise(F.col("new_at")).alias("discovered_at"),
        "file_size_bytes", "file_last_modified",
        F.coalesce(F.col("touched_at"), F.col("last_checked_at")).alias("last_checked_at"),
        "changes",
    )


def scan_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    d = scan_change_log(read_table(spark, root, "listings"), read_table(spark, root, "scan_configs"), read_table(spark, root, "data_discovery"))
    return d.select(*SAMPLE_KEY, "listed_at", "change")


def catalog_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_replay(
        read_table(spark, root, "listings"), read_table(spark, root, "scan_configs"),
        read_table(spark, root, "data_discovery"), work_dir(spark, "catalog_replay"),
    )
