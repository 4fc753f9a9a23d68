"""The whole governance cycle: scans, review decisions and delivered mails of a period in one catalog snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.operators.catalog import AS_OF, catalog_merge, scrubbed_catalog, stored_recipients, write_snapshot
from lakewarden.operators.notify import apply_notifications, mark_notified
from lakewarden.operators.review import fresh_decisions, validated_decisions, with_decisions
from lakewarden.session import work_dir
from lakewarden.sources.sinks import write_table
from lakewarden.sources.tables import read_table


def governance_cycle(
    listings: DataFrame, configs: DataFrame, decisions: DataFrame, deliveries: DataFrame, catalog: DataFrame, out_dir: str,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Merge scanned files, apply decisions and stamp delivered mails; returns the new snapshot.

    The three parts change different fields, and each is judged against the
    catalog as it was before, so their order has no effect.  Decisions that
    fail validation go to ``<out_dir>/invalid_decisions``.  The snapshot is one
    write at the end: a failure before it leaves no new catalog.
    """
    invalid = validated_decisions(decisions, catalog).where(F.col("invalid_reason").isNotNull())
    write_table(invalid, f"{out_dir}/invalid_decisions")
    merged = catalog_merge(listings, configs, catalog, as_of)
    reviewed = with_decisions(merged, fresh_decisions(decisions, catalog))
    marked = apply_notifications(reviewed, mark_notified(deliveries, catalog))
    return write_snapshot(scrubbed_catalog(marked), f"{out_dir}/catalog")


def governance_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after one cycle; ``stored_id`` is null for files that it did not hold before."""
    catalog = read_table(spark, root, "data_discovery")
    snapshot = governance_cycle(
        read_table(spark, root, "listings"), read_table(spark, root, "scan_configs"),
        read_table(spark, root, "review_decisions"), read_table(spark, root, "mail_deliveries"), catalog,
        work_dir(spark, "governance_cycle"))
    return snapshot.join(catalog.select("id", F.col("id").alias("stored_id")), "id", "left").select(
        "stored_id", "id", "storage_type", "storage_identifier", "container", "storage_path", "file_size_bytes",
        "file_last_modified", "status", "approval_status", "is_visible", "notification_sent_at",
        stored_recipients(F.col("notification_recipients")).alias("recipients"), "updated_at")
