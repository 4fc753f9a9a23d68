"""Notification digests of new files, delivery marking and missed notices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.timeutil import micros_between, ntz
from lakewarden.functions.jsondoc import json_field
from lakewarden.functions.text import trim_ws
from lakewarden.operators.catalog import scrubbed_catalog, write_snapshot
from lakewarden.operators.ordered import global_position
from lakewarden.session import work_dir
from lakewarden.sources.sinks import write_table
from lakewarden.sources.tables import read_table

AS_OF = dt.datetime(2024, 1, 1)
LOOKBACK_MINUTES = 20
DEFAULT_RECIPIENTS = ["data-gov@example.com", " ", "lake-owners@example.org"]


def _since(as_of: dt.datetime, minutes: int):
    return ntz(as_of - dt.timedelta(minutes=minutes))


def notification_digest(catalog: DataFrame, as_of: dt.datetime = AS_OF, lookback_minutes: int = LOOKBACK_MINUTES, base_link: str = "") -> DataFrame:
    """Unnotified files found in the look-back window, newest first, with subject and links."""
    rows = catalog.where(F.col("notification_sent_at").isNull() & (F.col("discovered_at") >= _since(as_of, lookback_minutes)))
    rows = rows.select(
        "id", F.coalesce(json_field(F.col("file_metadata"), "$.basic.name"), F.lit("unknown")).alias("file_name"),
        "storage_path", "environment", "data_source_type", "discovered_at",
    )
    n = rows.select(F.count(F.lit(1))).scalar()
    placed = global_position(rows, [F.col("discovered_at").desc(), F.col("id").asc()])
    return placed.select(
        "id", F.col("position").cast("int").alias("position"), "file_name", "storage_path", "environment", "data_source_type",
        F.date_format("discovered_at", "yyyy-MM-dd HH:mm:ss").alias("discovered_text"),
        F.concat(F.lit(base_link + "/discovery?id="), F.col("id").cast("string")).alias("link"),
        F.concat(F.lit("New Data Discovered - "), n.cast("string"), F.lit(" file(s)")).alias("subject"),
    )


def clean_recipients(recipients: Sequence[str]) -> list[str]:
    """Trimmed, non-blank, first occurrence of exact repeats, order kept."""
    out: list[str] = []
    for r in recipients:
        r = (r or "").strip()
        if r and r not in out:
            out.append(r)
    return out


def mark_notified(deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Send time and recipients for unnotified catalog ids named by a delivered mail."""
    ok = deliveries.where(F.col("status") == "delivered").select(
        "delivery_id", "sent_at", "recipients", F.explode("discovery_ids").alias("id")
    ).dropDuplicates(["delivery_id", "id"])
    first = ok.groupBy("id").agg(F.min_by(F.struct("sent_at", "recipients"), F.struct("sent_at", "delivery_id")).alias("_d"))
    open_rows = catalog.where(F.col("notification_sent_at").isNull()).select("id")
    d = first.join(open_rows, "id")
    recips = F.array_distinct(F.filter(F.transform("_d.recipients", trim_ws), lambda r: r.isNotNull() & (r != "")))
    return d.select("id", F.col("_d.sent_at").alias("notification_sent_at"), recips.alias("recipients"))


def apply_notifications(catalog: DataFrame, marks: DataFrame) -> DataFrame:
    """The catalog with send time and recipients stamped on the marked ids."""
    m = marks.select("id", F.col("notification_sent_at").alias("_sent"), F.col("recipients").alias("_to"))
    d = catalog.join(m, "id", "left")
    return d.withColumn("notification_sent_at", F.coalesce(F.col("notification_sent_at"), F.col("_sent"))).withColumn(
        "notification_recipients", F.when(F.col("_sent").isNotNull(), F.to_json(F.col("_to"))).otherwise(F.col("notification_recipients"))
    ).select(*catalog.columns)


def missed_notifications(catalog: DataFrame, as_of: dt.datetime = AS_OF, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    rows = catalog.where(F.col("notification_sent_at").isNull() & (F.col("discovered_at") < _since(as_of, lookback_minutes)))
    age = F.floor(micros_between(F.col("discovered_at"), ntz(as_of)) / 60_000_000)
    return rows.select("id", "discovered_at", age.cast("bigint").alias("age_minutes"))


def notification_run(
    catalog: DataFrame, deliveries: DataFrame, out_dir: str, recipients: Sequence[str] = DEFAULT_RECIPIENTS,
    as_of: dt.datetime = AS_OF, lookback_minutes: int = LOOKBACK_MINUTES, base_link: str = "",
) -> DataFrame:
    """Hand the digest over for sending and stamp the catalog rows whose mail was delivered.

    The digest goes to ``<out_dir>/outbox``, from where a mail relay sends it;
    ``deliveries`` records what became of each mail.  Only digest rows with a
    successful delivery get its time and recipients in the new snapshot
    ``<out_dir>/catalog``; the others stay open for a later run.  Without
    recipients nothing is handed over and nothing is stamped.
    """
    to = clean_recipients(recipients)
    digest = notification_digest(catalog, as_of, lookback_minutes, base_link)
    if not to:
        return digest.agg(F.count(F.lit(1)).alias("files")).select(
            "files", F.array().cast("array<string>").alias("recipients"), F.lit(0).cast("bigint").alias("marked"), F.lit(False).alias("sent"))
    outbox = write_table(digest, f"{out_dir}/outbox")
    marks = write_table(mark_notified(deliveries, catalog).join(outbox.select("id"), "id", "left_semi"), f"{out_dir}/marks")
    if not marks.isEmpty():
        write_snapshot(scrubbed_catalog(apply_notifications(catalog, marks)).drop("container"), f"{out_dir}/catalog")
    counts = outbox.select("id", F.lit(0).alias("marked")).union(marks.select("id", F.lit(1)))
    marked = F.coalesce(F.sum("marked"), F.lit(0)).cast("bigint")
    return counts.agg(F.count_if(F.col("marked") == 0).alias("files"), marked.alias("marked")).select(
        "files", F.array(*map(F.lit, to)).alias("recipients"), "marked", (F.col("marked") > 0).alias("sent"))


# ---- jobs over a table folder -------------------------------------------------

def notification_digest_job(spark: SparkSession, root: str) -> DataFrame:
    return notification_digest(read_table(spark, root, "data_discovery"))


def mark_notified_job(spark: SparkSession, root: str) -> DataFrame:
    return mark_notified(read_table(spark, root, "mail_deliveries"), read_table(spark, root, "data_discovery"))


def notification_run_job(spark: SparkSession, root: str) -> DataFrame:
    return notification_run(
        read_table(spark, root, "data_discovery"), read_table(spark, root, "mail_deliveries"), work_dir(spark, "notification_run"))


def missed_notifications_job(spark: SparkSession, root: str) -> DataFrame:
    return missed_notifications(read_table(spark, root, "data_discovery"))
