"""The timeline of every catalog record, for auditors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.jsondoc import iso_to_utc_ntz, json_field
from lakewarden.functions.text import trim_ws
from lakewarden.operators.history import scan_change_log
from lakewarden.operators.ordered import running_sum
from lakewarden.operators.review import valid_decisions
from lakewarden.sources.tables import read_table

# Decisions are stored as a verb in requests and as its participle in the history.
DECIDED = {"approve": "approved", "approved": "approved", "reject": "rejected", "rejected": "rejected"}


def _decided(action: Column) -> Column:
    event = F.lit(None).cast("string")
    for said, name in DECIDED.items():
        event = F.when(action == said, F.lit(name)).otherwise(event)
    return event


def _events(rows: DataFrame, at: str | Column, event: str | Column, ref: str | None = None, actor: Column | None = None) -> DataFrame:
    return rows.select(
        "id", (F.col(at) if isinstance(at, str) else at).alias("at"), (F.lit(event) if isinstance(event, str) else event).alias("event"),
        (F.col(ref) if ref else F.lit(None)).cast("bigint").alias("ref"),
        (F.lit(None) if actor is None else actor).cast("string").alias("actor"))


def file_audit_trail(
    listings: DataFrame, configs: DataFrame, catalog: DataFrame, decisions: DataFrame, deliveries: DataFrame,
) -> DataFrame:
    """Discovery, content changes, decisions and mails of every catalog record, numbered in time order.

    A record with very many events is numbered day by day, not in one task.
    """
    ids = catalog.select("id")
    changes = scan_change_log(listings, configs, catalog).where("change = 'content_changed' and stored_id is not null")
    stored = F.from_json(json_field(F.col("approval_workflow"), "$.history"), "array<struct<action: string, at: string, by: string>>")
    history = catalog.select("id", F.inline(stored)).where(_decided(F.col("action")).isNotNull())
    fresh = valid_decisions(decisions, catalog).withColumnRenamed("discovery_id", "id").where(_decided(F.col("action")).isNotNull())
    mails = deliveries.where("status = 'delivered'").select("delivery_id", "sent_at", F.explode("discovery_ids").alias("id"))
    parts = [
        _events(catalog, "discovered_at", "discovered"),
        _events(changes.withColumnRenamed("stored_id", "id"), "listed_at", "changed", "scan_id"),
        _events(history, iso_to_utc_ntz(F.col("at")), _decided(F.col("action")), actor=F.col("by")),
        _events(fresh, "at", _decided(F.col("action")), "review_id", trim_ws(F.col("reviewer"))),
        _events(catalog.where("notification_sent_at is not null"), "notification_sent_at", "notified"),
        _events(mails.dropDuplicates(["delivery_id", "id"]).join(ids, "id", "left_semi"), "sent_at", "notified", "delivery_id"),
    ]
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    day = F.coalesce(F.datediff(F.to_date("at"), F.lit("1970-01-01").cast("date")), F.lit(-(2**31)))
    numbered = running_sum(events.withColumn("_one", F.lit(1)), ["id"], ["at", "event", "ref", "actor"], "_one", day, "seq")
    return numbered.select("id", F.col("seq").cast("bigint").alias("seq"), "at", "event", "ref", "actor")


def file_audit_trail_job(spark: SparkSession, root: str) -> DataFrame:
    tables = ("listings", "scan_configs", "data_discovery", "review_decisions", "mail_deliveries")
    return file_audit_trail(*[read_table(spark, root, t) for t in tables])
