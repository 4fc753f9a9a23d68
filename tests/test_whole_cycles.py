"""The governance cycle and the discovery that starts from storage."""

import datetime as dt
import json
import os

from jobs import table
from test_catalog import CONFIG, listing, stored

from lakewarden.plans.governance import governance_cycle

LATER = dt.datetime(2024, 1, 20)


def test_governance_cycle_applies_all_parts_and_settles(spark, tmp_path):
    catalog = table(spark, "data_discovery", [stored(1, "a.csv"), stored(2, "b.csv")])
    parts = (
        table(spark, "listings", [listing("a.csv", size=77), listing("new.csv")]), table(spark, "scan_configs", CONFIG),
        table(spark, "review_decisions", [
            {"review_id": 1, "discovery_id": 2, "action": "reject", "reviewer": "ann", "at": LATER},
            {"review_id": 1, "discovery_id": 2, "action": "reject", "reviewer": "ann", "at": LATER},
            {"review_id": 2, "discovery_id": 99, "action": "approve", "reviewer": "ann", "at": LATER}]),
        table(spark, "mail_deliveries", [
            {"delivery_id": 1, "sent_at": LATER, "status": "delivered", "recipients": [" x@example.com ", ""], "discovery_ids": [1, 1, 99]}]),
    )
    once = governance_cycle(*parts, catalog, str(tmp_path / "1")).drop("container")
    rows = {r["storage_path"]: r for r in once.collect()}
    assert len(rows) == 3
    assert rows["a.csv"]["file_size_bytes"] == 77 and rows["a.csv"]["notification_sent_at"] == LATER
    assert json.loads(rows["a.csv"]["notification_recipients"]) == ["x@example.com"]
    assert (rows["b.csv"]["status"], rows["b.csv"]["is_visible"], rows["b.csv"]["updated_at"]) == ("rejected", False, LATER)
    history = json.loads(rows["b.csv"]["approval_workflow"])["history"]
    assert [(h["review_id"], h["action"]) for h in history] == [(1, "rejected")]
    assert (rows["new.csv"]["status"], rows["new.csv"]["notification_sent_at"]) == ("pending", None)
    assert [r["review_id"] for r in spark.read.parquet(str(tmp_path / "1" / "invalid_decisions")).collect()] == [2]

    again = governance_cycle(*parts, once.select(*catalog.columns), str(tmp_path / "2")).select(*once.columns)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))
