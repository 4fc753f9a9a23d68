"""Review folding and notification windows."""

import datetime as dt

from jobs import table
from lakewarden.operators import notify
from test_catalog import stored


def decision(rid, i, action, at, reviewer="rev", role=None):
    return {"review_id": rid, "discovery_id": i, "action": action, "reviewer": reviewer, "at": at, "role": role}


def test_digest_boundary(spark):
    as_of = dt.datetime(2024, 1, 1)
    a, b = stored(1, "a"), stored(2, "b")
    a["discovered_at"] = as_of - dt.timedelta(minutes=20)
    b["discovered_at"] = as_of - dt.timedelta(minutes=20, seconds=1)
    c = table(spark, "data_discovery", [a, b])
    got = notify.notification_digest(c, as_of).collect()
    assert [r["id"] for r in got] == [1]
    assert got[0]["subject"] == "New Data Discovered - 1 file(s)" and got[0]["link"] == "/discovery?id=1"
    assert [r["id"] for r in notify.missed_notifications(c, as_of).collect()] == [2]


def test_no_recipients_sends_nothing(spark, tmp_path):
    a = stored(1, "a")
    a["discovered_at"] = dt.datetime(2023, 12, 31, 23, 59)
    c = table(spark, "data_discovery", [a])
    mails = table(spark, "mail_deliveries", [mail(1, [1])])
    r = notify.notification_run(c, mails, str(tmp_path / "run"), recipients=[" ", ""]).first()
    assert tuple(r) == (1, [], 0, False)
    assert not (tmp_path / "run").exists()


def mail(delivery_id, ids, status="delivered", minutes=0):
    sent_at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)
    return {"delivery_id": delivery_id, "discovery_ids": ids, "recipients": ["x@example.org", " "], "sent_at": sent_at, "status": status}


def test_only_delivered_files_are_marked_and_only_once(spark, tmp_path):
    found = [stored(i, f"f{i}") for i in range(1, 5)]
    for f in found[:3]:
        f["discovered_at"] = dt.datetime(2023, 12, 31, 23, 50)
    c = table(spark, "data_discovery", found)
    mails = table(spark, "mail_deliveries", [mail(1, [1, 4], minutes=5), mail(2, [2], "failed"), mail(3, [1, 99], minutes=3)])
    r = notify.notification_run(c, mails, str(tmp_path / "one"), recipients=["x@example.org", "x@example.org"]).first()
    assert tuple(r) == (3, ["x@example.org"], 1, True)
    marked = spark.read.parquet(str(tmp_path / "one" / "catalog"))
    sent = {x.id: x.notification_sent_at for x in marked.collect()}
    assert sent == {1: dt.datetime(2024, 1, 1, 0, 3), 2: None, 3: None, 4: None}
    again = notify.notification_run(marked, mails, str(tmp_path / "two")).first()
    assert (again.files, again.marked, again.sent) == (2, 0, False)
