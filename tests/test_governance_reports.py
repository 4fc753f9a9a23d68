"""Redaction, audit trail, classification and per-column reports on small invented tables."""

import datetime as dt
import json

from jobs import table
from lakewarden.operators import audit, pii
from lakewarden.operators.profiling import profiled_samples
from test_catalog import CONFIG, listing, sample, stored


def test_audit_trail_orders_all_events(spark):
    row = stored(1, "a.csv")
    # Made-up reviewers and decisions.
    row["approval_workflow"] = json.dumps({"history": [{"action": "approved", "by": "ann", "at": "2024-01-02T00:00:00Z"}]})
    c = table(spark, "data_discovery", [row, stored(2, "b.csv")])
    lst = table(spark, "listings", [listing("a.csv", scan=1), listing("a.csv", scan=2, size=11), listing("a.csv", scan=3, size=11)])
    decisions = table(spark, "review_decisions", [
        {"review_id": 9, "discovery_id": 1, "action": "reject", "reviewer": " bob ", "at": dt.datetime(2024, 1, 3)}] * 2)
    mails = table(spark, "mail_deliveries", [
        {"delivery_id": 5, "sent_at": dt.datetime(2024, 1, 3), "status": "delivered", "discovery_ids": [1, 1, 77], "recipients": ["x"]}])
    got = audit.file_audit_trail(lst, table(spark, "scan_configs", CONFIG), c, decisions, mails)
    assert sorted((r["id"], r["seq"], r["event"], r["ref"], r["actor"]) for r in got.collect()) == [
        (1, 1, "discovered", None, None), (1, 2, "changed", 2, None), (1, 3, "approved", None, "ann"),
        (1, 4, "notified", 5, None), (1, 5, "rejected", 9, "bob"), (2, 1, "discovered", None, None)]


def test_detector_findings_replace_name_rules(spark):
    p = profiled_samples(table(spark, "file_samples", [
        sample("a.csv", b"middle_name,dob\n"), sample("b.csv", b"account_number,zip\n"), sample("c.bin", b"x")]))
    got = {r["full_path"]: tuple(r)[5:] for r in pii.detector_classification(p).collect()}
    assert got == {"a.csv": (["DateOfBirth", "Person"], 1, 1, "Restricted"), "b.csv": (["Address", "BankAccount"], 1, 1, "Confidential"),
                   "c.bin": ([], 0, 0, "Internal")}
    plain = pii.detector_classification(p, {}, pii.NAME_RULES).select("full_path", "classification")
    assert plain.exceptAll(pii.classify_files(p).select("full_path", "classification")).count() == 0


def test_join_candidates(spark):
    files = [sample("a.csv", b"ID,other\n1,x\n2,y\n3,z\n"), sample("b.csv", b"ref,id\n1,9\n2,9\n7,9\n")]
    got = [tuple(r) for r in pii.join_candidates(table(spark, "file_samples", files * 2)).collect()]
    assert got == [("id", "ref", 4, 3, 2, 2 / 3)]


def test_entity_counts_and_environments(spark):
    # Made-up mail addresses.
    docs = table(spark, "documents", [{"doc_id": 1, "text": "a@b.co c@d.co", "lang": "en", "source": "s"}, {"doc_id": 2, "text": None}])
    assert [tuple(r) for r in pii.pii_entity_counts(docs).collect()] == [("en", "s", "Email", 2, 1)]
    p = profiled_samples(table(spark, "file_samples", [sample("a.csv", b"email\n"), sample("b.csv", b"id\n")]))
    lst, cfg = table(spark, "listings", [listing("a.csv"), listing("b.csv")]), table(spark, "scan_configs", [{**CONFIG[0], "env_type": "production"}])
    rows = pii.sensitive_files_by_environment(p, lst, cfg).collect()
    assert {(r["account"], r["classification"], r["files"]) for r in rows} == {("acct", "Confidential", 1), ("acct", "Internal", 1)}
