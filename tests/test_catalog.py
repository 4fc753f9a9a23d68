"""Change detection, merge, records and snapshot rules on small invented catalogs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobs import table
from lakewarden.functions.jsondoc import json_ok
from lakewarden.operators import catalog as cat

T0 = dt.datetime(2024, 1, 1, 0, 0)


def listing(path, scan=1, size=10, lm=T0, container="raw", account="acct", at=None, etag='"e1"', folder=""):
    return {
        "scan_id": scan, "listed_at": at or T0 + dt.timedelta(minutes=scan), "received_at": at or T0 + dt.timedelta(minutes=scan),
        "storage_type": "azure_blob", "account": account, "container": container, "folder_path": folder,
        "full_path": path, "name": path.rsplit("/", 1)[-1], "size": size, "last_modified": lm, "etag": etag, "metadata": {},
    }


def stored(i, path, size=10, lm=T0, container="raw", status="pending", schema=None, location=None):
    loc = location if location is not None else json.dumps(
        {"type": "azure_blob", "path": path, "connection": {"account_name": "acct"}, "container": {"name": container}}
    )
    return {
        "id": i, "storage_location": loc, "storage_type": "azure_blob", "storage_path": path, "storage_identifier": "acct",
        "file_metadata": "{}", "file_name": path, "file_size_bytes": size, "file_last_modified": lm,
        "schema_json": json.dumps({"columns": schema or []}), "schema_hash": "h", "discovered_at": T0 - dt.timedelta(days=1),
        "last_checked_at": T0 - dt.timedelta(days=1), "status": status, "is_visible": True, "is_active": True,
        "created_at": T0, "updated_at": T0,
    }


CONFIG = [{"config_id": 1, "account": "acct", "storage_type": "azure_blob", "containers": [], "folders": [],
           "datalake_paths": [], "file_extensions": None, "environment": "prod", "env_type": "", "data_source_type": "x"}]


def sample(path, data, scan=1):
    return {"scan_id": scan, "sampled_at": T0, "storage_type": "azure_blob", "account": "acct", "container": "raw",
            "full_path": path, "etag": "e1", "byte_offset": 0, "sample": data, "error": None}


def test_four_change_cases(spark):
    lst = table(spark, "listings", [listing("new.csv"), listing("schema.csv"), listing("content.csv", size=11), listing("same.csv")])
    c = table(spark, "data_discovery", [
        stored(1, "schema.csv", schema=[{"name": "id", "type": "int64", "nullable": True}]),
        stored(2, "content.csv"), stored(3, "same.csv"),
    ])
    s = table(spark, "file_samples", [sample("schema.csv", b"id,email\n1,a@b.co\n"), sample("same.csv", b"")])
    got = {r["full_path"]: (r["change"], r["should_write"], r["schema_changed"])
           for r in cat.detect_changes(lst, table(spark, "scan_configs", CONFIG), s, c).collect()}
    assert got == {
        "new.csv": ("new", True, False), "schema.csv": ("schema_changed", True, True),
        "content.csv": ("content_changed", False, False), "same.csv": ("unchanged", False, False),
    }


def test_merge_twice_equals_once(spark):
    lst = table(spark, "listings", [listing("a.csv", size=5), listing("b.csv"), listing("a.csv", scan=2, size=6)])
    c = table(spark, "data_discovery", [stored(1, "b.csv", size=9), stored(2, "old.csv")])
    cfg = table(spark, "scan_configs", CONFIG)
    once = cat.catalog_merge(lst, cfg, c)
    twice = cat.catalog_merge(lst, cfg, once)
    cols = ["id", "storage_path", "file_size_bytes", "file_last_modified", "status", "discovered_at", "last_checked_at", "updated_at"]
    a = sorted(tuple(r) for r in once.select(*cols).collect())
    assert a == sorted(tuple(r) for r in twice.select(*cols).collect())
    rows = {r["storage_path"]: r for r in once.collect()}
    assert rows["a.csv"]["file_size_bytes"] == 6 and rows["a.csv"]["status"] == "pending"
    assert rows["b.csv"]["file_size_bytes"] == 10 and rows["b.csv"]["last_checked_at"] == cat.AS_OF
    assert rows["old.csv"]["last_checked_at"] == T0 - dt.timedelta(days=1)


def test_same_path_in_two_containers_is_two_files(spark):
    lst = table(spark, "listings", [listing("x.csv", container="raw"), listing("x.csv", container="other")])
    c = table(spark, "data_discovery", [stored(1, "x.csv", container="raw")])
    got = {r["container"]: r["id"] for r in cat.catalog_lookup(lst, c).collect()}
    assert got == {"raw": 1, "other": None}


def test_lookup_keeps_lowest_id_and_skips_bad_json(spark):
    lst = table(spark, "listings", [listing("x.csv")])
    c = table(spark, "data_discovery", [stored(7, "x.csv"), stored(3, "x.csv"), stored(1, "x.csv", location='{"type": "azure_blob", "container": {"name": "raw"')])
    assert [r["id"] for r in cat.catalog_lookup(lst, c).collect()] == [3]


def test_import_strips_credentials_and_flags_bad_json(spark):
    # Made-up connection string, invented for the test.
    loc = json.dumps({"type": "azure_blob", "path": "p", "connection": {"connection_string": "AccountName=acct;AccountKey=c2VjcmV0;", "account_name": "acct"}, "container": {"name": "raw"}})
    row = stored(1, "p", location=loc)
    row["approval_workflow"] = '{"history": [{"a": 1}, {"a": 2}'
    row["notification_recipients"] = '["a@x.org", " ", "b@x.org"]'
    c = table(spark, "data_discovery", [row])
    d = cat.catalog_import(c).first()
    assert d["bad_json"] == ["approval_workflow"]
    assert d["has_credentials"] and d["recipients"] == ["a@x.org", "b@x.org"] and d["history_count"] == 0
    scrubbed = cat.scrubbed_catalog(c).first()["storage_location"]
    assert "c2VjcmV0" not in scrubbed and json.loads(scrubbed)["container"]["name"] == "raw"


def test_snapshot_write_rejects_bad_status(spark, tmp_path):
    c = table(spark, "data_discovery", [stored(1, "a"), stored(2, "b", status="lost")])
    with pytest.raises(Exception):
        cat.write_snapshot(c, str(tmp_path / "snap"))
    assert not (tmp_path / "snap" / "_SUCCESS").exists()


def test_json_text_must_end_with_its_document(spark):
    texts = {'{"a":1}': True, '{"a":1,"a":2}': True, "[1,2]": True, "7": True, '{"a":1} x': False, '{"a":1}}': False,
             "[1,2] x": False, "1] x": False, "1} x": False, '{"a":': False, "": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_ok(F.col("t")).alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in rows} == texts


def test_repeated_id_leaves_no_complete_snapshot(spark, tmp_path):
    c = table(spark, "data_discovery", [stored(1, "a"), stored(1, "b")])
    with pytest.raises(ValueError):
        cat.write_snapshot(c, str(tmp_path / "snap"))
    assert not (tmp_path / "snap" / "_SUCCESS").exists()


def test_merged_files_carry_labels(spark):
    lst = table(spark, "listings", [listing("logs/new.csv", folder="logs")])
    merged = cat.catalog_merge(lst, table(spark, "scan_configs", CONFIG), table(spark, "data_discovery", []))
    r = merged.first()
    assert (r["environment"], r["data_source_type"], r["folder_path"]) == ("prod", "x", "logs")
    assert r["env_type"] and len(r["file_hash"]) == 32
