"""Order-dependent and approximate reports checked against brute-force Python over the tables."""

import collections
import math

import pyarrow.parquet as pq
import pytest

from lakewarden.operators import history, inventory


@pytest.fixture(scope="module")
def rows(sf001):
    return pq.read_table(f"{sf001}/listings.parquet").to_pylist()


def _etag(e):
    if e is None:
        return ""
    return e[1:-1] if len(e) >= 2 and e.startswith('"') and e.endswith('"') else e


def _inventory(rows):
    per = {}
    for r in rows:
        if r["full_path"].endswith("/"):
            continue
        k = (r["scan_id"], r["storage_type"], r["account"], r["container"], r["full_path"])
        cur = per.get(k)
        if cur is None or (r["listed_at"], r["folder_path"]) < (cur["listed_at"], cur["folder_path"]):
            per[k] = r
    return per


def test_version_history_brute_force(spark, sf001, rows):
    by_key = collections.defaultdict(list)
    for k, r in _inventory(rows).items():
        by_key[k[1:]].append((r["listed_at"], k[0], r["size"], r["last_modified"], _etag(r["etag"])))
    want = {}
    for key, obs in by_key.items():
        obs.sort()
        versions = []
        for at, _, size, lm, et in obs:
            if versions and versions[-1][0] == (size, lm, et):
                versions[-1][2] += 1
            else:
                versions.append([(size, lm, et), at, 1])
        for i, (vals, start, n) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            want[(*key, i + 1)] = (*vals, start, end, n)
    got = {
        (r["storage_type"], r["account"], r["container"], r["full_path"], r["version_no"]):
        (r["size"], r["last_modified"], r["etag"], r["valid_from"], r["valid_to"], r["sightings"])
        for r in inventory.file_version_history_job(spark, sf001).collect()
    }
    assert got == want


def test_change_log_has_one_new_per_file(spark, sf001):
    log = history.scan_change_log_job(spark, sf001)
    per = log.where("change = 'new'").groupBy("storage_type", "account", "container", "full_path").count()
    assert per.where("count > 1").count() == 0


def test_replay_does_not_depend_on_batch_length(spark, sf001, tmp_path):
    from lakewarden.sources.tables import read_table

    args = [read_table(spark, sf001, t) for t in ("listings", "scan_configs", "data_discovery")]
    daily = history.catalog_replay(*args, str(tmp_path / "daily"), batch_days=1)
    whole = history.catalog_replay(*args, str(tmp_path / "whole"), batch_days=10_000)
    assert daily.exceptAll(whole).count() == 0 and whole.exceptAll(daily).count() == 0
    keys = daily.select("storage_type", "account", "container", "full_path")
    assert keys.distinct().count() == daily.count()
