"""URI parsing rules, including forms that fall through and malformed ones."""

import pytest

from jobs import table
from lakewarden.operators.locations import resolve_locations

CASES = [
    ("abfs://fs@acct.dfs.core.windows.net//a/b.csv", ("azure_datalake", "acct", "fs", "a/b.csv")),
    ("ABFSS://fs@acct.DFS.core.windows.net/x", ("azure_datalake", "acct", "fs", "x")),
    ("https://acct.blob.core.windows.net/c", ("azure_blob", "acct", "c", "")),
    ("acct/c/a/b.csv", ("azure_blob", "acct", "c", "a/b.csv")),
    ("c/logs3.csv", ("azure_blob", "", "c", "logs3.csv")),
    ("acct/c/", ("azure_blob", "acct", "c", "")),
    ("s3://b/x", ("aws_s3", None, "b", "x")),
    ("https://b.s3.eu-west-1.amazonaws.com/x", ("aws_s3", None, "b", "x")),
    ("gs://b/x", ("gcs", None, "b", "x")),
    ("https://storage.googleapis.com/b/x", ("gcs", None, "b", "x")),
    ("  \tgs://b  ", ("gcs", None, "b", "")),
]
ERRORS = ["", "acct//x", "   ", "word", "abfs://missing-at/x", "hdfs://n/x", "https://example.org/data/x.csv", "abfss://@acct.dfs.core.windows.net/x"]


@pytest.fixture(scope="module")
def parsed(spark):
    uris = [(i, u) for i, (u, _) in enumerate(CASES)] + [(100 + i, u) for i, u in enumerate(ERRORS)]
    df = table(spark, "storage_uris", [{"uri_id": i, "uri": u} for i, u in uris])
    return {r["uri_id"]: r for r in resolve_locations(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_forms(parsed, i):
    r = parsed[i]
    assert (r["storage_type"], r["account"], r["container"], r["path"]) == CASES[i][1]
    assert r["error"] is None


@pytest.mark.parametrize("i", range(len(ERRORS)))
def test_errors(parsed, i):
    r = parsed[100 + i]
    assert r["error"]
    assert (r["storage_type"], r["account"], r["container"], r["path"]) == (None, None, None, None)
