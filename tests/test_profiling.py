"""CSV, JSON and Parquet profiles of small samples, including damaged ones."""

import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobs import table
from lakewarden.functions.profilers import profile_json_text, profile_parquet_tail
from lakewarden.functions.csvtext import split_fields
from lakewarden.operators import profiling

T0 = dt.datetime(2024, 1, 1)


def samples(spark, files):
    rows = [
        {"scan_id": 1, "sampled_at": T0, "storage_type": "azure_blob", "account": "a", "container": "c",
         "full_path": path, "etag": "e", "byte_offset": 0, "sample": data, "error": err}
        for path, data, err in files
    ]
    return table(spark, "file_samples", rows)


def by_path(rows):
    out = {}
    for r in rows:
        out.setdefault(r["full_path"], []).append(r)
    return {k: sorted(v, key=lambda r: r["ordinal"]) for k, v in out.items()}


def test_csv_header_and_vote(spark):
    data = 'id, ,"a,b"\n1,x,2.5\n\n2,y\nz,z,z\n'.encode()
    cols = by_path(profiling.profile_csv(samples(spark, [("f.csv", data, None)])).collect())["f.csv"]
    assert [(c["name"], c["type"]) for c in cols] == [("id", "int64"), ("column_2", "string"), ("a,b", "double")]
    assert cols[0]["sample_rows"] == 2
    assert cols[2]["sample_values"] == ["2.5"]


def test_csv_header_only_and_bom(spark):
    got = by_path(profiling.profile_csv(samples(spark, [("h.CSV", "﻿id,name\r\n".encode(), None)])).collect())["h.CSV"]
    assert [(c["name"], c["type"], c["sample_rows"]) for c in got] == [("﻿id", "string", 0), ("name", "string", 0)]


def test_csv_quotes_like_python_csv(spark):
    import csv

    line = 'a,"b""c",x"y,"d"e,"open,ended'
    got = by_path(profiling.profile_csv(samples(spark, [("q.csv", (line + "\n1,2,3,4,5").encode(), None)])).collect())["q.csv"]
    assert [c["name"] for c in got] == [s.strip() for s in next(csv.reader([line]))]


@pytest.mark.parametrize("values,expected", [
    (["1", "0"], "int64"), (["1_000"], "int64"), (["1", "2", "3", "4", "x"], "int64"),
    (["1", "2.5"], "double"), (["yes", "0"], "bool"), (["2024-01-31", "31/1/2024"], "date"),
    (["123-45-6789"], "date"), (["1", "x"], "string"), (["1d"], "string"), (["2024-01-31 10:00"], "string"),
    (["", " "], "string"), (["nan", "-inf", ".5"], "double"), (["1e3", "-.5", "2."], "double"), (["1e", "."], "string"),
])
def test_type_vote(spark, values, expected):
    from pyspark.sql import functions as F

    from lakewarden.functions.csvtext import vote_type

    df = spark.createDataFrame([(values,)], "v array<string>")
    assert df.select(vote_type(F.col("v"))).first()[0] == expected


def test_infer_column_types_uses_every_line(spark):
    data = ("n\n" + "\n".join(["1"] * 7 + ["x"] * 3)).encode()
    r = profiling.infer_column_types(samples(spark, [("v.csv", data, None)])).collect()
    assert [(x["ordinal"], x["type"], x["value_count"]) for x in r] == [(1, "string", 10)]
    data = ("n\n" + "\n".join(["1"] * 8 + ["x"] * 2)).encode()
    r = profiling.infer_column_types(samples(spark, [("v.csv", data, None)])).collect()
    assert r[0]["type"] == "int64"


def test_json_documents():
    obj = profile_json_text('{"z":1,"a":1.0,"n":null,"l":[[true]],"e":[],"o":{},"z":2}')
    assert [(c["name"], c["type"], c["nullable"]) for c in obj["columns"]] == [
        ("z", "int64", False), ("a", "double", False), ("n", "null", True), ("l", "array<array<bool>>", False),
        ("e", "array", False), ("o", "object", False),
    ]
    items = profile_json_text('[{"a":null},{"a":2,"b":3}]')
    assert items["columns"] == [{"name": "a", "type": "null", "nullable": True}]
    scalars = profile_json_text("[1,2,3]")
    assert scalars["columns"] == [{"name": "value", "type": "int64", "nullable": False}]
    assert profile_json_text("[null]")["columns"] == [{"name": "value", "type": "null", "nullable": False}]
    assert profile_json_text("[]")["columns"] == [] and profile_json_text("7")["columns"] == []
    assert profile_json_text('{"a":1}\n{"a":2}')["ok"] is False
    assert profile_json_text('{"a": [1, 2')["ok"] is False


def _parquet_bytes():
    buf = io.BytesIO()
    pq.write_table(pa.table({"id": pa.array([1, 2], pa.int64()), "email": ["x@y.io", None]}), buf)
    return buf.getvalue()


def test_parquet_footer_from_tail():
    data = _parquet_bytes()
    got = profile_parquet_tail(data[-min(len(data), 8192):])
    assert got["ok"] and got["num_rows"] == 2
    assert [(c["name"], c["type"], c["nullable"]) for c in got["columns"]] == [("id", "int64", True), ("email", "string", True)]
    assert profile_parquet_tail(data[-20:])["ok"] is False
    assert profile_parquet_tail(b"not parquet at all")["ok"] is False


def test_profile_files_never_fails(spark):
    files = [
        ("a.csv", b"id,email\n1,x@y.io\n", None), ("b.json", b'{"a": 1', None), ("c.parquet", b"PAR1garbagePAR1", None),
        ("d.parquet", _parquet_bytes(), None), ("e.csv.gz", b"\x1f\x8b\x08", None), ("f.txt", b"", None),
        ("g.csv", None, "timeout"), ("h", b"plain", None),
    ]
    got = {r["full_path"]: (r["format"], r["num_columns"], r["failed"]) for r in profiling.profile_files(samples(spark, files)).collect()}
    assert got == {
        "a.csv": ("csv", 2, False), "b.json": ("json", 0, True), "c.parquet": ("parquet", 0, True),
        "d.parquet": ("parquet", 2, False), "e.csv.gz": ("gz", 0, False), "f.txt": ("txt", 0, False),
        "g.csv": ("csv", 0, True), "h": ("unknown", 0, False),
    }


def test_schema_hash_ignores_values(spark):
    a = samples(spark, [("x.csv", b"id,name\n1,a\n", None)])
    b = samples(spark, [("x.csv", b"id,name\n2,b\n3,c\n", None)])
    c = samples(spark, [("x.csv", b"id,nom\n2,b\n", None)])
    h = [profiling.schema_fingerprints(profiling.profiled_samples(s)).first()["schema_hash"] for s in (a, b, c)]
    assert h[0] == h[1] != h[2] and len(h[0]) == 32


def test_quoted_field_cut_short_stays_one_field(spark):
    # A made-up line that ends inside a quoted field, as at the end of a sample.
    line = spark.createDataFrame([('x,"say ""hi"", o',)], "line string")
    assert line.select(split_fields("line").alias("f")).first()["f"] == ["x", 'say "hi", o']


def test_later_failed_read_does_not_hide_a_sample(spark):
    good, failed = samples(spark, [("a.csv", b"id\n1\n", None)]), samples(spark, [("a.csv", None, "timeout")])
    later = failed.withColumn("sampled_at", F.expr("sampled_at + interval 1 hour"))
    assert [r["name"] for r in profiling.profile_csv(good.union(later)).collect()] == ["id"]


def test_column_reports(spark):
    files = [("a.csv", b"id,name\n1,x\n", None), ("b.csv", b"id,name\n2,y\n", None), ("c.json", b'{"id": 1}', None)]
    p = profiling.profiled_samples(samples(spark, files))
    assert {r["name"]: (r["files"], r["samples"], r["formats"]) for r in profiling.column_name_index(p).collect()} == {
        "id": (3, 3, ["csv", "json"]), "name": (2, 2, ["csv"])}
    assert {tuple(r["layout"]): (r["files"], r["accounts"]) for r in profiling.schema_families(p).collect()} == {
        ("id:int64", "name:string"): (2, 1), ("id:int64",): (1, 1)}
    changed = samples(spark, [("a.csv", b"id,age\n1,2\n", None)]).withColumn("scan_id", F.col("scan_id") + 1)
    drift = profiling.schema_drift(profiling.profiled_samples(samples(spark, files).union(changed))).collect()
    assert [(r["full_path"], r["samples"], r["changes"]) for r in drift] == [("a.csv", 2, 1)]
