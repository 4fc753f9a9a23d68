"""Personal-data rules on column names, text entities and cell values."""

import pytest
from pyspark.sql import functions as F

from lakewarden.functions.entities import find_entities, luhn_ok
from lakewarden.functions.pii_rules import classification, name_pii_types, value_category


@pytest.mark.parametrize("name,types,label", [
    ("Email_Address", ["Address", "Email"], "Confidential"),
    ("account_number", ["BankAccount", "CreditCardNumber"], "Confidential"),
    ("middle_name", ["DriverLicense"], "Confidential"),
    ("zip", ["Address"], "Restricted"),
    ("capacity", ["Address"], "Restricted"),
    ("id", [], "Internal"),
    ("first_name", [], "Internal"),
])
def test_name_rules(spark, name, types, label):
    df = spark.createDataFrame([(name,)], "n string").select(name_pii_types(F.col("n")).alias("t"))
    row = df.select("t", classification(F.col("t")).alias("c")).first()
    assert row["t"] == types
    assert row["c"] == label


def test_luhn():
    assert luhn_ok("4111111111111111")
    assert not luhn_ok("4111111111111112")


def test_entities_priority_and_offsets():
    # Invented personal data, made up for this test.
    text = "ssn 123-45-6789, card 4111 1111 1111 1111, mail ana.b@example.org, ip 10.0.0.255, call +1 555 0100 77."
    got = [(e["category"], e["text"], e["offset"]) for e in find_entities(text)]
    assert got == [
        ("SSN", "123-45-6789", 4),
        ("CreditCardNumber", "4111 1111 1111 1111", 22),
        ("Email", "ana.b@example.org", 48),
        ("IPAddress", "10.0.0.255", 70),
        ("PhoneNumber", "+1 555 0100 77", 87),
    ]


def test_entities_boundaries_and_limit():
    # Made-up values: a failed Luhn check falls back to a lower rule, letters next to digits block a match.
    assert [e["category"] for e in find_entities("n 4111 1111 1111 1112 x")] == ["PhoneNumber"]
    assert find_entities("abc123-45-6789") == []
    assert find_entities("x" * 5120 + " 123-45-6789") == []
    assert find_entities(None) == []
    assert [e["text"] for e in find_entities("call (555) 0142-7009, or (555 0142-7009 now")] == ["(555) 0142-7009", "555 0142-7009"]
    assert find_entities("(555) 012 or 5550142x") == []
    e = find_entities("é 123-45-6789")[0]
    assert e["offset"] == 2 and e["length"] == 11


def test_value_category(spark):
    vals = ["123-45-6789", "4111111111111111", "4111111111111112", "a@b.co", "256.1.1.1", "1.2.3.4", "555-0100", "(555) 0142-7009", "(555 0142", "hello"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(value_category(F.col("v"))).collect()]
    assert got == ["SSN", "CreditCardNumber", None, "Email", None, "IPAddress", "PhoneNumber", "PhoneNumber", None, None]


def test_public_sensitive_files(spark):
    import datetime as dt

    from jobs import table
    from lakewarden.operators.pii import public_sensitive_files
    from lakewarden.operators.profiling import profiled_samples

    t0 = dt.datetime(2024, 1, 1)

    def s(path, data, scan, container="pub"):
        return {"scan_id": scan, "sampled_at": t0, "storage_type": "azure_blob", "account": "a", "container": container,
                "full_path": path, "etag": "e", "byte_offset": 0, "sample": data, "error": None}

    samples = table(spark, "file_samples", [
        s("a.csv", b"id,email\n1,x\n", 1), s("a.csv", b"id,total\n1,2\n", 2),
        s("b.csv", b"id,zip\n1,2\n", 1), s("c.csv", b"id,email\n1,x\n", 1, container="private"),
    ])
    containers = table(spark, "storage_containers", [
        {"account": "a", "storage_type": "azure_blob", "container": "pub", "created_at": t0, "public_access": "blob"},
        {"account": "a", "storage_type": "azure_blob", "container": "private", "created_at": t0, "public_access": None},
    ])
    got = {(r["full_path"], r["classification"]) for r in public_sensitive_files(profiled_samples(samples), containers).collect()}
    assert got == {("b.csv", "Restricted")}
