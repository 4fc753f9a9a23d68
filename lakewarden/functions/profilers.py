"""Per-sample JSON and Parquet-footer readers, run as Arrow-batched pandas UDFs.

Both formats need a real parser: JSON key order, duplicate keys and number
kinds follow Python's ``json`` module, and a Parquet footer is Thrift that
only ``pyarrow`` decodes.  Each call handles one small sample (a few KB), so
the Python work per row is bounded; Spark spreads the rows over tasks.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_COLUMN = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
])
JSON_PROFILE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("columns", T.ArrayType(JSON_COLUMN)),
])
PARQUET_COLUMN = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
])
PARQUET_PROFILE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("columns", T.ArrayType(PARQUET_COLUMN)),
    T.StructField("num_rows", T.LongType()),
])

# Labels of decoded JSON values; lists are labelled by what they hold.
TYPE_LABELS = {type(None): "null", bool: "bool", int: "int64", float: "double", str: "string", dict: "object"}


def json_type(value) -> str:
    """Type label of a decoded JSON value."""
    depth = 0
    while isinstance(value, list) and value:
        value, depth = value[0], depth + 1
    label = "array" if isinstance(value, list) else TYPE_LABELS[type(value)]
    return "array<" * depth + label + ">" * depth


def described_record(document) -> dict:
    """The record whose fields stand for a document: itself, the first of a list, or a lone ``value``."""
    if isinstance(document, list) and document:
        return document[0] if isinstance(document[0], dict) else {"value": document[0]}
    return document if isinstance(document, dict) else {}


def profile_json_text(text: str | None) -> dict:
    """Fields of one JSON document; ``ok`` is null without a text and false if it is not JSON."""
    if text is None:
        return {"ok": None, "columns": None}
    try:
        document = json.loads(text)
    except (ValueError, RecursionError):
        return {"ok": False, "columns": []}
    plain_items = isinstance(document, list) and not (document and isinstance(document[0], dict))
    return {"ok": True, "columns": [
        {"name": name, "type": json_type(value), "nullable": value is None and not plain_items}
        for name, value in described_record(document).items()
    ]}


def profile_parquet_tail(tail: bytes | None) -> dict | None:
    """Top-level fields and row count from a file tail holding the whole footer."""
    if tail is None:
        return None
    bad = {"ok": False, "columns": [], "num_rows": None}
    if len(tail) < 12 or tail[-4:] != b"PAR1":
        return bad
    footer_len = int.from_bytes(tail[-8:-4], "little")
    if footer_len <= 0 or footer_len + 8 > len(tail):
        return bad
    import pyarrow as pa
    import pyarrow.parquet as pq

    try:
        meta = pq.read_metadata(pa.BufferReader(b"PAR1" + tail[-(footer_len + 8):]))
        schema = meta.schema.to_arrow_schema()
        cols = [{"name": f.name, "type": str(f.type), "nullable": bool(f.nullable)} for f in schema]
        return {"ok": True, "columns": cols, "num_rows": int(meta.num_rows)}
    except Exception:  # a damaged footer is a failed profile, never a failed job
        return bad


@F.pandas_udf(JSON_PROFILE)
def json_profile_udf(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([profile_json_text(t) for t in text], columns=["ok", "columns"])


@F.pandas_udf(PARQUET_PROFILE)
def parquet_profile_udf(tail: pd.Series) -> pd.DataFrame:
    rows = [profile_parquet_tail(t) for t in tail]
    return pd.DataFrame([r if r is not None else {"ok": None, "columns": None, "num_rows": None} for r in rows],
                        columns=["ok", "columns", "num_rows"])
