"""Storage URIs to (storage type, account, container, path), with an error for bad ones.

Forms are tried in order; the first that parses wins.  Schemes and host
suffixes match ignoring case, while captured names keep their case.  Extra
forms can be supplied as (storage_type, regex) pairs whose groups 1-3 are
account, container and path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.text import trim_ws
from lakewarden.sources.tables import read_table

# (storage_type, pattern, group of account or 0 for none, group of container, group of path)
URI_FORMS: list[tuple[str, str, int, int, int]] = [
    ("azure_datalake", r"(?i)^abfss?://([^@/]+)@([^./@]+)\.dfs\.core\.windows\.net(?:/(.*))?$", 2, 1, 3),
    ("aws_s3", r"(?i)^s3://([^/]+)(?:/(.*))?$", 0, 1, 2),
    ("aws_s3", r"(?i)^https?://([^/]+?)\.s3[^/]*\.amazonaws\.com(?:/(.*))?$", 0, 1, 2),
    ("gcs", r"(?i)^gs://([^/]+)(?:/(.*))?$", 0, 1, 2),
    ("gcs", r"(?i)^https?://storage\.googleapis\.com/([^/]+)(?:/(.*))?$", 0, 1, 2),
    ("azure_blob", r"(?i)^https?://([^./]+)\.blob\.core\.windows\.net/([^/]+)(?:/(.*))?$", 1, 2, 3),
    ("azure_blob", r"^([^/:]+)/([^/]+)/(.*)$", 1, 2, 3),
    ("azure_blob", r"^()([^/:]+)/([^/]*)$", 1, 2, 3),
]


def _parsed(u: Column, storage_type: str, pattern: str, acc: int, cont: int, path: int) -> Column:
    def g(i: int) -> Column:
        return F.regexp_extract(u, pattern, i) if i else F.lit(None).cast("string")

    p = g(path)
    if storage_type == "azure_datalake":
        p = F.regexp_replace(p, "^/+", "")
    return F.struct(F.lit(storage_type).alias("storage_type"), g(acc).alias("account"), g(cont).alias("container"), p.alias("path"))


def resolve_locations(uris: DataFrame, extra_forms: Sequence[tuple[str, str, int, int, int]] = ()) -> DataFrame:
    """Parse each URI; rows that no form accepts carry an error and null parts."""
    u = trim_ws(F.col("uri"))
    forms = list(URI_FORMS[:-2]) + list(extra_forms) + list(URI_FORMS[-2:])
    parsed = F.lit(None)
    for st, pat, a, c, p in reversed(forms):
        parsed = F.when(u.rlike(pat), _parsed(u, st, pat, a, c, p)).otherwise(parsed)
    error = (
        F.when(F.col("uri").isNull() | (u == ""), F.lit("blank URI"))
        .when(u.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://") & F.col("_p").isNull(), F.lit("unsupported scheme or host, or missing name"))
        .when(F.col("_p").isNull(), F.lit("not a storage path: needs container/path"))
    )
    d = uris.withColumn("_p", parsed)
    return d.select(
        "uri_id",
        F.col("_p.storage_type").alias("storage_type"),
        F.col("_p.account").alias("account"),
        F.col("_p.container").alias("container"),
        F.col("_p.path").alias("path"),
        error.alias("error"),
    )


def resolve_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return resolve_locations(read_table(spark, root, "storage_uris"))
