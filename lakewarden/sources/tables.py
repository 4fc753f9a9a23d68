"""Declared schemas of the input tables and a reader that enforces them.

Tables are Parquet files named ``<table>.parquet`` under one folder.  Reading
with a declared schema keeps types stable (timestamps stay ``timestamp_ntz``
holding UTC) and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _B, _TS, _BIN = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampNTZType(), T.BinaryType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCAN_CONFIGS = _schema(
    ("config_id", _L), ("account", _S), ("storage_type", _S),
    ("containers", T.ArrayType(_S)), ("folders", T.ArrayType(_S)),
    ("datalake_paths", T.ArrayType(_S)), ("file_extensions", T.ArrayType(_S)),
    ("environment", _S), ("env_type", _S), ("data_source_type", _S),
)

STORAGE_CONTAINERS = _schema(
    ("account", _S), ("storage_type", _S), ("container", _S), ("created_at", _TS), ("public_access", _S),
)

LISTINGS = _schema(
    ("scan_id", _L), ("listed_at", _TS), ("received_at", _TS), ("storage_type", _S), ("account", _S),
    ("container", _S), ("folder_path", _S), ("full_path", _S), ("name", _S), ("size", _L),
    ("content_type", _S), ("created_at", _TS), ("last_modified", _TS), ("etag", _S), ("blob_type", _S),
    ("access_tier", _S), ("lease_status", _S), ("content_encoding", _S), ("content_language", _S),
    ("cache_control", _S), ("metadata", T.MapType(_S, _S)),
)

FILE_SAMPLES = _schema(
    ("scan_id", _L), ("sampled_at", _TS), ("storage_type", _S), ("account", _S), ("container", _S),
    ("full_path", _S), ("etag", _S), ("byte_offset", _L), ("sample", _BIN), ("error", _S),
)

DATA_DISCOVERY = _schema(
    ("id", _L), ("storage_location", _S), ("storage_type", _S), ("storage_path", _S),
    ("storage_identifier", _S), ("file_metadata", _S), ("file_name", _S), ("file_size_bytes", _L),
    ("file_hash", _S), ("file_last_modified", _TS), ("schema_json", _S), ("schema_hash", _S),
    ("schema_version", _S), ("discovered_at", _TS), ("last_checked_at", _TS), ("status", _S),
    ("approval_status", _S), ("is_visible", _B), ("is_active", _B), ("deleted_at", _TS),
    ("environment", _S), ("env_type", _S), ("data_source_type", _S), ("folder_path", _S), ("tags", _S),
    ("discovery_info", _S), ("approval_workflow", _S), ("notification_sent_at", _TS),
    ("notification_recipients", _S), ("storage_metadata", _S), ("storage_data_metadata", _S),
    ("additional_metadata", _S), ("data_quality_score", T.DecimalType(5, 2)), ("validation_errors", _S),
    ("validation_status", _S), ("validated_at", _TS), ("published_at", _TS), ("published_to", _S),
    ("data_publishing_id", _L), ("created_by", _S), ("created_at", _TS), ("updated_at", _TS),
)

REVIEW_DECISIONS = _schema(
    ("review_id", _L), ("discovery_id", _L), ("action", _S), ("reviewer", _S), ("at", _TS),
    ("role", _S), ("reason", _S), ("comments", _S),
)

STORAGE_URIS = _schema(("uri_id", _L), ("uri", _S))

MAIL_DELIVERIES = _schema(
    ("delivery_id", _L), ("sent_at", _TS), ("status", _S), ("recipients", T.ArrayType(_S)),
    ("discovery_ids", T.ArrayType(_L)),
)

COLUMN_LABELS = _schema(
    ("label_id", _L), ("column_name", _S), ("sample_values", T.ArrayType(_S)), ("categories", T.ArrayType(_S)),
)

DOCUMENTS = _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L))

SCHEMAS: dict[str, T.StructType] = {
    "scan_configs": SCAN_CONFIGS,
    "storage_containers": STORAGE_CONTAINERS,
    "listings": LISTINGS,
    "file_samples": FILE_SAMPLES,
    "data_discovery": DATA_DISCOVERY,
    "review_decisions": REVIEW_DECISIONS,
    "storage_uris": STORAGE_URIS,
    "mail_deliveries": MAIL_DELIVERIES,
    "column_labels": COLUMN_LABELS,
    "documents": DOCUMENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
