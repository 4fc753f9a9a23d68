"""Catalog JSON text columns: validity, field access and credential scrubbing."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalog export's JSON text columns.
JSON_COLUMNS = [
    "storage_location", "file_metadata", "schema_json", "discovery_info", "approval_workflow",
    "notification_recipients", "storage_metadata", "storage_data_metadata", "tags",
    "additional_metadata", "validation_errors",
]


def json_ok(c: Column) -> Column:
    """True when the text is one complete JSON document (duplicate keys allowed).

    The JSON functions stop at the end of the first document.  Inside an
    array and inside an object, anything after that end is an error.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def json_field(c: Column, path: str) -> Column:
    """A field of a valid document as text; null for invalid documents or missing fields."""
    return F.when(json_ok(c), F.get_json_object(c, path))


def location_container(location: Column) -> Column:
    """Container of a stored location: container.name, else filesystem.name."""
    return F.coalesce(json_field(location, "$.container.name"), json_field(location, "$.filesystem.name"))


def iso_to_utc_ntz(text: Column) -> Column:
    """An ISO-8601 time with or without offset as a UTC timestamp_ntz; null when unreadable."""
    instant = F.try_to_timestamp(text)
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


_SECRET_PAIR = r'"connection_string"\s*:\s*"(?:[^"\\]|\\.)*"'


def scrub_location(location: Column) -> Column:
    """Remove stored connection strings and any account key or signature values."""
    no_pair = F.regexp_replace(F.regexp_replace(location, r",\s*" + _SECRET_PAIR, ""), _SECRET_PAIR + r"\s*,?\s*", "")
    return F.regexp_replace(no_pair, r"(?i)(AccountKey|SharedAccessSignature)=[^;\"]*", "$1=removed")


def has_credentials(location: Column) -> Column:
    lowered = F.lower(F.coalesce(location, F.lit("")))
    return lowered.contains("accountkey=") | lowered.contains("sharedaccesssignature=")


def with_json_value(document: Column, path: Sequence[str], value: Column) -> Column:
    """A JSON document with one text value set, and every other part kept.

    ``path`` names the field from the outside in.  Parts of it that are missing or
    hold no object are made; a document that is null, malformed or no object
    counts as empty.  A null ``value`` gives null, so rows that need no change cost nothing.
    """
    @F.pandas_udf("string")
    def changed(documents: pd.Series, values: pd.Series) -> pd.Series:
        def one(text: str | None, new: str | None) -> str | None:
            if new is None:
                return None
            try:
                whole = json.loads(text or "{}")
            except ValueError:
                whole = {}
            whole = part = whole if isinstance(whole, dict) else {}
            for name in path[:-1]:
                if not isinstance(part.get(name), dict):
                    part[name] = {}
                part = part[name]
            part[path[-1]] = new
            return json.dumps(whole, ensure_ascii=False)

        return pd.Series(map(one, documents, values), dtype=object)

    return changed(document, value)
