"""String expressions: white-space trimming, quotes, path parts, UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes.
WS_CHARS = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WS_CLASS = "[" + "".join(f"\\u{ord(ch):04x}" for ch in WS_CHARS) + "]"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind, not only spaces."""
    return F.btrim(c, F.lit(WS_CHARS))


def is_blank(c: Column) -> Column:
    """True when the text is null or holds only white space."""
    return c.isNull() | (trim_ws(c) == "")


def strip_quotes(c: Column) -> Column:
    """Remove one pair of surrounding double quotes."""
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def clean_etag(c: Column) -> Column:
    """Listed etag without surrounding quotes; the empty string when absent."""
    return F.coalesce(strip_quotes(c), F.lit(""))


def last_segment(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def extension_of(name: Column) -> Column:
    """'.' plus the text after the last '.', in its original case, or ''."""
    return F.when(name.contains("."), F.concat(F.lit("."), F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def format_of(name: Column) -> Column:
    """Lower-cased extension without its dot, or 'unknown' when there is none."""
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit("unknown"))


def decode_utf8(b: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes."""
    return F.regexp_replace(F.make_valid_utf8(b.cast("string")), "�", "")


def directory_marker(full_path: Column) -> Column:
    return full_path.endswith("/")
