"""CSV lines and fields as JVM expressions, plus the 80 percent type vote.

Fields are split on commas with double-quote quoting the way Python's csv
module reads one line: a field opening with a quote runs to its closing
quote (a doubled quote is a literal quote), text after the closing quote is
kept, and an unclosed quote runs to the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewarden.functions.text import WS_CLASS, decode_utf8, trim_ws

# One raw field followed by the comma appended to every line.
_FIELD = r'("(?:[^"]|"")*+"[^,]*|"(?:[^"]|"")*(?=,$)|[^,]*),'
_QUOTED = r'^"((?:[^"]|"")*)("?)(.*)$'

# Type vote patterns (values are already trimmed).
_DIGITS = r"[0-9]+(?:_[0-9]+)*"
INT_RE = rf"^[+-]?{_DIGITS}$"
DECIMAL_RE = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
SPECIAL_FLOAT_RE = r"(?i)^[+-]?(?:nan|inf|infinity)$"
BOOL_RE = r"(?i)^(?:true|false|yes|no|1|0)$"
DATE_RE = rf"^{_DIGITS}[-/]{_DIGITS}[-/]{_DIGITS}$"


def text_lines(sample: Column) -> Column:
    """Decoded lines of a sample, split on newline, without blank lines."""
    return F.filter(F.split(decode_utf8(sample), "\n"), lambda line: trim_ws(line) != "")


def split_fields(line: Column) -> Column:
    """Fields of one CSV line, quotes resolved, not trimmed."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        content = F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), '""', '"')
        return F.when(f.startswith('"'), F.concat(content, F.regexp_extract(f, _QUOTED, 3))).otherwise(f)

    return F.transform(raw, unquote)


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst inlines repeated sub-expressions; binding an array or struct
    through a one-element ``transform`` keeps it from being recomputed for
    every reference.
    """
    return F.get(F.transform(F.array(value), body), 0)


def vote_type(values: Column) -> Column:
    """Type label of string values: first of int64, double, bool, date that 80% fit.

    Values are trimmed and blanks dropped; all four tests are counted in
    one pass over the values.
    """
    zero = F.lit(0)
    init = F.struct(zero.alias("n"), zero.alias("i"), zero.alias("d"), zero.alias("b"), zero.alias("t"))

    def step(acc: Column, raw: Column) -> Column:
        v = trim_ws(raw)
        keep = v.isNotNull() & (v != "")
        is_int = v.rlike(INT_RE)

        def add(cond: Column, field: str) -> Column:
            return acc[field] + F.when(keep & cond, 1).otherwise(0)

        return F.struct(
            add(F.lit(True), "n").alias("n"),
            add(is_int, "i").alias("i"),
            add(v.rlike(DECIMAL_RE) | v.rlike(SPECIAL_FLOAT_RE), "d").alias("d"),
            add(v.rlike(BOOL_RE), "b").alias("b"),
            add(v.rlike(DATE_RE), "t").alias("t"),
        )

    def decide(c: Column) -> Column:
        need = c["n"] * F.lit(0.8)
        return (
            F.when(c["n"] == 0, F.lit("string"))
            .when(c["i"] >= need, F.lit("int64"))
            .when(c["d"] >= need, F.lit("double"))
            .when(c["b"] >= need, F.lit("bool"))
            .when(c["t"] >= need, F.lit("date"))
            .otherwise(F.lit("string"))
        )

    return bind(F.aggregate(F.coalesce(values, F.array().cast("array<string>")), init, step), decide)


__all__ = ["WS_CLASS", "bind", "text_lines", "split_fields", "vote_type"]
