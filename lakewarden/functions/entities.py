"""Left-to-right personal-data entity scanner for free text (a pandas UDF helper).

At each position the highest-priority rule that matches wins, with its
longest valid match; matches never overlap and must not touch a letter or
digit on either side.  Only the first ``limit`` code points are scanned, so
the work per text is bounded.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.functions.pii_rules import ENTITY_CONFIDENCE

_B = r"(?<![\p{L}\p{N}])"
_E = r"(?![\p{L}\p{N}])"
RULES: list[tuple[str, regex.Pattern]] = [
    ("SSN", regex.compile(_B + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _E)),
    ("CreditCardNumber", regex.compile(_B + r"[0-9](?:[ -]?[0-9]){12,18}" + _E)),
    ("Email", regex.compile(_B + r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}" + _E)),
    ("IPAddress", regex.compile(_B + r"(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])" + _E)),
    ("PhoneNumber", regex.compile(_B + r"\+?\(?[0-9](?:\)?[ .-]?\(?[0-9]){6}")),
]
# Categories whose numbers need more than a pattern: their widest extent, and what a part of it must look like.
_WIDEST = {
    "CreditCardNumber": regex.compile(r"[0-9](?:[ -]?[0-9]){12,18}"),
    "PhoneNumber": regex.compile(r"\+?\(?[0-9](?:\)?[ .-]?\(?[0-9]){6,14}\)?"),
}
_PHONE = regex.compile(r"\+?(?:[0-9]++|\([0-9]++\))(?:[ .-]?(?:[0-9]++|\([0-9]++\)))*")

ENTITY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
])


def luhn_ok(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = ord(ch) - 48
        if i % 2:
            d *= 2
            if d > 9:
                d -= 9
        total += d
    return total % 10 == 0


def _is_number(category: str, piece: str) -> bool:
    """Whether ``piece`` is a whole card number (Luhn) or phone number (digits in groups)."""
    digits = "".join(ch for ch in piece if "0" <= ch <= "9")
    if category == "CreditCardNumber":
        return piece[-1].isdigit() and 13 <= len(digits) <= 19 and luhn_ok(digits)
    return 7 <= len(digits) <= 15 and _PHONE.fullmatch(piece) is not None


def _number_end(category: str, text: str, start: int) -> int | None:
    """End of the longest number of ``category`` that starts at ``start`` and touches no letter or digit."""
    widest = _WIDEST[category].match(text, start)
    for end in range(widest.end() if widest else start, start, -1):
        if not text[end:end + 1].isalnum() and _is_number(category, text[start:end]):
            return end
    return None


def find_entities(text: str | None, limit: int = 5120) -> list[dict]:
    if text is None:
        return []
    text = text[:limit]
    starts: dict[int, list[tuple[int, str, int]]] = {}
    for prio, (cat, pat) in enumerate(RULES):
        for m in pat.finditer(text, overlapped=True):
            s = m.start()
            if cat in _WIDEST:
                end = _number_end(cat, text, s)
                if end is None:
                    continue
            else:
                end = m.end()
            starts.setdefault(s, []).append((prio, cat, end))
    out: list[dict] = []
    cursor = 0
    for s in sorted(starts):
        if s < cursor:
            continue
        prio, cat, end = min(starts[s])
        out.append({"category": cat, "text": text[s:end], "offset": s, "length": end - s, "confidence": ENTITY_CONFIDENCE[cat]})
        cursor = end
    return out


def entity_udf(limit: int):
    @F.pandas_udf(T.ArrayType(ENTITY))
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([find_entities(t, limit) for t in texts])

    return scan
