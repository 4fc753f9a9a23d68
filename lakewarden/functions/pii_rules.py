"""Personal-data rules: column-name substrings and text entity patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column-name rules: a type applies when the lower-cased name contains any of its patterns.
NAME_RULES: list[tuple[str, list[str]]] = [
    ("Email", ["email", "e-mail", "mail"]),
    ("PhoneNumber", ["phone", "telephone", "mobile", "cell"]),
    ("SSN", ["ssn", "social", "social_security"]),
    ("CreditCardNumber", ["credit_card", "creditcard", "card_number", "cardnumber", "cc"]),
    ("PassportNumber", ["passport", "passport_number"]),
    ("DriverLicense", ["driver", "license", "dl"]),
    ("BankAccount", ["bank_account", "account_number", "accountnumber"]),
    ("Address", ["address", "street", "city", "zip", "postal"]),
]

# Types that make a file Confidential; any other type makes it Restricted.
CONFIDENTIAL_TYPES = [
    "CreditCardNumber", "SSN", "PassportNumber", "DriverLicense", "BankAccount", "Email", "PhoneNumber",
]

# Text entity categories in priority order, with a fixed confidence each.
ENTITY_CONFIDENCE: dict[str, float] = {
    "SSN": 0.85,
    "CreditCardNumber": 0.9,
    "Email": 0.95,
    "IPAddress": 0.8,
    "PhoneNumber": 0.7,
}

# Whole-value patterns (Java regex) for the same categories; card numbers also need the Luhn check.
VALUE_PATTERNS: list[tuple[str, str]] = [
    ("SSN", r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
    ("CreditCardNumber", r"^[0-9](?:[ -]?[0-9]){12,18}$"),
    ("Email", r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"),
    ("IPAddress", r"^(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])$"),
    ("PhoneNumber", r"^(?=(?:[^0-9]*[0-9]){7,15}[^0-9]*$)\+?(?:[0-9]++|\([0-9]++\))(?:[ .-]?(?:[0-9]++|\([0-9]++\)))*$"),
]


def name_pii_types(name: Column, rules: Sequence[tuple[str, list[str]]] = NAME_RULES) -> Column:
    """Sorted distinct personal-data types whose patterns occur in the lower-cased name."""
    lowered = F.lower(F.coalesce(name, F.lit("")))
    hits = [F.when(F.exists(F.array(*[F.lit(p) for p in pats]), lambda p: lowered.contains(p)), F.lit(t)) for t, pats in rules]
    return F.array_sort(F.array_distinct(F.filter(F.array(*hits), lambda t: t.isNotNull())))


def value_category(value: Column) -> Column:
    """The first category whose pattern matches the whole trimmed value, else null."""
    out = F.lit(None).cast("string")
    for cat, pat in reversed(VALUE_PATTERNS):
        hit = value.rlike(pat)
        if cat == "CreditCardNumber":
            hit = hit & F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))
        out = F.when(hit, F.lit(cat)).otherwise(out)
    return out


def classification(pii_types: Column) -> Column:
    """Confidential for any confidential type, Restricted for other types only, else Internal."""
    high = F.array(*[F.lit(t) for t in CONFIDENTIAL_TYPES])
    return (
        F.when(F.arrays_overlap(pii_types, high), F.lit("Confidential"))
        .when(F.size(pii_types) > 0, F.lit("Restricted"))
        .otherwise(F.lit("Internal"))
    )
