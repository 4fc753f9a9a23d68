"""Personal data in free text, found with SQL functions only.

Regular expressions propose spans, checksums confirm card and bank account
numbers, and words close by raise a span's score.  Kinds: email, ip, card,
phone and iban.

The patterns use possessive repeats and start only where a run of their
characters starts.  They match what the plain forms match, but stay linear on
very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.frames import corpus_table

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2

SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
BYTE_ORDER_MARK = bytearray(b"\x00\x00\xfe\xff")
BASE_KINDS = ("email", "ip", "card", "phone")


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The Luhn checksum of a string of digits: from the right, every second digit counts double."""
    signs = F.split(F.reverse(number), "")
    values = F.transform(signs, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The bank account check: first four signs last, letters as 10 to 35, remainder 1 by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    alphabet = F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.aggregate(
        F.filter(signs, lambda c: c != ""), F.lit(0),
        lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + F.position(c, alphabet) - 1) % 97) == 1


# Bank account numbers have a fixed length in each country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers in groups of four or unbroken: of the country's length, or of any length for other countries."""
    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{last}}}" if last else "")

    known = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    fixed = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, codes in ACCOUNT_LENGTHS.items()]
    # Nor may a number of another country run into one of known length.
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:(?!\x20(?:{known})[0-9]{{2}})\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*fixed, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, the check of a match, its score and the words that support it."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.8, r"mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: F.concat(F.lit("."), m).rlike(r"^(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?){4}$"),
         0.6, r"\bip\b|server|host|address|adresse"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+",
         lambda m: F.length(digits(m)).between(13, 19) & passes_luhn(digits(m)), 0.8, r"card|visa|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(digits(m)).between(9, 15), 0.6, r"phone|call|tel|mobil|fax"),
    Kind("iban", account_pattern(),
         passes_mod97, 0.8, r"iban|account|konto|compte|cuenta"),
)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, count: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of ``count`` values: each pass reaches twice as far back as the one before."""
    reaches = F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda back: back < count)
    return F.aggregate(reaches, values, lambda now, back: F.transform(
        now, lambda value, i: F.when(i < back, value).otherwise(combine(F.get(now, i - back), value))))


def _scored(text: Column, kind: Kind) -> Column:
    """Valid matches of one kind with their places in characters (from 0, end exclusive).

    Places and context come from the pieces of text between matches, so the
    work grows with the length of the text, not with length times matches.
    """
    def spans(found: Column, gaps: Column) -> Column:
        def scored(match: Column) -> Column:
            i = match["i"]
            before = F.right(F.concat_ws(" ", F.get(gaps, i - 1), F.get(gaps, i)), F.lit(CONTEXT_CHARS))
            after = F.left(F.concat_ws(" ", F.get(gaps, i + 1), F.get(gaps, i + 2)), F.lit(CONTEXT_CHARS))
            bonus = F.when(F.lower(F.concat_ws(" ", before, after)).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(
                F.lit(kind.name).alias("kind"), (match["end"] - F.length(match["found"])).alias("start"),
                match["end"].alias("end"), (F.lit(kind.score) + bonus).alias("score"))

        steps = F.transform(found, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("bigint"))
        ends = _running(steps, F.size(found), lambda a, b: a + b)
        matches = F.transform(ends, lambda end, i: F.struct(end.alias("end"), i.alias("i"), F.get(found, i).alias("found")))
        return F.transform(F.filter(matches, lambda m: kind.valid(m["found"])), scored)

    return _bound(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, _bound(F.split(text, kind.pattern, -1), lambda gaps: spans(found, gaps))
    ).otherwise(F.array().cast(SPANS)))


def personal_data_spans(text: Column) -> Column:
    """Array of ``kind``, ``start``, ``end`` and ``score`` (0 to 1), by kind and place.

    Matches of one kind never overlap; those of different kinds may.  A null
    or empty text has none.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*[_scored(whole, kind) for kind in KINDS])


def without_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``; each span in the text is replaced by its kind, such as ``<EMAIL>``.

    Of spans that overlap, the one that starts first names the whole stretch.  A null text stays null.
    """
    text = F.col(text_col)

    def masked(spans: Column, reached: Column, signs: Column) -> Column:
        def cut(start: Column, length: Column) -> Column:
            part = F.substr(signs, (start * 4 + 1).cast("int"), (length * 4).cast("int"))
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), part), "UTF-32")

        def part(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(reached, i - 1), F.lit(0))
            named = F.concat(cut(start, span["start"] - start), F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(span["start"] >= start, named).otherwise("")

        last = F.element_at(reached, -1)
        return F.concat(F.array_join(F.transform(spans, part), ""), cut(last, F.octet_length(signs) / 4 - last))

    def clean(found: Column) -> Column:
        # A span's place comes first so that the array sorts by place.
        placed = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"])))
        ends = lambda spans: _running(F.transform(spans, lambda s: s["end"]), F.size(spans), F.greatest)
        # Four bytes for each character: any part can be cut out without reading the text before it.
        return F.when(F.size(found) > 0, _bound(placed, lambda spans: _bound(ends(spans), lambda reached: _bound(
            F.encode(text, "UTF-32"), lambda signs: masked(spans, reached, signs))))).otherwise(text)

    return docs.withColumn(text_col, _bound(personal_data_spans(text), clean))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those of the four basic kinds."""
    found = corpus_table(spark, root, "documents").select("doc_id", personal_data_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"), F.transform("found", lambda s: s["score"]).alias("scores"))
