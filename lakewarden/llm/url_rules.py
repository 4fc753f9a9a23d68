"""Allow and block rules for web addresses, found through their rarest word.

A rule is text such as ``example.net/en/``: it fits the host and all its
subdomains if the path starts with the rule's path.  ``*`` stands for any run
of characters.  A pattern is text to be found anywhere in host and path, where
``^`` stands for a sign that is neither letter nor digit, or for an end.

Testing every address against every rule would cost rules times addresses.
Each rule is instead filed under the one of its words that is rarest among the
addresses, and an address tests only the rules filed under its own words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.frames import corpus_table, slices

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rules sent to the executors at once; longer lists are applied in several passes.
RULES_AT_ONCE = 100_000

_WORD = re.compile("[A-Za-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``text`` with its verdict, ``allow`` or ``block``; ``anywhere`` makes it a pattern."""

    text: str
    verdict: str
    anywhere: bool = False

    def expression(self) -> str:
        """The regular expression to be found in host and path."""
        parts = {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"} if self.anywhere else {"*": ".*"}
        body = "".join(parts.get(c, re.escape(c)) for c in self.text)
        return body if self.anywhere else rf"\A(?:[^/]*\.)?{body}"

    def words(self) -> list[str]:
        """The words that every fitting address holds as whole words."""
        end = len(self.text)
        return [
            m[0] for m in _WORD.finditer(self.text)
            if (m.start() > 0 or not self.anywhere) and m.end() < end
            and self.text[m.start() - 1:m.start()] != "*" and self.text[m.end()] != "*"
        ]


# Rules of the crawl: which sites and sections are wanted.
SITE_RULES = (
    UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow"),
)
# Words that mark advertising and adult pages wherever they stand.
UNWANTED_WORDS = ("casino", "escort", "payday", "pills", "porn", "spam", "viagra", "xxx")
PATTERNS = tuple(UrlRule(f"^{word}^", "block", anywhere=True) for word in UNWANTED_WORDS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(rest, UPPER, LOWER), path


def _word_counts(addresses: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """In how many addresses each word of the rules occurs."""
    wanted = {w for r in rules for w in r.words()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, int] = defaultdict(int)
        for part in slices(batches, 4096):
            for host, path in zip(*(c.to_pylist() for c in part.columns)):
                for word in wanted.intersection(_WORD.findall(host + path)):
                    seen[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = addresses.select("host", "path").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.collect()}  # at most one row per word of the rules


def filed_rules(rules: Sequence[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest word; those without a whole word are under the empty one."""
    files = defaultdict(list)
    for rule in rules:
        files[min(rule.words(), key=lambda w: (counts.get(w, 0), w), default="")].append(rule)
    return dict(files)


def _better(rule: UrlRule, best: UrlRule | None) -> bool:
    """Longer rules win; of two equally long, the blocking one, then the first by text."""
    rank = lambda r: (-len(r.text), r.verdict != "block", r.text)
    return best is None or rank(rule) < rank(best)


def _pass(addresses: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    files = filed_rules(rules, _word_counts(addresses, rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = {w: [(r, re.compile(r.expression(), re.DOTALL)) for r in found] for w, found in files.items()}
        for part in slices(batches, 4096):
            columns = {n: part.column(i).to_pylist() for i, n in enumerate(part.schema.names)}
            for i, (host, path) in enumerate(zip(columns["host"], columns["path"])):
                address = host + path
                best: dict[bool, UrlRule | None] = {
                    anywhere: UrlRule(columns[n][i], columns[f"{n}_verdict"][i], anywhere) if columns[n][i] is not None else None
                    for anywhere, n in ((False, "rule"), (True, "pattern"))
                }
                for word in {"", *_WORD.findall(address)}:
                    for rule, expression in ready.get(word, ()):
                        if _better(rule, best[rule.anywhere]) and expression.search(address):
                            best[rule.anywhere] = rule
                for anywhere, n in ((False, "rule"), (True, "pattern")):
                    if best[anywhere]:
                        columns[n][i], columns[f"{n}_verdict"][i] = best[anywhere].text, best[anywhere].verdict
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns.values(), part.schema)], part.schema.names)

    return addresses.mapInArrow(run, addresses.schema)


def judged_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Columns ``page_id``, ``host``, ``path``, ``rule``, ``pattern``, ``verdict``, one row for each row of ``pages``.

    The longest fitting site rule decides; without one, the longest fitting
    pattern; without either, ``default``.  ``rule`` and ``pattern`` name what
    fitted, else null.  A null address, or one without ``://``, fits no site rule.
    """
    host, path = host_and_path(F.col(url_col))
    none = F.lit(None).cast("string")
    judged = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"), host.alias("host"), path.alias("path"),
        *[none.alias(n) for n in ("rule", "rule_verdict", "pattern", "pattern_verdict")])
    for start in range(0, len(rules), RULES_AT_ONCE):
        judged = _pass(judged, rules[start:start + RULES_AT_ONCE])
    return judged.select(
        "page_id", "host", "path", "rule", "pattern", F.coalesce("rule_verdict", "pattern_verdict", F.lit(default)).alias("verdict"))


def page_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by its address."""
    found = judged_urls(corpus_table(spark, root, "pages"), [*SITE_RULES, *PATTERNS])
    return found.select("page_id", "host", "path", "rule", "verdict", "pattern")
