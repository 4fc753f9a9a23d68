"""Neighbours, personal data and URL rules against plain versions on small made-up rows."""

import re

import numpy as np
from pyspark.sql import functions as F

from lakewarden.llm import neighbours, personal_data, url_rules


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16)).round(3)
    vectors[100:250] = vectors[100] + rng.normal(size=(150, 16)).round(3) / 100
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0]), (905, [])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_vectors(df, df.where("vec_id % 20 = 0"), 10).collect()
    assert {r.query_id for r in got} == set(range(0, 600, 20)) and max(r.vec_id for r in got) < 600
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {r.vec_id for r in got if r.query_id == q})
    assert hits / len(got) >= 0.9
    assert neighbours.nearest_vectors(df.where("vec_id > 899 and vec_id <> 904"), df, 10).count() == 0
    few = neighbours.nearest_vectors(df.where("vec_id < 3"), df.where("vec_id = 1"), 10).collect()
    assert sorted(r.vec_id for r in few) == [0, 2]


# Invented personal data; the card and account numbers only satisfy their checksums.
TEXT = "é mail a.b@x.org, ip 10.0.0.256 or 10.0.0.7; card 4111 1111 1111 1111 and 4111 1111 1111 1112, call +49 (30) 1234-567. IBAN GB82 WEST 1234 5698 7654 32."


def test_spans_and_masking(spark):
    df = spark.createDataFrame([(1, TEXT, "x"), (2, None, None), (3, "", ""), (4, "9" * 50_000 + "a" * 50_000, "y")], "doc_id bigint, text string, found string")
    spans = {r.doc_id: r.spans for r in df.select("doc_id", personal_data.personal_data_spans(F.col("text")).alias("spans")).collect()}
    found = {(s.kind, TEXT[s.start:s.end]) for s in spans[1]}
    assert found == {("email", "a.b@x.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567"), ("iban", "GB82 WEST 1234 5698 7654 32")}
    assert spans[2] == spans[3] == spans[4] == []
    assert {s.kind: s.score for s in spans[1]}["email"] > 0.8
    clean = {r.doc_id: r for r in personal_data.without_personal_data(df).collect()}
    assert clean[1].text.startswith("é mail <EMAIL>, ip 10.0.0.256 or <IP>; card <CARD> and") and clean[1].text.endswith("IBAN <IBAN>.")
    assert clean[2].text is None and clean[3].text == "" and clean[1].found == "x"


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, not real accounts.
    spain, britain, norway = "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    rows = [(f"{spain} EUR", "<IBAN> EUR"), (f"{spain.replace(' ', '')} 2024 IBAN", "<IBAN> 2024 IBAN"), (f"{spain} {britain} {norway} AB", "<IBAN> <IBAN> <IBAN> AB"),
            (f"AB12 {spain}", "AB12 <IBAN>"), (f"{spain[:-1]}3 EUR", f"{spain[:-1]}3 EUR")]
    df = spark.createDataFrame(rows, "text string, wanted string")
    assert all(r.text == r.wanted for r in personal_data.without_personal_data(df).collect())


def plain_spans(text):
    """The four basic kinds by Python's own patterns: leftmost matches, checked afterwards."""
    count = lambda m: len(re.sub("[^0-9]", "", m))
    luhn = lambda m: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(re.sub("[^0-9]", "", m)))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= count(m) <= 19 and luhn(m)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15),
    }
    return [(k, *m.span()) for k, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m[0])]


def masked(text, spans):
    out, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_spans_and_masks_equal_plain_patterns_on_random_texts(spark):
    rng = np.random.default_rng(5)
    # Invented pieces of addresses and numbers, in any order.
    pieces = ["a.b@x.org", "@", ".", " ", "10.0.0.7", "4111 1111 1111 1111", "+49 (30) 1234-567", "é", "\ufeff", "🎉 mail ", "255.1.2.3.4", "12", "-", "x", "\n"]
    texts = ["".join(rng.choice(pieces, rng.integers(1, 40))) for _ in range(400)] + ["".join(rng.choice(pieces, 20_000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = df.select("doc_id", personal_data.personal_data_spans(F.col("text")).alias("spans")).collect()
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(df).collect()}
    for r in found:
        spans = [(s.kind, s.start, s.end) for s in r.spans if s.kind != "iban"]
        assert spans == plain_spans(texts[r.doc_id])
        assert clean[r.doc_id] == masked(texts[r.doc_id], [(s.kind, s.start, s.end) for s in r.spans])


def test_url_rules(spark):
    rules = [*url_rules.SITE_RULES, *url_rules.PATTERNS, url_rules.UrlRule("shop.*/sale", "block")]
    cases = {
        "https://a.Example.NET/en/1?x": ("example.net/en/", "allow"), "https://example.net/de/": ("net/", "block"),
        "http://notexample.com/de/1": (None, "allow"), "http://example.com/de/1#f": ("example.com/de/", "block"),
        "http://x.org/fr/": ("org/fr/", "allow"), "http://x.net": (None, "allow"), "cheap-pills.org/fr/": (None, "allow"),
        "http://cheap-pills.org/en/": (None, "block"), "http://shop.any.org/sales": ("shop.*/sale", "block"), "": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id bigint, url string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judged_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_rules_are_filed_under_words_that_fitting_addresses_hold():
    for rule in [url_rules.UrlRule("example.net/en", "block"), url_rules.UrlRule("^spam^", "block", True), url_rules.UrlRule("a*b/c/", "allow")]:
        for address in ("example.net/english", "x.spam-y.org/", "axb/c/d"):
            if re.search(rule.expression(), address):
                assert set(rule.words()) <= set(re.findall("[A-Za-z0-9]+", address))
