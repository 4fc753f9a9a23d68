"""Datasets, similar layouts, locations and moved files against plain Python on small invented tables."""

import datetime as dt
import random
import re
from collections import defaultdict

from jobs import table
from lakewarden.operators import datasets, moves
from lakewarden.operators.ordered import position_in_group
from pyspark.sql import functions as F
from test_catalog import T0, listing

KEY = ["storage_type", "account", "container", "full_path"]
LAYOUT = "storage_type string, account string, container string, full_path string, schema_hash string, pii_types array<string>"


def test_each_file_belongs_to_one_dataset(spark):
    paths = [f"sales/day={d:02d}/part-{p}.csv" for d in range(1, 9) for p in (7, 12)] + ["sales/day=x/part-1.csv", "a1b22/c", "a٣/c", "a/"]
    rows = [listing(p, scan=s, size=10 * s + len(p)) for p in paths for s in (1, 2, 2)]
    layouts = [("azure_blob", "acct", "raw", paths[0], "h1", ["Address"]), ("azure_blob", "acct", "raw", paths[1], "h2", ["Email"]),
               ("azure_blob", "acct", "raw", paths[2], "h1", []), ("azure_blob", "acct", "raw", "unlisted.csv", "h9", [])]
    files = datasets.dataset_files(table(spark, "listings", rows), spark.createDataFrame(layouts, LAYOUT))
    got = {r.pattern: r for r in datasets.dataset_catalog(files).collect()}
    assert set(got) == {"sales/day=#/part-#.csv", "sales/day=x/part-#.csv", "a#b#/c", "a٣/c"}
    sales = got["sales/day=#/part-#.csv"]
    assert (sales.files, sales.bytes, sales.sampled_files, sales.layouts) == (16, sum(20 + len(p) for p in paths[:16]), 3, 2)
    assert (sales.pii_types, sales.classification) == (["Address", "Email"], "Confidential")
    assert (got["a#b#/c"].pii_types, got["a#b#/c"].sampled_files, got["a#b#/c"].classification) == ([], 0, "Internal")
    assert files.count() == sum(r.files for r in got.values()) == 19


def test_similar_layouts_equal_all_pairs(spark):
    rng = random.Random(2)
    names = ["id", "ID ", "day"] + [f"c{i}" for i in range(12)]
    chosen = [tuple(rng.sample(names, rng.randint(1, 8))) for _ in range(120)]
    rows = [([(n, "int") for n in c],) for c in chosen + chosen[:30]]
    layouts = spark.createDataFrame(rows, "columns array<struct<name string, type string>>")
    counts = defaultdict(int)
    for c in chosen + chosen[:30]:
        counts[tuple(sorted({n.lower() for n in c}))] += 1
    for least in (0.5, 0.6, 0.8, 1.0):
        want = set()
        for a in counts:
            for b in counts:
                both = len({*a} & {*b})
                if a < b and both / len({*a} | {*b}) >= least:
                    want.add((a, b, counts[a], counts[b], both))
        got = datasets.similar_layouts(layouts, least).collect()
        assert {(tuple(r.names_a), tuple(r.names_b), r.files_a, r.files_b, r.shared) for r in got} == want and len(got) == len(want)


def test_locations_count_all_files_beneath(spark):
    paths = ["a/b/1.csv", "a/b/2.csv", "a/bc/3.csv", "a/b", "4.csv", "/x//y.csv"]
    rows = [("azure_blob", acct, "raw", p, len(p), T0, i % 2 == 0, p.endswith("1.csv") or None) for acct in ("one", "two") for i, p in enumerate(paths)]
    files = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in KEY) + ", size bigint, last_modified timestamp_ntz, catalogued boolean, confidential boolean")
    uris = ["one/raw/a/b/", "one/raw/a", "one/raw/a/b", "raw/a", "one/raw/", "two/raw/gone", "", "https://one.blob.core.windows.net/raw/a/b/1.csv", "one/Raw/a", "one/raw//x"]
    report = datasets.location_report(table(spark, "storage_uris", [{"uri_id": i, "uri": u} for i, u in enumerate(uris)]), files)
    got = {r.uri_id: (r.valid, r.files, r.catalogued, r.confidential) for r in report.collect()}
    assert got == {
        0: (True, 3, 1, 1), 1: (True, 4, 2, 1), 2: (True, 3, 1, 1), 3: (True, 8, 4, 2), 4: (True, 6, 3, 1), 5: (True, 0, 0, 0),
        6: (False, 0, 0, 0), 7: (True, 1, 1, 1), 8: (True, 0, 0, 0), 9: (True, 1, 0, 0)}


def plain_moves(before, after):
    """Pairs of keys, matched name by name and then in order."""
    old, new = {f[:4] for f in before}, {f[:4] for f in after}
    gone = sorted((f for f in before if f[:4] not in new and f[4]), key=lambda f: f[2:4])
    come = sorted((f for f in after if f[:4] not in old and f[4]), key=lambda f: f[2:4])
    pairs = []
    for names_count in (True, False):
        for f in list(gone):
            for g in come:
                alike = (f[0], f[1], f[4]) == (g[0], g[1], g[4])
                if alike and (not names_count or f[3].rsplit("/")[-1] == g[3].rsplit("/")[-1]):
                    pairs.append((*f[:4], *g[:4], f[3].rsplit("/")[-1] != g[3].rsplit("/")[-1]))
                    gone.remove(f)
                    come.remove(g)
                    break
    return sorted(pairs)


def test_moved_files_are_paired_once(spark):
    rng = random.Random(4)
    def files(folders):
        found = {("azure_blob", rng.choice("xy"), rng.choice(["c", "d"]), f"{rng.choice(folders)}/{rng.randint(1, 30)}.csv") for _ in range(160)}
        return [(*f, rng.choice(["copy", "copy", "copy", "h1", "h2", None])) for f in found]
    before, after = files(["old", "same"]), files(["new", "same", "é"])
    schema = ", ".join(f"{c} string" for c in [*KEY, "content_hash"])
    got = moves.moved_files(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    want = plain_moves(before, after)
    assert len(want) > 40 and sorted(map(tuple, got)) == want
    empty = spark.createDataFrame([], schema)
    assert moves.moved_files(empty, spark.createDataFrame(after, schema)).count() == 0


def test_places_in_a_large_group_are_gapless(spark):
    rows = spark.range(3000).withColumn("g", F.when(F.col("id") % 10 < 9, "hot").otherwise(F.col("id").cast("string")))
    got = position_in_group(rows, ["g"], [F.col("id").desc()]).where("g = 'hot'").orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 2701)) and got[0].id > got[-1].id
