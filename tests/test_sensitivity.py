"""Spreading labels, estimated shares, reviewed versions and unusual scans on small invented tables."""

import datetime as dt
import random
import statistics

import pytest
from jobs import table
from lakewarden.operators import sensitivity
from lakewarden.operators.ordered import as_of_values
from test_catalog import T0

FILES = "storage_type string, account string, container string, full_path string, own string, content_hash string"


def test_labels_settle_over_chains_and_cycles(spark):
    rng = random.Random(1)
    # d0 .. d9 form a chain of shared contents, e1 .. e3 a cycle, f1 stands alone.
    rows = [("s", "a", f"c{i}", f"f{k}.csv", "Internal", f"h{i + k}") for i in range(10) for k in (0, 1)]
    rows[-1] = (*rows[-1][:4], "Restricted", rows[-1][5])
    rows[7] = (*rows[7][:4], "Confidential", None)
    rows += [("s", "b", f"e{i}", f"{k}.csv", "Restricted" if i == 2 else "Internal", f"x{(i + k) % 3}") for i in range(3) for k in (0, 1)]
    rows += [("s", "z", "alone", "f.csv", "Internal", None)]
    rng.shuffle(rows)
    order = ["Confidential", "Restricted", "Internal"]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(rows):
            for j, b in enumerate(rows):
                pattern = lambda r: (*r[:3], "".join("#" if c.isdigit() else c for c in r[3]))
                if a[5] and a[5] == b[5] or pattern(a) == pattern(b):
                    group[i] = group[j] = min(group[i], group[j])
    want = {}
    for i, r in enumerate(rows):
        near = [q for j, q in enumerate(rows) if group[j] == group[i]]
        label = min((q[4] for q in near), key=order.index)
        want["/".join(r[:4])] = (label, "/".join(r[:4]) if r[4] == label else min("/".join(q[:4]) for q in near if q[4] == label))
    got = sensitivity.sensitivity_spread(spark.createDataFrame(rows, FILES)).collect()
    assert len(got) == len(rows)
    assert {"/".join(r[:4]): (r.label, r.origin) for r in got} == want


def test_draws_follow_sizes(spark, monkeypatch):
    monkeypatch.setattr(sensitivity, "FILES_IN_PART", 20)
    sizes = {f"f{i}": (i % 7) * 10 for i in range(120)} | {"big": 4000}
    rows = [("t", "a", "c", p, s) for p, s in sizes.items()] + [("u", "a", "c", "empty", 0)]
    files = spark.createDataFrame(rows, "storage_type string, account string, container string, full_path string, size bigint")
    drawn = [{r.full_path: r.times for r in sensitivity.drawn_files(files, 400, seed).collect()} for seed in (1, 1, 2, 3, 4)]
    assert drawn[0] == drawn[1] != drawn[2]
    assert all(sum(d.values()) == 400 and all(sizes[p] for p in d) for d in drawn)
    share = 4000 / sum(sizes.values())
    assert abs(statistics.mean(d["big"] / 400 for d in drawn) - share) < 0.05


def test_newest_state_at_each_event_equals_a_search(spark):
    rng = random.Random(9)
    at = lambda: T0 + dt.timedelta(hours=rng.randint(0, 200))
    states = [("hot" if rng.random() < 0.8 else rng.choice("ab"), at(), i) for i in range(300)]
    events = [(rng.choice(["hot", "hot", "a", "b", "none"]), at(), i) for i in range(200)]
    got = as_of_values(
        spark.createDataFrame(events, "k string, at timestamp_ntz, event int"),
        spark.createDataFrame(states, "k string, at timestamp_ntz, state int"), ["k"], "at", "state").collect()
    want = {e: max(((t, s) for j, t, s in states if j == k and t <= now), default=(None, None))[1] for k, now, e in events}
    assert {r.event: r.state for r in got} == want and len(got) == len(events)
