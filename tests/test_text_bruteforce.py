"""Per-line jobs and journey search checked against plain Python on the same rows."""

import os
from collections import deque

import pyarrow.parquet as pq

from quarry.plans import bus as B
from quarry.plans import text as T


def _lines(base):
    return pq.read_table(os.path.join(base, "text_lines.parquet")).to_pylist()


def _words(v):
    return [w for w in v.split(" ") if w != ""]


def test_collapse_adjacent_tokens(spark, odd):
    expected = {}
    for r in _lines(odd):
        out = []
        for w in _words(r["value"]):
            if not out or out[-1] != w:
                out.append(w)
        expected[(r["path"], r["line_no"])] = out
    got = {(r.path, r.line_no): list(r.tokens) for r in T.collapse_adjacent_tokens(spark, odd).collect()}
    assert got == expected


def _replace(v, start="taru", end="soru", rep="good"):
    ws = _words(v)
    s = max((i for i, w in enumerate(ws) if w == start), default=None)
    e = max((i for i, w in enumerate(ws) if w == end), default=None)
    if s is None or e is None or s >= e:
        return v
    return " ".join(ws[:s] + [rep] + ws[e + 1:])


def test_replace_span(spark, odd):
    expected = {(r["path"], r["line_no"]): _replace(r["value"]) for r in _lines(odd)}
    got = {(r.path, r.line_no): r.value for r in T.replace_span(spark, odd).collect()}
    assert got == expected
    assert any(v != r["value"] for r in _lines(odd) for v in [expected[(r["path"], r["line_no"])]])


def test_replace_span_edges(spark):
    # Made-up lines covering the edge cases: end first, span at both ends, repeats.
    rows = [("a", 1, "taru x soru"), ("a", 2, "soru x taru"), ("a", 3, "p taru soru"), ("a", 4, "taru  q  soru z"),
            ("a", 5, "taru soru taru"), ("a", 6, ""), ("a", 7, "taru, soru")]
    df = spark.createDataFrame(rows, "path string, line_no bigint, value string")
    from quarry.functions.text import replace_span
    got = [r[0] for r in df.orderBy("line_no").select(replace_span("value", "taru", "soru", "good")).collect()]
    assert got == [_replace(v) for _, _, v in rows]


def _min_transfers(routes, origin):
    services = {}
    for r in routes:
        services.setdefault((r["company"], r["num"]), set()).add(r["stop"])
    by_stop = {}
    for svc, stops in services.items():
        for s in stops:
            by_stop.setdefault(s, set()).add(svc)
    if origin not in by_stop:
        return {}
    dist = {origin: 0}
    used = set()
    queue = deque([origin])
    while queue:
        s = queue.popleft()
        for svc in by_stop[s]:
            if svc in used:
                continue
            used.add(svc)
            for t in services[svc]:
                if t not in dist:
                    dist[t] = dist[s] + 1
                    queue.append(t)
    return dist


def test_bus_min_transfers(spark, odd):
    routes = pq.read_table(os.path.join(odd, "bus_routes.parquet")).to_pylist()
    expected = _min_transfers(routes, 1)
    got = {r.stop: r.services for r in B.bus_min_transfers(spark, odd).collect()}
    assert got == expected and len(got) > 1


def test_bus_min_transfers_unknown_origin(spark, odd):
    from quarry.operators.reach import fewest_groups
    routes = spark.read.parquet(os.path.join(odd, "bus_routes.parquet"))
    assert fewest_groups(routes, ["company", "num"], "stop", -5).count() == 0
