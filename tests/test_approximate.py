"""Approximate aggregates checked against exact values computed from the same rows."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from quarry.plans import web as W
from quarry.plans import wine


def test_distinct_buyers_within_five_percent(spark, medium):
    rows = pq.read_table(os.path.join(medium, "wine_sales.parquet"), columns=["region", "nb"]).to_pylist()
    exact = defaultdict(set)
    for r in rows:
        if r["region"] is not None and r["nb"] is not None:
            exact[r["region"]].add(r["nb"])
    got = {r.region: r.buyers for r in wine.approx_distinct_buyers(spark, medium).collect()}
    assert got.keys() == exact.keys()
    for region, buyers in exact.items():
        assert abs(got[region] - len(buyers)) <= 0.05 * len(buyers), region


def test_price_quartiles_within_rank_tolerance(spark, medium):
    prices = defaultdict(list)
    for r in W.car_listing_records(spark, medium).where("price IS NOT NULL").collect():
        prices[r.version].append(r.price)
    got = {r.version: r for r in W.car_price_quantiles_approx(spark, medium).collect()}
    assert got.keys() == prices.keys()
    for version, values in prices.items():
        values.sort()
        n = len(values)
        row = got[version]
        assert row.n == n and row.p25 <= row.p50 <= row.p75
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (version, q)
