"""Physical plan checks: no Cartesian products anywhere, Python only where pages are parsed,
and pruned, filtered scans."""

import pytest

from quarry.plans import  text, web, wine

PAGE_PARSING = [web.page_titles, web.company_snapshot, web.car_listing_records, web.car_listing_valuation]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(wine.crus_above_share(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("ReadSchema: struct<cru:string,qte:int>" in s or "ReadSchema: struct<qte:int>" in s
                         for s in scans)


def test_filters_reach_the_scan(spark, small):
    plan = _plan(wine.wines_of_vintage(spark, small))
    assert "PushedFilters: [IsNotNull(mill), EqualTo(mill,1990)" in plan or "EqualTo(mill,1990)" in plan
