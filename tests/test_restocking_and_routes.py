from collections import Counter

from quarry.plans import bus, web, wine
from tests.compare import assert_same


def test_buyers_of_all_wines_of_a_region(spark, odd, medium):
    for base in (odd, medium):
        assert_same(wine.buyers_of_all_region_wines(spark, base), base, wine.BUYERS_OF_ALL_REGION_WINES_SQL)
    everyone = wine.wine_buyers(spark, medium).count()
    assert wine.buyers_of_all_region_wines(spark, medium, "a region without wines").count() == everyone


def test_wines_big_in_one_way_only(spark, odd, medium):
    for base in (odd, medium):
        assert_same(wine.wine_stock_imbalance(spark, base), base, wine.WINE_STOCK_IMBALANCE_SQL)


def test_journeys_with_one_change(spark, odd, medium):
    for base in (odd, medium):
        assert_same(bus.bus_one_change_routes(spark, base), base, bus.BUS_ONE_CHANGE_ROUTES_SQL)
    assert bus.bus_one_change_routes(spark, medium, "no such stop").count() == 0


def test_language_shares_add_up(spark, odd):
    rows = web.repo_language_share(spark, odd).collect()
    records = web.repo_records(spark, odd).collect()
    assert {r.language: r.n_repos for r in rows} == Counter(r.language for r in records)
    stars = sum(r.stargazers_count or 0 for r in records)
    for r in rows:
        own = sum(x.stargazers_count or 0 for x in records if x.language == r.language)
        assert (r.stars, r.repo_share, r.star_share) == (own, r.n_repos / len(records), own / stars)
