import pytest

from quarry.plans import wine as W
from tests.compare import assert_same

ORACLE = [
    (W.normalize_wine_sales, W.NORMALIZE_WINE_SALES_SQL),
    (W.normalize_wine_stock, W.NORMALIZE_WINE_STOCK_SQL),
    (W.wine_buyers, W.WINE_BUYERS_SQL),
    (W.buyer_types, W.BUYER_TYPES_SQL),
    (W.wine_people, W.WINE_PEOPLE_SQL),
    (W.wine_strength_band, W.WINE_STRENGTH_BAND_SQL),
    (W.strongest_wine_per_cru, W.STRONGEST_WINE_PER_CRU_SQL),
    (W.wines_stronger_than_cru, W.WINES_STRONGER_THAN_CRU_SQL),
    (W.wines_between_two, W.WINES_BETWEEN_TWO_SQL),
    (W.region_share_of_reference, W.REGION_SHARE_OF_REFERENCE_SQL),
    (W.small_order_buyers, W.SMALL_ORDER_BUYERS_SQL),
    (W.crus_above_share, W.CRUS_ABOVE_SHARE_SQL),
    (W.buyer_vintage_split, W.BUYER_VINTAGE_SPLIT_SQL),
    (W.producer_wine_counts, W.PRODUCER_WINE_COUNTS_SQL),
    (W.sales_outside_producer_region, W.SALES_OUTSIDE_PRODUCER_REGION_SQL),
    (W.co_buyers, W.CO_BUYERS_SQL),
    (W.buyer_purchase_label, W.BUYER_PURCHASE_LABEL_SQL),
    (W.regions_of_crus, W.REGIONS_OF_CRUS_SQL),
    (W.regions_of_both_crus, W.REGIONS_OF_BOTH_CRUS_SQL),
    (W.bottles_by_cru_vintage, W.BOTTLES_BY_CRU_VINTAGE_SQL),
    (W.wines_many_producers, W.WINES_MANY_PRODUCERS_SQL),
    (W.idle_producers, W.IDLE_PRODUCERS_SQL),
    (W.buyers_of_vintage, W.BUYERS_OF_VINTAGE_SQL),
    (W.buyers_not_of_vintage, W.BUYERS_NOT_OF_VINTAGE_SQL),
    (W.buyers_only_vintage, W.BUYERS_ONLY_VINTAGE_SQL),
    (W.buyers_all_of_vintage, W.BUYERS_ALL_OF_VINTAGE_SQL),
    (W.vintage_wines_of_buyer, W.VINTAGE_WINES_OF_BUYER_SQL),
    (W.wines_of_vintage, W.WINES_OF_VINTAGE_SQL),
    (W.places_containing_region, W.PLACES_CONTAINING_REGION_SQL),
    (W.merged_sale_days, W.MERGED_SALE_DAYS_SQL),
    (W.wine_fd_violations, W.WINE_FD_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLE, ids=[f.__name__ for f, _ in ORACLE])
@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_matches_sql(spark, request, scale, fn, sql):
    base = request.getfixturevalue(scale)
    assert_same(fn(spark, base), base, sql)
