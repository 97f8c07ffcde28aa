"""Pages are parsed once per query, and the shared training table is written once."""

from quarry.plans import web


def _python_nodes(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")


def test_each_page_is_parsed_once(spark, small):
    assert _python_nodes(web.car_valuation_stats(spark, small)) == 1
    assert _python_nodes(web.car_listing_valuation(spark, small)) == 3
