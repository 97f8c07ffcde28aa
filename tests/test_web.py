import pytest

from quarry.functions import html as H
from quarry.plans import web as W
from tests.compare import assert_same

ORACLE = [
    (W.repo_records, W.REPO_RECORDS_SQL),
    (W.repo_star_ranking, W.REPO_STAR_RANKING_SQL),
    (W.car_valuation_links, W.CAR_VALUATION_LINKS_SQL),
    (W.car_valuation_stats, W.CAR_VALUATION_STATS_SQL),
    (W.car_page_plan, W.CAR_PAGE_PLAN_SQL),
    (W.quote_price_history, W.QUOTE_PRICE_HISTORY_SQL),
    (W.car_pages_latest, W.CAR_PAGES_LATEST_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLE, ids=[f.__name__ for f, _ in ORACLE])
@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_matches_sql(spark, request, scale, fn, sql):
    base = request.getfixturevalue(scale)
    assert_same(fn(spark, base), base, sql)


# A made-up page with unclosed tags, entities, nested markup and a script.
PAGE = """<html><head><title> Caf&eacute; &amp; Co </title><script>var x = "</p>";</script></head>
<body><h1>Main <b>title</b></h1><h1>Second</h1><p>one<p>two<br>
<table class="t"><tr><th>a</th><td> 1 </td></tr><tr><td></td><td>x<span>y</span></td></tr></table>
<a href="/ad/5.html">x</a><a href="rel/p.html">y</a><a href="https://other.example/z">z</a><a>no href</a>
</body></html>"""


def test_page_helpers():
    root = H.parse(PAGE)
    assert H.first_text(root, "title") == "Café & Co"
    assert H.first_text(root, "h1") == "Main title"
    assert H.first_text(root, "h2") is None
    assert H.links(root, "https://autos.example/listing?region=a") == [
        "https://autos.example/ad/5.html", "https://autos.example/rel/p.html", "https://other.example/z"]
    assert H.table_cells(root) == [("t", 1, 1, "a"), ("t", 1, 2, "1"), ("t", 2, 1, ""), ("t", 2, 2, "xy")]


def test_listing_records_parse_numbers(spark):
    # Made-up listing page: no-break spaces, tabs, a missing km and a missing price.
    html = ('<div class="ad-card" data-ad="7"><a class="ad-link" href="/ad/7.html"><h3 class="ad-title"> Gorli Feve '
            'X </h3><p class="ad-version">Hybrid 140</p></a><ul><li class="year">2012</li><li class="km">\n\t90 060 km'
            '</li></ul><div class="price">9 222 €</div><span class="seller">Private</span></div>'
            '<div class="ad-card" data-ad="8"><a class="ad-link" href="/ad/8.html"><h3 class="ad-title">Solo</h3></a>'
            '<ul><li class="year">n/a</li></ul></div>')
    pages = spark.createDataFrame([(1, "https://autos.example/listing?region=r&version=v&page=1", html)],
                                  "page_id bigint, url string, html string")
    from pyspark.sql import functions as F
    rows = (W.listing_records(pages.withColumn("fetched_at", F.current_timestamp()))
            .select(*W.RECORD_COLUMNS).orderBy("position").collect())
    assert [tuple(r) for r in rows] == [
        (1, 1, 7, "https://autos.example/ad/7.html", "Gorli", "Feve X", "Hybrid 140", 2012, 90060, 9222, "Private"),
        (1, 2, 8, "https://autos.example/ad/8.html", "Solo", None, None, None, None, None, None)]
