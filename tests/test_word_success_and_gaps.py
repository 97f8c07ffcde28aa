import pytest
from quarry.plans import web, wine
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["odd", "small"])
@pytest.mark.parametrize("job,sql", [(wine.cru_affinity, wine.CRU_AFFINITY_SQL), (wine.wine_tables_reload, wine.WINE_TABLES_RELOAD_SQL)])
def test_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), base, sql)


def test_crawl_gaps(spark, tmp_path):
    # Made-up crawl: 20 results need two pages, of which the first was fetched; one ad failed twice, one was never tried.
    site = "https://autos.example"
    listing = site + "/listing?region=r&version=v&page=1"
    html = '<span class="total">20</span><a href="/ad/1.html">x</a><a href="/ad/2.html">x</a><a href="/ad/3.html">x</a><a href="/help">x</a>'
    rows = [(1, listing, 200, html), (2, site + "/ad/1.html", 200, "<p>"), (3, site + "/ad/1.html", 500, None),
            (4, site + "/ad/2.html", 404, None), (5, site + "/ad/2.html", 500, None), (6, site + "/ad/9.html", 404, None)]
    spark.createDataFrame(rows, "page_id bigint, url string, status int, html string").write.parquet(str(tmp_path / "car_pages.parquet"))
    assert sorted(map(tuple, web.car_crawl_gaps(spark, str(tmp_path)).collect())) == [
        (site + "/ad/2.html", "ad", 2), (site + "/ad/3.html", "ad", 0), (site + "/listing?region=r&version=v&page=2", "listing", 0)]


def test_ad_contacts_from_files(spark, tmp_path):
    from quarry.sources import read_pages

    # Made-up pages: line breaks, character references, no-break spaces, a page without a contact box.
    (tmp_path / "12.html").write_text('<h1> Gorli\nFeve </h1><p class="desc">a &amp; <b>b</b></p>\n<div class="contact">'
                                      '<span class="phone"> 06 12 34 56 78 ext</span></div>', encoding="utf-8")
    (tmp_path / "13.html").write_text('<div class="contact"></div>')
    (tmp_path / "14.html").write_text("<h1>Listing</h1>")
    got = sorted(map(tuple, web.ad_contacts(read_pages(spark, str(tmp_path))).collect()))
    assert got == [(12, "Gorli\nFeve", "a & b", "06 12 34 56 78"), (13, None, None, None)]
