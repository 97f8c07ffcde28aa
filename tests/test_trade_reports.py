import numpy as np

from quarry.functions.names import plain_name
from quarry.plans import trade_reports, web
from tests.compare import assert_same


def test_reports_match_sql(spark, odd, medium):
    for base in (odd, medium):
        for name in ("people_register", "month_close_corrections", "cru_recommendations"):
            assert_same(getattr(trade_reports, name)(spark, base), base, getattr(trade_reports, name.upper() + "_SQL"))


def test_names_without_case_and_accents(spark):
    names = ["Hélène", "HELENE", "Hélène", "O'Brien", "obrien", "Straße", "STRASSE", "Ångström", None, "", "a b", "a  b"]
    got = [r.n for r in spark.createDataFrame([(n,) for n in names], "name string").select(plain_name("name").alias("n")).collect()]
    assert got == ["helene"] * 3 + ["o'brien", "obrien", "straße", "strasse", "angstrom", None, "", "a b", "a  b"]


def test_fair_prices_are_least_squares(spark, odd, medium):
    draw = np.random.default_rng(1)
    rows = [(k, ["a", None, "line", "pair"][k % 4 if k < 100 else 0], int(draw.integers(2000, 2020)), int(draw.integers(0, 200_000)), int(draw.integers(500, 40_000))) for k in range(160)]
    rows = [(k, g, *((2000 + p % 7, 10 * (p % 7), p) if g == "line" else (y, m, p))) for k, g, y, m, p in rows if g != "pair" or k < 8]
    ads = spark.createDataFrame(rows, "ad_id long, version string, year int, km int, price int")
    check([r.asDict() for r in web.fair_prices(ads, ["version"], "year", "km", "price").collect()], ["version"], len(rows))
    for base in (odd, medium):
        got = [r.asDict() for r in web.car_fair_prices(spark, base).collect()]
        assert len({r["ad_id"] for r in got}) == len(got) > 0
        check(got, ["brand", "model", "version"], len(got))


def check(got, group, n):
    assert len(got) == n
    parts = {}
    for r in got:
        parts.setdefault(tuple(r[g] for g in group), []).append(r)
    for part in parts.values():
        x = np.array([[1, r["year"] - 2010, r["km"] / 1e5] for r in part])
        price = np.array([r["price"] for r in part], float)
        assert {r["n_ads"] for r in part} == {len(part)}
        if np.linalg.matrix_rank(x) < 3:
            assert {r["expected_price"] for r in part} == {None}
        else:
            want = x @ np.linalg.lstsq(x, price, rcond=None)[0]
            assert np.allclose([r["expected_price"] for r in part], want, rtol=1e-6, atol=1e-3)
