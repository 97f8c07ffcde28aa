import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.history import with_previous
from quarry.operators.quantified import rows_of_groups
from quarry.plans import web
from tests.compare import assert_same


def test_previous_row_of_split_histories(spark):
    draw = random.Random(1)
    rows = [(draw.choice([None, "a", "b", "hot", "hot", "hot", "hot"]), draw.choice([None, 1, 2]), k, draw.choice([None, 5.0, 7.0])) for k in range(500)]
    rows += [("once", 1, 1000, 1.0)]
    df = spark.createDataFrame(rows, "ticker string, day int, page long, price double")
    last, want = {}, []
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        want.append((*r, last.get(r[0])))
        last[r[0]] = (r[3],)
    for ranges in (1, 7, None):
        got = with_previous(df, ["ticker"], ["day", "page"], ["price"], ranges=ranges).collect()
        assert sorted(((*r[:4], None if r[4] is None else tuple(r[4])) for r in got), key=repr) == sorted(want, key=repr)


def test_price_changes(spark, odd, medium):
    for base in (odd, medium):
        assert_same(web.quote_price_changes(spark, base), base, web.QUOTE_PRICE_CHANGES_SQL)


def test_rows_of_groups_in_slices(spark):
    draw = random.Random(2)
    rows = [(draw.choice([None, "hot", "hot", "warm", "a", "b", "c"]), draw.randint(1, 3)) for _ in range(400)] + [("a", 9), ("b", None), ("d", None)]
    top = {k: max((q for x, q in rows if x == k and q is not None), default=None) for k, _ in rows}
    want = Counter((k, q) for k, q in rows if k is not None and top[k] is not None and top[k] <= 3)
    df = spark.createDataFrame(rows, "k string, q int").repartition(5)
    for size in (1000, 40):
        assert Counter(map(tuple, rows_of_groups(df, "k", F.max("q") <= 3, size).collect())) == want
