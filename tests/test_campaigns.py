import pytest


def test_lenient_int_edges(spark):
    from quarry.functions.numbers import lenient_int
    vals = ["12", " 12 ", "-7.9", "+3.", "1234.50", "", "abc", "1e3", "1,000", "2147483647", "2147483648",
            "-2147483648", "-2147483649", None, "\t42\n", "0.99", "-0.5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [12, 12, -7, 3, 1234, None, None, None, None, 2147483647, None, -2147483648, None, None, 42, 0, 0]
