"""Per-value text functions against plain Python on generated strings, including non-Latin letters."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions import text as T

# Small alphabets make repeats, equal ends and the start/end words likely.
WORDISH = st.lists(st.sampled_from(list("ab aé.İ") + ["taru", "soru", " "]), max_size=20).map("".join)


def _words(v):
    return [w for w in v.split(" ") if w]


def _overlaps(v):
    if len(v) <= 2:
        return 0
    tail = v[-2:]
    return sum(1 for i in range(len(v) - 2) if v[i:i + 2] == tail)


def _matching(v):
    return sum(1 for w in _words(v) if len(w) >= 3 and w[0] == w[-1])


def _keep_ends(v):
    return "" if len(v) < 2 else v[:2] + v[-2:]


def _mask(v):
    return v[:1] + v[1:].replace(v[:1], "*") if v else ""


@settings(max_examples=4, deadline=None)
@given(st.lists(WORDISH, min_size=1, max_size=40))
def test_line_functions_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", T.count_overlapping_suffix("v").alias("o"), T.count_matching_tokens("v").alias("m"),
                     T.keep_ends("v").alias("k"), T.mask_repeats("v").alias("s")).orderBy("i").collect()
    for v, r in zip(values, rows):
        assert (r.o, r.m, r.k, r.s) == (_overlaps(v), _matching(v), _keep_ends(v), _mask(v)), v


def test_regex_metacharacters_in_the_tail(spark):
    values = ["a\\Ea\\E", "x.*x.*", "(?(?", "$$$", "ab"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(T.count_overlapping_suffix("v")).collect()]
    assert got == [_overlaps(v) for v in values]


def test_white_space_split_pattern():
    assert re.split(T.WHITE_SPACE.replace("\\\\", "\\"), "a \t b") == ["a", "b"]
