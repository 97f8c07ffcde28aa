import os

import pandas as pd
import pytest

from quarry.plans import forest as FO
from tests.compare import assert_same

ORACLE = [
    (FO.forest_profile, FO.FOREST_PROFILE_SQL),
    (FO.forest_histograms, FO.FOREST_HISTOGRAMS_SQL),
    (FO.forest_negative_audit, FO.FOREST_NEGATIVE_AUDIT_SQL),
    (FO.forest_class_means, FO.FOREST_CLASS_MEANS_SQL),
    (FO.forest_prepare_train, FO.FOREST_PREPARE_TRAIN_SQL),
    (FO.forest_prepare_test, FO.FOREST_PREPARE_TEST_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLE, ids=[f.__name__ for f, _ in ORACLE])
@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_matches_sql(spark, request, scale, fn, sql):
    base = request.getfixturevalue(scale)
    assert_same(fn(spark, base), base, sql)


def test_pair_density_brute_force(spark, odd):
    df = pd.read_parquet(os.path.join(odd, "forest_train.parquet"))
    cols = FO.PAIR_COLUMNS

    def binned(c):
        lo, hi = float(df[c].min()), float(df[c].max())
        w = (hi - lo) / 10
        out = []
        for v in df[c].astype(float):
            if hi == lo:
                out.append(1)
                continue
            b = next((k for k in range(1, 11) if lo + (k - 1) * w <= v < lo + k * w), 10)
            out.append(b)
        return out

    bins = {c: binned(c) for c in cols}
    expected = {}
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            for lab, ba, bb in zip(df["cover_type"], bins[a], bins[b]):
                key = (a, b, int(lab), ba, bb)
                expected[key] = expected.get(key, 0) + 1
    got = {(r.col_a, r.col_b, r.cover_type, r.bin_a, r.bin_b): r["count"]
           for r in FO.forest_pair_density(spark, odd).collect()}
    assert got == expected
