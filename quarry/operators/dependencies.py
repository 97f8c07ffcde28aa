"""Functional dependencies and keys measured on the rows of a table.

X -> A holds when no two rows agree on X and differ on A, NULL being an
ordinary value equal to itself. Values are replaced by 64-bit codes; within one
group of X, A is constant exactly when min(A) = max(A). That test is a partial
aggregate on numbers, so every check is one grouped aggregation on X (hot X
values are combined map-side) followed by a one-row global ``bool_and``.
A set X is a key of a duplicate-free table when no X value occurs twice.

Only the outcomes (one boolean per tested column set) reach the driver,
where they steer the level-wise search; they are schema-sized.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType


def value_codes(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a 64-bit number, equal for equal values only, so that groups are compared without sorting texts.

    NULL is a value. Numbers and dates cannot collide; texts can, however
    unlikely that is, so their codes are checked to be one to one on ``df``.
    """
    texts = [f.name for f in df.schema if f.name in columns and isinstance(f.dataType, StringType)]
    code = lambda c, seed: F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.xxhash64(F.lit(seed), F.col(c))).alias(c)
    for seed in count():
        checks = [df.select(F.col(c).alias("value"), code(c, seed).alias("code")).distinct().agg(
            (F.count("*") == F.count_distinct("code")).alias("exact")) for c in texts]
        if not checks or all(r["exact"] for r in reduce(DataFrame.unionAll, checks).collect()):  # one row per text column
            return [code(c, seed) for c in columns]


def _constant_in_group(col: str) -> Column:
    return F.min(col) == F.max(col)


def determined_columns(df: DataFrame, lhs: Sequence[str], candidates: Sequence[str]) -> DataFrame:
    """One row: for each candidate A, whether ``lhs -> A`` holds (column named A)."""
    per_group = df.select(*value_codes(df, [*lhs, *candidates])).groupBy(*lhs).agg(*[_constant_in_group(a).alias(a) for a in candidates])
    return per_group.agg(*[F.coalesce(F.bool_and(a), F.lit(True)).alias(a) for a in candidates])


def fd_violations(df: DataFrame, lhs: str, rhs: str) -> DataFrame:
    """Values of ``lhs`` (NULL included) mapping to more than one ``rhs`` value (NULL counted as one)."""
    n_values = F.count_distinct(F.col(rhs)) + F.max(F.col(rhs).isNull().cast("int"))
    return (df.groupBy(lhs).agg(n_values.cast("bigint").alias("n_values"))
            .where(F.col("n_values") > 1))


def attribute_closure(df: DataFrame, lhs: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Columns A (one per row, column ``column``) with ``lhs -> A`` on the rows of ``df``."""
    others = [c for c in columns if c not in lhs]
    outcome = determined_columns(df, lhs, others)
    stacked = outcome.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("column"), F.col(a).alias("holds")) for a in others])).alias("v")).select("v.*")
    lhs_rows = df.sparkSession.createDataFrame([(c, True) for c in lhs], "column string, holds boolean")
    return stacked.unionByName(lhs_rows).where("holds").select("column")


def is_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row (``is_key``): no value of ``cols`` occurs on two rows of ``df``."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.max("_n") <= 1, F.lit(True)).alias("is_key")))


def set_id(columns: Sequence[str], subset: Sequence[str]) -> int:
    """grouping_id() of ``subset`` among ``columns``: a set bit for every column left out."""
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in subset)


def _key_outcomes(df: DataFrame, subsets: list[tuple[str, ...]]) -> dict[tuple[str, ...], bool]:
    """For each column subset: is it a key of ``df``? One grouping-sets aggregation for all subsets."""
    if not subsets:
        return {}
    columns = sorted({c for s in subsets for c in s})
    counts = (df.groupingSets([list(s) for s in subsets], *columns)
              .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("_n")))
    outcome = counts.groupBy("_gid").agg((F.max("_n") <= 1).alias("is_key"))
    by_gid = {r["_gid"]: bool(r["is_key"]) for r in outcome.collect()}  # one row per subset: schema-sized
    return {s: by_gid.get(set_id(columns, s), True) for s in subsets}


def check_keys(spark: SparkSession, df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """For each candidate column list: ``is_superkey`` and ``is_key`` (superkey, no one-smaller subset is).

    ``df`` should hold distinct rows. Returns (candidate, is_superkey, is_key).
    """
    df = df.select(*sorted({c for cand in candidates for c in cand})).checkpoint()  # read by every test
    known: dict[frozenset[str], bool] = {}

    def superkey(cols: Sequence[str]) -> bool:
        """Tested on the rows only when no larger set failed and no smaller one is a superkey."""
        cols = frozenset(cols)
        if any(not holds and cols <= other for other, holds in known.items()):
            return False
        if not any(holds and other <= cols for other, holds in known.items()):
            known[cols] = is_key(df, sorted(cols)).first()["is_key"]
        return True if cols not in known else known[cols]

    found = {}
    for cand in sorted(candidates, key=len, reverse=True):
        holds = superkey(cand)
        found[",".join(cand)] = holds, holds and (len(cand) == 1 or not any(superkey([c for c in cand if c != drop]) for drop in cand))
    rows = [(name, *found[name]) for name in map(",".join, candidates)]
    return spark.createDataFrame(rows, "candidate string, is_superkey boolean, is_key boolean")


def discover_fds(spark: SparkSession, df: DataFrame, columns: Sequence[str], max_lhs: int = 2) -> DataFrame:
    """Every FD ``X -> A`` with 1 <= |X| <= max_lhs (non-minimal X included).

    All left-hand sides are tested in one grouping-sets aggregation: per set X
    and value of X, each column's constancy; then ``bool_and`` per set.
    Returns (lhs array<string> sorted by name, rhs string).
    """
    columns = sorted(columns)
    sets = [lhs for size in range(1, max_lhs + 1) for lhs in combinations(columns, size)]
    codes = df.select(*value_codes(df, columns))
    # Grouping sets blank the columns that they group by, so the values are read from copies.
    per_group = (codes.select("*", *[F.col(c).alias(f"_v_{c}") for c in columns]).groupingSets([list(x) for x in sets], *columns)
                 .agg(F.grouping_id().alias("_gid"), *[_constant_in_group(f"_v_{a}").alias(f"_c_{a}") for a in columns]))
    per_set = per_group.groupBy("_gid").agg(*[F.bool_and(f"_c_{a}").alias(a) for a in columns])
    lhs_of = F.create_map(*[x for s in sets for x in (F.lit(set_id(columns, s)), F.array(*[F.lit(c) for c in s]))])
    pairs = per_set.select(lhs_of[F.col("_gid")].alias("lhs"), F.explode(F.array(*[
        F.struct(F.lit(a).alias("rhs"), F.col(a).alias("holds")) for a in columns])).alias("v"))
    return (pairs.where(F.col("v.holds") & ~F.array_contains("lhs", F.col("v.rhs")))
            .select("lhs", F.col("v.rhs").alias("rhs")))


def discover_keys(spark: SparkSession, df: DataFrame, columns: Sequence[str], max_size: int = 3) -> DataFrame:
    """All minimal keys of ``df`` (distinct rows) with at most ``max_size`` columns.

    Level-wise: supersets of keys already found are not tested. When no key
    exists within the bound, the full column set is returned as the only key.
    Returns (key_columns array<string>, size int, smallest boolean).
    """
    columns = sorted(columns)
    keys: list[tuple[str, ...]] = []
    for size in range(1, max_size + 1):
        level = [s for s in combinations(columns, size) if not any(set(k) <= set(s) for k in keys)]
        outcome = _key_outcomes(df, level)
        keys.extend(s for s in level if outcome[s])
    if not keys:
        keys = [tuple(columns)]
    least = min(len(k) for k in keys)
    schema = StructType([StructField("key_columns", ArrayType(StringType())), StructField("size", IntegerType()),
                         StructField("smallest", BooleanType())])
    return spark.createDataFrame([(list(k), len(k), len(k) == least) for k in keys], schema)
