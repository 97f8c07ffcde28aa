"""SQL quantifiers and subquery shapes with their exact NULL semantics.

Spark SQL has no ``ALL`` quantifier and ``NOT IN`` over a large subquery
plans as a broadcast nested-loop join. These operators express the same
three-valued logic with aggregates and equi-joins, so each runs as a
partial aggregation plus a shuffle (or a broadcast chosen by adaptive
execution from the measured size of the small side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {
    ">": lambda x, y: x > y,
    ">=": lambda x, y: x >= y,
    "<": lambda x, y: x < y,
    "<=": lambda x, y: x <= y,
}


def _bound(op: str):
    # The strictest element of S decides ``x op ALL (S)``.
    return F.max if op in (">", ">=") else F.min


def compare_all(df: DataFrame, value: str, op: str, subset: DataFrame, subset_value: str) -> DataFrame:
    """Rows of ``df`` where ``value op ALL (SELECT subset_value FROM subset)``.

    True when S is empty; unknown (row dropped) when S holds a NULL or the
    row's value is NULL and S is not empty; otherwise ``value op max/min(S)``.
    S is reduced to one row, evaluated once as a scalar subquery.
    """
    stats = subset.select(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(subset_value).isNull()).alias("n_null"),
            _bound(op)(subset_value).alias("bound"),
        )
    ).scalar()
    holds = (stats["n"] == 0) | ((stats["n_null"] == 0) & _OPS[op](F.col(value), stats["bound"]))
    return df.filter(F.coalesce(holds, F.lit(False)))


def compare_all_correlated(df: DataFrame, keys: Sequence[str], value: str, op: str) -> DataFrame:
    """Rows ``w`` of ``df`` with ``w.value op ALL (SELECT v.value FROM df v WHERE v.keys = w.keys)``.

    Per-key statistics come from one grouped aggregation and are joined back
    on the keys. A row with a NULL key matches no row (S is empty) and is kept.
    """
    keys = list(keys)
    renamed = [f"_k{i}" for i in range(len(keys))]
    stats = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(value).isNull()).alias("_n_null"),
        _bound(op)(value).alias("_bound"),
    )
    cond = [F.col(k) == F.col(r) for k, r in zip(keys, renamed)]
    joined = df.join(stats, on=cond, how="left")
    holds = F.col("_n").isNull() | ((F.col("_n_null") == 0) & _OPS[op](F.col(value), F.col("_bound")))
    return joined.filter(F.coalesce(holds, F.lit(False))).select(*df.columns)


def not_in(df: DataFrame, value: str, subset: DataFrame, subset_value: str) -> DataFrame:
    """Rows of ``df`` where ``value NOT IN (SELECT subset_value FROM subset)``.

    Empty S keeps every row; a NULL in S empties the result; a NULL value is
    dropped when S is not empty. Otherwise a left anti join on the value.
    """
    stats = subset.select(
        F.struct(F.count(F.lit(1)).alias("n"), F.count_if(F.col(subset_value).isNull()).alias("n_null"))
    ).scalar()
    keys = subset.select(F.col(subset_value).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    anti = df.join(keys, df[value] == keys["_k"], "left_anti")
    return anti.filter((stats["n"] == 0) | ((stats["n_null"] == 0) & F.col(value).isNotNull()))


def divide(entities: DataFrame, entity_key: str, facts: DataFrame, fact_entity: str, fact_item: str,
           divisor: DataFrame, divisor_item: str) -> DataFrame:
    """Relational division: entities linked in ``facts`` to every item of ``divisor``.

    Facts are first reduced to distinct (entity, divisor item) pairs with a
    semi join, then counted per entity and compared with the divisor size.
    An empty divisor keeps every entity.
    """
    items = divisor.select(F.col(divisor_item).alias("_item")).where(F.col("_item").isNotNull()).distinct()
    n_items = items.select(F.count(F.lit(1))).scalar()
    pairs = (facts.select(F.col(fact_entity).alias("_e"), F.col(fact_item).alias("_item"))
             .join(items, "_item", "left_semi").distinct())
    per_entity = pairs.groupBy("_e").agg(F.count(F.lit(1)).alias("_covered"))
    joined = entities.join(per_entity, entities[entity_key] == per_entity["_e"], "left")
    return (joined.filter(F.coalesce(joined["_covered"], F.lit(0)) == n_items)
            .select(*[entities[c] for c in entities.columns]))


def only_matching(facts: DataFrame, entity: str, predicate: Column) -> DataFrame:
    """Entities with at least one fact where ``predicate`` is true and none where it is false.

    Facts where the predicate is NULL neither qualify nor disqualify.
    Returns one column, the entity key.
    """
    return (facts.groupBy(entity)
            .agg(F.count_if(predicate).alias("_yes"), F.count_if(~predicate).alias("_no"))
            .where((F.col("_yes") > 0) & (F.col("_no") == 0))
            .select(entity))


def round_half_away(numerator: Column, denominator: Column) -> Column:
    """``round(numerator / denominator)`` half away from zero, exact for integer inputs."""
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    q = (F.abs(n) * 2 + F.abs(d)) / (F.abs(d) * 2)
    return (F.signum(n) * F.signum(d) * F.floor(q)).cast("bigint")


def rows_of_groups(df: DataFrame, key: str, keep: Column, rows_per_task: int = 5_000_000) -> DataFrame:
    """All rows of the groups of ``key`` for which the aggregate condition ``keep`` holds; rows with a NULL key go.

    Groups of more than ``rows_per_task`` rows are dealt to several tasks. There
    are at most ``rows / rows_per_task`` of them, few enough to broadcast.
    """
    df = df.where(F.col(key).isNotNull())
    groups = df.groupBy(key).agg(keep.alias("_keep"), F.ceil(F.count("*") / rows_per_task).cast("int").alias("_slices"))
    large = F.broadcast(groups.where("_slices > 1").select(key, "_slices"))
    kept = groups.where("_keep").select(key, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    slice_ = F.pmod(F.monotonically_increasing_id(), F.coalesce("_slices", F.lit(1))).cast("int")
    return df.join(large, key, "left").withColumn("_slice", slice_).join(kept, [key, "_slice"], "left_semi").select(*df.columns)
