"""Split a wide table into third-normal-form entity and fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _all_present(cols: Sequence[str]):
    # Plain IS NOT NULL predicates are pushed into the Parquet scan.
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def extract_entity(df: DataFrame, key: Sequence[str], attrs: Sequence[str] = ()) -> DataFrame:
    """Distinct (key, attrs) rows whose key columns are all non-NULL.

    Runs as a partial aggregation, so a hot key is collapsed map-side before
    the shuffle.
    """
    cols = list(key) + list(attrs)
    return df.where(_all_present(key)).select(*cols).distinct()


def extract_facts(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()) -> DataFrame:
    """Fact rows with every key non-NULL; repeats are kept because facts have no key."""
    return df.where(_all_present(keys)).select(*(list(keys) + list(measures)))


def decompose(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Save each target table under the new folder ``out_dir/<name>`` and return its row count.

    Each target reads only its own columns of the wide table, so together the
    targets cost about one scan of it; nothing is cached.
    """
    counts = []
    for name, table in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        table.write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).select(F.lit(name).alias("target"),
                                                     F.count(F.lit(1)).alias("rows")))
    result = counts[0]
    for extra in counts[1:]:
        result = result.unionByName(extra)
    return result
