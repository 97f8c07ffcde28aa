"""Folders of JSON files in which some files or records are broken.

Each file holds one JSON array, over any number of lines. Records are kept as
variants until a check has passed them, so one bad field costs one record and
one bad file costs nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_arrays(spark: SparkSession, folder: str, is_good: Callable[[Column], Column]) -> DataFrame:
    """One row per file: ``path``, ``text``, and its records, ``good`` and ``broken`` by the check.

    ``good`` and ``broken`` are arrays of (position from 1, record as variant).
    A file that is no valid JSON array as a whole has NULL in both. Files of no
    length have no row, as in all of Spark's file readers.
    """
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    parsed = files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"), F.try_parse_json("value").alias("root"))
    is_array = F.schema_of_variant("root").startswith("ARRAY")
    records = F.when(is_array, F.col("root").cast("array<variant>"))
    numbered = F.transform(records, lambda r, k: F.struct((k + 1).cast("int").alias("position"), r.alias("record")))
    ok = lambda r: F.coalesce(is_good(r["record"]), F.lit(False))
    return parsed.select("path", "text", numbered.alias("all")).select(
        "path", "text", F.filter("all", ok).alias("good"), F.filter("all", lambda r: ~ok(r)).alias("broken"))


def is_whole(value: Column) -> Column:
    """Whether a variant is a whole number of 64 bits; NULL where there is no value."""
    return F.schema_of_variant(value) == "BIGINT"


def broken_records(files: DataFrame) -> DataFrame:
    """Every broken record with its file and text: ``path``, ``position`` and ``text``; a broken file is one record without position."""
    whole = F.array(F.struct(F.lit(None).cast("int").alias("position"), F.col("text").alias("text")))
    each = F.transform("broken", lambda r: F.struct(r["position"].alias("position"), F.to_json(r["record"]).alias("text")))
    return files.select("path", F.explode(F.coalesce(each, whole)).alias("r")).select("path", "r.*")
