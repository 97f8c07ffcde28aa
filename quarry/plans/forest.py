"""Forest plot jobs: profiling, cleaning and the cover-type models.

``forest_train`` carries the label ``cover_type``; ``forest_test`` does not.
Some measures hold invalid negative values and some morning hillshades are
0. Profiles are single-pass aggregations; preparation replaces negatives by
class means (labelled rows) or column means (unlabelled rows) computed with
one grouped aggregation whose result is a single value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profiling as PR
from quarry.sources import read_table

MEASURES = ["elevation", "aspect", "slope", "horizontal_distance_to_hydrology", "vertical_distance_to_hydrology",
            "horizontal_distance_to_roadways", "hillshade_9am", "hillshade_noon", "hillshade_3pm",
            "horizontal_distance_to_fire_points"]
LABEL = "cover_type"
IMPUTED = ["horizontal_distance_to_hydrology", "vertical_distance_to_hydrology", "slope", "aspect"]
AUDITED = ["horizontal_distance_to_hydrology", "horizontal_distance_to_roadways", "horizontal_distance_to_fire_points",
           "vertical_distance_to_hydrology", "slope", "aspect", "hillshade_9am", "hillshade_3pm"]
CLASS_MEAN_COLUMNS = ["horizontal_distance_to_hydrology", "vertical_distance_to_hydrology", "slope", "aspect",
                      "hillshade_3pm", "horizontal_distance_to_roadways", "horizontal_distance_to_fire_points"]
PAIR_COLUMNS = ["elevation", "horizontal_distance_to_hydrology", "hillshade_9am"]
PREPARED_COLUMNS = ["id", "elevation", "aspect", "slope", "horizontal_distance_to_hydrology",
                    "vertical_distance_to_hydrology", "horizontal_distance_to_roadways", "hillshade_9am",
                    "hillshade_noon", "hillshade_3pm", "horizontal_distance_to_fire_points"]


def train_table(spark, base):
    return read_table(spark, base, "forest_train")


def test_table(spark, base):
    return read_table(spark, base, "forest_test")


def feature_columns(df: DataFrame, extra: tuple[str, ...] = ()) -> list[str]:
    """Every column except the id and the label, plus ``extra`` derived columns."""
    return [c for c in df.columns if c not in ("id", LABEL) and c not in extra] + list(extra)


def forest_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every measure and the label."""
    return PR.describe(train_table(spark, base), MEASURES + [LABEL], minmax_type="int")


FOREST_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS INTEGER) AS min, CAST(max({c}) AS INTEGER) AS max FROM forest_train"
    for c in MEASURES + [LABEL])


def forest_histograms(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bin counts for each measure and the label, empty bins included."""
    return PR.histogram(train_table(spark, base), MEASURES + [LABEL], bins)


FOREST_HISTOGRAMS_SQL = "WITH " + ", ".join(
    f"r_{c} AS (SELECT '{c}' AS col, CAST(min({c}) AS DOUBLE) AS lo, CAST(max({c}) AS DOUBLE) AS hi FROM forest_train)"
    for c in MEASURES + [LABEL]) + """,
ranges AS (""" + " UNION ALL ".join(f"SELECT * FROM r_{c}" for c in MEASURES + [LABEL]) + """),
vals AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM forest_train"
                                   for c in MEASURES + [LABEL]) + """),
grid AS (SELECT col, lo, hi, b, lo + (b - 1) * (hi - lo) / 50 AS lower, lo + b * (hi - lo) / 50 AS upper
         FROM ranges, range(1, 51) t(b))
SELECT g.col AS "column", CAST(g.b AS INTEGER) AS bin, g.lower, g.upper, count(v.v) AS count
FROM grid g LEFT JOIN vals v ON v.col = g.col AND (
   (g.hi = g.lo AND g.b = 1) OR
   (g.hi > g.lo AND ((v.v >= g.lower AND v.v < g.upper) OR (g.b = 50 AND v.v >= g.upper) OR (g.b = 1 AND v.v < g.lower))))
GROUP BY g.col, g.b, g.lower, g.upper
"""


def forest_negative_audit(spark: SparkSession, base: str) -> DataFrame:
    """Where negative measurements fall: per column and class (train), per column (test)."""
    train = PR.negative_audit(train_table(spark, base), AUDITED, LABEL, "train")
    test = PR.negative_audit(test_table(spark, base), AUDITED, None, "test").withColumnRenamed("group", LABEL)
    return train.unionByName(test)


FOREST_NEGATIVE_AUDIT_SQL = " UNION ALL ".join(
    [f"SELECT 'train' AS source, '{c}' AS \"column\", cover_type, count(*) AS negatives FROM forest_train "
     f"WHERE {c} < 0 GROUP BY cover_type" for c in AUDITED] +
    [f"SELECT 'test', '{c}', CAST(NULL AS INTEGER), count(*) FROM forest_test WHERE {c} < 0 HAVING count(*) > 0"
     for c in AUDITED])


def forest_pair_density(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """2-D bin counts per class for each pair of three measures (the numbers behind a pair plot)."""
    return PR.pair_density(train_table(spark, base), PAIR_COLUMNS, LABEL, bins)


def forest_class_means(spark: SparkSession, base: str) -> DataFrame:
    """Min, max and mean per class of the measures that preparation imputes (plots lit in the morning)."""
    lit = train_table(spark, base).where(F.col("hillshade_9am") > 0)
    per_class = lit.groupBy(LABEL).agg(*[F.struct(
        F.lit(c).alias("column"), F.min(c).cast("int").alias("min"), F.max(c).cast("int").alias("max"),
        F.avg(c).alias("mean")).alias(c) for c in CLASS_MEAN_COLUMNS])
    return per_class.select(LABEL, F.explode(F.array(*CLASS_MEAN_COLUMNS)).alias("s")).select(LABEL, "s.*")


FOREST_CLASS_MEANS_SQL = " UNION ALL ".join(
    f"SELECT cover_type, '{c}' AS \"column\", CAST(min({c}) AS INTEGER) AS min, CAST(max({c}) AS INTEGER) AS max, "
    f"avg({c}) AS mean FROM forest_train WHERE hillshade_9am > 0 GROUP BY cover_type" for c in CLASS_MEAN_COLUMNS)


def _with_distance(df: DataFrame) -> DataFrame:
    h, v = F.col("horizontal_distance_to_hydrology"), F.col("vertical_distance_to_hydrology")
    return df.withColumn("distance_to_hydro", h * h + v * v)


def prepare_train(train: DataFrame) -> DataFrame:
    """Drop plots with hillshade_9am <= 0, replace negatives by their class mean, add distance_to_hydro."""
    lit = train.where(F.col("hillshade_9am") > 0)
    # The means of all classes form one value (a map with one entry per class), so no row moves to meet its mean.
    means = lit.groupBy(LABEL).agg(F.struct(*[F.avg(c).alias(c) for c in IMPUTED]).alias("means")).agg(
        F.map_from_entries(F.collect_list(F.struct(LABEL, "means")))).scalar()
    fixed = lit.select(*[
        (F.when(F.col(c) < 0, means[F.col(LABEL)][c]).otherwise(F.col(c).cast("double")).alias(c) if c in IMPUTED
         else F.col(c)) for c in lit.columns])
    return _with_distance(fixed)


def fill_negatives(plots: DataFrame, fills) -> DataFrame:
    """Replace negatives by ``fills[column]`` and add distance_to_hydro; no row dropped."""
    fixed = plots.select(*[
        (F.when(F.col(c) < 0, fills[c]).otherwise(F.col(c).cast("double")).alias(c) if c in IMPUTED else F.col(c))
        for c in plots.columns])
    return _with_distance(fixed)


def prepare_test(test: DataFrame) -> DataFrame:
    """Replace negatives by the column mean over all rows and add distance_to_hydro; no row dropped."""
    return fill_negatives(test, test.select(F.struct(*[F.avg(c).alias(c) for c in IMPUTED])).scalar())


def forest_prepare_train(spark: SparkSession, base: str) -> DataFrame:
    """Prepared labelled plots (measures, label and distance_to_hydro shown)."""
    return prepare_train(train_table(spark, base)).select(*PREPARED_COLUMNS, LABEL, "distance_to_hydro")


_TRAIN_MEANS = ", ".join(f"avg({c}) OVER (PARTITION BY cover_type) AS m_{c}" for c in IMPUTED)
_FIXED = {c: f"CASE WHEN {c} < 0 THEN m_{c} ELSE CAST({c} AS DOUBLE) END" for c in IMPUTED}
FOREST_PREPARE_TRAIN_SQL = f"""
WITH lit AS (SELECT *, {_TRAIN_MEANS} FROM forest_train WHERE hillshade_9am > 0),
fx AS (SELECT id, elevation, {_FIXED['aspect']} AS aspect, {_FIXED['slope']} AS slope,
  {_FIXED['horizontal_distance_to_hydrology']} AS horizontal_distance_to_hydrology,
  {_FIXED['vertical_distance_to_hydrology']} AS vertical_distance_to_hydrology,
  horizontal_distance_to_roadways, hillshade_9am, hillshade_noon, hillshade_3pm, horizontal_distance_to_fire_points,
  cover_type FROM lit)
SELECT *, horizontal_distance_to_hydrology * horizontal_distance_to_hydrology
        + vertical_distance_to_hydrology * vertical_distance_to_hydrology AS distance_to_hydro FROM fx
"""


def forest_prepare_test(spark: SparkSession, base: str) -> DataFrame:
    """Prepared unlabelled plots (measures and distance_to_hydro shown)."""
    return prepare_test(test_table(spark, base)).select(*PREPARED_COLUMNS, "distance_to_hydro")


_TEST_MEANS = ", ".join(f"avg({c}) OVER () AS m_{c}" for c in IMPUTED)
FOREST_PREPARE_TEST_SQL = f"""
WITH lit AS (SELECT *, {_TEST_MEANS} FROM forest_test),
fx AS (SELECT id, elevation, {_FIXED['aspect']} AS aspect, {_FIXED['slope']} AS slope,
  {_FIXED['horizontal_distance_to_hydrology']} AS horizontal_distance_to_hydrology,
  {_FIXED['vertical_distance_to_hydrology']} AS vertical_distance_to_hydrology,
  horizontal_distance_to_roadways, hillshade_9am, hillshade_noon, hillshade_3pm, horizontal_distance_to_fire_points
  FROM lit)
SELECT *, horizontal_distance_to_hydrology * horizontal_distance_to_hydrology
        + vertical_distance_to_hydrology * vertical_distance_to_hydrology AS distance_to_hydro FROM fx
"""
