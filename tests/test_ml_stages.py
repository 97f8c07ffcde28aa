from collections import Counter

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F
from quarry.operators.ml_stages import ExtraTreesClassifier, NegativesToMean


def points(spark):
    """Made-up points whose class is the quadrant they lie in."""
    x = (F.col("id") * 37 % 101 - 50).alias("x")
    y = (F.col("id") * 53 % 97 - 48).alias("y")
    return spark.range(600).select("id", x, y).withColumn("label", 1 + (F.col("x") > 0).cast("int") + 2 * (F.col("y") > 0).cast("int"))


def test_trees_in_a_pipeline_survive_saving(spark, tmp_path):
    data = points(spark)
    stages = [NegativesToMean(inputCols=["x"]), VectorAssembler(inputCols=["x", "y"], outputCol="features"), ExtraTreesClassifier(numTrees=20, seed=5)]
    model = Pipeline(stages=stages).fit(data.where("id < 400"))
    mean = data.where("id < 400").agg(F.avg("x")).first()[0]
    assert model.stages[0].getOrDefault("means") == [mean]
    assert {r.x for r in model.transform(data).where(F.col("x") == mean).collect()} == {mean}
    model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    got = model.transform(data).orderBy("id").collect()
    assert [r.prediction for r in again.transform(data).orderBy("id").collect()] == [r.prediction for r in got]
    importance = {r.feature: r.importance for r in again.stages[2].importances(["x", "y"]).collect()}
    assert min(importance.values()) > 0.3 and abs(sum(importance.values()) - 1) < 1e-9


def test_trees_are_tuned_by_cross_validation(spark):
    data = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points(spark))
    trees = ExtraTreesClassifier(seed=5, numTrees=10)
    grid = ParamGridBuilder().addGrid(trees.maxDepth, [1, 30]).build()
    tuned = CrossValidator(estimator=trees, estimatorParamMaps=grid, evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), numFolds=2, seed=1).fit(data)
    assert tuned.avgMetrics[1] > 0.95 > tuned.avgMetrics[0]
    assert tuned.bestModel.getOrDefault("maxDepth") == 30


def test_trees_without_rows_predict_nothing(spark, tmp_path):
    data = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points(spark))
    model = ExtraTreesClassifier().fit(data.limit(0))
    model.save(str(tmp_path / "none"))
    assert type(model).load(str(tmp_path / "none")).transform(data).where("prediction is not null").count() == 0
