"""Stages for MLlib pipelines: extremely randomised trees, and negative measures replaced by their mean."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCols, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.extra_trees import TREE_SCHEMA, class_picker, fit_extra_trees, tree_importances


class _TreeParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    idCol = Param(Params._dummy(), "idCol", "column that orders and samples the training rows", TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits below the root at most", TypeConverters.toInt)
    maxFeatures = Param(Params._dummy(), "maxFeatures", "features drawn at each node; 0 for the root of their number", TypeConverters.toInt)
    bootstrap = Param(Params._dummy(), "bootstrap", "whether each tree draws its rows with replacement", TypeConverters.toBoolean)
    maxRows = Param(Params._dummy(), "maxRows", "training rows that every tree sees at most", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(idCol="id", numTrees=100, maxDepth=350, maxFeatures=0, bootstrap=False, maxRows=50_000, seed=0)


class ExtraTreesClassifier(Estimator, _TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Grows extremely randomised trees on a vector column; see ``quarry.operators.extra_trees``."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", idCol="id", numTrees=100,
                 maxDepth=350, maxFeatures=0, bootstrap=False, maxRows=50_000, seed=0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ExtraTreesModel:
        p = lambda name: self.getOrDefault(name)
        x = vector_to_array(p("featuresCol"))
        first = dataset.select(F.size(x)).first()
        if first is None:
            return self._copyValues(ExtraTreesModel(dataset.sparkSession.createDataFrame([], TREE_SCHEMA)))
        names = [f"x{k}" for k in range(first[0])]
        rows = dataset.where(F.col(p("labelCol")).isNotNull()).select(F.col(p("idCol")).alias("id"), F.col(p("labelCol")).alias("label"), x.alias("x")).select(
            "id", "label", *[F.col("x")[k].alias(n) for k, n in enumerate(names)])
        trees, classes = fit_extra_trees(rows, names, "label", p("numTrees"), p("maxDepth"), p("maxFeatures") or None, p("bootstrap"), p("seed"), p("maxRows"))
        return self._copyValues(ExtraTreesModel(trees, classes))


class ExtraTreesModel(Model, _TreeParams, MLReadable, MLWritable):
    """Adds the class with the largest sum of leaf shares as ``predictionCol``, a double as in MLlib; NULL if nothing was learned from."""

    def __init__(self, trees: DataFrame | None = None, classes: list | None = None):
        super().__init__()
        self.trees, self.classes = trees, classes or []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name = self.getOrDefault("predictionCol")
        if not self.classes:
            return dataset.withColumn(name, F.lit(None).cast("double"))
        picked = class_picker(self.trees, self.classes, [self.getOrDefault("numTrees")])(vector_to_array(self.getOrDefault("featuresCol")))
        return dataset.withColumn(name, picked[0].cast("double"))

    def importances(self, names: list[str]) -> DataFrame:
        """(feature, importance) for the features of the vector by name."""
        return tree_importances(self.trees, names)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: ExtraTreesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"classes": self.model.classes})
        self.model.trees.write.parquet(f"{path}/trees")


class _ModelReader(MLReader):
    def load(self, path: str) -> ExtraTreesModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ExtraTreesModel(self.sparkSession.read.schema(TREE_SCHEMA).parquet(f"{path}/trees"), metadata["classes"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class NegativesToMean(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the mean of each of ``inputCols``, negatives included."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> NegativesToMeanModel:
        means = dataset.agg(*[F.avg(c) for c in self.getInputCols()]).first()
        return self._copyValues(NegativesToMeanModel()._set(means=[0.0 if m is None else m for m in means]))


class NegativesToMeanModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces negative values by the learned means (0 if there were none); the columns become doubles."""

    means = Param(Params._dummy(), "means", "value for the negatives of each column", TypeConverters.toListFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = zip(self.getInputCols(), self.getOrDefault("means"))
        return dataset.withColumns({c: F.when(F.col(c) < 0, m).otherwise(F.col(c).cast("double")) for c, m in fills})
