"""A common interface to fit, save and score four families of binary classifiers.

A family is a small dataclass of hyperparameters. Fitting returns an MLlib ``PipelineModel`` that
takes named feature columns, so a saved model can be applied to any table that has them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.ml.layout import (
    num_classifier_partitions,
    checkpoint_deterministically,
)

# Deeper forests cache node IDs instead of traversing each tree from the root at every level.
# The cache takes memory per row and tree, which is not worthwhile for shallow trees.
MAX_TRAVERSAL_DEPTH = 10


class Family(Protocol):
    """A frozen dataclass whose fields are a model's tunable hyperparameters."""

    def estimator(self, n_rows: int) -> Estimator:
        """Return the MLlib estimator for a training set of ``n_rows`` rows."""


@dataclass(frozen=True)
class DecisionTree:
    """A Gini classification tree whose score is the positive rate in the row's leaf.

    It is fitted as a regression tree: the variance of a 0/1 label is half its Gini impurity, so
    the splits are the same. MLlib's classifier would merge leaves that predict the same class
    after training, losing the ranking of customers for a rare product.
    """

    max_depth: int = 13
    min_leaf_rows: int = 100
    seed: int = 42

    def estimator(self, n_rows: int) -> Estimator:
        return DecisionTreeRegressor(
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True)
class RandomForest:
    """Bagged Gini trees, fitted like ``DecisionTree``, whose leaf probabilities are averaged.

    A minimum leaf size of ten rows is the usual choice for a probability forest.
    """

    max_depth: int = 10
    n_trees: int = 100
    min_leaf_rows: int = 10
    seed: int = 42

    def estimator(self, n_rows: int) -> Estimator:
        return RandomForestRegressor(
            maxDepth=self.max_depth,
            numTrees=self.n_trees,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=self.max_depth > MAX_TRAVERSAL_DEPTH,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression on unstandardised features.

    Minimises ``c`` times the summed log loss plus half the sum of squared weights.
    """

    c: float = 1.0

    def estimator(self, n_rows: int) -> Estimator:
        return LogisticRegression(
            regParam=1 / (self.c * n_rows), standardization=False, maxIter=1000
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with logistic loss, used as the production model.

    MLlib does not regularise leaf values, so ``min_leaf_rows`` is what keeps deep trees from
    overfitting to individual customers.
    """

    max_depth: int = 10
    learning_rate: float = 0.1
    n_trees: int = 65
    min_leaf_rows: int = 50
    seed: int = 42

    def estimator(self, n_rows: int) -> Estimator:
        return GBTClassifier(
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxIter=self.n_trees,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True)
class TrainingSet:
    """Rows with ``features`` and ``label``, partitioned and checkpointed for reuse across fits."""

    rows: DataFrame
    assembler: VectorAssembler
    n_rows: int
    n_positive: int

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.n_positive < self.n_rows

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: Sequence[str],
        key_columns: Sequence[str],
        n_concurrent_fits: int = 1,
    ) -> "TrainingSet":
        """Assemble the feature vector, drop non-key feature columns and checkpoint the result.

        ``key_columns`` uniquely identify a row. ``n_concurrent_fits`` is the number of fits that
        will share the cluster.
        """
        n_rows, n_positive = df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        assembled = assembler.transform(df).drop(
            *(name for name in features if name not in key_columns)
        )
        n_partitions = num_classifier_partitions(n_rows, n_concurrent_fits)
        return cls(
            checkpoint_deterministically(assembled, key_columns, n_partitions),
            assembler,
            n_rows,
            n_positive,
        )


def fit_predictor(family: Family, training_set: TrainingSet) -> Transformer:
    """Fit a predictor on the ``features`` vector.

    For a single-class or empty training set, return a constant predictor of the positive rate.
    """
    if training_set.has_both_labels:
        return family.estimator(training_set.n_rows).fit(training_set.rows)
    positive_rate = training_set.n_positive / max(training_set.n_rows, 1)
    return SQLTransformer(
        statement=f"SELECT *, {positive_rate!r}D AS prediction FROM __THIS__"
    )


def fit_classifier(family: Family, training_set: TrainingSet) -> PipelineModel:
    """Fit a model that takes the named feature columns."""
    return PipelineModel([training_set.assembler, fit_predictor(family, training_set)])


def score_rows(model: Transformer, df: DataFrame) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``margin``, the model's raw output."""
    predictions = _transform(model, df)
    score = margin = F.col("prediction")
    if "probability" in predictions.columns:
        score, margin = (
            vector_to_array(name)[1] for name in ("probability", "rawPrediction")
        )
    added_columns = set(predictions.columns) - set(df.columns)
    return predictions.withColumns({"score": score, "margin": margin}).drop(
        *added_columns
    )


def _transform(model: Transformer, df: DataFrame) -> DataFrame:
    """Apply the model, passing dense vectors to ensembles to avoid a sparse lookup at every node."""
    for stage in model.stages if isinstance(model, PipelineModel) else [model]:
        if isinstance(stage, GBTClassificationModel | RandomForestRegressionModel):
            dense = array_to_vector(vector_to_array(stage.getFeaturesCol()))
            df = stage.transform(
                df.withColumn("_dense", dense), {stage.featuresCol: "_dense"}
            )
        else:
            df = stage.transform(df)
    return df


def score_with_predictors(
    predictors: Sequence[Transformer], df: DataFrame
) -> DataFrame:
    """Score the ``features`` vector with each predictor and add the results as a ``scores`` array."""
    score_columns = [f"score_{i}" for i in range(len(predictors))]
    for name, predictor in zip(score_columns, predictors, strict=True):
        df = score_rows(predictor, df).withColumnRenamed("score", name)
    return df.withColumn("scores", F.array(*score_columns))


def staged_margins(
    model: PipelineModel, df: DataFrame, keep_columns: Sequence[str], n_trees: int
) -> DataFrame:
    """Return each row's cumulative margin (``score``) after each boosting round (``round_no``)."""
    assembler, booster = model.stages
    scored = assembler.transform(df).select(
        *keep_columns, "features", F.lit(0.0).alias("margin_0")
    )
    margins = F.array_repeat("margin_0", n_trees + 1)
    if isinstance(booster, GBTClassificationModel):
        passthrough_columns = [f"`{name}`" for name in (*keep_columns, "features")]
        margin_columns = ["margin_0"]
        for tree, weight in zip(booster.trees, booster.treeWeights, strict=True):
            name = f"margin_{len(margin_columns)}"
            margin_expr = f"{margin_columns[-1]} + prediction * {weight!r}D AS {name}"
            scored = tree.transform(scored).selectExpr(
                *passthrough_columns, *margin_columns, margin_expr
            )
            margin_columns.append(name)
        margins = F.array(*margin_columns)
    staged = scored.select(
        *keep_columns, F.posexplode_outer(margins).alias("round_no", "score")
    )
    return staged.filter(F.col("round_no") > 0)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
