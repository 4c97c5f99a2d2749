"""Train, apply, compare and tune the purchase propensity models on labelled data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.concurrency import map_concurrently
from patronscope.functions.numeric import round_half_even
from patronscope.ml.classifiers import (
    BoostedTrees,
    DecisionTree,
    Family,
    Logistic,
    RandomForest,
    TrainingSet,
    fit_classifier,
    fit_predictor,
    score_with_predictors,
    score_rows,
    staged_margins,
)
from patronscope.ml.encoding import feature_columns
from patronscope.ml.tuning import SearchResult, random_search
from patronscope.operators.evaluation import classifier_metrics, roc_auc
from patronscope.operators.joins import union_all
from patronscope.plans.features import PROPENSITY, Profile
from patronscope.plans.labels import (
    ROW_KEY,
    split_customers,
    split_rows,
    undersample_rare_products,
)
from patronscope.sources.scratch import materialize
from patronscope.sources.small import create_literal_df

# Default product for model comparison and hyperparameter tuning.
TRIAL_PRODUCT = "debit_card"

MODEL_FAMILIES = {
    "decision_tree": DecisionTree(),
    "random_forest": RandomForest(),
    "logistic": Logistic(),
    "boosted_tree": BoostedTrees(),
}


@dataclass(frozen=True)
class TrainingConfig:
    """Training configuration for the production models.

    By default, a customer's rows can span splits, and the holding and sales features include the
    target product. Both forms of leakage inflate the holdout metrics. ``leak_free`` splits by
    customer and excludes the target product from the features.
    """

    family: Family = MODEL_FAMILIES["boosted_tree"]
    leak_free: bool = False
    profile: Profile = PROPENSITY


DEFAULT_TRAINING = TrainingConfig()
LEAK_FREE_TRAINING = TrainingConfig(leak_free=True)


@dataclass(frozen=True)
class SearchConfig:
    """Model family, parameter grid and five-fold cross-validation repeats for a random search."""

    family: Family
    grid: Mapping[str, Sequence]
    n_settings: int = 10
    repeats: int = 1


# Hyperparameter search spaces.
DEPTHS = range(2, 15)
BOOSTING_SEARCH = SearchConfig(
    BoostedTrees(), {"max_depth": DEPTHS, "learning_rate": [0.1, 0.2, 0.3, 0.4]}
)
TREE_SEARCH = SearchConfig(
    DecisionTree(),
    {
        "max_depth": DEPTHS,
        "min_leaf_rows": [50, 100, 250, 400, 550, 700, 850, 1000, 1100, 2000],
    },
    repeats=10,
)
FOREST_SEARCH = SearchConfig(
    RandomForest(), {"max_depth": DEPTHS, "n_trees": [50, 100, 150, 200, 250]}
)


def _filter_product(rows: DataFrame, product: str) -> DataFrame:
    return rows.filter(F.col("product") == product)


def _train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == "train")


def _model_feature_columns(rows: DataFrame) -> list[str]:
    return [*feature_columns(rows), "products_holding_sum"]


def mark_training_rows(
    labelled_df: DataFrame, training: TrainingConfig = DEFAULT_TRAINING
) -> DataFrame:
    """Add ``split`` and a ``trained_on`` flag for training rows retained after undersampling."""
    split_df = (
        split_customers(labelled_df) if training.leak_free else split_rows(labelled_df)
    )
    is_training_row = (F.col("split") == "train") & F.col("kept")
    return (
        undersample_rare_products(split_df)
        .withColumn("trained_on", is_training_row)
        .drop("kept")
    )


def fit_product_models(
    split_df: DataFrame,
    products: Sequence[str],
    training: TrainingConfig = DEFAULT_TRAINING,
) -> dict[str, PipelineModel]:
    """Fit one model per product concurrently, each on that product's ``trained_on`` rows."""
    train_df = split_df.filter("trained_on")
    feature_cols = _model_feature_columns(split_df)

    def fit_product(product: str) -> PipelineModel:
        training_set = TrainingSet.prepare(
            _filter_product(train_df, product), feature_cols, ROW_KEY, len(products)
        )
        return fit_classifier(training.family, training_set)

    return dict(
        zip(
            products,
            map_concurrently(train_df.sparkSession, fit_product, products),
            strict=True,
        )
    )


def apply_model(
    model: PipelineModel, rows: DataFrame, keep_features: Sequence[str] = ()
) -> DataFrame:
    """Add ``score`` and ``margin``, and drop all feature columns except ``keep_features``."""
    return score_rows(model, rows).drop(
        *set(feature_columns(rows)).difference(keep_features)
    )


def score_products(
    models: Mapping[str, PipelineModel],
    labelled_df: DataFrame,
    keep_features: Sequence[str] = (),
) -> DataFrame:
    """Score each product's rows with its own model."""
    return union_all(
        [
            apply_model(models[name], _filter_product(labelled_df, name), keep_features)
            for name in models
        ]
    )


def _train_and_validation_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("trained_on") | (F.col("split") == "validation"))


def train_and_validation_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute training AUC (over ``trained_on`` rows) and validation AUC for each group."""
    return (
        roc_auc(_train_and_validation_rows(scored), [*by, "split"])
        .groupBy(*by)
        .pivot("split", ["train", "validation"])
        .max("auc")
        .toDF(*by, "train_auc", "validation_auc")
    )


def boosting_curve(
    models: Mapping[str, PipelineModel], split_df: DataFrame, n_trees: int
) -> DataFrame:
    """Compute each model's training and validation AUC after every boosting round."""
    eval_df = materialize(_train_and_validation_rows(split_df))

    def score_rounds(product: str) -> DataFrame:
        keep_cols = ["product", "label", "split", "trained_on"]
        return staged_margins(
            models[product], _filter_product(eval_df, product), keep_cols, n_trees
        )

    spark = split_df.sparkSession
    group_cols = ["product", "round_no"]
    rounds = [
        (product, round_no) for product in models for round_no in range(1, n_trees + 1)
    ]
    auc_df = train_and_validation_auc(
        union_all(map_concurrently(spark, score_rounds, models)), group_cols
    )
    return create_literal_df(spark, rounds, "product string, round_no int").join(
        auc_df, group_cols, "left"
    )


def compare_model_families(
    split_df: DataFrame, families: Mapping[str, Family]
) -> DataFrame:
    """Fit each family on one product's training split and score all rows, tagged by ``model``."""
    training_set = TrainingSet.prepare(
        _train_rows(split_df), _model_feature_columns(split_df), ROW_KEY
    )
    predictors = map_concurrently(
        split_df.sparkSession,
        lambda family: fit_predictor(family, training_set),
        families.values(),
    )
    scored = score_with_predictors(
        predictors, training_set.assembler.transform(split_df)
    )
    # posexplode_outer avoids Spark's inferred non-empty filter, which would score the rows again.
    exploded_df = scored.select(
        *ROW_KEY, "split", F.posexplode_outer("scores").alias("place", "score")
    )
    model_name = F.lit(list(families))[F.col("place")]
    return exploded_df.select(model_name.alias("model"), *ROW_KEY, "split", "score")


def holdout_metrics(scored: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Compute test confusion counts, accuracy, F1 and AUC, plus validation accuracy, per group."""
    group_cols = groups_df.columns
    confusion_cols = ["true_pos", "false_pos", "false_neg", "true_neg"]

    def get_split_metric(split: str, metric: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(metric)))

    metrics_df = classifier_metrics(
        scored.filter(F.col("split") != "train"), [*group_cols, "split"]
    )
    return (
        groups_df.join(metrics_df, group_cols, "left")
        .groupBy(*group_cols)
        .agg(
            get_split_metric("test", "n_rows").alias("n_test"),
            *(get_split_metric("test", name).alias(name) for name in confusion_cols),
            round_half_even(get_split_metric("test", "accuracy"), 3).alias(
                "accuracy_test"
            ),
            round_half_even(get_split_metric("validation", "accuracy"), 3).alias(
                "accuracy_validation"
            ),
            round_half_even(get_split_metric("test", "f1"), 3).alias("f1"),
            round_half_even(get_split_metric("test", "auc"), 3).alias("auc"),
        )
        .fillna(
            0, ["n_test", *confusion_cols, "accuracy_test", "accuracy_validation", "f1"]
        )
    )


def tune_hyperparameters(split_df: DataFrame, config: SearchConfig) -> SearchResult:
    """Run a random search on one product's training split and refit the best model on all of it."""
    return random_search(
        _train_rows(split_df),
        _model_feature_columns(split_df),
        ROW_KEY,
        config.family,
        config.grid,
        config.n_settings,
        repeats=config.repeats,
    )


def trial_table(spark: SparkSession, result: SearchResult) -> DataFrame:
    """Return one row per search trial, ranked by ``place`` (1 is best)."""
    records = [
        (
            rank,
            *trial.setting.values(),
            trial.cv_accuracy,
            trial.train_accuracy,
            result.refit_accuracy if rank == 1 else None,
            result.n_rows,
        )
        for rank, trial in enumerate(result.trials, start=1)
    ]
    param_fields = ", ".join(
        f"{name} {'int' if isinstance(value, int) else 'double'}"
        for name, value in result.trials[0].setting.items()
    )
    accuracy_fields = "cv_accuracy double, train_accuracy double, refit_accuracy double"
    schema = f"place int, {param_fields}, {accuracy_fields}, n_train bigint"
    return create_literal_df(spark, records, schema)
