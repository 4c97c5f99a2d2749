"""Encode a customer DataFrame as named numeric feature columns.

- ``scaler__<column>``: (x - min) / (max - min), or 0 if the column was constant;
- ``encoder__<column>_<value>``: a 0/1 indicator for each category seen during fitting;
- ``ordinal__<column>``: the zero-based index among the sorted categories seen during fitting.

Features are plain columns, so they can be stored, joined and reported on. MLlib's built-in
scaler and encoders use vectors, scale constant columns to 0.5 and sort numbers as strings.
"""

import re
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.concurrency import run_concurrently
from patronscope.operators.categories import value_counts
from patronscope.sources.small import collect_at_most

FEATURE_PREFIXES = ("scaler__", "encoder__", "ordinal__")

# Cap the cardinality, since every category becomes a model feature.
MAX_CATEGORIES = 10_000

_SAFE_NAME_PATTERN = re.compile(r"[\w -]{1,100}")


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the range of each ``scaled`` column and the categories of each categorical column."""

    scaledCols = Param(
        Params._dummy(), "scaledCols", "to scale", TypeConverters.toListString
    )
    oneHotCols = Param(
        Params._dummy(), "oneHotCols", "to spread", TypeConverters.toListString
    )
    ordinalCols = Param(
        Params._dummy(), "ordinalCols", "to rank", TypeConverters.toListString
    )

    def __init__(
        self,
        scaled: Sequence[str] = (),
        one_hot: Sequence[str] = (),
        ordinal: Sequence[str] = (),
    ):
        super().__init__()
        self._set(scaledCols=scaled, oneHotCols=one_hot, ordinalCols=ordinal)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        one_hot = self.getOrDefault("oneHotCols")
        ordinal = self.getOrDefault("ordinalCols")
        ranges, categories = run_concurrently(
            dataset.sparkSession,
            lambda: _compute_ranges(dataset, self.getOrDefault("scaledCols")),
            lambda: _collect_categories(
                dataset, list(dict.fromkeys([*one_hot, *ordinal]))
            ),
        )
        return FeatureEncoderModel()._set(
            ranges=ranges,
            categories={name: categories[name] for name in one_hot},
            levels={name: categories[name] for name in ordinal},
        )


def _compute_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    if not columns:
        return {}
    bounds = (
        f"array(double(min(`{c}`)), double(max(`{c}`))) AS `{c}`" for c in columns
    )
    return df.selectExpr(*bounds).first().asDict()


def _collect_categories(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    if not columns:
        return {}
    rows = collect_at_most(
        value_counts(df, columns), MAX_CATEGORIES, "categories to encode"
    )
    return {c: sorted(row[c] for row in rows if row.column_name == c) for c in columns}


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the feature columns in a single projection.

    On new data, scaled values are not clipped, and an unseen category is encoded as 0 in every
    feature derived from its column.
    """

    ranges = Param(
        Params._dummy(), "ranges", "minimum and maximum of each scaled column"
    )
    categories = Param(
        Params._dummy(), "categories", "sorted values of each one-hot column"
    )
    levels = Param(Params._dummy(), "levels", "sorted values of each ordinal column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        categories = self.getOrDefault("categories")
        levels = self.getOrDefault("levels")
        index_cols = {
            f"_place_{name}": F.zeroifnull(F.array_position(F.lit(values), F.col(name)))
            - 1
            for name, values in {**categories, **levels}.items()
        }
        feature_exprs = {}
        for name, (low, high) in self.getOrDefault("ranges").items():
            scaled_expr = (
                "0D" if low == high else f"(`{name}` - {low!r}D) / {high - low!r}D"
            )
            feature_exprs[f"scaler__{name}"] = scaled_expr
        for name, values in categories.items():
            for i, value in enumerate(values):
                feature_exprs[f"encoder__{name}_{value}"] = (
                    f"double(`_place_{name}` = {i})"
                )
        for name in levels:
            feature_exprs[f"ordinal__{name}"] = f"double(greatest(`_place_{name}`, 0))"

        column_names = _safe_column_names(list(feature_exprs))
        encoded_df = dataset.withColumns(index_cols).selectExpr(
            "*",
            *(
                f"{sql} AS `{column_names[feature]}`"
                for feature, sql in feature_exprs.items()
            ),
        )
        for feature, column in column_names.items():
            if column != feature:
                encoded_df = encoded_df.withMetadata(column, {"feature": feature})
        return encoded_df.drop(*index_cols)


def _safe_column_names(features: Sequence[str]) -> dict[str, str]:
    """Map features to column names, replacing unsafe names and case-insensitive duplicates."""
    columns, seen = {}, set()
    for i, feature in enumerate(features):
        is_safe = (
            _SAFE_NAME_PATTERN.fullmatch(feature)
            and feature.upper().lower() not in seen
        )
        columns[feature] = (
            feature if is_safe else f"{_SAFE_NAME_PATTERN.match(feature)[0]}#{i}"
        )
        seen.add(feature.upper().lower())
    return columns


def feature_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(FEATURE_PREFIXES)]


def feature_names(df: DataFrame) -> dict[str, str]:
    """Map each feature column to its feature name, read from column metadata if the two differ."""
    return {
        name: df.schema[name].metadata.get("feature", name)
        for name in feature_columns(df)
    }


def encode(
    model: FeatureEncoderModel, df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Encode ``df`` and return only ``passthrough_cols`` and the feature columns."""
    encoded_df = model.transform(df)
    return encoded_df.drop(
        *(name for name in df.columns if name not in passthrough_cols)
    )


def unpivot_features(
    features_df: DataFrame, id_cols: Sequence[str], names: dict[str, str] | None = None
) -> DataFrame:
    """Unpivot the feature columns to long format: ``id_cols``, ``feature`` and ``value``."""
    names = names or feature_names(features_df)
    replacements = {
        column: feature for column, feature in names.items() if column != feature
    }
    long_df = features_df.unpivot(list(id_cols), list(names), "feature", "value")
    return long_df.replace(replacements, subset="feature") if replacements else long_df
