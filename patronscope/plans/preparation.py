"""Fit, save and load the preprocessing state that turns input data into model features."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronscope.concurrency import map_concurrently, run_concurrently
from patronscope.ml.encoding import FeatureEncoderModel
from patronscope.operators.categories import Pooling, Vocabulary
from patronscope.plans.features import (
    Profile,
    CustomerRollups,
    build_customer_table,
    fit_encoder,
    join_holdings_and_sales,
)
from patronscope.plans.snapshots import Cleaning, customer_features
from patronscope.sources import files
from patronscope.sources.scratch import materialize
from patronscope.sources.stores import VersionedTable

# Artifact paths, relative to the directory of a saved preparation.
ENCODER_DIR = "encoder"
SALARY_MEANS_DIR = "salary_means"
SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state that reproduces training features from a customer's rows alone."""

    profile: Profile
    cleaning: Cleaning
    encoder: FeatureEncoderModel

    @classmethod
    def fit(
        cls,
        rollups: CustomerRollups,
        profile: Profile,
        complete_only: bool = False,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> tuple["Preparation", DataFrame]:
        """Fit the preparation and return it with the stored customer table it was fitted on."""
        cleaning = Cleaning.fit(rollups.spells, profile.pooling)
        customers_df = store(
            build_customer_table(rollups, profile, complete_only, cleaning)
        )
        return cls(profile, cleaning, fit_encoder(customers_df, profile)), customers_df

    @classmethod
    def fit_each(
        cls,
        variants: Sequence[CustomerRollups],
        profile: Profile,
        complete_only: bool = False,
    ) -> list[tuple["Preparation", DataFrame]]:
        """Fit each rollup variant. Spells shared by all variants are cleaned and aggregated once."""
        spells_df = variants[0].spells
        spark = spells_df.sparkSession
        if len(variants) == 1 or any(
            rollups.spells is not spells_df for rollups in variants
        ):
            return map_concurrently(
                spark,
                lambda rollups: cls.fit(rollups, profile, complete_only),
                variants,
            )
        cleaning = Cleaning.fit(spells_df, profile.pooling)
        features_df = materialize(
            customer_features(spells_df, cleaning, profile.new_from)
        )

        def fit_variant(rollups: CustomerRollups) -> tuple[Preparation, DataFrame]:
            customers_df = materialize(
                join_holdings_and_sales(features_df, rollups, profile, complete_only)
            )
            return (
                cls(profile, cleaning, fit_encoder(customers_df, profile)),
                customers_df,
            )

        return map_concurrently(spark, fit_variant, variants)

    def customers(self, rollups: CustomerRollups) -> DataFrame:
        """Build the customer table for ``rollups`` without refitting."""
        return build_customer_table(rollups, self.profile, cleaning=self.cleaning)

    def save(self, path: str) -> None:
        """Save to ``path``. Overwriting the directory it was loaded from is safe."""
        means_df = self.cleaning.salary_means
        vocabularies = {
            name: vocabulary.values
            for name, vocabulary in self.cleaning.vocabularies.items()
        }
        settings_json = json.dumps(
            {"profile": asdict(self.profile), "kept": vocabularies}, default=str
        )
        run_concurrently(
            means_df.sparkSession,
            lambda: self.encoder.write().overwrite().save(f"{path}/{ENCODER_DIR}"),
            lambda: VersionedTable(
                means_df.sparkSession, f"{path}/{SALARY_MEANS_DIR}"
            ).replace(means_df),
        )
        files.write_text(
            means_df.sparkSession, f"{path}/{SETTINGS_FILE}", settings_json
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        settings_json = files.read_text(spark, f"{path}/{SETTINGS_FILE}")
        if settings_json is None:
            raise FileNotFoundError(f"No preparation has been saved in {path}")
        settings = json.loads(settings_json)
        raw_profile = settings["profile"]
        parsed_fields = {
            "pooling": {
                name: Pooling(**rule) for name, rule in raw_profile["pooling"].items()
            },
            "one_hot": tuple(raw_profile["one_hot"]),
            "ordinal": tuple(raw_profile["ordinal"]),
            "new_from": date.fromisoformat(raw_profile["new_from"]),
        }
        cleaning = Cleaning(
            {name: Vocabulary(values) for name, values in settings["kept"].items()},
            VersionedTable(spark, f"{path}/{SALARY_MEANS_DIR}").read(),
        )
        encoder = FeatureEncoderModel.load(f"{path}/{ENCODER_DIR}")
        return cls(Profile(**raw_profile | parsed_fields), cleaning, encoder)
