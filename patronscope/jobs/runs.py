"""Resumable pipeline stages that share tables through an output directory."""

import logging
from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from patronscope.concurrency import run_concurrently
from patronscope.session import shuffle_partitions
from patronscope.sources import files
from patronscope.sources.inputs import read_inputs, table_path
from patronscope.sources.schemas import INPUT_TABLES
from patronscope.sources.scratch import resolve_output_dir, temporary_intermediates

Stage = Callable[..., None]

log = logging.getLogger(__name__)


class Run:
    """A pipeline run with input and output directories. A stage takes a run and its own settings.

    A stage's marker file is cleared before the stage writes anything. On success, it stores a
    signature of the input files and the settings, so partial or stale output is never treated as
    complete. If ``before`` is set, the inputs are filtered to the months before that date.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        before: date | None = None,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.before = before
        self.output_dir = resolve_output_dir(spark, output_dir)
        inputs = read_inputs(spark, input_dir)
        self.inputs = inputs.before(before) if before else inputs

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def execute(self, stage: Stage, *settings) -> None:
        """Run the stage, overwriting its previous output."""
        log.info("%s: started", stage.__name__)
        files.write_text(self.spark, self._marker(stage), "")
        with temporary_intermediates(self.spark):
            signature, _ = run_concurrently(
                self.spark,
                lambda: self._signature(settings),
                lambda: stage(self, *settings),
            )
        files.write_text(self.spark, self._marker(stage), signature)
        log.info("%s: finished", stage.__name__)

    def resume(self, stage: Stage, *settings) -> None:
        """Run the stage unless it has already completed with the same inputs and settings."""
        if self.is_up_to_date(stage, *settings):
            log.info("%s: up to date in %s", stage.__name__, self.output_dir)
        else:
            self.execute(stage, *settings)

    def is_up_to_date(self, stage: Stage, *settings) -> bool:
        """Return whether the stage has completed with the same inputs and settings."""
        saved_signature = files.read_text(self.spark, self._marker(stage))
        return bool(saved_signature) and saved_signature == self._signature(settings)

    def has_finished(self, stage: Stage) -> bool:
        """Return whether the stage's output is complete, regardless of inputs and settings."""
        return bool(files.read_text(self.spark, self._marker(stage)))

    def _marker(self, stage: Stage) -> str:
        return self.path(f"_stages/{stage.__name__}")

    def _signature(self, settings: tuple) -> str:
        return f"inputs {self._input_fingerprint} before {self.before}, settings {settings!r}\n"

    @cached_property
    def _input_fingerprint(self) -> int:
        """A hash of the input files' paths, sizes and modification times. Contents are not read."""
        paths = [table_path(self.input_dir, table) for table in INPUT_TABLES]
        listing = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        listing = listing.coalesce(shuffle_partitions(self.spark))
        return listing.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
