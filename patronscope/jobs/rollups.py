"""Rollup stage that reads the large inputs once for all preparations sharing an output directory."""

from dataclasses import fields

from pyspark.sql import DataFrame

from patronscope.concurrency import map_concurrently
from patronscope.jobs.runs import Run
from patronscope.plans.features import CustomerRollups, build_rollups
from patronscope.sources import files
from patronscope.sources.inputs import require_columns
from patronscope.sources.outputs import write_table

ROLLUPS_PATH = "rollups"

_ROLLUP_TABLES = [field.name for field in fields(CustomerRollups)]


def roll_up_inputs(run: Run) -> None:
    """Write the snapshot spells, the holding states and features, and the sales features."""
    require_columns(run.spark, run.input_dir)
    build_rollups(
        run.inputs, lambda name, df: write_table(df, run.path(f"{ROLLUPS_PATH}/{name}"))
    )


def ensure_saved_rollups(run: Run) -> CustomerRollups:
    """Return the rollups in the output directory, writing them first if missing or stale."""
    run_stage = run.resume if _has_all_tables(run) else run.execute
    run_stage(roll_up_inputs)
    return _read_rollups(run)


def load_or_compute_rollups(run: Run) -> CustomerRollups:
    """Load the saved rollups if up to date; otherwise compute new ones without overwriting them."""
    can_reuse = run.is_up_to_date(roll_up_inputs) and _has_all_tables(run)
    return _read_rollups(run) if can_reuse else build_rollups(run.inputs)


def _has_all_tables(run: Run) -> bool:
    """Check that all rollup tables exist, since an older library version may have written fewer."""
    return all(
        files.exists(run.spark, run.path(f"{ROLLUPS_PATH}/{name}"))
        for name in _ROLLUP_TABLES
    )


def _read_rollups(run: Run) -> CustomerRollups:
    def read_rollup(name: str) -> DataFrame:
        return run.read(f"{ROLLUPS_PATH}/{name}")

    return CustomerRollups(*map_concurrently(run.spark, read_rollup, _ROLLUP_TABLES))
