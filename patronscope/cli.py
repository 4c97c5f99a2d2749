"""The command line: ``python -m patronscope NAME INPUT_DIR OUTPUT_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from patronscope.jobs import (
    campaigns,
    exploration,
    ingest,
    propensity,
    refresh,
    segmentation,
    upserts,
)
from patronscope.ml.classifiers import Family
from patronscope.plans.features import Profile
from patronscope.queries import (
    customers,
    labels,
    models,
    panel,
    quality,
    sales,
    segments,
    trends,
)
from patronscope.session import build_session
from patronscope.sources.outputs import export_csv, write_table
from patronscope.sources.schemas import PRODUCT_FLAGS
from patronscope.sources.scratch import temporary_intermediates
from patronscope.streaming import holdings as holding_streams
from patronscope.streaming import sales as sales_streams
from patronscope.streaming import snapshots as snapshot_streams


def _index_by_name(functions: Iterable[Callable]) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


JOBS = _index_by_name(
    [
        ingest.ingest_exports_job,
        ingest.input_validation,
        ingest.sample_tables,
        exploration.exploration_job,
        exploration.exploration_panel,
        exploration.sales_with_products,
        segmentation.segmentation_prep_job,
        segmentation.segmentation_prep_sampled_job,
        segmentation.segmentation_job,
        segmentation.segment_assignment_job,
        segmentation.segment_update_job,
        propensity.propensity_prep_job,
        propensity.propensity_prep_buyers_job,
        propensity.propensity_prep_sampled_job,
        propensity.propensity_job,
        propensity.profit_forecast_job,
        propensity.saved_model_scoring,
        propensity.scoring_job,
        propensity.compare_models,
        campaigns.tuned_model_job,
        campaigns.forecast_backtest_job,
        refresh.full_refresh_job,
        refresh.campaign_reports_job,
        upserts.delivery_refresh_job,
        upserts.demographics_upsert,
        upserts.sales_upsert,
        upserts.holdings_month_store,
        upserts.incremental_holding_features,
        snapshot_streams.stream_ingest_activity,
        snapshot_streams.stream_snapshot_join,
        sales_streams.stream_monthly_sales,
        sales_streams.stream_sales_features,
        holding_streams.stream_holding_states,
        holding_streams.stream_model_scoring,
    ]
)

QUERIES = _index_by_name(
    function
    for module in (quality, sales, trends, panel, customers, segments, labels, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
)

_COMMON_OPTIONS = ("name", "input_dir", "output_dir", "csv", "show", "master", "conf")


def _format_help_section(title: str, functions: dict[str, Callable]) -> str:
    lines = (f"  {name:31}{f.__doc__.splitlines()[0]}" for name, f in functions.items())
    return "\n".join([f"{title}:", *lines]).replace("``", "")


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patronscope",
        epilog=f"{_format_help_section('jobs', JOBS)}\n\n{_format_help_section('queries', QUERIES)}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=[*JOBS, *QUERIES], metavar="name", help="a job or query"
    )
    parser.add_argument("input_dir", help="the folder of the input tables")
    parser.add_argument("output_dir", help="the folder to write to")
    parser.add_argument(
        "--csv", action="store_true", help="write a query's result as CSV"
    )
    parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )
    parser.add_argument(
        "--master", help="a Spark master, if spark-submit doesn't set one"
    )
    pairs = {"action": "append", "type": _pair, "metavar": "KEY=VALUE"}
    parser.add_argument("--conf", default=[], help="a Spark setting", **pairs)

    own = parser.add_argument_group(
        "options of some jobs", argument_default=argparse.SUPPRESS
    )
    own.add_argument("-k", type=int, help="the number of segments")
    own.add_argument(
        "--cluster-names", nargs="+", metavar="NAME", help="the segments' names"
    )
    own.add_argument("--fraction", type=float, help="the share of rows to sample")
    own.add_argument(
        "--files-per-batch", type=int, metavar="N", help="a stream's batch size"
    )
    own.add_argument(
        "--cut", type=float, help="the propensity that a prospect must exceed"
    )
    own.add_argument(
        "--target", choices=PRODUCT_FLAGS, metavar="FLAG", help="the product to model"
    )
    own.add_argument(
        "--model-dir", help="the output folder of the run whose model to use"
    )
    day = {"type": date.fromisoformat, "metavar": "DATE"}
    own.add_argument(
        "--before", help="learn from the months before this day only", **day
    )
    own.add_argument(
        "--new-from", help="the first entry date of a 'New' customer", **day
    )
    own.add_argument(
        "--keep", help="a pooled column's size, as entry_channel=20", **pairs
    )
    own.add_argument("--model", help="a setting of the model, as max_depth=6", **pairs)
    own.add_argument("--grid", help="the values to search, as max_depth=4,6,8", **pairs)
    own.add_argument(
        "--leak-free",
        action="store_true",
        help="hold out whole customers and keep the target out of all features",
    )
    return parser


def _build_kwargs(function: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    """The options as the function's keyword arguments. Some adjust one of its default settings."""
    given = {
        name: value for name, value in options.items() if name not in _COMMON_OPTIONS
    }
    defaults = {
        name: p.default for name, p in inspect.signature(function).parameters.items()
    }

    def setting(family: Family, name: str, text: str) -> int | float:
        if name not in vars(family):
            raise ValueError(f"The model's settings are {', '.join(vars(family))}")
        return type(getattr(family, name))(text)

    def adjusted_family(family: Family) -> Family:
        chosen = given.pop("model", [])
        return replace(
            family, **{name: setting(family, name, text) for name, text in chosen}
        )

    def adjusted_profile(profile: Profile) -> Profile:
        sizes = {name: int(size) for name, size in given.pop("keep", [])}
        return replace(
            profile.keeping(sizes), new_from=given.pop("new_from", profile.new_from)
        )

    if profile := defaults.get("profile"):
        given["profile"] = adjusted_profile(profile)
    if training := defaults.get("training"):
        given["training"] = replace(
            training,
            family=adjusted_family(training.family),
            leak_free=given.pop("leak_free", training.leak_free),
            profile=adjusted_profile(training.profile),
        )
    if search := defaults.get("search"):
        grid = dict(search.grid)
        for name, values in given.pop("grid", []):
            grid[name] = [
                setting(search.family, name, text) for text in values.split(",")
            ]
        given["search"] = replace(
            search, family=adjusted_family(search.family), grid=grid
        )
    if unknown := given.keys() - defaults.keys():
        raise ValueError(
            f"{function.__name__} has no setting for {', '.join(sorted(unknown))}"
        )
    return given


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a job, or run a query and write its result to ``reports/<name>``."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    function = (JOBS | QUERIES)[options.name]
    try:
        parameters = _build_kwargs(function, vars(options))
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("patronscope").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    with temporary_intermediates(spark):
        if options.name in JOBS:
            result = function(
                spark, options.input_dir, options.output_dir, **parameters
            )
        else:
            write = export_csv if options.csv else write_table
            path = f"{options.output_dir}/reports/{options.name}"
            result = write(function(spark, options.input_dir, **parameters), path)
        if options.show:
            result.show(options.show)
