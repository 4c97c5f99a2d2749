"""Command-line entry point: ``python -m patronscope.llm NAME INPUT_DIR OUTPUT_PATH``."""

import argparse
import inspect
from collections.abc import Sequence

from patronscope.llm import queries
from patronscope.session import build_session
from patronscope.sources.scratch import temporary_intermediates

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a corpus query and write its result as a new Parquet table."""
    parser = argparse.ArgumentParser(prog="patronscope.llm", description=main.__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "input_dir", help="the folder of documents.parquet and pages.parquet"
    )
    parser.add_argument("output_path", help="where to write; it must not exist yet")
    args = parser.parse_args(arguments)
    spark = build_session()
    with temporary_intermediates(spark):
        QUERIES[args.name](spark, args.input_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
