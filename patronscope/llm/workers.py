"""Run the library's array functions in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import patronscope
from patronscope.llm.batches import CHUNK_BYTES, iter_chunk_slices
from patronscope.sources import files
from patronscope.sources.scratch import new_scratch_path

_contexts_with_library = WeakSet()


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a string or array column in chunks of about ``size`` bytes or elements."""
    ship_library(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch, size):
                yield func(batch[chunk_slice])

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for each reference.
    return process_chunks.asNondeterministic()(column)


def summary_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Callable:
    """Build a UDF like ``apply_in_chunks`` for small results. Calls in a projection share a worker."""
    ship_library(SparkSession.active())

    @F.arrow_udf(result_type)
    def summarise(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[chunk_slice]) for chunk_slice in iter_chunk_slices(batch)]
        )

    return summarise.asNondeterministic()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's sources to the executors via shared storage, once per application.

    Skipped if the library was loaded from an archive (e.g. ``--py-files``), as executors have it.
    """
    package_dir = Path(patronscope.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
