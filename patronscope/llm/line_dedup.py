"""Remove boilerplate lines based on the fraction of a site's pages that contain them.

A footer appears on many pages of one site, while a widely quoted sentence appears on a few pages of
many sites. Counting per site drops the footer and keeps the quote.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.llm.frames import nest_columns, store, text_or_empty, unnest_columns
from patronscope.operators.joins import skew_join

MAX_BROADCAST_LINES = 1_000_000

_WHITESPACE = " \t\r\f\v"


@dataclass(frozen=True)
class BoilerplateConfig:
    """A line is boilerplate when it appears on more than ``ratio`` of its site's pages.

    It must also appear on at least ``min_pages`` pages, or small sites would lose all their text.

    A page duplicated often within a site is classified entirely as boilerplate, which empties every
    copy. With ``copies_count_once``, a site's pages are deduplicated by text before counting.
    """

    ratio: float = 0.01
    min_pages: int = 3
    copies_count_once: bool = False


def drop_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove boilerplate lines and add ``n_lines`` (before removal) and ``n_lines_dropped``.

    Lines are split on line feeds and trimmed for comparison. A line is counted once per page, but
    all its occurrences are removed. Blank lines are always kept, null text stays null, and a page
    containing only boilerplate becomes empty.

    Every row is treated as a page and returned, including duplicates; null sites form one group.
    The id is only used to salt skewed sites, so it may be null or non-unique. Texts are shuffled
    only if the number of boilerplate lines across all sites exceeds ``max_broadcast_lines``.
    """
    pages = nest_columns(
        docs, site=F.xxhash64(site_column), page=F.xxhash64(id_column, text_column)
    )
    text = F.col("row")[text_column]
    boilerplate_hashes = store(
        _find_boilerplate_hashes(pages.withColumn("text", text), boilerplate)
    )
    if (
        boilerplate_hashes.agg(F.sum(F.size("common"))).first()[0] or 0
    ) <= max_broadcast_lines:
        pages = pages.join(F.broadcast(boilerplate_hashes), "site", "left")
    else:
        pages = skew_join(
            pages,
            boilerplate_hashes,
            _count_pages_per_site(pages),
            spread_by="page",
            how="left",
        )

    # Spark may inline a column's expression at every use, so avoid computed arrays in lambdas.
    def should_keep(line: Column) -> Column:
        return ~F.exists(
            F.array(_line_hash(line)), partial(_sorted_array_contains, F.col("common"))
        )

    with_lines = pages.withColumn("text", text).withColumn("lines", _split_lines())
    return unnest_columns(
        with_lines.withColumn("staying", F.filter("lines", should_keep)),
        **{text_column: F.when(text.isNotNull(), F.array_join("staying", "\n"))},
        n_lines=F.when(text != "", F.size("lines")).otherwise(0),
        n_lines_dropped=F.size("lines") - F.size("staying"),
    )


def _split_lines() -> Column:
    return F.split(text_or_empty("text"), "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _count_pages_per_site(pages: DataFrame) -> DataFrame:
    return store(pages.groupBy("site").agg(F.count("*").alias("n_rows")))


def _find_boilerplate_hashes(
    pages: DataFrame, boilerplate: BoilerplateConfig
) -> DataFrame:
    """Return each site's sorted boilerplate line hashes in the ``common`` column.

    The array size is bounded by the site's mean lines per page / ratio, regardless of page count.
    """
    hashes = F.array_distinct(F.transform(_split_lines(), _line_hash))
    pages = pages.select(
        "site", F.xxhash64("text").alias("content"), hashes.alias("lines")
    )
    if boilerplate.copies_count_once:
        pages = store(pages.dropDuplicates(["site", "content"]))
    page_counts = _count_pages_per_site(pages)
    # explode_outer avoids Spark's inferred non-empty filter, which would hash the lines again.
    frequent_lines = (
        pages.withColumn("line", F.explode_outer("lines"))
        .filter(F.col("line").isNotNull())
        .groupBy("site", "line")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= boilerplate.min_pages)
    )
    return (
        skew_join(frequent_lines, page_counts, page_counts, spread_by="line")
        .filter(F.col("n_pages") / F.col("n_rows") > boilerplate.ratio)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line")).alias("common"))
    )


def _sorted_array_contains(ascending: Column, value: Column) -> Column:
    """Test membership by binary search; ``array_contains`` would be quadratic on long pages."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(ascending, next_index) <= value, next_index).otherwise(
            index
        )

    bits = F.sequence(F.log2(F.array_size(ascending)).cast("int"), F.lit(0))
    return F.coalesce(
        F.get(ascending, F.aggregate(bits, F.lit(0), search_step)) == value,
        F.lit(False),
    )
