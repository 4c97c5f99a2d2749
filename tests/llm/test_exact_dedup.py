import pytest
from pyspark.sql import functions as F

from patronscope.llm.exact_dedup import (
    DuplicateBloomFilter,
    drop_duplicates,
    find_duplicates,
)
from tests.llm import made_up
from tests.support import physical_plan, rows, table


@pytest.fixture
def digests(spark):
    """Return 15,000 unique digests, duplicate groups of 2-5, and a hot key with a third of the rows."""
    digest = F.expr(
        "CASE WHEN id < 15000 THEN id WHEN id < 15400 THEN -1 - id div (2 + id div 100 % 4) "
        "ELSE 1e9 END"
    )
    return spark.range(23_000).select("id", digest.alias("digest"))


@pytest.mark.parametrize(
    "repeats",
    [
        DuplicateBloomFilter(),
        DuplicateBloomFilter(1, 5),
        DuplicateBloomFilter(max_words=7),
    ],
)
def test_bloom_filter_has_no_false_negatives_at_any_size(digests, repeats):
    candidates, unique = repeats.split(digests)
    duplicates = digests.groupBy("digest").count().filter("count > 1")
    assert unique.join(duplicates, "digest").isEmpty()
    assert candidates.count() + unique.count() == 23_000


def test_most_unique_rows_skip_the_shuffle(digests):
    _, unique = DuplicateBloomFilter().split(digests)
    assert unique.count() > 0.95 * 15_000
    assert "hashpartitioning" not in physical_plan(unique)


def test_plan_has_no_python_udfs(spark):
    plan = physical_plan(
        find_duplicates(made_up.make_documents_df(spark, ["a", "a", "b"]))
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = table(
        spark, "doc_id long, text string", (1, "a"), (1, "a"), (None, "a"), (None, "b")
    )
    assert rows(find_duplicates(docs).drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
    ]
    assert rows(drop_duplicates(docs)) == [(None, "b"), (1, "a")]


def test_drop_duplicates_keeps_full_row_with_max_id(spark):
    docs = made_up.with_conflicting_columns(
        made_up.make_documents_df(spark, ["a", None, "a", "A", "", "a "])
    )
    deduplicated = drop_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated) == [2, 3, 4, 5]
    made_up.assert_conflicting_columns_preserved(deduplicated)
