from pyspark.sql import functions as F

from patronscope.llm.line_dedup import BoilerplateConfig, drop_boilerplate
from patronscope.llm.tables import read_documents
from patronscope.llm.url_filter import url_host
from tests.llm import made_up
from tests.support import rows, table

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_drops_line_only_on_hosts_where_its_frequency_exceeds_ratio(spark):
    page_counts = {"https://SMALL.test/a": 5, "http://large.test/": 6}
    pages = [
        (len(url) * 100 + n, url, f"own {url} {n}" + "\nmenu" * (n < 3))
        for url, n_pages in page_counts.items()
        for n in range(n_pages)
    ]
    pages_with_host = table(spark, PAGES_SCHEMA, *pages).withColumn(
        "host", url_host("source")
    )
    cleaned = drop_boilerplate(
        pages_with_host, "host", boilerplate=BoilerplateConfig(ratio=0.5)
    )
    dropped_counts = cleaned.groupBy("host").agg(F.sum("n_lines_dropped"))
    assert rows(dropped_counts) == [("large.test", 0), ("small.test", 3)]


def test_repeated_line_counts_once_per_page(spark):
    pages = table(spark, PAGES_SCHEMA, (1, "a", "x\nx\nx\nx"), (2, "a", "x"))
    assert rows(drop_boilerplate(pages), "text") == [("x",), ("x\nx\nx\nx",)]


def test_copies_count_once_preserves_body_of_heavily_duplicated_page(spark):
    texts = ["story\nmenu"] * 500 + ["a\nmenu", "b\nmenu", "story\nreply", None, ""]
    pages = table(
        spark, PAGES_SCHEMA, *((n, "site", text) for n, text in enumerate(texts))
    )
    cleaned = drop_boilerplate(
        pages, boilerplate=BoilerplateConfig(0.4, copies_count_once=True)
    )
    assert rows(cleaned.groupBy("text").count()) == [
        *((text, 1) for text in (None, "", "a", "b")),
        ("story", 500),
        ("story\nreply", 1),
    ]
    assert drop_boilerplate(pages).filter(F.col("text").contains("story")).isEmpty()


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    pages = table(
        spark,
        PAGES_SCHEMA,
        *[(1, None, "x\na")] * 2,
        (1, None, "b\nx"),
        (None, None, "x\n\nc"),
    )
    pages = made_up.with_conflicting_columns(pages).withColumn("n_lines", F.lit(""))
    cleaned = drop_boilerplate(pages)
    assert rows(cleaned, "text", "n_lines") == [
        ("\nc", 3),
        ("a", 2),
        ("a", 2),
        ("b", 2),
    ]
    made_up.assert_conflicting_columns_preserved(cleaned.collect())


def test_very_long_pages_take_linear_time_with_downstream_filter(spark):
    shared_lines = "\n".join(map(str, range(50_000)))
    pages = table(
        spark, PAGES_SCHEMA, *((n, "a", f"{shared_lines}\nown {n}") for n in range(3))
    )
    changed_pages = drop_boilerplate(pages).filter("n_lines_dropped > 0")
    assert rows(changed_pages, "text") == [(f"own {n}",) for n in range(3)]


def test_non_broadcast_fallback_matches_broadcast_result(spark, corpus):
    docs = read_documents(spark, corpus)
    assert rows(drop_boilerplate(docs, max_broadcast_lines=-1)) == rows(
        drop_boilerplate(docs)
    )
