import hashlib
import random
from itertools import count

import pytest
from pyspark.sql import functions as F

from patronscope.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from tests.llm import made_up
from tests.support import physical_plan, rows, table

PAGES_SCHEMA = "page_id long, url string"


def find_best_matching_rule(
    host: str, path: str, rules: list[tuple]
) -> tuple[str | None, str]:
    matches = [
        (
            len(rule_host + rule_path),
            len(rule_host),
            verdict == BLOCK,
            rule_host + rule_path,
            verdict,
        )
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matches)[-2:] if matches else (None, ALLOW)


@pytest.mark.parametrize(
    ("max_broadcast_rules", "n_labels"), [(0, 1), (1000, 1), (1000, 40)]
)
def test_verdicts_match_brute_force_reference(spark, max_broadcast_rules, n_labels):
    rng = random.Random(1)

    def random_url_parts() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [(rng.choice([ALLOW, BLOCK]), *random_url_parts()) for _ in range(60)]
    rules.append((BLOCK, ".".join("a" * n_labels), "/"))
    urls = [random_url_parts() for _ in range(500)] + [(".".join("a" * 50), "/x")]
    pages_df = table(
        spark, PAGES_SCHEMA, *((n, f"http://{h}{p}?q") for n, (h, p) in enumerate(urls))
    )
    result_df = apply_url_rules(
        pages_df,
        table(spark, RULE_SCHEMA, *rules),
        max_broadcast_rules=max_broadcast_rules,
    )
    expected = [
        (n, *find_best_matching_rule(*url_parts, rules))
        for n, url_parts in enumerate(urls)
    ]
    assert rows(result_df, "page_id", "rule", "verdict") == expected
    assert "Python" not in physical_plan(result_df)


def test_small_rule_set_does_not_shuffle_pages(spark):
    pages_df = spark.range(100).selectExpr(
        "id AS page_id", "concat('http://a.test/', id) AS url"
    )
    rules_df = table(spark, RULE_SCHEMA, (BLOCK, "test", "/"), (ALLOW, "a.test", "/1"))
    result_df = apply_url_rules(
        pages_df.withColumn("before", F.spark_partition_id()), rules_df
    )
    actual = rows(
        result_df.select("verdict", F.col("before") == F.spark_partition_id())
    )
    assert actual == [(ALLOW, True)] * 11 + [(BLOCK, True)] * 89
    assert "hashpartitioning(page" not in physical_plan(result_df)


def test_hash_prefix_collision_does_not_block_host(spark):
    hosts_by_prefix = {}
    for i in count():
        host = f"made-up-{i}.test"
        rule_host = hosts_by_prefix.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if rule_host != host:
            break
    pages_df = table(
        spark, PAGES_SCHEMA, (1, f"http://{host}/"), (2, f"http://{rule_host}/")
    )
    result_df = apply_url_rules(
        pages_df, table(spark, RULE_SCHEMA, (BLOCK, rule_host, "/"))
    )
    assert rows(result_df, "page_id", "verdict") == [(1, ALLOW), (2, BLOCK)]


def test_handles_malformed_rules_duplicate_rows_and_conflicting_columns(spark):
    df = table(
        spark,
        PAGES_SCHEMA,
        *[(None, "http://a.test")] * 2,
        (1, "http://b.test/"),
        (1, None),
    )
    rules = [
        (BLOCK, "A.TEST", None),
        (BLOCK, None, "/"),
        (None, "test", "/"),
        (BLOCK, "b.tes", "t/"),
    ]
    result_df = apply_url_rules(
        made_up.with_conflicting_columns(df), table(spark, RULE_SCHEMA, *rules)
    )
    assert rows(result_df, "page_id", "verdict") == [
        *[(None, BLOCK)] * 2,
        *[(1, ALLOW)] * 2,
    ]
    made_up.assert_conflicting_columns_preserved(result_df.collect())


def test_empty_rule_set_uses_default_verdict(spark):
    pages_df = table(spark, PAGES_SCHEMA, (1, "http://a.test/"))
    result_df = apply_url_rules(pages_df, table(spark, RULE_SCHEMA), default=BLOCK)
    assert rows(result_df, "rule", "verdict") == [(None, BLOCK)]
