"""Test that scores are joined to streamed rows without a sort and features are stored only once."""

from patronscope.ml.encoding import feature_columns
from patronscope.plans.labels import ROW_KEY
from patronscope.sources.scratch import materialize
from patronscope.streaming import holdings
from tests.support import QUICK_TRAINING, assert_same_rows, physical_plan


def make_rows_and_scores(spark, n_rows: int, cid_expr: str):
    batch = spark.range(n_rows).selectExpr(
        "id AS row_no",
        f"{cid_expr} AS pk_cid",
        "int(id % 2) AS products_holding_sum",
        "0 AS label",
    )
    scored_keys = batch.select(*ROW_KEY).distinct().filter("NOT pk_cid <=> 5")
    return batch, scored_keys.selectExpr(
        "*", "(pk_cid + products_holding_sum) / 1000 AS score"
    )


def reference_score_join(batch, scores):
    return batch.join(scores, ROW_KEY).select(*batch.columns, "score")


def test_join_scores_uses_shuffled_hash_join_without_sort(spark):
    batch, scores = make_rows_and_scores(spark, 2000, "nullif(id % 101, 7)")
    joined = holdings.join_scores(batch, scores)
    plan = physical_plan(joined)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert_same_rows(joined, reference_score_join(batch, scores))


def test_join_scores_salts_hot_key_without_losing_or_duplicating_rows(spark):
    batch, scores = make_rows_and_scores(spark, 60_000, "if(id < 50000, 3, id % 101)")
    joined = holdings.join_scores(batch, scores)
    assert "_salt" in physical_plan(joined)
    assert_same_rows(joined, reference_score_join(batch, scores))


def test_intermediate_tables_exclude_saved_features(
    spark, small_dir, tmp_path, monkeypatch
):
    materialized_features = []

    def materialize_spy(df):
        materialized_features.append(feature_columns(df))
        return materialize(df)

    monkeypatch.setattr(holdings, "materialize", materialize_spy)
    scores = holdings.stream_model_scoring(
        spark, small_dir, str(tmp_path), training=QUICK_TRAINING
    )
    assert materialized_features == [[], []] and not scores.isEmpty()
