import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronscope.llm.frames import store
from patronscope.llm.tables import read_documents
from tests.llm import made_up
from tests.support import rows, table


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic documents in three languages, with a footer and a case for each stage."""
    alphabets = ["abcdefgh", "ijklmnop", "stuvwxyz"]
    texts = {
        n: (made_up.random_text(200, n, alphabets[n % 3]), f"l{n % 3}")
        for n in range(30)
    }
    texts |= {
        30: (texts[0][0] + " added", None),
        31: (made_up.random_text(200, 31), None),
    }
    texts |= dict.fromkeys(range(32, 36), texts[2])
    docs = [
        (n, f"{text}\nthe footer", lang, "site", 0) for n, (text, lang) in texts.items()
    ]
    docs += [(40, "1 2 3", "l0", "site", 0), (41, None, None, None, None), docs[1]]
    docs += [(42, "中文字符", None, "site", 0), (43, "the footer", "l0", "site", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return made_up.with_conflicting_columns(
        table(spark, schema, *docs).withColumn("score", F.lit(7))
    )


def test_each_stage_produces_expected_output(spark, planted, tokenizer):
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs_df, dropped_ids = planted, []
    for _, stage in filter_stages:
        filtered_df = store(stage(spark, docs_df, ""))
        assert filtered_df.dtypes == planted.dtypes
        dropped_ids.append(
            rows(docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id")))
        )
        docs_df = filtered_df
    assert dropped_ids == [
        [(40,), (41,), (42,)],
        [(43,)],
        [(n,) for n in (1, 30, 32, 33, 34, 35)],
    ]

    clean_docs = {row.doc_id: row for row in docs_df.collect()}
    made_up.assert_conflicting_columns_preserved(list(clean_docs.values()))
    assert clean_docs[31].lang == "l0" and clean_docs[31].text == made_up.random_text(
        200, 31
    )
    assert all(
        row.n_chars == len(row.text) and row.score == 7 for row in clean_docs.values()
    )

    token_ids = {doc_id: [] for doc_id in clean_docs}
    for doc_id, _, piece_tokens in rows(
        pack_stage(spark, docs_df, ""), "doc_id", "piece", "ids"
    ):
        token_ids[doc_id] += piece_tokens
    assert token_ids == {
        n: [*tokenizer.encode(row.text).ids, 2] for n, row in clean_docs.items()
    }


def test_no_language_is_rejected_without_labels(spark, planted):
    unlabelled_df = planted.withColumn("lang", F.lit(None).cast("string"))
    filtered_df = corpus_pipeline.keep_known_languages(spark, unlabelled_df, "")
    assert filtered_df.count() == planted.count() - 2


def test_pipeline_runs_end_to_end(spark, corpus):
    input_ids = set(rows(read_documents(spark, corpus), "doc_id"))
    packed_ids = set(rows(corpus_pipeline.run(spark, corpus), "doc_id"))
    assert packed_ids <= input_ids and len(packed_ids) >= len(input_ids) // 3
