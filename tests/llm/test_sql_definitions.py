import pytest

from patronscope.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql

SQL_DEFINITIONS = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.texts_without_boilerplate: queries_sql.TEXTS_WITHOUT_BOILERPLATE,
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, query, corpus):
    assert_same_rows(query(spark, corpus), run_sql(SQL_DEFINITIONS[query], corpus))
