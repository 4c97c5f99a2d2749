from patronscope.llm.__main__ import main
from patronscope.llm.frames import store, materialize_with_cleanup
from patronscope.llm.queries_sql import URL_VERDICTS
from patronscope.sources import files
from tests.support import assert_same_rows, run_sql


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "verdicts")
    main(["url_verdicts", small_dir, output_path])
    assert_same_rows(spark.read.parquet(output_path), run_sql(URL_VERDICTS, small_dir))


def test_materialize_deletes_intermediate_files_and_preserves_result_and_config(spark):
    intermediate_files = []

    def build():
        intermediate_df = store(spark.range(5).repartition(2))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    result_df = materialize_with_cleanup(spark, build)
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
    assert result_df.count() == 5
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
