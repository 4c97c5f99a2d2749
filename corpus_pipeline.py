"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input> <output>

Each stage takes the SparkSession, the previous stage's output, and the input directory.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.llm.bpe import token_ids
from patronscope.llm.frames import (
    nest_columns,
    materialize_with_cleanup,
    unnest_columns,
)
from patronscope.llm.jaccard_join import drop_near_duplicates
from patronscope.llm.language_id import fit_language_model, identify_languages
from patronscope.llm.line_dedup import BoilerplateConfig, drop_boilerplate
from patronscope.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from patronscope.llm.tables import read_documents
from patronscope.session import build_session
from patronscope.sources.scratch import temporary_intermediates

MIN_LANGUAGE_SCORE = 0.4

# Count duplicates once so they aren't stripped as boilerplate before dedup can keep one copy.
BOILERPLATE = BoilerplateConfig(copies_count_once=True)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no matching language, and fill in missing ``lang``.

    The model is trained on the labels in ``docs``. If there are no labels, language filtering is
    skipped and every document that contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(nest_columns(docs, text=F.col("text")), model)
    return unnest_columns(
        scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE),
        lang=F.coalesce("row.lang", "lang_pred"),
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate."""
    nested_df = nest_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    # The nested text is overwritten below, so clear it to avoid shuffling the text twice.
    nested_df = nested_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    has_content = (F.col("n_lines_dropped") == 0) | F.col("text").rlike(r"\S")
    cleaned_df = drop_boilerplate(nested_df, boilerplate=BOILERPLATE).filter(
        has_content
    )
    return unnest_columns(
        cleaned_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Documents are connected if their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and training sequence position."""
    return pack_pieces(split_into_pieces(docs, token_ids("text")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_dedup", keep_one_of_each_group),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_path", help="new Parquet table, one row per sequence")
    args, spark = parser.parse_args(), build_session()
    with temporary_intermediates(spark):
        assemble_sequences(run(spark, args.input_dir)).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
