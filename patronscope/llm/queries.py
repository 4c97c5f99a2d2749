"""Queries that run each corpus operator with production settings on a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.llm.bpe import round_trip, token_ids
from patronscope.llm.exact_dedup import find_duplicates
from patronscope.llm.frames import text_or_empty
from patronscope.llm.jaccard_join import JaccardThreshold, link_near_duplicates
from patronscope.llm.language_id import fit_language_model, identify_languages
from patronscope.llm.line_dedup import drop_boilerplate
from patronscope.llm.packing import split_into_pieces, pack_pieces
from patronscope.llm.sharding import assign_shards
from patronscope.llm.tables import read_documents, read_pages
from patronscope.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from patronscope.sources.small import create_literal_df

N_SHARDS = 16
N_FOLDS = 5
NEAR_DUPLICATE_THRESHOLD = JaccardThreshold(shingle_words=3, percent=90)

# Crawl policy rules: (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the one retained among those with identical text."""
    return find_duplicates(read_documents(spark, input_dir))


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct links."""
    return link_near_duplicates(
        read_documents(spark, input_dir), NEAR_DUPLICATE_THRESHOLD
    )


def predicted_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (20%) from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    docs = read_documents(spark, input_dir).withColumn("held_out", fold == 0)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def token_round_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trips = read_documents(spark, input_dir).select(
        "doc_id", round_trip("text").alias("trip")
    )
    return round_trips.select("doc_id", "trip.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, without the token ids."""
    return pack_pieces(
        split_into_pieces(read_documents(spark, input_dir), token_ids("text")).drop(
            "ids"
        )
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the crawl policy verdict and matching rule for each page's URL."""
    pages = read_pages(spark, input_dir).select("page_id", "url")
    return apply_url_rules(
        pages, create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def texts_without_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    return drop_boilerplate(
        read_documents(spark, input_dir).select("doc_id", "source", "text")
    )


def shuffled_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a manifest of the documents, shuffled into shards with equal row counts.

    ``size`` is the text's byte length plus a separator. ``law`` names the balancing strategy. With
    ``rows``, changing the shard count reassigns all documents, so ``grown_shard`` is null.
    """
    text_bytes = text_or_empty("text").cast("binary")
    manifest = read_documents(spark, input_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(manifest, N_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )
