"""An exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Deduplicate identical texts and prune those with too many unshared shingles to match any other.
   Counting shingles in the low end of the hash range is enough to prune most of a corpus.
2. Sort the remaining sets' shingles in one global order, rarest first. Merge equal-sized sets that
   differ only in unshared shingles, such as filled-in templates, under one ``twins`` key.
3. Apply prefix filtering: similar sets must share a shingle in their prefixes. Assign each set to
   the groups of its prefix shingles, and split large groups into blocks.
4. In each task, index one block in a prefix tree and probe it with another. Instead of all pairs,
   return each set's link count and enough links to preserve connectivity.
5. When only components are needed, skip comparisons between sets that are already connected.

Shingles are compared by 56-bit hashes.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronscope.llm import batches
from patronscope.llm.components import connected_components
from patronscope.llm.frames import (
    nest_columns,
    store,
    materialize_with_cleanup,
    text_digest,
    text_or_empty,
    unnest_columns,
)
from patronscope.llm.prefix_tree import PrefixTree
from patronscope.llm.workers import apply_in_chunks
from patronscope.operators.joins import (
    SALTS_PER_PARTITION,
    broadcast_if_small,
    skew_join,
)
from patronscope.session import shuffle_partitions

BLOCK_TOKENS = 500_000

# Short sets count as this many tokens when sizing blocks, which also caps the sets per block.
_MIN_TOKENS_PER_SET = 500
_MIN_SETS = 32

# With up to this many blocks, matching all their pairs costs no more than two passes would.
_SMALL_GROUP_BLOCKS = 4

_MAX_BROADCAST_IDS = 2_000_000
_HASH_BITS = 56
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class JaccardThreshold:
    """Two texts are linked when their shingle sets' Jaccard similarity is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("Shingles need a word, and percent must be from 1 to 100")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set must share to reach the threshold."""
        return F.call_function("div", size * self.percent + 99, F.lit(100))


def link_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle yields
    one shingle; a null text or one without words yields none and has no links. The component id is
    the smallest id in the document's connected component, including its own.

    Documents are keyed by integer id. For duplicate ids, the row with the greatest text is used;
    rows with a null id are dropped. Each task holds at most roughly twice ``block_tokens``.
    """
    find_components = partial(
        _find_components,
        _select_texts(docs, id_column, text_column),
        similarity,
        block_tokens,
    )
    return materialize_with_cleanup(
        docs.sparkSession, partial(find_components, _find_all_links)
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return exactly the same components as ``link_near_duplicates``, without ``n_links``.

    Counting the links of m near duplicates takes m² comparisons; connecting them is about linear.
    """
    find_components = partial(
        _find_components,
        _select_texts(docs, id_column, text_column),
        similarity,
        block_tokens,
    )
    return materialize_with_cleanup(
        docs.sparkSession, lambda: find_components(_find_spanning_links).drop("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, and all rows with a null id."""
    components = group_near_duplicates(docs, similarity, id_column, text_column)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    duplicate_ids = broadcast_if_small(duplicate_ids, _MAX_BROADCAST_IDS)
    nested = nest_columns(
        _deduplicate_by_id(docs, id_column, text_column), doc_id=F.col(id_column)
    )
    return unnest_columns(nested.join(duplicate_ids, "doc_id", "left_anti"))


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(F.col(id_column).cast("long"), text_column).toDF(
        "doc_id", "text"
    )
    return texts.filter(F.col("doc_id").isNotNull())


def _find_components(
    texts: DataFrame,
    similarity: JaccardThreshold,
    block_tokens: int,
    find_links: Callable,
) -> DataFrame:
    texts = _deduplicate_by_id(texts, "doc_id", "text").withColumn(
        "content", _content_key()
    )
    docs = store(texts.select("doc_id", "content", text_digest("text").alias("digest")))
    distinct_texts = store(
        _deduplicate_texts(docs, _find_isolated_texts(texts, similarity))
    )
    candidates = distinct_texts.filter("lone_size IS NULL").selectExpr(
        "doc_id", "n_rows AS n_copies"
    )
    candidates = broadcast_if_small(candidates, _MAX_BROADCAST_IDS)
    sets = store(
        _shingle_texts(
            texts.join(candidates, "doc_id", "left_semi"), "doc_id", similarity
        )
    )
    ordered = store(_order_globally(sets, similarity).join(candidates, "doc_id"))
    merged_sets = store(_merge_identical_sets(ordered, similarity))
    members = store(_group_by_prefix(merged_sets))
    groups = store(_count_blocks(members, block_tokens))
    links = store(
        find_links(members, groups, partial(_match_blocks, ordered, similarity))
    )
    linked_docs = skew_join(
        ordered.select("doc_id", "twins"),
        _resolve_merged_set_links(merged_sets, links, similarity),
        merged_sets.select("twins", "n_rows"),
        spread_by="doc_id",
    )
    match_results = sets.select("doc_id", "size").join(linked_docs, "doc_id", "left")
    return _propagate_to_duplicates(docs, distinct_texts, match_results)


def _content_key() -> Column:
    """Return a compact text key for shingle counting, where the full digest would be too large."""
    return F.xxhash64(text_or_empty("text"))


def _deduplicate_texts(docs: DataFrame, isolated_texts: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id``, ``n_rows`` and, if isolated, ``lone_size`` per ``digest``.

    Texts whose content keys collide were counted together, so they can't be marked as isolated.
    """
    is_unique_key = F.count("*").over(Window.partitionBy("content")) == 1
    return (
        docs.groupBy("content", "digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))
        .join(isolated_texts, "content", "left")
        .select(
            "digest",
            "doc_id",
            "n_rows",
            F.when(is_unique_key, F.col("size")).alias("lone_size"),
        )
    )


def _propagate_to_duplicates(
    docs: DataFrame, distinct_texts: DataFrame, match_results: DataFrame
) -> DataFrame:
    """Join each text's result to its documents. Exact duplicates are linked if they have words."""
    results = distinct_texts.join(match_results, "doc_id", "left").select(
        "digest",
        F.coalesce("lone_size", "size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component"),
        (F.zeroifnull("n_outward") + F.coalesce("n_alike", "n_rows") - 1).alias(
            "n_links"
        ),
    )
    digest_counts = distinct_texts.select("digest", "n_rows")
    has_words = F.col("n_shingles") > 0
    return skew_join(docs, results, digest_counts, spread_by="doc_id").select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.col("component"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def _deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Keep the row with the greatest text for each id, and all rows with a null id.

    Ids are usually unique, in which case only the id column is shuffled.
    """
    nested = nest_columns(docs, id=F.col(id_column), text=F.col(text_column))
    duplicate_ids = store(
        nested.groupBy("id").count().filter("count > 1 AND id IS NOT NULL")
    )
    if duplicate_ids.isEmpty():
        return docs
    deduplicated = (
        nested.join(duplicate_ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.max_by("row", F.struct("text")).alias("row"))
    )
    return unnest_columns(nested.join(duplicate_ids, "id", "left_anti")).union(
        unnest_columns(deduplicated)
    )


def _shingle_texts(
    texts: DataFrame, key: str, similarity: JaccardThreshold, fraction: float = 1.0
) -> DataFrame:
    """Return each set's full ``size`` and its ``shingles`` in the lowest ``fraction`` of hashes."""
    compute_shingles = partial(
        _compute_shingle_sets, similarity.shingle_words, int(fraction * 2**_HASH_BITS)
    )
    sets = apply_in_chunks(
        compute_shingles, F.col("text"), "struct<size: long, shingles: array<long>>"
    )
    return texts.select(key, sets.alias("set")).select(key, "set.*")


def _compute_shingle_sets(width: int, below: int, texts: pa.Array) -> pa.Array:
    word_hashes, word_offsets = batches.hash_words(texts, _LOWERCASE_TABLE)
    n_words = np.diff(word_offsets)
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    offsets = batches.lengths_to_offsets(n_windows)
    starts = np.arange(offsets[-1]) + np.repeat(
        word_offsets[:-1] - offsets[:-1], n_windows
    )
    remaining_words = np.repeat(word_offsets[1:], n_windows) - starts
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes.take(starts + step, mode="clip") * (
            step < remaining_words
        )
    hashes = (batches.mix64(hashes) >> (64 - _HASH_BITS)).view(np.int64)
    shingles, offsets = batches.sort_and_deduplicate_lists(hashes, offsets)
    sampled = batches.to_list_array(
        *batches.filter_list_items(shingles, offsets, shingles < below)
    )
    return pa.StructArray.from_arrays([np.diff(offsets), sampled], ["size", "shingles"])


def _find_isolated_texts(texts: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return the ``content`` key and ``size`` of texts with too many unshared shingles to match.

    Shingles are counted across all documents on a sample of the hash range, at twice the fraction
    the threshold allows to differ. Texts that the sample doesn't prove isolated go on to the join.
    """
    sample_fraction = min(1.0, max(0.02, 2 * (100 - similarity.percent) / 100))
    return (
        _shingle_texts(texts, "content", similarity, sample_fraction)
        .select("content", "size", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("content").alias("lowest"),
            *(F.max(c).alias(c) for c in ("content", "size")),
        )
        .filter("lowest = content")
        .groupBy("content")
        .agg(F.count("*").alias("n_own"), F.max("size").alias("size"))
        .filter(
            F.col("size") - F.col("n_own") < similarity.least_overlap(F.col("size"))
        )
        .select("content", "size")
    )


def _order_globally(sets: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return each set's shared shingles as sorted ``tokens``, dropping sets with too few to match.

    A token packs the shingle's log frequency into the bits above its hash, so rare ones sort first.
    """
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(F.count("*").alias("n_rows"))
    shared_shingles = store(shingle_counts.filter("n_rows > 1"))
    token = F.shiftleft(F.ceil(3 * F.log2("n_rows")), _HASH_BITS) + F.col("shingle")
    digest = F.array(*(F.xxhash64(F.lit(seed), "size", "tokens") for seed in range(2)))
    return (
        skew_join(postings, shared_shingles, shared_shingles, spread_by="doc_id")
        .select("doc_id", "size", token.alias("token"))
        # Each task holds few tokens per document, so map-side aggregation would not help.
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .filter(F.size("tokens") >= similarity.least_overlap(F.col("size")))
        .withColumn("twins", digest.cast("string"))
    )


def _merge_identical_sets(
    ordered: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Merge sets with the same size and tokens, and compute the ``prefix`` a match must overlap."""
    prefix_length = F.size("tokens") - similarity.least_overlap(F.col("size")) + 1
    return ordered.groupBy("twins", "size", F.size("tokens").alias("n_tokens")).agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("n_rows"),
        F.sum("n_copies").alias("n_docs"),
        F.first(F.slice("tokens", 1, prefix_length.cast("int"))).alias("prefix"),
    )


def _group_by_prefix(merged_sets: DataFrame) -> DataFrame:
    """Return one row per set and group, with the set's prefix tokens in that group as ``leads``.

    A token's group key (``anchor``) is the smallest id whose prefix contains it. Near duplicates
    share an anchor for most tokens, so a set belongs to a few groups rather than one per token.
    """
    postings = merged_sets.select(
        "doc_id", "n_docs", "n_tokens", F.explode("prefix").alias("token")
    )
    anchors = store(
        postings.groupBy("token")
        .agg(F.min("doc_id").alias("anchor"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return (
        skew_join(
            postings, anchors, anchors.select("token", "n_rows"), spread_by="doc_id"
        )
        .groupBy("anchor", "doc_id", "n_docs", "n_tokens")
        .agg(F.collect_list("token").alias("leads"))
    )


def _aggregate_weights(members: DataFrame, *key: str) -> DataFrame:
    return members.groupBy(*key).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.greatest("n_tokens", F.lit(_MIN_TOKENS_PER_SET))).alias("weight"),
    )


def _count_blocks(members: DataFrame, block_tokens: int) -> DataFrame:
    """Compute how many ``blocks`` each group needs to fit in memory and balance the comparisons."""
    groups = _aggregate_weights(members, "anchor")
    work_fraction = (
        F.pow("n_rows", 2) / groups.select(F.sum(F.pow("n_rows", 2))).scalar()
    )
    block_pairs = (
        work_fraction * SALTS_PER_PARTITION * shuffle_partitions(members.sparkSession)
    )
    blocks_for_parallelism = F.least(
        F.sqrt(2 * block_pairs), F.col("n_rows") / _MIN_SETS
    )
    n_blocks = F.ceil(
        F.greatest(F.col("weight") / block_tokens, blocks_for_parallelism)
    )
    return groups.select("anchor", "n_rows", n_blocks.alias("blocks"))


def _join_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    group_sizes = groups.select("anchor", "n_rows")
    return skew_join(members, groups.drop("n_rows"), group_sizes, spread_by="doc_id")


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.hash("doc_id"), n_blocks)


def _find_all_links(
    members: DataFrame, groups: DataFrame, match: Callable
) -> DataFrame:
    """Compare all pairs of blocks within each group."""
    return match(
        _join_groups(members, groups), _hash_to_block(F.col("blocks")), F.col("blocks")
    )


def _find_spanning_links(
    members: DataFrame, groups: DataFrame, match: Callable
) -> DataFrame:
    """Find enough links to produce the same components as ``_find_all_links``.

    In a large group, the first pass compares each block with the first block only. That connects
    most near duplicates, as each needs just one link into that block.
    """
    n_blocks = F.col("blocks")
    block = _hash_to_block(n_blocks)
    is_large = n_blocks > _SMALL_GROUP_BLOCKS
    n_compared = F.when(is_large & (block > 0), 1).otherwise(n_blocks)
    first_pass_links = match(_join_groups(members, groups), block, n_compared)
    if groups.filter(is_large).isEmpty():
        return first_pass_links
    components = connected_components(first_pass_links.drop("n_links")).toDF(
        "doc_id", "linked_to"
    )
    large_group_members = store(
        _join_groups(members, groups.filter(is_large))
        .join(components, "doc_id", "left")
        .withColumn("linked_to", F.coalesce("linked_to", "doc_id"))
    )
    second_pass_links = _find_non_core_links(large_group_members, match)
    return second_pass_links.unionByName(components.withColumn("n_links", F.lit(1)))


def _find_non_core_links(members: DataFrame, match: Callable) -> DataFrame:
    """Find all links except those within a group's core, its largest known component by weight.

    Non-core sets go in the group's first ``n_open`` blocks, which are compared with every block.
    """
    component_weights = _aggregate_weights(members, "anchor", "blocks", "linked_to")
    non_core_fraction = (F.sum("weight") - F.max("weight")) / F.sum("weight")
    cores = store(
        component_weights.groupBy("anchor")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max(F.struct("weight", "linked_to"))["linked_to"].alias("core"),
            F.ceil(F.max("blocks") * non_core_fraction).alias("n_open"),
        )
        .filter("n_open > 0")
    )
    in_core = F.col("linked_to") == F.col("core")
    n_blocks = F.col("blocks")
    n_non_core_blocks = F.col("n_open")
    return match(
        _join_groups(members, cores),
        F.when(in_core, n_non_core_blocks + _hash_to_block(n_blocks)).otherwise(
            _hash_to_block(n_non_core_blocks)
        ),
        F.when(in_core, n_non_core_blocks).otherwise(n_non_core_blocks + n_blocks),
    )


def _match_blocks(
    ordered: DataFrame,
    similarity: JaccardThreshold,
    members: DataFrame,
    block: Column,
    n_met: Column,
) -> DataFrame:
    """Compare each ``block`` with its group's first ``n_met`` blocks; pairing must be symmetric.

    Each task processes a pair of blocks and returns ``doc_id``, ``n_links`` and ``linked_to``.
    """
    replicated_sets = (
        members.withColumns({"block": block, "n_met": n_met})
        .select("anchor", "doc_id", "n_docs", "leads", "block", "n_met")
        .join(ordered.select("doc_id", "size", "tokens"), "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1)))
        .withColumns(
            {
                "stored": F.least("block", "other"),
                "probing": F.greatest("block", "other"),
            }
        )
        .drop("n_met", "other")
    )
    return replicated_sets.groupBy("anchor", "stored", "probing").applyInArrow(
        lambda sets: _match_sets(sets, similarity.percent),
        "doc_id long, n_links long, linked_to long",
    )


def _match_sets(sets: pa.Table, percent: int) -> pa.Table:
    ids, sizes, n_docs, block, build_block, probe_block = (
        sets[name].to_numpy()
        for name in ("doc_id", "size", "n_docs", "block", "stored", "probing")
    )
    tokens, offsets = batches.flatten_lists(sets["tokens"].combine_chunks())
    vocabulary, ranks = np.unique(tokens, return_inverse=True)
    is_group_token = np.zeros(len(vocabulary), bool)
    is_group_token[
        np.searchsorted(vocabulary, sets["leads"].combine_chunks().flatten().to_numpy())
    ] = True
    ranked_sets = np.split(ranks, offsets[1:-1])
    tree = PrefixTree(
        ranked_sets, sizes, np.flatnonzero(block == build_block), is_group_token
    )

    n_links = np.zeros(len(ids), np.int64)
    component_ids = ids.copy()
    for index, matches in tree.matches(np.flatnonzero(block == probe_block), percent):
        if build_block[0] == probe_block[0]:
            matches = matches[matches < index]
        n_links[index] += n_docs[matches].sum()
        n_links[matches] += n_docs[index]
        if (component_ids[matches] != component_ids[index]).any():
            ids_to_merge = np.append(component_ids[matches], component_ids[index])
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    return pa.table(
        {"doc_id": ids, "n_links": n_links, "linked_to": component_ids}
    ).filter(n_links > 0)


def _resolve_merged_set_links(
    merged_sets: DataFrame, links: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return the ``component`` of each merged set that has external or internal links.

    ``n_outward`` counts the documents in the other sets it links to, and ``n_alike`` counts its own
    documents if they all link to each other. Each is null when there are no such links.
    """
    external_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_outward"))
    components = connected_components(links.select("doc_id", "linked_to"))
    union_size = 2 * F.col("size") - F.col("n_tokens")
    members_match = (
        100 * F.col("n_tokens").cast("long") >= similarity.percent * union_size
    )
    return (
        merged_sets.join(external_counts, "doc_id", "left")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .filter(members_match | F.col("n_outward").isNotNull())
        .select(
            "twins",
            "n_outward",
            F.when(members_match, F.col("n_docs")).alias("n_alike"),
            F.coalesce("component", "doc_id").alias("component"),
        )
    )
