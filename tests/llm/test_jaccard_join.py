import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronscope.llm import jaccard_join
from patronscope.llm.components import connected_components
from patronscope.llm.jaccard_join import (
    BLOCK_TOKENS,
    JaccardThreshold,
    drop_near_duplicates,
    group_near_duplicates,
    link_near_duplicates,
)
from patronscope.llm.prefix_tree import PrefixTree
from tests.llm import made_up
from tests.support import rows, table


def connected_component_labels(adjacency: dict[int, set[int]]) -> dict[int, int]:
    labels = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def brute_force_jaccard_clusters(
    texts: list[str], similarity: JaccardThreshold
) -> list[tuple]:
    shingle_size = similarity.shingle_words
    percent = similarity.percent
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(str.split, texts)
    ]
    adjacency = {
        i: {
            j
            for j, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= percent * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    }
    labels = connected_component_labels(adjacency)
    return [
        (i, len(shingles), labels[i], len(adjacency[i] - {i}))
        for i, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts by making small edits to earlier ones, covering the full range of similarities."""
    rng = random.Random(seed)
    texts = [
        made_up.random_text(n, seed + n, "ab").split()
        for n in (0, 1, 2, 6, 15, 40, 90, 200)
    ]
    for i in range(400):
        words = list(rng.choice(texts))
        position = rng.randint(0, len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["ab"], [f"own{i}"]]
        )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("similarity", "block_tokens"),
    [
        (JaccardThreshold(), BLOCK_TOKENS),
        (JaccardThreshold(3, 90), 2000),
        (JaccardThreshold(1, 50), 10_000),
    ],
)
def test_join_matches_brute_force(spark, similarity, block_tokens):
    texts = make_near_duplicate_texts(similarity.percent)
    linked = link_near_duplicates(
        made_up.make_documents_df(spark, texts), similarity, block_tokens=block_tokens
    )
    assert rows(linked) == brute_force_jaccard_clusters(texts, similarity)


@pytest.fixture
def sets_sent(monkeypatch):
    """Record the number of sets sent to the prefix trees in each pass of the join."""
    counts = []
    match_blocks = jaccard_join._match_blocks

    def spy_match_blocks(ordered, similarity, members, block, n_blocks):
        counts.append(members.agg(F.sum(n_blocks)).first()[0] or 0)
        return match_blocks(ordered, similarity, members, block, n_blocks)

    monkeypatch.setattr(jaccard_join, "_match_blocks", spy_match_blocks)
    return counts


def test_two_pass_grouping_matches_brute_force_components(spark, sets_sent):
    similarity = JaccardThreshold(3, 90)
    texts = make_near_duplicate_texts(90)
    grouped = group_near_duplicates(
        made_up.make_documents_df(spark, texts), similarity, block_tokens=1000
    )
    assert rows(grouped) == [
        row[:3] for row in brute_force_jaccard_clusters(texts, similarity)
    ]
    assert len(sets_sent) == 2 and all(sets_sent)


def test_grouping_large_near_duplicate_cluster_scales_linearly(spark, sets_sent):
    rng = random.Random(1)
    words = made_up.random_text(200, 1).split()
    deletions = [rng.sample(range(200), 2) for _ in range(4000)]
    texts = [
        " ".join(w for n, w in enumerate(words) if n not in deleted)
        for deleted in deletions
    ]
    grouped = group_near_duplicates(
        made_up.make_documents_df(spark, texts), block_tokens=25_000
    )
    assert rows(grouped.groupBy("component_id").count()) == [(0, 4000)]
    assert sum(sets_sent) < 20 * len(texts)


def test_large_duplicate_and_template_groups_avoid_pair_explosion(spark):
    template = made_up.random_text(30, 1)
    text_expr = f"if(id % 2 = 0, 'the very same', concat('{template} number', id))"
    linked = link_near_duplicates(
        spark.range(60_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    groups = linked.groupBy("component_id", "n_links").count()
    assert rows(groups) == [(0, 29_999, 30_000), (1, 29_999, 30_000)]


def test_exact_duplicates_are_joined_once_and_only_with_a_near_duplicate(
    spark, monkeypatch
):
    join_input_ids = []
    order_globally = jaccard_join._order_globally

    def spy_order_globally(sets, similarity):
        join_input_ids.extend(rows(sets, "doc_id"))
        return order_globally(sets, similarity)

    monkeypatch.setattr(jaccard_join, "_order_globally", spy_order_globally)
    unrelated_text = made_up.random_text(300, 1)
    base_text = made_up.random_text(300, 2)
    texts = [unrelated_text, base_text, f"{base_text} more"] * 20
    linked = link_near_duplicates(made_up.make_documents_df(spark, texts))
    assert rows(linked) == brute_force_jaccard_clusters(texts, JaccardThreshold())
    assert join_input_ids == [(1,), (2,)]


def test_content_key_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_content_key", lambda: F.length("text") % 3)
    texts = [
        made_up.random_text(50 + 10 * n, n) + suffix
        for n in range(6)
        for suffix in ("", "", " more")
    ]
    texts += [made_up.random_text(400, n) for n in range(10, 20)]
    linked = link_near_duplicates(made_up.make_documents_df(spark, texts))
    assert rows(linked) == brute_force_jaccard_clusters(texts, JaccardThreshold())


def test_drop_near_duplicates_handles_duplicate_ids_null_ids_and_conflicting_columns(
    spark,
):
    edge_cases = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, "a b"),
        (3, "z"),
        (None, "a b"),
        (4, None),
    ]
    docs = table(spark, "doc_id long, text string", *edge_cases, (5, ""))
    deduplicated = drop_near_duplicates(made_up.with_conflicting_columns(docs))
    assert rows(deduplicated, "doc_id", "text") == [
        (None, "a b"),
        (1, "a b"),
        (3, "z"),
        (4, None),
        (5, ""),
    ]
    made_up.assert_conflicting_columns_preserved(deduplicated.collect())


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sets(st.integers(0, 9)),
    st.integers(1, 100),
)
def test_prefix_tree_finds_similar_pairs_with_allowed_first_shared_token(
    sets, allowed_tokens, percent
):
    sizes = np.array([len(tokens) + n_omitted for tokens, n_omitted in sets])
    indices = np.arange(len(sets))
    sorted_sets = [np.array(sorted(tokens)) for tokens, _ in sets]
    tree = PrefixTree(
        sorted_sets, sizes, indices, np.isin(np.arange(10), list(allowed_tokens))
    )
    actual = [
        (i, j)
        for i, matches in tree.matches(indices, percent)
        for j in matches.tolist()
    ]
    assert sorted(actual) == [
        (i, j)
        for i, (a, _) in enumerate(sets)
        for j, (b, _) in enumerate(sets)
        if 100 * len(a & b) >= percent * (sizes[i] + sizes[j] - len(a & b))
        and min(a & b) in allowed_tokens
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(12)] + [(2000, 1000 + n) for n in range(500)]
    edges += [tuple(rng.sample(range(100, 160), 2)) for _ in range(50)]
    adjacency = {node: set() for edge in edges for node in edge}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    actual = connected_components(table(spark, "a long, b long", *edges))
    assert dict(rows(actual)) == connected_component_labels(adjacency)
