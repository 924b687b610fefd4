import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from shelfmeter.llm import tables
from shelfmeter.llm.arrays import lengths_to_offsets
from shelfmeter.llm.jaccard import forest
from shelfmeter.llm.jaccard.components import find_component_roots
from shelfmeter.llm.jaccard.join import drop_near_duplicates, jaccard_join
from shelfmeter.llm.jaccard.signature_tree import (
    NodeSignatures,
    SignatureTree,
    token_bitmaps,
)
from shelfmeter.llm.jaccard.similarity import Similarity
from tests.llm.brute_force import find_similarity_components
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_texts_df,
    random_words,
)
from tests.support import make_df, collect_sorted_rows

SCHEMA = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return near-duplicate clusters, chains, templated texts and borderline pairs, with duplicate and null ids."""
    rng = random.Random(1)
    word_lists = [random_words(rng, rng.randint(1, 90)) for _ in range(60)]
    for n_words, cluster_size, max_edits in [
        (200, 90, 6),
        (60, 30, 2),
        (12, 12, 1),
        (30_000, 2, 300),
    ]:
        original = random_words(rng, n_words)
        word_lists += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    chain = random_words(rng, 500)
    template = random_words(rng, 100)
    borderline = random_words(rng, 104)
    word_lists += [chain[start : start + 100] for start in range(0, 400, 10)]
    word_lists += [template + random_words(rng, rng.randint(9, 40)) for _ in range(70)]
    word_lists += [borderline, borderline[:84], borderline[21:]]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-500, 2**40), len(texts)), texts))
    return (
        rows
        + rows[55:65]
        + [
            (None, texts[70]),
            (None, "only here"),
            (None, "only here"),
            (rows[0][0], texts[71]),
        ]
    )


@pytest.mark.parametrize("tree_shingles", [1500, 1 << 16])
def test_components_and_link_counts_match_brute_force(spark, corpus, tree_shingles):
    actual = jaccard_join(make_df(spark, SCHEMA, corpus), tree_shingles=tree_shingles)
    assert actual.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert Counter(collect_sorted_rows(actual)) == Counter(
        find_similarity_components(corpus)
    )


@pytest.mark.parametrize("width, threshold", [(5, Fraction(4, 5)), (2, Fraction(2, 3))])
def test_components_match_brute_force_without_link_counting(
    spark, corpus, width, threshold
):
    docs = make_df(spark, SCHEMA, corpus)
    similarity = Similarity(width, float(threshold))
    actual = jaccard_join(docs, similarity, count_links=False, tree_shingles=1500)
    assert Counter(collect_sorted_rows(actual)) == Counter(
        row[:3] for row in find_similarity_components(corpus, width, threshold)
    )


def test_keeps_one_row_per_component_with_broadcast_disabled(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_BYTE_LIMIT", -1)
    rows = corpus[:-1]
    actual = collect_sorted_rows(
        drop_near_duplicates(make_df(spark, SCHEMA, rows), tree_shingles=1500)
    )
    labeled_rows = list(zip(rows, find_similarity_components(rows)))
    empty_docs = [row for row, (_, size, _, _) in labeled_rows if size == 0]
    representatives = {
        row
        for row, (doc_id, size, component, _) in labeled_rows
        if size and doc_id == component
    }
    assert Counter(actual) == Counter([*empty_docs, *representatives])


def test_replication_per_document_is_bounded_for_large_clusters_and_templates(
    spark, monkeypatch
):
    rng, assignment_counts = random.Random(2), []

    def store_spy(df, **kwargs):
        table = tables.store(df, **kwargs)
        assignment_counts.append(table.count if "visits" in df.columns else 0)
        return table

    monkeypatch.setattr(forest, "store", store_spy)
    original = random_words(rng, 150)
    template = random_words(rng, 104)
    cluster = [
        apply_random_edits(rng, original, 1) + random_words(rng, 1) for _ in range(3000)
    ]
    unrelated = [template + random_words(rng, 18) for _ in range(3000)]
    actual = jaccard_join(
        make_texts_df(spark, map(" ".join, cluster + unrelated)),
        count_links=False,
        tree_shingles=8000,
    )
    assert collect_sorted_rows(actual, "doc_id", "component_id") == [
        (n, 0 if n < 3000 else n) for n in range(6000)
    ]
    assert sum(assignment_counts) < 3 * len(cluster)


def make_tree_inputs(sets: list[set]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(tokens) for tokens in sets])
    return (
        token_bitmaps(
            np.array([token for tokens in sets for token in tokens]),
            lengths_to_offsets(sizes),
        ),
        sizes,
    )


@pytest.mark.parametrize("residents", [1, 4, 17, 70])
def test_dual_tree_traversal_finds_each_link_once(residents):
    rng = random.Random(residents)
    threshold = Fraction(3, 5)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(75)]
    tree, probe_tree = (
        SignatureTree(*make_tree_inputs(sets), ids)
        for ids in np.split(np.arange(75), [residents])
    )
    for other, pairs in [
        (tree, combinations(range(residents), 2)),
        (probe_tree, product(range(residents), range(residents, 75))),
    ]:
        actual = [
            tuple(sorted(pair))
            for left, right in tree.links(other, threshold)
            for pair in zip(left, right)
        ]
        assert sorted(actual) == [
            (a, b)
            for a, b in pairs
            if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        ]


@pytest.mark.parametrize(
    "other", [set(range(1000, 1050)), set(range(200))], ids=["by bitmaps", "by sizes"]
)
def test_dissimilar_trees_are_pruned_at_root(other, monkeypatch):
    comparison_counts = []
    may_link = NodeSignatures.may_link

    def may_link_spy(nodes, other_nodes, threshold):
        comparison_counts.append(len(nodes.bitmaps))
        return may_link(nodes, other_nodes, threshold)

    monkeypatch.setattr(NodeSignatures, "may_link", may_link_spy)
    inputs = make_tree_inputs([set(range(50))] * 100 + [other] * 100)
    left_tree, right_tree = (
        SignatureTree(*inputs, ids) for ids in np.split(np.arange(200), 2)
    )
    assert list(
        left_tree.links(right_tree, Fraction(4, 5))
    ) == [] and comparison_counts == [1]


def test_finds_components_spanning_multiple_tasks(spark):
    rng = random.Random(3)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(400)]
    path = nodes[:300]
    star = sorted(nodes[300:380])
    clique = nodes[380:]
    edges = [
        *pairwise(path),
        *((star[-1], leaf) for leaf in star[:-1]),
        *combinations(clique, 2),
    ]
    edges_df = make_df(
        spark, "node bigint, parent bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(group))
        for group in (path, star, clique)
        for node in group
        if node != min(group)
    ]
    assert collect_sorted_rows(
        find_component_roots(edges_df, len(edges), links_per_task=100)
    ) == sorted(expected)


@pytest.mark.parametrize("width, threshold", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_similarity_parameters(width, threshold):
    with pytest.raises(ValueError):
        Similarity(width, threshold)
