"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import string
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import jaccard_join
from shelfcast.llm.components import find_component_roots
from shelfcast.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_similar_documents,
)
from shelfcast.llm.shingles import ShingleSets, Signatures
from tests.comparison import assert_rows
from tests.llm.corpora import (
    assert_clashing_columns_survive,
    apply_random_edits,
    edge_case_documents,
    random_words,
    with_clashing_columns,
    split_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SMALL_BLOCKS = JaccardJoin(frequent_shingles=30, block_sets=8)


def brute_force_components(rows, join):
    """Return (doc ID, shingle count, component root ID, link count, is root) for each row by comparing all pairs."""
    texts = [split_words((text or "").translate(LOWER_CASE)) for _, text in rows]
    size = join.shingle_words
    sets = [
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        - {()}
        for words in texts
    ]
    components = [{row} for row in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= join.percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            n_links[a], n_links[b], merged = (
                n_links[a] + 1,
                n_links[b] + 1,
                components[a] | components[b],
            )
            for row in merged:
                components[row] = merged
    roots = [
        min(component, key=lambda row: (rows[row][0] is None, rows[row][0], row))
        for component in components
    ]
    return [
        (rows[i][0], len(sets[i]), rows[root][0], n_links[i], i == root)
        for i, root in enumerate(roots)
    ]


def corpus():
    rng = Random(1)
    heading = random_words(1, 30)
    base = random_words(2, 104)
    texts = [apply_random_edits(random_words(3, 120), n % 5, rng) for n in range(70)]
    texts += [heading + random_words(100 + n, n) for n in range(40)]
    # The base text has 100 shingles and its prefixes share 80, 79 and 64, so only some pairs link directly.
    texts += [base, base[:84], base[:83], base[:68]]
    texts += [random_words(4, 300)[start : start + 100] for start in range(0, 200, 8)]
    texts += [["É", "b"], ["é", "b"], ["É", "B"], ["a"] * 4, ["a"] * 5, ["a"] * 9]
    doc_ids = rng.sample(range(1000), len(texts))
    return [
        (doc_id, " ".join(words)) for doc_id, words in zip(doc_ids, texts, strict=True)
    ] + edge_case_documents()


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), SMALL_BLOCKS, JaccardJoin(2, 55, 0, block_shingles=999)],
    ids=str,
)
def test_components_and_link_counts_match_brute_force(documents, join):
    expected = [row[:4] for row in brute_force_components(corpus(), join)]
    assert_rows(
        find_similar_documents(with_clashing_columns(documents(corpus())), join),
        expected,
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(), SMALL_BLOCKS, JaccardJoin(block_sets=1)], ids=str
)
def test_keeps_first_document_of_each_component(documents, join):
    deduped_df = drop_near_duplicates(with_clashing_columns(documents(corpus())), join)
    is_root = [row[4] for row in brute_force_components(corpus(), join)]
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [row for row, keep in zip(corpus(), is_root, strict=True) if keep],
    )
    assert_clashing_columns_survive(deduped_df)


def test_deduplicates_large_cluster_without_comparing_all_pairs(documents):
    rows = [
        (doc_id, " ".join([*random_words(1, 80), f"own{doc_id}"]))
        for doc_id in range(600)
    ]
    original_links = jaccard_join._links
    tile_row_counts = []

    def links_spy(tiles, *args, **kwargs):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args, **kwargs)

    with patch.object(jaccard_join, "_links", links_spy):
        deduped_df = drop_near_duplicates(documents(rows), JaccardJoin(block_sets=8))
    assert_rows(deduped_df, rows[:1])
    assert len(rows) <= sum(tile_row_counts) < 4 * len(rows)


def test_empty_input_returns_no_rows(documents):
    assert find_similar_documents(documents([])).collect() == []


def test_signatures_bound_overlap_and_prune_disjoint_sets():
    words = random_words(1, 3000)
    texts = [words[start : start + 450 + start % 140] for start in range(0, 1500, 20)]
    sets = ShingleSets.of(pa.array(map(" ".join, texts)), 1)
    bounds = Signatures(sets.signatures().to_pylist(), sets.sizes).overlap_bounds(
        0, np.arange(len(texts))
    )
    exact_overlaps = np.array([len(set(texts[0]) & set(text)) for text in texts])
    assert (bounds >= exact_overlaps).all()
    assert bounds[exact_overlaps == 0].max() < 350


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="from 1 to 100"):
        JaccardJoin(percent=0)


def test_finds_component_roots_in_path_and_star_graphs(frame):
    path = Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 150), 199]
    ]
    assert_rows(find_component_roots(frame(edges, "a int, b int")), expected)
