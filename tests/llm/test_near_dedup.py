"""Tests for the Jaccard similarity join against a brute-force all-pairs reference. All texts are synthetic."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galebook.llm import voronoi
from galebook.llm.corpus import read_documents
from galebook.llm.metric_join import join_regions
from galebook.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    near_copy_report,
    find_similar_pairs,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    replace_random_words,
    nulls_last_key,
    random_text,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "group_size")


def is_similar(a: set, b: set, similarity: Fraction) -> bool:
    return (
        bool(a)
        and min(len(a), len(b)) >= similarity * max(len(a), len(b))
        and len(a & b) >= similarity * len(a | b)
    )


def label_components(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def all_links(sets: list[set], similarity: Fraction) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b], similarity)
    ]


def brute_force_near_dedup(rows, words: int, similarity: str) -> list[tuple]:
    rows = sorted(rows, key=lambda row: nulls_last_key(row[0]))
    sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        sets.append(
            {
                tuple(tokens[i : i + words])
                for i in range(max(len(tokens) - words + 1, bool(tokens)))
            }
        )
    labels = label_components(len(rows), all_links(sets, Fraction(similarity)))
    sizes = Counter(labels)
    return [
        (row[0], len(shingles), rows[label][0], sizes[label])
        for row, shingles, label in zip(rows, sets, labels)
    ]


def make_region(sets: list[set], is_resident: list[bool]) -> voronoi.Region:
    nodes = np.arange(len(sets))
    return voronoi.Region(
        nodes,
        [np.array(sorted(shingles), np.uint64) for shingles in sets],
        np.array(is_resident),
        nodes,
    )


def make_sliding_sets(seed: int, count: int) -> list[set]:
    """Generate overlapping integer ranges as sets, giving a wide spread of distances to pivots."""
    rng = random.Random(seed)
    return [
        set(range(start, start + rng.randint(18, 24)))
        for start in rng.choices(range(2 * count), k=count)
    ]


@settings(max_examples=60)
@given(
    st.integers(0, 10_000),
    st.integers(2, 70),
    st.sampled_from(["0.5", "0.8", "0.9", "1"]),
)
def test_voronoi_join_finds_all_edges_of_resident_nodes(seed, count, similarity):
    sets = make_sliding_sets(seed, count)
    threshold = Fraction(similarity)
    is_resident = [(seed + index) % 4 > 0 for index in range(count)]
    expected_edges = [
        (a, b)
        for a, b in all_links(sets, threshold)
        if is_resident[a] or is_resident[b]
    ]

    def find_edges(every_link):
        edges = voronoi.join_region(
            make_region(sets, is_resident), voronoi.LinkRule(threshold, every_link)
        )
        return {tuple(sorted(edge)) for edge in edges.tolist()}

    assert find_edges(every_link=True) == set(expected_edges)
    assert label_components(count, find_edges(every_link=False)) == label_components(
        count, expected_edges
    )


def test_single_split_resolves_large_near_duplicate_cluster():
    sets = [{*range(100), 1000 + index} for index in range(500)]
    split = voronoi.split_region(
        make_region(sets, [True] * 500), np.arange(8), voronoi.LinkRule(Fraction("0.8"))
    )
    assert len(split.links) == 499 and all(cell.is_settled() for cell in split.cells)


@pytest.mark.parametrize(
    ("similarity", "every_link"), [("0.8", False), ("0.6", False), ("0.8", True)]
)
def test_multi_tile_region_is_split_recursively(make, similarity, every_link):
    sets = make_sliding_sets(1, 200)
    threshold = Fraction(similarity)
    members_df = make(
        "region long, node long, resident boolean, size long",
        [(0, n, True, 20) for n in range(200)],
    )
    shingles_df = make(
        "node long, shingles binary",
        enumerate(shingles.tobytes() for shingles in make_region(sets, []).sets),
    )
    edges = join_regions(
        members_df,
        shingles_df,
        voronoi.LinkRule(threshold, every_link),
        shingles_per_tile=30_000,
    ).collect()
    assert label_components(200, edges) == label_components(
        200, all_links(sets, threshold)
    )
    if every_link:
        assert {tuple(sorted(edge)) for edge in edges} == set(
            all_links(sets, threshold)
        )


def test_threshold_is_exact_and_grouping_is_transitive(documents):
    def make_text(start, stop):
        return " ".join(f"w{index}" for index in range(start, stop))

    rows = [
        (1, make_text(0, 17)),
        (2, make_text(0, 20).upper()),
        (3, make_text(0, 23)),
        (4, make_text(100, 116)),
        (5, make_text(100, 119)),
    ]
    groups_df = find_near_duplicates(documents(rows), words=1, similarity=0.85).select(
        *RESULT_COLUMNS
    )
    assert_same_rows(
        groups_df,
        [(1, 17, 1, 3), (2, 20, 1, 3), (3, 23, 1, 3), (4, 16, 4, 1), (5, 19, 5, 1)],
    )
    pairs_df = find_similar_pairs(
        documents([*rows, (0, make_text(0, 23)), (6, None)]), words=1, similarity=0.85
    )
    assert_same_rows(pairs_df, [(0, 3, True), (1, 2, False), (0, 2, False)])


@pytest.mark.parametrize(
    ("words", "similarity", "shingles_per_tile"),
    [(4, "0.85", 500_000), (5, "0.8", 25_000)],
)
def test_finds_near_duplicate_clusters_across_blocks(
    documents, words, similarity, shingles_per_tile
):
    rng = random.Random(words)
    boilerplate = random_text(1, 25)
    texts = [
        replace_random_words(
            random_text(2, 120), seed, rng.choice([0, 1, 1, 2, 2, 3, 5])
        )
        for seed in range(90)
    ]
    texts += [random_text(3, 150)[: rng.randrange(300, 800)] for _ in range(40)]
    texts += [
        f"{boilerplate} {random_text(seed, rng.randrange(12))}"
        for seed in range(10, 60)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    size_options = {"shingles_per_tile": shingles_per_tile, "block_bytes": 8000}
    groups_df = find_near_duplicates(
        documents(rows), words=words, similarity=float(similarity), **size_options
    )
    assert_same_rows(
        groups_df.select(*RESULT_COLUMNS),
        brute_force_near_dedup(rows, words, similarity),
    )


def test_edge_case_rows(documents):
    assert_same_rows(
        find_near_duplicates(documents(EDGE_CASE_ROWS)).select(*RESULT_COLUMNS),
        brute_force_near_dedup(EDGE_CASE_ROWS, 5, "0.8"),
    )
    assert_same_rows(
        find_similar_pairs(documents(EDGE_CASE_ROWS)),
        [(5, 5, True), (6, None, True), (9, 10, False)],
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(documents, any_join):
    expected_rows = [
        row for index, row in enumerate(EDGE_CASE_ROWS) if index not in (5, 8, 12)
    ]
    assert_same_rows(
        drop_near_duplicates(documents(EDGE_CASE_ROWS)), documents(expected_rows)
    )


def test_empty_input(documents):
    assert drop_near_duplicates(documents([])).count() == 0


def test_report_matches_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert_same_rows(
        near_copy_report(spark, sample_dir).select(*RESULT_COLUMNS),
        brute_force_near_dedup(rows, 4, "0.85"),
    )
