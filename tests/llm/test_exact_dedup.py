"""Tests for exact deduplication. All texts are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from galebook.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
    exact_copy_report,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_copy_report(spark, sample_dir), EXACT_DUPLICATES_SQL, sample_dir
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(documents):
    rows = [(1, "ab"), (3, "a\tb"), (2, "a b"), (4, "a\u00a0b"), (5, "AB")]
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert_same_rows(
        find_exact_duplicates(documents(rows)).select(*RESULT_COLUMNS), expected
    )


def test_hash_collisions_do_not_merge_distinct_texts(documents):
    rows = [(1, "ab"), (2, "cd"), (3, "a b"), (4, "ef")]
    result_df = find_exact_duplicates(documents(rows), content_hash=F.length).select(
        *RESULT_COLUMNS
    )
    assert_same_rows(
        result_df, [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 4, 1, True)]
    )


def test_duplicate_group_spanning_many_shards_keeps_one_row(documents):
    result_df = find_exact_duplicates(
        documents([(doc_id, "same") for doc_id in range(1000)])
    )
    assert_same_rows(
        result_df.groupBy(*RESULT_COLUMNS[1:]).count(),
        [(0, 1000, True, 1), (0, 1000, False, 999)],
    )


def test_edge_case_rows(documents):
    blank_rows = [
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (None, 3, 4, False),
    ]
    duplicate_rows = [
        (5, 5, 2, True),
        (5, 5, 2, False),
        (6, 6, 2, True),
        (None, 6, 2, False),
    ]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (4, 6, -8, 9, 10)]
    assert_same_rows(
        find_exact_duplicates(documents(EDGE_CASE_ROWS)).select(*RESULT_COLUMNS),
        blank_rows + duplicate_rows + unique_rows,
    )


def test_drop_exact_duplicates_preserves_full_rows(documents, any_join):
    expected_rows = [EDGE_CASE_ROWS[index] for index in (2, 3, 4, 6, 7, 10, 11, 12)]
    tagged_df = documents(EDGE_CASE_ROWS).withColumn(
        "meta.tags", F.create_map(F.lit("a"), F.lit(1))
    )
    assert_same_rows(
        drop_exact_duplicates(tagged_df),
        [(*row, [("a", 1)]) for row in documents(expected_rows).collect()],
    )


def test_empty_input(documents):
    assert (
        find_exact_duplicates(documents([])).count()
        == drop_exact_duplicates(documents([])).count()
        == 0
    )
