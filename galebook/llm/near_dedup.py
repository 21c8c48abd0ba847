"""Near-duplicate detection using an exact metric-space Jaccard similarity join on word shingles.

Pivots partition the shingle sets into Voronoi regions, which are joined recursively (see ``voronoi``).
However, a pivot can only separate sets that overlap with it, and almost all document pairs are at
distance 1. The recursion therefore starts from regions of sets that share a rare shingle, rather than
from the whole corpus.

This prefix filtering loses no matches. With shingles ordered by corpus frequency, the first shingle that
two matching sets share falls within the first ``1 - similarity`` of each set (the probing prefix), and
within a prefix about half as long of the smaller set (the indexing prefix; Xiao, Wang, Lin and Yu, 2008).
A set is a resident of the regions in its indexing prefix and only probes those in the rest of its
probing prefix.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.llm.arrays import BLOCK_BYTES, RaggedArray
from galebook.llm.blocks import Block, BlockedCorpus, lookup_frequency_classes
from galebook.llm.corpus import (
    select_id_and_text,
    apply_dedup_decisions,
    read_documents,
    checkpoint_and_clean_shuffle,
)
from galebook.llm.metric_join import SHINGLES_PER_TILE, join_regions
from galebook.llm.shingles import shingle_sets
from galebook.llm.voronoi import LinkRule
from galebook.operators.components import connected_components
from galebook.operators.joins import Lookup

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long,"
    " candidate struct<text_md5: string, digest: binary, shingles: binary, rarest: binary, shared: long>"
)
_CANDIDATE_TYPE = pa.struct(
    {
        "text_md5": pa.string(),
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "rarest": pa.binary(),
    }
    | {"shared": pa.int64()}
)


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    shingles_per_tile: int = SHINGLES_PER_TILE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents connected by a shingle Jaccard similarity of at least ``similarity``.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the group), ``group_size``, ``kept`` (true for exactly one row per group) and ``text_md5`` (null for
    singletons). Shingles are ``words`` words long and are compared by 64-bit hash. ``shingles_per_tile``
    and ``block_bytes`` control how the work is partitioned and do not affect the result.

    A text that is null or has no words has no shingles and forms a singleton group. Ids are integers,
    and null ids sort last. Duplicate rows match like any other identical texts, but sharing an id does
    not make rows match. Other columns are ignored, texts are never truncated, and empty input returns
    an empty result.
    """
    rule = LinkRule(_to_fraction(similarity))
    profiles = _profile_documents(
        select_id_and_text(docs, id_column, text_column),
        words,
        rule.similarity,
        block_bytes,
    )
    distinct_sets = checkpoint_and_clean_shuffle(_distinct_sets(profiles))
    edges = join_regions(
        _build_initial_regions(distinct_sets, rule.similarity),
        distinct_sets,
        rule,
        shingles_per_tile,
    )
    grouped = Lookup(_build_duplicate_groups(distinct_sets, edges), ["digest"]).join(
        profiles.drop("shingles", "rarest"), "left"
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(row = kept_row, true) AS kept",
        "if(group_size > 1, text_md5, NULL) AS text_md5",
    )


def find_similar_pairs(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return similar document pairs as ``(doc_a, doc_b, same_set)`` rows.

    Uses the same similarity join and edge-case handling as :func:`find_near_duplicates`. Rows with
    identical shingle sets are represented by their smallest id, and each of the others appears once as
    that id's ``doc_b``. Every matching pair of representatives is returned, so ``n`` distinct, mutually
    similar texts produce ``n (n - 1) / 2`` rows. Prefer :func:`find_near_duplicates` if you only need groups.
    """
    rule = LinkRule(_to_fraction(similarity), every_link=True)
    profiles = _profile_documents(
        select_id_and_text(docs, id_column, text_column),
        words,
        rule.similarity,
        BLOCK_BYTES,
    )
    distinct_sets = checkpoint_and_clean_shuffle(_distinct_sets(profiles))
    matches = join_regions(
        _build_initial_regions(distinct_sets, rule.similarity),
        distinct_sets,
        rule,
        shingles_per_tile,
    )
    edges = matches.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    representatives = distinct_sets.select(
        "digest", "node", F.col("best.doc_id").alias("representative")
    )
    id_lookup = Lookup(representatives.drop("digest"), ["node"])
    similar_pairs = id_lookup.join(
        id_lookup.join(edges, on=["a"]).withColumnRenamed("representative", "other"),
        on=["b"],
    )
    duplicates = (
        Lookup(representatives, ["digest"])
        .join(profiles.select("digest", "doc_id", "row"))
        .filter("row != node")
    )
    return duplicates.selectExpr(
        "representative AS doc_a", "doc_id AS doc_b", "true AS same_set"
    ).union(
        similar_pairs.selectExpr(
            "array_sort(array(representative, other)) AS ids"
        ).selectExpr("ids[0]", "ids[1]", "false")
    )


def _to_fraction(similarity: float) -> Fraction:
    if not 0 < similarity <= 1:
        raise ValueError("A similarity lies above 0 and at most at 1")
    return Fraction(similarity).limit_denominator(1_000_000)


def _profile_documents(
    texts: DataFrame, words: int, similarity: Fraction, block_bytes: int
) -> DataFrame:
    """Profile each text with :func:`_profile_block` and assign it a unique ``row`` id."""
    if words < 1:
        raise ValueError("A shingle has at least one word")
    counted_corpus = BlockedCorpus.store(texts, block_bytes).count(
        lambda block: shingle_sets(block.texts, words).values
    )
    profiles = counted_corpus.map(
        partial(_profile_block, words=words, similarity=similarity), _PROFILE_SCHEMA
    )
    return checkpoint_and_clean_shuffle(
        profiles.select(
            "doc_id",
            "n_shingles",
            "candidate.*",
            F.monotonically_increasing_id().alias("row"),
        )
    )


def _profile_block(block: Block, words: int, similarity: Fraction) -> dict[str, object]:
    """Compute each document's shingle count, shingle set and prefix of rarest shared shingles.

    ``candidate`` is null for documents that share too few shingles with the corpus to reach ``similarity``.
    """
    doc_shingles = shingle_sets(block.texts, words)
    frequency_classes = RaggedArray(
        lookup_frequency_classes(doc_shingles.values, block.replies[0]),
        doc_shingles.offsets,
    )
    candidates = []
    for text, shingles, classes, n_shared in zip(
        block.texts,
        doc_shingles,
        frequency_classes,
        doc_shingles.sums(frequency_classes.values > 0).tolist(),
    ):
        overlap_slack = n_shared - math.ceil(similarity * len(shingles))
        if overlap_slack < 0 or not n_shared:
            candidates.append(None)
            continue
        prefix = shingles[
            classes.argsort(kind="stable")[-n_shared:][: overlap_slack + 1]
        ]
        digests = hashlib.md5(text).hexdigest(), xxhash.xxh3_128_digest(shingles)
        candidates.append((*digests, shingles.tobytes(), prefix.tobytes(), n_shared))
    return {
        "doc_id": block.ids,
        "n_shingles": doc_shingles.lengths,
        "candidate": pa.array(candidates, _CANDIDATE_TYPE),
    }


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate shingle sets to one ``node`` each. Partial aggregation merges duplicates before the shuffle."""
    distinct_sets = (
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.expr(
                "min(struct(doc_id IS NULL AS nameless, doc_id, text_md5, row)) AS best"
            ),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("size"),
            *(F.first(name).alias(name) for name in ("shingles", "rarest", "shared")),
        )
    )
    return distinct_sets.withColumn("node", F.col("best.row"))


def _build_initial_regions(distinct_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Assign sets to regions by prefix shingle. Shingles with the same minimum resident node share a region."""

    def positional_filter(other_size_column: str) -> Column:
        """Check whether this shingle and those after it could match a set whose size is in ``other_size_column``."""
        min_overlap_ratio = similarity / (1 + similarity)
        return F.expr(
            f"remaining * {min_overlap_ratio.denominator} >= (size + {other_size_column}) * {min_overlap_ratio.numerator}"
        )

    exploded = distinct_sets.withColumn(
        "place", F.expr("explode(sequence(0, octet_length(rarest) div 8 - 1))")
    )
    postings = exploded.selectExpr(
        "node",
        "size",
        "shared - place AS remaining",
        "xxhash64(substring(rarest, int(8 * place + 1), 8)) AS shingle",
    ).withColumn("resident", positional_filter("size"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("min(if(resident, node, NULL)) AS region"),
        F.expr("min(if(resident, size, NULL)) AS smallest"),
        F.count("*").alias("sets"),
    )
    region_lookup = Lookup(
        shingle_stats.filter("sets > 1 AND region IS NOT NULL").drop("sets"),
        ["shingle"],
    )
    members = region_lookup.join(postings).filter(positional_filter("smallest"))
    return members.groupBy("region", "node", "size").agg(
        F.bool_or("resident").alias("resident")
    )


def _build_duplicate_groups(distinct_sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``digest`` in a multi-row group to the group's id, its size and the row to keep."""
    joined = distinct_sets.select("digest", "node", "best", "copies").join(
        connected_components(edges), "node", "left"
    )
    members = joined.withColumn("component", F.coalesce("component", "node"))
    component_stats = members.groupBy("component").agg(
        F.min("best").alias("best"), F.sum("copies").alias("group_size")
    )
    groups = component_stats.filter("group_size > 1").selectExpr(
        "component", "best.doc_id AS component_id", "group_size", "best.row AS kept_row"
    )
    return (
        Lookup(groups, ["component"])
        .join(members.select("digest", "component"))
        .drop("component")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` group, preserving all columns."""
    decisions = find_near_duplicates(
        docs,
        id_column=id_column,
        text_column=text_column,
        words=words,
        similarity=similarity,
    )
    return apply_dedup_decisions(docs, decisions, id_column, text_column)


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_documents(spark, data_dir), words=4, similarity=0.85
    ).drop("text_md5")
