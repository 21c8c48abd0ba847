"""Per-stage and end-to-end tests for the corpus pipeline. All texts and credentials are synthetic."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from galebook.llm.bpe import TOKEN_ID
from galebook.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, replace_random_words, random_text

CLEAN = {doc_id: random_text(doc_id, 150) for doc_id in range(100, 160)}
JUNK = {doc_id: f"spam{doc_id} " * 50 for doc_id in range(200, 230)}
DUPLICATES = {
    300: CLEAN[100],
    301: CLEAN[101].replace(" ", "", 1),
    302: replace_random_words(CLEAN[102], 1, 1),
}
LEAK = {400: f"{random_text(400, 150)} password=hunter2x"}


@pytest.fixture(scope="module")
def data_dir(make, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = CLEAN | JUNK | DUPLICATES | LEAK
    make(
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()],
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    make(
        LABELS_SCHEMA, [(doc_id, int(doc_id in CLEAN), 0) for doc_id in CLEAN | JUNK]
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_dir


def test_packed_output_is_filtered_deduplicated_and_redacted(
    spark, data_dir, out_dir, tokenizer
):
    tokens_by_doc = defaultdict(list)
    for segment in (
        corpus_pipeline.run(spark, data_dir, out_dir).sort("start").collect()
    ):
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, TOKEN_ID).tolist()
    redacted = LEAK[400].replace("hunter2x", "[REDACTED]")
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == CLEAN | {400: redacted}

    stage_dfs = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == [64, 62, 61, 61]
    assert_same_rows(
        stage_dfs[-1].filter("doc_id = 400"),
        [(400, redacted, "en", None, len(redacted))],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, documents, data_dir, name, stage
):
    docs_df = documents(EDGE_CASE_ROWS).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}
    )
    result_df = stage(spark, docs_df, data_dir)
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.exceptAll(docs_df).isEmpty()
        )
        assert result_df.filter("doc_id IN (5, 6, 9)").count() == (
            4 if name in ("exact_dedup", "jaccard_join") else 5
        )
    assert stage(spark, docs_df.limit(0), data_dir).count() == 0
