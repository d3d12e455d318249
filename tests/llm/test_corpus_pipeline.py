from collections import defaultdict

import numpy as np

import corpus_pipeline
from riskengine.sources.scratch import materialize
from tests.llm.corpora import documents, reference_token_ids, prose, write_corpus
from tests.support.compare import values

CLEAN = prose(200, "clean")
PASSAGE = prose(60, "passage")
QUESTION = prose(12, "question")
ROWS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, CLEAN),
    (3, f"{CLEAN} and more"),
    (4, f"{prose(80, 4)}<{PASSAGE}>"),
    (5, f"{prose(80, 5)}[{PASSAGE}]"),
    (6, f"{prose(80, 6)} {QUESTION}"),
    (7, "again and " * 40),
    (8, None),
    (9, ""),
    (10, PASSAGE),
    (None, prose(30_000, "long")),
]
EXPECTED_ROWS = [ROWS[0], ROWS[4], (5, f"{prose(80, 5)}[]"), ROWS[-1]]


def test_each_stage_removes_expected_content(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, benchmark=[(0, QUESTION)])
    docs_df = documents(spark, ROWS).selectExpr("*", "bigint(NULL) AS n_chars")
    columns, remaining_ids = docs_df.columns, []
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.columns == columns
        remaining_ids.append(values(docs_df, "doc_id"))
    assert remaining_ids == [
        [1, 1, 2, 3, 4, 5, 6, 10, None],
        [1, 4, 5, 6, 10, None],
        [1, 4, 5, 6, None],
        [1, 4, 5, None],
    ]
    assert values(docs_df, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in EXPECTED_ROWS
    ]

    tokens_by_doc = defaultdict(list)
    for doc_id, _, token_bytes in values(
        pack_stage(spark, docs_df, corpus_dir), "doc_id", "start", "ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: reference_token_ids(text) for doc_id, text in EXPECTED_ROWS
    }


def test_pipeline_packs_filtered_documents(spark, tmp_path):
    rows = [(*row, None, None, None) for row in ROWS]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(0, QUESTION)]
    )
    token_counts_df = (
        corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").sum("length")
    )
    assert values(token_counts_df) == [
        (doc_id, len(reference_token_ids(text))) for doc_id, text in EXPECTED_ROWS
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
