import zlib
from random import Random

import numpy as np
import pytest

from riskengine.llm import jobs, quality_classifier
from riskengine.llm.quality_classifier import (
    fit_hinge_loss,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from riskengine.sources.scratch import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words, write_corpus
from tests.support.compare import values

LABELS_SCHEMA = "doc_id bigint, label int"


def example(seed: int) -> tuple[str, int]:
    """Generate synthetic prose (label 1) or, for every fourth seed, one of three kinds of junk text (label 0)."""
    rng = Random(seed)
    tokens = words(rng.randint(15, 120), seed)
    if seed % 4:
        return (
            " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in tokens),
            1,
        )
    junk_texts = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(sorted(tokens[:3] * 30)),
    ]
    return rng.choice(junk_texts), 0


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    examples = [example(seed) for seed in range(600)]
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(600)]
    doc_rows = [
        (doc_id, text, None, None, None) for doc_id, (text, _) in enumerate(examples)
    ]

    def run_scoring(name, flip):
        labels = [
            (n, label ^ (flip and is_held_out[n]), 0)
            for n, (_, label) in enumerate(examples)
        ]
        corpus_dir = write_corpus(
            spark, tmp_path / name, documents=doc_rows, labels=labels
        )
        return values(jobs.quality_scores(spark, corpus_dir))

    scored_rows = run_scoring("true", flip=False)
    assert [row[1] for row in scored_rows] == is_held_out
    assert all(
        predicted == (score >= 0.3) and 0 <= score <= 1
        for _, _, score, predicted in scored_rows
    )
    assert (
        np.mean(
            [
                predicted == examples[n][1]
                for n, held_out, _, predicted in scored_rows
                if held_out
            ]
        )
        >= 0.98
    )
    assert run_scoring("flipped", flip=True) == scored_rows


def test_log_count_ratios_match_manual_calculation():
    examples = [np.array([1, 2])] * 5 + [np.array([2, 3])] * 4 + [np.array([3, 4])]
    ratios = log_count_ratios(examples, np.array([1] * 5 + [0] * 5))
    assert ratios[:5] == pytest.approx(
        [0, *np.log(np.array([6, 6, 1]) / 13 / (np.array([1, 5, 6]) / 12)), 0]
    )


def test_fitted_weights_locally_minimize_hinge_objective():
    rng = np.random.default_rng(9)
    points = rng.normal(size=(60, 3))
    labels = (points @ [1, -2, 0] + rng.normal(size=60) > 0.5).astype(int)
    weights, bias = fit_hinge_loss(
        [(np.arange(3), point) for point in points], labels, 3, 0.5, 1e-7, 5000
    )

    def objective(params):
        margins = (2 * labels - 1) * (points @ params[:3] + params[3])
        return params @ params / 2 + 0.5 * np.maximum(0, 1 - margins).sum()

    fitted_params = np.append(weights, bias)
    assert all(
        objective(fitted_params) <= objective(fitted_params + delta)
        for delta in rng.normal(0, 0.01, (500, 4))
    )


def test_training_sample_respects_row_and_ngram_limits(spark):
    docs_df = documents(spark, [(doc_id, example(doc_id)[0]) for doc_id in range(60)])
    labels_df = create_small_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(1000)], LABELS_SCHEMA
    )
    row_limited, _ = quality_classifier._sample_training_data(
        docs_df, labels_df, max_rows=20, max_ngrams=10**6
    )
    ngram_limited, _ = quality_classifier._sample_training_data(
        docs_df, labels_df, max_rows=20, max_ngrams=1000
    )
    assert len(row_limited) == 20
    assert (
        sum(map(len, ngram_limited))
        <= 1000
        < sum(map(len, row_limited[: len(ngram_limited) + 1]))
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, "long, " * 100_000),
    ]
    docs_df = documents(spark, rows)
    invalid_labels = [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (999, 1)]
    untrained_model = fit_quality_model(
        docs_df, create_small_df(spark, invalid_labels, LABELS_SCHEMA)
    )
    assert values(score_quality(docs_df, untrained_model), "score") == [0.5] * len(rows)
    one_class_model = fit_quality_model(
        docs_df,
        create_small_df(spark, [(doc_id, 1) for doc_id, _ in rows], LABELS_SCHEMA),
    )
    assert all(
        0.5 < score <= 1
        for score in values(score_quality(docs_df, one_class_model), "score")
    )
    assert score_quality(documents(spark, []), one_class_model).isEmpty()
