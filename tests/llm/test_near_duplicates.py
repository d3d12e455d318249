from itertools import combinations
from random import Random

import numpy as np
import pytest

from riskengine.llm import near_duplicates
from riskengine.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskengine.llm.odd_sketches import (
    FALSE_NEGATIVE_RATE,
    SimilarityConfig,
    estimate_jaccard,
)
from riskengine.llm.texts import TextBlock
from riskengine.sources.scratch import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words
from tests.support.compare import values


def reference_duplicate_groups(texts: list[str | None], width: int) -> list[tuple]:
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets, group_ids = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingle_sets[i]), group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]


def numbered(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def make_edge_case_texts() -> list[str | None]:
    """Generate variants above, below and exactly at the similarity threshold, a transitive chain, and boilerplate."""
    rng, base_words = Random(7), words(150, "family")
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "ONE  two\tthree",
        "àé ß İ ΣΑΣ",
        prose(40_000, 1),
        prose(39_000, 1),
    ]
    for i in range(70):
        edit_positions = set(rng.sample(range(150), rng.randrange(9)))
        texts.append(
            " ".join(
                f"new{i}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    texts += [numbered(8 * step, 8 * step + 100, "chain") for step in range(25)]
    texts += [f"{prose(60, 'notice')} {prose(3 + i, f'own {i}')}" for i in range(20)]
    texts += [
        numbered(0, 83),
        numbered(0, 103),
        numbered(0, 82, "v"),
        numbered(0, 103, "v"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, block_documents", [(4, 2048), (5, 8)])
def test_groups_match_all_pairs_reference(
    spark_without_broadcast, width, block_documents
):
    texts = make_edge_case_texts()
    docs_df = documents(spark_without_broadcast, list(enumerate(texts)))
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(words=width), block_documents
    )
    assert values(groups_df) == reference_duplicate_groups(texts, width)


@pytest.mark.parametrize("block", [2048, 12])
def test_per_bucket_verification_of_large_cluster_matches_reference(
    spark, monkeypatch, block
):
    original_fn = near_duplicates._groups_to_confirm
    monkeypatch.setattr(
        near_duplicates,
        "_groups_to_confirm",
        lambda *args: original_fn(*args[:2], 10, block),
    )
    texts = make_edge_case_texts()
    groups_df = find_near_duplicate_groups(documents(spark, list(enumerate(texts))))
    assert values(groups_df) == reference_duplicate_groups(texts, 5)


def test_large_cluster_shuffles_shingle_sets_once_not_per_band(spark, monkeypatch):
    texts = [f"{numbered(0, i)} edit {numbered(i + 1, 600)}" for i in range(600)]
    original_link = near_duplicates.link_within_groups
    row_counts = []

    def link_spy(members_df, *args):
        row_counts.append(members_df.count())
        return original_link(members_df, *args)

    monkeypatch.setattr(near_duplicates, "link_within_groups", link_spy)
    groups_df = find_near_duplicate_groups(
        documents(spark, list(enumerate(texts))), block_documents=8
    )
    assert values(groups_df, "component_id") == [0] * len(texts)
    assert row_counts[-1] == len(texts)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = [
        f"{numbered(0, 79, 'menu')} {numbered(0, 25, f'own{i}_')}" for i in range(400)
    ]
    texts.append(texts[0] + " and more")
    original_link = near_duplicates.link_within_groups
    max_group_sizes = []

    def link_spy(members_df, *args):
        max_group_sizes.append(
            max(values(members_df.groupBy("group").count(), "count"))
        )
        return original_link(members_df, *args)

    monkeypatch.setattr(near_duplicates, "link_within_groups", link_spy)
    groups_df = find_near_duplicate_groups(
        documents(spark, list(enumerate(texts))), block_documents=10
    )
    assert (
        values(groups_df) == reference_duplicate_groups(texts, 5)
        and max_group_sizes[0] <= 10
    )


def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter():
    config = SimilarityConfig(words=1)
    texts = [
        numbered(shift, shift + 90, f"p{pair}_").encode()
        for pair in range(2000)
        for shift in (0, 10)
    ]
    signatures = config.signatures(TextBlock(texts))
    bands = np.array(signatures["bands"].to_pylist())
    sketches = np.frombuffer(b"".join(signatures["sketch"]), np.uint64).reshape(
        len(texts), -1
    )
    estimates = estimate_jaccard(sketches[::2], sketches[1::2])
    num_bands, rows_per_band = config.banding
    assert (1 - 0.8**rows_per_band) ** num_bands <= FALSE_NEGATIVE_RATE
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(
        0.8**rows_per_band, abs=0.01
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005) and estimates.std() < 0.022
    assert estimates.min() >= config.least_estimate
    assert estimate_jaccard(sketches[0], sketches[2:]).max() < config.least_estimate


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a = prose(50, 1)
    text_b = prose(50, 2)
    text_c = prose(50, 3)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a + " more"),
        (None, text_a),
        (5, text_b),
    ]
    singleton_rows = [(8, None), (9, ""), (None, text_c)]
    docs_df = documents(spark, rows + singleton_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        values(deduplicated_df, "doc_id", "text")
        == sorted([(5, text_a), (5, text_b)]) + singleton_rows
    )


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, prose(50, 1), source, {"a": 1}) for source in "abcd"]
    schema = "doc_id bigint, text string, _copy0 string, tags map<string, int>"
    dfs = (
        create_small_df(spark, ordered_rows, schema)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_result, reversed_result = (
        values(drop_near_duplicates(docs_df), "_copy0") for docs_df in dfs
    )
    assert forward_result == reversed_result and len(forward_result) == 1


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
