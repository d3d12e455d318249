"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Collapse documents with identical sets into one node, so exact duplicates add no further work.
2. Generate candidates with MinHash LSH: nodes that agree on a band share a bucket.
3. Filter the candidates with odd sketches and cluster the likely matches transitively.
4. Recompute shingles for cluster members only, and verify matches on the full sets.

There are no false positives. A pair exactly at the threshold is missed about once in a million.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.llm.corpus import DOCUMENT_KEY, document_key, document_join_condition
from riskengine.llm.linking import link_within_groups
from riskengine.llm.odd_sketches import (
    SIGNATURE_FIELDS,
    SimilarityConfig,
    estimate_jaccard,
    compute_shingle_sets,
)
from riskengine.llm.texts import TextBlock, make_text_udf
from riskengine.operators.ranking import ascending, deduplicate_by_key
from riskengine.sources.scratch import ScratchScope, materialize, materialize_with_count

BLOCK_DOCUMENTS = 2048

# When sizing blocks, a document carrying its full shingle set weighs one unit per this many shingles.
_SHINGLES_PER_WEIGHT = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    Words are split on ASCII whitespace, and only A-Z are lowercased. `component_id` is the smallest
    id in the connected component, and that document is the one kept.

    A text that is null or has no words has no shingles and matches nothing. Long texts are not
    truncated. Null ids sort last, and different texts with the same id are ordered by ascending
    hash. Duplicate rows count as one document, but each gets an output row.
    """
    with ScratchScope(docs.sparkSession) as scope:
        return scope.keep(
            _assign_components(docs, similarity, block_documents).drop(*DOCUMENT_KEY)
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the input rows that `find_near_duplicate_groups` marks as kept, unchanged.

    Among rows with the same id and text, keep the one with the smallest hash over all columns.
    """
    with ScratchScope(docs.sparkSession) as scope:
        assignments = _assign_components(docs, similarity, block_documents)
        kept_keys = scope.keep(
            assignments.filter("kept").groupBy(*DOCUMENT_KEY).count()
        )
    kept_docs = docs.join(kept_keys, document_join_condition(docs, kept_keys), "semi")
    if kept_keys.filter("count > 1").isEmpty():
        return kept_docs
    return deduplicate_by_key(
        kept_docs, ["doc_id", "text"], [F.xxhash64(F.to_json(F.struct("*")))]
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    signature_udf = make_text_udf(
        docs.sparkSession, similarity.signatures, SIGNATURE_FIELDS, lower_case=True
    )
    signatures = docs.select(
        "doc_id", *document_key(docs), signature_udf("text").alias("signature")
    )
    signatures = materialize(signatures.select("doc_id", *DOCUMENT_KEY, "signature.*"))
    nodes = deduplicate_by_key(
        signatures.filter("n_shingles > 0"), ["digest"], ascending(*DOCUMENT_KEY)
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    buckets = _prune_large_buckets(
        _find_candidate_buckets(nodes), docs, nodes, similarity, block_documents
    )
    clusters = link_within_groups(
        buckets, partial(_make_sketch_matcher, similarity), F.lit(1), block_documents
    )
    members = _groups_to_confirm(
        clusters, buckets, block_documents * similarity.banding[0], block_documents
    )
    members = members.join(
        _compute_shingle_sets(docs, nodes.join(clusters, "node", "semi"), similarity),
        "node",
    )
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT)
    components = link_within_groups(
        members, partial(_make_exact_matcher, similarity), weight, block_documents
    )

    document = F.struct(*DOCUMENT_KEY, "doc_id")
    labeled_nodes = nodes.select("node", "digest", document.alias("own_first")).join(
        components, "node", "left"
    )
    labeled_nodes = materialize(
        labeled_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    canonical_docs = materialize(
        labeled_nodes.groupBy("component").agg(F.min("own_first").alias("first"))
    )
    canonical_doc = F.coalesce("first", document)
    return signatures.join(
        labeled_nodes.join(canonical_docs, "component"), "digest", "left"
    ).select(
        "doc_id",
        *DOCUMENT_KEY,
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        canonical_doc.eqNullSafe(document).alias("kept"),
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Bucket nodes by band hash (`group`), dropping singletons and deduplicating buckets with the same members."""
    banded = nodes.select(F.explode("bands").alias("group"), "node")
    membership_key = F.struct(F.min("node"), F.bit_xor(F.xxhash64("node")))
    distinct_buckets = materialize(
        banded.groupBy("group")
        .agg(F.count("*").alias("size"), membership_key.alias("membership"))
        .filter("size > 1")
        .groupBy("membership")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members = banded.join(distinct_buckets, "group", "semi")
    return materialize(
        members.join(nodes.select("node", "n_shingles", "sketch"), "node")
    )


def _prune_large_buckets(
    buckets: DataFrame,
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    size: int,
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold from buckets larger than `size`.

    Boilerplate and heavily edited copies fill buckets with dissimilar documents that would all need
    pairwise comparison. A single shingle count finds the shingles unique to one document (`private`).
    A member is dropped if it would miss the threshold even when sharing all its remaining shingles
    with the bucket's smallest set.
    """
    bucket_sizes = buckets.groupBy("group").agg(
        F.count("*").alias("size"), F.min("n_shingles").alias("smallest")
    )
    large_buckets, num_large_buckets = materialize_with_count(
        bucket_sizes.filter(F.col("size") > size)
    )
    if not num_large_buckets:
        return buckets

    def extract_shingles(block: TextBlock) -> dict:
        return {
            "shingles": [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(block, similarity.words)
            ]
        }

    shingle_udf = make_text_udf(
        docs.sparkSession, extract_shingles, "shingles array<bigint>", lower_case=True
    )
    members = buckets.join(large_buckets, "group")
    unique_counts = materialize(
        _with_texts(nodes.join(members, "node", "semi"), docs)
        .select("node", F.explode(shingle_udf("text")["shingles"]).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("owners"), F.min("node").alias("node"))
        .filter("owners = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("n_shingles") - F.col("private")
    can_match = 100 * max_overlap >= similarity.percent * (
        F.greatest("smallest", max_overlap) + F.col("private")
    )
    candidates = (
        members.join(unique_counts, "node", "left")
        .fillna(0, "private")
        .filter(can_match)
    )
    return materialize(
        buckets.join(large_buckets, "group", "anti").unionByName(
            candidates.select(buckets.columns)
        )
    )


def _groups_to_confirm(
    clusters: DataFrame, buckets: DataFrame, largest: int, block: int
) -> DataFrame:
    """Group nodes by cluster for exact verification, so each shingle set is shuffled once, not once per band.

    In a cluster with more than `largest` nodes, most pairs may not be candidates at all. Only its
    dense core becomes a single group, and buckets extending beyond the core remain separate groups.
    """
    oversized, num_oversized = materialize_with_count(
        clusters.groupBy("component").count().filter(F.col("count") > largest)
    )
    group_col = F.col("component").alias("group")
    if not num_oversized:
        return clusters.select(group_col, "node")
    oversized_members = clusters.join(oversized, "component", "semi")
    bucket_members = materialize(
        buckets.select("group", "node").join(oversized_members, "node")
    )
    cores = _find_dense_cores(bucket_members, block)
    non_core_buckets = (
        bucket_members.join(cores, "node", "anti").select("group").distinct()
    )
    by_bucket = bucket_members.join(
        materialize(non_core_buckets), "group", "semi"
    ).select("group", "node")
    by_cluster = clusters.join(oversized, "component", "anti").unionByName(cores)
    return materialize(by_cluster.select(group_col, "node").unionByName(by_bucket))


def _find_dense_cores(bucket_members: DataFrame, block: int) -> DataFrame:
    """Return the nodes in each cluster's buckets larger than `block`, if merging them adds no comparisons.

    This holds for a large cluster of near duplicates, which fills one bucket in every band.
    """
    large_buckets = materialize(
        bucket_members.groupBy("component", "group")
        .count()
        .filter(F.col("count") > block)
    )
    members = materialize(
        bucket_members.join(large_buckets, "group", "semi")
        .select("component", "node")
        .distinct()
    )
    pair_counts = large_buckets.groupBy("component").agg(
        F.sum(F.pow("count", 2)).alias("pairs")
    )
    dense_clusters = (
        members.groupBy("component")
        .count()
        .join(pair_counts, "component")
        .filter("pow(count, 2) <= pairs")
    )
    return members.join(materialize(dense_clusters), "component", "semi")


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def serialize_shingles(block: TextBlock) -> dict:
        return {
            "shingles": [
                shingles.tobytes()
                for shingles in compute_shingle_sets(block, similarity.words)
            ]
        }

    shingle_udf = make_text_udf(
        docs.sparkSession, serialize_shingles, "shingles binary", lower_case=True
    )
    texts = _with_texts(nodes, docs).withColumn("set", shingle_udf("text"))
    return materialize(texts.select("node", "n_shingles", "sketch", "set.shingles"))


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    node_metadata = nodes.select(*DOCUMENT_KEY, "node", "n_shingles", "sketch")
    texts = docs.select(*document_key(docs), "text").join(
        node_metadata, list(DOCUMENT_KEY)
    )
    return deduplicate_by_key(texts, ["node"], ascending("text_key"))


def _make_sketch_matcher(
    similarity: SimilarityConfig, rows: list[dict]
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = np.frombuffer(
        b"".join(row["sketch"] for row in rows), np.uint64
    ).reshape(len(rows), -1)

    def match_by_sketch(index: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            estimate_jaccard(sketches[index], sketches[candidates])
            >= similarity.least_estimate
        ]

    return match_by_sketch


def _make_exact_matcher(
    similarity: SimilarityConfig, rows: list[dict]
) -> Callable[[int, np.ndarray], np.ndarray]:
    match_by_sketch = _make_sketch_matcher(similarity, rows)
    shingle_sets = [np.frombuffer(row["shingles"], np.uint64) for row in rows]

    def match_by_shingles(index: int, candidates: np.ndarray) -> np.ndarray:
        candidates = match_by_sketch(index, candidates)
        return candidates[
            np.array(
                [
                    similarity.holds(shingle_sets[index], shingle_sets[i])
                    for i in candidates
                ],
                bool,
            )
        ]

    return match_by_shingles
