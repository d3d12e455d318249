"""Jobs that run each operator on a full corpus table and summarise its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskengine.llm.corpus import read_table
from riskengine.llm.decontamination import find_benchmark_hits
from riskengine.llm.html_extraction import extract_page_texts
from riskengine.llm.near_duplicates import find_near_duplicate_groups
from riskengine.llm.odd_sketches import SimilarityConfig
from riskengine.llm.packing import pack_sequences
from riskengine.llm.quality_classifier import fit_quality_model, score_quality
from riskengine.llm.quality_rules import evaluate_quality
from riskengine.llm.repeated_passages import find_repeats
from riskengine.llm.token_files import read_token_files, write_token_files
from riskengine.llm.tokenizing import Encoder
from riskengine.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from riskengine.sources.scratch import create_scratch_folder

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

FOLDS = 5
QUALITY_THRESHOLD = 0.3


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return every document chunk with a checksum of its token ids. Each chunk fills one sequence."""
    return pack_sequences(
        read_table(spark, data_dir, "documents"), Encoder(vocabulary)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
        "bucket",
        "batch",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_page_texts(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write token files (to scratch space by default), then read them back and summarise each document."""
    output_dir = output_dir or create_scratch_folder(spark, "tokens").uri
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, Encoder(vocabulary)
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and symbol counts, and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page against `URL_RULES`; pages that match no rule are allowed."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching the benchmark and a hash of the matched item ids."""
    hits = find_benchmark_hits(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_starts").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_starts") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 80% similarity on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=4, percent=80)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained with one fold of labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scores = score_quality(docs, fit_quality_model(docs, labels))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes that duplicate earlier text and a hash of the remaining text."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )
