"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, including extra ones. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskengine.llm.corpus import read_table
from riskengine.llm.decontamination import drop_contaminated
from riskengine.llm.near_duplicates import drop_near_duplicates
from riskengine.llm.packing import pack_sequences
from riskengine.llm.quality_rules import drop_low_quality
from riskengine.llm.repeated_passages import remove_repeats
from riskengine.llm.tokenizing import Encoder
from riskengine.session import start_session
from riskengine.sources.scratch import ScratchScope

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured.

    Each task holds several off-heap copies of a batch, and the operators process smaller chunks.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or symbol-heavy."""
    _limit_arrow_batch_size(spark)
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id (nulls last) per group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 100-byte passages, recompute `n_chars` and drop empty documents."""
    _limit_arrow_batch_size(spark)
    deduplicated = remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return deduplicated.filter(F.col("n_chars") > 0)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire shorter item."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences of power-of-two length, with token ids and a checksum."""
    _limit_arrow_batch_size(spark)
    sequences = pack_sequences(docs, Encoder())
    return sequences.withColumns(
        {"ids_crc32": F.crc32("ids"), "offset": F.lit(0).cast("bigint")}
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchScope(spark) as run_scope:
        for _, stage in filter_stages:
            with ScratchScope(spark) as stage_scope:
                docs = stage_scope.keep(stage(spark, docs, sf_dir))
        return run_scope.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, by bucket"
    )
    args = parser.parse_args()
    sequences = run(start_session(), args.data)
    sequences.hint("rebalance", "bucket", "batch").write.partitionBy("bucket").parquet(
        args.output
    )


if __name__ == "__main__":
    main()
