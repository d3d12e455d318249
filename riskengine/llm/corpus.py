"""Corpus table schemas and document key helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

DOCUMENT_KEY = ("id_key", "text_key")
MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from the `<table>.parquet` file or directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def document_key(docs: DataFrame) -> list[Column]:
    """Return a non-null composite key that identifies and orders documents despite null or duplicate ids.

    Null ids sort last, a hash distinguishes texts with the same id, and duplicate rows share a key.
    """
    id_key = F.coalesce(docs["doc_id"].cast("bigint"), F.lit(MAX_DOC_ID))
    return [id_key.alias("id_key"), F.xxhash64(docs["text"]).alias("text_key")]


def document_join_condition(docs: DataFrame, keyed_df: DataFrame) -> Column:
    """Return the condition for joining documents to a DataFrame with `document_key` columns."""
    id_key, text_key = document_key(docs)
    return (id_key == keyed_df["id_key"]) & (text_key == keyed_df["text_key"])
