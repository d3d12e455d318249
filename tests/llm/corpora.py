"""Helpers for building small test corpora. All words, pages, addresses and chat turns in these tests are synthetic."""

import os
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskengine.llm.corpus import SCHEMAS
from riskengine.llm.tokenizing import EOS_TOKEN_ID, VOCABULARY_FILE
from riskengine.sources.scratch import create_small_df

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "start",
    "length",
    "ids",
    "part",
    "kept",
    "measures",
    "hits",
    "row",
    "node",
    "digest",
    "id_key",
    "text_key",
    "count",
    "content",
    "spans",
    "shard",
    "label",
    "score",
    "host",
    "rule",
    "key",
    "a.b",
    "c`d",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "x",
    "\x00",
    "ÀÉ ß İ ΣΑΣ",
    "e\u0301 \u0301e",
    "漢字 😀 \xa0 \u2028",
    "a\x1cb \x85c",
    "<|endoftext|> it's <|startoftext|>'s",
    "z" * 3000,
    "one two three",
    "line\r\nline\r\n",
]


def words(count: int, seed: int | str) -> list[str]:
    rng = Random(seed)
    syllables = "ka lo mi ne ru sha ti vo zé bü qua dor".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int | str) -> str:
    return " ".join(words(count, seed))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def vocabulary_path(name: str = VOCABULARY_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(
    text: str | None, name: str = VOCABULARY_FILE, end_id: int = EOS_TOKEN_ID
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").to_view(table)
        return connection.sql(statement).to_arrow_table()


def write_corpus(
    spark: SparkSession, output_dir: Path, **rows_by_table: list[tuple]
) -> str:
    """Write all corpus tables as Parquet and return the directory. Unspecified tables are empty."""
    for table, schema in SCHEMAS.items():
        create_small_df(spark, rows_by_table.get(table, []), schema).coalesce(
            2
        ).write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)
