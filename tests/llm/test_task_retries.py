"""Results must be unaffected when tasks fail after producing output and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import TaskContext

from riskengine.llm.near_duplicates import find_near_duplicate_groups
from riskengine.llm.packing import pack_sequences
from riskengine.llm.token_files import read_token_files, write_token_files
from riskengine.llm.tokenizing import Encoder
from riskengine.session import start_session
from tests.llm import test_near_duplicates, test_repeated_passages
from tests.llm.corpora import documents, reference_token_ids, prose
from tests.support.compare import values

TEXTS = [
    None,
    "",
    *(f"{prose(150, index % 5)} {prose(index, f'own {index}')}" for index in range(40)),
]


def results_of_second_attempts(home: Path) -> dict[str, list]:
    """Collect job results with every mapInArrow task failing on its first attempt.

    Run this in a separate process, since the shared test session does not retry tasks.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(home / "warehouse"),
    }
    spark = start_session("local[4,2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    docs = documents(spark, list(enumerate(TEXTS)))
    original_map_in_arrow = type(docs).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    with spark, patch.object(type(docs), "mapInArrow", flaky_map_in_arrow):
        write_token_files(docs, str(home / "tokens"), Encoder(), shards=3)
        return {
            "stored": values(
                read_token_files(spark, str(home / "tokens")), "start", "ids"
            ),
            "packed": values(
                pack_sequences(docs, Encoder()), "doc_id", "start", "sequence_id", "ids"
            ),
            "groups": values(find_near_duplicate_groups(docs)),
            "repeats": test_repeated_passages.collect_repeats(docs, 100, 1500),
        }


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("retries")


@pytest.fixture(scope="module")
def retried(home):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(results_of_second_attempts, home).result()


def assert_all_ids_in_order(rows: list[tuple]):
    ids = np.frombuffer(b"".join(row[-1] for row in rows), "<u4").tolist()
    assert ids == [token for text in TEXTS for token in reference_token_ids(text)]


def test_token_files_from_failed_attempts_are_ignored(retried, home):
    assert len(list(home.glob("tokens/*.tokens"))) == 2 * 3
    assert_all_ids_in_order(retried["stored"])


def test_sequence_ids_are_contiguous_and_unique(retried):
    assert sorted(row[2] for row in retried["packed"]) == list(
        range(len(retried["packed"]))
    )
    assert_all_ids_in_order(retried["packed"])


def test_duplicate_groups_and_repeated_spans_match_reference(retried):
    assert retried["groups"] == test_near_duplicates.reference_duplicate_groups(
        TEXTS, 5
    )
    assert retried["repeats"] == test_repeated_passages.reference_remove_repeats(
        TEXTS, 100
    )
