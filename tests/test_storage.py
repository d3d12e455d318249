from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from riskengine.operators.ranking import deduplicate_by_key
from riskengine.sources.evolution import EvolvingTable
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import (
    ScratchScope,
    materialize,
    materialize_all,
    get_checkpoint_root,
    create_small_df,
)
from riskengine.sources.upsert import MergedTable, RevisedTable
from riskengine.sources.versions import VersionedTable
from tests.support.compare import values
from tests.support.failures import stopping_in, stopping_in_swap
from tests.support.shuffles import max_shuffle_rows


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(
        spark, records, "key string, version int, part int"
    )


def newest(copies):
    return deduplicate_by_key(copies, ["key"], [F.desc("version")])


def reopen_lakehouse(lake):
    """Reopen the lakehouse in a new namespace to simulate a session with an empty catalog."""
    return Lakehouse(lake.spark, lake.home.uri, f"test_{uuid4().hex}")


def test_materialize_writes_under_checkpoint_root(spark):
    root = get_checkpoint_root(spark).uri.removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


def test_rejects_path_traversal_in_table_name(lake, rows):
    with pytest.raises(ValueError):
        lake.replace("../elsewhere", rows())


def test_new_catalog_discovers_and_appends_to_existing_tables(lake, rows):
    lake.replace("plain", rows(("a", 1, 1)))
    lake.replace("parted", rows(("a", 1, 1)), "part")
    reopened_lake = reopen_lakehouse(lake)
    reopened_lake.append("plain", rows(("b", 1, 2)))
    reopened_lake.replace_partitions("parted", rows(("b", 1, 2)), "part")
    assert reopened_lake.table_names() == ["parted", "plain"]
    assert (
        values(reopened_lake["plain"])
        == values(reopened_lake["parted"])
        == [("a", 1, 1), ("b", 1, 2)]
    )


def test_uncommitted_files_are_not_treated_as_table(lake, rows):
    rows(("a", 1, 1)).write.parquet(lake.location("t").uri)
    assert not lake.exists("t")
    assert values(lake.replace("t", rows(("b", 1, 1))), "key") == ["b"]


def test_namespace_is_bound_to_single_root_path(spark, tmp_path):
    root = str(tmp_path / "the team's lake")
    namespace = f"test_{uuid4().hex}"
    Lakehouse(spark, root, namespace).replace("t", spark.range(3))
    assert Lakehouse(spark, root, namespace)["t"].count() == 3
    with pytest.raises(ValueError, match="already serves"):
        Lakehouse(spark, str(tmp_path / "elsewhere"), namespace)


def test_failed_replace_leaves_table_unchanged(spark, lake, rows):
    lake.replace("t", rows(("a", 1, 1)))
    failing_df = spark.range(100).selectExpr(
        "string(id) AS key", "int(10 / (id - 99)) AS version", "1 AS part"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.replace("t", failing_df)
    with stopping_in(Lakehouse, "amend"):
        lake.replace("t", rows(("written but never recorded", 1, 1)))
    # Simulate a truncated table metadata file.
    (lake.home / "tables" / "t" / "_record_0.json").write_text('{"revision": 2, "sl')
    assert values(lake["t"]) == values(reopen_lakehouse(lake)["t"]) == [("a", 1, 1)]
    assert values(lake.replace("t", lake["t"].withColumn("version", F.lit(2)))) == [
        ("a", 2, 1)
    ]


def test_scratch_scope_deletes_temp_data_except_retained_results(spark):
    with ScratchScope(spark) as outer:
        with ScratchScope(spark) as inner:
            temp_dfs = materialize_all(spark.range(3), spark.range(4))
            retained_df = inner.keep(temp_dfs[0].union(temp_dfs[1]))
        assert len(inner.folders) == 2 and not any(
            folder.exists() for folder in inner.folders
        )
        assert retained_df.count() == 7
    assert [folder.exists() for folder in outer.folders] == [False]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_late_rows_do_not_rewrite_base_files_until_compaction_threshold(
    request, session, tmp_path
):
    lake = Lakehouse(
        request.getfixturevalue(session), str(tmp_path), f"test_{uuid4().hex}"
    )
    table = MergedTable(lake, "t", "part", ["key"], newest)

    def merge(*records):
        return table.merge(
            create_small_df(lake.spark, records, "key string, version int, part int")
        )

    def list_base_files():
        return [
            (lake.location("t_settled") / f"part={partition}").names()
            for partition in (1, 2)
        ]

    merge(("a", 1, 1), *((key, 2, 2) for key in "bcde"))
    initial_files = list_base_files()
    assert merge(("b", 1, 2), ("c", 3, 2), ("c", 4, 2), ("z", 1, 3)) == ["2", "3"]
    assert list_base_files() == initial_files and table.late.read().count() == 2
    expected = [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 4, 2),
        ("d", 2, 2),
        ("e", 2, 2),
        ("z", 1, 3),
    ]
    assert values(table.read()) == expected

    merge(("d", 1, 2))
    assert [
        current == initial for current, initial in zip(list_base_files(), initial_files)
    ] == [True, False]
    merge(("zz", 1, 2))
    table.compact()
    assert (
        values(table.settled.read())
        == values(table.read())
        == [*expected, ("zz", 1, 2)]
    )
    assert (
        table.late.read().isEmpty()
        and (lake.home / "changes" / "t_settled").names() == []
    )


def test_interrupted_swap_with_missing_partition_is_replayed_once(lake, rows):
    table = MergedTable(lake, "t", "part", ["key"], newest)
    table.merge(rows(("a", 1, 1), ("b", 1, 1)))
    with stopping_in_swap():
        table.merge(rows(("b", 2, 1), ("d", 1, 1)))
    lake.empty_partitions("t_settled", [1])

    table.merge(rows(("b", 3, 1)))
    table.merge(rows(("c", 1, 2)))
    assert values(table.read()) == [("a", 1, 1), ("b", 3, 1), ("c", 1, 2), ("d", 1, 1)]


def test_replace_keys_can_empty_partition_and_matches_null_keys(lake, rows):
    table = RevisedTable(lake, "t", "part", ["key"])
    table.revise(rows(("a", 1, 1), (None, 3, 2), ("c", 1, 2)))
    table.replace_keys(rows(("a", 0, 1), (None, 0, 2)), rows((None, 2, 2)))
    assert values(table.read()) == [("c", 1, 2), (None, 2, 2)]
    table.replace_keys(rows(("c", 0, 2), (None, 0, 2)), rows())
    assert values(table.read()) == []


def test_time_travel_by_version_or_timestamp(lake, rows):
    table = VersionedTable(lake, "t")
    timestamps = [datetime(2025, 3, day, tzinfo=UTC) for day in range(1, 5)]
    assert table.commit(rows(("a", 1, 0)), timestamps[1]) == 1
    with stopping_in(Lakehouse, "append"):
        table.commit(rows(("never committed", 1, 0)), timestamps[2])
    assert table.commit(rows(), timestamps[2]) == 2
    assert table.commit(rows(("a", 3, 0)), timestamps[3]) == 3

    assert (
        values(table.version(1))
        == values(table.as_of(timestamps[1].replace(hour=23)))
        == [("a", 1, 0)]
    )
    assert values(table.version(2)) == []
    assert values(table.as_of(timestamps[3])) == [("a", 3, 0)]
    history = values(table.history(), "version_no", "operation")
    assert history == [(1, "create"), (2, "replace"), (3, "replace")]
    with pytest.raises(LookupError):
        table.as_of(timestamps[0])


def test_schema_evolution_is_idempotent_and_does_not_rewrite_files(lake, rows):
    original_files = lake.replace("t", rows(("a", 1, 0))).inputFiles()
    original_bytes = [
        Path(file.removeprefix("file://")).read_bytes() for file in original_files
    ]
    table = EvolvingTable(lake, "t")
    for _ in range(2):
        table.add_column("score", DoubleType())
        table.rename_column("version", "edition")
    table.append(
        rows(("b", 2, 0)).selectExpr(
            "0.5d AS score", "version AS edition", "key", "part"
        )
    )

    for evolved_table in (table, EvolvingTable(reopen_lakehouse(lake), "t")):
        assert values(evolved_table.read(), "key", "edition", "score") == [
            ("a", 1, None),
            ("b", 2, 0.5),
        ]
    assert [
        Path(file.removeprefix("file://")).read_bytes() for file in original_files
    ] == original_bytes
    for name, data_type in (("score", StringType()), ("version", DoubleType())):
        with pytest.raises(ValueError):
            table.add_column(name, data_type)
    with pytest.raises(ValueError):
        table.rename_column("key", "score")


def test_backdated_commit_does_not_shadow_later_version_and_rerun_is_idempotent(
    lake, rows
):
    table = VersionedTable(lake, "t")
    earlier_ts, later_ts = (datetime(2025, 3, day, tzinfo=UTC) for day in (1, 2))
    for _ in range(2):
        assert [
            table.commit(rows(("a", ts.day, 0)), ts) for ts in (later_ts, earlier_ts)
        ] == [1, 2]
    assert [values(table.as_of(ts), "version") for ts in (earlier_ts, later_ts)] == [
        [1],
        [2],
    ]


def test_read_avoids_full_base_table_shuffle_when_late_rows_cannot_be_broadcast(
    spark_without_broadcast,
):
    session = spark_without_broadcast
    table = MergedTable(Lakehouse.temporary(session), "t", "part", ["key"], newest)
    for version, size in enumerate((2000, 20)):
        table.merge(
            session.range(size).selectExpr(
                "nullif(id, 0) key", f"{version} version", "1 part"
            )
        )
    assert max_shuffle_rows(table.read()) < 100
    assert values(table.read().groupBy("version").count()) == [(0, 1980), (1, 20)]
