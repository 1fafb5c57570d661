"""Tests for the correctness, atomicity and idempotency of versioned appends and upserts."""

from pathlib import Path
from random import Random
from shutil import copytree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pagetide.sources.versioned import UNPARTITIONED, AppendOnlyTable, KeyedTable
from tests.support import create_df, collect_sorted_rows

SCHEMA = "part INT, id BIGINT, value STRING"


@pytest.mark.parametrize("partition_by", [UNPARTITIONED, "part"])
def test_keyed_table_matches_dict_model_across_compactions(
    spark, tmp_path, partition_by
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["part", "id"], partition_by, max_layers=3
    )
    keys = [(part, row_id) for part in (1, 2) for row_id in (None, 1, 2)]
    rng, model, snapshots = Random(5), {}, []
    for version in range(12):
        snapshots.append({(*key, value) for key, value in model.items()})
        changes = [
            (*key, f"v{version}", rng.random() < 0.3)
            for key in rng.sample(keys, version % 5)
        ]
        table.upsert(create_df(spark, f"{SCHEMA}, _deleted BOOLEAN", changes))
        for part, row_id, value, deleted in changes:
            model[part, row_id] = value
            if deleted:
                del model[part, row_id]
        assert sorted(map(repr, collect_sorted_rows(table.read()))) == sorted(
            repr((*k, v)) for k, v in model.items()
        )
    for version in (0, 3, 5):
        assert (
            set(collect_sorted_rows(table.read(before=version))) == snapshots[version]
        )
    superseded_dirs = {Path(folder).name for folder in table.superseded_folders()}
    assert {int(name.split("-")[0]) for name in superseded_dirs} >= {0, 1, 2, 3}
    active_files = table.read().inputFiles() + table.read(before=11).inputFiles()
    assert not superseded_dirs & {Path(file).parents[2].name for file in active_files}


def test_fully_deleted_partition_stays_empty_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], "part", max_layers=1)
    table.upsert(create_df(spark, SCHEMA, [(1, 1, "goes"), (2, 2, "stays")]))
    table.upsert(create_df(spark, f"{SCHEMA}, _deleted BOOLEAN", [(1, 1, None, True)]))
    assert collect_sorted_rows(table.read()) == [(2, 2, "stays")]


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(create_df(spark, SCHEMA, [(1, 1, "old")]))
    failing_df = spark.range(8).select(
        F.lit(1).alias("part"), "id", F.raise_error("lost").alias("value")
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, 1, "old")]
    table.upsert(create_df(spark, SCHEMA, [(1, 1, "new")]))
    assert collect_sorted_rows(table.read()) == [(1, 1, "new")]


def test_upsert_ignores_duplicate_version_and_rejects_older_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(create_df(spark, SCHEMA, [(1, 1, "first")]), version=4)
    table.upsert(create_df(spark, SCHEMA, [(1, 1, "again")]), version=4)
    assert collect_sorted_rows(table.read()) == [(1, 1, "first")]
    with pytest.raises(ValueError, match="version 4"):
        table.upsert(create_df(spark, SCHEMA, []), version=3)


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for version in (0, 1, 1):
        table.append(create_df(spark, SCHEMA, [(1, 1, "row")]), version)
    assert (table.read(before=1).count(), table.read().count()) == (1, 2)


def test_version_committed_twice_is_read_once(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    table.append(create_df(spark, SCHEMA, [(1, 1, "row")]), version=0)
    [version_dir] = tmp_path.iterdir()
    copytree(version_dir, f"{version_dir}again")
    assert table.read().count() == 1
