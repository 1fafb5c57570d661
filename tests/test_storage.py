"""Tests that intermediate results are written only to the cluster's shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pagetide import storage


def get_first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file:"))


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(storage.CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert get_first_input_file(materialized_df).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_removes_only_its_own_files(spark):
    persistent_df = storage.materialize(spark.range(3))
    with storage.scratch(spark) as materialize:
        scratch_file = get_first_input_file(materialize(persistent_df))
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert persistent_df.count() == 3


def test_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_CONF):
        storage.create_temp_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
