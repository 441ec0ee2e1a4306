from types import SimpleNamespace

import pytest

from reelyard.filesystem import HadoopFolder
from reelyard.scratch import (
    SHARED_DIR_SETTING,
    materialize,
    passing_table,
    passing_tables,
    get_shared_dir,
)


def make_mock_cluster_session(conf):
    """Return a mock cluster session with only the attributes that the shared directory checks read."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_session_uses_configured_shared_dir():
    assert (
        get_shared_dir(
            make_mock_cluster_session({SHARED_DIR_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )


def test_temp_table_cleanup_deletes_only_its_own_files(spark):
    with passing_table(spark.range(5)) as temp_df:
        files = temp_df.inputFiles()
        derived_df = materialize(temp_df.where("id > 2"))
    assert files and not any(HadoopFolder(spark, file).exists() for file in files)
    assert derived_df.count() == 2


def test_temp_table_scope_retains_only_persisted_tables(spark):
    with passing_tables(spark) as persist:
        intermediate_df = materialize(spark.range(5))
        files = intermediate_df.inputFiles()
        result_df = persist(intermediate_df.where("id > 2"))
    assert (
        not any(HadoopFolder(spark, file).exists() for file in files)
        and result_df.count() == 2
    )
