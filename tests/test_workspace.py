from types import SimpleNamespace

import pytest

from tidemill import workspace
from tidemill.sources.filesystem import Folder


def test_checkpoints_use_configured_folder(spark):
    assert spark.conf.get(workspace.CHECKPOINT_SETTING) in workspace.new_scratch_path(
        spark, "job"
    )
    df = workspace.materialize(spark.range(5))
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_cluster_requires_shared_checkpoint_folder(master):
    fake_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    assert workspace.run_concurrently(
        spark, spark.range(2).count, spark.range(3).count
    ) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_working_folder_is_deleted_on_exit_without_affecting_other_tables(spark):
    with workspace.working_folder(spark) as folder:
        intermediate_df = workspace.stash(spark.range(5), folder)
        result_df = workspace.stash(intermediate_df.filter("id > 2"))
        assert Folder(spark, folder).names()
    assert not Folder(spark, folder).exists(".")
    assert sorted(row.id for row in result_df.collect()) == [3, 4]
