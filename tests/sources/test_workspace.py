from pathlib import Path
from types import SimpleNamespace

import pytest

from coursetally.operators.evaluation import materialize, temporary_scratch
from coursetally.sources.workspace import (
    Workspace,
    require_shared_warehouse,
    get_checkpoint_dir,
)


def make_stub_cluster_session(conf):
    """Return a stub of a SparkSession on a cluster. The addresses are dummy values."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_stub_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_cluster_session({}))


def test_workspace_is_unique_and_under_checkpoint_dir(spark, space):
    assert Workspace.create(spark) != space
    assert space.root.startswith(get_checkpoint_dir(spark).rstrip("/"))
    assert spark.catalog.getDatabase(space.database).locationUri.endswith(
        f"{space.database}/tables"
    )


def test_cluster_rejects_warehouse_in_working_directory():
    require_shared_warehouse(
        make_stub_cluster_session({"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    )
    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        require_shared_warehouse(
            make_stub_cluster_session(
                {"spark.sql.warehouse.dir": f"file:{Path.cwd()}/tables"}
            )
        )


def test_temporary_scratch_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch():
        (file,) = materialize(outer_df.coalesce(1)).inputFiles()
    assert (
        not Path(file.removeprefix("file:")).parent.exists() and outer_df.count() == 3
    )
