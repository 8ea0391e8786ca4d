"""The checkpoint folder of a session."""

from types import SimpleNamespace

import pytest

from revlens.session import checkpoint_root


def _session(master, setting=None, folder=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: setting or default))


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("yarn"))


def test_folder_of_the_session_is_used():
    assert checkpoint_root(_session("yarn", folder="hdfs:///shared/x")) == "hdfs:///shared/x"
