"""Where jobs write: the shared checkpoint folder, never a machine-local one on a cluster."""

import pytest

from loglens.plans import workspace


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf, checkpoint_dir=None):
        self.master = master
        self._conf = _Conf(conf)
        self._dir = checkpoint_dir
        self.set_to = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self.set_to = path


class _Session:
    def __init__(self, sc):
        self.sparkContext = sc


def test_setting_is_used_when_present():
    sc = _Context("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ck/"})
    assert workspace.checkpoint_root(_Session(sc)) == "hdfs://nn/shared/ck"
    assert workspace.run_folder(_Session(sc), "job").startswith("hdfs://nn/shared/ck/loglens/job-")


def test_cluster_without_setting_is_an_error():
    with pytest.raises(ValueError):
        workspace.checkpoint_root(_Session(_Context("yarn", {})))


def test_local_session_without_setting_gets_a_temporary_folder():
    sc = _Context("local[2]", {})
    root = workspace.checkpoint_root(_Session(sc))
    assert sc.set_to == root


def test_run_folders_are_new_each_time():
    sc = _Context("local[2]", {"spark.checkpoint.dir": "/shared"})
    assert workspace.run_folder(_Session(sc), "x") != workspace.run_folder(_Session(sc), "x")
