"""Where jobs keep their state: the work folder rules."""

import pytest

from flowdeck.session import run_folder, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = f"file:{path}/0000"


class _Session:
    """A stand-in with only what the folder rules read."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_setting_wins():
    assert work_root(_Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/fd/"})) == "hdfs:///shared/fd"


def test_context_folder_is_reused():
    assert work_root(_Session("yarn", checkpoint="hdfs:///ck/abc")) == "hdfs:///ck/abc"


def test_local_session_gets_a_private_folder_once():
    s = _Session("local[2]")
    first = work_root(s)
    assert first.startswith("file:/") and work_root(s) == first
    assert run_folder(s, "x") != run_folder(s, "x")


def test_cluster_without_setting_is_refused():
    with pytest.raises(ValueError):
        work_root(_Session("spark://host:7077"))
