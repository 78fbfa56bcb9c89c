"""The shared work folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tallyhouse.session import new_work_dir, shared_work_root


def test_work_dirs_are_fresh_and_under_the_shared_root(spark):
    root = shared_work_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root + "/x-") and b.startswith(root + "/x-")


def _session(master: str, configured: str | None):
    """A stand-in for a session on a cluster, made up for the test."""
    found = []
    return SimpleNamespace(
        sparkContext=SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: found[-1] if found else None,
            setCheckpointDir=found.append,
            getConf=lambda: SimpleNamespace(get=lambda key, default: configured),
        )
    )


def test_only_a_local_master_may_lack_a_shared_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[3,2,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_work_root(_session(master, None))
        assert shared_work_root(_session(master, "hdfs://lake/work/")) == "hdfs://lake/work"
    assert "tallyhouse-" in shared_work_root(_session("local[4]", None))
