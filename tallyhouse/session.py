"""Session settings and the shared work folder.

Jobs that write (layer folders, stream checkpoints, exports) put their
output under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared storage every executor can reach. Only when a session has no
such folder (a laptop or a test run) is a local one created and set.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC clock, adaptive execution with skew
# handling, and no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# State store that keeps streaming state in RocksDB on local disk instead of
# the JVM heap; worth it when Gold's dimensions have many distinct values.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "tallyhouse",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """Create or reuse a session with the lake's settings.

    ``rocksdb_state`` selects the RocksDB state store for streaming queries;
    it must be chosen before a stateful query first runs on a checkpoint.
    """
    builder = SparkSession.builder.appName(app_name)
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a session on a ``local`` master may do without one: it gets a new
    folder on this machine. On a cluster every executor would write to its own
    disk there, so a missing setting is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    return f"{shared_work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
