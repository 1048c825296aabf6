"""Session settings and the shared scratch folder.

Jobs that must cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session; only a
local-mode session without the setting gets a private folder, so tests can run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clocks and adaptive query execution, which
# coalesces small shuffle partitions and splits skewed join partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Streaming state in RocksDB (on local disk, checkpointed incrementally through its
# change log) rather than in executor memory, so window and de-duplication state can
# grow with the number of households. Fixed per checkpoint once a query has started.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_streaming_settings(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session names a provider of its own."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None) or ""
    if current and "HDFSBackedStateStoreProvider" not in current:
        return
    for name, value in STREAMING_SETTINGS.items():
        spark.conf.set(name, value)


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "meterflow") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    # checkpoint files written for numbering are removed by Spark once unreferenced
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (remote)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


# Checkpoint folders of local sessions that name none, by application; each is removed
# when this Python process ends.
_local_roots: dict[str, tempfile.TemporaryDirectory] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from ``spark.checkpoint.dir`` (session or context configuration). When it
    is unset and the session runs in local mode, a private folder is created and
    registered; on a cluster an unset setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if sc is None or not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        if sc.applicationId not in _local_roots:
            _local_roots[sc.applicationId] = tempfile.TemporaryDirectory(
                prefix="meterflow-checkpoints-", ignore_cleanup_errors=True)
        root = _local_roots[sc.applicationId].name
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def default_parallelism(spark: SparkSession) -> int:
    """The cluster's default parallelism (total executor cores in most setups)."""
    sc = _context(spark)
    if sc is not None:
        return max(1, sc.defaultParallelism)
    return max(1, int(spark.conf.get("spark.default.parallelism", str(os.cpu_count() or 1))))


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job.

    It is removed when the application ends; :func:`remove_run_dir` removes it earlier.
    """
    path = f"{checkpoint_root(spark)}/meterflow-runs/{name}-{uuid.uuid4().hex[:12]}"
    if (found := file_system(spark, path)) is not None:
        fs, folder = found
        fs.mkdirs(folder)
        fs.deleteOnExit(folder)
        _run_dirs.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_run_dir` made in this process, and no other."""
    if path in _run_dirs:
        fs, folder = file_system(spark, path)
        fs.delete(folder, True)
        _run_dirs.discard(path)


_run_dirs: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """The cluster's own file system for a path, which need not be local to this machine."""
    sc = _context(spark)
    if sc is None:
        return None
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(sc._jsc.hadoopConfiguration()), folder
