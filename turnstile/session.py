"""Spark session settings and the shared working folder.

Jobs that write (stores, quarantines, stream sinks and checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on shared storage so a lost executor's work can be redone by
another one. On a local master with no folder configured, a fresh folder is
made for the session, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library benefits from: adaptive execution
# (runtime coalescing, broadcast conversion and skewed-partition splitting),
# a fixed session zone so month keys never shift, no web UI, and streaming
# state kept in RocksDB on local disk rather than in executor memory, with
# changelog checkpointing so each micro-batch uploads only what changed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "turnstile",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Session for local runs and tests; on a cluster, spark-submit supplies the master."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    Reads ``spark.checkpoint.dir`` (or a folder already given to the
    SparkContext). Only a local master may fall back to a fresh folder of its
    own; a cluster without a shared folder is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder)")
        configured = tempfile.mkdtemp(prefix="turnstile-")
    sc.setCheckpointDir(configured)
    # The SparkContext appends a unique subfolder; report the one it uses.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent driver-side steps (each submitting its own Spark jobs) at once.

    Spark schedules the jobs of all steps together, so small tables no longer
    wait for each other. Returns each step's result by name; the first
    failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
