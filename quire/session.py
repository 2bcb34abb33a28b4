"""Session helpers: shared scratch folders and recommended settings.

Jobs that need durable intermediate state (streaming checkpoints, staged
tables, snapshots of merged counts) keep it below the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach.  When the
setting is absent, as in a local test session, a fresh temporary folder is
made and registered once for the whole session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a cluster session should carry for these jobs; tests use the same.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running word counts, open windows) kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, made up locally if unset."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; a cluster job needs a shared folder for its state"
            )
        root = tempfile.mkdtemp(prefix="quire-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        # Spark names the registered folder with a random subfolder of root.
        root = spark.sparkContext.getCheckpointDir() or root
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the checkpoint root for one run."""
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in purpose)
    return f"{checkpoint_root(spark)}/{safe}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, purpose: str) -> str:
    """Create a database whose managed tables live in a new scratch folder.

    Managed tables then never collide with stale directories of earlier
    runs, which would otherwise make ``saveAsTable`` fail.
    """
    location = scratch_path(spark, f"db-{purpose}")
    name = f"quire_{purpose}_{uuid.uuid4().hex[:8]}"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :loc",
        args={"name": name, "loc": location},
    )
    return name
