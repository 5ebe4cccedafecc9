"""SparkSession setup with default configuration for fitloom jobs."""

import socket
from collections.abc import Mapping

from pyspark.sql import SparkSession

GC_FREEZE_CONFIG_KEY = "spark.fitloom.freezeWorkerObjects"

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site per column operation makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Python workers run GC after every task; freezing their loaded libraries saves more time than a short training
    # pass takes. This is off in externally created sessions, whose workers may also run other code.
    GC_FREEZE_CONFIG_KEY: "true",
    # Use RocksDB because streaming queries keep state for every key seen, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Unix domain sockets give Python workers lower latency than TCP, which matters for fits with hundreds of short passes.
# Socket paths must be short and cluster container paths are often too long, so this is the default only in local mode.
LOCAL_SPARK_CONFIG = {
    "spark.python.unix.domain.socket.enabled": str(hasattr(socket, "AF_UNIX")).lower()
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is determined by ``spark-submit``."""
    local_conf = (
        LOCAL_SPARK_CONFIG if master and master.partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("fitloom").config(
        map={**DEFAULT_SPARK_CONFIG, **local_conf, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
