"""Session settings the jobs rely on.

Every job assumes UTC session time and ANSI SQL semantics (errors on bad
casts unless a ``try_`` form is used). Adaptive execution is switched on so
Spark can coalesce small shuffle partitions, turn a sort-merge join into a
broadcast join once it has seen the real size of a side, and split skewed
shuffle partitions of a join at run time.
"""

from __future__ import annotations

import os
import tempfile
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings applied by build_session(); jobs also work on a session built
# elsewhere as long as the time zone is UTC.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only once adaptive execution has measured it;
    # never from file-size estimates, which can be far off after decoding.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    # Streaming state (latest change per id, counts per api and minute) grows
    # with the tables; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or fetch) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. When the
    setting is absent and Spark runs in local mode (tests, a laptop), a fresh
    folder is created under the system temporary directory and registered as
    the checkpoint directory. On a cluster an absent setting is an error,
    because a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    base = os.environ.get("TMPDIR", tempfile.gettempdir())
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-", dir=base))
    return sc.getCheckpointDir().rstrip("/")


# Runtime broadcast bound used while the library executes its own writes.
MEASURED_BROADCAST_BYTES = "64MB"


_settings_lock = threading.Lock()
_settings_held: dict[tuple, tuple[int, dict]] = {}


@contextmanager
def _settings(spark: SparkSession, keys: list[str], choose: Callable[[dict], dict]):
    """Hold what ``choose`` makes of the current values of ``keys``.

    The caller's settings are restored when the outermost block ends, so nested
    and concurrent blocks (writes from several threads) are safe.
    """
    held = (id(spark), *keys)
    with _settings_lock:
        depth, saved = _settings_held.get(held, (0, {}))
        if depth == 0:
            saved = {k: spark.conf.get(k, None) for k in keys}
            for k, v in choose(saved).items():
                spark.conf.set(k, v)
        _settings_held[held] = (depth + 1, saved)
    try:
        yield spark
    finally:
        with _settings_lock:
            depth, saved = _settings_held[held]
            if depth == 1:
                del _settings_held[held]
                for k, v in saved.items():
                    if v is None:
                        spark.conf.unset(k)
                    else:
                        spark.conf.set(k, v)
            else:
                _settings_held[held] = (depth - 1, saved)


def measured_broadcasts(spark: SparkSession):
    """Broadcast join sides only after adaptive execution has measured them.

    Spark's static planner broadcasts a side whose estimated size (from file
    sizes) is under ``spark.sql.autoBroadcastJoinThreshold``; for highly
    compressible data, such as replicated tables, that estimate can be a
    small fraction of the decoded size and the broadcast runs executors out
    of memory. Inside this block static broadcasts are off and adaptive
    execution broadcasts only sides whose shuffle output it has measured
    below the adaptive threshold.
    """
    static, adaptive = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"

    def choose(saved: dict) -> dict:
        unset = saved[adaptive] is None or saved[adaptive].strip() in ("", "-1")
        return {static: "-1", adaptive: MEASURED_BROADCAST_BYTES if unset else saved[adaptive]}

    return _settings(spark, [static, adaptive], choose)


# Shuffled bytes per task for rows of a key or two: about a million rows.
NARROW_PARTITION_BYTES = "6MB"


def narrow_partitions(spark: SparkSession):
    """Give tasks less shuffled data, for joins of bare keys.

    Adaptive execution merges shuffle partitions by their compressed size.
    Keys take so few bytes that a task of the usual size gets many millions of
    them, which need a multiple of that memory once they are sorted.
    """
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    return _settings(spark, [size], lambda saved: {size: NARROW_PARTITION_BYTES})


def initial_partitions(spark: SparkSession, least: int):
    """Begin shuffles with at least ``least`` partitions; adaptive execution merges small ones.

    It can't divide a partition whose rows have many different keys.
    """
    key, usual = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", spark.conf.get("spark.sql.shuffle.partitions")
    return _settings(spark, [key], lambda saved: {key: str(max(least, int(saved[key] or usual)))})


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent driver-side actions (table writes, counts) at once.

    Each task is a zero-argument callable that submits Spark jobs; running
    them from separate threads lets the scheduler overlap their stages. The
    first failure is raised after all tasks finished.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    return {name: f.result() for name, f in futures.items()}
