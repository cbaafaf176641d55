"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder: published tables go under the session's
``spark.sql.warehouse.dir`` and lineage cuts go to the session's checkpoint folder
(``spark.checkpoint.dir``).  On a cluster both point at shared storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: AQE re-plans joins and partition counts from runtime
#: sizes, skew-join splits hot partitions, dates are read without a zone shift, and
#: stream state lives in RocksDB (spilling to disk, checkpointed to shared storage)
#: rather than on the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Rows that a task sorts at most, where rows are dealt by a key with very many values.
ROWS_PER_TASK = 100_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` over: the session's shuffle partitions, and more once each would hold over :data:`ROWS_PER_TASK`.

    The session's number is fixed, so without this the memory of a task that sorts its rows grows with the tables.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` over more tasks than the session's shuffle partitions, if these would each hold too many.

    Where they suffice ``df`` is left as it is, so that adaptive execution can merge small partitions and broadcast small tables.
    """
    tasks = tasks_for(df.sparkSession, rows)
    return df if tasks == tasks_for(df.sparkSession, 0) else df.repartition(tasks, *keys)


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("hearth")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables live."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the session; only when a local session names none is a folder under the
    warehouse set, so that ``DataFrame.checkpoint`` works there.  A cluster session has to name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage that all executors share")
    sc.setCheckpointDir(_join(warehouse_root(spark), "_checkpoints"))
    return sc.getCheckpointDir()


def dataset_tag(root: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never collide."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_root(spark: SparkSession, root: str, area: str) -> str:
    """Folder under the warehouse for the published outputs of jobs over ``root``."""
    return _join(warehouse_root(spark), "hearth", dataset_tag(root), area)


def state_root(spark: SparkSession, root: str, area: str) -> str:
    """Folder under the checkpoint root for stream state and stage bookkeeping."""
    return _join(checkpoint_root(spark), "hearth", dataset_tag(root), area)
