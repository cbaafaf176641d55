"""The month-end panel kept current from a stream of value rows.

Value rows arrive in file order and in any batch sizes, including late rows for old
months and revised repeats.  Per (indicator, region, calendar month) the best row counts -
``max(struct(date, value))``: the latest date, then the largest non-null value.  Each
micro-batch is reduced to the best row of every month it touched.

The sink is idempotent: batch ``n`` overwrites its own folder ``batch=n`` of a change
log, and the stream commits the batch to its checkpoint only after the write
succeeded.  A restart re-runs at most the last uncommitted batch with the same input,
which rewrites the same folder, so nothing is counted twice.  The current panel is
the change log reduced with the same ``max(struct)`` - a map-side-combined
aggregation - so it does not depend on batch boundaries.

Once a change log holds ``SNAPSHOT_BATCHES`` batches, the panel is written as a snapshot and a new log begins, so
readers open one snapshot and the batches since, however long the stream has run.  A stop before the snapshot
is committed leaves the old log in use.

The snapshot and its change log are the state kept across batches.  A best row of best rows is the best row of all, so a batch
need not look up what came before it: it costs what its own rows cost, however large the panel is.  There is no
watermark: any old month may still be revised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.schemas import VALUE_HISTORY
from hearth.sources.sinks import VersionedTable, is_missing_path

KEYS = ["indicator_id", "region_id", "month"]

#: Batches in a change log before it is folded into a snapshot.
SNAPSHOT_BATCHES = 16


def _snapshots(spark: SparkSession, state_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{state_dir}/snapshots")


def _log_folder(state_dir: str, snapshot: dict | None) -> str:
    """The change log since a snapshot."""
    return f"{state_dir}/changes" if snapshot is None else f"{state_dir}/changes-{snapshot['version']}"


def _log(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def _best_since(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The best row of every series-month, from the newest snapshot and its change log."""
    snapshot = _snapshots(spark, state_dir).latest()
    parts = [_log(spark, _log_folder(state_dir, snapshot)), None if snapshot is None else spark.read.parquet(snapshot["path"])]
    parts = [part.select(*KEYS, "best") for part in parts if part is not None]
    return reduce(DataFrame.union, parts).groupBy(*KEYS).agg(F.max("best").alias("best")) if parts else None


def _best_rows(rows: DataFrame) -> DataFrame:
    clean = rows.where(F.col("date").isNotNull()).withColumn(
        "value", F.when(~F.isnan("value"), F.col("value"))
    )
    return clean.groupBy("indicator_id", "region_id", F.trunc("date", "month").alias("month")).agg(
        F.max(F.struct(F.col("date").alias("d"), F.col("value").alias("v"))).alias("best")
    )


def run_month_end_stream(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None,
                         snapshot_batches: int = SNAPSHOT_BATCHES) -> None:
    """Consume every value file now available in ``source`` into the change log.

    ``source`` is a folder where Parquet files with the value history schema land, or a
    pattern that matches folders or files; they are read oldest first.  Progress and state live under
    ``state_dir`` (shared storage).  Calling again later processes only files that
    arrived since, resuming from the last committed batch.
    """
    reader = spark.readStream.schema(VALUE_HISTORY).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes_dir = _log_folder(state_dir, _snapshots(spark, state_dir).latest())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _best_rows(batch).select(*KEYS, "best").write.mode("overwrite").parquet(f"{changes_dir}/batch={batch_id}")

    query = (
        reader.parquet(source).writeStream
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = _log(spark, changes_dir)
    if log is not None and log.select("batch").distinct().count() >= snapshot_batches:
        _snapshots(spark, state_dir).replace(_best_since(spark, state_dir))


def current_month_end(spark: SparkSession, state_dir: str) -> DataFrame:
    """The month-end panel as of the last committed batch."""
    best = _best_since(spark, state_dir)
    if best is None:
        return spark.createDataFrame([], "indicator_id string, region_id string, date date, value double")
    return best.select("indicator_id", "region_id", F.col("best.d").alias("date"), F.col("best.v").alias("value"))
