"""Changelog sink: stateful streaming aggregates written per micro-batch and folded together now and then.

A streaming aggregation in update mode emits, per micro-batch, the keys whose
aggregate changed.  Each batch is written to its own folder named by batch
id, with overwrite, so a batch replayed after a restart replaces its own
output instead of adding to it.  The current table is the latest row per key.
Aggregation state and progress live in the checkpoint.

Every so many batches the latest rows of all keys are written whole.  Readers
start from the newest finished one, so what they scan does not grow with the
number of batches; older folders are no longer read and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import matching_paths

BATCH = "batch_id"
FOLD_EVERY = 20

#: State is kept on local disk with a bounded cache; Spark's default holds all of it in the executors' memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; the session's own settings come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_updates(updates: DataFrame, out_dir: str, checkpoint_dir: str, keys: list[str], once: bool = True,
                fold_every: int = FOLD_EVERY, derive: Callable[[DataFrame], DataFrame] | None = None):
    """Run a streaming aggregate in update mode into a changelog folder with a row per ``keys``.

    ``derive`` turns the changed groups of a batch into those rows; without it they are the rows.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it is returned running.
    """

    def write_batch(df: DataFrame, batch_id: int) -> None:
        rows = df if derive is None else derive(df)
        rows.write.mode("overwrite").parquet(f"{out_dir}/changes/{BATCH}={batch_id}")
        if (batch_id + 1) % fold_every == 0:
            whole = _latest(df.sparkSession, out_dir, keys, before=batch_id)
            whole.write.mode("overwrite").parquet(f"{out_dir}/whole/{BATCH}={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    with _state_on_disk(updates.sparkSession):
        query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def current_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The latest version of every key in a changelog folder."""
    return _latest(spark, out_dir, keys)


def _latest(spark: SparkSession, out_dir: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The latest row per key, from the newest whole table (older than batch ``before``) and the batches after it."""
    finished = [int(path.split(f"{BATCH}=")[1].split("/")[0]) for path in matching_paths(spark, f"{out_dir}/whole/*/_SUCCESS")]
    base = max((batch for batch in finished if before is None or batch < before), default=None)
    log = spark.read.parquet(f"{out_dir}/changes")
    if base is not None:
        whole = spark.read.parquet(f"{out_dir}/whole/{BATCH}={base}").withColumn(BATCH, F.lit(base))
        log = log.where(F.col(BATCH) > base).unionByName(whole)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    # Spread by key first: otherwise the task that reads a large file would sort all of its rows.
    return log.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")).select(*keys, "_v.*")
