"""Start a warehouse's streaming queries and await their termination."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopline.scratch import spilled, tidying_up
from hoopline.sources.warehouse import Warehouse

# State never expires, so use RocksDB to keep it on executor disks rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` not set on the session while a query starts."""
    with _STREAM_START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream_df`` to ``process_batch``.

    ``process_batch`` must be idempotent. Any data it materializes is cleaned up after each batch.

    With a ``trigger_interval``, such as ``"30 seconds"``, the query keeps running. Otherwise it
    processes the available data and stops. In both cases, a restart resumes from the checkpoint.
    """

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # A stateful query disables adaptive query execution in its own session. The copy belongs
        # to the warehouse's session, so its joins can still split skewed partitions.
        with tidying_up(), spilled(warehouse.spark, batch_df) as materialized_df:
            process_batch(materialized_df)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.stream_folder}/{checkpoint_name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    with _apply_state_settings(stream_df.sparkSession):
        return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
