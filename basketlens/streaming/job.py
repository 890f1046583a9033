"""Base class and helpers for streaming jobs: checkpointing, exactly-once output and query lifecycle.

A job keeps its tables in a ``TableStore`` and commits each micro-batch under its batch id. When Spark
replays a batch after a restart, a completed commit is skipped and an incomplete one was never
visible, so output is neither lost nor duplicated.

No job sets a watermark. Duplicates and late events may arrive after any delay and must still be
detected, so state is retained indefinitely, in RocksDB rather than on the heap.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.streaming import StreamingQuery

from basketlens.runtime import is_local_mode, scratch_scope, session_option
from basketlens.sources.stores import Table, TableStore
from basketlens.sources.tables import PURCHASE_FIELDS

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in the block. Existing session settings take precedence."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        # Upload only the batch's changelog on commit instead of whole state files.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count would cost a lookup before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local_mode(spark):
        # State partitions are never coalesced, and most of Spark's default 200 would be empty.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with ExitStack() as stack:
        for key, default in defaults.items():
            stack.enter_context(
                session_option(spark, key, spark.conf.get(key, default))
            )
        yield


def _distinct_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Spark's streaming deduplication shuffles all duplicates of a row to the same task. Deduplicating
    map-side first prevents a hot key from overloading that task.
    """
    return stream.mapInArrow(_distinct_within_batches, stream.schema).dropDuplicates()


def deduplicate_purchases(lines: DataFrame) -> DataFrame:
    """Select the purchase fields from a stream of lines and deduplicate on them."""
    # State keys are compared as bytes, so normalise signed zeros and NaNs to one representation each.
    normalized_price = nanvl(col("unit_price") + 0.0, lit(float("nan")))
    return deduplicate_stream(
        lines.select(*PURCHASE_FIELDS).withColumn("unit_price", normalized_price)
    )


class StreamJob(ABC):
    """Base class for restartable jobs that write a stream to tables under ``output``.

    Attributes:
        tables: the job's table definitions; the first is the result table.
        feed: the name of the input table that the job reads as a stream.
        static_inputs: the names of the static tables that the constructor takes after ``output``.
    """

    tables: ClassVar[Mapping[str, Table]]
    feed: ClassVar[str] = "purchase_events"
    static_inputs: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"

    def __init__(self, stream: DataFrame, output: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.output = output
        self.store = TableStore(self.spark, f"{output}/tables", self.tables)

    def starting_rows(self) -> dict[str, DataFrame]:
        """Return the initial rows to commit before the first event, keyed by table name."""
        return {}

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the stream whose micro-batches are passed to ``rows_for``."""

    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Return a micro-batch's rows to commit, keyed by table name. By default the batch goes to the result table."""
        return {next(iter(self.tables)): batch}

    def set_aside(self) -> DataFrame | None:
        """Return an optional stream of rejected events for the dead-letter sink at ``<output>/set_aside``."""
        return None

    def result(self) -> DataFrame:
        """Read the result table as of the latest commit."""
        return self.store.read(next(iter(self.tables)))

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start or resume the job with a Spark trigger, such as ``processingTime="1 minute"``."""
        if not self.store.versions.published:
            with scratch_scope(self.spark):
                if initial_rows := self.starting_rows():
                    self.store.commit("start", **initial_rows)
        main_writer = (
            self.changes()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
        )
        writers = {"main": main_writer}
        if (rejected_events := self.set_aside()) is not None:
            dead_letter_writer = rejected_events.writeStream.format("parquet")
            writers["set_aside"] = dead_letter_writer.option(
                "path", f"{self.output}/set_aside"
            )
        with _state_defaults(self.spark):
            return [
                writer.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        return self.run(availableNow=True)

    def run(self, **trigger: object) -> DataFrame:
        """Start the job, await termination and return the result. If one query fails, the others are stopped."""
        queries = self.start(**trigger)
        try:
            while not all([query.awaitTermination(timeout=5) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self.store.has(label):
            # Already committed, but the replayed batch must still be consumed to update the state store.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(self.spark):
                self.store.commit(label, **self.rows_for(batch))
