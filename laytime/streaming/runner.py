"""Streaming query runner and a persisted table that merges micro-batches."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from laytime.sources.documents import OwnedFolders, find_latest_completed
from laytime.sources.tables import create_small_table

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Resume a streaming query from its checkpoint and process all available files.

    With a ``trigger_interval`` such as '1 minute', the query polls for new files until it is stopped.
    Unless the session configures a state store provider, RocksDB is used so that state can exceed the heap.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    use_default_store = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if use_default_store:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        query = (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        if use_default_store:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchTable:
    """A table that writes each micro-batch to its own *run*, keyed by batch ID, so replays are idempotent.

    ``merge`` combines the rows of several batches. Compaction is tiered: every ``fan_in``-th run absorbs
    the runs since the previous compaction, every ``fan_in``-th compacted run does the same one tier up,
    and so on. Each row is therefore rewritten only a logarithmic number of times, and readers merge few runs.

    Runs written by this instance are deleted ``fan_in`` batches after compaction, so they remain available
    to replays and readers until then. Runs written before a restart are not deleted.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 8
    _written: OwnedFolders = field(default_factory=OwnedFolders, init=False, repr=False)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table. Batch IDs must be consecutive, starting at 0."""
        if runs_to_compact := self._runs(batch_id - 1) - self._runs(batch_id):
            batch_df = batch_df.unionByName(self._load(runs_to_compact))
        self._written.claim(self.spark, self._path(batch_id))
        self.merge(batch_df).write.option(_SUCCESS_MARKER_KEY, True).parquet(
            self._path(batch_id), mode="overwrite"
        )
        retained_runs = set().union(
            *map(self._runs, range(batch_id - self.fan_in, batch_id + 1))
        )
        self._written.remove_all_but(self.spark, set(map(self._path, retained_runs)))

    def read(self) -> DataFrame:
        """Read the table as of the latest completed batch."""
        last_batch_id = find_latest_completed(
            self.spark, f"{self.folder}/runs", "_SUCCESS"
        )
        if last_batch_id is None:
            return create_small_table(self.spark, [], self.schema)
        run_ids = self._runs(last_batch_id)
        return (
            self.merge(self._load(run_ids)) if len(run_ids) > 1 else self._load(run_ids)
        )

    def _runs(self, last_batch_id: int) -> set[int]:
        """Return the runs covering all batches through ``last_batch_id``, each identified by its last batch ID."""
        run_ids, span = set(), 1
        while last_batch_id >= 0:
            while not (last_batch_id + 1) % (span * self.fan_in):
                span *= self.fan_in
            run_ids.add(last_batch_id)
            last_batch_id -= span
        return run_ids

    def _path(self, run_id: int) -> str:
        return f"{self.folder}/runs/{run_id}"

    def _load(self, run_ids: Iterable[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._path, run_ids))
