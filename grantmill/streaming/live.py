"""Update warehouse tables from a stream exactly once, without a full rewrite for every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantmill.operators.quality import require_unique_keys
from grantmill.schemas import Table
from grantmill.scratch import materialize, short_lived_tables
from grantmill.session import run_concurrently, unless_set
from grantmill.sources import files
from grantmill.sources.buckets import bucket_count, prune_parts, stage_buckets
from grantmill.sources.warehouse import Part, Warehouse

# Late data is always accepted, so state is never evicted. Use RocksDB to keep state on disk rather than on the heap,
# and changelog checkpointing so that each micro-batch checkpoints only its changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def first_per_key_sql(keys: str, order_by: str) -> str:
    """Build a merge query that deduplicates by `keys`, keeping the first row according to `order_by`."""
    ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS _rank FROM {{rows}}"
    return f"SELECT * EXCEPT (_rank) FROM ({ranked_sql}) WHERE _rank = 1"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table defined by the query `fold` over ``{rows}``, which stands for all rows ever added.

    `fold` merges rows that share a `key`, and must be associative and commutative. This allows a micro-batch to be
    compacted with only the most recent, small writes. Write sizes at least double from newest to oldest, which keeps
    both the number of writes and write amplification low. The query is published with the table, so every warehouse
    reader sees the merged view. If `gated_as` is set, that view must pass the given table's unique key check.
    """

    name: str
    key: str
    fold: str
    gated_as: Table | None = None

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current merged contents of the table."""
        return warehouse.read(self.name)

    def read_near(self, warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
        """Read the unmerged stored rows, pruned to the buckets and key range of `batch_df`."""
        parts = prune_parts(warehouse.parts(self.name), batch_df.select(self.key))
        min_key, max_key = batch_df.agg(F.min(self.key), F.max(self.key)).first()
        unmerged_parts = [replace(part, fold=None) for part in parts]
        return warehouse.read(self.name, unmerged_parts).filter(
            F.col(self.key).between(min_key, max_key)
        )

    def merge(self, warehouse: Warehouse, df: DataFrame) -> list[Part]:
        """Stage the new rows, compact recent writes as needed, and return the parts to publish."""
        existing_writes = [
            list(parts)
            for _, parts in groupby(warehouse.parts(self.name), lambda part: part.write)
        ]
        new_parts = self._stage(
            warehouse, df.sparkSession.sql(self.fold, rows=df), buckets=1
        )
        while existing_writes and _size(existing_writes[-1]) <= 2 * _size(new_parts):
            new_parts = existing_writes.pop() + new_parts
        if (buckets := bucket_count(_size(new_parts))) > 1 or len(new_parts) > 1:
            new_parts = self._stage(warehouse, warehouse.scan(new_parts), buckets)
        unchanged_parts = [part for parts in existing_writes for part in parts]
        if self.gated_as:
            overlapping_parts = prune_parts(
                unchanged_parts, warehouse.scan(new_parts).select(self.key)
            )
            require_unique_keys(
                {self.gated_as: warehouse.scan(overlapping_parts + new_parts)}
            )
        return unchanged_parts + new_parts

    def _stage(self, warehouse: Warehouse, df: DataFrame, buckets: int) -> list[Part]:
        parts = stage_buckets(warehouse, self.name, df, F.col(self.key), buckets)
        return [replace(part, fold=self.fold) for part in parts]


def _size(parts: list[Part]) -> int:
    return sum(part.rows for part in parts)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    compute_updates: Callable[[DataFrame, int], Mapping[LiveTable, DataFrame]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges `compute_updates(batch_df, batch_id)` into its tables for each micro-batch.

    The tables are published atomically with the batch ID, and the checkpoint is stored in the same warehouse. On
    restart Spark replays the last micro-batch, which is skipped if it was already published.
    With an `interval` such as "5 minutes" the query keeps running; otherwise it processes all available data and stops.
    """
    spark = stream.sparkSession
    marker_key = f"stream {job_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(spark):
            # Consume the whole batch even on replay, because that is what advances the streaming state.
            batch_df = materialize(batch_df)
            if warehouse.mark(marker_key) == batch_id:
                return
            updates = compute_updates(batch_df, batch_id)
            parts = run_concurrently(
                spark, lambda table: table.merge(warehouse, updates[table]), updates
            )
            warehouse.publish(
                {table.name: merged for table, merged in zip(updates, parts)},
                {marker_key: batch_id},
            )

    checkpoint = f"{warehouse.root}/_streams/{job_name}"
    if warehouse.mark(marker_key) is not None and not files.exists(spark, checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, and reading the stream again would count rows twice"
        )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with unless_set(spark, _STATE_SETTINGS):
        return writer.start()
