"""Shared streaming utilities: checkpointing, state store configuration and upsert tables."""

import threading
from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendlens.plans.lookups import join_lookup
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import Measured, scratch_scope

# Keyword arguments for ``DataStreamWriter.trigger``, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Delivery IDs must never be evicted by a watermark, so state is unbounded and has to be stored on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()

BATCHES_PER_COMPACTION = 100


def start(
    namespace: Namespace, name: str, writer: DataStreamWriter, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under the namespace root."""
    conf = namespace.spark.conf
    checkpoint = namespace.root / "_checkpoints" / name
    writer = writer.queryName(f"{namespace.name}.{name}").option(
        "checkpointLocation", checkpoint.uri
    )
    # A query copies the session config on start, so the caller's config can be restored afterwards.
    with _settings_lock:
        unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _STATE_DEFAULTS[key])
            return writer.trigger(**trigger).start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def start_foreach_batch(
    namespace: Namespace,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows. A restart may replay the last batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return start(
        namespace,
        name,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        trigger,
    )


def initial_state_stream(
    namespace: Namespace, name: str, initial_df: DataFrame
) -> DataFrame:
    """Return the initial state as a stream, writing it to storage on the first start only.

    When unioned with the deliveries, these rows enter the aggregation state once, avoiding a join in every batch.
    """
    namespace.seed(name, initial_df)
    return namespace.spark.readStream.schema(initial_df.schema).parquet(
        namespace.location(name)
    )


class UpsertTable:
    """A streaming sink that upserts rows by key and can be queried at any time as ``name``.

    Each batch appends only its changed rows to the ``<name>_changes`` changelog, and ``name`` is a view of the
    latest row per key. A batch replayed after a restart appends identical rows, so upserts are idempotent.

    The view excludes the ``hidden`` columns and any rows that fail the ``visible`` predicate, which lets a
    batch soft-delete a key.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        visible: str = "true",
        hidden: Sequence[str] = (),
    ):
        self._namespace = namespace
        self._changes = f"{name}_changes"
        self._keys = keys
        namespace.create(
            self._changes, StructType([*schema, StructField("batch_id", LongType())])
        )
        visible_columns = ", ".join(
            column for column in schema.names if column not in hidden
        )
        latest_sql = self._latest_sql(namespace.qualified(self._changes))
        namespace.publish_view(
            name, f"SELECT {visible_columns} FROM ({latest_sql}) WHERE {visible}"
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch to the changelog, periodically compacting it first to drop superseded rows."""
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            self._namespace.replace(self._changes, self.before(batch_id))
        self._namespace.append(
            self._changes, batch_df.withColumn("batch_id", F.lit(batch_id))
        )

    def before(self, batch_id: int, keys: Measured | None = None) -> DataFrame:
        """Return the latest row per key before ``batch_id``, optionally limited to ``keys``. Safe on batch replay."""
        changes_df = self._namespace.table(self._changes).filter(
            F.col("batch_id") < batch_id
        )
        if keys:
            changes_df = join_lookup(changes_df, keys, self._keys, "left_semi")
        return self._namespace.spark.sql(
            self._latest_sql("{changes}"), changes=changes_df
        )

    def _latest_sql(self, changes_table: str) -> str:
        return f"""
            SELECT latest.* FROM (
                SELECT max_by(struct(*), batch_id) AS latest FROM {changes_table} GROUP BY {", ".join(self._keys)}
            )"""


def start_upserts(
    namespace: Namespace,
    name: str,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that upserts the results of a streaming aggregation into the table ``name``."""
    table = UpsertTable(namespace, name, aggregated_df.schema, keys)
    return start_foreach_batch(namespace, name, aggregated_df, table.upsert, trigger)
