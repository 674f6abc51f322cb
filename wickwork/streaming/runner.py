"""Write streams to tables with exactly-once semantics.

Spark checkpoints a stream's progress and retries the in-flight micro-batch after a restart. Writes
are idempotent: each is labelled with its micro-batch, and a table skips labels it has already
committed. A job that reads one of its own tables writes that table last, so a retry either sees it
unchanged or has nothing left to write.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wickwork.operators.candles import MINUTE_KEY
from wickwork.sources.scratch import checkpoint, scratch_scope
from wickwork.sources.store import Store, Table
from wickwork.sources.timeline import Timeline

MINUTE_TIMELINE = Timeline("bar_time")


def for_each_batch(
    stream: DataFrame, store: Store, name: str, apply: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls `apply(batch_df, label)` per batch and checkpoints to the store.

    Set a trigger and start it, or pass it to `run_available_now`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            apply(batch_df, f"{name}_{batch_id}")

    checkpoint_path = f"{store.path}/_progress/{name}"
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def minute_table(store: Store, name: str) -> Table:
    """Return a table keyed by symbol and minute, with the layout `upsert_minutes` expects."""
    return store.table(name, key=MINUTE_KEY, layout=MINUTE_TIMELINE.layout)


def upsert_minutes(
    table: Table,
    updates_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Merge a batch's rows with the existing rows for the same minutes and upsert the result.

    The table holds the job's state, so a minute of any age can be updated. Only files that overlap
    the batch's timestamps are read.
    """
    if table.exists():
        updates_df = checkpoint(updates_df)
        existing_df = MINUTE_TIMELINE.read_near(table, updates_df)
        updates_df = merge(
            updates_df.unionByName(existing_df.join(updates_df, table.key, "left_semi"))
        )
    table.upsert(updates_df, label=label)
