"""Helpers for starting streaming queries and committing each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemill.sources.store import Change, TableStore

BATCH_ID_KEY = "batch_id"


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint_path``.

    ``every`` is the trigger interval, such as ``"10 seconds"``. If it is omitted, the query
    processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def interval(duration: timedelta) -> str:
    """Format a duration as a trigger interval for :func:`start`."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def store_batches(
    stream_df: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, Change], None],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch and commit its writes atomically with the batch ID.

    Spark may replay the last batch after a restart; if it was already committed, it is not written
    again. No commit is made when ``write_batch`` changes nothing.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            previous_marks = dict(txn.marks)
            last_committed_id = previous_marks.get(BATCH_ID_KEY, -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"The checkpoint in {store.folder.uri} is behind its tables."
                )
            if batch_id > last_committed_id:
                txn.marks[BATCH_ID_KEY] = batch_id
                manifest_before_write = txn.manifest()
                write_batch(batch, txn)
                if txn.manifest() == manifest_before_write:
                    txn.marks = previous_marks
            elif mode == "update":
                # A replayed batch must still be evaluated to update the aggregation state.
                batch.write.save(format="noop", mode="append")

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(commit_batch)
    return start(writer, store.folder.path("checkpoint"), every)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse by several outputs. Partitions lost with an executor are recomputed."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
