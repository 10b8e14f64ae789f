"""Long-running queries that poll sources unable to trigger a batch, such as a database table."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_POLL_INTERVAL_SECONDS = 0.05


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even with no new input, without adding any rows."""
    heartbeat_df = stream_df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return stream_df.unionByName(
        heartbeat_df.filter("value < 0").select(), allowMissingColumns=True
    )


class PollingQuery:
    """Context manager for a query over a :func:`with_heartbeat` stream. Stops the query on exit.

    Such a query is never idle, so Spark's ``processAllAvailable`` would block forever.
    """

    def __init__(self, query: StreamingQuery):
        self.query = query

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.query.stop()

    def catch_up(self) -> None:
        """Block until a batch started after this call completes. Propagates query failures."""
        target_batch_id = self._last_batch() + 2
        while self._last_batch() < target_batch_id:
            self._pause()

    def _last_batch(self) -> int:
        while (progress := self.query.lastProgress) is None:
            self._pause()
        return progress["batchId"]

    def _pause(self) -> None:
        if self.query.awaitTermination(_POLL_INTERVAL_SECONDS):
            raise RuntimeError("The stream was stopped before it had caught up.")
