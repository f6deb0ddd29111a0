"""Stopping and resuming a stream from its checkpoint.

Offsets, the watermark and the open buckets live in the checkpoint folder.
A micro-batch interrupted before its commit is replayed with the same batch
id on restart, and the batch-keyed sink replaces its rows, so the appended
table ends exactly as after an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame


class Interrupted(Exception):
    """Raised on purpose inside a micro-batch, which then does not commit."""


class ResumableStream:
    """One streaming query bound to one checkpoint folder and one sink.

    ``written`` lists the ids of all micro-batches that reached the sink, in
    order; a replayed one is there twice.
    """

    def __init__(self, build: Callable[[], DataFrame], sink, checkpoint: str, mode: str = "append"):
        self.build = build
        self.sink = sink
        self.checkpoint = checkpoint
        self.mode = mode
        self.written: list[int] = []

    def _run(self, before: int | None = None, after: int | None = None) -> None:
        """Process what is available, or stop before or after writing that many micro-batches."""
        start = len(self.written)

        def write(batch: DataFrame, batch_id: int) -> None:
            if len(self.written) - start == before:
                raise Interrupted(f"micro-batch {batch_id} has begun")
            self.sink(batch, batch_id)
            self.written.append(batch_id)
            if len(self.written) - start == after:
                raise Interrupted(f"micro-batch {batch_id} is written but not committed")

        writer = self.build().writeStream.outputMode(self.mode).foreachBatch(write)
        query = writer.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if before is None and after is None or Interrupted.__name__ not in str(error):
                raise

    def run_one_batch(self) -> None:
        """Run until one micro-batch has committed, and stop as the next begins.

        The next one is then in the checkpoint, so that a restart runs it even if
        no message has arrived since and only a moved watermark asks for it.
        """
        self._run(before=1)

    def stop_mid_batch(self) -> None:
        """Run the next micro-batch and stop after its rows are written, before it commits."""
        self._run(after=1)

    def finish(self) -> None:
        """Process everything available."""
        self._run()
