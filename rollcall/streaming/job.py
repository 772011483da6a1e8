"""The attendance streaming source and a base class for exactly-once micro-batch processing."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.frames import create_small_df
from rollcall.schemas import RAW_ATTENDANCE
from rollcall.sources.files import FORMAT_OPTIONS, Folder
from rollcall.sources.scratch import staged
from rollcall.sources.store import Draft, Snapshot, TableStore
from rollcall.sources.tables import detect_format

# Input bytes per batch. A failure replays one batch, so this bounds the rework on a large backlog.
BATCH_BYTES = 64 * 1024**3


def read_feed(spark: SparkSession, data_dir: str, **options: str | int) -> DataFrame:
    """Read the raw attendance table in `data_dir` as a stream, picking up files as they arrive.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger` to limit the batch size.
    """
    file_format = detect_format(spark, data_dir, RAW_ATTENDANCE.name)
    reader = spark.readStream.format(file_format).options(
        **FORMAT_OPTIONS[file_format], **options
    )
    # The braces make the path a glob pattern, which can match a single file or a directory.
    pattern = f"{data_dir}/{{{RAW_ATTENDANCE.name}.{file_format}}}"
    return reader.schema(RAW_ATTENDANCE.ddl).load(pattern)


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match the one used to write its tables."""


class FeedJob(ABC):
    """Base class for streaming jobs that incrementally update tables in a dedicated store.

    A batch's writes and its ID are committed atomically. When Spark replays a batch after a
    failure, either the first attempt left nothing visible or the batch is skipped. Batch IDs are
    scoped to one checkpoint: if it is lost, replaced or out of sync with the tables, the job
    raises `CheckpointMismatchError` rather than lose or duplicate records.
    """

    result_table: str
    output_mode = "append"

    def __init__(self, store: TableStore):
        self.store = store
        self._checkpoint = f"{store.root}/_stream"
        if any(key.split()[0] != self.result_table for key in store.current().marks):
            raise ValueError(
                f"{store.root} belongs to another job; a stream needs its own folder"
            )

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations, possibly stateful, that precede `foreachBatch`."""
        return feed

    @abstractmethod
    def update(self, draft: Draft, batch: DataFrame) -> None:
        """Write the changes from one batch of prepared rows to `draft`."""

    def start(self, feed: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. `trigger` is passed to `writeStream.trigger`."""
        self._own_mark(self.store.current())
        writer = self.prepare(feed).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", self._checkpoint)
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result table."""
        self.start(feed, availableNow=True).awaitTermination()
        snapshot = self.store.current()
        if self.result_table not in snapshot.tables:
            snapshot = self._publish_empty_tables()
        return snapshot.read(self.result_table)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        draft = self.store.draft()
        commit_key = self._own_mark(draft)
        last_batch_id = draft.marks.get(commit_key, -1)
        if batch_id == last_batch_id:
            # Already committed, but Spark's state store advances only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise CheckpointMismatchError(
                f"Batch {batch_id} cannot follow {last_batch_id} in {self.store.root}"
            )
        with staged(batch) as staged_batch:
            self.update(draft, staged_batch)
        draft.marks[commit_key] = batch_id
        draft.publish()

    def _own_mark(self, snapshot: Snapshot) -> str:
        """Validate the checkpoint and return the `marks` key for its last committed batch ID."""
        checkpoint = Folder(self.store.spark, self._checkpoint)
        metadata = (
            checkpoint.read_text("metadata") if checkpoint.exists("metadata") else "{}"
        )
        commit_key = f"{self.result_table} of query {json.loads(metadata).get('id')}"
        if snapshot.marks.keys() - {commit_key}:
            raise CheckpointMismatchError(
                f"{self._checkpoint} did not write these tables; restore it, or use a new folder"
            )
        return commit_key

    def _publish_empty_tables(self) -> Snapshot:
        draft = self.store.draft()
        self.update(
            draft,
            self.prepare(create_small_df(self.store.spark, [], RAW_ATTENDANCE.ddl)),
        )
        return draft.publish()
