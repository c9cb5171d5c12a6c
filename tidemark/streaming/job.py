"""Base classes for streaming jobs whose results do not depend on micro-batch boundaries.

Spark's built-in watermark advances once per micro-batch, so which events are late depends on the
batch boundaries. To compare every event with all earlier ones, a job needs the order *within* a
batch, across all keys. It therefore runs the batch operators in ``foreachBatch`` and carries a few
values and tables from one batch to the next as state.

State is committed after the batch's outputs, and every output is tagged with the batch label. Retries
are idempotent: a replayed batch starts from the same state and writes only the missing outputs.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from functools import partial
from itertools import count
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.distributed.staging import materialize_with_metrics, side_by_side, spool
from tidemark.functions.frames import Extent, create_empty_df
from tidemark.functions.instants import timestamp_literal
from tidemark.settings import OptionError
from tidemark.sinks.folders import Draft, Folder
from tidemark.sinks.tables import AppendTable, MergeTable

# Labels of the batches that run before and after the stream's micro-batches. All labels sort in execution order.
BACKLOG = "backlog"
LAST = "last"

_STATE_DIR = "state"
_VALUES_FILE = "values.json"
_STATE_ROW_COUNTS_KEY = "held_rows"
_STATE_SEGMENTS_KEY = "held_pieces"

# A state segment: (label of the batch that wrote it, expiry period, row count).
Segment = tuple[str, int, int]


def format_batch_label(number: int) -> str:
    """Return the label for a micro-batch. Negative numbers denote the optional backlog, which precedes batch 0."""
    return BACKLOG if number < 0 else f"batch-{number:010d}"


def progress(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the latest ``batch`` label, clocks and state row counts of the stateful job at ``path``.

    The result is empty if no batch has completed yet.
    """
    state_root = Folder(spark, path) / _STATE_DIR
    label = max(state_root.names(), default=None)
    values = (
        {"batch": label, **(state_root / label).read_json(_VALUES_FILE)}
        if label
        else {}
    )
    return {
        name: value for name, value in values.items() if name != _STATE_SEGMENTS_KEY
    }


class StreamJob(ABC):
    """A streaming query with its checkpoint and its output tables, all under one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._failure: Exception | None = None

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the source streams into the streaming DataFrame whose batches are passed to ``write``."""

    @abstractmethod
    def write(self, df: DataFrame, number: int) -> None:
        """Write one micro-batch. Spark may retry this with the same ``number``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.prepare(*streams).writeStream.queryName(
            f"{type(self).__name__} in {self.folder.path}"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        checkpoint = (self.folder / "checkpoint").path
        return (
            writer.option("checkpointLocation", checkpoint)
            .foreachBatch(self._write_noting_failure)
            .start()
        )

    def run(self, *streams: DataFrame, **trigger: Any) -> None:
        """Start the job and wait for it to terminate. If a batch fails, re-raise its original exception."""
        try:
            self.start(*streams, **trigger).awaitTermination()
        except StreamingQueryException as error:
            raise self._failure or error from None

    @contextmanager
    def running(self, *streams: DataFrame) -> Iterator[Callable[[], None]]:
        """Run the job within a ``with`` block. Yields a function that waits until all available input is processed."""
        query = self.start(*streams)
        try:
            query.processAllAvailable()
            yield query.processAllAvailable
        finally:
            query.stop()

    def _write_noting_failure(self, df: DataFrame, number: int) -> None:
        try:
            self.write(df, number)
        except Exception as error:
            self._failure = error
            raise


class MicroBatch:
    """The rows of one batch, the state from the previous batch, and the state saved for the next.

    ``values`` holds JSON values that persist until overwritten. A state table is carried forward only if it
    is saved again. Outputs and state tables are written concurrently, and the batch ends when all writes finish.
    """

    def __init__(
        self,
        df: DataFrame,
        label: str,
        previous_state: Folder | None,
        next_state: Draft,
        scratch: Draft,
        start: Callable[..., Future],
    ) -> None:
        self.rows = df
        self.label = label
        self.values: dict[str, Any] = (
            previous_state.read_json(_VALUES_FILE) if previous_state else {}
        )
        self._held_counts: dict[str, int] = self.values.get(_STATE_ROW_COUNTS_KEY, {})
        self._held_pieces: dict[str, list[Segment]] = self.values.get(
            _STATE_SEGMENTS_KEY, {}
        )
        self.values |= {_STATE_ROW_COUNTS_KEY: {}, _STATE_SEGMENTS_KEY: {}}
        self.discarded: list[Draft] = []
        self.start = start
        self._before = previous_state
        self._after = next_state
        self._spools = (scratch / f"spool-{n}" for n in count())

    @property
    def is_last(self) -> bool:
        return self.label == LAST

    def held(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the state table that the previous batch saved as ``name``."""
        spark = self.rows.sparkSession
        if self._before is None:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet((self._before / name).path)

    def held_count(self, name: str) -> int:
        """Return the number of rows in ``held(name)``."""
        return self._held_counts[name] if self._before else 0

    def plus_held(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the same columns of the state table ``name``."""
        return df.unionByName(self.held(name, df.schema)) if self._before else df

    def hold(self, name: str, df: DataFrame, **metrics: Column) -> None:
        """Save ``df`` as a state table for the next batch, and record its aggregate ``metrics`` in ``values``."""

        def write_state() -> None:
            _, row_count, *metric_values = materialize_with_metrics(
                df, *metrics.values(), store=partial(spool, folder=self._after / name)
            )
            self.values[_STATE_ROW_COUNTS_KEY][name] = row_count
            self.values.update(zip(metrics, metric_values))

        self.start(write_state)

    def held_pieces(self, name: str) -> list[Segment]:
        """Return the segments that the previous batch recorded for a table stored outside the state folder."""
        return self._held_pieces.get(name, [])

    def hold_pieces(self, name: str, segments: list[Segment]) -> None:
        self.values[_STATE_SEGMENTS_KEY][name] = segments
        self.values[_STATE_ROW_COUNTS_KEY][name] = sum(
            row_count for *_, row_count in segments
        )

    def discard(self, folder: Draft) -> None:
        """Schedule a folder for deletion after this batch's state is committed, when no retry can need it."""
        self.discarded.append(folder)

    def append(self, table: AppendTable, df: DataFrame) -> None:
        self.start(table.append, df, self.label)

    def merge(self, table: MergeTable, changes: DataFrame) -> None:
        self.start(table.merge, changes, self.label)

    def spool(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to temporary storage that is deleted when the batch ends."""
        return spool(df, next(self._spools))

    def extent(self, time_col: str) -> Extent:
        return Extent.of(self.rows, time_col)

    def clock(self, name: str = "clock") -> Column:
        """Return the named clock's current timestamp, or null if it has never been advanced."""
        return timestamp_literal(self.values.get(name))

    def advance(self, micros: int | None, name: str = "clock") -> Column:
        """Advance the named clock monotonically and return its new timestamp."""
        timestamps = [ts for ts in (self.values.get(name), micros) if ts is not None]
        self.values[name] = max(timestamps, default=None)
        return self.clock(name)


class StatefulJob(StreamJob):
    """A job that carries state from each micro-batch to the next."""

    def __init__(self, spark: SparkSession, path: str, options: object = None) -> None:
        """``options`` is the configuration that the state depends on; it must be unchanged when the job resumes."""
        super().__init__(spark, path)
        self._signature = f"{type(self).__name__}({options!r})"
        self._states = self.folder / _STATE_DIR
        self._own_state: Draft | None = None

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Append or merge the batch's outputs, and save the state that later batches need."""

    def catch_up(self, backlog: DataFrame) -> None:
        """Backfill historical rows as a single batch, and save the state for ``start`` to resume from."""
        if self._states.names() in ([], [BACKLOG]):
            self.write(self.prepare(backlog), -1)
        elif not self.state().read_json(_VALUES_FILE).get(BACKLOG):
            raise RuntimeError(
                f"the stream in {self.folder.path} has started without a backlog"
            )

    def state(self) -> Folder | None:
        """Return the latest state folder, or None if there is none."""
        return next(
            (self._states / name for name in reversed(self._states.names())), None
        )

    def write(self, df: DataFrame, number: int) -> None:
        label = format_batch_label(number)
        previous_label = format_batch_label(number - 1)
        latest_label = max(self._states.names(), default=None)
        if latest_label == label:
            return
        if latest_label != previous_label and (latest_label is not None or number > 0):
            raise RuntimeError(
                f"{self.folder.path} cannot go on from {latest_label} with {label}"
            )
        self._step(df, label)

    def write_last(self, df: DataFrame) -> None:
        """Process the final batch, after which the job accepts no more input."""
        if self._states.names()[-1:] != [LAST]:
            self._step(df, LAST)

    def _step(self, df: DataFrame, label: str) -> None:
        previous_state = self.state()
        with self._states.publishing(label) as next_state:
            with self.folder.scratch() as scratch, side_by_side(
                df.sparkSession
            ) as start:
                batch = MicroBatch(
                    df, label, previous_state, next_state, scratch, start
                )
                if batch.values.setdefault("job", self._signature) != self._signature:
                    raise OptionError(
                        f"{self._signature} cannot resume {batch.values['job']}"
                    )
                batch.values.setdefault(BACKLOG, label == BACKLOG)
                self.process(batch)
            next_state.write_json(_VALUES_FILE, batch.values)
        for folder in filter(None, [self._own_state, *batch.discarded]):
            folder.remove()
        self._own_state = next_state
