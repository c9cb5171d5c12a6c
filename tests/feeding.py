"""Helpers that run a streaming job one micro-batch at a time, restarting it between batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.support import Row, to_arrow_table
from tidemark.sinks.folders import Draft, Folder
from tidemark.sources.files import read_file_stream
from tidemark.sources.tables import SourceTable
from tidemark.streaming.job import StreamJob

JobFactory = Callable[[SparkSession, str], StreamJob]


class FileStreamFeeder:
    """Feed a streaming job through one input directory for each of its source ``tables``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        job_factory: JobFactory,
        *tables: SourceTable,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.make = job_factory
        self.tables = tables
        for table in tables:
            (folder / table.name).mkdir(parents=True)

    def job(self) -> StreamJob:
        """Create a new job instance over the persisted state, simulating a process restart."""
        return self.make(self.spark, str(self.folder / "job"))

    def put(self, *batches: Sequence[Row]) -> None:
        for table, rows in zip(self.tables, batches, strict=True):
            source = self.folder / table.name
            pq.write_table(
                to_arrow_table(rows, table.schema),
                source / f"{len(list(source.iterdir()))}.parquet",
            )

    def run(self) -> StreamJob:
        """Start the job, process all new files as one micro-batch, and await termination."""
        job = self.job()
        streams = (
            read_file_stream(self.spark, str(self.folder / t.name), t.schema)
            for t in self.tables
        )
        job.start(*streams, availableNow=True).awaitTermination()
        return job

    def send(self, *batches: Sequence[Row]) -> StreamJob:
        self.put(*batches)
        return self.run()

    def send_with_crash(self, *batches: Sequence[Row]) -> StreamJob:
        """Write the batches, inject a failure right after the job first publishes output, and restart it."""
        self.put(*batches)
        with crashing_after_publication(), pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            self.run()
        return self.run()


@contextmanager
def crashing_after_publication(number: int = 1) -> Iterator[None]:
    """Patch ``Draft.move_to`` to raise ``OSError`` right after ``number`` drafts have been published."""
    original_move_to, published = Draft.move_to, []

    def move_and_crash(draft: Draft, target: Folder) -> None:
        original_move_to(Draft(draft.spark, draft.path), target)
        published.append(target)
        if len(published) == number:
            raise OSError("made-up crash")
        draft.path = target.path

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Draft, "move_to", move_and_crash)
        yield


def split_into_batches(
    rows: Sequence[Row], num_batches: int, seed: object
) -> list[Sequence[Row]]:
    """Split rows into contiguous batches, adding random jitter to evenly spaced boundaries."""
    rng = Random(str(seed))
    step = len(rows) // num_batches
    boundaries = [
        n * step + rng.randrange(-step // 2, step // 2) for n in range(1, num_batches)
    ]
    return [rows[start:stop] for start, stop in pairwise([0, *boundaries, len(rows)])]
