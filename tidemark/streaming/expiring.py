"""Large state tables whose rows expire incrementally, such as the events of the last half hour."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from tidemark.distributed.joins import join_lookup_table
from tidemark.distributed.staging import FAST_WRITE_OPTIONS
from tidemark.functions.frames import create_empty_df
from tidemark.functions.instants import (
    MICROS_PER_SECOND,
    timestamp_literal,
    period_number,
)
from tidemark.sinks.folders import Draft, Folder
from tidemark.streaming.job import MicroBatch

# Number of expiry periods per TTL. Each batch rewrites the rows of one period.
_EXPIRY_BUCKETS = 30


class ExpiringStateTable:
    """Retains rows until the job's clock reaches their ``expiry``, which is at most ``ttl_s`` ahead of the clock.

    Each batch writes its new rows once, as one *segment* per expiry period. Segments of past periods are
    dropped without being read, and only those of the current period are rewritten to evict expired rows.
    No expired rows are retained, and write volume scales with the batch size rather than the state size.
    """

    def __init__(
        self, folder: Folder, name: str, schema: str, expiry: Column, ttl_s: int
    ) -> None:
        self._folder = folder / "expiring" / name
        self._name = name
        self._schema = StructType.fromDDL(schema)
        self._expiry = expiry
        self._period_s = ceil(ttl_s / _EXPIRY_BUCKETS)
        self._own_writes: dict[str, Draft] = {}

    def read(
        self, batch: MicroBatch, due_by: int | None = None
    ) -> tuple[DataFrame, int]:
        """Return the previous batch's state rows and their count, optionally only those that may expire by ``due_by``."""
        segments = batch.held_pieces(self._name)
        segments = [
            segment
            for segment in segments
            if due_by is None or segment[1] <= self._period(due_by)
        ]
        return self._load(batch, segments), sum(row_count for *_, row_count in segments)

    def read_matching(
        self, batch: MicroBatch, df: DataFrame, key: str, row_count: int
    ) -> tuple[DataFrame, int]:
        """Like ``read``, but keep only rows whose ``key`` hash occurs in ``df``.

        Null keys match each other, and hash collisions may let extra rows through. The count is taken before filtering.
        """
        state_rows, state_count = self.read(batch)
        if not state_count:
            return state_rows, 0
        key_hash = xxhash64(key).alias("key_hash")
        lookup_keys = df.select(key_hash, lit(True).alias("is_wanted")).distinct()
        joined = join_lookup_table(
            state_rows.select("*", key_hash),
            lookup_keys,
            "key_hash",
            spread_by=state_rows.columns,
            table_count=row_count,
        )
        return joined.filter("is_wanted").select(*state_rows.columns), state_count

    def renew(self, batch: MicroBatch, new_rows: DataFrame, now: int | None) -> None:
        """Save existing rows and ``new_rows`` for the next batch, keeping only those that expire after ``now``."""
        if now is not None:
            batch.start(self._write, batch, new_rows, now)

    def _write(self, batch: MicroBatch, new_rows: DataFrame, now: int) -> None:
        previous_segments = batch.held_pieces(self._name)
        current_period = self._period(now)
        batch_folder = self._folder / batch.label
        if not batch_folder.exists():
            expiring_rows = self._load(
                batch,
                [
                    segment
                    for segment in previous_segments
                    if segment[1] == current_period
                ],
            )
            unexpired = (
                new_rows.to(self._schema)
                .union(expiring_rows)
                .filter(self._expiry > timestamp_literal(now))
            )
            unexpired = unexpired.withColumn(
                "period", period_number(self._expiry, self._period_s)
            ).hint("rebalance", "period")
            with self._folder.publishing(batch.label) as draft:
                unexpired.write.options(**FAST_WRITE_OPTIONS).partitionBy(
                    "period"
                ).mode("append").parquet(draft.path)
            self._own_writes[batch.label] = draft

        stored = new_rows.sparkSession.read.schema("period long").parquet(
            batch_folder.path
        )
        segments = [
            segment for segment in previous_segments if segment[1] > current_period
        ]
        segments += [
            (batch.label, *row)
            for row in sorted(stored.groupBy("period").count().collect())
        ]
        batch.hold_pieces(self._name, segments)

        for label, period, _ in previous_segments:
            if period <= current_period and label in self._own_writes:
                batch.discard(self._own_writes[label] / f"period={period}")
        for label in self._own_writes.keys() - {label for label, *_ in segments}:
            batch.discard(self._own_writes.pop(label))

    def _period(self, micros: int) -> int:
        return micros // (self._period_s * MICROS_PER_SECOND)

    def _load(self, batch: MicroBatch, segments: list) -> DataFrame:
        spark = batch.rows.sparkSession
        paths = [
            (self._folder / f"{label}/period={period}").path
            for label, period, _ in segments
        ]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self._schema)
        )
