"""Topics of keyed text records, backed by Kafka or, when no broker is available, by a directory.

Both backends accept rows matching ``OUTGOING_SCHEMA`` and expose a stream with the columns of a topic dump.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tidemark.distributed.running import Frame, running_count, with_running
from tidemark.distributed.staging import FAST_WRITE_OPTIONS, spooled
from tidemark.functions.instants import period_number
from tidemark.session import shared_folder
from tidemark.settings import DEFAULT_SETTINGS, OptionError, require_at_least
from tidemark.sinks.folders import Folder
from tidemark.sinks.tables import AppendTable
from tidemark.sources.files import read_file_stream

# Config key for the session's topic, used by queries that need one. See ``open_topic`` for the address format.
TOPIC_ADDRESS = "spark.tidemark.topic"

OUTGOING_SCHEMA = (
    "run_id long, seq long, send_mode string, send_pos long, deferred boolean, send_at timestamp, "
    "record_key string, record_value string"
)
_STORED_SCHEMA = f"{OUTGOING_SCHEMA}, partition_id long, record_offset long"
_SEND_ORDER = ("send_at", "run_id", "send_pos")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are passed to the connector, e.g. ``minPartitions``, ``maxOffsetsPerTrigger`` or ``kafka.*``.
    """

    spark: SparkSession
    servers: str = "localhost:9094"
    name: str = "events"
    options: Mapping[str, str] = field(default_factory=dict)
    slice_s: int = DEFAULT_SETTINGS.watermark_s

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options.

        A job with a new checkpoint gets its own consumer group and reads from the earliest offsets.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.linger.ms": "0",
            "kafka.enable.idempotence": "true",
            **{
                name: value
                for name, value in self.options.items()
                if name.startswith("kafka.")
            },
        }

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )

    def publish(self, records_df: DataFrame, label: str) -> None:
        """Write the records to Kafka, blocking until all replicas have acknowledged them.

        Spark's Kafka sink is at-least-once. The headers let ``from_kafka`` identify duplicate sends.
        """
        for messages_df in self.writes(records_df, label):
            messages_df.write.format("kafka").options(**self.writer_options()).save()

    def writes(self, records_df: DataFrame, label: str) -> Iterator[DataFrame]:
        """Yield the Kafka messages for each ``slice_s`` interval of send time, to be written sequentially.

        Spark preserves order only within a task, so each slice is repartitioned by run. Tasks run in
        parallel, so different runs can be reordered relative to each other, but only within a slice.
        """
        for _, slice_df in iter_time_slices(records_df, self.slice_s):
            yield to_kafka(
                slice_df.repartition("run_id").sortWithinPartitions(*_SEND_ORDER), label
            )


def iter_time_slices(
    records_df: DataFrame, slice_s: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the ID and records of each non-empty epoch-aligned slice of send time, in order."""
    require_at_least(1, slice_s=slice_s)
    spark = records_df.sparkSession
    with Folder(spark, shared_folder(spark)).scratch() as scratch_dir:
        slices_dir = scratch_dir / "slices"
        sliced_df = records_df.withColumn(
            "slice", period_number("send_at", slice_s)
        ).hint("rebalance", "slice")
        sliced_df.write.options(**FAST_WRITE_OPTIONS).partitionBy("slice").parquet(
            slices_dir.path
        )
        for slice_id in sorted(
            int(name.partition("=")[2]) for name in slices_dir.names()
        ):
            yield slice_id, spark.read.schema(records_df.schema).parquet(
                (slices_dir / f"slice={slice_id}").path
            )


def from_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records.

    Messages with the ``to_kafka`` headers get a synthetic negative partition ID hashed from their label and run,
    and use their send position and send time as the offset and timestamp. Resends therefore produce identical
    rows that readers can deduplicate. Other messages keep their Kafka partition, offset and timestamp.
    """

    def get_header(name: str) -> Column:
        return get(F.filter("headers", lambda header: header.key == name), 0)[
            "value"
        ].cast("string")

    run_id, send_pos, send_at_us = (
        get_header(name).try_cast("long") for name in ("run_id", "send_pos", "send_at")
    )
    has_headers = (
        get_header("label").isNotNull()
        & run_id.isNotNull()
        & send_pos.isNotNull()
        & send_at_us.isNotNull()
    )
    synthetic_partition = xxhash64(get_header("label"), run_id).bitwiseOR(-(2**63))
    return messages_df.select(
        when(has_headers, synthetic_partition)
        .otherwise(col("partition"))
        .alias("partition_id"),
        when(has_headers, send_pos).otherwise(col("offset")).alias("record_offset"),
        when(has_headers, timestamp_micros(send_at_us))
        .otherwise(col("timestamp"))
        .alias("appended_at"),
        make_valid_utf8(col("key").cast("string")).alias("record_key"),
        make_valid_utf8(col("value").cast("string")).alias("record_value"),
    )


def to_kafka(records_df: DataFrame, label: str) -> DataFrame:
    """Convert outgoing records to rows for Spark's Kafka sink."""
    header_values = {
        "label": lit(label),
        "run_id": col("run_id"),
        "send_pos": col("send_pos"),
        "send_at": unix_micros("send_at"),
    }
    headers = (
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    )
    return records_df.select(
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        array(*headers).alias("headers"),
    )


class FolderTopic:
    """A directory-backed topic with one partition per producer run.

    An offset holds the commit number in its high bits and the send position in its low bits, so a partition's
    offsets increase across commits and can be assigned without reading earlier records.
    """

    _POSITION_BITS = 40

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._records = AppendTable(Folder(spark, path), _STORED_SCHEMA)

    def publish(self, records_df: DataFrame, label: str) -> None:
        """Append the records atomically. Publishing again with the same label is a no-op."""
        offset = col("send_pos") + (len(self._records.labels()) << self._POSITION_BITS)
        self._records.append(
            records_df.withColumns(
                {"partition_id": col("run_id"), "record_offset": offset}
            ),
            label,
        )

    def read(self, *labels: str) -> DataFrame:
        """Read the records published under ``labels``, or all records if none are given."""
        return self._records.read(*labels)

    def stream(self) -> DataFrame:
        self._records.folder.create()
        return read_file_stream(
            self.spark, self._records.folder.path, _STORED_SCHEMA
        ).select(
            "partition_id",
            "record_offset",
            col("send_at").alias("appended_at"),
            "record_key",
            "record_value",
        )


class KeyedFolderTopic(FolderTopic):
    """A directory-backed topic that is hash-partitioned by record key, with contiguous offsets."""

    def __init__(self, spark: SparkSession, path: str, partitions: int = 8) -> None:
        require_at_least(1, partitions=partitions)
        super().__init__(spark, path)
        self.partitions = partitions

    def publish(self, records_df: DataFrame, label: str) -> None:
        """Append at each partition's end offset, storing the per-partition record counts as commit metadata."""
        counts_by_label = {
            name: self._records.note(name) for name in self._records.labels()
        }
        if any(
            len(partition_counts) != self.partitions
            for partition_counts in counts_by_label.values()
        ):
            raise OptionError(
                f"{self._records.folder.path} does not have {self.partitions} partitions"
            )
        if label in counts_by_label:
            return
        end_offsets = [
            sum(counts[n] for counts in counts_by_label.values())
            for n in range(self.partitions)
        ]
        with spooled(
            records_df.withColumn(
                "partition_id", pmod(xxhash64("record_key"), self.partitions)
            )
        ) as df:
            added = dict(df.groupBy("partition_id").count().collect())
            rank = {"rank": running_count(Frame.BEFORE)}
            ranked_df = with_running(
                df,
                rank,
                keys=["partition_id"],
                order=_SEND_ORDER,
                row_count=sum(added.values()),
            )
            offset = col("rank") + get(
                lit(end_offsets), col("partition_id").cast("int")
            )
            partition_counts = [added.get(n, 0) for n in range(self.partitions)]
            self._records.append(
                ranked_df.withColumn("record_offset", offset),
                label,
                note=partition_counts,
            )


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at a directory path or at ``kafka://SERVERS/NAME?OPTION=VALUE&...`` (all parts optional).

    ``FOLDER?partitions=N`` opens a directory-backed topic that is partitioned by key.
    """
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    if location.startswith("kafka://"):
        servers, _, name = location.removeprefix("kafka://").partition("/")
        slice_s = int(options.pop("sliceSeconds", KafkaTopic.slice_s))
        return KafkaTopic(
            spark,
            servers or KafkaTopic.servers,
            name or KafkaTopic.name,
            options,
            slice_s,
        )
    if options.keys() - {"partitions"}:
        raise OptionError(f"a folder takes no option but partitions: {address}")
    return (
        KeyedFolderTopic(spark, location, int(options["partitions"]))
        if options
        else FolderTopic(spark, location)
    )
