"""Audit a raw topic dump for decoding errors, completeness and schema drift."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    count,
    inline,
    instr,
    isnotnull,
    isnull,
    lit,
    map_keys,
    pmod,
    regexp_extract_all,
    reverse,
    size,
    struct,
    transform,
    when,
)

from tidemark.distributed.running import (
    Frame,
    RunningAggregate,
    running_max,
    running_min,
    with_running,
)
from tidemark.distributed.staging import materialize_with_metrics
from tidemark.functions import json_members
from tidemark.functions.frames import prevent_inlining
from tidemark.functions.wire_format import EVENT_FIELDS, is_canonical_record
from tidemark.operators.codec import RECORD_ID, decode

_WORD_BITS = 64


def _offset_bitmaps(
    records: DataFrame, aggregates: Mapping[str, RunningAggregate], **conditions: Column
) -> DataFrame:
    """Build offset bitmaps, with one row per partition and block of 64 offsets starting at ``base``.

    ``present`` has a bit set for every record, and each of ``conditions`` adds a bitmap of matching
    records. Setting a bit is idempotent, so deduplication needs no extra shuffle, and adjacent
    offsets are combined into one row map-side. ``aggregates`` are running aggregates computed per
    partition in offset order.
    """
    bit_index = pmod("record_offset", _WORD_BITS)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
    bitmaps, row_count = materialize_with_metrics(
        records.groupBy(
            "partition_id", (col("record_offset") - bit_index).alias("base")
        ).agg(
            count("*").alias("rows"),
            bit_or(bit_mask).alias("present"),
            *(
                bit_or(when(condition, bit_mask).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    return with_running(
        bitmaps, aggregates, keys=["partition_id"], order=["base"], row_count=row_count
    )


def _lowest_offset(bitmap_col: str) -> Column:
    """Return the record offset of the bitmap's lowest set bit, or null if no bit is set."""
    return when(
        col(bitmap_col) != 0, col("base") + (instr(reverse(F.bin(bitmap_col)), "1") - 1)
    )


def audit_strict_decoding(decoded: DataFrame) -> DataFrame:
    """Report per partition whether all records are valid, and how many a fail-fast reader would consume."""
    aggregates = {"stops_at": running_min(_lowest_offset("invalid"))}
    bitmaps = _offset_bitmaps(decoded, aggregates, invalid=isnotnull("reason"))
    bits_read = col("stops_at") - col("base")
    unread_mask = call_function(
        "shiftleft", lit(-1).cast("long"), bits_read.cast("int")
    )
    readable_bitmap = (
        when(bits_read.isNull(), col("present"))
        .when(bits_read > 0, col("present").bitwiseAND(bitwise_not(unread_mask)))
        .otherwise(0)
    )
    report = bitmaps.groupBy("partition_id").agg(
        F.sum(bit_count("present")).alias("records"),
        F.sum(bit_count("invalid")).alias("invalid_records"),
        F.min("stops_at").alias("first_bad_offset"),
        F.sum(bit_count(readable_bitmap)).alias("readable_records"),
    )
    return report.withColumn("passed", col("invalid_records") == 0)


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report offset gaps, duplicate rows and record keys that differ from the event id, per partition."""
    is_key_mismatch = isnull("reason") & ~col("record_key").eqNullSafe(col("event_id"))
    bit_string = F.bin("present")
    bounds = {
        "first": _lowest_offset("present"),
        "last": col("base") + (F.length(bit_string) - 1),
    }
    aggregates = {"previous": running_max(bounds["last"], Frame.BEFORE)}
    bitmaps = _offset_bitmaps(
        decode(records), aggregates, mismatched=is_key_mismatch
    ).withColumns(bounds)
    inner_gaps = transform(
        regexp_extract_all(bit_string, lit("(0+)1")), lambda gap: F.length(gap)
    )
    leading_gap = array(col("first") - col("previous") - 1)
    gap_lengths = F.filter(concat(leading_gap, inner_gaps), lambda length: length > 0)

    distinct_count = F.sum(bit_count("present"))
    return (
        bitmaps.withColumn("gap_lengths", gap_lengths)
        .groupBy("partition_id")
        .agg(
            distinct_count.alias("records"),
            (F.sum("rows") - distinct_count).alias("repeated_rows"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum(size("gap_lengths")).alias("gaps"),
            (F.max("last") - F.min("first") - distinct_count + 1).alias(
                "missing_offsets"
            ),
            coalesce(F.max(array_max("gap_lengths")), lit(0)).alias("longest_gap"),
            F.sum(bit_count("mismatched")).alias("key_mismatches"),
        )
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times for each top-level JSON member and type."""
    members = col("members")
    member_types = transform(
        array_distinct(map_keys(members)),
        lambda name: struct(
            json_members.scalar_text(name).alias("member_name"),
            json_members.json_type(json_members.get_member(members, name)).alias(
                "json_type"
            ),
        ),
    )
    # Canonical records all have the same members and types, so aggregate them under one template and parse it once.
    value = col("record_value")
    json_text = when(
        is_canonical_record(value), json.dumps(dict.fromkeys(EVENT_FIELDS, ""))
    ).otherwise(value)
    aggregates = (
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return (
        records.select(
            *RECORD_ID, col("appended_at").alias("first_seen"), json_text.alias("text")
        )
        .distinct()
        .withColumns({"records": lit(1), "last_seen": col("first_seen")})
        .groupBy("text")
        .agg(*aggregates)
        .withColumn(
            "members", prevent_inlining(json_members.parse_members(col("text")))
        )
        .select("*", inline(member_types))
        .groupBy("member_name", "json_type")
        .agg(*aggregates)
        .withColumn("expected", col("member_name").isin(*EVENT_FIELDS))
    )
