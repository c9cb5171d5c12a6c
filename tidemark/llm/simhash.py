"""Group near-duplicates by SimHash, using pigeonring search for similar fingerprints (Qin and Xiao, 2018).

Split the bits into a ring of ``m`` segments. If two fingerprints are within Hamming distance ``d``, there is a
starting segment from which every chain of ``n`` consecutive segments differs in at most ``n * d / m`` bits.
With ``m = d + 1`` the first segment of that chain matches exactly, so it serves as the bucket key.
Within a bucket, longer chains prune candidate pairs before the full Hamming distance is computed.

The same principle applies to the remaining bits of a bucket's fingerprints, so oversized buckets are split
recursively on those bits until all are small. No matching pair is missed, and the number of comparisons per
fingerprint is bounded regardless of corpus size or skew.
"""

import json
from functools import reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tidemark.distributed.joins import join_lookup_table
from tidemark.distributed.staging import materialize_with_metrics, spool
from tidemark.llm.components import connected_components
from tidemark.llm.corpus import (
    DOCUMENT_KEY,
    select_documents_by_key,
    document_key_columns,
    map_text_batches,
)

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_ROWS = 256

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_RINGS_TYPE = "map<string, array<struct<rest long, chain array<long>>>>"


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, total = np.zeros(BITS, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        total += len(batch)
    return np.packbits(2 * bit_counts > total).view(np.int64).item()


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY`` columns, its ``fingerprint`` and the ``component_id`` of its group.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each connected
    component is labelled with its smallest document id, or null if all its ids are null. Null and empty texts
    have fingerprint 0, which is matched like any other. There is no limit on text length. Duplicate rows each
    produce a result, extra columns are ignored, and empty input returns an empty DataFrame.
    """
    simhash = map_text_batches(
        lambda texts: (fingerprint(text, shingle_words) for text in texts), "long"
    )
    fingerprinted = spool(
        documents.select(*document_key_columns(), simhash.alias("fingerprint"))
    )
    distinct = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("rows")
    )
    distinct = spool(distinct)

    roots = connected_components(
        find_similar_pairs(distinct, max_distance, bucket_rows)
    )
    grouped = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = grouped.filter(isnotnull("root") | (col("rows") > 1))
    grouped, count = materialize_with_metrics(
        grouped.withColumn("root", coalesce("root", "fingerprint"))
    )

    component_ids = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component_lookup = join_lookup_table(
        grouped, component_ids, "root", spread_by=["fingerprint"], table_count=count
    )
    component_lookup = component_lookup.select("fingerprint", "component_id")
    members = join_lookup_table(
        fingerprinted,
        component_lookup,
        "fingerprint",
        spread_by=DOCUMENT_KEY,
        table_count=count,
    )
    return members.select(
        *DOCUMENT_KEY,
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged. Exact duplicates are kept once."""
    groups = find_near_duplicate_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return select_documents_by_key(
        documents, groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return all pairs (``high`` > ``low``) of distinct ``fingerprint`` values within ``max_distance`` bits.

    The output may contain duplicate pairs. Buckets larger than ``bucket_rows`` are split recursively; this
    threshold affects performance only, never the result.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"max_distance must be from 0 to {BITS // 2 - 1}, not {max_distance}"
        )
    num_segments = max_distance + 1
    # Fingerprints in the same bucket can differ only in the bits of the ``free`` mask.
    pending, masks, pair_dfs = (
        fingerprints.select("fingerprint", lit(-1).cast("long").alias("free")),
        [-1],
        [],
    )
    while masks:
        rings = from_json(
            lit(
                json.dumps(
                    {mask: _build_segment_chains(mask, num_segments) for mask in masks}
                )
            ),
            _RINGS_TYPE,
        )
        bucket_key = struct(
            "rest", col("fingerprint").bitwiseAND(bitwise_not("rest")).alias("agreed")
        )
        entries = pending.select(
            "fingerprint", inline(rings[col("free").cast("string")])
        )
        entries = entries.select("fingerprint", "chain", bucket_key.alias("bucket"))
        oversized = entries.groupBy("bucket").agg(F.count("*").alias("crowd"))
        oversized = oversized.filter(
            (col("crowd") > bucket_rows) & (bit_count("bucket.rest") >= num_segments)
        )
        oversized, oversized_count, masks = materialize_with_metrics(
            oversized, collect_set("bucket.rest")
        )
        if oversized_count:
            entries = join_lookup_table(
                entries,
                oversized,
                "bucket",
                spread_by=["fingerprint"],
                table_count=oversized_count,
            )
            entries_to_split = entries.filter(isnotnull("crowd"))
            pending = spool(
                entries_to_split.select("fingerprint", col("bucket.rest").alias("free"))
            )
            entries = entries.filter(isnull("crowd"))
        pair_dfs.append(_find_pairs_in_buckets(entries, max_distance))
    return reduce(DataFrame.unionByName, pair_dfs)


def _build_segment_chains(mask: int, num_segments: int) -> list[dict]:
    """Split a mask into a ring of segments; return each one's complement (``rest``) and the ``chain`` it starts."""
    bits = np.int64(1) << np.array([bit for bit in range(BITS) if mask >> bit & 1])
    ring = [
        np.bitwise_or.reduce(segment).item()
        for segment in np.array_split(bits, num_segments)
    ]
    return [
        {"rest": mask & ~ring[start], "chain": ring[start:] + ring[:start]}
        for start in range(num_segments)
    ]


def _find_pairs_in_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    left = entries.select("bucket", "chain", col("fingerprint").alias("high"))
    right = entries.select("bucket", col("fingerprint").alias("low"))
    diff_bits = col("high").bitwiseXOR(col("low"))
    is_candidate = (col("high") > col("low")) & within_prefix_thresholds(
        diff_bits, col("chain"), max_distance
    )
    is_similar = bit_count(diff_bits) <= max_distance
    return (
        left.join(right.hint("merge"), "bucket")
        .filter(is_candidate & is_similar)
        .select("high", "low")
    )


def within_prefix_thresholds(
    diff_bits: Column, chain: Column, max_distance: int
) -> Column:
    """Check that every proper prefix of ``chain`` is within its proportional share of ``max_distance``."""
    num_segments = max_distance + 1
    prefix_distance = lit(0)
    is_viable = lit(True)
    for length in range(1, num_segments):
        prefix_distance += bit_count(diff_bits.bitwiseAND(chain[length - 1]))
        is_viable &= prefix_distance * num_segments <= length * max_distance
    return is_viable
