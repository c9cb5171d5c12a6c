"""Pack documents into training sequences, grouping documents with similar vocabulary.

The corpus is partitioned into equal-sized shards, each with a BM25 inverted index over its token ids.
Each sequence starts with a seed document and is filled with its top-scoring unused neighbours. The last
one is split at the sequence boundary and seeds the next, so only a shard's final sequence needs padding.

Document frequencies and mean document length are computed over the whole corpus. Documents are sharded by
a MinHash of their vocabulary, so those with more terms in common are more likely to share a shard.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    nvl,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.distributed.staging import materialize_with_metrics, spool
from tidemark.llm.corpus import valid_utf8_text, deterministic_uniform
from tidemark.llm.tokenizing import BatchTokenizer, default_tokenizer_path

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 512
EOS_TOKEN_ID = 1

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
_NUM_TERMS = 2**16
_COMMON_TERM_FRACTION = 1 / 20
_BLOCK_BYTES, _CHUNK_ROWS = 48 * 2**20, 1024
_SHARDS_PER_TASK = 32
# Caps a shard's document count at this many per sequence of capacity, even if documents are very short.
_DOCUMENTS_PER_SEQUENCE = 32
# The low bits of a sequence id hold its index within the shard, and the high bits hold the shard id.
_SEQUENCE_BITS = 32

# The single tokenization pass emits two row types: documents and per-task document frequencies.
_TOKENIZED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "topic": pa.int32(),
        "term": pa.int32(),
        "holders": pa.int64(),
    }
)
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"relevance": pa.float64(), "ids": pa.binary()}
)


@dataclass(frozen=True)
class CorpusStatistics:
    """Per-term IDF weights and the mean document length in tokens."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, document_count: int, token_count: int
    ) -> "CorpusStatistics":
        """Compute Robertson-Spärck Jones IDF weights, clipped to zero for terms found in most documents."""
        idf = np.log((document_count - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(np.maximum(idf, 0), token_count / max(document_count, 1))


class InvertedIndex:
    """Per-shard index mapping each term to the documents that contain it and their BM25 weights.

    Rare terms use posting lists. Common terms use dense rows with one entry per document, which are
    much faster to sum.
    """

    def __init__(
        self, ids: np.ndarray, lengths: np.ndarray, corpus_stats: CorpusStatistics
    ) -> None:
        self._size = len(lengths)
        doc_indices, terms, term_freqs = _term_counts(ids, lengths)
        has_positive_idf = corpus_stats.idf[terms] > 0
        doc_indices = doc_indices[has_positive_idf].astype(np.intp)
        terms = terms[has_positive_idf]
        term_freqs = term_freqs[has_positive_idf]
        self._terms_of = np.split(
            terms, np.searchsorted(doc_indices, np.arange(1, self._size))
        )
        length_norm = _K1 * (1 - _B + _B * lengths / corpus_stats.mean_length)
        weights = (
            corpus_stats.idf[terms]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm[doc_indices])
        ).astype(np.float32)

        self._is_common = (
            np.bincount(terms, minlength=_NUM_TERMS)
            > _COMMON_TERM_FRACTION * self._size
        )
        self._row_of, is_dense = np.cumsum(self._is_common) - 1, self._is_common[terms]
        self._rows = np.zeros((self._is_common.sum(), self._size), np.float32)
        self._rows[self._row_of[terms[is_dense]], doc_indices[is_dense]] = weights[
            is_dense
        ]

        posting_order = np.flatnonzero(~is_dense)[
            np.argsort(terms[~is_dense], kind="stable")
        ]
        self._holders = doc_indices[posting_order]
        self._weights = weights[posting_order]
        self._list_sizes = np.bincount(terms[posting_order], minlength=_NUM_TERMS)
        self._list_ends = np.cumsum(self._list_sizes)

    def scores(self, seed_index: int) -> np.ndarray:
        """Return every document's BM25 score, using the terms of document ``seed_index`` as the query."""
        terms = self._terms_of[seed_index]
        sizes = self._list_sizes[terms]
        postings = np.repeat(
            self._list_ends[terms] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        sparse_scores = np.bincount(
            self._holders[postings], self._weights[postings], self._size
        )
        return sparse_scores + self._rows[
            self._row_of[terms[self._is_common[terms]]]
        ].sum(axis=0)


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token ids into pieces assigned to sequences.

    Each row is one piece: its ``doc_id``, the ``start`` and ``length`` of its ``ids`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset``, and its BM25 ``relevance`` to the sequence's seed (null
    for the seed itself). ``ids`` is encoded as little-endian uint32. Sequence ids are not consecutive.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed. Ties go
    to the smaller id. Duplicate rows are packed separately, null ids are preserved, and other columns are
    ignored. Empty input produces empty output. The result is independent of the input partitioning.
    """
    if sequence_tokens < 1 or shard_sequences < 1:
        raise ValueError("sequences and shards must have room for something")
    tokenizer = BatchTokenizer.from_file(tokenizer_path or default_tokenizer_path())
    texts_df = documents.select(col("doc_id").cast("long"), valid_utf8_text())
    tokenized_df = texts_df.mapInArrow(
        partial(_tokenize, tokenizer, end_id), from_arrow_schema(_TOKENIZED_SCHEMA)
    )
    is_document = isnotnull("doc_tokens")
    load = when(
        is_document,
        greatest("doc_tokens", lit(sequence_tokens // _DOCUMENTS_PER_SEQUENCE)),
    )
    metrics = count("doc_tokens"), *(
        nvl(F.sum(size), lit(0)) for size in ("doc_tokens", load)
    )
    tokenized_df, _, document_count, token_count, total_load = materialize_with_metrics(
        tokenized_df, *metrics, store=spool
    )

    doc_freq_table = (
        tokenized_df.where(isnotnull("term"))
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        doc_freq_table["term"].to_numpy(),
        doc_freq_table["holders"].to_numpy(),
        _NUM_TERMS,
    )
    corpus_stats = CorpusStatistics.of(doc_freqs, document_count, token_count)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, corpus_stats, sequence_tokens)

    num_shards = max(ceil(total_load / (sequence_tokens * shard_sequences)), 1)
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(
        ceil(num_shards / _SHARDS_PER_TASK), min(num_shards, shuffle_partitions)
    )
    sharded_df = _assign_shards(
        tokenized_df.where(is_document).withColumn("load", load), num_shards, total_load
    )
    sharded_df = sharded_df.withColumn(
        "task", (col("shard") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    return sharded_df.groupBy("task", "shard").applyInArrow(
        pack, from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with its ``ids``, ``length`` and piece ``offsets``.

    ``ids`` is padded to ``sequence_tokens``, unless the length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(
        sequence_tokens
    )
    padded_ids = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "length",
        col("pieces.offset").alias("offsets"),
    )


def _tokenize(
    tokenizer: BatchTokenizer, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    term_permutation = (
        np.random.RandomState(0).permutation(_NUM_TERMS).astype(np.uint16)
    )
    doc_freqs = np.zeros(_NUM_TERMS, np.int64)
    for block in _coalesce_batches(batches):
        encoded = pa.table(
            {"doc_id": block["doc_id"], "ids": tokenizer.encode(block["text"])}
        )
        for batch in encoded.to_batches():
            lengths = batch["ids"].value_lengths().to_numpy().astype(np.int64) + 1
            ids = np.insert(
                batch["ids"].flatten().to_numpy(), np.cumsum(lengths - 1), end_id
            )
            doc_freqs += np.bincount(
                _term_counts(ids, lengths)[1], minlength=_NUM_TERMS
            )
            minhashes = np.minimum.reduceat(
                term_permutation[ids], np.cumsum(lengths) - lengths
            )
            yield _build_tokenized_batch(
                doc_id=batch["doc_id"],
                ids=_token_ids_to_binary(ids, lengths),
                doc_tokens=lengths,
                topic=minhashes,
            )
    yield _build_tokenized_batch(
        term=np.flatnonzero(doc_freqs), holders=doc_freqs[doc_freqs > 0]
    )


def _build_tokenized_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    [num_rows] = set(map(len, columns.values()))
    return pa.record_batch(
        {
            name: columns.get(name, pa.nulls(num_rows))
            for name in _TOKENIZED_SCHEMA.names
        }
    ).cast(_TOKENIZED_SCHEMA)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches into large tables of small chunks, so each tokenizer call sees more repeated words."""
    buffer, buffer_bytes = [], 0
    for chunk in (
        batch.slice(start, _CHUNK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _CHUNK_ROWS)
    ):
        if buffer and buffer_bytes + chunk.nbytes > _BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(chunk)
        buffer_bytes += chunk.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _term_counts(
    ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, term and term frequency, sorted by document."""
    doc_prefixes = (
        np.arange(len(lengths), dtype=np.min_scalar_type(len(lengths) * _NUM_TERMS))
        << 16
    )
    doc_term_keys, counts = np.unique(
        np.repeat(doc_prefixes, lengths) | ids, return_counts=True
    )
    return doc_term_keys >> 16, doc_term_keys.astype(np.uint16), counts


def _token_ids_to_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)) * ids.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _assign_shards(
    tokenized_df: DataFrame, num_shards: int, total_load: int
) -> DataFrame:
    """Range-partition documents by ``topic`` (their MinHash) into shards of equal ``load``.

    Each document gets a pseudorandom position within its topic's range, so large topics are split across
    shards. There are at most ``_NUM_TERMS`` topics, few enough to sort in one partition and broadcast.
    """
    topics_df = (
        tokenized_df.groupBy("topic").agg(F.sum("load").alias("extent")).repartition(1)
    )
    topics_df = topics_df.withColumn(
        "beginning", F.sum("extent").over(Window.orderBy("topic")) - col("extent")
    )
    position = col("beginning") + deterministic_uniform(
        "shard", "doc_id", "doc_tokens"
    ) * col("extent")
    shard_id = floor(position / max(total_load, 1) * num_shards)
    return tokenized_df.join(broadcast(topics_df), "topic").select(
        "doc_id", "ids", "doc_tokens", shard_id.alias("shard")
    )


def _pack_shard(
    shard: pa.Table, corpus_stats: CorpusStatistics, sequence_tokens: int
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    lengths = shard["doc_tokens"].to_numpy()
    ids = np.frombuffer(b"".join(shard["ids"].to_pylist()), np.uint16)
    # Sort the pieces into document order so they line up with the shard's flat token id array.
    pieces = sorted(
        _generate_pieces(
            InvertedIndex(ids, lengths, corpus_stats), lengths.tolist(), sequence_tokens
        )
    )
    *int_columns, relevance = zip(*pieces)
    doc_index, start, length, position = map(np.array, int_columns)
    columns = {
        "doc_id": shard["doc_id"].take(doc_index),
        "start": start,
        "length": length,
        "doc_tokens": lengths[doc_index],
        "sequence_id": (shard["shard"][0].as_py() << _SEQUENCE_BITS)
        + position // sequence_tokens,
        "offset": position % sequence_tokens,
        "relevance": pa.array(relevance, pa.float64()),
        "ids": _token_ids_to_binary(ids.astype("<u4"), length),
    }
    return pa.table(columns, _PIECES_SCHEMA)


def _generate_pieces(
    index: InvertedIndex, lengths: list[int], sequence_tokens: int
) -> Iterator[tuple]:
    """Yield (document index, start, length, position in the shard's token stream, relevance) for each piece."""
    used_mask = np.zeros(len(lengths))
    position, seed_index, scores = 0, 0, None
    for _ in lengths:
        if scores is None:
            scores = index.scores(seed_index) + used_mask
        doc_index = int(scores.argmax()) if position else seed_index
        relevance, start = scores[doc_index], 0
        scores[doc_index] = used_mask[doc_index] = -np.inf
        while start < lengths[doc_index]:
            if position % sequence_tokens == 0:
                seed_index = doc_index
                scores = None
                relevance = None
            length = min(
                lengths[doc_index] - start, sequence_tokens - position % sequence_tokens
            )
            yield doc_index, start, length, position, relevance
            start = start + length
            position = position + length
