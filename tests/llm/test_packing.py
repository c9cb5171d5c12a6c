"""Tests that sequence packing preserves every token, adds little padding, and selects neighbors by BM25 rank."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from math import log
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, shiftright
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_doc_id,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, group_rows_by, arrow_to_rows
from tidemark.llm import queries
from tidemark.llm.packing import pack_by_retrieval, assemble_sequences
from tidemark.llm.tokenizing import BatchTokenizer, default_tokenizer_path

FRAGMENTS = [
    *(
        "word",
        "WORD",
        "Éa",
        "ß",
        "Жук",
        "İ",
        "Σ",
        "́",
        "̌",
        "漢",
        "😀",
        "42",
        "'s",
        "'",
        "'LL",
    ),
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<",
        "|",
        ">",
        "</w>",
        ".",
        "!!",
        '"',
        "_",
        " ",
        " ",
        " ",
        "\n",
        " ",
        "\x1c",
    ),
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def sequence_lengths(segments):
    lengths = []
    for sequence in group_rows_by(segments, "sequence_id").values():
        offsets, sizes = zip(*sorted(map(itemgetter("offset", "length"), sequence)))
        *starts, length = accumulate(sizes, initial=0)
        assert list(offsets) == starts and min(sizes) > 0
        lengths.append(length)
    return lengths


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_batch_tokenizer_matches_per_text_encoding(name, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    unicode_texts = [
        f"{char} a{char}{char}. {char}B" for char in map(chr, range(0x530))
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *unicode_texts,
        *("".join(Random(n).choices(FRAGMENTS, k=n % 40)) for n in range(2_000)),
    ]
    tokenizer = BatchTokenizer.from_file(path)
    reference = Tokenizer.from_file(path)

    assert tokenizer.by_word == by_word
    for chunks in (
        [texts[:700], texts[700:]],
        [[""]],
        [["only plain words"]],
        [["42"]],
    ):
        expected = [
            reference.encode(text, add_special_tokens=False).ids
            for chunk in chunks
            for text in chunk
        ]
        assert tokenizer.encode(pa.chunked_array(chunks)).to_pylist() == expected


def test_report_covers_every_token_once_with_little_padding(spark, recorded, ids_of):
    texts = read_column_by_doc_id(recorded.path, "documents", "text")
    segments = arrow_to_rows(queries.retrieval_packing(spark, recorded.path))

    assert group_rows_by(segments, "doc_id").keys() == texts.keys()
    for doc_id, doc_segments in group_rows_by(segments, "doc_id").items():
        ids = np.array(ids_of(texts[doc_id]), "<u4")
        start = 0
        for segment in sorted(doc_segments, key=itemgetter("start")):
            expected = (
                start,
                zlib.crc32(ids[start : start + segment["length"]]),
                len(ids),
            )
            assert (
                segment["start"],
                segment["ids_crc32"],
                segment["doc_tokens"],
            ) == expected
            start += segment["length"]
        assert start == len(ids)
    assert (
        max(sequence_lengths(segments))
        == 2048
        < 1.005 * np.mean(sequence_lengths(segments))
    )


def test_selects_unused_neighbor_with_highest_bm25_score(spark, ids_of):
    texts = [generate_text(n, 3 + n % 25, ["en", "de", "fr"][n % 3]) for n in range(90)]
    segments = arrow_to_rows(
        pack_by_retrieval(
            create_documents_df(spark, enumerate(texts)), sequence_tokens=128
        )
    )
    term_freqs = [Counter(ids_of(text)) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def bm25(query, document):
        length_norm = 1.2 * (0.25 + 0.75 * document.total() / mean_length)
        idf = {
            term: max(
                log((len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)), 0
            )
            for term in query
        }
        return sum(
            idf[term] * document[term] * 2.2 / (document[term] + length_norm)
            for term in query
        )

    unused_ids = set(range(len(texts)))
    for segment in sorted(segments, key=itemgetter("sequence_id", "offset")):
        if segment["offset"] == 0:
            scores = {
                doc_id: bm25(term_freqs[segment["doc_id"]], term_freqs[doc_id])
                for doc_id in unused_ids
            }
        else:
            assert segment["relevance"] == pytest.approx(scores[segment["doc_id"]])
            assert segment["relevance"] == pytest.approx(
                max(scores[doc_id] for doc_id in unused_ids)
            )
        unused_ids.discard(segment["doc_id"])


def test_balances_duplicates_across_shards_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, ((n, generate_text(n % 3 and n, 20)) for n in range(900))
    )
    segments = arrow_to_rows(
        pack_by_retrieval(docs_df, sequence_tokens=256, shard_sequences=20)
    )
    shards = group_rows_by(segments, lambda segment: segment["sequence_id"] >> 32)

    assert (
        max(sum(segment["length"] for segment in shard) for shard in shards.values())
        < 1.5 * 256 * 20
    )
    assert sum(length < 256 for length in sequence_lengths(segments)) <= len(shards)
    assert_same_rows(
        pack_by_retrieval(
            docs_df.repartition(3), sequence_tokens=256, shard_sequences=20
        ),
        segments,
    )


def test_many_empty_texts_do_not_skew_shards(spark):
    null_text_df = spark.range(100_000).select(
        col("id").alias("doc_id"), lit(None).alias("text")
    )
    shard_sizes = (
        pack_by_retrieval(null_text_df)
        .groupBy(shiftright("sequence_id", 32))
        .count()
        .collect()
    )

    assert (
        sum(size for _, size in shard_sizes)
        == 100_000
        > 6 * max(size for _, size in shard_sizes)
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    odd_documents, odd_rows, ids_of
):
    segments_df = pack_by_retrieval(odd_documents, shard_sequences=8)
    sequences_by_id = {
        row.sequence_id: row
        for row in assemble_sequences(segments_df, pad_id=7).collect()
    }

    def extract_tokens(segment):
        ids = unpack_token_ids(sequences_by_id[segment.sequence_id].ids)[
            segment.offset :
        ][: segment.length]
        return [
            (segment.doc_id, segment.doc_tokens, pos, token_id)
            for pos, token_id in enumerate(ids, segment.start)
        ]

    encoded = [(doc_id, ids_of(text)) for doc_id, text in odd_rows]
    expected = Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert (
        Counter(
            token
            for segment in segments_df.collect()
            for token in extract_tokens(segment)
        )
        == expected
    )
    for row in sequences_by_id.values():
        assert unpack_token_ids(row.ids)[row.length :] == [7] * (2048 - row.length) * (
            row.length.bit_count() > 1
        )
