"""Tests that the pigeonring search finds every similar pair and yields the same groups as an all-pairs search."""

from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpora import (
    read_column_by_doc_id,
    create_documents_df,
    generate_text,
    create_df,
)
from tests.support import assert_same_rows, conf
from tidemark.llm import queries
from tidemark.llm.components import connected_components
from tidemark.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    within_prefix_thresholds,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_fingerprints_match_brute_force_on_edge_case_texts(odd_rows):
    for _, text in odd_rows:
        assert fingerprint(text or "") == to_signed_int64(
            brute_force.compute_simhash(text)
        )


def test_report_matches_all_pairs_search(spark, recorded):
    texts = read_column_by_doc_id(recorded.path, "documents", "text")
    fingerprints = {
        doc_id: brute_force.compute_simhash(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force.find_connected_components(fingerprints).items()
    ]

    assert_same_rows(queries.simhash_groups(spark, recorded.path), expected)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(0, 256), (2, 10_000), (2, 20), (3, 100)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_size(
    spark, max_distance, bucket_rows
):
    rng = Random(1)
    cluster_centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(900)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(cluster_centres) ^ mask) for mask in flip_masks}
    )
    pairs_df = find_similar_pairs(
        create_df(spark, zip(fingerprints), fingerprint=pa.int64()),
        max_distance,
        bucket_rows,
    )

    expected = {
        (b, a)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    assert set(map(tuple, pairs_df.collect())) == expected


def test_prunes_chain_exceeding_prefix_thresholds(spark):
    chain_masks = lit([0x00F, 0x0F0, 0xF00])
    predicates = [
        within_prefix_thresholds(lit(diff_bits), chain_masks, 2)
        for diff_bits in (0x110, 0x300, 0x030, 0x001)
    ]

    assert tuple(spark.range(1).select(*predicates).first()) == (
        True,
        True,
        False,
        False,
    )


@pytest.mark.usefixtures("small_tasks")
def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = Random(2).sample(range(-12, 12), 24)
    edges = [
        *(sorted(pair, reverse=True) for pair in pairwise(path_nodes)),
        *((999, n) for n in range(100, 300)),
    ]
    components_df = connected_components(
        create_df(spark, edges, high=pa.int64(), low=pa.int64())
    )

    assert dict(components_df.collect()) == dict.fromkeys(
        path_nodes, -12
    ) | dict.fromkeys([999, *range(100, 300)], 100)


def test_keeps_one_document_per_near_duplicate_group(spark):
    rows = [
        (n, f"{generate_text(n % 3, 1_500)} {generate_text(n, 2)}") for n in range(60)
    ]
    roots = brute_force.find_connected_components(
        {doc_id: brute_force.compute_simhash(text) for doc_id, text in rows}
    )

    assert len(set(roots.values())) < 20
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        [rows[root] for root in set(roots.values())],
    )


def test_drop_near_duplicates_shuffles_texts_once(spark, odd_documents, capsys):
    with conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        drop_near_duplicates(odd_documents).explain()

    plan_above_join, _, plan_below_join = capsys.readouterr().out.partition(
        "SortMergeJoin"
    )
    assert "Exchange" not in plan_above_join and "Exchange" in plan_below_join


def test_groups_and_deduplicates_edge_case_rows(odd_documents, odd_rows):
    groups_df = find_near_duplicate_groups(odd_documents).select(
        "doc_id", "component_id"
    )
    deduplicated_df = drop_near_duplicates(odd_documents)

    expected_groups = [
        doc_id if brute_force.compute_simhash(text) else 0 for doc_id, text in odd_rows
    ]
    assert_same_rows(
        groups_df,
        [(doc_id, group) for (doc_id, _), group in zip(odd_rows, expected_groups)],
    )
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row, group in zip(odd_rows, expected_groups) if row[0] == group},
    )
