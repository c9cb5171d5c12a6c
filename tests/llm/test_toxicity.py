"""Tests that the compression-based classifier separates toxic from non-toxic text on unseen data."""

from random import Random
from string import ascii_lowercase

import pytest

from tests.llm.corpora import (
    read_column_by_doc_id,
    create_documents_df,
    create_labels_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows
from tidemark.llm import queries
from tidemark.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
    extract_word_windows,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["grumblewick", "snarfblat", "plonkwit", "dribsplug"]


def make_example_text(seed):
    words = generate_text(seed).split(" ")
    rng = Random(seed)
    for _ in range(2 * (seed % 4 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [*((n, int(n % 4 == 0)) for n in range(400)), (None, 1), (400, None)]
    return train_toxicity_model(
        create_documents_df(spark, ((n, make_example_text(n)) for n in range(401))),
        create_labels_df(spark, labels),
    )


def test_classifies_unseen_texts_correctly(model):
    seeds = range(1_000, 1_200)

    assert list(model.scores([make_example_text(n) for n in seeds]) >= THRESHOLD) == [
        n % 4 == 0 for n in seeds
    ]


def test_detects_insults_at_end_of_long_text_case_insensitively(model):
    clean_score, toxic_score = model.scores(
        [
            generate_text("long", 20_000),
            f"{generate_text('long', 20_000)} SNARFBLAT!! Plonkwit.",
        ]
    )

    assert clean_score < 0.1 < THRESHOLD < toxic_score


def test_detects_unseen_inflections_of_insult(spark):
    def make_inflected_text(seed):
        suffix = "".join(Random(seed).choices(ascii_lowercase, k=4))
        return generate_text(seed) + f" zonkr{suffix}" * (seed % 4 == 0)

    labels_df = create_labels_df(spark, ((n, int(n % 4 == 0)) for n in range(200)))
    inflection_model = train_toxicity_model(
        create_documents_df(spark, ((n, make_inflected_text(n)) for n in range(200))),
        labels_df,
    )
    seeds = range(1_000, 1_200)

    assert list(
        inflection_model.scores([make_inflected_text(n) for n in seeds]) >= THRESHOLD
    ) == [n % 4 == 0 for n in seeds]


def test_word_sharing_prefix_with_insult_is_not_toxic(model):
    assert (
        max(
            model.scores(
                [
                    f"{generate_text(word)} {word}"
                    for word in ("grumbled", "snarfing", "plonker")
                ]
            )
        )
        < 0.1
    )


def test_classifies_held_out_documents_correctly(spark, recorded_dense):
    labels = read_column_by_doc_id(recorded_dense.path, "labels", "toxic")
    scored_rows = queries.toxicity_scores(spark, recorded_dense.path).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]

    assert len(scored_rows) == len(
        read_column_by_doc_id(recorded_dense.path, "documents", "text")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    assert outcomes.count((1, 1)) > 0.85 * (
        outcomes.count((1, 1)) + outcomes.count((1, 0))
    )
    assert outcomes.count((0, 1)) < 0.005 * len(outcomes)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    held_out_ids = {
        row.doc_id
        for row in spark.range(120)
        .toDF("doc_id")
        .filter(queries.is_held_out())
        .collect()
    }

    def compute_scores(flipped_ids):
        labels = [(n, 1, int((n % 4 == 0) != (n in flipped_ids))) for n in range(120)]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            ((n, make_example_text(n)) for n in range(120)),
            labels,
        )
        return queries.toxicity_scores(spark, corpus_dir).collect()

    assert_same_rows(compute_scores(held_out_ids), compute_scores(()))


def test_edge_case_rows_are_not_toxic(model, odd_documents, odd_rows):
    scored_rows = score_toxicity(odd_documents, model).collect()

    assert_same_rows(
        [(row.doc_id, row.score < 0.1) for row in scored_rows],
        [(doc_id, True) for doc_id, _ in odd_rows],
    )
    assert_same_rows(
        drop_toxic(odd_documents, model).collect(), odd_documents.collect()
    )


def test_scores_default_to_one_half_without_labels(spark, odd_documents):
    untrained_model = train_toxicity_model(odd_documents, create_labels_df(spark, []))

    assert untrained_model.scores(["", "anything"]).tolist() == [0.5, 0.5]


def test_extracts_multi_word_windows():
    assert extract_word_windows("A b, a B!", 2) == {b"a b", b"b a"}
    assert extract_word_windows("Été", 3) == {"été".encode()}
    assert extract_word_windows("...", 2) == set()
