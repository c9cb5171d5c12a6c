"""Tests for license detection: exact phrase positions and fuzzy matching of slightly reworded notices."""

import string
import sys
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpora import (
    read_column_by_doc_id,
    create_documents_df,
    generate_text,
    create_df,
    write_corpus,
)
from tests.support import assert_same_rows
from tidemark.llm import queries
from tidemark.llm.license_templates import TEMPLATES
from tidemark.llm.licenses import LicenseTemplate, find_licenses

FRAGMENTS = "under the|MIT|mit license|MİT|Apache License,|version|2.0|CC BY-NC|cc_by|nc|é".split(
    "|"
)
NOTICE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
ACCENTED_TEMPLATE = LicenseTemplate("accented", "Édition libre déclarée", exact=True)


def assert_matches_brute_force(actual_df, rows):
    assert_same_rows(
        actual_df.drop("labels", "score"),
        [(n, *brute_force.summarize_license_matches(text)) for n, text in rows],
    )


def detect_notices(spark, texts, templates, **options):
    matches = dict(
        find_licenses(
            create_documents_df(spark, enumerate(texts)), templates, **options
        )
        .drop("n_words")
        .collect()
    )
    return [
        [(m.label, m.first_word, m.last_word, m.similarity) for m in matches[n]]
        for n in range(len(texts))
    ]


def test_report_includes_all_phrase_matches(spark, recorded):
    texts = read_column_by_doc_id(recorded.path, "documents", "text")
    report_df = queries.license_notices(spark, recorded.path)

    assert_matches_brute_force(report_df, texts.items())
    for row in report_df.collect():
        assert ("gpl-3" in row.labels) == (
            "GNU General Public License, version 3" in texts[row.doc_id]
        )
        assert row.base_labels in row.labels and row.score == bool(row.labels)


def test_matches_brute_force_on_random_fragments_and_edge_cases(
    spark, tmp_path, odd_rows
):
    rows = [
        *odd_rows,
        *(
            (n, " ".join(Random(n).choices(FRAGMENTS, k=n % 200)))
            for n in range(1_000, 1_200)
        ),
    ]

    assert_matches_brute_force(
        queries.license_notices(spark, write_corpus(tmp_path, rows)), set(rows)
    )


def test_ignores_extra_columns(odd_documents, odd_rows):
    assert find_licenses(odd_documents, TEMPLATES).filter(
        "size(notices) = 0"
    ).count() == len(set(odd_rows))


def test_plan_uses_lower_with_translate_only_as_fallback(no_documents, capsys):
    find_licenses(no_documents, TEMPLATES).explain("extended")
    plan = capsys.readouterr().out.partition("== Analyzed Logical Plan ==")[2]

    assert "lower(" in plan
    assert plan.count("translate(") == plan.count("THEN translate(")


@pytest.mark.parametrize("others", [[], [ACCENTED_TEMPLATE]])
def test_only_ascii_letters_are_case_insensitive(spark, others):
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if code < 256 or chr(code).lower() != chr(code)
    ]
    templates = [
        LicenseTemplate(letter, f"the {letter} license", exact=True)
        for letter in string.ascii_lowercase
    ]
    expected = [
        [(char.lower(), 0, 2, 1.0)] if char in string.ascii_letters else []
        for char in characters
    ]

    assert (
        detect_notices(
            spark,
            [f"THE {char} License é" for char in characters],
            [*templates, *others],
        )
        == expected
    )


def test_non_ascii_template_letters_are_case_sensitive(spark):
    texts = [
        "ÉDITION LIBRE DéCLARéE",
        "édition libre déclarée",
        "Édition libre dÉclarée",
    ]

    assert detect_notices(spark, texts, [ACCENTED_TEMPLATE]) == [
        [("accented", 0, 2, 1.0)],
        [],
        [],
    ]


def test_detection_is_independent_of_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        actual = detect_notices(
            spark, ["under the MIT license é", "under the MİT license"], TEMPLATES
        )
    finally:
        locale.setDefault(original_locale)

    assert actual == [[("mit", 0, 3, 1.0)], []]


@pytest.mark.parametrize("others", [[], [ACCENTED_TEMPLATE]])
def test_word_count_handles_edge_cases_and_unicode(spark, odd_rows, others):
    rows = [
        *odd_rows,
        *(
            (1_000 + code, f"a{chr(code)}B")
            for code in [*range(400), 0x212A, 0x3000, 0x10400]
        ),
    ]
    actual_df = find_licenses(create_documents_df(spark, rows), [*TEMPLATES, *others])

    assert_same_rows(
        actual_df.drop("notices"),
        [(n, brute_force.summarize_license_matches(text)[0]) for n, text in set(rows)],
    )


def test_treats_invalid_utf8_bytes_as_word_characters(spark):
    # Synthetic texts containing invalid UTF-8.
    texts = [b"\xe2\x84 CC BY-NC \xff", b"CC BY-NC\xc3", b"\xf0.\x80-CC BY NC"]
    binary_df = create_df(spark, enumerate(texts), doc_id=pa.int64(), text=pa.binary())
    actual_df = find_licenses(
        binary_df.withColumn("text", col("text").cast("string")), TEMPLATES
    )

    assert_same_rows(
        actual_df.select("doc_id", "n_words", "notices.first_word"),
        [(0, 5, [1]), (1, 3, []), (2, 5, [2])],
    )


def test_merges_nearby_alignment_diagonals_into_one_span(spark):
    expected_by_text = {
        f"so {NOTICE} {NOTICE}": [("greek", 1, 12, 1.0), ("greek", 13, 24, 1.0)],
        NOTICE.replace("zeta", "zeta and then"): [("greek", 0, 13, 12 / 14)],
        NOTICE.replace("zeta ", ""): [("greek", 0, 10, 11 / 12)],
        NOTICE.replace("zeta", "other"): [("greek", 0, 11, 11 / 12)],
        NOTICE.replace("zeta", f"zeta {generate_text('gap', 30)}"): [],
        "eta theta iota kappa lambda mu alpha beta gamma delta epsilon zeta": [],
        "alpha beta gamma " * 10: [],
    }

    assert detect_notices(
        spark, [*expected_by_text], [LicenseTemplate("greek", NOTICE)]
    ) == [*expected_by_text.values()]


def test_assigns_passage_to_best_matching_license(spark):
    [gpl2_text] = (
        template.text
        for template in TEMPLATES
        if template.label == "gpl-2" and not template.exact
    )
    [notices] = detect_notices(
        spark, [gpl2_text.replace("This program", "Our tool")], TEMPLATES
    )

    assert [label for label, *_ in notices] == ["gpl-2"]


def test_rejects_template_too_short_to_match(no_documents):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses(no_documents, [LicenseTemplate("short", "public domain")])
