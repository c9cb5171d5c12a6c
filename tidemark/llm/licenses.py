"""Detect license notices by diagonal voting, using only DataFrame functions.

Each word n-gram in a document is hashed and joined to its occurrences in the templates. A match votes for
its *diagonal*: its position in the document minus its position in the template. A verbatim copy puts all
its votes on one diagonal, and each inserted or deleted word shifts the rest to an adjacent one. Nearby
diagonals are therefore merged into a span, which is then verified by comparing the actual words.

Only matches are shuffled, partitioned by document, so a notice found in most documents creates no hot key.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    collate,
    collect_list,
    collect_set,
    count_if,
    desc,
    flatten,
    greatest,
    isnull,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    rank,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tidemark.llm.corpus import (
    DOCUMENT_KEY,
    create_literal_df,
    document_key_columns,
    text_or_empty,
)

NGRAM_SIZE = 3
MAX_DRIFT = 4
MIN_SIMILARITY = 0.7
# Capped because the templates are broadcast. The limit exceeds the combined size of all common licenses.
MAX_TEMPLATE_CHARACTERS = 4_000_000

# Java tests the parts of a character class in order, so the most frequently matched part comes first.
_WORD = r"[\p{Alnum}\P{ASCII}]+"


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. An ``exact`` template must match in full; others allow fuzzy matches."""

    label: str
    text: str
    exact: bool = False


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate],
    *,
    ngram_size: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and the ``notices`` in its full text, ordered by position.

    Words are delimited by ASCII punctuation, control characters and spaces, with A to Z lowercased. A notice
    has a zero-based ``first_word`` and ``last_word``, a ``template`` index, a ``label`` and a
    ``similarity``: the matching words as a fraction of the template or the span, whichever is longer.
    Diagonals up to ``max_drift`` words apart are merged. Every occurrence of an exact template is reported;
    among overlapping fuzzy matches only the best is, with ties going to the earlier template.

    Null and empty texts have no words and no notices, and texts may have any length. Rows with the same id
    and text count as one document, a null id is treated like any other id, other columns are ignored, and
    empty input produces empty output.
    """
    template_ngrams = _build_template_ngrams(
        documents.sparkSession, templates, ngram_size
    )
    ngrams = _explode_ngrams(
        documents.select(
            *document_key_columns(), _extract_words(text_or_empty(), templates)
        ),
        ngram_size,
    )
    # Keep each document's first n-gram even if unmatched, so that a single pass yields a row for every document.
    matches = ngrams.join(broadcast(template_ngrams), "hash", "left").filter(
        "template IS NOT NULL OR nvl(position, 0) = 0"
    )

    vote = struct("position", "place", (col("gram") == col("wanted")).alias("agrees"))
    diagonals = (
        matches.select(
            *DOCUMENT_KEY,
            "n_words",
            "template",
            "label",
            "exact",
            "size",
            vote.alias("vote"),
        )
        .withColumn("diagonal", col("vote.position") - col("vote.place"))
        .repartition(*DOCUMENT_KEY)
        .groupBy(
            *DOCUMENT_KEY, "n_words", "template", "label", "exact", "size", "diagonal"
        )
        .agg(collect_set("vote").alias("votes"))
    )
    spans = _verify_spans(
        _merge_diagonals(diagonals, ngram_size, max_drift), ngram_size, min_similarity
    )
    notice = struct("first_word", "last_word", "template", "label", "similarity")
    notices = sort_array(collect_list(when(col("accepted"), notice)))
    document_notices = (
        _resolve_overlaps(spans)
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(notices.alias("notices"))
    )
    return document_notices.select("doc_id", "n_words", "notices")


def _extract_words(text: Column, templates: Sequence[LicenseTemplate]) -> Column:
    return regexp_extract_all(_lowercase_text(text, templates), lit(_WORD), 0).alias(
        "words"
    )


def _lowercase_text(text: Column, templates: Sequence[LicenseTemplate]) -> Column:
    """Lowercase A to Z in ``text``. Other letters change only if that cannot affect matches with ``templates``.

    ``lower`` is much cheaper than ``translate``, and the Kelvin sign is the only letter that it maps into ASCII.
    """
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    if not all(template.text.isascii() for template in templates):
        return translated
    # Without an explicit collation, lowercasing "I" would depend on the JVM locale.
    lowered = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return when(text.contains("\N{KELVIN SIGN}"), translated).otherwise(lowered)


def _explode_ngrams(tokenised: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``words`` into ``n_words``, ``position``, ``gram`` and ``hash``. Too few words give one null ``gram``."""
    count = greatest(size("words") - (ngram_size - 1), lit(0))
    ngram_array = arrays_zip(
        *(F.slice("words", i + 1, count).alias(f"word_{i}") for i in range(ngram_size))
    )
    other_columns = [name for name in tokenised.columns if name != "words"]
    with_counts = tokenised.withColumn("n_words", size("words").cast("long"))
    ngrams = with_counts.select(
        *other_columns,
        "n_words",
        posexplode_outer(ngram_array).alias("position", "gram"),
    )
    return ngrams.withColumn("hash", xxhash64("gram"))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    rows = [(index, *template) for index, template in enumerate(templates)]
    templates_df = create_literal_df(
        spark, rows, "template int, label string, text string, exact boolean"
    )
    ngrams = _explode_ngrams(
        templates_df.select(
            "template", "label", "exact", _extract_words(col("text"), templates)
        ),
        ngram_size,
    )
    if short_template := ngrams.filter(isnull("gram")).first():
        raise ValueError(
            f"a template of {short_template.label} has fewer than {ngram_size} words"
        )
    return ngrams.withColumnsRenamed(
        {"n_words": "size", "position": "place", "gram": "wanted"}
    )


def _merge_diagonals(
    diagonals: DataFrame, ngram_size: int, max_drift: int
) -> DataFrame:
    """Merge the ``votes`` of nearby diagonals into spans. A diagonal matching its whole template is not merged."""
    is_complete = size("votes") == col("size") - (ngram_size - 1)
    ordered_window = Window.partitionBy(*DOCUMENT_KEY, "template", "complete").orderBy(
        "diagonal"
    )
    exceeds_drift = col("diagonal") - lag("diagonal").over(ordered_window) > max_drift
    return (
        diagonals.withColumn("complete", is_complete)
        .withColumn("begins", col("complete") | col("exact") | exceeds_drift)
        .withColumn("span", count_if("begins").over(ordered_window))
        .groupBy(
            *DOCUMENT_KEY,
            "n_words",
            "template",
            "label",
            "exact",
            "size",
            "complete",
            "span",
        )
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_spans(
    spans: DataFrame, ngram_size: int, min_similarity: float
) -> DataFrame:
    """Score each span by counting the words that actually match the template, in template order."""

    def build_state(
        position: Column, template_position: Column, matched_words: Column
    ) -> Column:
        return struct(
            position.alias("position"),
            template_position.alias("place"),
            matched_words.alias("agreed"),
        )

    def apply_vote(state: Column, vote: Column) -> Column:
        new_words = least(
            lit(ngram_size), vote.position - state.position, vote.place - state.place
        )
        next_state = build_state(vote.position, vote.place, state.agreed + new_words)
        return when(vote.agrees & (new_words > 0), next_state).otherwise(state)

    alignment = aggregate(
        "votes", build_state(lit(-ngram_size), lit(-ngram_size), lit(0)), apply_vote
    )
    first = col("votes")[0].position.cast("long")
    last = col("walk.position").cast("long") + (ngram_size - 1)
    similarity = col("walk.agreed") / greatest("size", last - first + 1, lit(1))
    accepted = similarity >= when(col("exact"), 1.0).otherwise(min_similarity)
    match_columns = {
        "first_word": first,
        "last_word": last,
        "similarity": similarity,
        "accepted": accepted,
    }
    return spans.withColumn("walk", alignment).withColumns(match_columns).drop("votes")


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Accept only the best of overlapping fuzzy matches, since related licenses share most of their words."""
    partition_keys = [*DOCUMENT_KEY, "accepted", "exact"]
    ordered_window = Window.partitionBy(*partition_keys).orderBy(
        "first_word", "template"
    )
    max_previous_end = F.max("last_word").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy(*partition_keys, "passage").orderBy(
        desc("similarity"), desc("size"), "template"
    )
    return (
        spans.withColumn("begins", col("first_word") > max_previous_end)
        .withColumn("passage", count_if("begins").over(ordered_window))
        .withColumn(
            "accepted",
            col("accepted") & (col("exact") | (rank().over(rank_window) == 1)),
        )
    )
