"""Score document quality from text statistics, using two heuristic rules and gradient-boosted trees.

The trees use monotonic constraints where a feature's effect is unambiguous. More symbols, repetition,
uppercase letters or exclamation marks never raise a document's score, regardless of label noise.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.llm.boosting import FALLING, FREE, RISING, Forest, fit_forest
from tidemark.llm.corpus import sample_labelled_documents, map_text_batches

MAX_EXAMPLES = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_NGRAM_SIZE = 5
_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = string.whitespace.encode()


class TextStatistics(NamedTuple):
    """Counts over a full text. Words are split on ASCII whitespace, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct_words: int
    n_capitals: int
    n_digits: int
    n_exclamations: int
    n_stops: int


# Ratio features, as (numerator, denominator, monotonic constraint).
FEATURES = (
    ("word_chars", "n_words", FREE),
    ("n_words", "n_lines", FREE),
    ("n_stops", "n_words", FREE),
    ("n_digits", "word_chars", FREE),
    ("n_distinct_words", "n_words", RISING),
    ("n_symbols", "word_chars", FALLING),
    ("n_capitals", "word_chars", FALLING),
    ("n_exclamations", "n_words", FALLING),
    ("n_dup_lines", "n_lines", FALLING),
    ("n_repeat_words", "n_words", FALLING),
)


def statistics(text: str) -> TextStatistics:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - count_chars(_WHITE_SPACE),
        n_symbols=count_chars(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_distinct_words=len(set(words)),
        n_capitals=count_chars(string.ascii_uppercase.encode()),
        n_digits=count_chars(string.digits.encode()),
        n_exclamations=data.count(b"!"),
        n_stops=data.count(b"."),
    )


def features(text_stats: Sequence[Sequence[int]]) -> np.ndarray:
    """Build a feature matrix with one row per ``TextStatistics``: the ``FEATURES`` ratios, then the word count."""
    counts = dict(
        zip(
            TextStatistics._fields,
            np.array(text_stats, float).reshape(-1, len(TextStatistics._fields)).T,
        )
    )
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator, _ in FEATURES
    ]
    return np.column_stack([*ratios, counts["n_words"]])


def train_quality_model(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> Forest:
    """Train on the text statistics of up to ``max_examples`` documents with a ``label`` (1 for good, 0 for bad).

    With no labeled documents, the model scores every document 0.5.
    """
    stats_col = map_text_batches(lambda texts: map(statistics, texts), "array<long>")
    sample_df = sample_labelled_documents(documents, labels, max_examples)
    examples = sorted(sample_df.select(stats_col, col("label") > 0).collect())
    is_good = np.array([label for _, label in examples], float)
    return fit_forest(
        features([stats for stats, _ in examples]),
        is_good,
        [*(constraint for *_, constraint in FEATURES), RISING],
    )


def score_quality(
    documents: DataFrame, model: Forest, *, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``TextStatistics`` fields, model ``score``, ``base_failed`` and ``kept``.

    A document fails the heuristic rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts), or more than ``MAX_REPEAT_PERCENT`` of its words are in repeated n-grams. Otherwise it is kept if
    it scores at least ``threshold``. Text length is unlimited. Duplicate rows and rows with null ids are each
    scored, and other columns are ignored. Empty input produces empty output.
    """

    def score_batch(texts: list[str]) -> Iterator[tuple]:
        text_stats = [statistics(text) for text in texts]
        return (
            (*stats, score)
            for stats, score in zip(
                text_stats, model.probabilities(features(text_stats))
            )
        )

    stats_schema = ", ".join(f"{name} long" for name in TextStatistics._fields)
    scored_df = documents.select(
        "doc_id",
        map_text_batches(score_batch, f"{stats_schema}, score double").alias("found"),
    )
    word_count = col("n_words")
    fails_rules = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    flag_columns = {
        "base_failed": fails_rules,
        "kept": ~fails_rules & (col("score") >= threshold),
    }
    return scored_df.select("doc_id", "found.*").withColumns(flag_columns)


def _count_repeated_words(words: Sequence[bytes]) -> int:
    """Count the words covered by n-grams that occur more than once in the text."""
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(_REPEAT_NGRAM_SIZE)))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return _REPEAT_NGRAM_SIZE + int(
        np.minimum(np.diff(starts), _REPEAT_NGRAM_SIZE).sum()
    )
