"""Classify text as toxic or non-toxic by comparing its compressed size under two zstandard dictionaries.

Each word window (n-gram) is compressed with a toxic dictionary and a non-toxic one. A window is a *hit* if its
size under the toxic dictionary is small enough, and saves enough bytes over the non-toxic one. These thresholds,
and the logistic model that maps a text's hits to its score, are calibrated on out-of-fold examples.

Most of a toxic document is non-toxic, so a dictionary trained on whole documents would not be discriminative.
The toxic dictionary is therefore trained only on the windows that distinguish those documents. Windows are short
for the same reason: in a long window, the few bytes saved on an insult are lost in the noise.

An inflected insult has many forms, each too rare to learn. Their counts are therefore also aggregated by
common *stem*, and a window's compressed size is the minimum over the window itself and its stems.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from functools import reduce
from itertools import batched, islice, product
from random import Random

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log,
    median,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tidemark.distributed.staging import spooled
from tidemark.llm.corpus import sample_labelled_documents, map_text_batches
from tidemark.llm.logistic import fit_logistic, sigmoid

MAX_EXAMPLES = 20_000
THRESHOLD = 0.7

_FOLDS = 4
_DICTIONARY_BYTES = 60_000
# Maximum number of training windows per dictionary, and maximum size of each window in bytes.
_TRAINING_WINDOWS = 4_000
_TRAINING_WINDOW_BYTES = 200
# Minimum lift (toxic vs. non-toxic frequency) and log-likelihood ratio for a window to be a toxic candidate.
_MIN_LIFT, _MIN_EVIDENCE = 20, 8.0
# Minimum evidence relative to the strongest window in the same text. Filters out windows that merely co-occur.
_MIN_CREDIT = 0.3
# Prefix lengths in bytes to try as stems, and the minimum number of distinct continuations in toxic texts.
_STEM_BYTES, _MIN_ENDINGS = range(4, 8), 3
# Bins per axis of the 2D histogram of compressed length and bytes saved. Larger values are clipped to the last bin.
_GRID = 8
_TIERS = 2
_WINDOW_CACHE_SIZE = 400_000

# Translation table that keeps UTF-8 bytes that can be part of a word and maps all others to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Zstandard stores very short inputs uncompressed. Appending a run of identical bytes forces compression.
_PADDING = bytes(32)
# Wraps every window. It is just below the minimum match length, so a partial match of a known word costs clearly more.
_DELIMITER = b"<|>"
# Placeholder for the suffix removed from a stem. This byte never occurs in a window.
_SUFFIX_WILDCARD = b"-"
# Maximum encoded size of a dictionary match, in bytes.
_MATCH_BYTES = 4


def extract_word_windows(text: str, window_words: int) -> set[bytes]:
    """Return the distinct lowercase n-grams of ``window_words`` words in ``text``."""
    words = text.lower().encode().translate(_WORD_BYTES).split()
    if window_words == 1:
        return set(words)
    return set(
        map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(window_words, len(words)))
                )
            ),
        )
    )


class DictionaryPair(dict):
    """Map a window to its histogram bin of (toxic compressed length, bytes saved), caching recent results."""

    def __init__(self, toxic: bytes, non_toxic: bytes) -> None:
        self.contents = toxic, non_toxic
        self._toxic = _build_compressor(toxic).compress
        self._ordinary = _build_compressor(non_toxic).compress
        self._overhead = len(self._toxic(_PADDING))

    def __reduce__(self) -> tuple:
        return type(self), self.contents

    def __missing__(self, window: bytes) -> int:
        if len(self) >= _WINDOW_CACHE_SIZE:
            self.clear()
        padded = _frame_window(window)
        toxic_size = len(self._toxic(padded))
        # A known stem also matches within the full window, so the bytes saved on the window bound the stem length.
        max_stem_len = min(
            len(window)
            + len(_DELIMITER)
            + _MATCH_BYTES
            - (toxic_size - self._overhead),
            len(window) - 1,
        )
        for stem_len in range(
            _STEM_BYTES.start, min(_STEM_BYTES.stop, max_stem_len + 1)
        ):
            stem = _frame_window(window[:stem_len] + _SUFFIX_WILDCARD)
            if (compressed_size := len(self._toxic(stem))) < toxic_size:
                toxic_size, padded = compressed_size, stem
        length = min(max(toxic_size - self._overhead, 0), _GRID - 1)
        # No threshold includes the last length bin, so windows in it can skip the non-toxic compression.
        bytes_saved = (
            len(self._ordinary(padded)) - toxic_size if length < _GRID - 1 else 0
        )
        bin_index = length * _GRID + min(max(bytes_saved, 0), _GRID - 1)
        if len(window) <= _TRAINING_WINDOW_BYTES:
            self[window] = bin_index
        return bin_index

    def tally(self, windows: Iterable[bytes]) -> np.ndarray:
        """Count the windows in each histogram bin."""
        return np.bincount(
            np.fromiter(map(self.__getitem__, windows), np.intp), minlength=_GRID**2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Each of ``thresholds`` defines a hit as (max toxic compressed bytes, min bytes saved)."""

    dictionaries: DictionaryPair
    window_words: int
    thresholds: Sequence[tuple[int, int]]
    weights: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        histograms = np.array(
            [
                self.dictionaries.tally(extract_word_windows(text, self.window_words))
                for text in texts
            ]
        )
        return sigmoid(_build_features(histograms, self.thresholds) @ self.weights)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    window_words: int = 1,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents that have a ``label``: 1 for toxic, 0 for non-toxic.

    Exact duplicates and most near-duplicates count as one example. With only one class, every text scores
    close to that label. With no labels, every text scores 0.5.
    """
    sample = sample_labelled_documents(documents, labels, max_examples)
    windows = map_text_batches(
        lambda texts: (
            list(extract_word_windows(text, window_words)) for text in texts
        ),
        "array<binary>",
    )
    # Group near-duplicates by their three smallest hashes (bottom-k MinHash) to prevent leakage across folds.
    signature = xxhash64(
        F.slice(sort_array(transform(windows, lambda window: xxhash64(window))), 1, 3)
    )
    examples = sample.select(
        signature.alias("family"), (col("label") > 0).alias("toxic"), "text"
    )
    examples = examples.groupBy("family", "toxic").agg(F.max("text").alias("text"))

    with spooled(examples.withColumn("fold", pmod("family", lit(_FOLDS)))) as examples:
        *fold_pairs, final_pair = _train_dictionary_pairs(
            examples.withColumn("window", explode(windows)).drop("text")
        )

        def compute_histograms(
            texts: list[str], folds: list[int]
        ) -> Iterator[np.ndarray]:
            return (
                fold_pairs[fold].tally(extract_word_windows(text, window_words))
                for text, fold in zip(texts, folds)
            )

        histograms = examples.select(
            "family",
            "toxic",
            map_text_batches(compute_histograms, "array<int>", "fold").alias("tally"),
        )
        histograms = histograms.toArrow().sort_by(
            [("family", "ascending"), ("toxic", "ascending")]
        )
    counts = (
        histograms["tally"].combine_chunks().flatten().to_numpy().reshape(-1, _GRID**2)
    )
    return ToxicityModel(
        final_pair,
        window_words,
        *_calibrate(counts, histograms["toxic"].to_numpy().astype(float)),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1 that depends only on its full text.

    Null text is treated as empty and scores like any text with no hits. Texts may have any length, and identical
    texts get the same score. Duplicate rows and null IDs are all scored, other columns are ignored, and
    empty input produces empty output.
    """
    return documents.select(
        "doc_id", map_text_batches(model.scores, "double").alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(map_text_batches(model.scores, "double") < threshold)


def _frame_window(window: bytes) -> bytes:
    return _DELIMITER + window + _DELIMITER + _PADDING


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=16,
        hash_log=15,
        chain_log=15,
        search_log=7,
        min_match=4,
    )
    # Pad the dictionary: Zstandard does not index its last eight bytes, and ignores one shorter than that.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _train_dictionary_pairs(occurrences: DataFrame) -> list[DictionaryPair]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all folds."""
    is_toxic = col("toxic")
    splits = range(_FOLDS + 1)
    occurrences = occurrences.filter(F.length("window") <= _TRAINING_WINDOW_BYTES)

    def count_by_class(held_out_fold: int) -> Column:
        is_training = col("fold") != held_out_fold
        return struct(
            count_if(is_training & is_toxic).alias("bad"),
            count_if(is_training & ~is_toxic).alias("good"),
        )

    def select_top_windows(windows: DataFrame, score_col: str) -> DataFrame:
        ranked = (
            windows.filter(col("left_out") == n).orderBy(desc(score_col), "window")
            for n in splits
        )
        return reduce(DataFrame.union, (df.limit(_TRAINING_WINDOWS) for df in ranked))

    def train_dictionaries(windows: DataFrame) -> list[bytes]:
        rows = sorted(windows.select("left_out", "window").collect())
        return [
            _train_dictionary([bytes(row.window) for row in rows if row.left_out == n])
            for n in splits
        ]

    with ExitStack() as stack:
        window_counts = occurrences.groupBy("window").agg(
            array(*map(count_by_class, splits)).alias("counts")
        )
        window_counts = stack.enter_context(spooled(window_counts))
        overall = col("counts")[_FOLDS]
        n_toxic, n_non_toxic = (
            1 + (total or 0)
            for total in window_counts.agg(
                F.sum(overall.bad), F.sum(overall.good)
            ).first()
        )
        vocabulary = window_counts.filter(overall.bad + overall.good > 1).union(
            _count_by_stem(window_counts).filter(overall.bad > 0)
        )
        vocabulary = stack.enter_context(spooled(vocabulary))
        scored = vocabulary.select(
            "window", posexplode("counts").alias("left_out", "seen")
        ).select("*", "seen.*")
        scored = scored.withColumn(
            "evidence",
            _log_likelihood_ratio(
                col("bad"), col("good"), n_toxic / (n_toxic + n_non_toxic)
            ),
        )
        is_candidate = col("evidence") >= _MIN_EVIDENCE

        with_stems = array_append(transform(_stem_branches(), _stem), col("window"))
        candidates = occurrences.filter(is_toxic).withColumn(
            "window", explode(with_stems)
        )
        candidates = candidates.join(
            broadcast(select_top_windows(scored.filter(is_candidate), "evidence")),
            "window",
        )
        relative_evidence = col("evidence") / F.max("evidence").over(
            Window.partitionBy("left_out", "family")
        )
        normalized = candidates.filter(col("fold") != col("left_out")).withColumn(
            "credit", relative_evidence
        )
        median_scores = normalized.groupBy("left_out", "window").agg(
            median("credit").alias("credit")
        )
        toxic_dicts = train_dictionaries(
            median_scores.filter(col("credit") >= _MIN_CREDIT)
        )
        non_toxic_dicts = train_dictionaries(
            select_top_windows(scored.filter(~is_candidate & (col("good") > 1)), "good")
        )
    return list(map(DictionaryPair, toxic_dicts, non_toxic_dicts))


def _stem_branches() -> Column:
    """Return each candidate stem of ``window``, extended by the first byte of its suffix."""
    prefixes = (
        when(F.length("window") > size, substring("window", 1, size + 1))
        for size in _STEM_BYTES
    )
    return array_compact(array(*prefixes))


def _stem(branch: Column) -> Column:
    return concat(substring(branch, 1, F.length(branch) - 1), lit(_SUFFIX_WILDCARD))


def _count_by_stem(window_counts: DataFrame) -> DataFrame:
    """Aggregate the window ``counts`` by stem.

    A prefix with too few distinct continuations in toxic texts gets a toxic count of zero. It is a fragment of
    one word rather than a stem, so "worthless" does not cause "worthy" to be flagged.
    """

    def aggregate_counts(min_variants: int) -> Column:
        def sum_counts(counts: Column) -> Column:
            toxic_count = when(
                count_if(counts.bad > 0) >= min_variants, F.sum(counts.bad)
            ).otherwise(0)
            return struct(toxic_count.alias("bad"), F.sum(counts.good).alias("good"))

        return array(*(sum_counts(col("counts")[n]) for n in range(_FOLDS + 1))).alias(
            "counts"
        )

    branches = (
        window_counts.select(explode(_stem_branches()).alias("branch"), "counts")
        .groupBy("branch")
        .agg(aggregate_counts(1))
    )
    return branches.groupBy(_stem(col("branch")).alias("window")).agg(
        aggregate_counts(_MIN_ENDINGS)
    )


def _log_likelihood_ratio(
    toxic: Column, non_toxic: Column, toxic_share: float
) -> Column:
    """Return the log-likelihood ratio against equal frequency in both classes, or 0 if the lift is too low."""
    total = toxic + non_toxic
    toxic_term = toxic * log(toxic / total / toxic_share)
    non_toxic_term = coalesce(
        non_toxic * log(non_toxic / total / (1 - toxic_share)), lit(0)
    )
    has_high_lift = toxic / toxic_share > _MIN_LIFT * non_toxic / (1 - toxic_share)
    return when(has_high_lift, toxic_term + non_toxic_term).otherwise(0)


def _train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated windows if there are too few to train on.

    The result is used as raw content. Its entropy tables would favour single letters, which carry no signal here.
    """
    shuffled = (
        window
        for seed in range(4)
        for window in Random(seed).sample(windows, len(windows))
    )
    samples = [_DELIMITER.join([b"", *batch, b""]) for batch in batched(shuffled, 16)]
    with suppress(zstandard.ZstdError):
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=2048, d=8, split_point=1.0
        ).as_bytes()
    return _DELIMITER.join([b"", *windows, b""])


def _build_features(
    histograms: np.ndarray, thresholds: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Build an intercept and, per threshold: a hit indicator, log hit count, and indicator times log window count."""
    grids = histograms.reshape(-1, _GRID, _GRID)
    log_window_count = np.log1p(histograms.sum(axis=1))
    columns = [np.ones(len(grids))]
    for max_length, min_bytes_saved in thresholds:
        hits = grids[:, : max_length + 1, min_bytes_saved:].sum(axis=(1, 2))
        columns += [hits > 0, np.log1p(hits), (hits > 0) * log_window_count]
    return np.column_stack(columns)


def _calibrate(
    histograms: np.ndarray, toxic: np.ndarray
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Greedily select the best-fitting threshold for each tier, then fit the logistic regression weights."""
    thresholds: list[tuple[int, int]] = []
    for _ in range(_TIERS):
        candidates = product(range(_GRID - 1), range(1, _GRID))
        thresholds.append(
            min(
                candidates,
                key=lambda candidate: fit_logistic(
                    _build_features(histograms, [*thresholds, candidate]), toxic
                )[1],
            )
        )
    return thresholds, fit_logistic(_build_features(histograms, thresholds), toxic)[0]
