"""Detect credentials using regex rules for known formats and a randomness model for the rest.

One character-level Markov model is trained on random strings and another on ordinary identifiers. A long
token is reported if it is much more likely under the first model than under the second.
"""

import re
import string
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    concat_ws,
    elt,
    get,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    transform,
    translate,
    unhex,
    upper,
)

from tidemark.llm.corpus import sample_labelled_documents, map_text_batches
from tidemark.llm.spans import SPANS_TYPE

MAX_DOCUMENTS = 500
RANDOM = "random"

# Known secret formats: kind -> (regex, minimum length of its ``value`` group).
RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
_PATTERNS = {
    kind: (re.compile(pattern), min_length)
    for kind, (pattern, min_length) in RULES.items()
}
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

# Characters are encoded by their 1-based index here. Other characters and start-of-token padding map to 0.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_CODES = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_STATES = len(_ALPHABET) + 1
# Weights of the trigram, bigram, unigram and uniform distributions.
_INTERPOLATION_WEIGHTS = (0.5, 0.3, 0.17, 0.03)

# Words that are common in source code identifiers, regardless of the corpus language.
_CODE_WORDS = """
abstract access account action adapter address api application array async attribute auth base batch block buffer
build cache callback channel check class client column command component config connection content context control
count create current data database default delete document download element engine error event exception execute
export factory field file filter find format framework function get graph group handler header helper http image
import index input instance interface item java job json key layout length library list load local lock manager map
max message method model module name network node number object option output package page parse path platform
plugin policy process project property provider public query queue read record request resource response result
schema search security server service session set settings size source state status stream string system table task
template test thread time type update user util value version view widget window worker write
"""


@dataclass(frozen=True)
class RandomnessModel:
    """Character trigram model that distinguishes random strings from ordinary identifiers.

    ``log_ratios[a, b, c]`` is the log-likelihood ratio (random vs. ordinary) of ``c`` following ``ab``. A token
    is classified as random if its log ratios sum to at least ``min_total`` and average at least ``min_mean``.
    """

    log_ratios: np.ndarray
    min_total: float = 10.0
    min_mean: float = 0.4

    def log_ratio(self, token: str) -> float:
        codes = np.frombuffer(bytes(2) + token.encode().translate(_CODES), np.uint8)
        return float(self.log_ratios[codes[:-2], codes[1:-1], codes[2:]].sum())

    def spans(self, text: str) -> list[tuple[str, int, int, bool, float]]:
        findings = [
            (kind, *match.span(), True, self.log_ratio(match["value"]))
            for kind, (pattern, min_length) in _PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match["value"]) >= min_length
        ]
        findings.sort(key=lambda span: span[1])
        starts = [span[1] for span in findings]
        max_ends = [0, *accumulate((span[2] for span in findings), max)]
        for match in _TOKEN.finditer(text):
            token = match[0].rstrip("=")
            is_covered = max_ends[bisect_right(starts, match.start())] >= match.end()
            if not is_covered and (ratio := self.log_ratio(token)) >= max(
                self.min_total, self.min_mean * len(token)
            ):
                findings.append((RANDOM, *match.span(), False, ratio))
        return sorted(findings, key=lambda span: span[1])


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train a model from the character trigram counts of ``sample`` strings labelled by ``is_random``.

    Rows with a null sample or label are dropped. With no samples, all characters are equally likely. The
    counts collected to the driver are bounded in size, regardless of the number of samples.
    """
    characters = regexp_extract_all(concat(lit("  "), "sample"), lit("(?s)."), 0)
    codes = transform(characters, lambda character: position(character, lit(_ALPHABET)))
    encoded = (
        samples.select("sample", "is_random")
        .dropna()
        .select("is_random", codes.alias("codes"))
    )
    shifted = (
        F.slice("codes", offset + 1, size("codes") - 2).alias(name)
        for offset, name in enumerate("abc")
    )
    trigrams = encoded.select(
        col("is_random").cast("int"), inline(arrays_zip(*shifted))
    )
    *indices, freqs = (
        column.to_numpy()
        for column in trigrams.groupBy(*trigrams.columns).count().toArrow().columns
    )
    counts = np.zeros((2, _STATES, _STATES, _STATES))
    counts[tuple(indices)] = freqs
    ordinary_probs, random_probs = map(_estimate_transition_probs, counts)
    return RandomnessModel(np.log(random_probs / ordinary_probs).astype(np.float32))


def generate_training_samples(
    documents: DataFrame, *, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training samples for use when no hand-labelled data is available.

    Negative samples are identifiers in common naming styles, built from programming terms and the alphabetic
    words of at most ``max_documents`` documents. Positive (random) samples are hashes in common key encodings.
    """
    spark = documents.sparkSession
    sample = sample_labelled_documents(
        documents, documents.select("doc_id", lit(0).alias("label")), max_documents
    )
    words = regexp_extract_all(lower("text"), lit(r"(?<!\S)[a-z]{3,24}(?=[\s.,]|$)"), 0)
    shifted = (
        F.slice("words", offset + 1, size("words")).alias(name)
        for offset, name in enumerate("abc")
    )
    corpus_trigrams = (
        sample.select(words.alias("words"))
        .select(inline(arrays_zip(*shifted)))
        .dropna()
    )

    vocabulary = _CODE_WORDS.split()
    code_words = (
        get(lit(vocabulary), pmod(F.hash("id", lit(n)), len(vocabulary)))
        for n in range(3)
    )
    trigrams = corpus_trigrams.union(spark.range(30_000).select(*code_words))
    negatives = trigrams.select(
        _generate_identifier(*map(col, "abc")).alias("sample"),
        lit(False).alias("is_random"),
    )
    return negatives.union(
        spark.range(60_000).select(_generate_random_string(col("id")), lit(True))
    )


def find_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Scan the full text of each row and return its ``doc_id`` and the ``spans`` of detected secrets.

    A rule span covers the full regex match and may overlap other rule spans. The model only adds tokens not
    contained in any rule span. Spans with the same start follow the order of ``RULES``, with model spans last.

    Null and empty texts have no spans, and there is no limit on text length. Duplicate rows and rows with null
    ids each produce a result. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    return documents.select(
        "doc_id",
        map_text_batches(lambda texts: map(model.spans, texts), SPANS_TYPE).alias(
            "spans"
        ),
    )


def _estimate_transition_probs(triples: np.ndarray) -> np.ndarray:
    """Estimate ``P(c | a, b)`` from trigram counts, smoothing rare contexts toward the next lower order."""
    probs_by_order = [np.full(_STATES, 1 / _STATES)]
    for counts in (triples.sum(axis=(0, 1)), triples.sum(axis=0), triples):
        probs_by_order.append(
            (counts + _STATES * probs_by_order[-1])
            / (counts.sum(axis=-1, keepdims=True) + _STATES)
        )
    return sum(
        weight * probs
        for weight, probs in zip(_INTERPOLATION_WEIGHTS, reversed(probs_by_order))
    )


def _pick_by_hash(choices: list[Column], hash_value: Column) -> Column:
    return elt(pmod(hash_value, len(choices)) + 1, *choices)


def _generate_identifier(first: Column, second: Column, third: Column) -> Column:
    number = pmod(F.hash(third, first), 2100).cast("string")
    styles = [
        concat(first, second, third),
        concat(first, initcap(second), initcap(third)),
        concat(initcap(first), initcap(second), initcap(third), right(number, lit(1))),
        concat_ws("_", first, second, third),
        concat_ws("-", first, second, third, number),
        concat_ws("/", first, second, third),
        upper(concat_ws("_", first, second, third)),
    ]
    return _pick_by_hash(styles, F.hash(first, second, third))


def _generate_random_string(seed: Column) -> Column:
    hex_digest = sha2(seed.cast("string"), 384)
    base64 = F.base64(unhex(hex_digest))
    encodings = [
        base64,
        base64,
        translate(base64, "+/", "-_"),
        regexp_replace(base64, "[+/]", ""),
        regexp_replace(base64, "[^A-Z0-9]", ""),
        regexp_replace(base64, "[^a-z0-9]", ""),
        left(hex_digest, lit(12)),
        upper(left(hex_digest, lit(8))),
    ]
    return _pick_by_hash(encodings, F.hash(seed))
