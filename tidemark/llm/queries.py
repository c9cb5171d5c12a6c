"""Predefined corpus reports. Each takes a SparkSession and the directory containing the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    lit,
    lower,
    lpad,
    nvl,
    sha2,
    size,
    when,
)

from tidemark.llm.corpus import DOCUMENTS, LABELS
from tidemark.llm.domains import train_domain_classifier
from tidemark.llm.exact_dedup import mark_duplicates
from tidemark.llm.license_templates import BASE_PHRASES, TEMPLATES
from tidemark.llm.licenses import find_licenses
from tidemark.llm.mixing import MAX_RATE, Mixture, fit_mixture
from tidemark.llm.packing import pack_by_retrieval
from tidemark.llm.personal_data import find_personal_data
from tidemark.llm.personal_forms import PII_RECOGNIZERS
from tidemark.llm.quality import score_quality, train_quality_model
from tidemark.llm.secret_scan import (
    RULES,
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from tidemark.llm.simhash import find_near_duplicate_groups
from tidemark.llm.spans import build_span_report
from tidemark.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)

# Target token proportions: high-quality text in each language, plus a small amount of low-quality text.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.12, LOW_QUALITY: 0.02}


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def build_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity_model(
        documents,
        labels.filter(~is_held_out()).select("doc_id", col("toxic").alias("label")),
    )


def fit_domain_mixture(
    documents: DataFrame, labels: DataFrame, max_rate: float = MAX_RATE
) -> Mixture:
    """Fit a mixture to ``DOMAIN_WEIGHTS``, labeling good documents by language and bad ones as ``LOW_QUALITY``."""
    labeled_df = labels.select("doc_id", "quality").join(
        documents.select("doc_id", "lang"), "doc_id"
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    classifier = train_domain_classifier(
        documents, labeled_df.select("doc_id", domain.alias("label")), [*DOMAIN_WEIGHTS]
    )
    return fit_mixture(documents, classifier, DOMAIN_WEIGHTS, max_rate=max_rate)


def build_packing_report(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC32 checksum of their token ids."""
    metadata_columns = "doc_tokens", "sequence_id", "offset", "relevance"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *metadata_columns,
        "ids",
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document's tokens are placed when packed into 2,048-token sequences."""
    return build_packing_report(
        pack_by_retrieval(DOCUMENTS.read(spark, data_dir))
    ).drop("ids")


def soft_domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's domain posteriors, and the sampling rate and copies needed to meet ``DOMAIN_WEIGHTS``."""
    rates_df = fit_domain_mixture(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir)
    ).rates
    posterior_columns = (
        nvl(col("posteriors")[domain], lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    )
    return rates_df.select("doc_id", "tokens", *posterior_columns, "rate", "copies")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    documents = DOCUMENTS.read(spark, data_dir)
    return build_span_report(
        find_secrets(
            documents, train_randomness_model(generate_training_samples(documents))
        ),
        [*RULES],
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality filter."""
    documents = DOCUMENTS.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir).select(
        "doc_id", col("quality").alias("label")
    )
    stats_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = score_quality(documents, train_quality_model(documents, labels))
    return scored_df.select("doc_id", *stats_columns, "base_failed", "kept", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    spans_df = find_personal_data(DOCUMENTS.read(spark, data_dir))
    return build_span_report(
        spans_df,
        [recognizer.kind for recognizer in PII_RECOGNIZERS if recognizer.certain],
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication: the largest id with the same text."""
    marked_df = mark_duplicates(DOCUMENTS.read(spark, data_dir), keep="largest")
    return marked_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2("content", 256).alias("text_sha256"),
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the similarity score of its best-matching notice."""
    notices_df = find_licenses(DOCUMENTS.read(spark, data_dir), TEMPLATES)
    base_notices = F.filter(
        "notices", lambda notice: notice.template < len(BASE_PHRASES)
    )

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    return notices_df.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["first_word"]).alias("first_word"),
        array_max(base_notices["first_word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        nvl(array_max("notices.similarity"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, using a model trained without the held-out labels."""
    documents = DOCUMENTS.read(spark, data_dir)
    scored_df = score_toxicity(
        documents, build_toxicity_model(documents, LABELS.read(spark, data_dir))
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
