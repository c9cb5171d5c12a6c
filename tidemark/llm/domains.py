"""A domain classifier that is trained and applied using only DataFrame functions.

The model is multinomial naive Bayes over hashed words. The independence assumption would make it
overconfident on long texts, so the log-likelihood is divided by the square root of the word count.
Mixed-domain or uninformative texts then have their probability spread over several domains.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    nvl,
    posexplode_outer,
    regexp_extract_all,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tidemark.distributed.staging import materialize_with_metrics
from tidemark.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    sample_labelled_documents,
    text_or_empty,
)

MAX_EXAMPLES = 20_000
MAX_DOMAINS = 64

# The model is broadcast, and has one row per hash bucket and one column per domain.
_NUM_HASH_BUCKETS = 2**16
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model. In ``evidence``, ``evidence_N`` is the log-likelihood of each ``bucket`` in ``domains[N]``."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    evidence: DataFrame

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``DOCUMENT_KEY``, ``tokens`` count and ``posteriors``, ordered as in ``domains``.

        Tokens are whitespace-delimited words. A text with no known words falls back to the priors.
        """
        evidence_columns = [f"evidence_{n}" for n in range(len(self.domains))]
        words = _explode_word_buckets(documents.select(*document_key_columns(), "text"))
        # Duplicate rows each contribute their words, so divide the totals by the number of copies.
        copy_count = count_if(col("opens"))
        totals = words.join(broadcast(self.evidence), "bucket", "left").groupBy(
            *DOCUMENT_KEY
        )
        totals = totals.agg(
            (count("bucket") / copy_count).cast("long").alias("tokens"),
            *(
                (nvl(F.sum(name), lit(0.0)) / copy_count).alias(name)
                for name in evidence_columns
            ),
        )
        temperature = sqrt(greatest("tokens", lit(1)))
        scores = array(
            *(
                prior + col(name) / temperature
                for prior, name in zip(self.log_priors, evidence_columns)
            )
        )
        scored = totals.select(
            *DOCUMENT_KEY, "tokens", scores.cast("array<double>").alias("scores")
        )
        odds = scored.withColumn(
            "odds", transform("scores", lambda score: exp(score - array_max("scores")))
        )
        odds_sum = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
        return odds.select(
            *DOCUMENT_KEY,
            "tokens",
            transform("odds", lambda x: x / odds_sum).alias("posteriors"),
        )


def train_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    *,
    max_examples: int = MAX_EXAMPLES,
) -> DomainClassifier:
    """Train on at most ``max_examples`` documents whose ``label`` is one of ``domains``.

    Domains with no training examples are omitted from the classifier.
    """
    if not 0 < len(domains) <= MAX_DOMAINS:
        raise ValueError(
            f"there must be from 1 to {MAX_DOMAINS} domains, not {len(domains)}"
        )
    sample = sample_labelled_documents(
        documents, labels.filter(col("label").isin(list(domains))), max_examples
    )
    count_exprs: dict[str, Column] = {}
    for n, domain in enumerate(domains):
        count_exprs[f"words_{n}"] = count_if(
            (col("label") == domain) & isnotnull("bucket")
        )
        count_exprs[f"examples_{n}"] = count_if((col("label") == domain) & col("opens"))
    counts = _explode_word_buckets(sample.select("label", "text")).groupBy("bucket")
    counts = counts.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    counts, num_buckets, *sums = materialize_with_metrics(
        counts, *map(F.sum, count_exprs)
    )
    totals = dict(zip(count_exprs, sums))

    seen_ids = [n for n in range(len(domains)) if totals[f"examples_{n}"]]
    probs = [
        (col(f"words_{n}") + _SMOOTHING)
        / (totals[f"words_{n}"] + _SMOOTHING * num_buckets)
        for n in seen_ids
    ]
    evidence = counts.select(
        "bucket", *(F.log(prob).alias(f"evidence_{n}") for n, prob in enumerate(probs))
    )
    return DomainClassifier(
        [domains[n] for n in seen_ids],
        [log(totals[f"examples_{n}"]) for n in seen_ids],
        evidence,
    )


def _explode_word_buckets(df: DataFrame) -> DataFrame:
    """Explode ``text`` into a hash ``bucket`` per word, or one null if it has none. ``opens`` flags its first row."""
    other_columns = [name for name in df.columns if name != "text"]
    words = df.select(
        *other_columns,
        posexplode_outer(regexp_extract_all(text_or_empty(), lit(r"\S+"), 0)),
    )
    bucket = when(isnotnull("col"), xxhash64("col").bitwiseAND(_NUM_HASH_BUCKETS - 1))
    return words.select(
        *other_columns, bucket.alias("bucket"), (nvl("pos", lit(0)) == 0).alias("opens")
    )
