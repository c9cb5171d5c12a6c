"""Resample a corpus to target domain proportions, using soft domain assignments.

A document with ``n`` tokens, domain posterior ``p`` and sampling rate ``r`` contributes an expected
``r * n * p`` tokens to that domain. Rates are fitted by projected gradient descent on the squared error
of the per-domain token totals: each step applies a gradient update, then clips the rates between 0 and
the maximum rate. Rates are initialized uniformly, so they diverge only as much as the targets require.

Each step runs one native DataFrame aggregation and collects only one total per domain.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf, isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    nvl,
    when,
)

from tidemark.distributed.sizing import get_task_count
from tidemark.distributed.staging import materialize, materialize_with_metrics, spool
from tidemark.llm.corpus import (
    DOCUMENT_KEY,
    select_documents_by_key,
    deterministic_uniform,
)
from tidemark.llm.domains import DomainClassifier

MAX_RATE = 4.0

_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, with the target and expected token counts per domain.

    ``rates`` holds each document's ``DOCUMENT_KEY``, ``tokens``, per-domain ``posteriors``, ``rate`` and
    sampled number of ``copies``, which is the rate stochastically rounded to an integer.
    """

    rates: DataFrame
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]

    def resample(self, documents: DataFrame) -> DataFrame:
        """Return each document repeated ``copies`` times, preserving all columns."""
        return select_documents_by_key(documents, self.rates, col("copies"))


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit per-document sampling rates in [0, ``max_rate``] that split ``total_tokens`` by domain ``weights``.

    ``total_tokens`` defaults to the corpus size, reduced if a domain cannot supply its share. Weights are
    normalized over the classifier's domains; if those weights are all zero or the corpus has no tokens,
    every rate is 1. Fitting stops when every domain is within ``tolerance * total_tokens`` of its target,
    when the totals converge to the closest feasible solution, or after ``max_steps``.

    Null and empty texts contribute no tokens and get the rate of a text with no domain evidence. Text
    length is unlimited. Rows are deduplicated by id and text, a null id is treated as a regular id, and
    other columns are ignored. Empty input produces empty output.
    """
    if (
        not all(isfinite(weight) and weight >= 0 for weight in weights.values())
        or max_rate <= 0
    ):
        raise ValueError("weights must not be negative, and max_rate must be positive")
    domains = classifier.domains
    posteriors = [col("posteriors")[i] for i in range(len(domains))]
    token_sums = (
        nvl(F.sum(col("tokens") * share), lit(0.0)) for share in (lit(1.0), *posteriors)
    )
    memberships_df, row_count, corpus_tokens, *available_tokens = (
        materialize_with_metrics(
            classifier.memberships(documents), *token_sums, store=spool
        )
    )
    memberships_df = memberships_df.coalesce(
        get_task_count(documents.sparkSession, row_count)
    )

    shares = [weights.get(domain, 0.0) for domain in domains]
    if not corpus_tokens or not any(shares):
        fitted_df = memberships_df.withColumn("rate", lit(1.0))
        targets = available_tokens
        totals = available_tokens
    else:
        shares = [share / sum(shares) for share in shares]
        if total_tokens is None:
            total_tokens = min(
                corpus_tokens,
                max_rate * _max_feasible_tokens(memberships_df, posteriors, shares),
            )
        targets = [share * total_tokens for share in shares]
        initial_df = memberships_df.withColumn(
            "rate", lit(min(total_tokens / corpus_tokens, float(max_rate)))
        )
        fitted_df, totals = _optimize_rates(
            initial_df,
            posteriors,
            available_tokens,
            targets,
            max_rate,
            tolerance * total_tokens,
            max_steps,
        )

    posteriors_by_domain = map_from_arrays(
        lit(list(domains)).cast("array<string>"), "posteriors"
    )
    copies = floor(col("rate") + deterministic_uniform("copies", *DOCUMENT_KEY))
    rates_df = fitted_df.select(
        *DOCUMENT_KEY,
        "tokens",
        posteriors_by_domain.alias("posteriors"),
        "rate",
        copies.alias("copies"),
    )
    return Mixture(rates_df, dict(zip(domains, targets)), dict(zip(domains, totals)))


def _max_feasible_tokens(
    memberships_df: DataFrame, posteriors: Sequence[Column], shares: Sequence[float]
) -> float:
    """Return the largest token total for which every domain can supply its share.

    Each document counts only toward its most likely domain. A domain with no such documents imposes no
    limit, because lowering the total would not help it.
    """
    max_posterior = array_max("posteriors")
    [domain_tokens] = memberships_df.agg(
        *(F.sum(when(p == max_posterior, col("tokens") * p)) for p in posteriors)
    ).collect()
    return min(
        (
            tokens / share
            for tokens, share in zip(domain_tokens, shares)
            if tokens and share
        ),
        default=inf,
    )


def _optimize_rates(
    rates_df: DataFrame,
    posteriors: Sequence[Column],
    available_tokens: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, Sequence[float]]:
    """Optimize the ``rate`` column and return the updated DataFrame and per-domain token totals.

    Each domain's squared error is normalized by its available tokens, and each document's gradient by its
    token count. A document's posteriors sum to 1, so the curvature is at most 1 and a step size of 1 is
    always stable. Nesterov momentum speeds up convergence. The totals are linear in the rates, so the
    lookahead needs no extra pass over the data.
    """

    def compute_domain_totals(df: DataFrame) -> Sequence[float]:
        return df.agg(
            *(
                F.sum(col("rate") * col("tokens") * posterior)
                for posterior in posteriors
            )
        ).first()

    rates_df = rates_df.withColumn("previous", col("rate"))
    totals = prev_totals = compute_domain_totals(rates_df)
    for step in range(max_steps):
        if (
            max(abs(total - target) for total, target in zip(totals, targets))
            <= abs_tolerance
        ):
            break
        if (
            step
            and max(
                abs(total - prev_total)
                for total, prev_total in zip(totals, prev_totals)
            )
            <= abs_tolerance / 100
        ):
            break
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            rates_df = materialize(rates_df)
        momentum = step / (step + 3)
        updated_rate = col("rate") + momentum * (col("rate") - col("previous"))
        for posterior, total, prev_total, target, available in zip(
            posteriors, totals, prev_totals, targets, available_tokens
        ):
            updated_rate -= posterior * (
                (total + momentum * (total - prev_total) - target)
                / max(available, target / max_rate, 1)
            )
        clipped_rate = least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))
        rates_df = rates_df.withColumns({"rate": clipped_rate, "previous": col("rate")})
        totals, prev_totals = compute_domain_totals(rates_df), totals
    return rates_df, totals
