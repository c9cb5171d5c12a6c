"""Schema and reporting for the text spans detected by scanners."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

# Offsets are 0-based code point indices, and ``end`` is exclusive. ``by_rule`` is true for rule matches and false
# for model detections; ``score`` is the model's score in both cases. Spans are sorted by start, then by kind.
SPANS_TYPE = (
    "array<struct<kind string, start long, end long, by_rule boolean, score double>>"
)


def build_span_report(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Flatten each row's ``spans`` into per-kind counts and a digest of rule matches, plus all spans as a string."""
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(serialize(rule_spans), 256)
    return findings.select(
        "doc_id",
        *map(count_kind, kinds),
        digest.alias("base_sha256"),
        serialize("spans").alias("spans"),
    )
